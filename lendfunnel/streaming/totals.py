"""Small aggregate tables of exact distinct counts and sums. Each batch writes a full snapshot."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame

from lendfunnel.functions.money import multiply_usd, whole
from lendfunnel.operators.grouping import union_by_name, summarize
from lendfunnel.plans.activity import SELLER, SELLER_MONTH_KEYS, product_columns
from lendfunnel.plans.datasets import Datasets
from lendfunnel.plans.funnel import (
    eligible_clickers,
    exposure_by_product,
    exposure_contribution_exprs,
)
from lendfunnel.plans.universe_lending import SITE_MONTH_KEYS
from lendfunnel.sources.batches import BatchTable, UpsertTable
from lendfunnel.sources.folders import Folder
from lendfunnel.streaming.runner import StreamJob
from lendfunnel.streaming.state import track_seen_flags


def daily_reach_job(data: Datasets, output: Folder) -> StreamJob:
    """Build a job that maintains daily views and distinct viewers per site.

    Each view is counted under both its ``cust_id`` and a null ``cust_id``. The first group detects
    new viewers for the day and the second holds the day's running total, so a single aggregation
    yields both metrics.
    """
    site_day_keys = ["site", "view_date"]
    views_df = data.views.selectExpr(
        "site", "event_date AS view_date", "explode(array(cust_id, NULL)) AS cust_id"
    )
    changes_df = track_seen_flags(
        views_df, [*site_day_keys, "cust_id"], {"view": "true"}, view_rows="count(*)"
    )
    table = BatchTable(
        output / "daily_reach",
        "site string, view_date date, view_rows bigint, viewers bigint",
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        updates_df = batch_df.selectExpr(
            *site_day_keys,
            "view_rows",
            "IF(cust_id IS NULL OR had_view, 0L, 1L) AS viewers",
        )
        combined_df = union_by_name(table.latest(before=batch_id), updates_df)
        return summarize(
            combined_df,
            site_day_keys,
            view_rows="max(view_rows)",
            viewers="sum(viewers)",
        )

    return StreamJob(changes_df, table, table.latest, prepare=merge_batch)


def exposure_cube_job(data: Datasets, output: Folder) -> StreamJob:
    """Build the exposure cube job from the view and click streams and static seller snapshots."""
    campaign = data.campaign
    totals = RunningTotals(
        output / "exposure_cube",
        data.card_activity.selectExpr(
            *SELLER_MONTH_KEYS, "views", *product_columns("clicks", campaign)
        ),
        data.campaign_sellers.selectExpr(*SELLER_MONTH_KEYS),
        partial(eligible_clickers, campaign=campaign),
        exposure_contribution_exprs(campaign),
    )
    return totals.job(partial(exposure_by_product, campaign=campaign))


def card_originations_job(data: Datasets, output: Folder) -> StreamJob:
    """Build a job that maintains monthly purchasers and USD spend, rounding only on output."""
    totals = RunningTotals(
        output / "card_originations",
        data.card_spending,
        data.cardholders,
        lambda spending_df, cardholders_df: spending_df.join(cardholders_df, SELLER),
        {"purchasers": "1L", "usd": multiply_usd("usd", "pairs")},
    )
    output_columns = [*SITE_MONTH_KEYS, "purchasers", f"{whole('usd')} AS purchase_usd"]
    return totals.job(lambda totals_df: totals_df.selectExpr(*output_columns))


class RunningTotals:
    """Incremental totals per site and month over a stream of running seller-month aggregates.

    ``join_eligible`` joins the streamed rows to the static ``eligible`` table, and
    ``contribution_exprs`` defines what each joined row adds to each total. A batch adds the
    contributions of its rows and retracts those of the rows they replace. Totals are fully
    recomputed only when a run detects a change in the eligible table, so that sellers whose
    snapshot row arrives after their events are still counted.
    """

    def __init__(
        self,
        folder: Folder,
        seller_months_df: DataFrame,
        eligible: DataFrame,
        join_eligible: Callable[[DataFrame, DataFrame], DataFrame],
        contribution_exprs: Mapping[str, str],
    ) -> None:
        self._changes = seller_months_df
        self._eligible = eligible
        self._admit = join_eligible
        self._shares = contribution_exprs
        self.sellers = UpsertTable(
            folder / "sellers", seller_months_df.schema, ["month", *SELLER]
        )
        self.totals = BatchTable(
            folder / "totals", self._sum(self._added(seller_months_df)).schema
        )

    def job(self, format_result: Callable[[DataFrame], DataFrame]) -> StreamJob:
        """Build a job whose result is ``format_result`` applied to the latest totals."""
        return StreamJob(
            self._changes,
            self.sellers,
            lambda: format_result(self.totals.latest()),
            afterwards=self._update,
            lookup=self._eligible,
        )

    def after(self, batch_id: int) -> DataFrame:
        """Compute the totals up to and including the stored batch ``batch_id``."""
        folder = self.totals.folder
        prev_fingerprint_file = self._basis_name(batch_id - 1)
        if not (
            folder.has(prev_fingerprint_file)
            and folder.read_record(prev_fingerprint_file) == self._basis
        ):
            return self._sum(self._added(self.sellers.current(before=batch_id + 1)))
        replaced_df = self.sellers.replaced_by(batch_id).selectExpr(
            "*", "true AS replaced"
        )
        changelog_df = union_by_name(self.sellers.read([batch_id]), replaced_df)
        return self._sum(
            union_by_name(
                self.totals.latest(before=batch_id),
                self._added(changelog_df, "replaced"),
            )
        )

    def _update(self, batch_id: int) -> None:
        if not self.totals.has(batch_id):
            self.totals.add(batch_id, self.after(batch_id))
            self.totals.folder.add_record(self._basis_name(batch_id), self._basis)

    @cached_property
    def _basis(self) -> dict[str, int]:
        """Fingerprint of the eligible table. Assumes its rows are distinct."""
        fingerprint_df = summarize(
            self._eligible, [], rows="count(*)", digest="bit_xor(xxhash64(*))"
        )
        return fingerprint_df.first().asDict()

    @staticmethod
    def _basis_name(batch_id: int) -> str:
        return f"_eligible-{batch_id}.json"

    def _added(self, df: DataFrame, negate_condition: str = "false") -> DataFrame:
        signed_exprs = (
            f"IF({negate_condition}, -({expr}), {expr}) AS {name}"
            for name, expr in self._shares.items()
        )
        return self._admit(df, self._eligible).selectExpr(
            *SITE_MONTH_KEYS, *signed_exprs
        )

    def _sum(self, df: DataFrame) -> DataFrame:
        return summarize(
            df, SITE_MONTH_KEYS, **{name: f"sum({name})" for name in self._shares}
        )

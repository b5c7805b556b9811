"""Approximate metrics from mergeable, bounded-size sketches. None requires a shuffle by customer."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from lendfunnel.config import Campaign
from lendfunnel.functions.expressions import (
    array_literal,
    literal,
    record,
    explode_records,
)
from lendfunnel.operators.grouping import union_by_name, summarize
from lendfunnel.operators.slices import explode_slices
from lendfunnel.plans.events import CLICK, VIEW, is_event_sql
from lendfunnel.reports.slices import filters
from lendfunnel.sources.folders import Folder
from lendfunnel.sources.sinks import replacing
from lendfunnel.sources.tables import MONEY_TYPE

# 2**14 registers or retained hashes give a standard error of about 0.8%.
SKETCH_BITS = 14
MERGE_BRANCHES = 128
# A KLL sketch of this size has a rank error of about 0.04% and is exact for smaller inputs.
QUANTILE_SKETCH_SIZE = 8000

_DAILY_REACH_TABLE = "daily_reach_sketches"


def write_daily_reach(events: DataFrame, output: Folder) -> None:
    """Overwrite the stored HyperLogLog sketches of viewers and clickers per site and day."""

    def hll_sketch(kind: str) -> str:
        return f"hll_sketch_agg(IF({is_event_sql(kind)}, cust_id, NULL), {SKETCH_BITS})"

    daily = summarize(
        events,
        ["site", "event_date"],
        viewers=hll_sketch(VIEW),
        clickers=hll_sketch(CLICK),
    )
    replacing(daily).parquet((output / _DAILY_REACH_TABLE).path)


def read_daily_reach(output: Folder) -> DataFrame:
    """Read the stored daily sketches."""
    schema = "site string, event_date date, viewers binary, clickers binary"
    return output.spark.read.schema(schema).parquet((output / _DAILY_REACH_TABLE).path)


def estimate_reach_subtotals(
    daily_sketches: DataFrame, campaign: Campaign
) -> DataFrame:
    """Estimate distinct viewers and clickers per site and month filter by merging daily sketches."""
    by_month = daily_sketches.withColumnRenamed("event_date", "month")
    return summarize(
        explode_slices(
            by_month, filters(campaign, "site", "month"), "viewers", "clickers"
        ),
        ["site", "month"],
        viewers="hll_sketch_estimate(hll_union_agg(viewers))",
        clickers="hll_sketch_estimate(hll_union_agg(clickers))",
    )


def estimate_clicker_overlap(clicks: DataFrame, campaign: Campaign) -> DataFrame:
    """Estimate the union and intersection of clickers per site and product pair.

    Each input task builds its own theta sketches. They are merged in a two-level tree aggregation
    so that no single task has to merge the sketches of all the others.
    """
    all_sites = clicks.sparkSession.sql(
        f"SELECT explode({array_literal(campaign.sites)}) AS site"
    )
    clicker_ids = {
        f"of_{product}": f"IF({is_event_sql(CLICK, product)}, cust_id, NULL)"
        for product in campaign.products
    }
    partial_sketches = summarize(
        union_by_name(clicks, all_sites).withColumn(
            "branch", spark_partition_id() % MERGE_BRANCHES
        ),
        ["site", "branch"],
        **{
            name: f"theta_sketch_agg({ids}, {SKETCH_BITS})"
            for name, ids in clicker_ids.items()
        },
    )
    sketches = summarize(
        partial_sketches,
        ["site"],
        **{name: f"theta_union_agg({name}, {SKETCH_BITS})" for name in clicker_ids},
    )
    pairs = explode_records(
        record(
            product_a=literal(a),
            product_b=literal(b),
            either_clickers=f"theta_sketch_estimate(theta_union(of_{a}, of_{b}, {SKETCH_BITS}))",
            shared=f"theta_sketch_estimate(theta_intersection(of_{a}, of_{b}))",
        )
        for a, b in combinations(sorted(campaign.products), 2)
    )
    return sketches.selectExpr("site", pairs).selectExpr(
        "* EXCEPT (shared)", "least(shared, either_clickers) AS both_clickers"
    )


def estimate_amount_quantiles(
    offers: DataFrame,
    credits: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate USD offer and credit percentiles per site and product, without interpolation."""
    amounts = union_by_name(
        offers.selectExpr("'offer' AS kind", "site", "product", "amount_usd"),
        credits.selectExpr("'credit' AS kind", "site", "product", "amount_usd"),
    ).filter("amount_usd IS NOT NULL")
    fractions = array_literal(percentile / 100 for percentile in percentiles)
    sketch = f"kll_sketch_agg_bigint(bigint(amount_usd * 100), {QUANTILE_SKETCH_SIZE})"
    keys = ["kind", "site", "product"]
    return summarize(
        amounts,
        keys,
        amounts="count(*)",
        cents=f"kll_sketch_get_quantile_bigint({sketch}, CAST({fractions} AS ARRAY<DOUBLE>))",
    ).selectExpr(
        *keys,
        explode_records(
            record(
                percentile=literal(percentile),
                n="amounts",
                amount_usd=f"CAST(cents[{index}] * 0.01 AS {MONEY_TYPE})",
            )
            for index, percentile in enumerate(percentiles)
        ),
    )

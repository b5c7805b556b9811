"""Tests for physical plan properties that query results on small datasets cannot verify."""

import contextlib
import io
import re
import threading

import pytest

from lendfunnel.catalog import discover_queries
from lendfunnel.operators.joins import asof_join, skew_safe_left_join
from lendfunnel.plans.cubes import build_cubes
from lendfunnel.plans.datasets import Datasets
from lendfunnel.plans.funnel import join_attributed_credits
from lendfunnel.sources.snapshots import CUBE_LAYOUTS

UNSCALABLE_OPERATORS_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|BroadcastExchange"
)
EXPLAIN_LOCK = threading.Lock()


def plan(df):
    with EXPLAIN_LOCK, contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("name", CUBE_LAYOUTS)
def test_cubes_use_only_equi_joins_without_forced_broadcast(at_scale, sample_dir, name):
    plan_text = plan(getattr(Datasets.open(at_scale, sample_dir), name))
    assert not re.search(f"{UNSCALABLE_OPERATORS_PATTERN}|SinglePartition", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "attribution_leakage",
        "attribution_window_sweep",
        "borrower_retention",
        "card_removal_effect",
        "card_uplift",
        "cohort_maturity",
        "cross_product_conversion",
        "daily_live_offers",
        "holdout_lift",
        "last_touch_attribution",
        "new_borrower_audit",
        "ordered_funnel",
        "origination_forecast",
        "rolling_reach",
    ],
)
def test_analyses_use_only_equi_joins_without_forced_broadcast(
    at_scale, sample_dir, name
):
    assert not re.search(
        UNSCALABLE_OPERATORS_PATTERN,
        plan(discover_queries()[name](at_scale, sample_dir)),
    )


@pytest.fixture(scope="module")
def hot_rows(spark):
    """Return a skewed DataFrame (a third of rows share key 0 and a date) with low AQE skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k",
        "date_add(DATE '2026-03-01', INT(id % 3)) AS day",
        "md5(STRING(id)) AS ballast",
    )


def uses_skew_join(df):
    df.collect()
    return "SortMergeJoin(skew=true)" in plan(df)


def test_asof_join_splits_skewed_partition(hot_rows):
    history_df = hot_rows.selectExpr("k", "day AS since").distinct()
    expiry = "date_add(since, 5)"
    assert uses_skew_join(
        asof_join(
            hot_rows, history_df, ["k"], day="day", history_day="since", expiry=expiry
        )
    )


def test_skew_safe_left_join_splits_skewed_right_side(hot_rows):
    keys_df = hot_rows.sparkSession.range(1000).selectExpr("id DIV 2 AS k")
    assert uses_skew_join(skew_safe_left_join(keys_df, hot_rows, ["k"]))
    assert not uses_skew_join(keys_df.join(hot_rows, "k", "left"))


def test_credit_join_handles_skew_and_reuses_offer_exchange(hot_rows):
    offers_df = hot_rows.sparkSession.range(1000).selectExpr(
        "nullif(id, 7) AS offer_id", "'SA' site"
    )
    joined_df = join_attributed_credits(
        offers_df, hot_rows.selectExpr("k AS offer_id", "'SA' AS site", "ballast")
    )
    assert uses_skew_join(joined_df)
    assert "ReusedExchange" in plan(joined_df)


def test_planning_cubes_triggers_no_spark_jobs(spark, sample_dir):
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup(), default=None)
    for name in CUBE_LAYOUTS:
        getattr(Datasets.open(spark, sample_dir), name)
    assert max(tracker.getJobIdsForGroup(), default=None) == last_job_id


def test_loan_originations_pushes_month_filter_down_to_snapshot_scans(
    spark, sample_dir
):
    plan_text = plan(discover_queries()["loan_originations"](spark, sample_dir))
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThanOrEqual\(month_id,202601\)", plan_text
            )
        )
        == 2
    )


def test_heavy_tracking_users_does_not_rescan_log(spark, sample_dir):
    assert "Scan parquet" not in plan(
        discover_queries()["heavy_tracking_users"](spark, sample_dir)
    )


def test_expiry_join_applies_only_to_ended_versions(at_scale, sample_dir):
    plan_tree = plan(Datasets.open(at_scale, sample_dir).express_intervals).split(
        "\n\n"
    )[0]
    assert re.findall("Union|SortMergeJoin|Exchange|Scan", plan_tree) == [
        *("Union", "SortMergeJoin", "Exchange", "Scan", "Exchange", "Scan"),
        "Scan",
    ]


def test_logs_are_scanned_once_and_partially_aggregated_before_single_shuffle(
    spark, sample_dir
):
    plan_text = plan(Datasets.open(spark, sample_dir).full_activity)
    operators = re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)
    assert [
        operators.count(name) for name in ("Scan", "HashAggregate", "Exchange")
    ] == [3, 2, 1]
    assert "loaded_ts" not in plan_text


def test_date_site_and_path_filters_are_pushed_down_to_tracking_log_scan(
    spark, sample_dir
):
    plan_text = plan(discover_queries()["view_days"](spark, sample_dir))
    pushed_filters = re.search("PushedFilters: (.*)", plan_text).group(1)
    assert all(
        predicate in pushed_filters
        for predicate in ("event_date,2026-01-21", "In(site", "EqualTo(path")
    )
    assert "loaded_ts" not in plan_text


def test_superseded_offers_are_dropped_before_shuffle(spark, sample_dir):
    assert "row_number(), 1, Partial" in plan(
        Datasets.open(spark, sample_dir).standing_offers
    )


def test_cubes_share_cache_and_unpersist_after_build(spark, sample_dir):
    datasets = Datasets.open(spark, sample_dir)
    plans = build_cubes(datasets, list(CUBE_LAYOUTS), lambda _, cube_df: plan(cube_df))
    assert all("InMemoryRelation" in plan_text for plan_text in plans.values())
    assert "InMemoryRelation" not in plan(Datasets.open(spark, sample_dir).cohort_cube)


@pytest.mark.parametrize("table", ["seller_segments", "seller_units"])
def test_cubes_share_one_scan_per_seller_table(spark, sample_dir, table):
    plans = build_cubes(
        Datasets.open(spark, sample_dir),
        list(CUBE_LAYOUTS),
        lambda _, cube_df: plan(cube_df),
    )
    scan_pattern = rf"Location: .*{table}.*\n(?:PushedFilters: (.*))?"
    assert (
        len(
            {
                filters
                for plan_text in plans.values()
                for filters in re.findall(scan_pattern, plan_text)
            }
        )
        == 1
    )


def test_cubes_built_together_reuse_offer_and_seller_exchanges(at_scale, sample_dir):
    def get_reused_exchange_columns(_, cube_df):
        cube_df.collect()
        return re.findall(
            r"\) ReusedExchange .*\nOutput \[\d+\]: \[(.*)\]", plan(cube_df)
        )

    reused_columns = build_cubes(
        Datasets.open(at_scale, sample_dir),
        list(CUBE_LAYOUTS),
        get_reused_exchange_columns,
    )
    assert any("offer_lc" in columns for columns in reused_columns["monthly_cube"])
    assert any("offer_lc" in columns for columns in reused_columns["cohort_cube"])
    assert any(
        re.fullmatch(r"cust_id\S+, month\S+", columns)
        for columns in reused_columns["universe_cube"]
    )

"""Test that streaming jobs match batch results regardless of arrival order or restarts."""

import random
import uuid
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from lendfunnel import CAMPAIGN
from lendfunnel.plans.datasets import Datasets
from lendfunnel.streaming import queries
from lendfunnel.streaming.feeds import open_live_sources
from lendfunnel.streaming.jobs import JOBS, open_job
from tests.building import (
    make_cardholder,
    click,
    credit,
    day,
    make_purchase,
    sellers,
    view,
    write_table,
)
from tests.comparing import assert_matches_definition, rows
from tests.messy import generate_messy_tables

JOB_DEFINITION_NAMES = {
    "daily_reach": "stream_daily_reach",
    "audience": "audience",
    "attributed_credits": "stream_attributed_credits",
    "depth": "stream_depth_upsert",
    "offers": "stream_offer_upsert",
    "exposure_cube": "exposure_cube",
    "card_originations": "card_originations",
}


class StreamingSourceFolder:
    """Test source directory where each `deliver` call adds one Parquet file per streamed table."""

    def __init__(self, folder, output, name, static_tables=None):
        self.folder = folder
        self.output = output
        self.deliveries = 0
        self.name = name
        self.streamed = JOBS[name].streamed
        for table, records in (static_tables or {}).items():
            if table not in self.streamed:
                write_table(folder / f"{table}.parquet", table, records)

    def deliver(self, **tables):
        self.deliveries += 1
        for table in self.streamed:
            path = self.folder / f"{table}.parquet" / f"{self.deliveries}.parquet"
            write_table(path, table, tables.get(table, []))

    def job(self, campaign=CAMPAIGN):
        """Build a new job instance, simulating an application restart."""
        sources = open_live_sources(self.output.spark, str(self.folder), self.streamed)
        return open_job(self.name, Datasets(sources, campaign), self.output)


def inject_crash_before_commit(job):
    """Return a copy of the job that fails after writing a micro-batch, before Spark commits it."""

    def crash(_):
        raise OSError("the application was lost")

    return replace(job, afterwards=crash)


@pytest.mark.parametrize("name", JOBS)
def test_matches_batch_result_with_out_of_order_data_and_crash_recovery(
    name, messy_dir, tmp_path, output
):
    tables = generate_messy_tables(seed=1)
    for records in tables.values():
        random.Random(name).shuffle(records)
    source = StreamingSourceFolder(tmp_path, output, name, tables)

    source.deliver(**{table: records[0::3] for table, records in tables.items()})
    source.job().catch_up(state_partitions=2)
    source.deliver(**{table: records[1::3] for table, records in tables.items()})
    with pytest.raises(StreamingQueryException, match="the application was lost"):
        inject_crash_before_commit(source.job()).catch_up()
    source.deliver(**{table: records[2::3] for table, records in tables.items()})

    assert_matches_definition(
        source.job().catch_up(), JOB_DEFINITION_NAMES[name], messy_dir
    )


def test_credit_is_attributed_when_touchpoint_arrives_late(tmp_path, output):
    source = StreamingSourceFolder(tmp_path, output, "attributed_credits")
    source.deliver(
        credits=[credit(1, "02-12")], card_clicks=[click("02-10"), click("06-15")]
    )
    assert rows(source.job().catch_up(state_partitions=2)) == []
    source.deliver(tracks=[view("02-10")])
    assert rows(source.job().catch_up(), "credit_id") == [(1,)]


def test_job_rejects_resume_with_different_run_date(tmp_path, output):
    source = StreamingSourceFolder(tmp_path, output, "offers")
    source.deliver()
    source.job()
    with pytest.raises(ValueError, match="other settings: run_date"):
        source.job(CAMPAIGN.as_of(day("06-30")))


def test_long_running_job_preserves_session_conf(spark, tmp_path, output):
    source = StreamingSourceFolder(tmp_path, output, "daily_reach")
    source.deliver(tracks=[view("02-10"), view("02-10"), view("02-10", 2)])
    job = source.job()
    original_conf = spark.conf.getAll
    with job.following("1 second", state_partitions=2) as query:
        query.processAllAvailable()
        assert query.isActive
        assert rows(job.result()) == [("SA", day("02-10"), 3, 2)]
    assert not query.isActive
    assert spark.conf.getAll == original_conf


def test_backfill_runs_in_multiple_batches_and_is_idempotent(spark, sample_dir, output):
    for _ in range(2):
        reach_df = queries.stream_daily_reach(spark, sample_dir, output_dir=output.path)
        output_entries = (output / "daily_reach").names()
        assert output_entries == [
            "_checkpoint",
            "_settings.json",
            "batch=0",
            "batch=1",
            "batch=2",
        ]
        assert_matches_definition(reach_df, "stream_daily_reach", sample_dir)


def test_multi_file_table_is_streamed_without_staging(
    spark, messy_dir, tmp_path, output
):
    offers = generate_messy_tables(seed=1)["offers"]
    for part in range(7):
        write_table(
            tmp_path / "offers.parquet" / f"{part}.parquet", "offers", offers[part::7]
        )
    result_df = queries.stream_offer_upsert(
        spark, str(tmp_path), output_dir=output.path
    )
    assert_matches_definition(result_df, "stream_offer_upsert", messy_dir)
    assert not output.has("backfill")


@pytest.mark.parametrize("name", JOBS)
def test_backfill_processes_new_source_files_incrementally(
    name, tmp_path, output, sources
):
    tables = generate_messy_tables(seed=1)
    source = StreamingSourceFolder(tmp_path, output, name, tables)
    run_backfill = getattr(
        queries, f"stream_{JOB_DEFINITION_NAMES[name].removeprefix('stream_')}"
    )
    ingested = {table: [] for table in source.streamed}
    for part in range(4):
        source.deliver(**{table: tables[table][part::4] for table in ingested})
        for table, records in ingested.items():
            records += tables[table][part::4]
        result_df = run_backfill(output.spark, str(tmp_path), output_dir=output.path)
        assert_matches_definition(
            result_df, JOB_DEFINITION_NAMES[name], sources(**tables | ingested)
        )


def test_backfill_rejects_modified_single_file_source(spark, tmp_path, output):
    write_table(tmp_path / "tracks.parquet", "tracks", [view("02-10")])
    queries.stream_daily_reach(spark, str(tmp_path), output_dir=output.path)
    write_table(tmp_path / "tracks.parquet", "tracks", [view("02-10"), view("02-11")])
    with pytest.raises(
        ValueError, match="tracks was built with other settings: source file"
    ):
        queries.stream_daily_reach(spark, str(tmp_path), output_dir=output.path)


def count_shuffled_rows(spark, action):
    """Run the action and return the total shuffle write records across its stages."""
    sc = spark.sparkContext
    sc.setJobGroup(group_id := uuid.uuid4().hex, "measured")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    assert stage_ids
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize(
    "name", ["exposure_cube", "card_originations", "attributed_credits"]
)
def test_small_batch_does_not_shuffle_stored_state(spark, name, tmp_path, output):
    def make_events(event_date, cust_ids):
        return {
            "tracks": [view(event_date, n) for n in cust_ids],
            "card_clicks": [click(event_date, cust_id=n) for n in cust_ids],
            "credits": [
                credit(1000 * day(event_date).day + n, event_date, cust_id=n)
                for n in cust_ids
            ],
            "card_purchases": [
                make_purchase(event_date, 10, cust_id=n) for n in cust_ids
            ],
        }

    all_cust_ids = range(500)
    static_tables = sellers(*all_cust_ids) | {
        "entities": [make_cardholder("02-01", cust_id=n) for n in all_cust_ids]
    }
    source = StreamingSourceFolder(
        tmp_path, output, name, static_tables | {"fx_rates": []}
    )
    source.deliver(**make_events("02-10", all_cust_ids))
    source.job().catch_up(state_partitions=2)
    source.deliver(**make_events("02-11", [1]))
    job, shuffle_counts = source.job(), []

    def measure_post_batch_shuffle(batch):
        if job.lookup is not None:
            job.lookup.count()
        shuffle_counts.append(count_shuffled_rows(spark, lambda: job.afterwards(batch)))

    replace(job, afterwards=measure_post_batch_shuffle).catch_up()
    assert len(shuffle_counts) == 1 and shuffle_counts[0] < 30


def test_late_arriving_seller_snapshot_applies_to_earlier_events(tmp_path, output):
    source = StreamingSourceFolder(tmp_path, output, "exposure_cube", sellers(2))
    source.deliver(card_clicks=[click("02-10")])
    assert rows(source.job().catch_up(state_partitions=2)) == []
    for table, records in sellers(1, 2).items():
        write_table(tmp_path / f"{table}.parquet", table, records)
    source.deliver(card_clicks=[click("03-10", cust_id=2)])
    assert rows(source.job().catch_up(), "month", "clicks") == [
        (day("02-01"), 1),
        (day("03-01"), 1),
    ]

"""Tests for incremental jobs that run repeatedly against the same output directory."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from lendfunnel import CAMPAIGN
from lendfunnel.jobs import queries
from lendfunnel.jobs.refresh import refresh
from lendfunnel.jobs.stored_activity import update_activity
from lendfunnel.jobs.touches import TouchTable
from lendfunnel.jobs.tracking import load_tracks, read_loaded, read_quarantine
from lendfunnel.plans.datasets import Datasets
from lendfunnel.plans.events import EVENT_DATE_COLUMNS
from lendfunnel.sources.batches import AppendTable, UpsertTable
from lendfunnel.sources.tables import Sources
from tests.building import click, day, parse_date_at_noon, sellers, view
from tests.comparing import assert_matches_definition, rows
from tests.messy import generate_messy_tables


def test_loaded_log_produces_same_cube_as_raw_log(spark, messy_dir, output):
    raw_sources = Sources.from_folder(spark, messy_dir)
    load_tracks(raw_sources["tracks"], output)
    cube_df = Datasets(raw_sources.replacing(tracks=read_loaded(output))).cohort_cube
    assert_matches_definition(cube_df, "cohort_cube", messy_dir)


def test_reload_overwrites_only_affected_dates_in_loaded_and_quarantine_tables(
    spark, sources, output
):
    # The truncated payloads are synthetic test data.
    initial_tracks = [
        view("02-10"),
        view("02-10", event_data='{"a'),
        view("02-11", event_data='{"b'),
    ]
    queries.tracking_log_load(
        spark, sources(tracks=initial_tracks), output_dir=output.path
    )
    corrected_dir = sources(tracks=[view("02-10"), view("02-10")])
    summary_df = queries.tracking_log_load(spark, corrected_dir, output_dir=output.path)

    assert rows(summary_df, "event_date", "outcome", "row_count") == [
        (day("02-10"), "loaded", 2),
        (day("02-11"), "bad_payload", 1),
    ]
    assert rows(read_quarantine(output), "usr.user_id", "event_data") == [(1, '{"b')]


def test_late_arriving_view_completes_touch_and_redelivery_is_idempotent(
    spark, sources, output
):
    logs = {"tracks": [view("02-11")], "card_clicks": [click("02-10"), click("02-11")]}

    def run_merge():
        touches_df = queries.incremental_audience_merge(
            spark, sources(**logs), output_dir=output.path
        )
        return rows(touches_df, "touch_date", "added_in")

    assert run_merge() == [(day("02-11"), day("02-01"))]
    logs["tracks"] += [
        view(dt, loaded_ts=parse_date_at_noon("04-02")) for dt in ("02-10", "02-11")
    ]
    expected = [(day("02-10"), day("04-01")), (day("02-11"), day("02-01"))]
    assert run_merge() == expected
    assert run_merge() == expected
    assert len(TouchTable(output, CAMPAIGN).touches.batches()) == 2
    extended_campaign = CAMPAIGN.as_of(day("06-30"))
    with pytest.raises(ValueError, match="other settings: run_date"):
        queries.incremental_audience_merge(
            spark, sources(**logs), extended_campaign, output.path
        )


@pytest.mark.parametrize(
    "view_loaded, added_in",
    [("03-01", "03-01"), ("02-28", "03-01"), ("04-01", "04-01")],
)
def test_late_arriving_view_is_merged_regardless_of_click_watermark(
    spark, sources, output, view_loaded, added_in
):
    logs = {
        "tracks": [view("02-20", 2, loaded_ts=parse_date_at_noon(view_loaded))],
        "card_clicks": [click("02-27", loaded_ts=parse_date_at_noon("03-01"))],
    }

    def run_merge():
        touches_df = queries.incremental_audience_merge(
            spark, sources(**logs), output_dir=output.path
        )
        return rows(touches_df, "touch_date", "added_in")

    assert run_merge() == []
    logs["tracks"].append(view("02-27", loaded_ts=parse_date_at_noon(view_loaded)))
    assert run_merge() == run_merge() == [(day("02-27"), day(added_in))]


def test_touch_table_recovers_from_failure_between_writes(
    spark, sources, output, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage is unreachable")

    logs = {"tracks": [view("02-10")], "card_clicks": [click("02-10"), click("02-09")]}
    failing_table = TouchTable(output, CAMPAIGN)
    monkeypatch.setattr(failing_table.touches, "add", raise_storage_error)
    with pytest.raises(OSError):
        failing_table.catch_up(Sources.from_folder(spark, sources(**logs)))

    logs["tracks"].append(view("02-09", loaded_ts=datetime(2026, 2, 10, 12, 0, 0, 1)))
    touches_df = queries.incremental_audience_merge(
        spark, sources(**logs), output_dir=output.path
    )
    assert rows(touches_df, "touch_date") == [(day("02-09"),), (day("02-10"),)]


def test_incremental_activity_matches_full_recompute(spark, sources, output):
    tables = generate_messy_tables(seed=3)
    runs = [
        ("2025-12-01", CAMPAIGN.as_of(day("01-21"))),
        ("03-05", CAMPAIGN.as_of(day("02-27"))),
        ("05-14", CAMPAIGN.as_of(day("05-14"))),
        ("12-31", CAMPAIGN),
        ("12-31", CAMPAIGN),
        ("12-31", CAMPAIGN.as_of(day("03-05"))),
        ("12-31", replace(CAMPAIGN, sites=["SB", "SX"])),
    ]
    for load_cutoff, campaign in runs:
        logs = {
            name: [
                row
                for row in tables[name]
                if row["loaded_ts"] <= parse_date_at_noon(load_cutoff)
            ]
            for name in EVENT_DATE_COLUMNS
        }
        datasets = Datasets.open(spark, sources(**logs), campaign)
        assert rows(update_activity(datasets, output)) == rows(datasets.full_activity)


def test_incremental_refresh_requires_only_new_log_records(
    spark, sources, messy_dir, output
):
    tables = generate_messy_tables(seed=1)
    cutoff = parse_date_at_noon("03-05")
    old_logs = {
        name: [r for r in tables[name] if r["loaded_ts"] <= cutoff]
        for name in EVENT_DATE_COLUMNS
    }
    new_logs = {
        name: [r for r in tables[name] if r["loaded_ts"] > cutoff]
        for name in EVENT_DATE_COLUMNS
    }
    update_activity(
        Datasets.open(spark, sources(**old_logs), CAMPAIGN.as_of(cutoff.date())), output
    )
    run = refresh(
        spark,
        CAMPAIGN.run_date,
        sources(**tables | new_logs),
        output.path,
        incremental=True,
    )
    for name, cube_df in run.cubes().items():
        assert_matches_definition(cube_df, name, messy_dir)


def test_seller_history_is_independent_of_merge_batching(spark, sources, output):
    tables = generate_messy_tables(seed=2)
    for max_month_id in (202601, 202602, 202606, 202606):
        source_dir = sources(
            **{
                name: [row for row in tables[name] if row["month_id"] <= max_month_id]
                for name in ("seller_segments", "seller_units")
            }
        )
        history_df = queries.seller_history_merge(
            spark, source_dir, output_dir=output.path
        )
        assert_matches_definition(history_df, "seller_history_merge", source_dir)


def test_corrected_snapshot_overwrites_its_month_in_seller_history(
    spark, sources, output
):
    def run_merge(snapshots):
        history_df = queries.seller_history_merge(
            spark, sources(**snapshots), output_dir=output.path
        )
        return rows(history_df, "from_month_id", "to_month_id", "segment", "is_current")

    snapshots = sellers(1, months=[202511, 202512, 202601])
    assert run_merge(snapshots) == [(202511, 202601, "SMB", True)]
    snapshots["seller_segments"][-1]["segment"] = "LONGTAIL"
    assert run_merge(snapshots) == [
        (202511, 202512, "SMB", False),
        (202601, 202601, "LONGTAIL", True),
    ]
    with pytest.raises(ValueError, match="snapshots end at 202511"):
        run_merge(sellers(1, months=[202511]))


def test_upsert_table_compacts_and_ignores_duplicate_and_uncommitted_batches(
    spark, output
):
    schema = "k int, v int"
    table = UpsertTable(output, schema, ["k"], compact_every=2)
    expected = {}
    for batch_id, keys in enumerate([[1, None], [1, 2], [None], [3], [2]]):
        table.add(
            batch_id, spark.createDataFrame([(key, batch_id) for key in keys], schema)
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert dict(rows(table.current())) == expected
    table.add(4, spark.createDataFrame([(2, -1)], schema))
    Path(table.folder.path, "batch=5").mkdir()

    reopened_table = UpsertTable(output, schema, ["k"])
    assert dict(rows(reopened_table.current())) == expected
    assert (reopened_table.batches(), reopened_table.compacted.batches()) == (
        [0, 1, 2, 3, 4],
        [1, 3],
    )


def test_append_table_reads_bounded_number_of_directories(spark, output):
    table = AppendTable(output, "id bigint", ["id"], compact_every=3)
    for batch_id in range(8):
        table.add(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
        current_df = table.current(before=batch_id + 1)
        assert rows(current_df) == [(n,) for n in range(batch_id + 1)]
        assert len({file.rpartition("/")[0] for file in current_df.inputFiles()}) <= 3
    assert rows(table.current(before=4)) == [(0,), (1,), (2,), (3,)]

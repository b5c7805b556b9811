"""Tests for the daily refresh: outputs, replay, failure recovery and schema validation."""

import csv
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendfunnel import CAMPAIGN
from lendfunnel.cli import main
from lendfunnel.jobs.refresh import build_snapshots, refresh
from lendfunnel.jobs.runs import Run
from lendfunnel.jobs.validation import SchemaError, load_validated_sources
from lendfunnel.plans.datasets import Datasets
from lendfunnel.plans.events import EVENT_DATE_COLUMNS
from lendfunnel.sources.extract import read_extract, write_extract
from lendfunnel.sources.folders import Folder
from lendfunnel.sources.sinks import read_report
from lendfunnel.sources.snapshots import (
    CUBE_LAYOUTS,
    MissingSnapshotError,
    read_snapshot,
    write_snapshot,
)
from lendfunnel.sources.tables import TABLES
from tests.building import day, sellers, touches, write_table
from tests.comparing import assert_matches_definition, rows
from tests.messy import generate_messy_tables


@pytest.fixture(scope="module")
def refreshed(spark, sample_dir, tmp_path_factory):
    """Run one refresh of the sample tables through the CLI and return its output folder."""
    output_folder = Folder(spark, str(tmp_path_factory.mktemp("refreshed")))
    main(["refresh", "--source", sample_dir, "--output", output_folder.path])
    return output_folder


def read_refresh_timestamps(output, report_names):
    tables = (pq.read_table(f"{output.path}/reports/{name}") for name in report_names)
    return {
        timestamp
        for table in tables
        for timestamp in table["refreshed_at"].unique().to_pylist()
    }


def read_output_lines(folder, extension):
    files = sorted(Path(folder.path).glob(f"*.{extension}"))
    return [line for file in files for line in file.read_text().splitlines()]


def assert_reports_match(output, report_names, source_dir):
    for name in report_names:
        report_df = read_report(output / "reports", name).drop("refreshed_at")
        assert_matches_definition(report_df, name, source_dir)


def test_row_counts_match_snapshots(refreshed):
    run = Run.published(refreshed)
    assert run.row_counts() == {
        name: len(read_output_lines(run.folder / name, "json")) for name in CUBE_LAYOUTS
    }


def test_snapshot_is_sorted_json_with_nulls_string_dates_and_month_names(refreshed):
    snapshot_folder = Run.published(refreshed).folder / "monthly_cube"
    records = [json.loads(line) for line in read_output_lines(snapshot_folder, "json")]
    sort_keys = [
        [record[key] or "" for key in CUBE_LAYOUTS["monthly_cube"].order]
        for record in records
    ]
    assert sort_keys == sorted(sort_keys)
    assert (records[0]["month"], records[0]["month_name"]) == ("2026-01-01", "Enero")
    assert any(record["credit_usd"] is None for record in records)


def test_extract_has_header_and_sixteen_columns(refreshed, sample_dir):
    header, *data_rows = csv.reader(
        read_output_lines(refreshed / "flat_extract", "csv")
    )
    assert header[:2] + header[-2:] == ["site", "month", "credit_usd", "month_name"]
    assert {len(row) for row in data_rows} == {16}
    assert_matches_definition(read_extract(refreshed), "flat_extract", sample_dir)


def test_overwriting_extract_or_snapshot_leaves_no_stale_rows(refreshed, output):
    cube_df = Run.published(refreshed).cubes()["monthly_cube"]
    for df in (cube_df, cube_df.filter("site = 'SB' AND credit_usd IS NULL")):
        write_extract(df, output)
        write_snapshot(df, output, "monthly_cube")
    assert rows(read_snapshot(output, "monthly_cube")) == rows(df)
    assert rows(read_extract(output).drop("month_name")) == rows(df)


def test_show_prints_filtered_report(refreshed, capsys):
    filters = ["site=SB", "month=2026-03", "product=ALL"]
    main(["show", "monthly_dashboard", "--output", refreshed.path, "--where", *filters])
    assert capsys.readouterr().out.count("2026-03|") == 1


def test_show_within_computes_report_from_filtered_cubes(spark, refreshed, tmp_path):
    save_path = str(tmp_path / "saved")
    filter_args = [
        "--within",
        "entity_type=company",
        "--where",
        "site=TOTAL",
        "month=ALL",
    ]
    main(
        [
            "show",
            "cohort_detail",
            "--output",
            refreshed.path,
            *filter_args,
            "--save",
            save_path,
        ]
    )
    dashboard_df = read_report(refreshed / "reports", "cohort_dashboard").filter(
        "entity_type = 'company'"
    )
    assert rows(spark.read.parquet(save_path), "offered") == 2 * [
        max(rows(dashboard_df, "offered"))
    ]


def test_replay_fails_when_snapshots_are_missing(spark, output):
    with pytest.raises(MissingSnapshotError, match="no snapshots"):
        refresh(spark, CAMPAIGN.run_date, "", output.path, replay=True)
    run = Run.start(output, "", CAMPAIGN)
    with pytest.raises(MissingSnapshotError, match="cannot publish"):
        run.publish()
    with pytest.raises(MissingSnapshotError, match="monthly_cube"):
        run.cubes()


def test_restart_builds_remaining_cubes_without_rereading_logs(
    spark, sources, messy_dir, output
):
    run = Run.start(output, messy_dir, CAMPAIGN)
    build_snapshots(Datasets.open(spark, messy_dir), run, ["exposure_cube"])

    tables_without_logs = generate_messy_tables(seed=1) | {
        name: [] for name in EVENT_DATE_COLUMNS
    }
    build_snapshots(Datasets.open(spark, sources(**tables_without_logs)), run)
    for name, cube_df in run.cubes().items():
        assert_matches_definition(cube_df, name, messy_dir)


@pytest.mark.parametrize("cube_finished", [False, True])
def test_restart_rereads_logs_unless_cube_and_activity_checkpoint_are_complete(
    spark, sources, empty_dir, output, cube_finished
):
    run = Run.start(output, "here", CAMPAIGN)
    empty_datasets = Datasets.open(spark, empty_dir)
    run.keep_activity(empty_datasets.full_activity)
    if cube_finished:
        run.folder.add_record("monthly_cube.finished.json", {"rows": 0})
        Path(run.folder.path, "activity", "_SUCCESS").unlink()

    updated_datasets = Datasets.open(spark, sources(**sellers(1), **touches("03-02")))
    build_snapshots(updated_datasets, run, ["exposure_cube"])
    assert rows(read_snapshot(run.folder, "exposure_cube"), "views", "clicks") == [
        (1, 1)
    ]


def test_resumes_only_open_run_with_matching_config(output):
    first_run = Run.start(output, "here", CAMPAIGN)
    assert Run.start(output, "here", CAMPAIGN).folder.path == first_run.folder.path
    second_run = Run.start(output, "here", CAMPAIGN.as_of(day("06-16")))
    second_run.close()
    third_run = Run.start(output, "here", CAMPAIGN.as_of(day("06-16")))
    assert first_run.folder.path < second_run.folder.path < third_run.folder.path


def test_schema_error_reports_missing_and_mistyped_columns(spark, sources):
    source_dir = sources()
    invalid_table = pa.table(
        {"site": ["SA"], "rate": [1.5], "note": ["an extra column is fine"]}
    )
    pq.write_table(invalid_table, f"{source_dir}/fx_rates.parquet")
    with pytest.raises(
        SchemaError, match="fx_rates.rate_date is missing.*fx_rates.rate is double"
    ):
        load_validated_sources(spark, source_dir)


def write_two_file_sources(source_dir, table_name, transform):
    """Write sources in which one table has a valid first part file and a transformed second one."""
    tables = generate_messy_tables(seed=1)
    for other_name in TABLES.keys() - {table_name}:
        write_table(source_dir / f"{other_name}.parquet", other_name, [])
    first_file = source_dir / f"{table_name}.parquet" / "part 1.parquet"
    write_table(first_file, table_name, tables[table_name])
    pq.write_table(
        transform(pq.read_table(first_file)), first_file.with_name("part 2.parquet")
    )
    return str(source_dir)


@pytest.mark.parametrize(
    "name, column",
    [
        ("fx_rates", "rate"),
        ("offers", "offer_id"),
        ("offers", "amount_usd"),
        ("offers", "is_duplicate"),
        ("tracks", "event_date"),
        ("tracks", "event_data"),
        ("tracks", "usr"),
        ("tracks", "loaded_ts"),
        ("entities", "card_accounts"),
    ],
)
def test_validation_reports_missing_column_in_later_file(spark, tmp_path, name, column):
    source_dir = write_two_file_sources(
        tmp_path, name, lambda table: table.drop_columns(column)
    )
    with pytest.raises(SchemaError, match=f"{name}.{column} is missing"):
        load_validated_sources(spark, source_dir)


def make_card_account_transform(account, **field_types):
    """Return a transform that sets every row's card_accounts to [account] with the given field types."""

    def transform(table):
        accounts = pa.array([[account]] * len(table), pa.list_(pa.struct(field_types)))
        return table.drop_columns("card_accounts").append_column(
            "card_accounts", accounts
        )

    return transform


@pytest.mark.parametrize("kept", [{"site": pa.string()}, {"created_date": pa.date32()}])
def test_validation_rejects_missing_nested_field_in_later_file(spark, tmp_path, kept):
    transform = make_card_account_transform(
        {"site": "SA", "created_date": CAMPAIGN.run_date}, **kept
    )
    with pytest.raises(
        SchemaError, match="entities.card_accounts is array<struct<[^,]*>>, exp"
    ):
        load_validated_sources(
            spark, write_two_file_sources(tmp_path, "entities", transform)
        )


def test_validation_accepts_all_null_nested_field_in_later_file(spark, tmp_path):
    transform = make_card_account_transform(
        {"site": "SA"}, site=pa.string(), created_date=pa.date32()
    )
    load_validated_sources(
        spark, write_two_file_sources(tmp_path, "entities", transform)
    )


def test_validation_rejects_renamed_struct_field_in_later_file(spark, tmp_path):
    def rename_struct_field(table):
        return table.drop_columns("usr").append_column(
            "usr", pa.array([{"id": 1}] * len(table))
        )

    with pytest.raises(SchemaError, match="tracks.usr is struct<"):
        load_validated_sources(
            spark, write_two_file_sources(tmp_path, "tracks", rename_struct_field)
        )


def test_validation_reports_type_mismatch_in_later_file(spark, tmp_path):
    def cast_rate_to_double(table):
        return table.drop_columns("rate").append_column(
            "rate", table["rate"].cast(pa.float64())
        )

    with pytest.raises(SchemaError, match="fx_rates.rate is double"):
        load_validated_sources(
            spark, write_two_file_sources(tmp_path, "fx_rates", cast_rate_to_double)
        )


def test_validation_accepts_extra_columns_and_boundary_values_in_later_file(
    spark, tmp_path
):
    def add_max_int_columns(table):
        max_ints = pa.array([2**31 - 1] * len(table), pa.int32())
        return (
            table.drop_columns("step")
            .append_column("step", max_ints)
            .append_column("x", max_ints)
        )

    load_validated_sources(
        spark, write_two_file_sources(tmp_path, "nav_steps", add_max_int_columns)
    )

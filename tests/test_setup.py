"""Tests for configuration, source catalogs, scratch directories and the CLI."""

from types import SimpleNamespace

import pytest

from lendfunnel import CAMPAIGN, Campaign
from lendfunnel.catalog import discover_queries
from lendfunnel.cli import main
from lendfunnel.plans.datasets import Datasets
from lendfunnel.runtime import create_scratch_folder
from lendfunnel.sources.tables import Sources
from tests.building import day, offer, write_table
from tests.comparing import assert_matches_definition, rows


@pytest.mark.parametrize(
    "settings",
    [
        {"run_date": day("01-01")},
        {"attribution_days": -1},
        {"sites": []},
        {"card_keys": {"two words": "card"}},
    ],
)
def test_rejects_invalid_campaign_settings(settings):
    with pytest.raises(ValueError):
        Campaign(**settings)


def test_unknown_config_key_is_reported_in_error(tmp_path):
    (tmp_path / "campaign.toml").write_text("atribution_days = 3")
    with pytest.raises(ValueError, match="atribution_days"):
        Campaign.from_toml(str(tmp_path / "campaign.toml"))


def test_month_end_counts_back_from_run_date():
    assert [CAMPAIGN.month_end(n) for n in (1, 2)] == [day("05-31"), day("04-30")]


def test_loads_sources_from_catalog(spark, sample_dir):
    Sources.from_folder(spark, sample_dir)["fx_rates"].createOrReplaceGlobalTempView(
        "fx_rates"
    )
    rates_df = Datasets(Sources.from_catalog(spark, "global_temp")).month_end_rates
    assert_matches_definition(rates_df, "month_end_fx", sample_dir)


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    folder = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.path.startswith(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=stub_context), "test"
        )


def test_add_record_does_not_overwrite_existing_file(output):
    output.add_record("a.json", {"first": True})
    with pytest.raises(FileExistsError):
        output.add_record("a.json", {"first": False})
    assert output.read_record("a.json") == {"first": True}


def test_query_command_applies_settings_and_saves_rows(spark, sources, tmp_path):
    offers = [
        offer(1, "02-02", site="SB"),
        offer(2, "02-20", site="SB"),
        offer(3, "02-02"),
    ]
    config_path = tmp_path / "campaign.toml"
    output_path = str(tmp_path / "saved")
    config_path.write_text('sites = ["SB"]\nstart_date = 2026-02-01')
    config_args = ["--config", str(config_path), "--run-date", "2026-02-10"]
    main(
        [
            "query",
            "offer_base",
            "--source",
            sources(offers=offers),
            *config_args,
            "--save",
            output_path,
        ]
    )
    assert rows(spark.read.parquet(output_path), "offer_id") == [(1,)]


def test_stream_command_processes_available_data_and_prints_result(
    tmp_path, output, capsys
):
    write_table(
        tmp_path / "offers.parquet" / "1.parquet", "offers", [offer(4711, "02-02")]
    )
    main(["stream", "offers", "--source", str(tmp_path), "--output", output.path])
    assert "4711" in capsys.readouterr().out


def test_list_command_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()

"""Ingestion of the raw tracking log into a typed table partitioned by event date.

Payloads are parsed once at load time instead of on every refresh, and cubes that read the loaded
table scan only the partitions in their period. Invalid rows are quarantined unchanged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lendfunnel.functions.expressions import array_literal, literal
from lendfunnel.functions.payloads import extract_json_object, parsed
from lendfunnel.operators.grouping import union_by_name, summarize
from lendfunnel.runtime import run_concurrently
from lendfunnel.sources.folders import Folder
from lendfunnel.sources.sinks import create_empty_table, replacing
from lendfunnel.sources.tables import TABLES

LOADED, QUARANTINE = "loaded", "quarantine"
NO_USER, BAD_PAYLOAD = "no_user", "bad_payload"

_FOLDER = "tracking_log"
_SCHEMAS = {
    LOADED: (
        "event_date date, site string, cust_id bigint, path string, component_id string,"
        " line_product string, loaded_ts timestamp_ntz, outcome string"
    ),
    QUARANTINE: f"{TABLES['tracks'].schema}, outcome string",
}


def load_tracks(tracks_df: DataFrame, output: Folder) -> None:
    """Write the tracking log, overwriting only the date partitions present in the input.

    A single pass writes both tables, as the ``loaded`` and ``quarantine`` partitions of ``area``.
    Dynamic partition overwrite replaces only partitions that receive rows, so when earlier loads
    exist, each date also gets a placeholder row with a null outcome in both areas. This ensures
    that reloading a corrected date clears its quarantined rows.
    """
    is_valid = "usr.user_id IS NOT NULL AND is_object"
    output_df = decode_payloads(tracks_df).selectExpr(
        f"IF({is_valid}, {literal(LOADED)}, {literal(QUARANTINE)}) AS area",
        f"""CASE WHEN usr.user_id IS NULL THEN {literal(NO_USER)}
                 WHEN is_object THEN {literal(LOADED)}
                 ELSE {literal(BAD_PAYLOAD)} END AS outcome""",
        "event_date",
        "site",
        "path",
        "loaded_ts",
        "usr.user_id AS cust_id",
        "component_id",
        "line_product",
        f"IF({is_valid}, NULL, usr) AS usr",
        f"IF({is_valid}, NULL, event_data) AS event_data",
    )
    if output.has(_FOLDER):
        dates_df = tracks_df.select("event_date").distinct()
        output_df = union_by_name(
            output_df,
            dates_df.selectExpr("*", f"explode({array_literal(_SCHEMAS)}) AS area"),
        )
    # Rebalance by date to avoid small files and to split skewed dates across tasks.
    (
        replacing(output_df.hint("rebalance", "event_date"))
        .option("partitionOverwriteMode", "dynamic")
        .parquet((output / _FOLDER).path, partitionBy=["area", "event_date"])
    )


def read_loaded(output: Folder) -> DataFrame:
    """Read the typed rows, which every dataset accepts in place of the raw ``tracks`` table."""
    return _read_partition(output, LOADED)


def read_quarantine(output: Folder) -> DataFrame:
    """Read the quarantined raw rows, with the rejection reason in ``outcome``."""
    return _read_partition(output, QUARANTINE)


def summarize_load(output: Folder, view_component: str, line_payload: str) -> DataFrame:
    """Count total, card and seller credit line rows per event date and outcome."""
    columns = ["event_date", "outcome", "component_id", "line_product"]
    loaded_df, quarantined_df = run_concurrently(
        output.spark, partial(_read_partition, output), _SCHEMAS
    )
    combined_df = union_by_name(
        loaded_df.selectExpr(*columns),
        decode_payloads(quarantined_df).selectExpr(*columns),
    )
    return summarize(
        combined_df,
        ["event_date", "outcome"],
        row_count="count(*)",
        card_rows=f"count_if(component_id = {literal(view_component)})",
        line_rows=f"count_if(line_product = {literal(line_payload)})",
    )


def decode_payloads(tracks_df: DataFrame) -> DataFrame:
    """Parse the JSON payload and add ``is_object``, ``component_id`` and ``line_product``.

    Only payloads with a credit line, which are rare, are parsed twice.
    """
    payload_schema = "STRUCT<component_id: STRING, credit_line: STRING>"
    key = "component_id"
    line_product = "get_json_object(event_data, '$.credit_line.product')"
    return (
        tracks_df.selectExpr(
            "*", f"{parsed('event_data', payload_schema, key)} AS parsed"
        )
        .selectExpr(
            "* EXCEPT (parsed)", f"{extract_json_object('parsed', key)} AS members"
        )
        .selectExpr(
            "* EXCEPT (members)",
            "members IS NOT NULL AS is_object",
            "members.component_id",
            f"IF(members.credit_line IS NULL, NULL, {line_product}) AS line_product",
        )
    )


def _read_partition(output: Folder, area: str) -> DataFrame:
    partition_path = f"{_FOLDER}/area={area}"
    schema = StructType.fromDDL(_SCHEMAS[area])
    if not output.has(_FOLDER):
        raise FileNotFoundError(f"no tracking log has been loaded into {output.path}")
    if not output.has(partition_path):
        return create_empty_table(output.spark, schema)
    partition_df = output.spark.read.schema(schema).parquet(
        (output / partition_path).path
    )
    return partition_df.filter("outcome IS NOT NULL")

"""Schemas and readers for the source tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

MONEY_TYPE = "decimal(18,2)"


@dataclass(frozen=True)
class TableSpec:
    """A source table's columns and grain (the columns expected to uniquely identify a row)."""

    columns: dict[str, str]
    grain: tuple[str, ...]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


TABLES = {
    "tracks": TableSpec(
        {
            "event_date": "date",
            "site": "string",
            "usr": "struct<user_id:bigint>",
            "path": "string",
            "event_data": "string",
            "loaded_ts": "timestamp_ntz",
        },
        grain=("usr.user_id", "site", "event_date", "path"),
    ),
    "card_clicks": TableSpec(
        {
            "cust_id": "bigint",
            "site": "string",
            "click_date": "date",
            "card_key": "string",
            "loaded_ts": "timestamp_ntz",
        },
        grain=("cust_id", "site", "click_date", "card_key"),
    ),
    "nav_steps": TableSpec(
        {
            "cust_id": "string",
            "site": "string",
            "nav_date": "date",
            "step": "int",
            "path": "string",
            "loaded_ts": "timestamp_ntz",
        },
        grain=("cust_id", "site", "nav_date", "path"),
    ),
    "offers": TableSpec(
        {
            "offer_id": "bigint",
            "cust_id": "bigint",
            "site": "string",
            "product": "string",
            "created_date": "date",
            "category": "string",
            "amount_lc": MONEY_TYPE,
            "amount_usd": MONEY_TYPE,
            "is_duplicate": "int",
            "user_status": "string",
            "status": "string",
            "expiry_date": "date",
            "finished_date": "date",
        },
        grain=("offer_id",),
    ),
    "credits": TableSpec(
        {
            "credit_id": "bigint",
            "offer_id": "bigint",
            "cust_id": "bigint",
            "site": "string",
            "product": "string",
            "created_date": "date",
            "amount_lc": MONEY_TYPE,
            "amount_usd": MONEY_TYPE,
            "first_credit": "int",
            "status": "string",
            "product_code": "string",
            "old_credit_id": "bigint",
            "renewal_site": "string",
            "additional_lc": MONEY_TYPE,
        },
        grain=("credit_id",),
    ),
    "seller_segments": TableSpec(
        {
            "cust_id": "bigint",
            "site": "string",
            "month_id": "int",
            "segment": "string",
            "cust_type": "string",
        },
        grain=("cust_id", "site", "month_id"),
    ),
    "seller_units": TableSpec(
        {"cust_id": "bigint", "site": "string", "month_id": "int", "unit": "string"},
        grain=("cust_id", "site", "month_id"),
    ),
    "entities": TableSpec(
        {
            "cust_id": "bigint",
            "entity_type": "string",
            "card_accounts": "array<struct<site:string,created_date:date>>",
        },
        grain=("cust_id",),
    ),
    "fx_rates": TableSpec(
        {"site": "string", "rate_date": "date", "rate": "decimal(18,6)"},
        grain=("site", "rate_date"),
    ),
    "debt_history": TableSpec(
        {"cust_id": "bigint", "snapshot_ts": "timestamp_ntz", "balance_lc": MONEY_TYPE},
        grain=("cust_id", "snapshot_ts"),
    ),
    "offer_versions": TableSpec(
        {
            "offer_id": "bigint",
            "cust_id": "bigint",
            "site": "string",
            "valid_from": "date",
            "valid_to": "date",
            "status": "string",
            "amount_lc": MONEY_TYPE,
            "product_type": "int",
        },
        grain=("offer_id", "valid_from"),
    ),
    "card_purchases": TableSpec(
        {
            "cust_id": "bigint",
            "site": "string",
            "purchase_ts": "timestamp_ntz",
            "amount_lc": MONEY_TYPE,
            "status": "string",
        },
        grain=("cust_id", "site", "purchase_ts"),
    ),
}
# Data from the card's randomised holdout trial. Not an input to the daily refresh.
TRIAL_TABLES = {
    "card_holdout": TableSpec(
        {
            "cust_id": "bigint",
            "site": "string",
            "withheld": "boolean",
            "product": "string",
            "created_date": "date",
            "amount_usd": MONEY_TYPE,
            "user_status": "string",
            "segment": "string",
            "entity_type": "string",
            "prior_view_days": "int",
            "view_date": "date",
            "credit_date": "date",
        },
        grain=("cust_id",),
    )
}
ALL_TABLES = TABLES | TRIAL_TABLES


def get_table_path(source_dir: str, name: str) -> str:
    """Return a source table's path, which may be a single Parquet file or a directory."""
    return f"{source_dir}/{name}.parquet"


class Sources:
    """Source tables by name, e.g. ``sources["offers"]``. Each is opened lazily on first access."""

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> Sources:
        """Read Parquet tables from ``source_dir`` using their declared schemas."""

        def open_table(name: str) -> DataFrame:
            return spark.read.schema(ALL_TABLES[name].schema).parquet(
                get_table_path(source_dir, name)
            )

        return cls(spark, open_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Sources:
        """Read tables or views from a catalog database, selecting only their declared columns."""

        def open_table(name: str) -> DataFrame:
            return spark.table(f"{database}.{name}").select(*ALL_TABLES[name].columns)

        return cls(spark, open_table)

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy with the given tables overridden by static or streaming DataFrames."""
        return Sources(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

"""JSON snapshots of the four cubes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendfunnel.functions.labels import month_name
from lendfunnel.sources.folders import Folder
from lendfunnel.sources.sinks import is_write_complete, replacing

MONTHLY = "monthly_cube"
EXPOSURE = "exposure_cube"
COHORT = "cohort_cube"
UNIVERSE = "universe_cube"


@dataclass(frozen=True)
class SnapshotLayout:
    """Schema and sort order of a cube snapshot."""

    schema: str
    order: tuple[str, ...]


_CELL_SCHEMA = (
    "site string, month date, product string, segment string, unit string, stage string,"
    " step int, path string"
)
_CELL_SORT_COLUMNS = ("site", "month", "product", "segment", "unit", "stage")
_MEASURES_SCHEMA = (
    "offered bigint, offer_lc bigint, offer_usd bigint,"
    " originated bigint, credit_lc bigint, credit_usd bigint"
)

CUBE_LAYOUTS = {
    MONTHLY: SnapshotLayout(
        f"{_CELL_SCHEMA}, user_status string, {_MEASURES_SCHEMA}", _CELL_SORT_COLUMNS
    ),
    EXPOSURE: SnapshotLayout(
        "site string, month date, product string, views_all bigint, views bigint, clicks bigint",
        ("site", "month", "product"),
    ),
    COHORT: SnapshotLayout(
        f"{_CELL_SCHEMA}, first_credit int, entity_type string, views bigint, clicks bigint, {_MEASURES_SCHEMA}",
        _CELL_SORT_COLUMNS,
    ),
    UNIVERSE: SnapshotLayout(
        "site string, month date, all_offered bigint, all_offer_usd bigint,"
        " all_originated bigint, all_credit_usd bigint",
        ("site", "month"),
    ),
}


class MissingSnapshotError(FileNotFoundError):
    """Raised when a cube snapshot is missing or only partially written."""


def write_snapshot(cube_df: DataFrame, folder: Folder, name: str) -> None:
    """Overwrite a cube snapshot as sorted JSON Lines, keeping nulls and adding ``month_name``."""
    labelled_df = cube_df.selectExpr("*", f"{month_name('month')} AS month_name")
    sorted_df = labelled_df.orderBy(*CUBE_LAYOUTS[name].order)
    replacing(sorted_df).json((folder / name).path, ignoreNullFields=False)


def read_snapshot(folder: Folder, name: str) -> DataFrame:
    """Read a cube snapshot with its declared schema, failing on malformed records."""
    if not is_write_complete(folder / name):
        raise MissingSnapshotError(f"no complete snapshot of {name} in {folder.path}")
    return folder.spark.read.schema(CUBE_LAYOUTS[name].schema).json(
        (folder / name).path, mode="FAILFAST"
    )

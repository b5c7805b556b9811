"""CSV extract of the monthly cube, for analysts to load into a spreadsheet."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.functions.labels import month_name
from lendfunnel.sources.folders import Folder
from lendfunnel.sources.sinks import replacing
from lendfunnel.sources.snapshots import CUBE_LAYOUTS, MONTHLY

EXTRACT_NAME = "flat_extract"

# Escape quotes by doubling them, as spreadsheets expect, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(monthly_cube: DataFrame, folder: Folder) -> None:
    """Overwrite the extract with a header, the cube's columns and ``month_name``.

    Nulls are written as empty fields.
    """
    extract_df = monthly_cube.selectExpr("*", f"{month_name('month')} AS month_name")
    replacing(extract_df.orderBy(*CUBE_LAYOUTS[MONTHLY].order)).csv(
        (folder / EXTRACT_NAME).path, nullValue="", emptyValue="", **_CSV_OPTIONS
    )


def read_extract(folder: Folder) -> DataFrame:
    """Read the extract using the cube's schema. Empty fields are read as null."""
    return folder.spark.read.schema(
        f"{CUBE_LAYOUTS[MONTHLY].schema}, month_name string"
    ).csv(
        (folder / EXTRACT_NAME).path,
        multiLine=True,
        lineSep="\n",
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )

"""I/O helpers for reports and the flat extract.

Each writer takes an output folder and overwrites only its own subfolder, never the folder itself.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from lendfunnel.functions.expressions import literal
from lendfunnel.sources.folders import Folder


def replacing(rows: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that emits ``_SUCCESS`` regardless of cluster defaults."""
    return rows.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def is_write_complete(folder: Folder) -> bool:
    """Return whether the last write to a folder completed, based on its ``_SUCCESS`` marker."""
    return folder.has("_SUCCESS")


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema, for tables that have no data yet."""
    return spark.sql(
        f"SELECT inline(CAST(NULL AS ARRAY<{schema.simpleString()}>)) LIMIT 0"
    )


def write_report(
    report_df: DataFrame, folder: Folder, name: str, refreshed_at: datetime
) -> None:
    """Overwrite a Parquet report, adding a ``refreshed_at`` timestamp column."""
    output_df = report_df.selectExpr("*", f"{literal(refreshed_at)} AS refreshed_at")
    replacing(output_df).parquet((folder / name).path)


def read_report(
    folder: Folder, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet report, limited to the columns in ``schema`` if one is given."""
    reader = folder.spark.read.schema(schema) if schema else folder.spark.read
    return reader.parquet((folder / name).path)

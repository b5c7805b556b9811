"""Read source tables as file streams."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendfunnel.runtime import run_concurrently
from lendfunnel.sources.folders import Folder
from lendfunnel.sources.sinks import is_write_complete, replacing
from lendfunnel.sources.tables import TABLES, Sources, get_table_path

# Split very large tables into extra micro-batches to limit reprocessing after a failure.
MAX_FILES_PER_BATCH = 10_000
# Keep staged files small enough for many tasks to process a micro-batch in parallel.
MAX_ROWS_PER_FILE = 250_000


def open_live_sources(
    spark: SparkSession,
    source_dir: str,
    streaming_tables: Sequence[str],
    max_files: int | None = None,
) -> Sources:
    """Open the sources, streaming new files from the directories of ``streaming_tables``."""
    streams = {
        name: _read_stream(spark, name, get_table_path(source_dir, name), max_files)
        for name in streaming_tables
    }
    return Sources.from_folder(spark, source_dir).replacing(**streams)


def open_backfill_sources(
    source_dir: str,
    streaming_tables: Sequence[str],
    work_folder: Folder,
    num_batches: int = 3,
) -> Sources:
    """Open the sources, replaying existing data in ``streaming_tables`` over several micro-batches.

    Directories are streamed in place, so the next call picks up files added later. A file stream
    cannot read a single file, so its rows are copied unchanged into part files under
    ``work_folder``. If that file later changes or becomes a directory, resuming fails because new
    rows cannot be distinguished from those already processed.
    """
    spark = work_folder.spark
    static_sources = Sources.from_folder(spark, source_dir)

    def open_stream(name: str) -> DataFrame:
        path = get_table_path(source_dir, name)
        files = static_sources[name].inputFiles()
        file_version = Folder(spark, path).file_version()
        (work_folder / "sources" / name).pin_settings(
            {"source path": path, "source file": file_version}
        )
        if file_version:
            staging_folder = work_folder / "backfill" / name
            if not is_write_complete(staging_folder):
                rows_per_file = min(
                    math.ceil(static_sources[name].count() / num_batches),
                    MAX_ROWS_PER_FILE,
                )
                writer = replacing(static_sources[name]).option(
                    "maxRecordsPerFile", rows_per_file
                )
                writer.parquet(staging_folder.path)
            path = staging_folder.path
            files = [n for n in staging_folder.names() if n.endswith(".parquet")]
        files_per_batch = min(max(len(files) // num_batches, 1), MAX_FILES_PER_BATCH)
        return _read_stream(spark, name, path, files_per_batch)

    return static_sources.replacing(
        **dict(
            zip(
                streaming_tables, run_concurrently(spark, open_stream, streaming_tables)
            )
        )
    )


def _read_stream(
    spark: SparkSession, name: str, path: str, max_files: int | None
) -> DataFrame:
    # Include old files: by default, Spark skips any more than a week older than the newest.
    reader = spark.readStream.schema(TABLES[name].schema).option("maxFileAge", "3650d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)

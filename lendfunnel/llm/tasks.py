"""Helpers for running NumPy and Arrow code inside Spark tasks, in batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendfunnel.runtime import create_scratch_folder

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, object]

BATCH_BYTES = 1 << 20

_ARCHIVE_NAME = "lendfunnel-tasks.zip"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func``, which yields dicts of lists or arrays, to each partition's Arrow batches."""
    _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for result in func(batches):
            yield pa.RecordBatch.from_pydict(result, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on every executor, including executors added later.

    Does nothing if the library was submitted as an archive, since Spark already distributes it.
    """
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(
        file.endswith(_ARCHIVE_NAME) for file in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    folder = create_scratch_folder(spark, "library")
    folder.add_file(_ARCHIVE_NAME, buffer.getvalue())
    sc.addPyFile((folder / _ARCHIVE_NAME).path)


def split_batches(
    batches: Batches, column: str = "text", size: int = BATCH_BYTES
) -> Batches:
    """Split batches at row boundaries into about ``size`` bytes or list elements of ``column``."""
    for batch in batches:
        values = batch.column(column)
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for row_slice in iter_weighted_slices(
            length_func(values).fill_null(0).to_numpy(), size
        ):
            yield batch[row_slice]


def iter_key_groups(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Group consecutive rows by an integer key. The caller must bound the size of each group."""

    def iter_key_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            boundaries = [
                0,
                *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(),
                len(keys),
            ]
            yield from (
                (keys[start], batch[start:end]) for start, end in pairwise(boundaries)
            )

    for _, group in groupby(iter_key_slices(), key=itemgetter(0)):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in group])


def iter_weighted_slices(weights: np.ndarray, size: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last item, is below ``size``."""
    prefix_sums = lengths_to_offsets(weights)[:-1]
    starts = np.flatnonzero(np.diff(prefix_sums // size, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(offsets[-1])
    return result


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data``, split at the element ``offsets``."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

"""Store a corpus as a single compressed stream of token ids, with parallel writes and reads.

A token folder contains::

    blocks/        Parquet files in stream order. Each row is one rANS block of whole documents:
                   ``start`` and ``end`` offsets, ``doc_ids``, ``lengths`` and the encoded bytes
    manifest.json  the shared frequency table and the totals; written last as the success marker

Parquet is only the container format. It makes the files splittable on any storage system, lets
Spark commit each file exactly once, and lets readers skip to a range of the stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last
from tokenizers import Tokenizer

from lendfunnel.llm.fragments import MAX_TEXT_BYTES_PER_BATCH
from lendfunnel.llm.rans import FrequencyTable, decode_block, encode_block
from lendfunnel.llm.tables import select_texts
from lendfunnel.llm.tasks import (
    Batches,
    Columns,
    to_binary_array,
    split_batches,
    map_batches,
    lengths_to_offsets,
)
from lendfunnel.llm.tokenizing import get_id_limit, text_encoder
from lendfunnel.runtime import create_scratch_folder
from lendfunnel.sources.folders import Folder

_MANIFEST_FILE = "manifest.json"
_INDEX_SCHEMA = "start long, end long, doc_ids array<long>, lengths array<long>"
_RAW_BLOCK_SCHEMA = (
    f"shard int, {_INDEX_SCHEMA}, packed binary, used array<int>, counts array<long>"
)
_ENCODED_BLOCK_SCHEMA = f"{_INDEX_SCHEMA}, block binary"
# Rows are megabytes in size, so use small row groups to limit write buffers and read batches.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    block_text_bytes: int = MAX_TEXT_BYTES_PER_BATCH,
) -> None:
    """Tokenize full texts, append ``end_id`` to each, and write them in ascending ``doc_id`` order.

    ``path`` must not already contain a token folder. Null and empty texts are stored as just
    ``end_id``. Duplicate rows are kept, ties on id are ordered by text, and null ids sort last.
    Empty input produces a valid empty folder. A special token that appears literally in a text is
    encoded as its id, as defined by the tokenizer. Texts are shuffled and tokenized only once, and
    the frequency table counts every token. Only ``doc_id`` and ``text`` are read.
    """
    spark = documents.sparkSession
    folder = Folder(spark, path)
    if folder.has("blocks"):
        raise FileExistsError(f"{path} already holds token files")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    id_limit = max(get_id_limit(Tokenizer.from_str(definition)), end_id + 1)
    id_type = np.min_scalar_type(id_limit).newbyteorder("<")

    sort_key = asc_nulls_last("doc_id")
    sorted_texts = (
        select_texts(documents)
        .repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key, "text")
    )
    tokenize = partial(_build_raw_blocks, definition, end_id, id_type, block_text_bytes)
    staging_path = (create_scratch_folder(spark, "tokens") / "drafts").path
    writer = map_batches(sorted_texts, tokenize, _RAW_BLOCK_SCHEMA).write.options(
        **_LARGE_ROW_PARQUET_OPTIONS
    )
    writer.parquet(staging_path, compression="zstd")
    raw_blocks = spark.read.schema(_RAW_BLOCK_SCHEMA).parquet(staging_path)

    table = FrequencyTable.from_counts(_count_token_ids(raw_blocks, id_limit))
    # Collects one row per range partition, regardless of the number of documents.
    shard_sizes = sorted(raw_blocks.groupBy("shard").agg(F.max("end")).collect())
    shard_ends = list(accumulate(size for _, size in shard_sizes))
    shard_starts = dict(zip((shard for shard, _ in shard_sizes), [0, *shard_ends]))
    encode = partial(_encode_blocks, table, id_type, shard_starts)
    (
        map_batches(
            raw_blocks.drop("used", "counts"),
            encode,
            f"shard string, {_ENCODED_BLOCK_SCHEMA}",
        )
        .sortWithinPartitions("shard", "start")
        .write.options(**_LARGE_ROW_PARQUET_OPTIONS)
        .parquet((folder / "blocks").path, partitionBy="shard", compression="none")
    )
    manifest = {"n_tokens": max(shard_ends, default=0), "end_id": end_id}
    folder.add_record(
        _MANIFEST_FILE, manifest | {"frequencies": table.frequencies.tolist()}
    )


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read the documents whose start offset in the token stream is in ``[start, stop)``.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids``, packed as little-endian unsigned 32-bit
    integers. A corrupt block raises ``CorruptBlockError`` instead of returning incorrect ids.
    """
    folder = Folder(spark, path)
    manifest = folder.read_record(_MANIFEST_FILE)
    stop = manifest["n_tokens"] if stop is None else stop
    blocks = spark.read.schema(_ENCODED_BLOCK_SCHEMA).parquet((folder / "blocks").path)
    return map_batches(
        blocks.filter(f"end > {start} AND start < {stop}"),
        partial(
            _decode_blocks,
            FrequencyTable(np.array(manifest["frequencies"])),
            start,
            stop,
        ),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _build_raw_blocks(
    definition: str, end_id: int, id_type: np.dtype, text_bytes: int, batches: Batches
) -> Iterator[Columns]:
    """Tokenize a partition into uncompressed blocks with id counts and shard-relative offsets."""
    position = 0
    for batch in split_batches(batches, size=text_bytes):
        token_lists = text_encoder(definition)(batch["text"])
        lengths = token_lists.value_lengths().to_numpy()
        ids = np.insert(
            token_lists.flatten().to_numpy(), lengths_to_offsets(lengths)[1:], end_id
        )
        counts = np.bincount(ids)
        used_ids = np.flatnonzero(counts)
        yield {
            "shard": [TaskContext.get().partitionId()],
            "start": [position],
            "end": [position + len(ids)],
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "lengths": [lengths.astype(np.int64) + 1],
            "packed": [ids.astype(id_type).tobytes()],
            "used": [used_ids.astype(np.int32)],
            "counts": [counts[used_ids]],
        }
        position += len(ids)


def _count_token_ids(raw_blocks: DataFrame, id_limit: int) -> np.ndarray:
    """Count occurrences of each token id. The collected result is bounded by the vocabulary size."""
    totals = (
        raw_blocks.selectExpr("inline(arrays_zip(used, counts))")
        .groupBy("used")
        .sum("counts")
    )
    counts = np.zeros(id_limit, np.int64)
    for token_id, count in totals.collect():
        counts[token_id] = count
    return counts


def _encode_blocks(
    table: FrequencyTable,
    id_type: np.dtype,
    shard_starts: dict[int, int],
    batches: Batches,
) -> Iterator[Columns]:
    text_encoder.cache_clear()  # Free the tokenizer and its word cache on reused workers.
    for batch in split_batches(batches, "packed"):
        shards = batch["shard"].to_pylist()
        shard_offsets = np.array([shard_starts[shard] for shard in shards])
        yield {
            "shard": [f"{shard:07d}" for shard in shards],
            "start": shard_offsets + batch["start"].to_numpy(),
            "end": shard_offsets + batch["end"].to_numpy(),
            "doc_ids": batch["doc_ids"],
            "lengths": batch["lengths"],
            "block": [
                encode_block(np.frombuffer(packed.as_buffer(), id_type), table)
                for packed in batch["packed"]
            ],
        }


def _decode_blocks(
    table: FrequencyTable, start: int, stop: int, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        for row in batch.to_struct_array():
            block_start = row["start"].as_py()
            offsets = lengths_to_offsets(row["lengths"].values.to_numpy())
            start_index, end_index = np.searchsorted(
                block_start + offsets[:-1], [start, stop]
            ).tolist()
            offsets = offsets[start_index : end_index + 1]
            ids = decode_block(row["block"].as_py(), table, offsets[0], offsets[-1])
            yield {
                "doc_id": row["doc_ids"].values[start_index:end_index],
                "start": block_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids.astype("<u4"), offsets - offsets[0]),
            }

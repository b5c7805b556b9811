"""Search an index without shuffling it, by broadcasting the queries in blocks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lendfunnel.llm.tasks import Batches, Columns, map_batches
from lendfunnel.runtime import checkpointed

BLOCK_BYTES = 32 << 20

SearchFunction = Callable[[pa.Table, Batches], Iterable[Columns]]


def search_in_blocks(
    index: DataFrame,
    queries: DataFrame,
    search: SearchFunction,
    schema: str,
    query_bytes_expr: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run ``search`` on every pair of query block and index partition, and union the results.

    ``query_bytes_expr`` is a SQL expression for the memory one query needs in a task. Its sum
    determines the number of blocks, and queries are hash-partitioned on their unique ``query_id``
    into blocks of about ``block_bytes``. Blocks are broadcast one at a time, so the index is
    scanned once per block and is never shuffled or copied.
    """
    queries = checkpointed(queries)
    (total_bytes,) = queries.selectExpr(f"coalesce(sum({query_bytes_expr}), 0)").first()
    num_blocks = math.ceil(total_bytes / block_bytes)

    def run_block(block_id: int) -> DataFrame:
        block_queries = queries.filter(
            f"pmod(xxhash64(query_id), {num_blocks}) = {block_id}"
        )
        block = index.sparkSession.sparkContext.broadcast(block_queries.toArrow())
        try:
            return checkpointed(
                map_batches(index, partial(_search_block, search, block), schema)
            )
        finally:
            block.unpersist()

    empty_df = index.sparkSession.createDataFrame([], schema).limit(0)
    return reduce(DataFrame.union, map(run_block, range(num_blocks)), empty_df)


def _search_block(
    search: SearchFunction, block: Broadcast, batches: Batches
) -> Iterable[Columns]:
    return search(block.value, batches) if len(block.value) else []

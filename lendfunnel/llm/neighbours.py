"""Approximate nearest neighbour search by cosine similarity, using a distributed kd-tree.

The top levels of the tree are fitted on a sample and partition the projected space into cells. Each
vector is shuffled once, to its cell, and oversized cells are split into shards. Shards stay in
place while blocks of queries are sent to them, and a task builds the subtree for each shard.

A query first searches its home shard, which is in its own cell. The stopping test then yields a
radius, and only the other shards within it are searched. See ``projected_search`` for the test.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lendfunnel.llm.blocks import BLOCK_BYTES, search_in_blocks
from lendfunnel.llm.kdtree import KdTree
from lendfunnel.llm.projected_search import (
    PROJECTED_DIMENSIONS,
    ProjectedKnnSearch,
    ProjectedVectors,
    chi_square_quantile,
    stopping_radius,
)
from lendfunnel.llm.tables import MAX_BROADCAST_KEYS, materialize_join_side
from lendfunnel.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    to_list_array,
    map_batches,
    iter_key_groups,
)
from lendfunnel.operators.grouping import summarize
from lendfunnel.runtime import checkpointed

CONFIDENCE = 0.97
SHARD_ROWS = 8192
QUERIES_AT_ONCE = 2048
WAVE_GROWTH = 32
SAMPLE_ROWS = 200_000

_CELL_KEYS = ["length", "cell"]
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    confidence: float = CONFIDENCE,
    shard_rows: int = SHARD_ROWS,
    sample_rows: int = SAMPLE_ROWS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the k nearest neighbours of each query by cosine similarity.

    Both inputs need ``vec_id`` and ``embedding``; other columns are never read. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and the cosine ``score``, and is empty if either
    input is empty.

    Each true neighbour is found with probability at least ``confidence``. Ties are broken by the
    smaller id, and a query never matches its own id. A query gets fewer than k rows if there are
    too few candidates of the same dimension. Rows with a null id or a null, zero or non-finite
    vector are dropped. Duplicate ids are resolved by keeping the minimum embedding.
    """
    quantile = chi_square_quantile(confidence)
    n_rows, n_ids = vectors.selectExpr(
        "count(vec_id)", "count(DISTINCT bigint(vec_id))"
    ).first()
    vectors, queries = _filter_valid_vectors(vectors), _deduplicate_vectors(
        _filter_valid_vectors(queries)
    )
    top = _fit_partition_tree(
        vectors, shard_rows, one_in=max(math.ceil(n_rows / sample_rows), 1)
    )
    if (
        n_ids < n_rows
    ):  # Skip the deduplication shuffle when the ids are already unique.
        vectors = _deduplicate_vectors(vectors)
    # Checkpoint, since rounding on another machine could move a boundary vector to another cell.
    vectors = checkpointed(_assign_cells(vectors, top))
    shard_counts = summarize(
        vectors, _CELL_KEYS, shards=f"int(ceil(count(*) / {shard_rows}))"
    )
    cells = materialize_join_side(shard_counts, MAX_BROADCAST_KEYS)
    shard_expr = (
        f"xxhash64({', '.join(_CELL_KEYS)}, pmod(hash(vec_id), shards)) AS shard"
    )
    index, queries = (
        df.join(cells, _CELL_KEYS, "left").selectExpr(
            shard_expr, "cell", "vec_id", "embedding"
        )
        for df in (vectors, _assign_cells(queries, top))
    )
    index = checkpointed(index.repartition("shard").sortWithinPartitions("shard"))
    queries = checkpointed(
        queries.selectExpr("vec_id AS query_id", "embedding", "shard AS home")
    )

    def run_search(shards: DataFrame, query_df: DataFrame, at_home: bool) -> DataFrame:
        search = partial(_search_shards, top, k, quantile, at_home)
        size_expr = f"8 * (3 * size(embedding) + {PROJECTED_DIMENSIONS + 2 * k})"
        return search_in_blocks(
            shards, query_df, search, _RESULT_SCHEMA, size_expr, block_bytes
        )

    top_k = _rank_top_k(
        run_search(index, queries.selectExpr("*", "double(NULL) AS floor"), True), k
    )
    for round_filter in _build_shard_round_filters(math.ceil(n_rows / shard_rows)):
        top_k = checkpointed(top_k)
        min_scores = top_k.filter(f"rank = {k}").selectExpr(
            "query_id", "score AS floor"
        )
        candidates = run_search(
            index.filter(round_filter),
            queries.join(min_scores, "query_id", "left"),
            False,
        )
        top_k = _rank_top_k(top_k.drop("rank").union(candidates), k)
    return top_k


def _build_shard_round_filters(shards: int) -> list[str]:
    """Return SQL predicates that randomly split the shards into geometrically growing rounds.

    Score thresholds are raised after each round, so the number of rows a round returns is roughly
    independent of the index size.
    """
    moduli = [
        WAVE_GROWTH**n for n in range(1, shards.bit_length()) if WAVE_GROWTH**n < shards
    ]
    level_expr = " + ".join(f"int(shard % {modulus} = 0)" for modulus in moduli) or "0"
    return [f"{level_expr} = {n}" for n in reversed(range(len(moduli) + 1))]


def _rank_top_k(found: DataFrame, k: int) -> DataFrame:
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return found.selectExpr("query_id", rank, "vec_id", "score").filter(f"rank <= {k}")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Unlike higher-order functions, these support codegen. The NaN check returns null for an array
    # with a null element, so those rows are dropped too.
    has_no_nan = "NOT array_contains(embedding, float('NaN'))"
    max_abs = "greatest(array_max(embedding), -array_min(embedding))"
    return vectors.selectExpr("bigint(vec_id)", "embedding").filter(
        f"vec_id IS NOT NULL AND {has_no_nan} AND {max_abs} > 0 AND {max_abs} < double('Infinity')"
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return summarize(vectors, ["vec_id"], embedding="min(embedding)")


def _fit_partition_tree(vectors: DataFrame, shard_rows: int, one_in: int) -> KdTree:
    """Fit a kd-tree with about one shard per leaf on a 1/``one_in`` sample of the projections."""

    def project(batches: Batches) -> Iterator[Columns]:
        for _, group in _group_by_dimension(batches):
            offsets = np.arange(len(group.ids) + 1) * PROJECTED_DIMENSIONS
            yield {"point": to_list_array(group.projected.ravel(), offsets)}

    sample = vectors.filter(f"pmod(xxhash64(vec_id), {one_in}) = 0")
    points = map_batches(sample, project, "point array<double>").toArrow()["point"]
    matrix = (
        points.combine_chunks().flatten().to_numpy().reshape(-1, PROJECTED_DIMENSIONS)
    )
    return KdTree(matrix, max(shard_rows // one_in, 1))


def _assign_cells(vectors: DataFrame, top: KdTree) -> DataFrame:
    """Add each vector's dimension (``length``) and kd-tree leaf (``cell``)."""

    def assign_batches(batches: Batches) -> Iterator[Columns]:
        for rows, group in _group_by_dimension(batches):
            cells = top.leaf_of(group.projected)
            yield {"vec_id": group.ids, "embedding": rows["embedding"], "cell": cells}

    schema = f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}, cell long"
    return map_batches(vectors, assign_batches, schema).selectExpr(
        "*", "size(embedding) AS length"
    )


class _QueryBlock:
    """Queries of the same dimension and their running top-k results over one task's shards."""

    def __init__(self, rows: pa.Table, k: int, quantile: float) -> None:
        self.homes = rows["home"].to_numpy()
        self._vectors = _vectors(rows, "query_id")
        self._quantile = quantile
        self._floors = rows["floor"].fill_null(-np.inf).to_numpy()
        self._cosines = np.full((len(rows), k), -np.inf)
        self._ids = np.zeros((len(rows), k), np.int64)

    def reach(self, top: KdTree, cell: int) -> np.ndarray:
        """Return a mask of the queries whose stopping radius intersects ``cell``."""
        radii = stopping_radius(
            np.maximum(self._floors, self._cosines[:, -1]), self._quantile
        )
        return top.squared_distances(cell, self._vectors.projected) <= radii

    def visit(self, shard: pa.Table, query_idx: np.ndarray) -> None:
        """Search ``shard`` for the queries at ``query_idx`` and update their top-k results."""
        k = self._ids.shape[1]
        points = _vectors(shard).without_surplus_copies(k + 1)
        for chunk in np.array_split(
            query_idx, math.ceil(len(query_idx) / QUERIES_AT_ONCE)
        ):
            search = ProjectedKnnSearch(
                points, self._vectors.take(chunk), k, self._quantile
            )
            search.cosines, search.ids = self._cosines[chunk], self._ids[chunk]
            search.run(self._floors[chunk])
            self._cosines[chunk], self._ids[chunk] = search.cosines, search.ids

    def found(self) -> Columns:
        """Return one row per query and neighbour found so far."""
        valid = np.isfinite(self._cosines)
        query_ids = self._vectors.ids[valid.nonzero()[0]]
        return {
            "query_id": query_ids,
            "vec_id": self._ids[valid],
            "score": self._cosines[valid],
        }


def _search_shards(
    top: KdTree,
    k: int,
    quantile: float,
    at_home: bool,
    queries: pa.Table,
    batches: Batches,
) -> Iterator[Columns]:
    """Search each query's home shard if ``at_home``, or else all other shards within its radius."""
    dims = pc.list_value_length(queries["embedding"]).to_numpy()
    blocks = {
        n: _QueryBlock(queries.filter(dims == n), k, quantile) for n in np.unique(dims)
    }
    for shard in iter_key_groups(batches, "shard"):
        if block := blocks.get(len(shard["embedding"][0])):
            query_mask = block.homes == shard["shard"][0].as_py()
            if not at_home:
                query_mask = ~query_mask & block.reach(top, shard["cell"][0].as_py())
            if query_mask.any():
                block.visit(shard, np.flatnonzero(query_mask))
    return (block.found() for block in blocks.values())


def _group_by_dimension(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, ProjectedVectors]]:
    for batch in split_batches(batches, "embedding"):
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            yield rows, _vectors(pa.table(rows))


def _vectors(rows: pa.Table, key: str = "vec_id") -> ProjectedVectors:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return ProjectedVectors(rows[key].to_numpy(), values.reshape(len(rows), -1))

"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from lendfunnel.llm import blocks, neighbours, queries
from lendfunnel.llm.kdtree import KdTree
from lendfunnel.llm.neighbours import find_nearest_neighbours
from lendfunnel.llm.projected_search import (
    ProjectedKnnSearch,
    ProjectedVectors,
    chi_square_quantile,
)
from lendfunnel.llm.tables import read_table
from lendfunnel.runtime import checkpointed
from tests.comparing import rows
from tests.llm.corpus import table


def embeddings(spark, records):
    return table(spark, "vec_id long, embedding array<double>", records)


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((100, 32))
    return centres[rng.integers(100, size=count)] + 0.1 * rng.standard_normal(
        (count, 32)
    )


def compute_recall(results, vectors, query_ids):
    """Return recall@5, after asserting that all scores and ranks are correct."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -2)
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        abs(score - cosines[query_id, neighbour_id]) < 1e-12
        for query_id, _, neighbour_id, score in results
    )
    kth_scores = np.sort(cosines)[:, -5]
    return np.mean(
        [score >= kth_scores[query_id] - 1e-12 for query_id, _, _, score in results]
    )


def test_chi_square_quantile_matches_reference_value():
    assert chi_square_quantile(0.95) == pytest.approx(21.026, abs=1e-3)


def test_range_search_visits_all_points_within_radius():
    points = np.random.default_rng(1).integers(9, size=(2000, 3)).astype(float)
    tree = KdTree(points, 16)
    radii = np.arange(50.0) % 5
    visited = np.zeros((50, len(points)), bool)
    for leaf, query_indices in tree.leaves_within(points[:50], radii):
        visited[np.ix_(query_indices, tree.leaves[leaf])] = True
    assert visited[
        ((points[:50, None] - points) ** 2).sum(axis=2) <= radii[:, None]
    ].all()
    assert visited.mean() < 0.2


def test_early_termination_skips_most_clustered_points():
    values = make_clustered_vectors(5000)
    points = ProjectedVectors(np.arange(5000), values)
    query_points = ProjectedVectors(np.arange(50), values[:50])
    search = ProjectedKnnSearch(points, query_points, 5, chi_square_quantile(0.97)).run(
        np.full(50, -np.inf)
    )
    assert search.verified < 0.02 * 50 * 5000


def test_shard_search_applies_inclusive_score_lower_bound():
    values = np.random.default_rng(1).standard_normal((1000, 32))
    points = ProjectedVectors(np.arange(1000), values)
    query_points = ProjectedVectors(np.arange(20), values[:20])
    unbounded = ProjectedKnnSearch(points, query_points, 5, quantile=1000).run(
        np.full(20, -np.inf)
    )
    bounded = ProjectedKnnSearch(points, query_points, 5, quantile=1000).run(
        unbounded.cosines[:, 1]
    )
    assert (bounded.ids[:, :2] == unbounded.ids[:, :2]).all()
    assert np.isinf(bounded.cosines[:, 2:]).all()


def test_recall_across_many_shards_with_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_AT_ONCE", 40)
    monkeypatch.setattr(neighbours, "WAVE_GROWTH", 3)
    values = make_clustered_vectors(3000)
    values[::3] = values[0]
    vectors_df = embeddings(spark, enumerate(values.tolist()))
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    size_options = {"shard_rows": 200, "sample_rows": 500, "block_bytes": 100_000}
    results = rows(find_nearest_neighbours(vectors_df, queries_df, **size_options))
    assert compute_recall(results, values, range(0, 3000, 10)) >= 0.95
    assert [row[2] for row in results if row[0] in (0, 2970)] == [
        3,
        6,
        9,
        12,
        15,
        0,
        3,
        6,
        9,
        12,
    ]


def test_checkpointed_rows_scale_linearly_for_unprunable_vectors(spark, monkeypatch):
    def checkpoint_and_count(df):
        checkpointed_df = checkpointed(df)
        row_counts[-1] += checkpointed_df.count()
        return checkpointed_df

    row_counts = []
    for module in neighbours, blocks:
        monkeypatch.setattr(module, "checkpointed", checkpoint_and_count)
    for count in 400, 3200:
        values = np.random.default_rng(1).standard_normal((count, 64))
        vectors_df = embeddings(spark, enumerate(values.tolist()))
        row_counts.append(0)
        result_df = find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 10 = 0"), shard_rows=100
        )
        assert compute_recall(rows(result_df), values, range(0, count, 10)) >= 0.9
    assert row_counts[1] < 1.2 * 8 * row_counts[0]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [-math.inf, 1]]
    valid_records = [
        (1, [1e300, 0]),
        (2, [-1e-300, 0]),
        (3, [0, 2]),
        (3, [0, 2]),
        (4, [0, -1]),
        (5, [1]),
    ]
    vectors_df = embeddings(
        spark, [*enumerate(invalid_vectors, start=10), *valid_records, (None, [1, 0])]
    )
    results = rows(
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id NOT IN (2, 3, 4)")
        )
    )
    assert results == [(1, 1, 3, 0), (1, 2, 4, 0), (1, 3, 2, -1)]


@pytest.mark.parametrize("number", ["float", "double"])
def test_ignores_invalid_vectors_with_unique_ids(spark, number):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [None, None],
        [None, 1],
        [1, math.nan],
        [1, math.inf],
    ]
    records = enumerate([[0, -1], [0, 3], *invalid_vectors, [-math.inf, 0]])
    vectors_df = table(spark, f"vec_id long, embedding array<{number}>", records)
    assert rows(find_nearest_neighbours(vectors_df, vectors_df)) == [
        (0, 1, 1, -1),
        (1, 1, 0, -1),
    ]


def test_empty_input_returns_no_rows(spark):
    vectors_df = embeddings(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = embeddings(spark, [])
    assert (
        rows(find_nearest_neighbours(empty_df, vectors_df))
        == rows(find_nearest_neighbours(vectors_df, empty_df))
        == []
    )


def test_recall_on_sample_embeddings(spark, large_dir):
    records = rows(read_table(spark, large_dir, "embeddings"), "vec_id", "embedding")
    results = rows(queries.embedding_search(spark, large_dir))
    assert (
        compute_recall(
            results, np.array([v for _, v in records]), range(0, len(records), 50)
        )
        >= 0.95
    )

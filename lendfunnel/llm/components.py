"""Compute connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and even a long chain converges in a logarithmic number of iterations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from lendfunnel.runtime import checkpointed


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges from a ``node`` to a smaller ``parent`` to one edge per node, to its root.

    The root is the smallest node in a component and has no row of its own. Each iteration is
    checkpointed.
    """
    edges = checkpointed(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpointed(_large_star(_small_star(edges)))
    return edges


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a task-local union-find and return the smallest index in each node's component."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    return (
        edges.join(_get_min_parents(edges, "node"), "node")
        .selectExpr("IF(parent = smallest, node, parent) AS node", "smallest AS parent")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    return (
        edges.join(_get_min_parents(edges, "parent"), "parent", "left")
        .selectExpr("node", "coalesce(smallest, parent) AS parent")
        .distinct()
    )


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    # Grouping by a struct forces the join to reshuffle this side, which lets adaptive query
    # execution split the skewed partitions caused by high-degree nodes.
    return (
        edges.groupBy(struct("node").alias("child"))
        .agg(F.min("parent").alias("smallest"))
        .selectExpr(f"child.node AS {join_key}", "smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    return (
        edges.selectExpr("stack(2, node, true, parent, false) AS (member, is_child)")
        .groupBy("member")
        .agg(expr("bool_or(is_child) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )

"""Resolve each node's root in a parent-child hierarchy using pointer doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.operators.grouping import union_by_name, summarize
from lendfunnel.runtime import checkpointed


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Compute ``root``, ``hops`` and ``total`` per node (unique ``id``, ``parent``, ``weight``).

    A node whose parent is null or missing is a root. ``total`` sums the weights from the node up
    to, but not including, its root. All three are null for nodes in, or leading into, a cycle.

    Each iteration doubles the distance traversed by the unresolved nodes, so chains of length n
    take about log2(n) iterations. An iteration checkpoints only the nodes it processed. Many nodes
    may share an ancestor; the lookup is a plain shuffle join, so AQE can split skewed partitions.
    """
    weight_type = dict(nodes.dtypes)["weight"]
    zero = f"CAST(0 AS {weight_type})"
    parents = nodes.selectExpr("id AS parent", "parent IS NULL AS parent_is_root")
    is_orphan = "parent_is_root IS NULL"
    frontier = checkpointed(
        nodes.filter("parent IS NOT NULL")
        .join(parents, "parent", "left")
        .selectExpr(
            "id",
            f"IF({is_orphan}, id, parent) AS ancestor",
            f"IF({is_orphan}, 0L, 1L) AS hops",
            f"IF({is_orphan}, {zero}, weight) AS total",
            "coalesce(parent_is_root, true) AS rooted",
        )
    )
    resolved_dfs: list[DataFrame] = []
    search_depth = 1
    while _has_resolvable_nodes(frontier, search_depth):
        ancestor_lookup = union_by_name(frontier, *resolved_dfs).selectExpr(
            "id AS ancestor", "struct(ancestor, hops, total, rooted) AS next"
        )
        resolved_dfs.append(frontier.filter("rooted"))
        frontier = checkpointed(
            frontier.filter("NOT rooted")
            .join(ancestor_lookup, "ancestor")
            .selectExpr(
                "id",
                "next.ancestor",
                "hops + next.hops AS hops",
                f"CAST(total + next.total AS {weight_type}) AS total",
                "next.rooted",
            )
        )
        search_depth *= 2
    return union_by_name(
        nodes.filter("parent IS NULL").selectExpr(
            "id", "id AS root", "0L AS hops", f"{zero} AS total"
        ),
        union_by_name(frontier, *resolved_dfs).selectExpr(
            "id",
            "IF(rooted, ancestor, NULL) AS root",
            "IF(rooted, hops, NULL) AS hops",
            "IF(rooted, total, NULL) AS total",
        ),
    )


def _has_resolvable_nodes(frontier: DataFrame, search_depth: int) -> bool:
    """Return whether any unresolved node could still reach a root.

    Every node fewer than ``search_depth`` hops from a root is already resolved. A longer chain
    must contain a node at ``search_depth - 1`` hops; if there is none, only cycles remain.
    """
    stats = summarize(
        frontier,
        [],
        unresolved="count_if(NOT rooted)",
        deepest="max(IF(rooted, hops, 0))",
    ).first()
    # Nodes one hop from a root may have been resolved before this iteration.
    return stats.unresolved > 0 and max(stats.deepest, 1) >= search_depth - 1

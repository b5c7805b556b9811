"""Cluster near-duplicate documents by spot signature, using only built-in Spark functions.

Fingerprints are partitioned by length, so any match is in the same or an adjacent partition. Each
partition has an inverted index, prefix-filtered to the rarest signatures of each fingerprint; two
matching fingerprints must share at least one. Candidates are verified by exact Jaccard similarity.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from lendfunnel.llm.components import find_connected_components
from lendfunnel.llm.spot_signatures import (
    DEFAULT_SPOT_CONFIG,
    SpotSignatureConfig,
    jaccard_similarity_sql,
    compute_spot_fingerprints,
)
from lendfunnel.llm.tables import left_join_decisions
from lendfunnel.operators.grouping import summarize
from lendfunnel.runtime import checkpointed

THRESHOLD = 0.8

# Pruning bounds lower the threshold by this much, so rounding errors cannot drop a true match.
_TOLERANCE = 1e-6
_POSTING_LIST_KEYS = ["signature", "partition"]


def match_documents(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    config: SpotSignatureConfig = DEFAULT_SPOT_CONFIG,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component.

    Two documents match if the Jaccard similarity of their fingerprints is at least ``threshold``;
    there are no false negatives. Null texts are treated as empty and match each other. Duplicate
    rows each produce an output row, an id with several texts merges their classes, and rows with a
    null id are dropped. Empty input returns no rows. Only ``doc_id`` and ``text`` are read.
    """
    if not _TOLERANCE < threshold <= 1:
        raise ValueError("the threshold must be above 0, and at most 1")
    fingerprints = checkpointed(
        compute_spot_fingerprints(
            documents.filter("doc_id IS NOT NULL"), config
        ).selectExpr(
            "monotonically_increasing_id() AS print_id", "doc_id AS node", "fingerprint"
        )
    )
    duplicates = checkpointed(_link_duplicate_fingerprints(fingerprints))
    deduplicated = left_join_decisions(
        fingerprints, duplicates.drop("node"), "print_id"
    ).filter("parent IS NULL")
    flagged = left_join_decisions(
        fingerprints, filter_match_candidates(deduplicated, threshold), "print_id"
    )
    candidates = checkpointed(
        flagged.filter("spare IS NOT NULL").select(fingerprints.columns)
    )
    index = checkpointed(build_pruned_index(candidates, threshold))

    # Comparing each entry with the first in its posting list connects most near duplicates. The
    # second pass then only compares pairs in a posting list that are still in different classes.
    duplicate_edges = duplicates.select("node", "parent").filter("node <> parent")
    components = find_connected_components(
        duplicate_edges.union(
            _links(_pair_with_first_entry(index), candidates, threshold)
        )
    )
    cross_class_pairs = _pair_across_classes(_add_class_ids(index, components))
    components = find_connected_components(
        components.union(_links(cross_class_pairs, candidates, threshold))
    )
    return _add_class_ids(fingerprints.select("node"), components).selectExpr(
        "node AS doc_id", "class_id"
    )


def filter_match_candidates(fingerprints: DataFrame, threshold: float) -> DataFrame:
    """Return each ``print_id`` with enough shared signatures to match, and its ``spare`` count.

    A signature unique to one fingerprint lowers its similarity to all others, which prunes most
    fingerprints entirely. The count aggregation also returns that fingerprint's id, avoiding a
    join back to the postings.
    """
    postings = fingerprints.selectExpr("print_id", "explode(fingerprint) AS signature")
    signature_counts = summarize(
        postings, ["signature"], holders="count(*)", print_id="min(print_id)"
    )
    unique_penalties = signature_counts.filter("holders = 1").selectExpr(
        "print_id", "-1L AS spare"
    )
    min_overlap = f"ceil({threshold - _TOLERANCE}D * size(fingerprint))"
    mismatch_budgets = fingerprints.selectExpr(
        "print_id", f"size(fingerprint) - {min_overlap} AS spare"
    )
    return summarize(
        mismatch_budgets.union(unique_penalties), ["print_id"], spare="sum(spare)"
    ).filter("spare >= 0")


def build_pruned_index(fingerprints: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index of ``node`` and ``entry``, keyed by ``signature`` and ``partition``.

    Uses prefix filtering: signatures are sorted by ascending frequency, and a fingerprint is
    indexed under its first ones until the remainder (``left``) could not reach the threshold alone.
    Signatures unique to one fingerprint are not indexed. Each entry is written to the partition for
    its ``length`` (``at_home`` is true) and replicated to the next shorter partition.
    """
    relaxed_threshold = threshold - _TOLERANCE
    postings = fingerprints.selectExpr(
        "print_id",
        "node",
        "size(fingerprint) AS length",
        "explode(fingerprint) AS signature",
    )
    # Grouping by a struct makes the join shuffle both sides, so Spark can split a skewed signature.
    signature_counts = summarize(
        postings, ["struct(signature) AS key"], holders="count(*)"
    )
    sorted_signatures = summarize(
        postings.join(
            signature_counts.filter("holders > 1").select("key.*", "holders"),
            "signature",
        ),
        ["print_id", "node", "length"],
        shared="sort_array(collect_list(struct(holders, signature))).signature",
    )
    prefix_length = (
        f"greatest(size(shared) - int(ceil({relaxed_threshold}D * length)) + 1, 0)"
    )
    length_partition = f"int(floor(ln(length) / {-math.log(relaxed_threshold)}D))"
    return (
        sorted_signatures.selectExpr(
            "* EXCEPT (shared)",
            "size(shared) AS shared_length",
            f"posexplode(slice(shared, 1, {prefix_length})) AS (place, signature)",
        )
        .selectExpr(
            "*",
            "shared_length - place AS left",
            "explode(array(true, false)) AS at_home",
        )
        .selectExpr(
            "signature",
            f"{length_partition} - IF(at_home, 0, 1) AS partition",
            "node",
            "struct(node, print_id, length, left, at_home) AS entry",
        )
    )


def _link_duplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return each fingerprint's duplicate rows, with its first row's ``node`` as ``parent``."""
    # Use two hashes, because a single 64-bit hash would collide on a large corpus.
    digest = "struct(xxhash64(fingerprint) AS high, xxhash64(1, fingerprint) AS low) AS digest"
    keys = fingerprints.selectExpr("print_id", "node", digest)
    groups = summarize(
        keys, ["digest"], first="min(struct(node, print_id))", members="count(*)"
    )
    return (
        left_join_decisions(
            keys, groups.filter("members > 1").drop("members"), "digest"
        )
        .filter("print_id <> first.print_id")
        .selectExpr("print_id", "node", "first.node AS parent")
    )


def _pair_with_first_entry(index: DataFrame) -> DataFrame:
    """Pair each ``entry`` with the first entry of its posting list, as ``other``."""
    first_entries = summarize(
        index, [f"struct({', '.join(_POSTING_LIST_KEYS)}) AS key"], other="min(entry)"
    )
    return index.join(first_entries.select("key.*", "other"), _POSTING_LIST_KEYS)


def _pair_across_classes(index: DataFrame) -> DataFrame:
    """Pair each ``entry`` with every ``other`` in its posting list that is in a different class.

    Pairs are unordered. One side of the join excludes the posting list's largest class, so pairs
    within that class are never generated.
    """
    class_sizes = summarize(
        index, [*_POSTING_LIST_KEYS, "class_id"], members="count(*)"
    )
    largest_classes = summarize(
        class_sizes,
        [f"struct({', '.join(_POSTING_LIST_KEYS)}) AS key"],
        largest="max(struct(members, class_id)).class_id",
    )
    probe_entries = (
        index.join(largest_classes.select("key.*", "largest"), _POSTING_LIST_KEYS)
        .filter("class_id <> largest")
        .selectExpr(
            *_POSTING_LIST_KEYS, "largest", "class_id AS other_class", "entry AS other"
        )
    )
    return index.join(probe_entries, _POSTING_LIST_KEYS).filter(
        "(class_id = largest OR class_id < other_class) AND (entry.at_home OR other.at_home)"
    )


def _links(pairs: DataFrame, fingerprints: DataFrame, threshold: float) -> DataFrame:
    """Return the matching pairs as edges from the larger ``node`` to the smaller ``parent``."""
    # Positional filter: at the first shared signature, the smaller remainder bounds the overlap.
    max_overlap = "least(entry.left, other.left)"
    positional_filter = f"{max_overlap} >= {threshold - _TOLERANCE}D * (entry.length + other.length - {max_overlap})"
    pair_columns = "entry, other"
    candidates = (
        pairs.filter(f"entry.node <> other.node AND {positional_filter}")
        .selectExpr(
            f"greatest({pair_columns}).print_id AS ours",
            f"least({pair_columns}).print_id AS theirs",
        )
        .distinct()
    )
    left_df = fingerprints.selectExpr("print_id AS ours", "node", "fingerprint")
    right_df = left_df.toDF("theirs", "parent", "other")
    return (
        candidates.join(left_df, "ours")
        .join(right_df, "theirs")
        .filter(f"{jaccard_similarity_sql('fingerprint', 'other', threshold)} > 0")
        .select("node", "parent")
    )


def _add_class_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "node", "left")
    return joined.withColumn("class_id", coalesce("parent", "node")).drop("parent")

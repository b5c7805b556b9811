"""Group near-duplicate documents by SimHash fingerprint using an anchor-point similarity join.

The anchors are the codewords of a covering code (Afrati et al., "Fuzzy Joins Using MapReduce",
2012). Each fingerprint is a ``resident`` of its nearest anchor and is replicated to every anchor
within the covering radius plus the threshold. That includes the nearest anchor of every similar
fingerprint, so comparing an anchor's residents with all its ``members`` finds every matching pair.

Covering all 64 bits would replicate each fingerprint about 10,000 times, so the two halves are
covered separately: fingerprints at most three bits apart differ by at most one bit in some half.
The Hamming code on 31 bits of a half has radius 1 and 2**26 anchors, 16 of them within range.
If a corpus would overload those anchors, the anchor keys are widened with bits of the other half.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from lendfunnel.functions.expressions import array_literal, literal
from lendfunnel.llm.components import merge_labels, find_connected_components
from lendfunnel.llm.tables import derive_column_once, left_join_decisions
from lendfunnel.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    iter_weighted_slices,
)
from lendfunnel.operators.grouping import first_per_key, union_by_name, summarize
from lendfunnel.runtime import checkpointed

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_SIZE = 4096
# Anchor keys are widened until each averages at most this many resident fingerprints.
MAX_LOAD = 16

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CODE_BITS = 31
# Row r of the Hamming code's parity-check matrix: the 1-based positions that have bit r set.
_PARITY_CHECKS = [
    sum(1 << position for position in range(_CODE_BITS) if (position + 1) >> row & 1)
    for row in range(5)
]
_COMPARISON_BATCH_SIZE = 1 << 20


def group_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each ``doc_id``, its ``fingerprint`` and ``component_id`` (its group's smallest id).

    Fingerprints match at a Hamming distance of at most ``max_distance`` (0 to 3). Texts without
    words, including nulls, have fingerprint 0 and match like any other. Duplicate rows count once.
    An id with several texts gets one row per text and merges their groups. Rows with a null id are
    ignored. Empty input yields no rows, and other columns are never read.
    """
    fingerprints_df = compute_fingerprints(
        documents.filter("doc_id IS NOT NULL"), shingle_words
    )
    return group_fingerprints(checkpointed(fingerprints_df), max_distance, tile_size)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row per near-duplicate group, choosing the smallest id, then the smallest text.

    Rows with a null id belong to no group and are kept. Texts are shuffled only for duplicate ids.
    """
    groups_df = group_by_simhash(documents, shingle_words, max_distance)
    keyed_df = documents.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS original")
    ids_df = union_by_name(
        keyed_df.select("doc_id"),
        groups_df.selectExpr("doc_id", "doc_id = component_id first"),
    )
    duplicate_ids_df = summarize(
        ids_df.filter("doc_id IS NOT NULL"),
        ["doc_id"],
        stays="bool_or(first)",
        repeats="count_if(first IS NULL) > 1",
    ).filter("repeats OR NOT stays")
    flagged_df = left_join_decisions(keyed_df, duplicate_ids_df, "doc_id")
    deduplicated_df = first_per_key(
        flagged_df.filter("stays"), ["doc_id"], "original.text"
    )
    return (
        flagged_df.filter("stays IS NULL").union(deduplicated_df).select("original.*")
    )


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute each document's 64-bit ``fingerprint``: the bitwise majority of its shingles' XXH64.

    Only A to Z are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    lowercased = (
        f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    shingle = ", ".join(
        f"get(words, first + {offset})" for offset in range(shingle_words)
    )
    # Each sum packs the counters for two bit positions into its lower and upper 32 bits.
    vote_sums = [
        f"sum(shiftright(hash, {bit}) & {1 << 32 | 1}L) AS votes{bit}"
        for bit in range(32)
    ]
    majority = (
        "(pair, bit) -> shiftleft(IF(2 * (pair & 4294967295L) > shingles, 1L, 0L)"
        " | IF(2 * shiftright(pair, 32) > shingles, 4294967296L, 0L), bit)"
    )
    votes = f"array({', '.join(f'votes{bit}' for bit in range(32))})"
    return (
        derive_column_once(
            documents,
            f"regexp_extract_all({lowercased}, {literal(_WORD_PATTERN)}, 0)",
            "words",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(words) - {shingle_words}, 0))) first",
        )
        .selectExpr(
            "document.*",
            f"IF(size(words) = 0, 0L, xxhash64(concat_ws(' ', {shingle}))) AS hash",
        )
        .groupBy("doc_id", "digest")
        .agg(expr("count(*) AS shingles"), *map(expr, vote_sums))
        .selectExpr(
            "doc_id",
            f"aggregate(transform({votes}, {majority}), 0L, (a, b) -> a | b) AS fingerprint",
        )
    )


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
    max_load: float = MAX_LOAD,
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``.

    Identical fingerprints are collapsed into one node before replication. A skewed anchor is split
    into tiles of about ``tile_size`` residents by ``tile_size`` members. Tiles emit only spanning
    edges, so a group of duplicates is never expanded into all of its pairs.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("the anchors cover distances of 0 to 3 bits")
    nodes_df = checkpointed(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    masks = build_widening_masks(nodes_df.count(), max_distance, max_load)
    tiles_df = _build_tiles(
        widen_anchors(explode_anchors(nodes_df, max_distance // 2), masks), tile_size
    )
    # A retried task may connect the same nodes with different edges, so checkpoint the edges
    # before a shuffle can mix output from two attempts.
    edges_df = checkpointed(
        map_batches(
            tiles_df,
            partial(_find_spanning_edges, max_distance),
            "node long, parent long",
        )
    )
    components_df = nodes_df.join(
        find_connected_components(edges_df), "node", "left"
    ).selectExpr("fingerprint", "coalesce(parent, node) AS component_id")
    return fingerprints_df.join(components_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def explode_anchors(nodes_df: DataFrame, threshold: int) -> DataFrame:
    """Emit each row once per ``anchor`` within 1 + ``threshold`` (0 or 1) bits of either half.

    A word's syndrome is the bit position to flip to reach its nearest anchor, where it is
    ``resident``. The other anchors are two flips away, at any two positions whose XOR is the
    syndrome.
    """
    syndrome = " + ".join(
        f"{1 << row} * (bit_count(word & {mask}L) & 1)"
        for row, mask in enumerate(_PARITY_CHECKS)
    )
    flip_mask = "shiftright(shiftleft(1L, place) ^ shiftleft(1L, place ^ syndrome), 1)"
    return (
        nodes_df.selectExpr("*", "explode(array(0L, 32L)) AS half")
        .selectExpr(
            "*", f"shiftright(fingerprint, int(half)) & {2**_CODE_BITS - 1}L AS word"
        )
        .selectExpr("*", f"{syndrome} AS syndrome")
        .selectExpr("*", f"explode(sequence(0, {_CODE_BITS * threshold})) AS place")
        .filter("place = 0 OR place < (place ^ syndrome)")
        .selectExpr(
            *nodes_df.columns,
            f"shiftleft(half, 32) | (word ^ {flip_mask}) AS anchor",
            "place = 0 AS resident",
        )
    )


def build_widening_masks(
    num_fingerprints: int, max_distance: int, max_load: float = MAX_LOAD
) -> list[int]:
    """Build 32-bit masks such that matching fingerprints are equal under at least one mask.

    The bits of a half are split round-robin into blocks, of which at most ``max_distance`` can
    differ. More blocks give wider masks but more of them, so this uses the fewest blocks that keep
    the average number of fingerprints per anchor within ``max_load``.
    """
    num_anchors = 2 ** (_CODE_BITS - len(_PARITY_CHECKS))
    masks, num_blocks = [0], max_distance
    while (
        num_fingerprints > max_load * (num_anchors << min(map(int.bit_count, masks)))
        and num_blocks < 32
    ):
        num_blocks += 1
        block_masks = [
            sum(1 << bit for bit in range(start, 32, num_blocks))
            for start in range(num_blocks)
        ]
        masks = list(map(sum, combinations(block_masks, num_blocks - max_distance)))
    return masks


def widen_anchors(anchors_df: DataFrame, masks: list[int]) -> DataFrame:
    """Replicate ``explode_anchors`` rows per mask, hashing the masked other half into the anchor."""
    if masks == [0]:
        return anchors_df
    other_half = "shiftright(fingerprint, int(32 - shiftright(anchor, 32)))"
    return (
        anchors_df.selectExpr("*", f"explode({array_literal(masks)}) AS mask")
        .withColumn("anchor", expr(f"xxhash64(anchor, mask, {other_half} & mask)"))
        .drop("mask")
    )


def _build_tiles(anchors_df: DataFrame, tile_size: int) -> DataFrame:
    """Build ``residents`` and ``members`` arrays so each candidate pair at an anchor shares a row."""
    # Grouping by structs forces separate shuffles for the join and the tiles, so Spark can split
    # a skewed anchor in the join and distribute its tiles across partitions in the aggregation.
    grid_sizes_df = (
        anchors_df.groupBy(struct("anchor").alias("key"))
        .agg(expr("count_if(resident) AS residents"), expr("count(*) AS members"))
        .filter("residents > 0 AND members > 1")
        .selectExpr(
            "key.anchor",
            f"int(ceil(residents / {tile_size})) AS height",
            f"int(ceil(members / {tile_size})) AS width",
        )
    )
    tile_row = "pmod(hash(node), height)"
    tile_column = "pmod(hash(node, 1), width)"
    member_tiles = (
        f"transform(sequence(0, height - 1), y -> struct(y, {tile_column} AS x))"
    )
    resident_tiles = (
        f"transform(sequence(0, width - 1), x -> struct({tile_row} AS y, x))"
    )
    tile_coords = (
        f"array_union({member_tiles}, IF(resident, {resident_tiles}, array()))"
    )
    collect_nodes = "collect_list(struct(node, fingerprint))"
    return (
        anchors_df.join(grid_sizes_df, "anchor")
        .selectExpr("*", f"inline({tile_coords}) AS (y, x)")
        .groupBy(struct("anchor", "y", "x"))
        .agg(
            expr(
                f"{collect_nodes} FILTER (WHERE resident AND y = {tile_row}) AS residents"
            ),
            expr(f"{collect_nodes} FILTER (WHERE x = {tile_column}) AS members"),
        )
        .select("residents", "members")
    )


def _find_spanning_edges(max_distance: int, batches: Batches) -> Iterator[Columns]:
    """Compare pairs within each tile and link each node to the smallest in its local component."""
    for batch in split_batches(batches, "members", 16 * TILE_SIZE):
        heights, widths = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        residents, members = (column.flatten() for column in batch.columns)
        left_hashes, right_hashes = (
            side.field("fingerprint").to_numpy() for side in (residents, members)
        )
        nodes, node_indices = np.unique(
            np.concatenate([residents.field("node"), members.field("node")]),
            return_inverse=True,
        )
        labels = np.arange(len(nodes))
        starts = np.repeat(lengths_to_offsets(widths)[:-1], heights)
        counts = np.repeat(widths, heights)
        for chunk in iter_weighted_slices(counts, _COMPARISON_BATCH_SIZE):
            left = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
            right = concat_ranges(starts[chunk], counts[chunk])
            is_match = (
                np.bitwise_count(
                    (left_hashes[left] ^ right_hashes[right]).view(np.uint64)
                )
                <= max_distance
            )
            labels = merge_labels(
                labels,
                node_indices[left[is_match]],
                node_indices[len(left_hashes) + right[is_match]],
            )
        has_parent = labels != np.arange(len(nodes))
        yield {"node": nodes[has_parent], "parent": nodes[labels[has_parent]]}

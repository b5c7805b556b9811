"""Measure how corpus filters overlap and what each one removes under every filter ordering.

Each filter is evaluated once per document, which reduces the document to a bitmask of the filters
it fails. Counts per mask are additive across tasks, parts and batches, and are enough to derive the
results for every ordering.

Only the duplicate filter has to compare documents. A counting Bloom filter rules out texts that are
definitely unique, so only duplicate candidates are shuffled for an exact comparison.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendfunnel.functions.expressions import array_literal, literal
from lendfunnel.llm.counting_bloom import MAX_BROADCAST_BLOCKS, CountingBloom
from lendfunnel.llm.tables import (
    DOCUMENT_KEY,
    WHITESPACE_TOKENS_SQL,
    select_keyed_texts,
)
from lendfunnel.operators.grouping import summarize
from lendfunnel.runtime import checkpointed

# Sentinel for the exact-duplicate filter: a document fails if one with a smaller id has its text.
DUPLICATE = "duplicate"
# Maps each filter's letter to a SQL predicate on ``text`` and ``words`` that is true on failure.
FILTERS = {
    "A": "size(words) < 50",
    "B": "100L * size(array_distinct(words)) < 65L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 5L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
    "E": DUPLICATE,
}
# Each part gets one row per step of every ordering, which is 35,280 rows at this limit.
MAX_FILTERS = 7


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = FILTERS,
    part_col: str = "source",
) -> DataFrame:
    """Return filter metrics for each ``part``, ``filter_order`` and 1-based ``step``.

    See ``audit_filter_orders`` for the metrics. In ``labels``, a 1 in ``quality`` or ``toxic``
    flags an id as good or toxic. If an id has several label rows, any one of them can set a flag.

    Null texts and parts are treated as empty strings. Every row is counted, including repeated
    rows. A row is a duplicate only if a strictly smaller id, in any part, has the same text. Rows
    with equal ids are therefore not duplicates of each other, and rows with a null id are excluded
    from duplicate detection. Empty input yields no rows, and no other columns are read.
    """
    counts_df = count_by_mask(
        compute_failure_masks(documents, filters, part_col), labels
    )
    return audit_filter_orders(counts_df, "".join(filters))


def compute_failure_masks(
    documents: DataFrame,
    filters: Mapping[str, str] = FILTERS,
    part_col: str = "source",
    max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and ``mask``, with bit n set if it fails filter n."""
    filter_bits = [(1 << i, condition) for i, condition in enumerate(filters.values())]
    bit_exprs = [
        f"IF({condition}, {bit}, 0)"
        for bit, condition in filter_bits
        if condition != DUPLICATE
    ]
    duplicate_mask = sum(
        bit for bit, condition in filter_bits if condition == DUPLICATE
    )
    masks_df = (
        documents.selectExpr(
            "bigint(doc_id) AS doc_id",
            "coalesce(text, '') AS text",
            f"coalesce(string({part_col}), '') AS part",
        )
        .selectExpr("*", f"explode(array({WHITESPACE_TOKENS_SQL})) AS words")
        .selectExpr(
            f"{DOCUMENT_KEY} AS document",
            "part",
            f"{' + '.join(bit_exprs) or 0} AS mask",
        )
    )
    if not duplicate_mask:
        return masks_df.select("document.doc_id", "part", "mask")
    flagged_df = _mark_duplicates(
        checkpointed(masks_df), select_keyed_texts(documents), max_broadcast_blocks
    )
    return flagged_df.selectExpr(
        "document.doc_id",
        "part",
        f"mask + IF(is_duplicate, {duplicate_mask}, 0) AS mask",
    )


def count_by_mask(masks_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Count all ``documents``, and the ``good`` and ``toxic`` ones, per ``part`` and ``mask``."""
    label_flags_df = summarize(
        labels.filter("int(quality) = 1 OR int(toxic) = 1"),
        ["bigint(doc_id) AS doc_id"],
        is_good="bool_or(int(quality) = 1)",
        is_toxic="bool_or(int(toxic) = 1)",
    )
    return summarize(
        masks_df.select("doc_id", "part", "mask").join(
            label_flags_df, "doc_id", "left"
        ),
        ["part", "mask"],
        documents="count(*)",
        good="count_if(is_good)",
        toxic="count_if(is_toxic)",
    )


def audit_filter_orders(counts_df: DataFrame, filter_letters: str) -> DataFrame:
    """Simulate every filter ordering on one or more unioned ``count_by_mask`` results.

    Within each part, ``kept`` counts the documents remaining after a step and ``removed`` counts
    those it drops, of which ``good_lost`` were labelled good and ``toxic_lost`` toxic.
    ``redundant`` counts documents that fail the step's filter but were dropped earlier, and
    ``unique_fails`` counts those that fail only that filter. ``shapley`` is the filter's removals
    summed over all orderings, using the fact that each filter a document fails comes first equally
    often.
    """
    if not 0 < len(set(filter_letters)) == len(filter_letters) <= MAX_FILTERS:
        raise ValueError(
            f"name 1 to {MAX_FILTERS} filters, each by a letter of its own"
        )

    def sum_where(condition: str, measure: str = "documents", weight: str = "1") -> str:
        filtered_sql = f"filter(tallies, t -> {condition})"
        return f"aggregate({filtered_sql}, 0L, (so_far, t) -> so_far + t.{measure} * ({weight}))"

    def get_filter_bit(step: str) -> str:
        return f"shiftleft(1, instr({literal(filter_letters)}, substring(filter_order, {step}, 1)) - 1)"

    measures = {name: f"sum({name})" for name in ("documents", "good", "toxic")}
    parts_df = summarize(
        summarize(counts_df, ["part", "mask"], **measures),
        ["part"],
        tallies=f"collect_list(struct(mask, {', '.join(measures)}))",
    )
    orders_sql = array_literal(map("".join, permutations(filter_letters)))
    applied_mask_sql = (
        f"aggregate(sequence(1, step), 0, (bits, n) -> bits | {get_filter_bit('n')})"
    )
    fails_filter = "t.mask & own > 0"
    is_removed = "t.mask & applied = own"
    shapley_weight = f"{math.factorial(len(filter_letters))} DIV bit_count(t.mask)"
    return (
        parts_df.selectExpr("*", f"explode({orders_sql}) AS filter_order")
        .selectExpr("*", f"explode(sequence(1, {len(filter_letters)})) AS step")
        .selectExpr(
            "*", f"{get_filter_bit('step')} AS own", f"{applied_mask_sql} AS applied"
        )
        .selectExpr(
            "part",
            "filter_order",
            "step",
            f"{sum_where('t.mask & applied = 0')} AS kept",
            f"{sum_where(is_removed)} AS removed",
            f"{sum_where(f'{fails_filter} AND NOT {is_removed}')} AS redundant",
            f"{sum_where('t.mask = own')} AS unique_fails",
            f"{sum_where(is_removed, 'good')} AS good_lost",
            f"{sum_where(is_removed, 'toxic')} AS toxic_lost",
            f"{sum_where(fails_filter, weight=shapley_weight)} AS shapley",
        )
    )


def _mark_duplicates(
    df: DataFrame, texts_df: DataFrame, max_broadcast_blocks: int
) -> DataFrame:
    """Add ``is_duplicate`` to ``df``, whose ``document`` keys refer to rows of ``texts_df``."""
    digest_col = "document.digest"
    bloom_filter = CountingBloom.of(df, digest_col, df.count()).at_least(
        2, max_broadcast_blocks
    )
    is_candidate = "may_repeat AND document.doc_id IS NOT NULL"
    candidates_df = bloom_filter.mark(texts_df, digest_col, "may_repeat").filter(
        is_candidate
    )
    # min() is partially aggregated map-side, so a heavily duplicated text is shuffled once per task.
    originals_df = summarize(
        candidates_df, ["text"], doc_id="min(document.doc_id)"
    ).selectExpr(f"{DOCUMENT_KEY} AS original")
    return (
        bloom_filter.mark(df, digest_col, "may_repeat")
        .join(originals_df, expr("document = original"), "left")
        .selectExpr(*df.columns, f"{is_candidate} AND original IS NULL AS is_duplicate")
    )

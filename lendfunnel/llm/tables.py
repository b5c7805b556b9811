"""Corpus table readers, and the projection and join helpers shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lendfunnel.functions.expressions import literal
from lendfunnel.llm.counting_bloom import CountingBloom
from lendfunnel.operators.grouping import union_by_name
from lendfunnel.runtime import checkpointed
from lendfunnel.sources.tables import get_table_path

# Join and grouping key that identifies a document even if its id is null or shared by other texts.
DOCUMENT_KEY_TYPE = "struct<doc_id: long, digest: long>"
DOCUMENT_KEY = "named_struct('doc_id', doc_id, 'digest', xxhash64(coalesce(text, '')))"
# Broadcast up to this many per-document decisions to avoid shuffling the texts.
MAX_BROADCAST_KEYS = 1_000_000
# Splits text on ASCII whitespace, without normalizing the tokens.
WHITESPACE_TOKENS_SQL = "regexp_extract_all(text, {}, 0)".format(
    literal(r"[^\x20\x09-\x0D]+")
)
# Hold out one in five documents from training for model evaluation.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, pages, embeddings or conversations."""
    return spark.read.parquet(get_table_path(source_dir, name))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return documents.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text"
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each row's ``document`` key and ``text``."""
    return select_texts(documents).selectExpr(f"{DOCUMENT_KEY} AS document", "text")


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the ``document`` key, nesting all columns in ``original`` to avoid name collisions."""
    nested = documents.selectExpr(
        "struct(*) AS original", "bigint(doc_id) AS doc_id", "text"
    )
    return nested.selectExpr("original", f"{DOCUMENT_KEY} AS document")


def derive_column_once(documents: DataFrame, value: str, name: str) -> DataFrame:
    """Select each row's ``document`` key and a column derived from its text, ready to explode.

    Both come from a generator, so Spark evaluates them once per text rather than per exploded row.
    """
    generator = f"inline(array(struct({DOCUMENT_KEY}, {value})))"
    return select_texts(documents).selectExpr(f"{generator} AS (document, {name})")


def apply_join_hint(rows: DataFrame, size: int, max_broadcast: int) -> DataFrame:
    """Hint a broadcast join if ``size`` is at most ``max_broadcast``, else a sort-merge join."""
    return rows.hint("broadcast" if size <= max_broadcast else "merge")


def materialize_join_side(rows: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Checkpoint and count a narrow DataFrame, then hint it with ``apply_join_hint``."""
    materialized = checkpointed(rows)
    return apply_join_hint(materialized, materialized.count(), max_broadcast_rows)


def selective_inner_join(
    rows: DataFrame, right_df: DataFrame, key: str, size: int, max_broadcast: int
) -> DataFrame:
    """Inner-join wide rows to ``right_df`` when few of them match, minimizing the shuffle.

    ``right_df`` is broadcast if its ``size`` is at most ``max_broadcast``. Otherwise a bounded-size
    Bloom filter of its keys is broadcast, and only the rows that pass the filter are shuffled.
    """
    if size > max_broadcast:
        rows = (
            _flag_possible_matches(rows, right_df, key, size)
            .filter("may_match")
            .drop("may_match")
        )
    return rows.join(apply_join_hint(right_df, size, max_broadcast), key)


def left_join_decisions(rows: DataFrame, decisions: DataFrame, key: str) -> DataFrame:
    """Left-join wide rows to narrow ``decisions`` that match few of them, minimizing the shuffle.

    Up to ``MAX_BROADCAST_KEYS`` decisions are broadcast. Above that, a bounded-size Bloom filter
    is broadcast instead, and only the rows that pass the filter are shuffled.
    """
    decisions = checkpointed(decisions)
    if (size := decisions.count()) <= MAX_BROADCAST_KEYS:
        return rows.join(decisions.hint("broadcast"), key, "left")
    flagged = _flag_possible_matches(rows, decisions, key, size)
    joined = flagged.filter("may_match").join(decisions.hint("merge"), key, "left")
    return union_by_name(joined, flagged.filter("NOT may_match")).drop("may_match")


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against the ``document`` keys of ``rejected``, keeping all columns."""
    rejected_keys = rejected.selectExpr("document", "true AS is_rejected").distinct()
    flagged = left_join_decisions(
        select_keyed_rows(documents), rejected_keys, "document"
    )
    return flagged.filter("is_rejected IS NULL").select("original.*")


def let_sql(name: str, value: str, expression: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``expression``."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def read_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the labels table, excluding the holdout set."""
    return read_table(spark, source_dir, "labels").filter(f"NOT {HOLDOUT_CONDITION}")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _flag_possible_matches(
    rows: DataFrame, right_df: DataFrame, key: str, size: int
) -> DataFrame:
    """Add ``may_match`` from a Bloom filter of the ``size`` keys in ``right_df``.

    False positives are possible, but false negatives are not.
    """
    key_hash = f"xxhash64({key})"
    return (
        CountingBloom.of(right_df, key_hash, size)
        .at_least(1)
        .mark(rows, key_hash, "may_match")
    )

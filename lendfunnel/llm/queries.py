"""Queries that run each corpus operator on its full table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendfunnel.llm.byte_bpe import round_trip
from lendfunnel.llm.chat_tables import normalize_table_turns
from lendfunnel.llm.chat_template import conversation_digests, format_conversations
from lendfunnel.llm.decontamination import find_contamination
from lendfunnel.llm.filter_audit import audit_filters
from lendfunnel.llm.lexical_search import search_documents
from lendfunnel.llm.licenses import find_licenses
from lendfunnel.llm.neighbours import find_nearest_neighbours
from lendfunnel.llm.secret_scan import GENERIC_RULES, find_secrets
from lendfunnel.llm.simhash import group_by_simhash
from lendfunnel.llm.spot_matching import match_documents
from lendfunnel.llm.style_tree import extract_main_text
from lendfunnel.llm.tables import (
    HOLDOUT_CONDITION,
    read_table,
    get_tokenizer_path,
    read_training_labels,
)
from lendfunnel.llm.token_files import read_token_files, write_token_files
from lendfunnel.llm.toxicity import score_toxicity
from lendfunnel.runtime import resolve_output_folder


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the generic rules."""
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    generic_secrets_sql = f"filter(secrets, s -> s.rule < {len(GENERIC_RULES)})"
    return find_secrets(read_table(spark, source_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in GENERIC_RULES
        ),
        f"sha2({spans_template.format(generic_secrets_sql)}, 256) AS base_sha256",
        f"{spans_template.format('secrets')} AS spans",
    )


def simhash_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return group_by_simhash(read_table(spark, source_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each license notice in the documents, with its position and match coverage."""
    return find_licenses(read_table(spark, source_dir, "documents"))


def token_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents as compressed token ids, then read back their offsets and checksums."""
    path = resolve_output_folder(spark, output_dir, "token-files").path
    documents = read_table(spark, source_dir, "documents")
    write_token_files(documents, path, get_tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    documents = read_table(spark, source_dir, "documents")
    return round_trip(
        documents, get_tokenizer_path("byte_bpe_50k.tiktoken")
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def chat_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format each conversation and return digests of its turns and loss mask."""
    turns = normalize_table_turns(
        read_table(spark, source_dir, "conversations"), position="turn"
    )
    return conversation_digests(format_conversations(turns))


def embedding_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for every 50th embedding."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 50 = 0"), k=5
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item or shared passage, with match positions."""
    documents = read_table(spark, source_dir, "documents")
    return find_contamination(
        documents, read_table(spark, source_dir, "benchmark")
    ).copies()


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map benchmark passages to their items, and report those too short to search for."""
    documents = read_table(spark, source_dir, "documents")
    return find_contamination(
        documents, read_table(spark, source_dir, "benchmark")
    ).item_report()


def page_extraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(read_table(spark, source_dir, "pages"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labels outside the holdout set."""
    documents = read_table(spark, source_dir, "documents")
    return score_toxicity(
        documents, read_training_labels(spark, source_dir)
    ).selectExpr("doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted")


def filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report what five quality filters keep and remove per source, for every filter ordering."""
    documents = read_table(spark, source_dir, "documents")
    return audit_filters(documents, read_table(spark, source_dir, "labels"))


def spot_signature_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose spot signatures match at a Jaccard similarity threshold of 0.8."""
    return match_documents(read_table(spark, source_dir, "documents"))


def lexical_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    documents = read_table(spark, source_dir, "documents")
    return search_documents(documents, read_table(spark, source_dir, "benchmark"), k=20)

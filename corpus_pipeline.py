"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the SparkSession, the previous stage's output, and the source table directory.
All stages except the last preserve the input columns. Null text is treated as empty, so all texts
with no words are near-duplicates of each other; see the individual operators for other edge cases.
Extra columns may have any name, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lendfunnel.llm.byte_bpe import round_trip
from lendfunnel.llm.decontamination import drop_contaminated
from lendfunnel.llm.secret_scan import redact_secrets
from lendfunnel.llm.simhash import drop_near_duplicates
from lendfunnel.llm.tables import read_table, get_tokenizer_path, read_training_labels
from lendfunnel.llm.toxicity import drop_toxic
from lendfunnel.runtime import build_session, resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a compression-based classifier trained on the labels."""
    return drop_toxic(docs, read_training_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute the ``n_chars`` column if present."""
    length_cols = {
        name: length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return redact_secrets(docs).withColumns(length_cols)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each ``doc_id`` with its token IDs, token count, and SHA-256 of the decoded text."""
    return round_trip(docs, get_tokenizer_path("byte_bpe_50k.tiktoken")).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", mask_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all pipeline stages on the documents, writing each stage's output as Parquet.

    Each completed stage writes a ``<stage>.json`` checkpoint with its output directory and row
    count. If ``output_dir`` is set, an interrupted run resumes after the last completed stage, so
    use a separate output directory for each corpus version.
    """
    output = resolve_output_folder(spark, output_dir, "corpus")
    output.pin_settings({"source_dir": str(sf_dir)})
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        checkpoint_file = f"{stage_name}.json"
        if not output.has(checkpoint_file):
            attempt_dir = (
                f"{stage_name}/attempt-{len((output / stage_name).names()) + 1}"
            )
            stage_fn(spark, docs, sf_dir).write.parquet((output / attempt_dir).path)
            row_count = spark.read.parquet((output / attempt_dir).path).count()
            output.add_record(
                checkpoint_file, {"folder": attempt_dir, "rows": row_count}
            )
        docs = spark.read.parquet(
            (output / output.read_record(checkpoint_file)["folder"]).path
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--source", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="receives the result of every stage"
    )
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.source, options.output)

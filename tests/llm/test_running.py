"""Tests for operator execution: data skew, shuffle volume, batch sizes and the CLI."""

import random

import pyarrow as pa
import pytest

from lendfunnel.catalog import discover_queries
from lendfunnel.llm import tables
from lendfunnel.llm.__main__ import main
from lendfunnel.llm.secret_scan import redact_secrets
from lendfunnel.llm.simhash import drop_near_duplicates, group_fingerprints
from lendfunnel.llm.style_tree import extract_main_text
from lendfunnel.llm.tasks import split_batches
from tests.comparing import rows
from tests.llm.corpus import plan


@pytest.fixture(scope="module")
def hot_ids(spark):
    """Return IDs with a third of the rows on ``key`` 0, in a session tuned to detect that skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "60")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "100k")
    return session.range(0, 30_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000) AS key"
    )


def uses_skew_join(df):
    df.collect()
    return "SortMergeJoin(skew=true)" in plan(df)


def count_shuffle_bytes(node):
    if node.nodeName().endswith("QueryStage"):
        return count_shuffle_bytes(node.plan())
    size_metric = node.metrics().get("dataSize")
    children = node.children()
    child_bytes = sum(
        count_shuffle_bytes(children.apply(i)) for i in range(children.size())
    )
    return child_bytes + (
        size_metric.get().value() if node.nodeName() == "Exchange" else 0
    )


def test_large_duplicate_group_uses_skew_join(hot_ids):
    fingerprints_df = hot_ids.selectExpr("id AS doc_id", "xxhash64(key) AS fingerprint")
    assert uses_skew_join(group_fingerprints(fingerprints_df))


def test_large_host_uses_skew_join_when_trees_are_not_broadcast(hot_ids):
    pages_df = hot_ids.selectExpr(
        "id AS page_id", "'//host' || key AS url", "'<p>' || id AS html"
    )
    assert uses_skew_join(extract_main_text(pages_df, max_broadcast_nodes=0))


@pytest.mark.parametrize(
    "limit, join", [(10_000, "BroadcastHashJoin"), (9_999, "SortMergeJoin")]
)
def test_excluded_documents_are_broadcast_only_within_limit(
    hot_ids, monkeypatch, limit, join
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", limit)
    corpus_df = hot_ids.selectExpr("id AS doc_id", "string(key) AS text")
    filtered_df = tables.exclude_documents(
        corpus_df, tables.select_keyed_texts(corpus_df.filter("doc_id % 3 = 0"))
    )
    assert rows(filtered_df) == rows(corpus_df.filter("doc_id % 3 > 0"))
    assert join in plan(filtered_df)


@pytest.mark.parametrize("stage", [drop_near_duplicates, redact_secrets])
@pytest.mark.parametrize("limit", [10**6, 0])
def test_stage_shuffles_small_fraction_of_text(spark, monkeypatch, stage, limit):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", limit)
    # One text in twenty is a duplicate that contains a fake credential.
    words_sql = "array_join(transform(sequence(1, 200), n -> hash(id, n)), ' ')"
    corpus_df = spark.range(400).selectExpr(
        "id AS doc_id", f"IF(id % 20 > 0, {words_sql}, '') AS body"
    )
    result_df = stage(
        corpus_df.selectExpr("doc_id", "nvl(nullif(body, ''), 'token=abcdef') AS text")
    )
    texts = [row.text for row in result_df.collect()]
    assert len(set(texts)) == 381 and texts.count("token=abcdef") <= 1
    executed_plan = result_df._jdf.queryExecution().executedPlan().executedPlan()
    assert count_shuffle_bytes(executed_plan) < 0.1 * sum(map(len, texts))


def test_selective_join_avoids_shuffling_unmatched_texts_above_broadcast_limit(spark):
    corpus_df = spark.range(2000).selectExpr(
        "struct(id) AS document", "rpad(id, 1000, 'x') AS text"
    )
    candidates_df = spark.range(0, 2000, 40).selectExpr("struct(id) AS document", "id")
    joined_df = tables.selective_inner_join(
        corpus_df, candidates_df, "document", 50, max_broadcast=49
    )
    assert sorted(row[1:] for row in joined_df.collect()) == sorted(
        (str(n).ljust(1000, "x"), n) for n in range(0, 2000, 40)
    )
    assert (
        0
        < count_shuffle_bytes(
            joined_df._jdf.queryExecution().executedPlan().executedPlan()
        )
        < 200_000
    )


def test_batches_split_on_row_boundaries_and_preserve_all_rows():
    texts = [
        "x" * length for length in random.Random(1).choices([0, 3, 40, 500], k=200)
    ]
    batches = split_batches([pa.record_batch({"text": texts})], size=99)
    chunks = [batch["text"].to_pylist() for batch in batches]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1])) < 99 for chunk in chunks)


def test_cli_saves_query_result(spark, sample_dir, output):
    main(["page_extraction", "--source", sample_dir, "--save", output.path])
    expected_df = discover_queries("llm")["page_extraction"](spark, sample_dir)
    assert rows(spark.read.parquet(output.path)) == rows(expected_df)

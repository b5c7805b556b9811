"""End-to-end pipeline tests on a synthetic corpus containing a fake credential."""

import hashlib

import pytest

import corpus_pipeline
from lendfunnel.llm.byte_bpe import decode_ids
from lendfunnel.llm.tables import read_table, get_tokenizer_path
from tests.comparing import rows
from tests.llm.corpus import insulting, prose, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = prose("item", 30)
TEXTS = [(prose if n % 5 else insulting)(n, 150) for n in range(300)]
INJECTED_TEXTS = {
    300: TEXTS[1].replace("b", "B"),
    301: f"{prose(301, 80)} {BENCHMARK_ITEM.replace(BENCHMARK_ITEM.split()[9], 'other')}",
    302: f"{prose(302, 80)} password=abc123xyz end",
    303: None,
    304: "",
    305: prose(305, 100_000),
}


def write_corpus(spark, directory, texts):
    records = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in texts
    ]
    tables = {
        "documents": (DOCUMENTS_SCHEMA, records),
        "labels": (
            "doc_id long, toxic int",
            [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(250)],
        ),
        "benchmark": ("item_id long, text string", [(1, BENCHMARK_ITEM)]),
    }
    for name, schema_and_records in tables.items():
        table(spark, *schema_and_records).write.parquet(
            str(directory / f"{name}.parquet")
        )
    return str(directory)


def test_applies_all_stages_and_skips_them_on_rerun(
    spark, tmp_path, output, monkeypatch
):
    source_dir = write_corpus(
        spark, tmp_path, [*enumerate(TEXTS), *INJECTED_TEXTS.items(), (2, TEXTS[2])]
    )
    (output / "toxicity" / "attempt-1").add_file(
        "part-0.parquet", b"left by an interrupted run"
    )
    result_df = corpus_pipeline.run(spark, source_dir, output.path)

    non_toxic_ids = [doc_id for doc_id in range(300) if doc_id % 5]
    expected_ids_by_stage = {
        "toxicity": sorted([*non_toxic_ids, 2, *INJECTED_TEXTS]),
        "simhash_dedup": [*non_toxic_ids, 301, 302, 303, 305],
        "decontamination": [*non_toxic_ids, 302, 303, 305],
        "secret_scan": [*non_toxic_ids, 302, 303, 305],
    }
    for name, ids in expected_ids_by_stage.items():
        stage_metadata = output.read_record(f"{name}.json")
        stage_df = spark.read.parquet((output / stage_metadata["folder"]).path)
        assert stage_metadata["rows"] == len(ids)
        assert stage_df.dtypes == read_table(spark, source_dir, "documents").dtypes
        assert rows(stage_df.filter("n_chars <=> length(text)"), "doc_id") == list(
            zip(ids)
        )

    texts = (
        dict(enumerate(TEXTS))
        | INJECTED_TEXTS
        | {302: f"{prose(302, 80)} [REDACTED] end", 303: ""}
    )
    expected = [
        (doc_id, texts[doc_id].encode())
        for doc_id in expected_ids_by_stage["secret_scan"]
    ]
    assert (
        rows(decode_ids(result_df, get_tokenizer_path("byte_bpe_50k.tiktoken")))
        == expected
    )

    non_callable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", non_callable_stages)
    assert rows(
        corpus_pipeline.run(spark, source_dir, output.path), "doc_id", "decoded_sha256"
    ) == [(doc_id, hashlib.sha256(text).hexdigest()) for doc_id, text in expected]
    with pytest.raises(ValueError, match="other settings: source_dir"):
        corpus_pipeline.run(spark, "elsewhere", output.path)


def test_mask_secrets_preserves_schema(spark):
    corpus_df = table(spark, "doc_id long, text string", [(1, "token=abcdef")])
    assert (
        corpus_pipeline.mask_secrets(spark, corpus_df, "unused").dtypes
        == corpus_df.dtypes
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))) == []

"""Tests for token files: lossless round trips, compressed size and corruption detection."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from lendfunnel.llm import queries
from lendfunnel.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from lendfunnel.llm.tables import read_table, get_tokenizer_path
from lendfunnel.llm.token_files import read_token_files, write_token_files
from lendfunnel.llm.tokenizing import text_encoder
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

TOKENIZER_FILE_NAME = "byte_bpe_50k.json"
TEXT_FRAGMENT_STRATEGY = strategies.sampled_from(
    [*"as', 1\n\t.é  \x85\x1c😀", "<|endoftext|>"]
)


def compute_reference_token_ids(texts, tokenizer_name=TOKENIZER_FILE_NAME):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


def make_skewed_token_ids(count):
    ids = np.random.default_rng(count).zipf(1.3, count) % 70_000
    return ids, FrequencyTable.from_counts(np.bincount(ids, minlength=70_000))


def read_stored_tokens(spark, path, *bounds):
    stored_rows = rows(read_token_files(spark, path, *bounds), "start", "doc_id", "ids")
    return [
        (start, doc_id, np.frombuffer(ids, "<u4").tolist())
        for start, doc_id, ids in stored_rows
    ]


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 262_144, 600_001])
def test_block_round_trips_for_full_and_partial_ranges(count):
    ids, table = make_skewed_token_ids(count)
    block = encode_block(ids, table)
    for start, stop in (
        (0, count),
        (count // 2, count),
        (count // 3, count // 2),
        (count, count),
    ):
        assert (
            decode_block(block, table, start, stop).tolist() == ids[start:stop].tolist()
        )


@pytest.mark.parametrize("counts", [[0, 9], [10**15, 1]])
def test_block_round_trips_with_extreme_frequencies(counts):
    table = FrequencyTable.from_counts(np.array(counts))
    ids = np.ones(1000, int)
    assert decode_block(encode_block(ids, table), table).tolist() == ids.tolist()


def test_block_size_is_close_to_entropy_bound():
    ids, table = make_skewed_token_ids(1_000_000)
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    assert (
        len(encode_block(ids, table))
        < 1.06 * -(probabilities @ np.log2(probabilities)) * len(ids) / 8
    )


def test_corruption_is_detected_and_other_segments_stay_readable():
    ids, table = make_skewed_token_ids(600_000)
    block = encode_block(ids, table)
    # These blocks are deliberately corrupted for the test.
    bit_flipped_block = block[:-9000] + bytes([block[-9000] ^ 255]) + block[-8999:]
    for corrupt_block in (
        bit_flipped_block,
        block[:-400],
        block[:10],
        b"RANS" + block[4:],
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block, table)
    with pytest.raises(CorruptBlockError, match="frequency table"):
        decode_block(block, make_skewed_token_ids(5)[1])
    assert (
        decode_block(bit_flipped_block, table, 0, 500_000).tolist()
        == ids[:500_000].tolist()
    )


@pytest.fixture(scope="module", params=[TOKENIZER_FILE_NAME, "word_bpe_49k.json"])
def tokenizers(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return text_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    texts=strategies.lists(
        strategies.lists(TEXT_FRAGMENT_STRATEGY, max_size=25).map("".join), max_size=6
    )
)
def test_fragment_encoding_matches_reference_tokenizer(tokenizers, texts):
    encode, reference_tokenizer = tokenizers
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_edge_case_rows_are_stored_in_order_across_shards_and_blocks(spark, output):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        "a",
        "a",
        "b",
        *EDGE_CASE_TEXTS,
        *(prose(n, 50) for n in range(40)),
        prose(0, 100_000),
        "z",
    ]
    doc_ids = [-5, -5, -5, *range(len(texts) - 4), None]
    corpus_df = documents(session, texts[::-1], doc_ids[::-1])
    write_token_files(
        corpus_df,
        output.path,
        get_tokenizer_path(TOKENIZER_FILE_NAME),
        block_text_bytes=500,
    )

    token_lists = compute_reference_token_ids(texts)
    expected = list(
        zip(accumulate(map(len, token_lists), initial=0), doc_ids, token_lists)
    )
    assert read_stored_tokens(session, output.path) == expected
    assert (
        read_stored_tokens(session, output.path, expected[2][0] - 1, expected[30][0])
        == expected[2:30]
    )
    files = sorted(Path(output.path).glob("blocks/*/*.parquet"))
    start_offsets = [
        start for file in files for start in pq.read_table(file)["start"].to_pylist()
    ]
    assert len(files) > 4 and start_offsets == sorted(start_offsets)
    with pytest.raises(FileExistsError):
        write_token_files(
            corpus_df, output.path, get_tokenizer_path(TOKENIZER_FILE_NAME)
        )


def test_empty_table_round_trips(spark, output):
    write_token_files(
        documents(spark, []), output.path, get_tokenizer_path(TOKENIZER_FILE_NAME)
    )
    assert read_stored_tokens(spark, output.path) == []


def test_token_export_matches_reference_on_sample_corpus(spark, sample_dir):
    doc_ids, texts = zip(
        *rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    token_lists = compute_reference_token_ids(texts)
    assert rows(queries.token_export(spark, sample_dir)) == [
        (doc_id, start, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        for doc_id, start, tokens in zip(
            doc_ids, accumulate(map(len, token_lists), initial=0), token_lists
        )
    ]

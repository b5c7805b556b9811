"""Tests for the byte-level BPE tokenizer, using tiktoken as the reference implementation."""

import base64
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from lendfunnel.llm import queries
from lendfunnel.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_ids,
    encode_texts,
    build_word_table,
)
from lendfunnel.llm.memo import hash_values
from lendfunnel.llm.tables import read_table, get_tokenizer_path
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, table

RANK_FILE_NAME = "byte_bpe_50k.tiktoken"
EDGE_CASE_TEXT_STRATEGY = strategies.text(
    "ast'lL 1\n\t\r.é  \u3000\x85\x1cà😀中²", max_size=30
)


def build_tiktoken_encoder(rank_file):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module", params=[RANK_FILE_NAME, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    rank_file = Path(get_tokenizer_path(request.param)).read_bytes()
    return ByteBpe(rank_file), build_tiktoken_encoder(rank_file)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(texts=strategies.lists(EDGE_CASE_TEXT_STRATEGY, max_size=8))
def test_edge_case_texts_match_tiktoken_and_round_trip(encoders, texts):
    bpe, tiktoken_encode = encoders
    ids = bpe.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(tiktoken_encode, texts))
    assert bpe.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_all_code_points_match_tiktoken(encoders):
    code_points = [*range(0xD800), *range(0xE000, 0x110000)]
    texts = [
        "".join(f" {chr(p)}'s" for p in code_points[n : n + 64])
        for n in range(0, len(code_points), 64)
    ]
    bpe, tiktoken_encode = encoders
    actual = bpe.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[1]))
        for text, ids in zip(texts, actual)
        if ids != tiktoken_encode(text)
    ] == []


@pytest.mark.parametrize("seed", range(30))
def test_shuffled_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    multibyte_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        multibyte_tokens, len(multibyte_tokens)
    )
    rank_file = b"\n".join(
        b"%s %d" % (base64.b64encode(t), n) for n, t in enumerate(tokens)
    )
    bpe = ByteBpe(rank_file)
    tiktoken_encode = build_tiktoken_encoder(rank_file)
    for _ in range(3):
        texts = ["".join(rng.choices("aaabb ", k=rng.randrange(40))) for _ in range(50)]
        assert bpe.encode(pa.array(texts)).to_pylist() == list(
            map(tiktoken_encode, texts)
        )


def test_edge_case_rows_round_trip(spark):
    path = get_tokenizer_path(RANK_FILE_NAME)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 50_001,
        prose(1, 5000).replace(" ", ""),
        prose(2, 800_000),
        "x",
    ]
    doc_ids = [*range(len(texts) - 1), None]
    encoded_df = encode_texts(documents(spark, texts, doc_ids), path)
    tiktoken_encode = build_tiktoken_encoder(Path(path).read_bytes())
    assert rows(encoded_df) == [
        (n, tiktoken_encode(text or "")) for n, text in zip(doc_ids, texts)
    ]
    assert rows(decode_ids(encoded_df, path)) == [
        (n, (t or "").encode()) for n, t in zip(doc_ids, texts)
    ]
    assert (
        rows(encode_texts(documents(spark, ["x", "x"], [1, 1]), path))
        == [(1, [87])] * 2
    )
    assert rows(encode_texts(documents(spark, []), path)) == []


def test_word_table_is_deduplicated_and_encoding_is_independent_of_broadcast_size(
    spark,
):
    path = get_tokenizer_path(RANK_FILE_NAME)
    texts = [f" {prose(n, 200)}" for n in range(60)]
    corpus_df = documents(spark, texts)
    tiktoken_encode = build_tiktoken_encoder(Path(path).read_bytes())
    words = sorted({f" {word}".encode() for text in texts for word in text.split()})
    assert rows(build_word_table(corpus_df), "word") == list(zip(words))
    for size in 0, 40_000, 10**6:
        assert rows(encode_texts(corpus_df, path, size)) == list(
            enumerate(map(tiktoken_encode, texts))
        )


def test_precomputed_word_is_not_reencoded(encoders):
    bpe, tiktoken_encode = encoders
    word = pa.array([b" known"])
    precomputed = pa.record_batch(
        {"hash": hash_values(word), "word": word, "ids": [[-1]]}
    )
    ids = bpe.encode(pa.array(["a known word"]), precomputed).to_pylist()
    assert ids == [[*tiktoken_encode("a"), -1, *tiktoken_encode(" word")]]


def test_unknown_ids_decode_to_null(spark):
    ids = [None, [87], [87, -1], [50256], [None]]
    ids_df = table(spark, "doc_id long, ids array<int>", enumerate(ids))
    decoded_df = decode_ids(ids_df, get_tokenizer_path(RANK_FILE_NAME))
    assert rows(decoded_df) == list(enumerate([b"", b"x", None, None, None]))


def test_sample_corpus_matches_tiktoken(spark, sample_dir):
    def compute_expected_digests(doc_id, text):
        ids = tiktoken_encode(text)
        parts = (" ".join(map(str, ids)), text)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(part.encode()).hexdigest() for part in parts),
        )

    tiktoken_encode = build_tiktoken_encoder(
        Path(get_tokenizer_path(RANK_FILE_NAME)).read_bytes()
    )
    corpus = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert rows(queries.bpe_round_trip(spark, sample_dir)) == [
        compute_expected_digests(*row) for row in corpus
    ]

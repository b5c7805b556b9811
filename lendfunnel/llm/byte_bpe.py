"""Byte-level BPE encoding (by replaying merges) and decoding.

The corpus is reduced to a table of distinct words. Words that occur in multiple batches are encoded
once and their token ids are broadcast, so documents are never shuffled. All other words are encoded
locally in their batch. The ids match tiktoken's output for ordinary text.
"""

from __future__ import annotations

import base64
import re
import sys
from collections.abc import Iterator
from functools import cache, lru_cache, partial
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lendfunnel.llm.fragments import (
    MAX_TEXT_BYTES_PER_BATCH,
    split_into_fragments,
    concat_lists,
)
from lendfunnel.llm.memo import hash_values
from lendfunnel.llm.merge_replay import MergeReplay, MergeTable
from lendfunnel.llm.tables import select_texts
from lendfunnel.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    get_bytes_and_offsets,
    to_list_array,
    map_batches,
    lengths_to_offsets,
)
from lendfunnel.operators.grouping import summarize
from lendfunnel.runtime import checkpointed

MAX_BROADCAST_BYTES = 64 << 20
# GPT-2 pre-tokenization pattern: splits text into words that are merged independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BATCHES_PER_CHUNK = 16


def encode_texts(
    documents: DataFrame,
    ranks_path: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, using a file of base64 tokens and ranks.

    Null and empty texts produce no ids, and there are no special tokens. Every row is encoded in
    full and independently, including duplicates and rows with a null id. Empty input returns no
    rows, and other columns are never read. The most frequent words are broadcast, up to
    ``max_broadcast_bytes``. The rest are encoded in each batch that contains them, with the same
    result.
    """
    return _encode_documents(
        documents, ranks_path, max_broadcast_bytes, decode_too=False
    )


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's token ``ids`` to bytes, returning ``doc_id`` and ``decoded``.

    A null list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    ids_expr = "coalesce(CAST(ids AS ARRAY<INT>), array()) AS ids"
    ids_df = encoded.selectExpr("bigint(doc_id)", ids_expr)
    decode = partial(_decode_batches, Path(ranks_path).read_bytes())
    return map_batches(ids_df, decode, "doc_id long, decoded binary")


def round_trip(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Run ``encode_texts`` and ``decode_ids`` in one pass, to verify that encoding is lossless."""
    return _encode_documents(
        documents, ranks_path, MAX_BROADCAST_BYTES, decode_too=True
    )


def build_word_table(documents: DataFrame) -> DataFrame:
    """Return each distinct ``word`` (a fragment's bytes) and how many ``batches`` contain it."""

    def extract_words(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, size=MAX_TEXT_BYTES_PER_BATCH):
            yield {"word": split_into_fragments(batch["text"])[0].unique()}

    words = map_batches(
        select_texts(documents).select("text"), extract_words, "word binary"
    )
    return summarize(words, ["word"], batches="count(*)")


@cache
def pinned_pattern() -> str:
    """Return ``SPLIT_PATTERN`` with its character classes expanded to tiktoken's exact ranges.

    Regex engines differ in the Unicode version they support. A tiktoken encoding whose pattern is a
    single character class drops all other characters, which reveals the members of that class.
    """
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}

    def expand_class(char_class: str) -> str:
        probe = tiktoken.Encoding(
            char_class,
            pat_str=f"{char_class}+",
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        code_points = np.array(
            [*map(ord, bytes(probe.encode_ordinary(all_chars)).decode())]
        )
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)

    class_ranges = {
        char_class: expand_class(char_class)
        for char_class in (r"\s", r"\p{L}", r"\p{N}")
    }
    pattern = SPLIT_PATTERN.replace(
        "".join(class_ranges), "".join(class_ranges.values())
    )
    pattern = pattern.replace(r"\S", "[^{}]".format(class_ranges[r"\s"]))
    return re.sub(r"\\s|\\p{.}", lambda match: f"[{class_ranges[match[0]]}]", pattern)


class ByteBpe:
    """Byte-level BPE tokenizer that operates on Arrow arrays."""

    def __init__(self, rank_file: bytes, pattern: str | None = None) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._merges = MergeTable(ranks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(self._merges.size)), pa.large_binary()
        )
        self._split = re.compile(pattern or pinned_pattern()).findall

    def encode(
        self, texts: pa.Array, shared: pa.RecordBatch | None = None
    ) -> pa.ListArray:
        """Encode each text. ``shared`` is a lookup table of pre-encoded words, sorted by hash."""
        fragments, offsets = split_into_fragments(texts)
        dict_array = fragments.dictionary_encode()
        if not shared:
            return concat_lists(
                self.encode_fragments(dict_array.dictionary).take(dict_array.indices),
                offsets,
            )
        positions = np.searchsorted(
            shared["hash"].to_numpy()[:-1], hash_values(dict_array.dictionary)
        )
        is_cached = np.asarray(
            pc.equal(shared["word"].take(positions), dict_array.dictionary)
        )
        uncached_ids = self.encode_fragments(dict_array.dictionary.filter(~is_cached))
        ids = pa.concat_arrays(
            [
                uncached_ids,
                shared["ids"].take(positions[is_cached]).cast(uncached_ids.type),
            ]
        )
        inverse_order = np.argsort(np.argsort(is_cached, kind="stable"))
        return concat_lists(
            ids.take(inverse_order[dict_array.indices.to_numpy()]), offsets
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if any id is not in the vocabulary."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        return pc.binary_join(
            to_list_array(tokens, offsets), pa.scalar(b"", pa.large_binary())
        )

    def encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Return each fragment's token ids, replaying the merges over all fragments at once."""
        word_lists = list(
            map(self._split, fragments.cast(pa.large_string()).to_pylist())
        )
        words = pa.array(
            list(chain.from_iterable(word_lists)), pa.large_binary()
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return concat_lists(
            ids, lengths_to_offsets(np.fromiter(map(len, word_lists), np.int64))
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        merged_ids = to_list_array(
            *MergeReplay(self._merges, *get_bytes_and_offsets(words)).run()
        )
        # A word in the vocabulary encodes to that single token, even if no merge sequence yields it.
        exact_ids = pc.index_in(words, self._tokens)
        return pc.if_else(
            exact_ids.is_null(),
            merged_ids,
            to_list_array(exact_ids, np.arange(len(words) + 1)),
        )


# Cache the tokenizer per worker process so that its state is reused across tasks.
_load_tokenizer = lru_cache(maxsize=1)(ByteBpe)


def _encode_documents(
    documents: DataFrame, ranks_path: str, max_broadcast_bytes: int, decode_too: bool
) -> DataFrame:
    source = Path(ranks_path).read_bytes(), pinned_pattern()
    words = _select_most_frequent_words(
        build_word_table(documents).filter("batches > 1"), max_broadcast_bytes
    )
    lookup_df = map_batches(
        words, partial(_apply_merges, source), "hash long, word binary, ids array<int>"
    )
    shared = documents.sparkSession.sparkContext.broadcast(
        next(
            iter(lookup_df.toArrow().sort_by("hash").combine_chunks().to_batches()),
            None,
        )
    )
    schema = "doc_id long, ids array<int>" + ", decoded binary" * decode_too
    return map_batches(
        select_texts(documents),
        partial(_encode_batches, source, shared, decode_too),
        schema,
    )


def _select_most_frequent_words(words: DataFrame, budget_bytes: int) -> DataFrame:
    """Select the words that occur in the most batches and together fit in ``budget_bytes``.

    Sizes are estimated for the worst case of one token id per byte.
    """
    words = checkpointed(words.selectExpr("word", "int(8 * log2(batches)) AS level"))
    min_level = None
    level_sizes = summarize(words, ["level"], needed="sum(16 + 5L * length(word))")
    for level, level_bytes in sorted(level_sizes.collect(), reverse=True):
        if (budget_bytes := budget_bytes - level_bytes) >= 0:
            min_level = level
    return words.filter(words.level >= min_level)


def _apply_merges(source: tuple[bytes, str], batches: Batches) -> Iterator[Columns]:
    """Encode words in large chunks to amortize the fixed cost of each merge."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        for batch in split_batches([pa.concat_batches(chunk)], "word"):
            ids = _load_tokenizer(*source).encode_fragments(batch["word"])
            yield {
                "hash": hash_values(batch["word"]),
                "word": batch["word"],
                "ids": ids,
            }


def _encode_batches(
    source: tuple[bytes, str], shared: Broadcast, decode_too: bool, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches(batches, size=MAX_TEXT_BYTES_PER_BATCH):
        tokenizer = _load_tokenizer(*source)
        ids = tokenizer.encode(batch["text"], shared.value)
        columns = {"doc_id": batch["doc_id"], "ids": ids}
        yield columns | {"decoded": tokenizer.decode(ids)} if decode_too else columns


def _decode_batches(rank_file: bytes, batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches, "ids"):
        yield {
            "doc_id": batch["doc_id"],
            "decoded": _load_tokenizer(rank_file).decode(batch["ids"]),
        }

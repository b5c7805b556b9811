"""Build a benchmark index of seed n-grams and the passages to align matching documents against.

A seed is an n-gram that is unlikely to occur by chance, given the corpus frequencies of its words.
The n-gram's own frequency is ignored: an item that leaked a million times must still be detected.

A passage is either a whole item or a span that many items share around a seed, such as an
instruction. It represents all of its member items, so a seed maps to few passages no matter how
many items contain it. If the shared span is too short to count as a copy on its own, the seed also
maps to one representative item (the scout), and the remaining items go to the reserve table. Longer
n-grams starting at the same word then distinguish between those items.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendfunnel.llm.alignment import MATCH
from lendfunnel.llm.ngrams import BitmapFilter, iter_ngram_hashes, hash_words
from lendfunnel.llm.tables import apply_join_hint
from lendfunnel.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    lengths_to_offsets,
)
from lendfunnel.llm.words import WORD_ENCODING, TokenizedTexts
from lendfunnel.operators.grouping import summarize
from lendfunnel.runtime import checkpointed

# Lower and upper bounds, in matching words, on the score required for a partial match of an item.
FEWEST_WORDS, ENOUGH_WORDS = 7, 13
# An n-gram qualifies as a seed once it reaches this surprisal or this many words.
SEED_BITS, SEED_WORDS = 24, 5
# Minimum surprisal for an item shorter than SEED_WORDS words to count as evidence of contamination.
SHORT_ITEM_BITS = 36
# A seed that occurs more often than this across multiple items maps to their shared passage
# instead of to each item.
MAX_SEED_OCCURRENCES = 8

MAX_WORDS_PER_BATCH = 1 << 17
_OCCURRENCE_SCHEMA = "hash long, item long, offset int"
_SEED_SCHEMA = (
    f"{_OCCURRENCE_SCHEMA}, start int, length int, is_shared boolean, is_first boolean"
)


class BenchmarkIndex(NamedTuple):
    """Index tables backed by checkpoints. A ``passage_id`` is the hash of the passage's words."""

    seeds: DataFrame  # hash, passage_id, offset within the passage, passage length, is_scout
    reserve: DataFrame  # same schema as seeds, for the other items that contain a scout's seed
    passages: DataFrame  # passage_id, text, min_score (the minimum over its members)
    members: DataFrame  # passage_id, item (the whole item's passage_id), item_words, min_score
    item_ids: DataFrame  # item_id, item


def index_benchmark(
    benchmark: DataFrame,
    texts: DataFrame,
    min_similarity: float,
    max_broadcast_rows: int,
) -> BenchmarkIndex:
    """Index the benchmark items, selecting seeds by their words' frequencies in ``texts``."""
    raw_items = benchmark.selectExpr("bigint(item_id)", "coalesce(text, '') AS text")
    normalized = map_batches(raw_items, _normalize_texts, "item_id long, text string")
    normalized = checkpointed(normalized.selectExpr("*", "xxhash64(text) AS item"))
    items = normalized.select("item", "text").distinct()
    scored_items = checkpointed(_score_item_words(items, texts, max_broadcast_rows))
    seeds = checkpointed(
        map_batches(_add_shared_ngrams(scored_items), _generate_seeds, _SEED_SCHEMA)
    )

    min_words_expr = f"least(greatest({min_similarity}D * item_words, {FEWEST_WORDS}), {ENOUGH_WORDS})"
    full_span_expr = "named_struct('start', 0, 'length', item_words)"
    spans = checkpointed(
        summarize(seeds, ["item"], parts="collect_set(struct(start, length))")
        .join(items.selectExpr("item", "split(text, ' ') AS words"), "item")
        .selectExpr("*", "size(words) AS item_words")
        .selectExpr(
            "*",
            f"int(ceil({MATCH} * least({min_words_expr}, item_words))) AS min_score",
        )
        .selectExpr(
            "* EXCEPT (parts)", f"inline(array_union(parts, array({full_span_expr})))"
        )
        .filter(f"{MATCH} * length >= min_score")
        .selectExpr(
            "* EXCEPT (words)",
            "array_join(slice(words, start + 1, length), ' ') AS text",
        )
        .selectExpr("*", "xxhash64(text) AS passage_id")
    )
    direct_seeds = seeds.join(spans, ["item", "start", "length"]).selectExpr(
        "hash", "passage_id", "offset - start AS offset", "length", "false AS is_scout"
    )
    short_span_seeds = (
        seeds.filter(f"is_shared AND length < {ENOUGH_WORDS}")
        .join(spans.filter("passage_id = item").select("item", "item_words"), "item")
        .selectExpr(
            "hash",
            "item passage_id",
            "offset",
            "item_words length",
            "is_first is_scout",
        )
    )
    return BenchmarkIndex(
        checkpointed(
            direct_seeds.union(short_span_seeds.filter("is_scout")).distinct()
        ),
        short_span_seeds.filter("NOT is_scout"),
        summarize(spans, ["passage_id", "text"], min_score="min(min_score)"),
        spans.select("passage_id", "item", "item_words", "min_score").distinct(),
        normalized.select("item_id", "item").distinct(),
    )


def _normalize_texts(batches: Batches) -> Iterator[Columns]:
    """Normalize each text to lowercase words separated by single spaces."""
    space = " ".encode(WORD_ENCODING)
    for batch in split_batches(batches):
        tokenized = TokenizedTexts.of(batch["text"])
        words = tokenized.spellings.to_pylist()
        joined = (
            space.join(words[start:end])
            for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
        )
        yield {
            "item_id": batch["item_id"],
            "text": [text.decode(WORD_ENCODING) for text in joined],
        }


def _score_item_words(
    items: DataFrame, texts: DataFrame, max_broadcast_rows: int
) -> DataFrame:
    """Return each item's ``words``, with their ``hash`` and surprisal in ``bits``.

    Items that are too short and too common to count as evidence of contamination are dropped.
    """

    def explode_words(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            tokenized = TokenizedTexts.of(batch["text"])
            yield {
                "hash": hash_words(tokenized).view(np.int64),
                "item": batch["item"].take(tokenized.texts),
                "offset": np.arange(len(tokenized.texts))
                - tokenized.bounds[tokenized.texts],
            }

    words = checkpointed(map_batches(items, explode_words, _OCCURRENCE_SCHEMA))
    return summarize(
        words.join(
            apply_join_hint(
                _compute_surprisal(texts, words), words.count(), max_broadcast_rows
            ),
            "hash",
        ),
        ["item"],
        words="sort_array(collect_list(struct(offset, hash, bits)))",
        is_evidence=f"count(*) >= {SEED_WORDS} OR sum(bits) >= {SHORT_ITEM_BITS}",
    ).filter("is_evidence")


def _compute_surprisal(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Return each word's ``hash`` and its surprisal in ``bits``, based on corpus frequency."""
    vocabulary = words.select("hash").distinct()
    vocab_size = vocabulary.count()
    vocab_filter = BitmapFilter(vocabulary, vocab_size)

    def count_words(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            hashes = hash_words(TokenizedTexts.of(batch["text"]))
            unique_hashes, batch_counts = np.unique(
                hashes[vocab_filter.passed(hashes)], return_counts=True
            )
            yield {"hash": unique_hashes.view(np.int64), "uses": batch_counts}
            yield {
                "hash": [None],
                "uses": [len(hashes) - batch_counts.sum()],
            }  # All other words.

    partial_counts = map_batches(
        texts.select("text"), count_words, "hash long, uses long"
    )
    counts = checkpointed(summarize(partial_counts, ["hash"], uses="sum(uses)"))
    (total,) = counts.selectExpr("coalesce(sum(uses), 0)").first()
    # Round to multiples of 2**-20 so that floating-point sums are exact in any order.
    bits_expr = f"rint(log2({total + vocab_size + 1} / (coalesce(uses, 0) + 1)) * {2**20}) / {2**20} AS bits"
    return vocabulary.join(counts, "hash", "left").selectExpr("hash", bits_expr)


class _ItemWords:
    """The words of a batch of scored items, flattened into contiguous arrays."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        words = batch["words"].flatten()
        lengths = batch["words"].value_lengths().to_numpy()
        self.bounds = lengths_to_offsets(lengths)
        self.offsets = words.field("offset").to_numpy()
        self.lengths = np.repeat(lengths, lengths)
        self._items = np.repeat(batch["item"].to_numpy(), lengths)
        self._hashes = words.field("hash").to_numpy().view(np.uint64)
        prefix_bits = np.append(0, np.cumsum(words.field("bits").to_numpy()))
        min_sizes = np.searchsorted(
            prefix_bits, prefix_bits[:-1] + SEED_BITS
        ) - np.arange(len(words))
        self.shortest = min_sizes.clip(np.minimum(self.lengths, 2), SEED_WORDS)

    def ngrams(self, max_size: int) -> Iterator[tuple[int, np.ndarray, Columns]]:
        """Yield each size with the positions and rows of the n-grams long enough to be seeds."""
        for size, hashes in iter_ngram_hashes(self._hashes, max_size):
            positions = np.flatnonzero(
                (self.shortest <= size) & (self.offsets + size <= self.lengths)
            )
            columns = {
                "hash": hashes.view(np.int64),
                "item": self._items,
                "offset": self.offsets,
            }
            yield size, positions, {
                name: values[positions] for name, values in columns.items()
            }


def _add_shared_ngrams(scored_items: DataFrame) -> DataFrame:
    """Add a ``shared`` column listing each item's n-grams that are frequent across items.

    Each entry has the occurrence count (``uses``) and whether this is the smallest ``item`` that
    contains the n-gram (``is_first``).
    """

    def explode_ngrams(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, "words", MAX_WORDS_PER_BATCH):
            for size, positions, columns in _ItemWords(batch).ngrams(ENOUGH_WORDS + 1):
                yield columns | {"size": np.full(len(positions), size)}

    ngrams = map_batches(
        scored_items, explode_ngrams, f"{_OCCURRENCE_SCHEMA}, size int"
    )
    # Grouping by a struct forces a separate shuffle for the join, so Spark can split skewed keys.
    counts = summarize(
        ngrams,
        ["struct(hash) AS key"],
        uses="count(*)",
        first="min(item)",
        last="max(item)",
    )
    frequent_ngrams = counts.filter(f"uses > {MAX_SEED_OCCURRENCES} AND first < last")
    occurrences = ngrams.join(
        frequent_ngrams.select("key.hash", "uses", "first"), "hash"
    )
    shared_expr = "collect_list(struct(offset, size, uses, item = first AS is_first))"
    return scored_items.join(
        summarize(occurrences, ["item"], shared=shared_expr), "item", "left"
    )


def _generate_seeds(batches: Batches) -> Iterator[Columns]:
    """Yield each seed occurrence with the ``start`` and ``length`` of the item span it maps to.

    The shortest rare n-gram starting at each word is a seed. As long as the n-gram is widely
    shared, each extension that reduces its occurrence count is also a seed.
    """
    for batch in split_batches(batches, "words", MAX_WORDS_PER_BATCH):
        item_words = _ItemWords(batch)
        offsets, sizes, counts, first_flags = map(
            np.asarray, batch["shared"].flatten().flatten()
        )
        item_starts = np.repeat(
            item_words.bounds[:-1], batch["shared"].value_lengths().fill_null(0)
        )
        ngram_counts, is_first = np.zeros(
            (2, ENOUGH_WORDS + 2, len(item_words.offsets)), np.int64
        )
        (
            ngram_counts[sizes, item_starts + offsets],
            is_first[sizes, item_starts + offsets],
        ) = (counts, first_flags)
        for size, positions, columns in item_words.ngrams(ENOUGH_WORDS):
            is_seed = (item_words.shortest[positions] == size) | (
                ngram_counts[size] != ngram_counts[size - 1]
            )[positions]
            positions = positions[is_seed]
            is_shared = ngram_counts[size, positions] > 0
            starts, ends = _find_common_spans(ngram_counts, positions, size)
            yield {name: values[is_seed] for name, values in columns.items()} | {
                "start": np.where(
                    is_shared, starts - positions + item_words.offsets[positions], 0
                ),
                "length": np.where(
                    is_shared, ends - starts, item_words.lengths[positions]
                ),
                "is_shared": is_shared,
                "is_first": is_first[size, positions] > 0,
            }


def _find_common_spans(
    counts: np.ndarray, positions: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the span common to all occurrences of each shared n-gram.

    ``counts`` holds n-gram occurrence counts, indexed by size and position. If extending an n-gram
    by one word leaves its count unchanged, that word is present in every occurrence. The result
    depends only on the n-gram, not on the item.
    """
    max_size = ENOUGH_WORDS
    starts = positions
    sizes = np.full(len(positions), size)
    for left_step in [0] * (max_size - size) + [1] * (max_size - size):
        can_extend = (sizes < max_size) & (
            counts[sizes + 1, starts - left_step] == counts[size, positions]
        )
        can_extend &= counts[size, positions] > 0
        starts = starts - left_step * can_extend
        sizes = sizes + can_extend
    max_size_counts = counts[max_size]
    extended_counts = counts[max_size + 1]
    left_bounds = np.flatnonzero(
        (max_size_counts != np.roll(extended_counts, 1)) | (max_size_counts == 0)
    )
    right_bounds = np.flatnonzero(
        (max_size_counts != extended_counts) | (max_size_counts == 0)
    )
    first = left_bounds[np.searchsorted(left_bounds, starts, "right") - 1]
    last = right_bounds[np.searchsorted(right_bounds, starts)]
    return (
        np.where(sizes < max_size, starts, first),
        np.where(sizes < max_size, starts, last) + sizes,
    )

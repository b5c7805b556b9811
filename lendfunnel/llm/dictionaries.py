"""Train one Zstandard dictionary on toxic text and one on ordinary (non-toxic) text.

Zstandard's built-in trainer selects passages that cover the most frequent shingles in its samples.
Labels apply to whole documents, but only a few percent of the words are abusive, so the most
frequent shingles are the same in both classes. Instead, each dictionary is built from passages of
its own class that cover that class's discriminative shingles. The ordinary dictionary also gets
hard negatives: benign passages that contain a toxic shingle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, xxhash64

from lendfunnel.llm.tables import select_texts
from lendfunnel.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    split_batches,
    map_batches,
    iter_weighted_slices,
)
from lendfunnel.llm.windows import (
    CODE_BYTES,
    SHINGLE_BYTES,
    NormalizedTexts,
    shingle_codes,
)

# A shingle is discriminative if it is at least this many times more frequent in one class and the
# difference is statistically significant.
MIN_ODDS = 6
FALSE_DISCOVERY_RATE = 0.01

_MIN_DOCUMENT_FREQUENCY = 3
_SKETCH_SIZE = 16
# Shingle codes are range-partitioned and counted one range at a time to limit memory use.
_RANGE_STARTS = np.arange(16, dtype=np.uint64) << 60
# Trailing padding, because Zstandard does not index the last bytes of a dictionary.
_END_MARKER = bytes(range(1, 2 * CODE_BYTES + 1))


class TrainingLimits(NamedTuple):
    """Per-class size limits for training."""

    sample_rows: int = 20_000  # max labelled documents, sampled by id hash
    sample_bytes: int = (
        8 << 20
    )  # byte budget for the sampled texts, which are never truncated
    dictionary_bytes: int = (
        1 << 20
    )  # max dictionary size; most discriminative passages come first


class Dictionaries(NamedTuple):
    """The raw content of the two dictionaries."""

    toxic: bytes
    ordinary: bytes


def train_dictionaries(
    documents: DataFrame, labels: DataFrame, bounds: TrainingLimits
) -> Dictionaries:
    """Train on a bounded sample of documents. ``labels`` has a boolean ``toxic`` for some ids."""
    toxic_df, ordinary_df = (
        labels.filter(condition)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(bounds.sample_rows)
        for condition in ("toxic", "NOT toxic")
    )
    sample_df = (
        select_texts(documents)
        .join(broadcast(toxic_df.union(ordinary_df)), "doc_id")
        .select("toxic", "text")
        .repartition(1)
        .sortWithinPartitions(xxhash64("text"), desc("toxic"))
    )
    dictionaries_df = map_batches(
        sample_df, partial(_train_partition, bounds), "toxic binary, ordinary binary"
    )
    return Dictionaries(
        *map(bytes, next(iter(dictionaries_df.collect()), (_END_MARKER, _END_MARKER)))
    )


def _fit_dictionaries(
    toxic_texts: list[np.ndarray], ordinary_texts: list[np.ndarray], max_bytes: int
) -> Dictionaries:
    """Build dictionaries of at most ``max_bytes`` each from the normalized texts of each class."""
    if not (toxic_texts and ordinary_texts):
        return Dictionaries(_END_MARKER, _END_MARKER)
    codes, counts, class_priors = _find_common_shingles(toxic_texts, ordinary_texts)
    # Log-likelihood ratio against the null hypothesis that a shingle is distributed across the
    # classes in the same proportions as all shingles.
    expected = counts.sum(axis=1, keepdims=True) * class_priors
    log_ratios = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    rates = counts / class_priors
    ranked_indices = np.argsort(-log_ratios, kind="stable")

    def select_discriminative(label: int) -> np.ndarray:
        candidates = ranked_indices[
            (rates[:, label] >= MIN_ODDS * rates[:, 1 - label])[ranked_indices]
        ]
        num_tests = np.count_nonzero(counts[:, label] >= _MIN_DOCUMENT_FREQUENCY)
        return codes[
            candidates[: _count_discoveries(log_ratios[candidates], num_tests)]
        ]

    toxic_codes = select_discriminative(0)
    benign_codes = codes[rates[:, 0] < MIN_ODDS * rates[:, 1]]
    hard_negatives = np.intersect1d(
        _find_enclosing_shingles(ordinary_texts, toxic_codes), benign_codes
    )
    return Dictionaries(
        _select_covering_passages(toxic_texts, toxic_codes, max_bytes),
        _select_covering_passages(
            ordinary_texts,
            np.append(hard_negatives, select_discriminative(1)),
            max_bytes,
        ),
    )


def _train_partition(bounds: TrainingLimits, batches: Batches) -> Iterator[Columns]:
    samples = {
        True: _DeduplicatedSample(bounds.sample_bytes),
        False: _DeduplicatedSample(bounds.sample_bytes),
    }
    for batch in split_batches(batches):
        data, starts, lengths = NormalizedTexts.of(batch["text"])
        for is_toxic, start, length in zip(batch["toxic"].to_pylist(), starts, lengths):
            samples[is_toxic].offer(
                data[start - 1 : start + length + SHINGLE_BYTES[-1]]
            )
    dictionaries = _fit_dictionaries(
        samples[True].texts, samples[False].texts, bounds.dictionary_bytes
    )
    yield {name: [content] for name, content in dictionaries._asdict().items()}


class _DeduplicatedSample:
    """A size-limited sample of texts that skips near-duplicates.

    Near-duplicates would make their benign passages look discriminative.
    """

    def __init__(self, max_bytes: int) -> None:
        self.texts: list[np.ndarray] = []
        self._room = max_bytes
        self._first_holders: dict[int, int] = {}

    def offer(self, text: np.ndarray) -> None:
        if len(text) > self._room:
            return
        *_, codes = shingle_codes(text)
        sketch = _deduplicate_codes(codes)[:_SKETCH_SIZE].tolist()
        overlap_counts = Counter(
            self._first_holders[c] for c in sketch if c in self._first_holders
        )
        if 2 * max(overlap_counts.values(), default=0) <= len(sketch):
            for code in sketch:
                self._first_holders.setdefault(code, len(self.texts))
            self.texts.append(text.copy())
            self._room -= len(text)


def _deduplicate_codes(codes: np.ndarray) -> np.ndarray:
    codes = np.sort(codes)
    return codes[np.append(True, codes[1:] != codes[:-1])]


def _find_common_shingles(
    *texts_by_class: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return frequent shingles, their per-class document counts, and class shares of all shingles."""
    codes_by_class = []
    for texts in texts_by_class:
        codes_by_class.append(
            np.concatenate(
                [_deduplicate_codes(c) for text in texts for c in shingle_codes(text)]
            )
        )
        codes_by_class[-1].sort()
    frequent_codes = []
    for partitions in zip(
        *(np.split(c, np.searchsorted(c, _RANGE_STARTS[1:])) for c in codes_by_class)
    ):
        codes, doc_counts = np.unique(np.concatenate(partitions), return_counts=True)
        frequent_codes.append(codes[doc_counts >= _MIN_DOCUMENT_FREQUENCY])
    codes, totals = np.concatenate(frequent_codes), np.array(
        list(map(len, codes_by_class))
    )
    counts = [
        np.searchsorted(c, codes, "right") - np.searchsorted(c, codes)
        for c in codes_by_class
    ]
    return codes, np.column_stack(counts), totals / totals.sum()


def _count_discoveries(log_ratios: np.ndarray, num_tests: int) -> int:
    """Count the log-likelihood ratios, sorted descending, that pass Benjamini-Hochberg."""
    thresholds = FALSE_DISCOVERY_RATE * np.arange(1, len(log_ratios) + 1)
    return (
        np.flatnonzero(num_tests * np.exp(-log_ratios) <= thresholds).max(initial=-1)
        + 1
    )


def _find_enclosing_shingles(
    texts: list[np.ndarray], target_codes: np.ndarray
) -> np.ndarray:
    """Return the long shingles that start or end with a short shingle in ``target_codes``."""
    matches = []
    for short_codes, long_codes in map(shingle_codes, _iter_text_batches(texts)):
        is_target = _ranks(short_codes, target_codes) >= 0
        matches.append(
            long_codes[is_target[: len(long_codes)] | is_target[-len(long_codes) :]]
        )
    return np.concatenate(matches)


def _select_covering_passages(
    texts: list[np.ndarray], target_codes: np.ndarray, max_bytes: int
) -> bytes:
    """Greedily select passages that cover ``target_codes``, which are given in priority order.

    A passage is a contiguous run of target shingles. Ties go to the most frequent passage.
    """
    passage_counts: Counter[tuple[int, ...]] = Counter()
    for batch in _iter_text_batches(texts):
        for codes in shingle_codes(batch):
            ranks = _ranks(codes, target_codes)
            boundaries = np.flatnonzero(
                np.diff(ranks >= 0, prepend=False, append=False)
            )
            passage_counts.update(
                tuple(ranks[start:stop].tolist())
                for start, stop in boundaries.reshape(-1, 2)
            )
    selected = []
    covered = set()
    max_codes = (max_bytes - len(_END_MARKER)) // CODE_BYTES
    for passage in sorted(
        passage_counts, key=lambda ranks: (min(ranks), -passage_counts[ranks], ranks)
    ):
        if len(selected) + len(passage) <= max_codes and not covered.issuperset(
            passage
        ):
            selected += passage
            covered.update(passage)
    return target_codes[selected].tobytes() + _END_MARKER


def _iter_text_batches(texts: list[np.ndarray]) -> Iterator[np.ndarray]:
    return (
        np.concatenate(texts[chunk])
        for chunk in iter_weighted_slices(list(map(len, texts)), BATCH_BYTES)
    )


def _ranks(codes: np.ndarray, target_codes: np.ndarray) -> np.ndarray:
    return pc.index_in(pa.array(codes), pa.array(target_codes)).fill_null(-1).to_numpy()

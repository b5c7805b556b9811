"""Detect exact and edited copies of benchmark items in training documents.

Document n-grams are joined to the items' seeds (rare n-grams). Smith-Waterman alignment then scores
the excerpt around each seed hit against that seed's passage, which is either a whole item or text
shared by many items. See ``benchmark_index``. Compute and row counts scale with the number of
documents plus the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendfunnel.llm.alignment import MATCH, Spans, align
from lendfunnel.llm.benchmark_index import (
    ENOUGH_WORDS,
    SEED_WORDS,
    MAX_WORDS_PER_BATCH,
    BenchmarkIndex,
    index_benchmark,
)
from lendfunnel.llm.ngrams import (
    BitmapFilter,
    extend_ngram_hashes,
    iter_ngram_hashes,
    hash_words,
)
from lendfunnel.llm.tables import (
    DOCUMENT_KEY_TYPE,
    apply_join_hint,
    select_keyed_texts,
    exclude_documents,
)
from lendfunnel.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    iter_weighted_slices,
)
from lendfunnel.llm.words import TokenizedTexts
from lendfunnel.operators.grouping import summarize
from lendfunnel.runtime import checkpointed

MIN_SIMILARITY = 0.45
MAX_BROADCAST_ROWS = 500_000

_TEXT_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, text string"
_EXCERPT_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, first long, stop long, origin long, excerpt string"
)
_ALIGNMENT_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, passage_id long, score int, similarity double, start int, end int"


@dataclass(frozen=True)
class Contamination:
    """Alignments that meet the match threshold, with reports derived from them.

    ``start`` and ``end`` (exclusive) are code point offsets. Ties go to the earliest position.
    """

    alignments: DataFrame
    index: BenchmarkIndex

    def copies(self) -> DataFrame:
        """Return the best alignment for each matching (``doc_id``, ``passage_id``) pair.

        ``n_items`` counts the passage's items whose score threshold is met, and ``item_id`` is the
        smallest of their ids.
        """
        thresholds_df = summarize(
            self.members(),
            ["passage_id", "min_score"],
            items="count(*)",
            item_id="min(item_id)",
        )
        best_df = _best(self.alignments, "passage_id")
        return summarize(
            best_df.join(thresholds_df, "passage_id").filter("score >= min_score"),
            best_df.columns,
            item_id="min(item_id)",
            n_items="sum(items)",
        ).selectExpr("doc_id", "item_id", "* EXCEPT (doc_id, item_id)")

    def members(self) -> DataFrame:
        """Return each (``item_id``, ``passage_id``) pair with its ``item_words`` and ``min_score``.

        An item too short to indicate contamination gets one row, with nulls in the other columns.
        """
        return self.index.item_ids.join(self.index.members, "item", "left").drop("item")

    def item_report(self) -> DataFrame:
        """Return ``members`` plus ``n_documents``, the number of documents meeting ``min_score``."""
        score_counts_df = summarize(
            _best(self.alignments, "passage_id"),
            ["passage_id", "score"],
            documents="count(*)",
        )
        members_df = self.members()
        return summarize(
            members_df.join(score_counts_df, "passage_id", "left"),
            members_df.columns,
            n_documents="sum(IF(score >= min_score, documents, 0))",
        )

    def links(self) -> DataFrame:
        """Expand ``copies`` to one row per (``doc_id``, ``item_id``). The result can be very large.

        For matches through a shared passage, aligning the whole item might have scored higher.
        """
        pairs_df = self.alignments.drop("similarity").join(self.members(), "passage_id")
        similarity_sql = f"score / ({MATCH} * item_words) AS similarity"
        return _best(
            pairs_df.filter("score >= min_score").selectExpr("*", similarity_sql),
            "item_id",
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    every_item: bool = True,
) -> Contamination:
    """Find the documents that contain copies of benchmark items.

    Word comparison ignores case and punctuation. ``score`` adds 2 per matching word and -1 per
    substitution, insertion or deletion, and ``similarity`` divides it by the score of an exact
    match. An alignment is a match if it reaches both ``min_similarity`` and the score of 7 matching
    words, reaches the score of 13 matching words, or is exact. The same rule applies to a passage
    or instruction shared by many items, and a match counts for each of them. Items shorter than
    five words are ignored unless their words are rare enough to carry 36 bits of information.

    Items generated from a template with only short fixed parts have no shared passage. A copy of
    one is aligned against all of them. Disabling ``every_item`` skips this step and still finds the
    same documents.

    Null texts and texts without words match nothing. Duplicate rows count once, null ids are kept,
    empty input yields no matches, and only the ids and ``text`` are read. Seeds, passage words and
    excerpt spans are each broadcast up to ``max_broadcast_rows``. Above that they are shuffled,
    along with the texts that may contain an excerpt, and the result is the same.
    """
    texts = select_keyed_texts(documents)
    index = index_benchmark(benchmark, texts, min_similarity, max_broadcast_rows)
    align_candidates = partial(_aligned, texts, index.passages, max_broadcast_rows)

    num_seeds = index.seeds.count()
    extract_ngrams = partial(_extract_ngrams, BitmapFilter(index.seeds, num_seeds))
    ngrams_df = map_batches(
        texts, extract_ngrams, f"document {DOCUMENT_KEY_TYPE}, place long, hash long"
    )
    candidates = _build_candidates(
        ngrams_df.join(
            apply_join_hint(index.seeds, num_seeds, max_broadcast_rows), "hash"
        )
    )
    alignments_df = align_candidates(candidates)
    if (
        every_item
        and not (
            hits_df := _get_confirmed_probe_hits(candidates, alignments_df, index)
        ).isEmpty()
    ):
        alignments_df = alignments_df.union(
            align_candidates(_build_candidates(hits_df.join(index.reserve, "hash")))
        )
    return Contamination(alignments_df, index)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Drop the documents that match any benchmark item, preserving all columns."""
    contamination = find_contamination(
        documents, benchmark, min_similarity, every_item=False
    )
    return exclude_documents(documents, contamination.alignments)


def _best(alignments_df: DataFrame, key: str) -> DataFrame:
    best_sql = "min(struct(-score AS cost, start, end, similarity))"
    return summarize(
        alignments_df, ["document.doc_id AS doc_id", key], best=best_sql
    ).selectExpr(
        "doc_id",
        key,
        "-best.cost AS score",
        "best.similarity",
        "best.start",
        "best.end",
    )


def _extract_ngrams(sieve: BitmapFilter, batches: Batches) -> Iterator[Columns]:
    """Yield the document n-grams that may be seeds. ``place`` is the offset of the first word."""
    for batch in split_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        for ngram_size, positions, hashes in _filter_ngrams(sieve, hash_words(words)):
            text_indices = words.texts[positions]
            in_bounds = positions + ngram_size <= words.bounds[text_indices + 1]
            yield {
                "document": batch["document"].take(text_indices[in_bounds]),
                "place": (positions - words.bounds[text_indices])[in_bounds],
                "hash": hashes[in_bounds].view(np.int64),
            }


def _filter_ngrams(
    sieve: BitmapFilter, words: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n-gram size with the positions and hashes that pass the bitmap filter.

    A long seed can only start where a short one does, so only those positions are extended.
    """
    seed_starts = np.empty(0, np.int64)
    for ngram_size, hashes in iter_ngram_hashes(words, SEED_WORDS):
        positions = sieve.passed(hashes)
        seed_starts = np.union1d(seed_starts[seed_starts < len(hashes)], positions)
        yield ngram_size, positions, hashes[positions]
    hashes = hashes[seed_starts]
    for ngram_size in range(SEED_WORDS + 1, ENOUGH_WORDS + 1):
        hashes = extend_ngram_hashes(
            hashes, words.take(seed_starts + ngram_size - 1, mode="clip")
        )
        hit_indices = sieve.passed(hashes)
        yield ngram_size, seed_starts[hit_indices], hashes[hit_indices]


def _build_candidates(hits_df: DataFrame) -> DataFrame:
    """Pair each passage with the ``document`` word range, ``first`` to ``stop``, that may match it.

    Each seed hit implies a start offset for its passage. The offset is bucketed so that seeds from
    the same copy share an excerpt, which is padded by half the passage length on each side to allow
    for insertions.
    """
    margin_sql = "(length DIV 2 + 1)"
    bucket_start_sql = f"(place - offset - pmod(place - offset, {margin_sql}))"
    first_sql = f"greatest({bucket_start_sql} - {margin_sql}, 0) AS first"
    stop_sql = f"{bucket_start_sql} + length + 2 * {margin_sql} AS stop"
    probes_sql = "collect_set(struct(hash, place)) FILTER (WHERE is_scout)"
    return checkpointed(
        summarize(
            hits_df, ["document", "passage_id", first_sql, stop_sql], scouts=probes_sql
        )
    )


def _aligned(
    texts: DataFrame,
    passages: DataFrame,
    max_broadcast_rows: int,
    candidates: DataFrame,
) -> DataFrame:
    passages = checkpointed(
        passages.join(candidates.select("passage_id").distinct(), "passage_id")
    )
    (num_words,) = passages.selectExpr(
        "coalesce(sum(size(split(text, ' '))), 0)"
    ).first()
    spans_df = summarize(
        candidates, ["document"], spans="collect_set(struct(first, stop))"
    )
    if (num_candidates := candidates.count()) > max_broadcast_rows:
        digest_filter = BitmapFilter(
            candidates.selectExpr("document.digest AS hash"), num_candidates
        )
        texts = map_batches(
            texts, partial(_prefilter_texts, digest_filter), _TEXT_SCHEMA
        )
    candidate_texts_df = texts.join(
        apply_join_hint(spans_df, num_candidates, max_broadcast_rows), "document"
    )
    excerpts_df = map_batches(candidate_texts_df, _extract_excerpts, _EXCERPT_SCHEMA)
    pairs_df = candidates.drop("scouts").join(
        excerpts_df.hint("merge"), ["document", "first", "stop"]
    )
    pairs_df = pairs_df.join(
        apply_join_hint(passages, num_words, max_broadcast_rows), "passage_id"
    )
    return checkpointed(map_batches(pairs_df, _align_excerpts, _ALIGNMENT_SCHEMA))


def _get_confirmed_probe_hits(
    candidates: DataFrame, alignments_df: DataFrame, index: BenchmarkIndex
) -> DataFrame:
    """Return probe seed hits (``scouts``) whose item matched, unless a shared passage explains it.

    Such a document may be an instance of a template, so it may also match the other items that
    contain the seed.
    """
    matches_df = alignments_df.select("document", "passage_id")
    probes_df = candidates.filter("size(scouts) > 0").join(
        matches_df, matches_df.columns, "left_semi"
    )
    shared_passages_df = index.members.filter("passage_id <> item").select(
        "item", "passage_id"
    )
    shared_matches_df = (
        probes_df.selectExpr("document", "passage_id AS item")
        .join(shared_passages_df, "item")
        .join(matches_df, matches_df.columns, "left_semi")
        .selectExpr("document", "item AS passage_id")
    )
    confirmed_df = probes_df.join(shared_matches_df, matches_df.columns, "left_anti")
    return checkpointed(confirmed_df.selectExpr("document", "inline(scouts)"))


def _prefilter_texts(sieve: BitmapFilter, batches: Batches) -> Iterator[Columns]:
    """Keep only the documents that may contain an excerpt, to avoid shuffling the rest."""
    for batch in batches:
        digests = batch["document"].field("digest").to_numpy().view(np.uint64)
        filtered_batch = batch.take(sieve.passed(digests))
        yield {"document": filtered_batch["document"], "text": filtered_batch["text"]}


def _extract_excerpts(batches: Batches) -> Iterator[Columns]:
    """Yield the text of each of a document's ``spans``, with its code point offset as ``origin``."""
    for batch in split_batches(batches):
        words, texts = TokenizedTexts.of(batch["text"]), batch["text"].to_pylist()
        word_starts, word_stops = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        text_indices = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().to_numpy()
        )
        char_starts = words.starts[words.bounds[text_indices] + word_starts]
        char_ends = words.ends[
            np.minimum(
                words.bounds[text_indices] + word_stops, words.bounds[text_indices + 1]
            )
            - 1
        ]
        for chunk in iter_weighted_slices(
            word_stops - word_starts, MAX_WORDS_PER_BATCH
        ):
            char_ranges = zip(text_indices[chunk], char_starts[chunk], char_ends[chunk])
            yield {
                "document": batch["document"].take(text_indices[chunk]),
                "first": word_starts[chunk],
                "stop": word_stops[chunk],
                "origin": char_starts[chunk],
                "excerpt": [
                    texts[text_index][start:end]
                    for text_index, start, end in char_ranges
                ],
            }


def _align_excerpts(batches: Batches) -> Iterator[Columns]:
    """Align each ``excerpt`` with its passage ``text`` and keep those that reach ``min_score``."""

    def to_spans(words: TokenizedTexts, vocabulary: pa.Array) -> Spans:
        return Spans(words.ids_in(vocabulary), words.bounds[:-1], np.diff(words.bounds))

    for batch in split_batches(split_batches(batches), "excerpt"):
        passages = TokenizedTexts.of(batch["text"])
        excerpts = TokenizedTexts.of(batch["excerpt"])
        vocabulary, passage_lengths = passages.spellings.unique(), np.diff(
            passages.bounds
        )
        scores, starts, stops = align(
            to_spans(passages, vocabulary), to_spans(excerpts, vocabulary)
        )
        match_indices = np.flatnonzero(scores >= batch["min_score"].to_numpy())
        char_offsets = batch["origin"].to_numpy()[match_indices]
        word_offsets = excerpts.bounds[match_indices]
        yield {
            "document": batch["document"].take(match_indices),
            "passage_id": batch["passage_id"].take(match_indices),
            "score": scores[match_indices],
            "similarity": (scores / (MATCH * passage_lengths))[match_indices],
            "start": char_offsets
            + excerpts.starts[word_offsets + starts[match_indices]],
            "end": char_offsets
            + excerpts.ends[word_offsets + stops[match_indices] - 1],
        }

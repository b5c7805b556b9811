"""Tests for decontamination, checked against brute-force alignment of all document-item pairs."""

import random

import numpy as np
import pytest

from lendfunnel.llm import decontamination, queries
from lendfunnel.llm.alignment import Spans, align
from lendfunnel.llm.decontamination import drop_contaminated, find_contamination
from lendfunnel.llm.tables import read_table
from lendfunnel.runtime import checkpointed
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, plan, prose, table


def smith_waterman(item, passage):
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for n, passage_word in enumerate(passage):
            diagonal_score = prev_row[n] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[n + 1] - 1, row[n] - 1))
        best_score = max(best_score, *row)
    return best_score


def benchmark(spark, items):
    return table(spark, "item_id long, text string", enumerate(items))


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = ["other"] * rng.randrange(2)
    return " ".join(words)


def test_align_returns_optimal_score_and_span():
    def to_spans(sequences):
        lengths = np.array(list(map(len, sequences)))
        return Spans(np.concatenate(sequences), np.cumsum(lengths) - lengths, lengths)

    rng = random.Random(1)
    items = [rng.choices(range(4), k=rng.randint(1, 20)) for _ in range(300)]
    passages = [rng.choices(range(-1, 4), k=rng.randint(1, 50)) for _ in items]
    for item, passage, alignment in zip(
        items, passages, align(to_spans(items), to_spans(passages)).T
    ):
        score, start, end = alignment
        assert (
            score
            == smith_waterman(item, passage)
            == smith_waterman(item, passage[start:end])
        )


@pytest.mark.parametrize("limit", [10**6, 400, 0])
def test_detects_edited_copies_with_exact_scores(spark, limit):
    rng = random.Random(2)
    items = [prose(n, 15 + 5 * n) for n in range(5)]
    texts = [
        f"{prose(100 + n, n % 50)} {apply_random_edits(items[n % 5], n % 17, rng)} {prose(900 + n, n % 30)}"
        for n in range(200)
    ]
    scores = (
        (doc_id, item_id, smith_waterman(item.split(), text.split()))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    )
    min_scores = [14, 18, 23, 26, 26]
    expected = [row for row in scores if row[2] >= min_scores[row[1]]]
    corpus_df = documents(spark, [*texts, prose(7, 50_000)])
    links_df = find_contamination(
        corpus_df, benchmark(spark, items), max_broadcast_rows=limit
    ).links()
    assert rows(links_df, "doc_id", "item_id", "score") == expected


def test_detects_heavily_duplicated_item_and_item_with_only_common_words(spark):
    items = [prose(1, 20), "to be or not to be"]
    corpus_df = documents(
        spark, [items[0]] * 500 + ["be to or to not " * 200, "To be, or NOT to be?"]
    )
    links_df = find_contamination(corpus_df, benchmark(spark, items)).links()
    assert rows(links_df, "doc_id", "item_id") == [
        *((n, 0) for n in range(500)),
        (501, 1),
    ]
    assert rows(links_df.where("item_id = 1"), "doc_id", "start", "end") == [
        (501, 0, 19)
    ]


def test_detects_duplicate_items_and_items_with_shared_instruction(spark):
    instruction = prose(1, 15)
    duplicate_item = prose(2, 20)
    items = [f"{instruction} {prose(100 + n, 20)}" for n in range(50)] + [
        duplicate_item
    ] * 50
    corpus_df = documents(
        spark, [instruction, items[7], duplicate_item, prose(3, 50_000)]
    )
    links_df = find_contamination(corpus_df, benchmark(spark, items)).links()
    # An item is aligned in full if its first word after the instruction matches the document's.
    # Otherwise, only the shared instruction is aligned.
    next_word_matches = [
        item.split()[15] == items[7].split()[15] for item in items[:50]
    ]
    aligned_texts = [
        item if is_match else instruction
        for item, is_match in zip(items, next_word_matches)
    ]
    assert rows(links_df, "doc_id", "item_id", "score") == [
        *((0, n, 30) for n in range(50)),
        *(
            (1, n, smith_waterman(aligned_texts[n].split(), items[7].split()))
            for n in range(50)
        ),
        *((2, n, 40) for n in range(50, 100)),
    ]


@pytest.mark.parametrize("shared_words, links", [(14, 300 * 300), (10, 0)])
def test_alignment_and_row_counts_scale_linearly(
    spark, monkeypatch, shared_words, links
):
    def aligned_spy(*args):
        alignment_counts.append(args[-1].count())
        return original_aligned(*args)

    def make_text(name):
        return f"{prose(1, shared_words)} {name} {prose(name, 40)} {name} answer by one letter only"

    original_aligned = decontamination._aligned
    alignment_counts = []
    monkeypatch.setattr(decontamination, "_aligned", aligned_spy)
    corpus_df = documents(spark, [make_text(f"d{n}") for n in range(300)])
    result = find_contamination(
        corpus_df, benchmark(spark, [make_text(f"i{n}") for n in range(300)])
    )
    assert sum(alignment_counts) < 3 * 300 and result.copies().count() < 3 * 300
    assert result.members().count() <= 2 * 300 and result.links().count() == links
    assert (
        result.copies().where("n_items = 300 AND item_id = 0").count() == links // 300
    )


def test_finds_all_links_for_nested_passages_and_templated_items(spark):
    rng = random.Random(3)
    passages = [prose(n, words) for n, words in enumerate([8, 9, 14, 15, 30, 6, 6, 6])]

    def make_text(name):
        if rng.random() < 0.3:
            return f" {name} ".join(passages[5:])
        prefix = " ".join(sorted(rng.sample(passages[:5], rng.randint(1, 2))))
        return f"{prefix} {prose(name, rng.choice([0, 5, 20]))}"

    items = [make_text(f"i{n}") for n in range(120)]
    texts = [make_text(f"d{n}") for n in range(40)]
    scores = {
        (doc_id, item_id): score
        for doc_id, words in enumerate(map(str.split, texts))
        for item_id, item in enumerate(map(str.split, items))
        if (score := smith_waterman(item, words))
        >= 2 * min(max(0.45 * len(item), 7), 13)
    }
    corpus_df = documents(spark, [*texts, prose(99, 50_000)])
    links = rows(find_contamination(corpus_df, benchmark(spark, items)).links())
    assert [row[:2] for row in links] == sorted(scores)
    assert all(row[2] <= scores[row[:2]] for row in links)
    clean_rows = rows(drop_contaminated(corpus_df, benchmark(spark, items)), "doc_id")
    assert {doc_id for (doc_id,) in clean_rows} == set(range(41)) - {
        doc_id for doc_id, _ in scores
    }


def test_short_item_matches_only_if_its_words_are_rare(spark):
    items_df = benchmark(spark, ["the", "of the ba", "quokka zymurgy fjord", None])
    texts = [f"{prose(n, 2000)} of the ba" for n in range(50)] + [
        "a Quokka, zymurgy, fjord"
    ]
    result = find_contamination(documents(spark, texts), items_df)
    assert rows(result.copies(), "doc_id", "item_id", "n_items") == [(50, 2, 1)]
    report = rows(result.item_report(), "item_id", "min_score", "n_documents")
    assert report == [(0, None, 0), (1, None, 0), (2, 6, 1), (3, None, 0)]


def test_document_with_shared_passage_is_linked_to_each_item_and_dropped(spark):
    passage = prose(1, 200)
    items_df = benchmark(spark, [f"{passage} {prose(100 + n, 20)}" for n in range(21)])
    corpus_df = documents(spark, [passage, prose(3, 50_000)])
    links_df = find_contamination(corpus_df, items_df).links()
    assert rows(links_df, "doc_id", "item_id", "score") == [
        (0, n, 400) for n in range(21)
    ]
    assert rows(drop_contaminated(corpus_df, items_df), "doc_id") == [(1,)]


def test_detects_common_word_passage_from_item_with_rarer_words(spark):
    passage = "to be or not to be or to be not or not to"
    corpus_df = documents(spark, [passage, "be be or or to to not not " * 200])
    items_df = benchmark(spark, [f"{prose(1, 20)} not or be to {passage}"])
    links_df = find_contamination(corpus_df, items_df).links()
    assert rows(links_df, "doc_id", "item_id", "score") == [(0, 0, 26)]


def test_benchmark_texts_are_not_collected_to_driver(spark, monkeypatch):
    items = [prose(n, 20) for n in range(30)]
    corpus_df = documents(spark, [items[7], prose(99, 500)])
    collected_types = set()

    def spy_on(action):
        def wrapper(df):
            collected_types.update(dtype for _, dtype in df.dtypes)
            return action(df)

        return wrapper

    for name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
        monkeypatch.setattr(
            type(corpus_df), name, spy_on(getattr(type(corpus_df), name))
        )
    links_df = find_contamination(corpus_df, benchmark(spark, items)).links()
    assert collected_types <= {"bigint"}
    assert rows(links_df, "doc_id", "item_id") == [(0, 7)]


@pytest.mark.parametrize("limit, broadcast", [(20, True), (0, False)])
def test_items_are_broadcast_only_within_row_limit(
    spark, monkeypatch, limit, broadcast
):
    def checkpoint_spy(df):
        plans.append(plan(df))
        return checkpointed(df)

    plans = []
    monkeypatch.setattr(decontamination, "checkpointed", checkpoint_spy)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    corpus_df = documents(session, [prose(1, 20)])
    items_df = benchmark(session, [prose(1, 20)])
    links_df = find_contamination(corpus_df, items_df, max_broadcast_rows=limit).links()
    assert rows(links_df, "doc_id", "item_id", "score") == [(0, 0, 40)]
    assert ("BroadcastHashJoin" in "".join(plans)) == broadcast


def test_edge_case_rows(spark):
    item, filler = prose(1, 30), prose(2, 300_000)
    head = " ".join(item.split()[:9])
    tail = " ".join(item.split()[9:18])
    texts = [
        *EDGE_CASE_TEXTS,
        head,
        tail,
        f"😀 {item} {item}",
        item,
        item,
        f"{filler} {item}",
    ]
    corpus_df = documents(
        spark, texts, ids=[*[9] * (len(EDGE_CASE_TEXTS) + 2), None, 1, 1, 2]
    )
    items_df = benchmark(spark, [None, "", "?!", item])
    assert rows(find_contamination(corpus_df, items_df.union(items_df)).links()) == [
        (doc_id, 3, 60, 1, start, start + len(item))
        for doc_id, start in [(1, 0), (2, len(filler) + 1), (None, 2)]
    ]
    clean_df = drop_contaminated(corpus_df, items_df)
    assert clean_df.dtypes == corpus_df.dtypes
    assert rows(clean_df) == rows(corpus_df.where("doc_id = 9"))


@pytest.mark.parametrize(
    "texts, items", [([], ["a b c"]), (["a b c"], []), (["a b c"], ["?"])]
)
def test_empty_tables(spark, texts, items):
    assert (
        rows(
            find_contamination(
                documents(spark, texts), benchmark(spark, items)
            ).copies()
        )
        == []
    )


def test_detects_exact_matches_in_sample_corpus(spark, sample_dir):
    corpus = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    items = rows(read_table(spark, sample_dir, "benchmark"))
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in corpus
        for item_id, item in items
        if item in text
    }
    actual = set(
        rows(queries.benchmark_contamination(spark, sample_dir), "doc_id", "item_id")
    )
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) < 1.2 * len(exact_matches)
    )

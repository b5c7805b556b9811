"""Test toxicity scoring on held-out data and against a zstandard reference. Insults are synthetic."""

import math
import random
import re
import struct
import zlib

import pyarrow as pa
import pytest

from lendfunnel.llm import queries
from lendfunnel.llm.dictionaries import TrainingLimits, train_dictionaries
from lendfunnel.llm.tables import read_table
from lendfunnel.llm.toxicity import (
    calibrate,
    compute_compression_profiles,
    drop_toxic,
    score_toxicity,
)
from lendfunnel.llm.windows import NormalizedTexts, create_compressors
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, insulting, prose, table

LABELS_SCHEMA = "doc_id long, toxic int"
COMMON_WORDS = (
    """you should go away and never come back here we they will can like people home now
    very good day see the a to it is was all your kind not wanted""".split()
)


def make_random_text(seed, num_words, phrase=""):
    """Return a text of random common words with `phrase` inserted at a random position."""
    rng = random.Random(seed)
    words = rng.choices(COMMON_WORDS, k=num_words)
    words.insert(rng.randrange(num_words), phrase)
    return " ".join(filter(None, words))


def compute_reference_profile(text, dictionaries):
    """Return a text's window count, peak count and total peak gain, compressing each window separately."""

    def mix_hash(value):
        value = value * 0x9E3779B97F4A7C15 % 2**64
        return value ^ value >> 32

    def compute_gain(window):
        short_hashes = [
            mix_hash(int.from_bytes(window[n : n + 6], "little")) for n in range(43)
        ]
        long_hashes = [
            mix_hash(a * 0x9E3779B97F4A7C15 + b)
            for a, b in zip(short_hashes, short_hashes[6:])
        ]
        data = bytes(32) + struct.pack("<80Q", *short_hashes, *long_hashes)
        return len(non_toxic_compressor.compress(data)) - len(
            toxic_compressor.compress(data)
        )

    toxic_compressor, non_toxic_compressor = create_compressors(dictionaries)
    normalized = re.sub(rb"[^a-z0-9\x80-\xff]", b" ", f" {text} ".lower().encode())
    windows = [
        normalized[n : n + 48].ljust(48)
        for n in range(0, max(len(normalized) - 12, 1), 36)
    ]
    gains = [0, *(compute_gain(window) for window in windows if window.strip()), 0]
    peaks = [b for a, b, c in zip(gains, gains[1:], gains[2:]) if a < b >= max(c, 3)]
    return len(gains) - 2, len(peaks), sum(peaks)


def train_and_predict(spark, texts):
    """Train on the first 300 texts, with every fifth labelled toxic, and predict the rest."""
    labels_df = table(spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(300)])
    scores_df = score_toxicity(documents(spark, texts), labels_df).filter(
        "doc_id >= 300"
    )
    return [predicted for _, predicted in rows(scores_df, "doc_id", "predicted")]


@pytest.fixture(scope="module")
def labelled():
    """Return 400 texts, every fifth of them toxic, and labels for the first 300."""
    lengths = random.Random(1).choices(range(20, 300), k=400)
    texts = [
        (prose if n % 5 else insulting)(n, num_words)
        for n, num_words in enumerate(lengths)
    ]
    return texts, [(n, int(n % 5 == 0)) for n in range(300)]


def test_classifies_unlabelled_documents_from_training_sample(spark, labelled):
    texts, labels = labelled
    limits = TrainingLimits(sample_rows=55)
    scores_df = score_toxicity(
        documents(spark, texts), table(spark, LABELS_SCHEMA, labels), limits
    )
    assert rows(scores_df, "doc_id", "predicted") == [
        (n, int(n % 5 == 0)) for n in range(400)
    ]


def test_detects_toxic_phrase_made_of_common_words(spark):
    texts = [
        make_random_text(n, 120, "your kind is not wanted here" * (n % 5 == 0))
        for n in range(500)
    ]
    assert train_and_predict(spark, texts) == [1, 0, 0, 0, 0] * 40


@pytest.mark.parametrize("first_unspaced", [0, 300])
def test_detects_insults_in_text_without_spaces(spark, labelled, first_unspaced):
    texts = list(labelled[0])
    texts[first_unspaced:] = [
        re.sub("[ !]", "", text) for text in texts[first_unspaced:]
    ]
    assert train_and_predict(spark, texts) == [1, 0, 0, 0, 0] * 20


def test_detects_two_character_insult_in_cjk_text(spark):
    rng, texts = random.Random(1), []
    for n in range(400):
        characters = [chr(0x4E00 + rng.randrange(99)) for _ in range(300)]
        characters.insert(rng.randrange(300), "\u4e07\u4e09" * (n % 5 == 0))
        texts.append("".join(characters))
    predictions = train_and_predict(spark, texts)
    assert predictions == [int("\u4e07\u4e09" in text) for text in texts[300:]]


def test_windows_cover_every_twelve_byte_substring():
    texts = [
        "".join(random.Random(n).choices("abcdefghijk", k=n)) for n in range(1, 200)
    ]
    windows_by_text = [[] for _ in texts]
    for text_indices, window_batch in NormalizedTexts.of(pa.array(texts)).windows():
        for text_index, window in zip(text_indices, window_batch):
            windows_by_text[text_index].append(window.tobytes().decode())
    for text, windows in zip(texts, windows_by_text):
        assert all(
            f" {text} "[n : n + 12] in "|".join(windows) for n in range(len(text))
        )


def test_scores_match_reference_implementation(spark, labelled):
    texts, labels = labelled
    corpus_df = documents(spark, texts)
    labels_df = table(
        spark, "doc_id long, toxic boolean", [(n, bool(t)) for n, t in labels], False
    )
    dictionaries = train_dictionaries(corpus_df, labels_df, TrainingLimits())
    weights = calibrate(
        compute_compression_profiles(corpus_df, dictionaries), labels_df
    )
    profiles = (compute_reference_profile(text, dictionaries) for text in texts)
    features = (
        [1, *(round(4 * math.log1p(n)) / 4 for n in profile)] for profile in profiles
    )
    expected = [1 / (1 + math.exp(-weights @ row)) for row in features]
    scores = rows(
        score_toxicity(corpus_df, table(spark, LABELS_SCHEMA, labels)),
        "doc_id",
        "score",
    )
    assert [score for _, score in scores] == pytest.approx(expected)


def test_non_toxic_dictionary_suppresses_false_positive_and_both_respect_size_limit(
    spark,
):
    benign_phrase = "the wazzorkshire times"
    texts = [
        make_random_text(n, 50, benign_phrase if n < 6 else "wazzork" * (n % 2))
        for n in range(200)
    ]
    labels_df = spark.range(200).selectExpr(
        "id AS doc_id", "id > 5 AND id % 2 = 1 AS toxic"
    )
    dictionaries = train_dictionaries(
        documents(spark, texts), labels_df, TrainingLimits()
    )
    assert (
        compute_reference_profile(
            benign_phrase, dictionaries._replace(ordinary=dictionaries.ordinary[-16:])
        )[1]
        == 1
    )
    assert compute_reference_profile(benign_phrase, dictionaries)[1] == 0
    small_dictionaries = train_dictionaries(
        documents(spark, texts), labels_df, TrainingLimits(dictionary_bytes=99)
    )
    assert max(map(len, small_dictionaries)) <= 99 < len(dictionaries.toxic)
    assert compute_reference_profile("a wazzork", small_dictionaries)[1] == 1


def test_scores_and_filters_edge_case_rows(spark, labelled):
    texts, labels = labelled
    long_text = prose(1, 100_000)
    edge_rows = [(500, text) for text in EDGE_CASE_TEXTS] + [
        (501, long_text),
        (502, f"{long_text} {insulting(1, 9)}"),
    ]
    edge_ids, edge_texts = zip(
        *edge_rows, (None, texts[0].upper()), (None, texts[1]), (0, texts[0])
    )
    corpus_df = documents(spark, [*texts, *edge_texts], [*range(400), *edge_ids])
    labels_df = table(
        spark, LABELS_SCHEMA, [*labels, (None, 1), (1, None), (0, 0), (999, 1)]
    )

    scores = rows(score_toxicity(corpus_df, labels_df), "doc_id", "score")
    assert len(scores) == 400 + len(edge_ids) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert scores.count((500, 0)) == 3
    assert scores[0][1] == scores[1][1] == scores[-1][1]
    non_toxic_df = drop_toxic(corpus_df, labels_df)
    assert non_toxic_df.dtypes == corpus_df.dtypes
    assert rows(
        non_toxic_df.filter("doc_id > 500 OR doc_id IS NULL"), "doc_id", "text"
    ) == [
        (501, long_text),
        (None, texts[1]),
    ]


@pytest.mark.parametrize(
    "texts, labels", [([], [(0, 1)]), (["a b"], []), (["a b", "c"], [(0, 0)])]
)
def test_predicts_non_toxic_without_toxic_training_examples(spark, texts, labels):
    scores_df = score_toxicity(
        documents(spark, texts), table(spark, LABELS_SCHEMA, labels)
    )
    assert rows(scores_df, "predicted") == [(0,)] * len(texts)


def test_held_out_precision_and_recall_on_sample_corpus(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir)
    labelled_df = scores_df.join(read_table(spark, large_dir, "labels"), "doc_id")
    results = rows(labelled_df, "doc_id", "held_out", "toxic", "predicted")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _, _ in results
    )
    outcomes = [row[2:] for row in results if row[1]]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 9 * outcomes.count(
        (1, 0)
    ) and true_positives > 19 * outcomes.count((0, 1))


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flipped_label_expr = "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df = read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    before, after = (
        rows(queries.toxicity_scores(spark, str(path)))
        for path in (sample_dir, tmp_path)
    )
    assert before == after

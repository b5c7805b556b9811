"""Toxicity scoring based on compression distance.

Each text window is compressed with a toxic and a non-toxic dictionary. Its gain is the number of
bytes the toxic dictionary saves over the non-toxic one. A length-dependent threshold on the gains
is calibrated on all labelled documents. Texts are compressed once and are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from lendfunnel.llm.dictionaries import Dictionaries, TrainingLimits, train_dictionaries
from lendfunnel.llm.tables import (
    DOCUMENT_KEY_TYPE,
    select_keyed_texts,
    exclude_documents,
)
from lendfunnel.llm.tasks import Batches, Columns, split_batches, map_batches
from lendfunnel.llm.windows import NormalizedTexts, create_compressors, windows_to_bytes
from lendfunnel.operators.grouping import summarize
from lendfunnel.runtime import checkpointed

DEFAULT_TRAINING = TrainingLimits()
# One matched shingle saves at least this many bytes. Smaller differences are rounding noise.
MIN_GAIN = 3
# Features are binned to this width so the histogram stays small regardless of corpus size.
FEATURE_BIN_WIDTH = 0.25

_COUNT_COLUMNS = ("windows", "peaks", "gain")
_FEATURES_SQL = f"array(1, {', '.join(f'round(ln(1 + {n}) / {FEATURE_BIN_WIDTH}D) * {FEATURE_BIN_WIDTH}D' for n in _COUNT_COLUMNS)})"
# Barely penalise the intercept, or text length would act as a proxy and under-score long texts.
_RIDGE_PENALTIES = np.array([0.001, *[0.1] * len(_COUNT_COLUMNS)])


def score_toxicity(
    documents: DataFrame, labels: DataFrame, limits: TrainingLimits = DEFAULT_TRAINING
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5).

    ``labels`` marks some ids as ``toxic`` (1) or not (0). Null labels are ignored, and an id with
    several labels is toxic if any of them is. The dictionaries are trained on a sample bounded by
    ``limits``, while calibration uses all labelled documents. A score depends only on the full
    text; a null or blank text scores 0. Every row is scored, including duplicates, and without
    labels no row is predicted toxic. Empty input returns no rows, and columns other than those
    named here are never read.
    """
    return _train_and_score(documents, labels, limits).selectExpr(
        "document.doc_id", "score", "int(score >= 0.5) AS predicted"
    )


def drop_toxic(
    documents: DataFrame, labels: DataFrame, limits: TrainingLimits = DEFAULT_TRAINING
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts to be toxic, keeping all columns."""
    return exclude_documents(
        documents, _train_and_score(documents, labels, limits).filter("score >= 0.5")
    )


def compute_compression_profiles(
    documents: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Return the ``windows`` count, ``peaks`` count and total peak ``gain`` per ``document``.

    A peak is a window whose gain is greater than the previous window's and at least the next
    window's, so a passage shared by two overlapping windows is counted once.
    """
    return map_batches(
        select_keyed_texts(documents),
        partial(_profile_batches, dictionaries),
        f"document {DOCUMENT_KEY_TYPE}, windows int, peaks int, gain long",
    )


def calibrate(profiles: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit logistic regression weights on all profiles that have a boolean ``toxic`` label."""
    histogram = summarize(
        profiles.select("document.doc_id", *_COUNT_COLUMNS).join(labels, "doc_id"),
        [f"{_FEATURES_SQL} AS features"],
        toxic="count_if(toxic)",
        ordinary="count_if(NOT toxic)",
    )
    return _fit_logistic_regression(sorted(histogram.collect()))


def score_profiles(profiles: DataFrame, weights: np.ndarray) -> DataFrame:
    """Apply the logistic regression weights and return each ``document`` with its ``score``."""
    logit = " + ".join(f"{weight}D * features[{i}]" for i, weight in enumerate(weights))
    return profiles.selectExpr("*", f"{_FEATURES_SQL} AS features").selectExpr(
        "document", f"IF(windows = 0, 0D, 1 / (1 + exp(-({logit})))) AS score"
    )


def _train_and_score(
    documents: DataFrame, labels: DataFrame, limits: TrainingLimits
) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = summarize(
        valid_labels, ["bigint(doc_id) AS doc_id"], toxic="bool_or(boolean(toxic))"
    )
    dictionaries = train_dictionaries(documents, doc_labels, limits)
    profiles = checkpointed(compute_compression_profiles(documents, dictionaries))
    return score_profiles(profiles, calibrate(profiles, doc_labels))


def _profile_batches(dictionaries: Dictionaries, batches: Batches) -> Iterator[Columns]:
    compress_toxic, compress_non_toxic = (
        compressor.compress for compressor in create_compressors(dictionaries)
    )

    def compute_gains(windows: np.ndarray) -> np.ndarray:
        return np.array(
            [
                len(compress_non_toxic(w)) - len(compress_toxic(w))
                for w in windows_to_bytes(windows)
            ],
            np.int32,
        )

    for batch in split_batches(batches):
        chunks = [
            (text_indices, compute_gains(windows))
            for text_indices, windows in NormalizedTexts.of(batch["text"]).windows()
        ]
        text_indices, gains = map(np.concatenate, zip(*chunks))
        is_peak = _find_peaks(text_indices, gains, len(batch))
        yield {
            "document": batch["document"],
            "windows": np.bincount(text_indices, minlength=len(batch)),
            "peaks": np.bincount(text_indices[is_peak], minlength=len(batch)),
            "gain": np.bincount(
                text_indices[is_peak], gains[is_peak], len(batch)
            ).astype(np.int64),
        }


def _find_peaks(
    text_indices: np.ndarray, gains: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return a boolean mask of peak windows, given every window's text index and gain in order."""
    positions = np.arange(len(gains)) + text_indices + 1
    padded_gains = np.zeros(
        len(gains) + num_texts + 1, np.int32
    )  # A zero separates adjacent texts.
    padded_gains[positions] = gains
    return (
        (gains >= MIN_GAIN)
        & (gains > padded_gains[positions - 1])
        & (gains >= padded_gains[positions + 1])
    )


def _fit_logistic_regression(
    histogram: list[tuple[list[float], int, int]],
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, adding one blank non-toxic document."""
    prior_row = ([1, *[0] * len(_COUNT_COLUMNS)], 0, 1)
    features, positives, negatives = map(np.array, zip(prior_row, *histogram))
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = (
            features.T @ (probs * (positives + negatives) - positives)
            + _RIDGE_PENALTIES * weights
        )
        hessian = (
            features.T * (probs * (1 - probs) * (positives + negatives)) @ features
        )
        weights -= np.linalg.solve(hessian + np.diag(_RIDGE_PENALTIES), gradient)
    return weights

"""MinHash LSH banding over sliding windows of word shingles, using only built-in Spark functions.

Two windows collide in a band of r rows with probability equal to their Jaccard similarity raised to
the power r. A short template has few chances to collide, so it needs many single-row bands. A long
template has many, so it can use multi-row bands, which rarely collide on the incidental shingles
it shares with unrelated text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendfunnel.functions.expressions import array_literal

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
STRIDE = 6
# Distinct shingle counts at which a template's rows per band increase by one.
BAND_ROW_THRESHOLDS = (24, 128)

_MAX_ROWS_PER_BAND = len(BAND_ROW_THRESHOLDS) + 1
_ROW_COUNT_MASK = (1 << _MAX_ROWS_PER_BAND.bit_length()) - 1


def required_bands_sql(
    n_shingles: str,
    passage_length: str,
    min_containment: float,
    miss_probability: float,
) -> str:
    """Build SQL for the bands needed to retrieve a template with ``n_shingles`` distinct shingles.

    A match is confined to a passage of at most ``passage_length``, so the windows covering it
    together contain a known number of the template's shingles. Collisions are least likely when
    these are evenly distributed. In that case, provided their order is preserved, each window has a
    known similarity to a template window, and a false negative requires every band to miss in
    every window.

    Each band is a random number that seeds its permutations. Its low bits encode its row count.
    """
    rows = " + ".join(
        ["1", *(f"int({n_shingles} >= {cutoff})" for cutoff in BAND_ROW_THRESHOLDS)]
    )
    windows = f"(1 + greatest(ceil(({passage_length} - {WINDOW_SHINGLES - STRIDE + 1}) / {STRIDE}), 0))"
    shared = f"ceil({n_shingles} * {min_containment}D - 1e-9) / {windows}"
    jaccard = f"{shared} / ({WINDOW_SHINGLES} + least({n_shingles}, {WINDOW_SHINGLES}) - {shared})"
    n_bands = f"ceil({math.log(miss_probability)}D / {windows} / log1p(-pow({jaccard}, {rows})))"
    band = f"xxhash64(n, {rows}) & ~{_ROW_COUNT_MASK} | ({rows})"
    return f"transform(sequence(1, int({n_bands})), n -> {band})"


def template_bands_sql(required: str, computed_bands: Sequence[int]) -> str:
    """Build SQL for a template's bands, given the ``computed_bands`` already used for the texts.

    Short templates are cheap to verify, so they use every single-row band to improve recall.
    """
    single_row = array_literal(
        [band for band in computed_bands if band & _ROW_COUNT_MASK == 1]
    )
    return f"IF({required}[0] & {_ROW_COUNT_MASK} = 1, CAST({single_row} AS ARRAY<BIGINT>), {required})"


def compute_band_keys(texts: DataFrame, stride: int, bands: str) -> DataFrame:
    """Return one ``band_key`` row per window of ``words`` and band in ``bands``."""
    last_shingle = f"size(words) - {SHINGLE_WORDS}"
    last_window = f"greatest({last_shingle} - {WINDOW_SHINGLES - stride}, 0)"
    word_offsets = range(WINDOW_SHINGLES + SHINGLE_WORDS - 1)
    shingles = [f"shingle{offset}" for offset in range(WINDOW_SHINGLES)]

    def shingle_sql(offset: int) -> str:
        shifted = (f"shiftleft(word{offset + n}, {n})" for n in range(SHINGLE_WORDS))
        hashed = f"xxhash64({' ^ '.join(shifted)})"
        return (
            f"IF({offset} <= remaining, {hashed}, {shingles[0]})" if offset else hashed
        )

    def minhash_sql(row: int) -> str:
        permuted = ", ".join(f"xxhash64({name} ^ seed{row})" for name in shingles)
        return f"IF(band & {_ROW_COUNT_MASK} > {row}, least({permuted}), 0L)"

    seeds = (f"band ^ {row << 32}L AS seed{row}" for row in range(_MAX_ROWS_PER_BAND))
    band_signature = " ^ ".join(map(minhash_sql, range(_MAX_ROWS_PER_BAND)))
    # Spark evaluates a column where it is first referenced. Band order is irrelevant: the shingles
    # are referenced here only so that they are hashed once per window rather than once per band.
    bands_expr = f"IF({' ^ '.join(shingles)} < 0, {bands}, reverse({bands}))"
    return (
        texts.filter(f"size(words) >= {SHINGLE_WORDS}")
        .selectExpr("*", f"explode(sequence(0, {last_window}, {stride})) AS first")
        .selectExpr(
            "*",
            *(f"xxhash64(get(words, first + {n})) AS word{n}" for n in word_offsets),
        )
        .selectExpr(
            "*",
            f"{last_shingle} - first AS remaining",
            f"{shingle_sql(0)} AS {shingles[0]}",
        )
        .selectExpr(
            "*",
            *(f"{shingle_sql(n)} AS {name}" for n, name in enumerate(shingles) if n),
        )
        .selectExpr("*", f"explode({bands_expr}) AS band")
        .selectExpr("*", *seeds)
        .selectExpr(*texts.columns, f"xxhash64({band_signature}) AS band_key")
    )

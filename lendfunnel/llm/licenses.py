"""License detection by MinHash retrieval and exact containment, using only Spark built-ins.

Texts are split into overlapping windows of word shingles. A template is a candidate for a document
if any of their windows share a MinHash band. A second pass verifies only those candidates: some
passage must contain most of the template's shingles as well as its required phrase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.functions.expressions import array_literal, literal
from lendfunnel.llm.counting_bloom import CountingBloom
from lendfunnel.llm.license_templates import SPDX_TAG, load_standard_catalogue
from lendfunnel.llm.minhash_windows import (
    SHINGLE_WORDS,
    STRIDE,
    compute_band_keys,
    required_bands_sql,
    template_bands_sql,
)
from lendfunnel.llm.tables import (
    materialize_join_side,
    derive_column_once,
    selective_inner_join,
    apply_join_hint,
    select_keyed_texts,
)
from lendfunnel.operators.grouping import first_per_key, summarize
from lendfunnel.runtime import checkpointed

MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 0.001
MAX_BROADCAST_ROWS = 1_000_000

# Matches a run of letters and digits. A version number is one token, with any trailing ".0" dropped.
_WORD_PATTERN = r"([\p{L}\p{N}]++(?:(?<=\d)\.(?!0\b)\d++)*+)(?:\.0\b)?"
_VERSION_PATTERN = r"(?i)(?:\w+\W+){1,4}(?:(?:version|v)\W*\d+(?:\.\d+)*|\d+(?:\.\d+)+)"
# Matches each SPDX expression operand after the first, continuing from the previous match.
_SPDX_OPERAND_PATTERN = (
    rf"(?i)(?:{SPDX_TAG}[ \t(]*+[\w.+-]++|\G(?!\A))(?:[ \t)]++WITH[ \t]++[\w.+-]++)?"
    r"[ \t)]++(?:AND|OR)[ \t(]++([\w.+-]++)"
)
_WHITESPACE_PATTERN = r"\s+"
_TITLE_CHARS = 160
# Allow a match to be 25% longer than its template, e.g. when name placeholders are filled in.
_SLACK = 4


def find_licenses(
    documents: DataFrame,
    catalogue: DataFrame | None = None,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Detect licenses in documents and return one row per match.

    The output columns are ``doc_id``, ``license``, ``containment``, ``first_word`` and
    ``end_word``. Word offsets are 0-based and the end is exclusive. ``catalogue`` follows the
    schema described in ``license_templates`` and defaults to the standard catalogue.

    Matching ignores case and punctuation. A match is dropped if at least a third of its shingles
    overlap higher-ranked matches. Matches are ranked by matched minus missing shingles, then by
    earliest start within the template, then by shortest span, then by license name. An SPDX
    expression such as ``MIT OR Apache-2.0`` yields a row per operand whose tag is in the catalogue.

    Null and empty texts have no matches, duplicate rows count once, a null ID is treated like any
    other ID, and templates with null text are skipped. The result is empty if either input is
    empty. Extra columns are never read. The catalogue can be any size: tables larger than
    ``max_broadcast_rows`` fall back to a shuffle join, with the same result.
    """
    if catalogue is None:
        catalogue = load_standard_catalogue(documents.sparkSession)
    templates = _prepare_templates(catalogue, min_containment, miss_probability)
    candidate_pairs = checkpointed(
        _retrieve_candidates(documents, templates, max_broadcast_rows)
    )
    templates_per_doc = summarize(
        candidate_pairs, ["document"], templates="collect_list(template)"
    )
    texts = select_keyed_texts(documents)
    candidate_docs = selective_inner_join(
        texts,
        templates_per_doc,
        "document",
        candidate_pairs.count(),
        max_broadcast_rows,
    )
    shared_shingles = checkpointed(
        _find_shared_shingles(
            candidate_docs, candidate_pairs, templates, max_broadcast_rows
        )
    )
    matches = _resolve_overlapping_passages(
        _find_candidate_passages(shared_shingles, min_containment), shared_shingles
    )
    return matches.unionByName(
        _match_additional_spdx_operands(candidate_docs, templates)
    )


def _tokenize_sql(text_sql: str) -> str:
    return f"regexp_extract_all(lower({text_sql}), {literal(_WORD_PATTERN)}, 1)"


def _shingles_sql(words_sql: str) -> str:
    starts_sql = (
        f"slice({words_sql}, 1, greatest(size({words_sql}) - {SHINGLE_WORDS - 1}, 0))"
    )
    shingle_sql = ", ".join(
        f"{words_sql}[i + {offset}]" for offset in range(SHINGLE_WORDS)
    )
    return f"transform({starts_sql}, (word, i) -> concat_ws(' ', {shingle_sql}))"


def _prepare_templates(
    catalogue: DataFrame, min_containment: float, miss_probability: float
) -> DataFrame:
    """Tokenize, deduplicate and validate the catalogue's templates.

    Each row has a ``template`` ID, its ``words``, distinct shingles (``wanted``), required phrase
    shingles (``phrase``), maximum match length in shingles (``reach``) and MinHash ``bands``.
    """
    explicit_required_sql = "required" if "required" in catalogue.columns else "NULL"
    title_sql = f"left(regexp_replace(text, {literal(_WHITESPACE_PATTERN)}, ' '), {_TITLE_CHARS})"
    required_sql = f"coalesce({explicit_required_sql}, regexp_extract({title_sql}, {literal(_VERSION_PATTERN)}, 0))"
    tokenized = catalogue.filter("text IS NOT NULL").selectExpr(
        "license",
        f"{_tokenize_sql('text')} AS words",
        f"{_tokenize_sql(required_sql)} AS required",
    )
    templates = checkpointed(
        tokenized.distinct().selectExpr(
            "monotonically_increasing_id() AS template",
            "license",
            "words",
            f"array_distinct({_shingles_sql('words')}) AS wanted",
            f"{_shingles_sql('required')} AS phrase",
            f"int((size(words) - {SHINGLE_WORDS - 1}) * {_SLACK + 1} DIV {_SLACK}) AS reach",
        )
    )
    if not templates.filter(
        "size(wanted) = 0 OR size(array_except(phrase, wanted)) > 0"
    ).isEmpty():
        raise ValueError(
            f"templates need {SHINGLE_WORDS} words each, and their required phrases"
        )
    bands_sql = required_bands_sql(
        "size(wanted)", "reach", min_containment, miss_probability
    )
    return templates.selectExpr("*", f"{bands_sql} AS bands")


def _retrieve_candidates(
    documents: DataFrame, templates: DataFrame, max_broadcast_rows: int
) -> DataFrame:
    """Return the distinct (``document``, ``template``) pairs that collide in any window and band."""
    bands = sorted(
        band for (band,) in templates.selectExpr("explode(bands)").distinct().collect()
    )
    indexed_bands_sql = template_bands_sql("bands", bands)
    template_keys = compute_band_keys(
        templates.select("template", "words", "bands"), 1, indexed_bands_sql
    )
    index = checkpointed(template_keys.select("band_key", "template").distinct())
    tokenized = derive_column_once(documents, _tokenize_sql("text"), "words")
    windows = compute_band_keys(
        tokenized, STRIDE, f"CAST({array_literal(bands)} AS ARRAY<BIGINT>)"
    ).drop("words")
    if (num_rows := index.count()) > max_broadcast_rows:
        # Almost no windows collide, so prune them with a bounded Bloom filter before the shuffle.
        bloom_filter = CountingBloom.of(index, "band_key", num_rows).at_least(1)
        windows = bloom_filter.mark(windows, "band_key", "may_collide").filter(
            "may_collide"
        )
    collisions = windows.join(
        apply_join_hint(index, num_rows, max_broadcast_rows), "band_key"
    )
    return collisions.select("document", "template").distinct()


def _find_shared_shingles(
    candidate_docs: DataFrame,
    candidate_pairs: DataFrame,
    templates: DataFrame,
    max_broadcast_rows: int,
) -> DataFrame:
    """Find each position (``place``) where a document shares a shingle with a candidate template."""
    tokenized = candidate_docs.selectExpr(
        "* EXCEPT (text)", f"explode(array({_tokenize_sql('text')})) AS words"
    )
    doc_shingles = tokenized.selectExpr(
        "* EXCEPT (words)", f"posexplode({_shingles_sql('words')}) AS (place, shingle)"
    )
    template_shingles = templates.join(
        candidate_pairs.select("template").distinct(), "template"
    ).selectExpr(
        "template",
        "license",
        "reach",
        "size(wanted) AS size",
        "size(array_distinct(phrase)) AS phrase_size",
        "inline(transform(wanted, (shingle, n) -> (shingle, n, array_position(phrase, shingle))))"
        " AS (shingle, in_template, in_phrase)",
    )
    return (
        doc_shingles.join(
            materialize_join_side(template_shingles, max_broadcast_rows), "shingle"
        )
        .filter("array_contains(templates, template)")
        .drop("templates")
        .distinct()
    )


def _match_additional_spdx_operands(
    candidate_docs: DataFrame, templates: DataFrame
) -> DataFrame:
    """Match the operands after the first in the SPDX expressions of candidate documents."""
    pattern = literal(_SPDX_OPERAND_PATTERN)
    parts_sql = (
        f"arrays_zip(split(text, {pattern}), regexp_extract_all(text, {pattern}, 0),"
        f" regexp_extract_all(text, {pattern}, 1))"
    )
    typed_parts_sql = f"CAST({parts_sql} AS ARRAY<STRUCT<gap: STRING, found: STRING, operand: STRING>>)"
    tag_words_sql = _tokenize_sql(f"'{SPDX_TAG} ' || part.operand")
    return (
        candidate_docs.filter(f"text RLIKE '(?i){SPDX_TAG}'")
        .selectExpr("document", f"posexplode({typed_parts_sql}) AS (n, part)")
        .filter("part.operand IS NOT NULL")
        .selectExpr(
            "document",
            "n",
            f"size({_tokenize_sql('part.gap || part.found')}) AS step",
            f"size({_tokenize_sql('part.operand')}) AS length",
            f"{tag_words_sql} AS words",
        )
        .distinct()
        .selectExpr(
            "*", "int(sum(step) OVER (PARTITION BY document ORDER BY n)) AS end_word"
        )
        .join(templates.select("words", "license").distinct(), "words")
        .selectExpr("*", "1D AS containment", "end_word - length AS first_word")
        .select("document.doc_id", "license", "containment", "first_word", "end_word")
    )


def _find_candidate_passages(
    shared_shingles: DataFrame, min_containment: float
) -> DataFrame:
    """Find passages that start with a template shingle and meet the containment threshold.

    A shingle counts toward passages that start within ``reach`` positions before it and after its
    previous occurrence. A running sum over these interval endpoints (a sweep line) gives the
    distinct shingle count for all passages in one pass.
    """
    partition_by = "PARTITION BY document, template"
    aligned_count_sql = (
        f"count_if(in_phrase > 0) OVER ({partition_by}, place - in_phrase)"
    )
    annotated = (
        shared_shingles.repartition("document")
        .selectExpr(
            "*",
            f"lag(place) OVER ({partition_by}, shingle ORDER BY place) AS previous",
            f"IF(in_phrase = 1 AND {aligned_count_sql} = phrase_size, place, NULL) AS phrase_at",
        )
        .selectExpr(
            "*",
            f"min(phrase_at) OVER ({partition_by} ORDER BY place DESC) AS next_phrase",
        )
    )
    events_sql = (
        "stack(3, greatest(previous, place - reach) + 1, 1, place, 0, place + 1, -1)"
    )
    return (
        annotated.selectExpr("*", f"{events_sql} AS (first_word, change)")
        .selectExpr(
            "*",
            f"sum(change) OVER ({partition_by} ORDER BY first_word) AS found",
            f"max(place) OVER ({partition_by} ORDER BY first_word) + {SHINGLE_WORDS} AS end_word",
        )
        .filter(
            "change = 0 AND (phrase_size = 0 OR next_phrase + phrase_size <= place + reach)"
        )
        .filter(f"found / size >= {min_containment}D")
        .drop("place")
    )


def _resolve_overlapping_passages(
    passages: DataFrame, shared_shingles: DataFrame
) -> DataFrame:
    """Assign each shingle to the best passage covering it, and drop passages that lose too many."""
    tie_breakers = "in_template, end_word - first_word, license, first_word, template"
    cost_sql = f"struct(size - 2 * found, {tie_breakers}) AS cost"
    dedup_keys = ["document", "template", "first_word DIV (size DIV 4 + 1)"]
    range_bins_sql = (
        "explode(array(first_word DIV reach, first_word DIV reach + 1)) AS stretch"
    )
    positions = shared_shingles.selectExpr(
        "document", "template", "place", "place DIV reach AS stretch"
    )
    passage_shingles = (
        first_per_key(passages.selectExpr("*", cost_sql), dedup_keys, "cost")
        .selectExpr("*", range_bins_sql)
        .join(positions, ["document", "template", "stretch"])
        .filter(f"place BETWEEN first_word AND end_word - {SHINGLE_WORDS}")
        .repartition("document")
    )
    # Resolve overlaps within each template first, so that a passage spanning both the true match
    # and adjacent text cannot suppress other matches in that text.
    for partition_cols, max_overlap in ("document, template", 1 / 5), (
        "document",
        1 / 3,
    ):
        overlap_sql = (
            "avg(int(best < cost)) OVER (PARTITION BY document, template, first_word)"
        )
        passage_shingles = (
            passage_shingles.selectExpr(
                "*", f"min(cost) OVER (PARTITION BY {partition_cols}, place) AS best"
            )
            .selectExpr("*", f"{overlap_sql} AS lost")
            .filter(f"lost < {max_overlap}D")
            .drop("best", "lost")
        )
    return passage_shingles.filter("place = first_word").selectExpr(
        "document.doc_id",
        "license",
        "found / size AS containment",
        "first_word",
        "end_word",
    )

"""Fingerprint documents as sets of spot signatures, using only built-in Spark functions.

Based on Theobald, Siddharth and Paepcke, "SpotSigs: Robust and Efficient Near Duplicate Detection
in Large Web Collections" (2008). Stopwords such as "the" are spread evenly through prose but are
rare in menus and ads. A signature is an anchor stopword plus the chain of content words after it,
so a fingerprint captures a page's main text and ignores most of its boilerplate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendfunnel.functions.expressions import literal, is_in
from lendfunnel.llm.tables import let_sql, select_texts

# The most common articles, prepositions, conjunctions and forms of "to be", by language.
STOPWORDS = {
    "en": "a an and are as at be by for from has have in is it of on that the this to was with",
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au dans de des du en est et il la le les pour que qui sur un une",
    "it": "che del della di e il in la non per un una è",
    "pt": "a com da de do e em não o os para que um uma é",
    "ru": "в и как на не по с что это",
    "zh": "了 和 在 是 的",
    "ja": "が に の は を",
}

# Kana and Han text is written without spaces, so each character is treated as a word.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD_PATTERN = rf"[{_CJK_RANGES}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+"


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Signature extraction settings. Fingerprints are comparable only under the same settings."""

    anchors: Sequence[str] = tuple(sorted(set(" ".join(STOPWORDS.values()).split())))
    chain_length: int = 3
    spot_distance: int = 1  # 1 chains consecutive content words, 2 every other one

    def __post_init__(self) -> None:
        if min(self.chain_length, self.spot_distance) < 1:
            raise ValueError("chains need a length and a distance of at least 1")

    def fingerprint(self, text: str) -> str:
        """Return SQL for the sorted, distinct 64-bit hashes of a text's signatures.

        Case and punctuation are ignored, and only the last of consecutive anchors is used. Two
        fallbacks keep fingerprints non-empty: if a text yields no signatures, every word is treated
        as an anchor, and if it has no words, the whole text is hashed as a single signature.
        """
        text = f"coalesce({text}, '')"
        chain_steps = range(1, self.chain_length + 1)
        anchor_positions = (
            f"transform(words, (word, i) -> IF({is_in('word', self.anchors)}, i, -1))"
        )
        # The nth anchor, at word index i, is preceded by i - n content words.
        chain = ", ".join(
            f"get(content, i - n + {k * self.spot_distance - 1})" for k in chain_steps
        )
        signature_lambda = (
            f"(i, n) -> IF(get(common, i + 1) < 0, xxhash64(words[i], {chain}), NULL)"
        )
        anchored_signatures = let_sql(
            "content",
            "filter(words, (word, i) -> common[i] < 0)",
            f"array_compact(transform(filter(common, i -> i >= 0), {signature_lambda}))",
        )
        next_words = ", ".join(f"get(words, i + {k})" for k in chain_steps)
        signatures = let_sql(
            "anchored",
            let_sql("common", anchor_positions, anchored_signatures),
            "CASE WHEN size(anchored) > 0 THEN anchored"
            f" WHEN size(words) > 0 THEN transform(words, (word, i) -> xxhash64(word, {next_words}))"
            f" ELSE array(xxhash64({text})) END",
        )
        words = f"regexp_extract_all(lower({text}), {literal(_WORD_PATTERN)}, 0)"
        return f"sort_array(array_distinct({let_sql('words', words, signatures)}))"


DEFAULT_SPOT_CONFIG = SpotSignatureConfig()


def compute_spot_fingerprints(
    documents: DataFrame, config: SpotSignatureConfig = DEFAULT_SPOT_CONFIG
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, computed from its full text alone.

    Null texts are treated as empty. Duplicate rows and rows with null ids are preserved, and empty
    input returns no rows. Only ``doc_id`` and ``text`` are read.
    """
    return select_texts(documents).selectExpr(
        "doc_id", f"{config.fingerprint('text')} AS fingerprint"
    )


def jaccard_similarity_sql(left: str, right: str, threshold: float = 0.0) -> str:
    """Return SQL for the Jaccard similarity of two fingerprints, or 0 if below ``threshold``.

    The ratio of the two lengths is an upper bound on the similarity, so pairs whose lengths differ
    too much are pruned without computing the intersection.
    """
    lengths = f"size({left}), size({right})"
    jaccard = let_sql(
        "shared",
        f"size(array_intersect({left}, {right}))",
        f"shared / (size({left}) + size({right}) - shared)",
    )
    thresholded = let_sql(
        "jaccard", jaccard, f"IF(jaccard >= {threshold}D, jaccard, 0D)"
    )
    return (
        f"IF(least({lengths}) / greatest({lengths}) < {threshold}D, 0D, {thresholded})"
    )


def fingerprint_hex_sql(fingerprint: str) -> str:
    """Return SQL that formats a fingerprint as a hex string, with 16 digits per signature."""
    return (
        f"lower(array_join(transform({fingerprint}, s -> lpad(hex(s), 16, '0')), ''))"
    )

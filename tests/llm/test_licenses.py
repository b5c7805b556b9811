"""Tests for license detection, using real license texts and a brute-force sliding-window reference."""

import random
import re

import pytest

from lendfunnel.llm import licenses, queries
from lendfunnel.llm.license_templates import (
    LICENSE_TEXTS_DIR,
    NOTICES,
    read_catalogue,
    add_spdx_tags,
)
from lendfunnel.llm.licenses import find_licenses
from lendfunnel.llm.minhash_windows import required_bands_sql
from lendfunnel.llm.tables import read_table
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, uses_python_udf, table

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
LICENSE_TEXTS = {
    path.stem: path.read_text("utf-8")
    for path in sorted(LICENSE_TEXTS_DIR.glob("*.txt"))
}


def extract_shingles(text):
    words = re.findall(r"[^\W_]+(?:(?<=\d)\.\d+)?", text.lower())
    return list(zip(words, words[1:], words[2:]))


def best_containment(text, template):
    text_shingles = extract_shingles(text)
    window_size = len(extract_shingles(template)) * 5 // 4
    template_shingles = set(extract_shingles(template))
    overlaps = (
        template_shingles.intersection(text_shingles[n : n + window_size])
        for n in range(len(text_shingles))
    )
    return max(map(len, overlaps)) / len(template_shingles)


def apply_random_edits(template, num_edits, rng):
    words = template.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = ["other"] * rng.randrange(3)
    return " ".join(words)


def make_license_templates_df(spark, templates):
    return table(spark, "license string, text string", templates.items())


def test_each_notice_matches_its_license_at_every_offset(spark):
    cases = [
        (name, text, n) for name in NOTICES for text in NOTICES[name] for n in range(8)
    ]
    texts = [
        f"{prose(n, n)} {text.upper()}. {prose(n + 1, n % 3 * 9)}"
        for _, text, n in cases
    ]
    assert rows(find_licenses(documents(spark, texts))) == [
        (doc_id, name, 1, offset, offset + len(extract_shingles(text)) + 2)
        for doc_id, (name, text, offset) in enumerate(cases)
    ]


def test_full_texts_tags_and_versions_match_correct_license_or_none(spark):
    rng = random.Random(1)
    spdx_ids = "GPL-2.0 GPL-3.0-or-later LGPL-2.1 MPL-2.0 MIT MIT-0".split()
    affero_text = (
        LICENSE_TEXTS["GPL-3.0"]
        .split("END OF TERMS")[0]
        .replace("GNU GENERAL", "GNU AFFERO GENERAL")
    )
    cases = [
        *((text, [name]) for name, text in LICENSE_TEXTS.items()),
        *(
            (t[:200] + " " + apply_random_edits(t[200:], len(t) // 400, rng), [n])
            for n, t in LICENSE_TEXTS.items()
        ),
        ("\n".join(LICENSE_TEXTS.values()), list(LICENSE_TEXTS)),
        (LICENSE_TEXTS["MIT"] * 3, ["MIT"] * 3),
        *(
            (f"// SPDX-License-Identifier: {name}\nint main", [name])
            for name in spdx_ids
        ),
        ("licensed under the GNU General Public License, version 1", ["GPL-1.0"]),
        ("licensed under the GNU General Public License, version 2.0.", ["GPL-2.0"]),
        ("licensed under the GNU General Public License, version 4", []),
        ("licensed under the GNU General Public License, version 2.5", []),
        ("Licensed under the Apache License, Version 1.1", []),
        ("Licensed under CC BY-NC-SA 2.0", []),
        (affero_text, []),
        ("This project is licensed under the terms of the MIT license.", ["MIT"]),
        (
            "Released under the GNU GPL v2, and its manual under the GPLv3.",
            ["GPL-2.0", "GPL-3.0"],
        ),
        ("licensed under the GNU Lesser General Public License v2.1", ["LGPL-2.1"]),
        ("Photo: CC BY-SA 4.0", ["CC-BY-SA-4.0"]),
        (
            "<a href='https://creativecommons.org/licenses/by-nc/3.0/'>",
            ["CC-BY-NC-3.0"],
        ),
        ("https://creativecommons.org/licenses/by-nc/2.5/", []),
        ("She studied under the MIT professor, under the terms of the grant.", []),
    ]
    matches_df = find_licenses(documents(spark, [text for text, _ in cases]))
    assert [
        (n, name) for n, _, name in rows(matches_df, "doc_id", "first_word", "license")
    ] == [(n, name) for n, (_, names) in enumerate(cases) for name in names]


@pytest.mark.parametrize("limit", [10**6, 0])
def test_detects_each_spdx_expression_operand_with_word_offsets(spark, limit):
    tag = "// SPDX-License-Identifier:"
    texts = [
        *[f"{tag} MIT OR Apache-2.0"] * 2,
        f"two words\n{tag} (Unknown WITH some-exception OR MIT-0) AND MIT\n{tag} MIT or GPL-2.0+",
        f" or MIT\n{tag} GPL-2.0\nor MIT, and {tag} MIT OR Unknown",
    ]
    names = dict.fromkeys(["Apache-2.0", "GPL-2.0", "MIT", "MIT-0"])
    tags_df = add_spdx_tags(
        make_license_templates_df(spark, names).select("license", "text")
    )
    matches_df = find_licenses(
        documents(spark, texts, [0, 0, 1, None]), tags_df, max_broadcast_rows=limit
    )
    assert rows(matches_df, "doc_id", "first_word", "end_word", "license") == [
        (0, 0, 4, "MIT"),
        (0, 5, 7, "Apache-2.0"),
        (1, 10, 12, "MIT-0"),
        (1, 13, 14, "MIT"),
        (1, 14, 18, "MIT"),
        (1, 19, 21, "GPL-2.0"),
        (None, 2, 7, "GPL-2.0"),
        (None, 10, 14, "MIT"),
    ]


def test_edited_notices_match_exactly_when_containment_meets_threshold(spark):
    rng, template = random.Random(1), prose(99, 60)
    texts = [
        f"{prose(n + 100, n % 40)} {apply_random_edits(template, n % 8, rng)} {prose(-n - 1000, 20)}"
        for n in range(300)
    ]
    containments = enumerate(best_containment(text, template) for text in texts)
    expected = [
        (doc_id, containment)
        for doc_id, containment in containments
        if containment >= 0.8
    ]
    matches_df = find_licenses(
        documents(spark, texts), make_license_templates_df(spark, {"Made-Up": template})
    )
    assert rows(matches_df, "doc_id", "containment") == expected
    assert 100 < len(expected) < 300


@pytest.mark.parametrize("limit", [10**6, 0])
def test_large_catalogue_from_files_matches_brute_force(spark, tmp_path, limit):
    rng = random.Random(2)
    templates = [prose(n, [12, 30, 140, 800][n % 4]) for n in range(240)]
    for n, template in enumerate(templates):
        (tmp_path / f"Made-Up-{n}.txt").write_text(template, "utf-8")
    texts = [
        f"{prose(n + 999, 30)} {apply_random_edits(template, rng.randint(0, len(template) // 45), rng)}"
        for n, template in enumerate(templates[:100])
    ]
    containments = enumerate(map(best_containment, texts, templates))
    expected = [
        (n, f"Made-Up-{n}", containment)
        for n, containment in containments
        if containment >= 0.8
    ]
    catalogue_df = read_catalogue(spark, str(tmp_path))
    matches_df = find_licenses(
        documents(spark, texts), catalogue_df, max_broadcast_rows=limit
    )
    assert rows(matches_df, "doc_id", "license", "containment") == expected
    assert (
        30 < len(expected) < 90
        and sum(len(text.split()) for text in templates) > 50_000
    )


def test_isolated_shingles_rarely_retrieve_long_templates(spark):
    rng = random.Random(3)
    gpl_shingles = [" ".join(s) for s in extract_shingles(LICENSE_TEXTS["GPL-3.0"])]
    texts = [f" {prose(n, 20)} ".join(rng.sample(gpl_shingles, 20)) for n in range(300)]
    templates = licenses._prepare_templates(
        make_license_templates_df(spark, LICENSE_TEXTS), 0.8, 0.001
    )
    candidates_df = licenses._retrieve_candidates(
        documents(spark, texts), templates, 10**6
    )
    assert candidates_df.count() < 0.01 * len(texts) * len(LICENSE_TEXTS)


def test_edge_case_rows(spark):
    notice = "All rights reserved."
    texts = [*EDGE_CASE_TEXTS, "1." * 10**5, notice, notice, f"{notice} {notice}"]
    texts.append(f"{prose(1, 100_000)} {notice}")
    matches_df = find_licenses(
        documents(spark, texts, ids=[*[9] * len(EDGE_CASE_TEXTS), 9, 1, 1, None, 2])
    )
    assert rows(matches_df, "doc_id", "first_word") == [
        (1, 0),
        (2, 100_000),
        (None, 0),
        (None, 3),
    ]
    assert (
        rows(
            find_licenses(
                documents(spark, []), make_license_templates_df(spark, {"A": notice})
            )
        )
        == []
    )
    assert (
        rows(
            find_licenses(
                documents(spark, [notice]),
                make_license_templates_df(spark, {"A": None}),
            )
        )
        == []
    )


def test_band_count_meets_miss_rate_for_single_shingle_template(spark):
    num_bands = len(
        spark.sql(f"SELECT {required_bands_sql('1', '1', 0.8, 0.001)}").first()[0]
    )
    assert (7 / 8) ** num_bands <= 0.001 < (7 / 8) ** (num_bands - 1)
    with pytest.raises(ValueError, match="3 words each"):
        find_licenses(
            documents(spark, []),
            make_license_templates_df(spark, {"Short": "two words"}),
        )


def test_sample_corpus_is_scanned_without_python_udfs(spark, sample_dir):
    phrases = {
        "Apache-2.0": "under the apache license",
        "CC-BY-NC-4.0": "under cc by-nc 4.0",
        "GPL-3.0": "general public license",
        "MIT": "under the mit license",
        ALL_RIGHTS_RESERVED: "all rights reserved",
    }
    corpus = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    matches_df = queries.license_scan(spark, sample_dir)
    assert set(rows(matches_df, "doc_id", "license")) == {
        (n, name)
        for n, text in corpus
        for name in phrases
        if phrases[name] in text.lower()
    }
    assert not uses_python_udf(matches_df)

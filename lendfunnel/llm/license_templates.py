"""License catalogues: DataFrames with an SPDX identifier (``license``) and a template (``text``).

An optional ``required`` column holds a phrase that must be present for the template to match. It
defaults to the version number near the start of the text, together with the preceding words.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from lendfunnel.operators.grouping import union_by_name

# Full texts of common licenses, used as matching templates. None of them applies to this library.
LICENSE_TEXTS_DIR = Path(__file__).with_name("license_texts")

# Prefix of the line that declares a source file's license.
SPDX_TAG = "SPDX-License-Identifier:"

# Creative Commons license elements mapped to their full names.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# GNU license identifiers mapped to (title, version).
_GNU_LICENSES = {
    "GPL-1.0": ("General Public License", "1"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GFDL-1.2": ("Free Documentation License", "1.2"),
    "GFDL-1.3": ("Free Documentation License", "1.3"),
}
# Identifiers that are only detected in SPDX tags.
_TAGGED_LICENSE_IDS = (
    *"Artistic-2.0 BSD-3-Clause-Clear BSD-4-Clause CDDL-1.0 EUPL-1.2 MIT-0 OFL-1.1".split(),
    *(
        f"{license_id}-{suffix}"
        for license_id in _GNU_LICENSES
        for suffix in ("only", "or-later")
    ),
)

# Standard license header texts. Braces mark a required phrase.
_LICENSE_HEADERS: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "licenses this file to you under the Apache License, Version 2.0",
    ),
    "BSD-3-Clause": (
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0",),
    "CC0-1.0": ("{CC0 1.0 Universal} Public Domain Dedication",),
    "EPL-1.0": ("made available under the terms of the Eclipse Public License v1.0",),
    "EPL-2.0": ("made available under the terms of the Eclipse Public License 2.0",),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "LicenseRef-BSD-Style": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "this source code is governed by a {BSD-style license}",
    ),
    "MIT": (
        "Licensed under the MIT License",
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "PSF-2.0": ("under the {Python Software Foundation License Version 2}",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "Zlib": (
        "Altered source versions must be plainly marked as such, and must not be misrepresented as"
        " being the original software",
    ),
    **{
        f"CC-{elements}-{version}": (
            f"Licensed under {{CC {elements} {version}}}",
            f"{{Creative Commons {title.replace('Derivatives', derivatives_term)} {version}}} {jurisdiction}",
        )
        for elements, title in _CREATIVE_COMMONS_LICENSES.items()
        for version, jurisdiction, derivatives_term in [
            ("3.0", "Unported License", "Derivs"),
            ("4.0", "International License", "Derivatives"),
        ]
    },
    **{
        license_id: (
            f"licensed under the {{GNU {title}, version {version}}}",
            f"under the terms of the {{GNU {title}, version {version}}}",
            f"under the terms of the {{GNU {title} as published by the Free Software Foundation,"
            f" either version {version}}} of the License",
            f"under the terms of the {{GNU {title} as published by the Free Software Foundation,"
            f" version {version}}}",
        )
        for license_id, (title, version) in _GNU_LICENSES.items()
    },
}
# Informal names and canonical URLs for selected licenses.
_LICENSE_ALIASES = {
    "Apache-2.0": ("Apache 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD"),
    "ISC": ("ISC",),
    "MIT": ("MIT",),
    "MPL-2.0": ("MPL 2.0",),
    "Zlib": ("zlib",),
}
_LICENSE_URLS = {
    "Apache-2.0": "apache.org/licenses/LICENSE-2.0",
    "CC0-1.0": "creativecommons.org/publicdomain/zero/1.0",
    "MPL-2.0": "mozilla.org/MPL/2.0",
}


def _iter_license_references() -> Iterator[tuple[str, str]]:
    """Yield (license ID, text) pairs for short references used in READMEs, captions and links."""
    yield from _LICENSE_URLS.items()
    for license_id, aliases in _LICENSE_ALIASES.items():
        yield license_id, f"opensource.org/licenses/{license_id}"
        for prefix, title in product(("under the", "terms of the"), aliases):
            yield license_id, f"{prefix} {title} license"
    for license_id, (title, version) in _GNU_LICENSES.items():
        family = license_id.split("-")[0]
        yield license_id, f"under the GNU {title} v{version}"
        for prefix, separator in product(("under the", "under the GNU"), ("", " ")):
            yield license_id, f"{prefix} {family}{separator}v{version}"
        for url_path in "licenses", "licenses/old-licenses":
            yield license_id, f"gnu.org/{url_path}/{license_id.replace('GFDL', 'FDL')}"
    for (elements, title), version in product(
        _CREATIVE_COMMONS_LICENSES.items(), ("3.0", "4.0")
    ):
        license_id = f"CC-{elements}-{version}"
        yield license_id, license_id
        yield license_id, f"creativecommons.org/licenses/{elements}/{version}"
        yield license_id, f"Creative Commons {title} License {version}"


def _build_notices() -> dict[str, tuple[str, ...]]:
    """Combine license headers and short references, marking each whole reference as required."""
    notices = dict(_LICENSE_HEADERS)
    for license_id, text in _iter_license_references():
        notices[license_id] = (*notices.get(license_id, ()), f"{{{text}}}")
    return notices


NOTICES = _build_notices()


def load_standard_catalogue(spark: SparkSession) -> DataFrame:
    """Load the bundled license texts and notices, along with their SPDX tags."""
    templates = [
        (license_id, text) for license_id, texts in NOTICES.items() for text in texts
    ]
    templates += [
        (path.stem, path.read_text("utf-8"))
        for path in sorted(LICENSE_TEXTS_DIR.glob("*.txt"))
    ]
    templates += [(license_id, None) for license_id in _TAGGED_LICENSE_IDS]
    json_col = lit(
        json.dumps(
            [{"license": license_id, "text": text} for license_id, text in templates]
        )
    )
    rows = inline(from_json(json_col, "array<struct<license: string, text: string>>"))
    required_sql = "nullif(regexp_extract(text, '[{](.*)[}]'), '') AS required"
    return add_spdx_tags(
        spark.range(1, numPartitions=1).select(rows).selectExpr("*", required_sql)
    )


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory of ``<identifier>.txt`` files and add their SPDX tags."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    license_sql = "regexp_replace(_metadata.file_name, '[.]txt$', '') AS license"
    return add_spdx_tags(files.selectExpr(license_sql, "value AS text"))


def add_spdx_tags(catalogue: DataFrame) -> DataFrame:
    """Append an SPDX tag template for each distinct license in the catalogue."""
    tag_sql = f"'{SPDX_TAG} ' || license"
    license_ids = catalogue.select("license").distinct()
    return union_by_name(
        catalogue,
        license_ids.selectExpr(
            "license", f"{tag_sql} AS text", f"{tag_sql} AS required"
        ),
    )

"""Test license detection on known examples and candidate retrieval against an exhaustive search."""

from __future__ import annotations

import random
from itertools import pairwise

import pandas as pd
import pytest

from pricewright.llm import queries
from pricewright.llm.license_scan import required_band_count, scan_licenses
from pricewright.llm.license_templates import LICENSES, License
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, collect_as_dict, collect_rows

CASES = {
    "ALL RIGHTS\nRESERVED!": ["All-Rights-Reserved"],
    "Some rights reserved.": [],
    "Shared under CC BY-NC 4.0, the code under the MIT license.": [
        "CC-BY-NC-4.0",
        "MIT",
    ],
    "CC BY 4.0": ["CC-BY-4.0"],
    "the GNU Lesser General Public License as published by the Free Software Foundation; either version 3": [
        "LGPL-3.0"
    ],
    "GNU General Public License v2 or GNU General Public License v3": [
        "GPL-2.0",
        "GPL-3.0",
    ],
    f"under the {generate_text(1)} the MIT {generate_text(2)} MIT License": [],
    f"{LONG_TEXT} Apache License, Version 2.0": ["Apache-2.0"],
}


def test_known_examples_and_edge_case_rows(spark):
    docs = documents(
        spark, [*enumerate(CASES), (None, "CC0 1.0 Universal"), *EDGE_CASE_ROWS]
    )
    expected_licenses = [
        *enumerate(CASES.values()),
        (None, ["CC0-1.0"]),
        *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    expected = [
        (doc_id, names, min(names, default=None), float(bool(names)))
        for doc_id, names in expected_licenses
    ]
    assert_same_rows(
        collect_rows(
            scan_licenses(docs), "doc_id", "licenses", "license", "containment"
        ),
        expected,
    )


def test_detects_every_template_at_every_alignment(spark):
    cases = [
        (
            name,
            f"{generate_text(template, prefix_len)} {template} {generate_text(prefix_len, suffix_len)}",
        )
        for name, _, _, templates in LICENSES
        for template in templates
        for prefix_len in range(4)
        for suffix_len in (0, 1, 9)
    ]
    result = scan_licenses(documents(spark, enumerate(text for _, text in cases)))
    assert collect_as_dict(result, "doc_id", "licenses") == {
        doc_id: [name] for doc_id, (name, _) in enumerate(cases)
    }


def test_edited_copies_match_only_when_containment_meets_threshold(spark):
    rng = random.Random(5)
    template = [f"clause{i}" for i in range(60)]
    copies = [
        [word if rng.random() > 0.07 else "edited" for word in template]
        for _ in range(300)
    ]
    containments = [
        len(set(pairwise(copy)) & set(pairwise(template))) / 59 for copy in copies
    ]
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, n % 7)} {' '.join(copy)} {generate_text(n)}")
            for n, copy in enumerate(copies)
        ],
    )
    result = scan_licenses(
        docs, [License("Own", "Own", "custom", (" ".join(template),))]
    )
    assert 50 < sum(score >= 0.85 for score in containments) < 250
    assert collect_as_dict(result, "doc_id", "containment") == {
        n: score * (score >= 0.85) for n, score in enumerate(containments)
    }


def test_band_count_is_minimal_for_target_false_negative_rate():
    bands = required_band_count(2, 0.85, 1e-4)
    assert (1 - 0.5**2) ** bands <= 1e-4 < (1 - 0.5**2) ** (bands - 1)


def test_handles_empty_input_and_rejects_short_template(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="three words"):
        scan_licenses(
            documents(spark, []), [License("Own", "Own", "custom", ("too short",))]
        )


def test_query_detects_expected_license_notices(spark, sample):
    phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "general public license, version 3",
        "MIT": "under the mit license",
    }
    texts = (
        pd.read_parquet(f"{sample}/documents.parquet")
        .set_index("doc_id")
        .text.str.lower()
    )
    expected = texts.map(
        lambda text: ",".join(
            name for name, phrase in phrases.items() if phrase in text
        )
    )
    assert set(expected) >= set(phrases)
    assert (
        collect_as_dict(queries.license_scan(spark, sample), "doc_id", "licenses")
        == expected.to_dict()
    )

import random

import numpy as np
import pytest

from mindgauge.llm import queries
from mindgauge.llm.licenses.alignment import align
from mindgauge.llm.licenses.scanner import LicenseScanner, winnow
from mindgauge.llm.licenses.templates import LicenseTemplate, standard_templates
from tests.builders import read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_text

NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "MIT": "Released under the MIT License",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
}
LICENSE_TEXTS = {
    template.license: template.text for template in reversed(standard_templates())
}


def scan(spark, texts):
    scanned_df = LicenseScanner(standard_templates()).scan(documents(spark, texts, 1))
    return [
        [tuple(match) for match in matches]
        for matches in column(scanned_df, "licenses")
    ]


def test_corpus_scan_matches_substring_search(spark, larger_data_dir):
    expected = set()
    for row in read_rows(larger_data_dir, "documents"):
        starts = {name: row["text"].find(notice) for name, notice in NOTICES.items()}
        matches = [
            (name, 1, start, start + len(NOTICES[name]))
            for name, start in starts.items()
            if start >= 0
        ]
        expected |= {(row["doc_id"], *match) for match in matches or [(None,) * 4]}
    assert (
        set(map(tuple, queries.license_matches(spark, larger_data_dir).collect()))
        == expected
    )


def test_reports_coverage_and_span_of_edited_license(spark):
    words = LICENSE_TEXTS["Unlicense"].split()
    edited = "\n * ".join(
        [*words[:10], *words[13:30], "inserted", "here", *words[30:]]
    ).upper()
    prefix = f"🙂 {generate_text(1, 50_000)} "
    ((match,),) = scan(spark, [f"{prefix}{edited} {generate_text(2, 50)}"])
    n_words = len(words) + LICENSE_TEXTS["Unlicense"].count("-")
    assert match == (
        "Unlicense",
        (n_words - 3) / n_words,
        len(prefix),
        len(prefix + edited) - 1,
    )


def test_distinguishes_similar_licenses(spark):
    names = [
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-3.0",
        "CC-BY-NC-SA-4.0",
    ]
    (matches,) = scan(
        spark, [f" {generate_text(1, 30)} ".join(LICENSE_TEXTS[name] for name in names)]
    )
    assert [match[:2] for match in matches] == [(name, 1) for name in names]


def test_reports_every_repeated_notice_and_ignores_partial_mentions(spark):
    negative_texts = [
        *EDGE_CASE_TEXTS,
        "licensed under the terms of a deal",
        "keep all rights",
        "reserved seats",
    ]
    *negative_matches, repeated_matches = scan(
        spark, [*negative_texts, "All rights reserved. " * 40]
    )
    assert not any(negative_matches) and [
        match[2] for match in repeated_matches
    ] == list(range(0, 840, 21))


def test_winnowing_selects_fingerprint_in_every_window():
    positions = winnow(np.random.default_rng(0).integers(50, size=1_000), 4)
    assert (
        np.diff(positions, prepend=-1, append=1_000).max() <= 4 and len(positions) < 500
    )


def test_wide_band_alignment_matches_full_smith_waterman():
    rng = random.Random(0)
    for _ in range(100):
        template, text = (rng.choices(range(4), k=size) for size in (9, 14))
        scores = np.zeros((10, 15), int)
        for i, j in np.ndindex(9, 14):
            diagonal_score = scores[i, j] + (2 if template[i] == text[j] else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
        assert (
            align(template, text, 0, 1).score
            <= align(template, text, 0, 14).score
            == scores.max()
        )


def test_template_requires_at_least_three_words():
    with pytest.raises(ValueError, match="3 words"):
        LicenseScanner([LicenseTemplate("short", "two words")])

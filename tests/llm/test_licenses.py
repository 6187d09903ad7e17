"""Tests for license detection. The text surrounding the public license wording is synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventmill.llm.license_templates import standard_templates
from eventmill.llm.licenses import TemplateIndex, banded_alignment, license_scan, winnow
from tests.llm.support import generate_text
from tests.support import read_rows, collect_sorted_rows

TEMPLATES = standard_templates()
WORD_IDS_STRATEGY = st.lists(st.integers(0, 3), max_size=12)


def scan(*texts):
    return TemplateIndex(TEMPLATES, min_coverage=0.75).scan(pa.array(texts))


@settings(deadline=None, database=None)
@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY)
def test_wide_band_alignment_matches_smith_waterman(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, template_word in enumerate(template):
        for j, word in enumerate(text):
            diagonal_score = scores[i, j] + (2 if word == template_word else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    assert banded_alignment(template, text, 0, 12)[0] == scores.max()


def test_winnowing_selects_minimum_hash_per_window():
    hashes = np.random.default_rng(0).integers(0, 2**63, 300)
    assert set(winnow(hashes, 5)) == {
        i + hashes[i : i + 5].argmin() for i in range(296)
    }


def test_each_template_matches_its_own_license():
    results = scan(
        *(
            f"{generate_text(1, 30)} {template.text.upper()} {generate_text(2, 30)}"
            for template in TEMPLATES
        )
    )
    assert [[match[:2] for match in matches] for matches in results] == [
        [(template.license, 1.0)] for template in TEMPLATES
    ]


def test_reports_coverage_and_span_for_edited_license():
    edited_license = (
        TEMPLATES[0]
        .text.strip()
        .replace("free of charge", "gratis")
        .replace("merge,", "merge, bake, boil,")
    )
    text = f"İ😀 {generate_text(1, 20)}\n{edited_license}\n{generate_text(2, 20)}"
    [[(license_id, coverage, start, stop, n_words)]] = scan(text)
    assert (license_id, text[start:stop]) == ("MIT", edited_license.rstrip("."))
    assert coverage == pytest.approx(n_words / (n_words + 3))


def test_reports_multiple_notices_without_false_positives():
    text = "All rights reserved. All rights reserved. Released under the MIT License."
    assert sorted(match[0] for match in scan(text)[0]) == [
        "LicenseRef-AllRightsReserved"
    ] * 2 + ["MIT"]
    negative_cases = [
        "Released under the Acme License.",
        "All rights",
        "reserved",
        TEMPLATES[0].text[:150],
        "",
        "mit",
    ]
    assert scan(*negative_cases) == [[]] * len(negative_cases)


def test_query_matches_substring_search(spark, sample_dir):
    notices = {
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "gnu general public license, version 3",
        "LicenseRef-AllRightsReserved": "all rights reserved",
        "MIT": "the mit license",
    }
    texts = {
        row["doc_id"]: " ".join(row["text"].lower().split())
        for row in read_rows(sample_dir, "documents")
    }
    expected = {
        (doc_id, license_id)
        for doc_id, text in texts.items()
        for license_id, notice in notices.items()
        if notice in text
    }
    assert (
        set(
            collect_sorted_rows(
                license_scan(spark, sample_dir).selectExpr(
                    "doc_id", "explode(matches.license)"
                )
            )
        )
        == expected
    )


def test_full_license_span_includes_disclaimer():
    full_license = f"""{TEMPLATES[0].text.strip()}
    The software is provided "as is", without warranty of any kind, express or implied, including but not limited to
    the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the
    authors or copyright holders be liable for any claim, damages or other liability, whether in an action of
    contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings
    in the software"""
    text = f"{generate_text(1, 20)}\n{full_license}.\n{generate_text(2, 20)}"
    [[(license_id, coverage, start, stop, _)]] = scan(text)
    assert (license_id, coverage, text[start:stop]) == ("MIT", 1.0, full_license)

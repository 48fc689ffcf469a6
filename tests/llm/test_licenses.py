import random
import re

import pytest

from spindlecast.llm import licenses, queries
from spindlecast.llm.license_templates import Template, get_standard_templates
from spindlecast.llm.licenses import ScanSettings, find_notices, scan_licenses
from spindlecast.sources.tables import load
from tests.llm.samples import (
    documents,
    make_edge_case_texts,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_every_standard_notice_is_found_at_any_offset(spark):
    cases = [
        (template, offset)
        for template in get_standard_templates()
        for offset in (0, 5, 6, 7, 20)
    ]
    texts = [
        f"{generate_text(n, offset)}\n{template.text.upper()} {generate_text(n, n % 3 * 9)}"
        for n, (template, offset) in enumerate(cases)
    ]
    rows = sorted(scan_licenses(documents(spark, texts)).collect())
    actual = [(row.licenses, row.containment, row.word) for row in rows]
    assert actual == [(template.license, 1, offset) for template, offset in cases]


@pytest.mark.parametrize(
    "settings", [ScanSettings(), ScanSettings(band_rows=2, recall=0.9999)]
)
def test_edited_notices_are_matched_by_exact_containment(spark, settings):
    # A synthetic notice, with up to six of its words replaced.
    notice = [f"term{i}" for i in range(42)]
    rng = random.Random(0)
    texts = []
    for i in range(150):
        changed_positions = rng.sample(range(42), i % 7)
        words = [
            "other" if pos in changed_positions else word
            for pos, word in enumerate(notice)
        ]
        texts.append(" ".join([generate_text(i, i), *words, generate_text(i, 30)]))
    notice_shingles = shingles(" ".join(notice))
    containments = {
        n: len(notice_shingles & shingles(text)) / len(notice_shingles)
        for n, text in enumerate(texts)
    }
    matches_df = find_notices(
        documents(spark, texts), [Template("X", "X", " ".join(notice))], settings
    )
    expected = {
        i: containment for i, containment in containments.items() if containment >= 0.8
    }
    assert {
        row.doc_id: row.containment for row in matches_df.collect()
    } == pytest.approx(expected)
    assert 30 < len(expected) < 120


def test_band_count_meets_target_recall_for_every_template_size():
    settings = ScanSettings()
    for size in range(1, 3000):
        assert (1 - settings.band_collision(size)) ** settings.bands_for(size) <= 0.001


@pytest.mark.parametrize("lot_bytes", [10**8, 10**5])
def test_scattered_phrases_and_similar_licenses_are_not_reported(
    spark, monkeypatch, lot_bytes
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_BYTES", lot_bytes)
    texts = [
        f"under the MIT {generate_text(0, 200)} the MIT License",
        "Under the GNU General Public License, version 2. All rights reserved.",
        f"Under the GNU General Public License, version 2. {generate_text(1, 50)} "
        "Or the GNU General Public License, version 3",
    ]
    rows = sorted(scan_licenses(documents(spark, texts)).collect())
    assert [r.licenses for r in rows] == [
        None,
        "GPL-2.0,all-rights-reserved",
        "GPL-2.0,GPL-3.0",
    ]


def test_report_includes_every_edge_case_row(spark):
    texts = [
        *make_edge_case_texts(),
        "All rights reserved",
        "All rights reserved",
        "CC BY 4.0",
    ]
    texts[11] += " all rights reserved"
    report_df = scan_licenses(
        with_conflicting_columns(documents(spark, texts, [*range(12), 12, 12, None]))
    )
    actual = sorted(
        ((row.doc_id, row.n_licenses) for row in report_df.collect()), key=str
    )
    expected = [*((n, 0) for n in range(11)), (11, 1), (12, 1), (12, 1), (None, 1)]
    assert actual == sorted(expected, key=str)
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), [Template("X", "X", "too short")])


@pytest.mark.parametrize("shared_id", [7, None])
def test_texts_with_duplicate_ids_are_scanned_independently(spark, shared_id):
    texts = [
        "All rights reserved",
        "CC BY 4.0",
        "CC BY 4.0",
        generate_text(0, 30),
        None,
    ]
    report_df = scan_licenses(documents(spark, texts, [shared_id] * len(texts)))
    actual = sorted(row.licenses or "" for row in report_df.collect())
    assert actual == ["", "", "CC-BY-4.0", "CC-BY-4.0", "all-rights-reserved"]


def test_query_matches_substring_search(spark, fleet):
    license_by_phrase = {
        "under the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "all-rights-reserved",
    }
    report_df = queries.license_report(spark, fleet)
    rows = report_df.join(load(spark, fleet, "documents"), "doc_id").collect()
    for row in rows:
        expected = sorted(
            name for phrase, name in license_by_phrase.items() if phrase in row.text
        )
        assert (row.licenses or "") == ",".join(expected)
    assert any(row.licenses for row in rows) and not uses_python_workers(report_df)

"""Test MinHash license detection against an exact comparison with every template."""

import random
import re
from itertools import product

import pytest

from blotter.llm.license_texts import LICENSE_TEMPLATES
from blotter.llm.licenses import BAND_ROWS, compute_band_count, scan_licenses
from blotter.llm.queries import license_findings
from blotter.workspace import create_local_dataframe
from tests.llm.support import sort_by_repr, corpus, make_edge_case_rows, generate_text
from tests.support import collect_dicts, read_table_rows, tuples


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def containment(template, text_shingles):
    return len(shingles(template) & text_shingles) / len(shingles(template))


def run_license_scan(spark, rows, templates=LICENSE_TEMPLATES):
    result_df = scan_licenses(
        corpus(spark, rows),
        create_local_dataframe(spark, templates, "license string, text string"),
    )
    return sort_by_repr(
        (doc_id, [tuple(match.values()) for match in matches])
        for doc_id, matches in tuples(result_df)
    )


def test_query_matches_brute_force(spark, small_dir):
    actual = {
        row["doc_id"]: row["licenses"]
        for row in collect_dicts(license_findings(spark, small_dir))
    }
    assert any(actual.values())
    for row in read_table_rows(small_dir, "documents"):
        doc_shingles = shingles(row["text"])
        names = {
            name
            for name, template in LICENSE_TEMPLATES
            if containment(template, doc_shingles) >= 0.8
        }
        assert actual[row["doc_id"]] == ",".join(
            sorted(names - {"GPL"} if "GPL-3.0" in names else names)
        )


def test_identifies_each_standard_template_at_varying_offsets(spark):
    texts = [text.upper() for _, text in LICENSE_TEMPLATES]
    rows = [
        (offset, f"{generate_text(0, offset)} {text} {generate_text(1, 40)}")
        for offset, text in enumerate(texts)
    ]
    expected = [
        (offset, [(offset, offset + len(re.findall(r"\w+", text)), name, 1.0)])
        for offset, (name, text) in enumerate(LICENSE_TEMPLATES)
    ]
    assert run_license_scan(spark, rows) == sort_by_repr(expected)


def test_edited_copies_match_only_at_or_above_containment_threshold(
    spark, no_broadcast
):
    rng, rows, expected = random.Random(0), [], []
    templates = [
        (f"made-up-{size}", generate_text(size, size)) for size in (7, 12, 20, 33, 150)
    ]
    for doc_id in range(200):
        name, template = rng.choice(templates)
        prefix = generate_text(-doc_id, rng.randint(0, 40))
        text = " ".join(
            [
                prefix,
                *("edit" if rng.random() < 0.07 else word for word in template.split()),
            ]
        )
        rows.append((doc_id, text))
        score = containment(template, shingles(text))
        expected.append((doc_id, [(name, score)] * (score >= 0.8)))
    actual = [
        (doc_id, [match[2:] for match in matches])
        for doc_id, matches in run_license_scan(spark, rows, templates)
    ]
    assert actual == sort_by_repr(expected)


def test_nested_match_does_not_suppress_standalone_match(spark):
    templates_by_name = dict(reversed(LICENSE_TEMPLATES))
    pairs = [
        (
            ("BSD-3-Clause", templates_by_name["BSD-3-Clause"]),
            ("BSD-2-Clause", templates_by_name["BSD-2-Clause"]),
        ),
        (
            ("GPL-3.0", "GNU General Public License, version 3"),
            ("GPL", "GNU General Public License"),
        ),
    ]
    # Build synthetic license notice pages.
    rows, expected = [], []
    for (outer, inner), gap in product(pairs, (0, 1, 3, 30, 150, 280, 2000)):
        for page in (
            [outer, inner],
            [inner, outer],
            [outer, inner, outer],
            [outer, outer],
        ):
            text = generate_text(0, len(rows))
            first_matches = {}
            for name, notice in page:
                start = len(re.findall(r"\w+", text))
                first_matches.setdefault(
                    name, (start, start + len(re.findall(r"\w+", notice)), name, 1.0)
                )
                text += f" {notice} {generate_text(1, gap)}"
            expected.append((len(rows), list(first_matches.values())))
            rows.append((len(rows), text))
    assert run_license_scan(spark, rows) == sort_by_repr(expected)


def test_reordered_copies_match_with_expected_containment(spark):
    words = generate_text(1, 60).split()
    rows = [(shift, " ".join(words[shift:] + words[:shift])) for shift in (5, 30)]
    expected = [(shift, [(0, 60, "made-up", 56 / 58)]) for shift, _ in rows]
    assert run_license_scan(
        spark, rows, [("made-up", " ".join(words))]
    ) == sort_by_repr(expected)


def test_handles_edge_case_rows(spark):
    notice = "alpha beta gamma delta epsilon zeta"
    halves = ["alpha beta gamma delta", "gamma delta epsilon zeta"]
    templates = [
        ("A", notice),
        ("A", notice),
        ("B", "too short"),
        ("C", None),
        (None, generate_text(906, 9)),
    ]
    repeated_text = (
        f"{generate_text(1, 50_000)} {notice} {generate_text(2, 99)} {notice}"
    )
    split_text = f" {generate_text(3, 99)} ".join(halves)
    rows = [
        *make_edge_case_rows(),
        (1, repeated_text),
        (2, split_text),
        (907, notice),
        (None, notice),
        (None, notice),
    ]
    expected = [(doc_id, []) for doc_id, _ in make_edge_case_rows()] + [
        (1, [(50_000, 50_006, "A", 1.0)]),
        (2, []),
    ]
    expected += [(doc_id, [(0, 6, "A", 1.0)]) for doc_id in (907, None, None)]
    assert run_license_scan(spark, rows, templates) == sort_by_repr(expected)


def test_band_count_meets_target_false_negative_rate():
    assert (1 - 0.25**BAND_ROWS) ** compute_band_count(0.8, 0.001) <= 0.001
    with pytest.raises(ValueError, match="min_containment"):
        compute_band_count(0.5, 0.001)


def test_handles_empty_inputs(spark):
    assert run_license_scan(spark, []) == []
    assert run_license_scan(spark, [(1, "All rights reserved")], []) == [(1, [])]

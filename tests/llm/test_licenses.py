"""Tests for license scanning against known examples and brute-force search."""

import random
import re

import pytest

from crowdpulse.llm.license_templates import LICENSE_NAMES, TEMPLATES, Template
from crowdpulse.llm.licenses import inverse_document_frequencies, scan_licenses
from crowdpulse.llm.queries import license_findings
from tests.compare import assert_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    split_alphanumeric_words,
    generate_text,
    stored,
)


def _find_license_names(text):
    words = split_alphanumeric_words(text)
    return [
        (template.label, start)
        for template, phrase in (
            (template, split_alphanumeric_words(template.text))
            for template in LICENSE_NAMES
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]


def _scan_licenses(spark, texts, **options):
    rows = scan_licenses(documents(spark, texts), **options).collect()
    return [row.licenses for row in sorted(rows)]


def test_finds_all_license_name_occurrences(spark):
    rng = random.Random(1)
    words = "MIT mit License LICENSE licenſe apache General public submit é".split()
    texts = [
        "".join(
            rng.choice(words) + rng.choice([*"   -\n_\u00a0", ""])
            for _ in range(count % 60)
        )
        for count in range(300)
    ]
    for text, matches in zip(texts, _scan_licenses(spark, texts), strict=True):
        name_matches = [
            match for match in matches if match.template < len(LICENSE_NAMES)
        ]
        assert [
            (match.label, match.first_word) for match in name_matches
        ] == _find_license_names(text)


def test_each_template_matches_once_in_concatenated_text(spark):
    rng, text, starts = random.Random(2), "", []
    for template in TEMPLATES:
        starts.append(len(split_alphanumeric_words(text)))
        text += f"{template.text.upper()}\n# {generate_text(rng, 30)}\n# "
    matches = [
        (match.template, match.first_word, match.score)
        for match in _scan_licenses(spark, [text])[0]
    ]
    for template_id, start in enumerate(starts):
        nearby_matches = [
            match
            for match in matches
            if match[0] == template_id and abs(match[1] - start) < 9
        ]
        assert nearby_matches == [(template_id, start, 1.0)]


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    notice = next(
        template.text
        for template in TEMPLATES
        if template.text.startswith("Permission is hereby")
    )
    edited = notice.replace("any person", "any natural or legal person").replace(
        "files", "pages"
    )
    missing_key_phrase = notice.replace("free of charge", "against a charge")
    reordered = "free of charge, without restriction: " + " ".join(
        sorted(notice.split())
    )
    (match,), *other_results = _scan_licenses(
        spark, [edited, missing_key_phrase, reordered]
    )
    assert match.label == "mit" and 0.9 < match.score < 1
    assert other_results == [[], []]


def test_distinguishes_related_licenses(spark):
    texts = [
        "Licensed under CC BY-NC 4.0.",
        "CC-BY-4.0",
        "SPDX-License-Identifier: LGPL-3.0-only",
    ]
    labels = [
        [match.label for match in matches] for matches in _scan_licenses(spark, texts)
    ]
    assert labels == [["cc-by-nc"], ["cc-by"], ["lgpl"]]


def test_rare_word_index_has_no_false_negatives(spark):
    rng = random.Random(3)
    template_words = "a b c d e f g h i j k l".split()
    texts = [
        " ".join(
            "z" if rng.random() < i / 25 else word
            for i, word in enumerate(template_words)
        )
        for _ in range(300)
    ]
    idf = inverse_document_frequencies(documents(spark, texts), template_words)
    assert idf["a"] == 1 < idf["f"] < idf["l"]
    results = _scan_licenses(
        spark, texts, templates=[Template("x", " ".join(template_words), ("a",))]
    )
    for text, matches in zip(texts, results, strict=True):
        coverage = sum(idf.get(word, 0) for word in text.split()) / sum(idf.values())
        expected = [pytest.approx(coverage, abs=1e-6)] if coverage >= 0.75 else []
        assert [match.score for match in matches] == expected


def test_handles_edge_case_rows_without_python_udfs_or_shuffles(spark, capsys):
    scanned_df = scan_licenses(create_edge_case_documents(spark))
    assert_rows(
        scanned_df.select("doc_id", "n_words", "licenses", "score"),
        [
            (row[0], len(split_alphanumeric_words(row[1])), [], "own")
            for row in EDGE_CASE_ROWS
        ],
    )
    scanned_df.explain()
    assert not re.search("Python|Pandas|Exchange", capsys.readouterr().out)
    assert _scan_licenses(spark, []) == []


def test_handles_many_matches_in_one_document(spark):
    assert len(_scan_licenses(spark, ["MIT license " * 20_000])[0]) == 20_000


def test_license_findings_match_brute_force_on_stored_documents(spark, data_dir):
    expected = []
    for doc_id, text in stored(data_dir, "documents", "doc_id", "text"):
        name_matches = _find_license_names(text)
        starts = [start for _, start in name_matches]
        labels = ",".join(sorted(dict(name_matches)))
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (
                doc_id,
                len(split_alphanumeric_words(text)),
                len(name_matches),
                *start_bounds,
                labels,
            )
        )
    rows = license_findings(spark, data_dir).collect()
    assert_rows([row[:6] for row in rows], expected)
    assert all(
        row.base_labels in row.labels and row.score == bool(row.labels) for row in rows
    )

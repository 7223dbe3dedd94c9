"""Tests for license mention detection (against a brute-force scan) and notice matching."""

import re

import pytest

from martwright.llm import queries
from martwright.llm.licenses import scan_licenses
from martwright.llm.notices import NOTICES, Notice
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_documents,
    random_text,
)

LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def assert_licenses_match_reference(actual, texts):
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        labels_by_position = {
            n: label
            for name, label in LICENSE_NAMES.items()
            for name_words in [name.split()]
            for n in range(len(words))
            if words[n : n + len(name_words)] == name_words
        }
        position_bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        labels = sorted(set(labels_by_position.values()))
        row = actual[doc_id]
        assert row[1:6] == (
            len(words),
            len(labels_by_position),
            *position_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_matches_license_names_as_consecutive_words(spark):
    texts = [
        "MIT-License, the mit\nLICENSE and the GNU general_public license",
        "submit license mit licenses MİT license mit the license émit license general license",
        "apache license " * 2000,
    ]
    actual = collect_by_id(scan_licenses(make_documents(spark, texts)).summary())
    assert_licenses_match_reference(actual, dict(enumerate(texts)))
    assert [actual[n].labels for n in range(3)] == ["gpl,mit", "", "apache"]


def test_each_notice_matches_only_its_own_label(spark):
    texts = [
        f"{random_text(9, n)}\n# {notice.text}\n{random_text(9, 99)}"
        for n, notice in enumerate(NOTICES)
    ]
    actual = collect_by_id(
        scan_licenses(make_documents(spark, texts), mentions=[]).summary()
    )
    assert [actual[n][-2:] for n in sorted(actual)] == [
        (notice.label, 1.0) for notice in NOTICES
    ]


def test_fuzzy_notice_match_requires_key_phrases_and_word_order(spark):
    mit_notice = NOTICES[0].text
    texts = [
        mit_notice.replace("any person", "any natural person").replace(
            "associated", "related"
        ),
        mit_notice.replace("without restriction", "with restriction"),
        " ".join(reversed(mit_notice.split(","))),
    ]
    actual = collect_by_id(scan_licenses(make_documents(spark, texts)).summary())
    assert [actual[n].labels for n in range(3)] == ["mit", "", ""]
    assert 0.7 < actual[0].score < 1


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_licenses_match_reference(
        collect_by_id(scan_licenses(odd_docs).summary()), EDGE_CASE_TEXTS
    )
    assert scan_licenses(no_docs).summary().collect() == []
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(no_docs, [Notice("own", "use it freely", ("no warranty",))])


def test_job_labels_sample_documents(spark, sample_dir, sample_texts):
    actual = collect_by_id(queries.license_labels(spark, sample_dir))
    assert_licenses_match_reference(actual, sample_texts)
    cc_doc_ids = {
        n for n, text in sample_texts.items() if "Licensed under CC BY-NC 4.0" in text
    }
    assert cc_doc_ids and all("cc-by-nc-4.0" in actual[n].labels for n in cc_doc_ids)

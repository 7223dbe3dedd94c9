"""Tests for line deduplication, incremental index updates and cuckoo filters."""

from collections import defaultdict

import numpy as np

from martwright.llm import queries
from martwright.llm.cuckoo import CuckooFilter
from martwright.llm.lines import LineIndex, remove_boilerplate
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_documents,
    random_text,
)
from tests.support import assert_same_result, make_df, collect_rows

FOOTER = "Subscribe to our newsletter for more of the same."


def reference_clean_lines(texts, min_length=40, min_documents=5):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_length
            or len(doc_ids) < min_documents
            or doc_id == max(doc_ids)
        )

    return {
        doc_id: text
        and "\n".join(line for line in text.split("\n") if should_keep(doc_id, line))
        for doc_id, text in texts.items()
    }


def collect_texts(df):
    return {doc_id: row.text for doc_id, row in collect_by_id(df).items()}


def test_keeps_boilerplate_line_only_in_document_with_highest_id(spark):
    short_line, rare_line = "é" * 39, "r" * 40
    texts = [f"{FOOTER}\nown\n{short_line}\n{rare_line}\n  {FOOTER.upper()}\r"] * 4
    texts.append(f"{FOOTER}\n{short_line}\n{FOOTER}")
    actual = collect_by_id(remove_boilerplate(make_documents(spark, texts)))
    assert tuple(actual[0]) == (0, f"own\n{short_line}\n{rare_line}", 5, 2)
    assert tuple(actual[4]) == (4, texts[4], 3, 0)


def test_incremental_updates_match_full_rebuild(spark, tmp_path):
    shared_lines = "\n".join(random_text(10, seed) for seed in range(60))
    texts = {n: f"{FOOTER}\n{random_text(10, 100 + n)}" for n in range(6)}
    LineIndex.build(make_documents(spark, texts), shards=2).save(str(tmp_path))
    initial_index = LineIndex.load(spark, str(tmp_path))

    new_texts = {n: f"{shared_lines}\n{FOOTER}" for n in range(5, 11)}
    updated_index = initial_index.insert(make_documents(spark, new_texts))
    all_texts = texts | new_texts
    assert collect_texts(
        updated_index.clean(make_documents(spark, all_texts))
    ) == reference_clean_lines(all_texts)
    assert collect_rows(
        updated_index.insert(make_documents(spark, new_texts)).counts
    ) == collect_rows(updated_index.counts)

    for deleted_ids in ([10, 77, None], range(4, 11)):
        remaining = {n: text for n, text in all_texts.items() if n not in deleted_ids}
        pruned_index = updated_index.delete(
            make_df(spark, "doc_id long", [(n,) for n in deleted_ids])
        )
        assert collect_texts(
            pruned_index.clean(make_documents(spark, remaining))
        ) == reference_clean_lines(remaining)
    assert reference_clean_lines(remaining) == remaining
    assert not any(any(row["filter"]) for row in pruned_index.filters.collect())


def test_cuckoo_filter_removes_only_requested_keys():
    retained_keys, removed_keys, absent_keys = np.split(
        np.random.default_rng(0).integers(2**63, size=90_000), 3
    )
    cuckoo_filter = CuckooFilter.holding(retained_keys)
    assert cuckoo_filter.insert(removed_keys)
    cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
    assert cuckoo_filter.may_hold(removed_keys).all()
    cuckoo_filter.remove(removed_keys)
    assert cuckoo_filter.may_hold(retained_keys).all()
    assert cuckoo_filter.may_hold(np.append(removed_keys, absent_keys)).mean() < 0.001
    assert not cuckoo_filter.insert(np.append(removed_keys, absent_keys))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    cleaned_df = remove_boilerplate(odd_docs, min_length=3, min_documents=2)
    assert collect_texts(cleaned_df) == reference_clean_lines(EDGE_CASE_TEXTS, 3, 2)
    assert collect_by_id(cleaned_df)[-1].n_lines == 1
    assert remove_boilerplate(no_docs).collect() == []


def test_job_matches_reference_sql(spark, sample_dir, sample_database):
    expected = sample_database.sql(queries.BOILERPLATE_LINES_SQL)
    assert_same_result(queries.boilerplate_lines(spark, sample_dir), expected)

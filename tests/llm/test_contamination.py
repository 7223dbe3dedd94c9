"""Test benchmark matching against a dynamic-programming reference for edit distance."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import queries
from martwright.llm.contamination import (
    find_closest_substring,
    find_benchmark_matches,
    flag_contaminated,
    add_long_line_items,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    replace_words,
    random_text,
)
from tests.support import make_df, collect_rows

ITEM_SCHEMA = "item_id long, text string"


def reference_min_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    candidates = [(column[-1], 0)]
    for end, token in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, pattern_token in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (token != pattern_token),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        candidates.append((column[-1], end))
    return min(candidates)


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_closest_substring(pattern, text) == reference_min_edit_distance(
        pattern, text
    )


def test_matches_items_within_edit_distance_threshold(spark):
    item = random_text(20, 1)
    texts = [
        f"{random_text(30, 2)} {item.upper().replace(' ', ',  ')}. {random_text(30, 3)}",
        replace_words(item, [1, 5, 9, 13]),
        replace_words(item, [1, 2, 5, 9, 13]),
        *(" ".join(half) for half in (item.split()[:10], item.split()[10:])),
    ]
    matches_df = find_benchmark_matches(
        make_documents(spark, texts).orderBy("doc_id"),
        make_df(spark, ITEM_SCHEMA, [(7, item)]),
    )
    assert collect_rows(matches_df) == [(0, 7, 20, 0, 50), (1, 7, 20, 4, 20)]


def test_single_line_matches_item_only_if_long_enough(spark):
    lines = [random_text(13, 1), random_text(12, 2)]
    items = add_long_line_items(
        make_df(spark, ITEM_SCHEMA, [(7, "\n".join(lines)), (8, None)])
    )
    flagged_df = flag_contaminated(
        make_documents(spark, [*lines, " ".join(lines)]), items
    )
    assert collect_rows(flagged_df, "doc_id", "n_items") == [(0, 1), (1, 0), (2, 1)]


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_finds_same_matches_as_brute_force(spark, block_bytes):
    texts = [random_text(3 * n, n, vocabulary=3) for n in range(40)]
    items = [(n, random_text(8 + n, 100 + n, vocabulary=3)) for n in range(14)]
    expected = [
        (doc_id, item_id, len(item.split()), distance, end)
        for doc_id, text in enumerate(texts)
        for item_id, item in items
        for distance, end in [reference_min_edit_distance(item.split(), text.split())]
        if 5 * distance <= len(item.split())
    ]
    matches_df = find_benchmark_matches(
        make_documents(spark, texts),
        make_df(spark, ITEM_SCHEMA, items),
        block_bytes=block_bytes,
    )
    assert len(expected) > 30 and collect_rows(matches_df) == expected


def test_handles_edge_case_and_empty_inputs(spark, odd_docs, no_docs):
    suffix = EDGE_CASE_TEXTS[6][-600:]
    items = make_df(
        spark,
        ITEM_SCHEMA,
        [(1, suffix), (1, suffix), (None, suffix), (2, None), (3, "one")],
    )
    rows_by_id = collect_by_id(flag_contaminated(odd_docs, items))
    assert {doc_id: row.n_items for doc_id, row in rows_by_id.items()} == dict.fromkeys(
        EDGE_CASE_TEXTS, 0
    ) | {6: 2}
    assert find_benchmark_matches(odd_docs, items.limit(0)).collect() == []
    assert flag_contaminated(no_docs, items).collect() == []


def test_job_flags_all_exact_matches_and_few_other_documents(
    spark, sample_dir, sample_database, sample_texts
):
    items = sample_database.sql("SELECT text FROM benchmark").fetchall()
    exact_match_regex = re.compile("|".join(re.escape(text) for (text,) in items))
    exact_match_ids = {
        doc_id
        for doc_id, text in sample_texts.items()
        if exact_match_regex.search(text)
    }
    rows_by_id = collect_by_id(queries.benchmark_contamination(spark, sample_dir))
    flagged_ids = {doc_id for doc_id, row in rows_by_id.items() if row.contaminated}
    assert rows_by_id.keys() == sample_texts.keys()
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )

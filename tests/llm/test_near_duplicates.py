"""Tests for near-duplicate grouping (against an all-pairs reference) and set sketches."""

import random
from itertools import combinations

import numpy as np
import pytest

from martwright.llm import near_duplicates, queries
from martwright.llm.near_duplicates import group_near_duplicates
from martwright.llm.setsketch import SketchComparison, merge, compute_sketches
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    replace_words,
    random_text,
    words_of,
)
from tests.support import assert_same_result, collect_rows, collect_values


def reference_duplicate_groups(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([components[a], components[b]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return sorted(
        (n, len(shingles[n]), components[n], n == components[n]) for n in texts
    )


def sketches(sets):
    return compute_sketches(sets.ravel(), np.full(len(sets), sets.shape[1]))


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    first = random_text(20, 1).split()
    second = random_text(104, 2).split()
    texts = [
        " ".join(words)
        for words in (first, first[:16], first[:13], second, second[:78])
    ]
    groups = collect_rows(
        group_near_duplicates(make_documents(spark, texts)), "doc_id", "component_id"
    )
    assert groups == [(0, 0), (1, 0), (2, 0), (3, 3), (4, 4)]


def test_tiling_large_cluster_preserves_borderline_matches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE_SIDE", 16)
    monkeypatch.setattr(near_duplicates, "_SHINGLES_PER_CELL", 8000)
    rng = random.Random(0)
    texts = [random_text(120, 1)]
    for i in range(300):
        parent = rng.choice([texts[0], rng.choice(texts)])
        texts.append(
            replace_words(parent, rng.sample(range(120), rng.randrange(6)), f"n{i}-")
        )
    rng.shuffle(texts)
    expected = reference_duplicate_groups(dict(enumerate(texts)))
    assert 30 < sum(is_canonical for *_, is_canonical in expected) < 150
    assert collect_rows(group_near_duplicates(make_documents(spark, texts))) == expected


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs in the tiles passed to each `_links` call."""
    pair_counts = []
    original_links = near_duplicates._links

    def spy_links(tiles_df, *args):
        pair_counts.append(
            tiles_df.selectExpr("sum(size(left) * size(right))").first()[0] or 0
        )
        return original_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_links)
    return pair_counts


def test_avoids_all_pairs_comparison_for_near_duplicates_and_templated_pages(
    spark, compared
):
    duplicates = [
        replace_words(random_text(200, 1), [n % 200], f"n{n}-") for n in range(1500)
    ]
    templated_pages = [
        f"{random_text(160, 2)} {random_text(40, 10 + n)}" for n in range(1500)
    ]
    groups_df = group_near_duplicates(
        make_documents(spark, duplicates + templated_pages)
    )
    assert collect_values(groups_df, "component_id") == [0] * 1500 + list(
        range(1500, 3000)
    )
    assert sum(compared) < 0.05 * 1500**2


def test_avoids_all_pairs_comparison_for_two_similar_clusters(spark, compared):
    base_texts = [f"{random_text(150, 1)} {random_text(50, seed)}" for seed in (2, 3)]
    texts = [
        replace_words(base_texts[n % 2], [n // 2 % 200], f"n{n}-") for n in range(3000)
    ]
    groups_df = group_near_duplicates(make_documents(spark, texts))
    assert collect_values(groups_df, "component_id") == [0] * 1500 + [1] * 1500
    assert sum(compared) < 0.05 * 1500**2


def test_single_matching_outlier_pair_merges_two_clusters(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE_SIDE", 16)
    words = random_text(400, 1).split()
    first, near_first, near_second, second, third = (
        " ".join(words[start : start + 200]) for start in (0, 12, 40, 52, 104)
    )
    base_texts = [first, second, third] * 50
    texts = [replace_words(text, [n], f"n{n}-") for n, text in enumerate(base_texts)]
    texts += [near_first, near_second]
    expected = reference_duplicate_groups(dict(enumerate(texts)))
    assert [doc_id for doc_id, *_, is_canonical in expected if is_canonical] == [0, 2]
    assert collect_rows(group_near_duplicates(make_documents(spark, texts))) == expected


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(2**64, size=(20, 700), dtype=np.uint64)
    merged = merge(sketches(elements[:, :3]), sketches(elements[:, 1:]))
    assert (merged == sketches(elements)).all()


@pytest.mark.parametrize("shared", [40, 120, 300, 400])
def test_likelihood_estimate_matches_jaccard_similarity(shared):
    union = np.random.default_rng(shared).integers(
        2**64, size=(2000, 400), dtype=np.uint64
    )
    n_left_only = (400 - shared) // 4
    left = union[:, : shared + n_left_only]
    right = union[:, n_left_only:]
    sizes = (np.full(len(union), side.shape[1]) for side in (left, right))
    comparison = SketchComparison(sketches(left), sketches(right), *sizes)
    assert comparison.estimate().mean() == pytest.approx(shared / 400, abs=0.01)
    assert (comparison.may_reach(0.75) == (shared >= 300)).all()


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_rows(group_near_duplicates(odd_docs)) == reference_duplicate_groups(
        EDGE_CASE_TEXTS
    )
    assert group_near_duplicates(no_docs).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        group_near_duplicates(no_docs, threshold=0.01)


def test_job_matches_reference_sql(spark, sample_dir, sample_database):
    expected = sample_database.sql(queries.NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_result(queries.near_duplicate_groups(spark, sample_dir), expected)

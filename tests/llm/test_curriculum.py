"""Tests for source mix targets, sampling schedules and training order."""

import random
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import col, lit

from martwright.llm import queries
from martwright.llm.curriculum import round_robin_weighter, invert_schedule, plan_mix
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, collect_by_id, words_of
from tests.support import make_df, collect_rows


def make_documents_by_source(spark, **counts):
    rng = random.Random(0)
    sources = [
        None if name == "null" else name for name, n in counts.items() for _ in range(n)
    ]
    rows = [
        (n, "w " * rng.randint(1, 20), "en", name, 0) for n, name in enumerate(sources)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def reference_allocation(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= newly_capped


def test_caps_small_sources_and_redistributes_remaining_budget(spark, many_tasks):
    docs = make_documents_by_source(spark, B=4, a=300, b=1, c=65, null=40, é=100)
    usage_df = plan_mix(docs, queries.SOURCE_WEIGHTS).usage()
    sizes = Counter()
    sampled_words = Counter()
    rows = usage_df.collect()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_allocation(sizes)
    assert targets["c"] == 3 * sizes["c"]
    for row in rows:
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_words[row.source] - row.target) <= 10
        assert abs(row.taken / row.size - row.target / sizes[row.source]) < 1
    assert collect_rows(
        plan_mix(docs.repartition(5), queries.SOURCE_WEIGHTS).usage()
    ) == collect_rows(usage_df)


def test_training_order_follows_schedules(spark, many_tasks):
    docs = make_documents_by_source(spark, early=400, late=400)
    rows = (
        plan_mix(docs, round_robin_weighter((1, (1, 0)), (1, (0, 1))))
        .ordered(docs)
        .collect()
    )
    sizes = [len(row.text.split()) for row in rows]
    assert [row.position for row in rows] == [0, *accumulate(sizes[:-1])]
    early_words = Counter()
    for row, size in zip(rows, sizes):
        early_words[4 * row.position // sum(sizes)] += size * (row.source == "early")
    shares = [4 * early_words[quarter] / sum(sizes) for quarter in range(4)]
    assert shares == pytest.approx([7 / 8, 5 / 8, 3 / 8, 1 / 8], abs=0.02)


def test_inverts_schedule_with_zero_weight_interval(spark):
    shares_df = make_df(
        spark, "share double", [(0.0,), (0.375,), (0.5,), (0.625,), (1.0,)]
    )
    progress_rows = shares_df.select(
        invert_schedule(col("share"), lit([2.0, 0.0, 0.0, 2.0]))
    ).collect()
    assert [row[0] for row in progress_rows] == pytest.approx(
        [0, 1 / 6, 1 / 3, 5 / 6, 1]
    )
    with pytest.raises(ValueError, match="schedule"):
        round_robin_weighter((1, (0, 0)))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    mix = plan_mix(odd_docs, queries.SOURCE_WEIGHTS)
    sizes = {doc_id: len(words_of(text)) for doc_id, text in EDGE_CASE_TEXTS.items()}
    assert {
        doc_id: row.taken for doc_id, row in collect_by_id(mix.usage()).items()
    } == sizes
    assert collect_by_id(mix.ordered(odd_docs)).keys() == {
        doc_id for doc_id in sizes if sizes[doc_id]
    }
    empty_text_usage_df = plan_mix(
        odd_docs.where("doc_id = 0"), queries.SOURCE_WEIGHTS
    ).usage()
    assert collect_rows(empty_text_usage_df, "target", "taken") == [(0.0, 0)]
    assert plan_mix(no_docs, queries.SOURCE_WEIGHTS).usage().collect() == []


def test_job_sampled_word_count_matches_corpus_size(spark, sample_dir, sample_texts):
    actual = collect_by_id(queries.source_mix(spark, sample_dir))
    sizes = {doc_id: len(words_of(text)) for doc_id, text in sample_texts.items()}
    assert {doc_id: row.size for doc_id, row in actual.items()} == sizes
    assert sum(row.taken for row in actual.values()) == pytest.approx(
        sum(sizes.values()), rel=0.02
    )

"""Tests for quality metrics and the risk guarantee of calibrated cutoffs."""

from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql.functions import avg, col

from martwright.llm import queries
from martwright.llm.quality import (
    QualityRule,
    binomial_cdf,
    calibrate_cutoffs,
    evaluate_quality,
    compute_quality_metrics,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    words_of,
)
from tests.support import make_df

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABEL_SCHEMA = "doc_id long, quality int"
NOISE_RULES = [QualityRule("noise", "noise", 2.0, 0.5)]


def assert_metrics_match_reference(actual, texts):
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = words_of(text)
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated_positions = {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
        assert [actual[doc_id][name] for name in COUNT_COLUMNS] == [
            len(words),
            len("".join(words)),
            sum(char in "#*$%&|<>" for char in text or ""),
            len(lines) - len(set(lines)),
            len(repeated_positions),
            len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
        ]


def run_calibration(spark, examples, **options):
    rows = [(n, *example, False) for n, example in enumerate(examples)]
    schema = (
        "doc_id long, stratum string, noise double, quality int, base_failed boolean"
    )
    labeled_df = make_df(spark, schema, rows)
    cutoffs_df = calibrate_cutoffs(
        labeled_df.drop("quality"), labeled_df, rules=NOISE_RULES, **options
    )
    return {row.stratum: row for row in cutoffs_df.collect()}


def test_metrics_match_reference_on_repetitive_texts(spark):
    texts = {
        n: random_text(n, n, vocabulary=4).replace("w0 ", "<a>\n") for n in range(80)
    }
    assert_metrics_match_reference(
        collect_by_id(compute_quality_metrics(make_documents(spark, texts))), texts
    )


def test_binomial_cdf_is_accurate_even_when_first_term_underflows(spark):
    cases_df = make_df(
        spark, "k long, n long", [(0, 0), (0, 59), (3, 100), (9, 9), (720, 16_000)]
    )
    for k, n, actual in cases_df.select(
        "*", binomial_cdf(col("k"), col("n"), 0.05)
    ).collect():
        expected = Fraction(
            sum(comb(n, j) * 19 ** (n - j) for j in range(k + 1)), 20**n
        )
        assert actual == pytest.approx(float(expected), rel=1e-9)


def test_risk_bound_holds_per_stratum_even_if_stricter_cutoff_rejects_more_bad_documents(
    spark,
):
    examples = [
        (stratum, scale * n / 1000, quality)
        for stratum, scale in (("calm", 1.0), (None, 1.6))
        for n in range(1000)
        for quality in (1, 0, 0)
    ]
    calibration = run_calibration(spark, examples, risk=0.1)
    assert (
        0.9 < calibration["calm"].cutoffs.noise < 1
        and 1.44 < calibration[None].cutoffs.noise < 1.6
    )
    assert all(
        0 < row.lost < 100 and row.p_value <= 0.025 for row in calibration.values()
    )


def test_more_strata_require_more_labels_and_small_strata_are_pooled(spark):
    def get_pooled_flags(**sizes):
        calibration = run_calibration(
            spark, [(name, 0.0, 1) for name, n in sizes.items() for _ in range(n)]
        )
        return {name: row.pooled for name, row in calibration.items()}

    assert get_pooled_flags(a=58) == {}
    assert get_pooled_flags(a=59) == {"a": False}
    assert get_pooled_flags(a=59, b=30, c=80) == {"a": True, "b": True, "c": False}


def test_handles_edge_case_and_empty_documents_and_labels(spark, odd_docs, no_docs):
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(6, 1), (6, 0), (None, 1), (5, None), (99, 1)]
    )
    for input_labels_df in (labels_df, labels_df.limit(0)):
        actual = collect_by_id(evaluate_quality(odd_docs, input_labels_df))
        assert_metrics_match_reference(actual, EDGE_CASE_TEXTS)
        assert all(
            row.level is None and row.kept != row.base_failed for row in actual.values()
        )
    assert evaluate_quality(no_docs, labels_df).collect() == []


def test_cutoffs_generalize_to_held_out_labels(spark, large_sample_dir):
    docs = spark.read.parquet(f"{large_sample_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    evaluated_df = evaluate_quality(docs, labels_df.where("doc_id % 2 = 0")).where(
        "NOT base_failed"
    )
    held_out_df = evaluated_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_job_computes_metrics_over_full_texts(spark, sample_dir, sample_texts):
    actual = collect_by_id(queries.quality_verdicts(spark, sample_dir))
    assert_metrics_match_reference(actual, sample_texts)
    assert all(
        row.kept != bool(row.base_failed or row.failed_rules) for row in actual.values()
    )

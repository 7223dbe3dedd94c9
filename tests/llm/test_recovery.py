"""Tests that corpus jobs return the same rows despite repeated loss of shuffle output."""

from pathlib import Path

import pytest
from pandas.testing import assert_frame_equal

import corpus_pipeline
from martwright.llm import queries
from tests.outages import simulate_worker_loss


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.language_model_scores,
        queries.surrogate_texts,
        queries.repeated_passages,
        queries.license_labels,
    ],
)
def test_worker_loss_does_not_change_results(spark, sample_dir, many_tasks, job):
    def run_job():
        pdf = job(spark, str(Path(sample_dir).with_name("sf0.001"))).toPandas()
        return pdf.sort_values(list(pdf.columns), ignore_index=True)

    expected = run_job()
    with simulate_worker_loss(spark):
        actual = run_job()
    assert len(expected)
    assert_frame_equal(actual, expected)

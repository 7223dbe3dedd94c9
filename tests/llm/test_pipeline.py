"""Integration tests for the five-stage corpus pipeline and query plan checks for corpus jobs."""

import re

import pytest

import corpus_pipeline
from martwright.llm import queries
from martwright.llm.corpus import materialize, materialize_with_cleanup
from martwright.storage.folders import HadoopPath
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    replace_words,
    random_text,
)
from tests.support import make_df, get_physical_plan

FOOTER = "This footer is long enough to count as boilerplate."
BENCHMARK_ITEM = random_text(25, 1000)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {n: random_text(100, n) for n in range(70)}
    texts |= {n: f"{texts[n]}\n{FOOTER}" for n in range(5)}
    texts[70] = f"too short\n{FOOTER}"
    texts[71] = random_text(100, 71).replace(" ", "### ")
    texts[72] = replace_words(texts[10], [50])
    texts[73] = f"{random_text(100, 73)} {BENCHMARK_ITEM}"
    tables = {
        "documents": make_documents(spark, texts),
        "labels": make_df(
            spark, "doc_id long, quality int", [(n, int(n < 70)) for n in range(72)]
        ),
        "benchmark": make_df(spark, "item_id long, text string", [(0, BENCHMARK_ITEM)]),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_consumes_previous_stage_output(spark, folder):
    actual = collect_by_id(corpus_pipeline.run(spark, folder))
    assert sorted(actual) == list(range(70))
    assert [doc_id for doc_id, row in actual.items() if FOOTER in row.text] == [4]
    assert all(row.n_chars == len(row.text) for row in actual.values())
    assert len({row.position for row in actual.values()}) == 70


def test_materialize_with_cleanup_deletes_intermediate_files(spark):
    intermediate_files = []

    def build():
        intermediate_files.extend(
            (intermediate_df := materialize(spark.range(3))).inputFiles()
        )
        return intermediate_df

    assert materialize_with_cleanup(build).count() == 3
    assert intermediate_files and not any(
        HadoopPath(spark, file).exists() for file in intermediate_files
    )


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("quality_rules", {-1, 0, 1, 2, 3, 4, 5, 7}),
        ("line_dedup", set()),
        ("near_dedup", {3, 2**62}),
        ("decontamination", set()),
        ("source_mix", {-1, 0, 1}),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, folder, odd_docs, no_docs, name, gone
):
    result_df = materialize(STAGES[name](spark, odd_docs, folder))
    expected = {
        doc_id: text for doc_id, text in EDGE_CASE_TEXTS.items() if doc_id not in gone
    }
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(result_df).items()
    } == expected
    assert name == "source_mix" or result_df.dtypes == odd_docs.dtypes
    assert STAGES[name](spark, no_docs, folder).collect() == []


@pytest.mark.parametrize(
    "job", [queries.quality_verdicts, queries.surrogate_texts, queries.license_labels]
)
def test_native_jobs_avoid_python_workers_and_cross_joins(
    spark, folder, written_plans, job
):
    plans = get_physical_plan(job(spark, folder)) + "".join(written_plans)
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow|ExistingRDD", plans)

"""Five-stage pipeline that turns raw documents into an ordered training mix.

Each stage takes a session, the previous stage's output, and the directory containing the `labels`
and `benchmark` tables. All stages except the last preserve the input columns.

Edge cases follow the `martwright.llm` conventions: rows with a null doc_id are dropped, rows are
deduplicated by doc_id, and empty input gives empty output. Null and empty texts fail the quality
rules; later stages would pass them through, and the mix would not sample them. Other columns pass
through unchanged, including nulls, except that the mix sets `epoch`, `progress` and `position`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from martwright.llm.contamination import find_benchmark_matches, add_long_line_items
from martwright.llm.corpus import (
    deduplicate_by_doc_id,
    read_table,
    materialize_with_cleanup,
)
from martwright.llm.curriculum import plan_mix
from martwright.llm.lines import remove_boilerplate
from martwright.llm.near_duplicates import group_near_duplicates
from martwright.llm.quality import evaluate_quality
from martwright.llm.queries import SOURCE_WEIGHTS


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass both the base and the calibrated quality rules."""
    labels = read_table(spark, sf_dir, "labels")
    return _exclude_docs(
        docs, lambda: evaluate_quality(docs, labels).where(~col("kept"))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and update `n_chars` for the shortened texts."""
    cleaned, docs = remove_boilerplate(docs).alias("after"), deduplicate_by_doc_id(docs)
    joined = docs.drop("text").alias("before").join(cleaned, "doc_id")
    n_chars = when(col("after.n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    overrides = {"doc_id": col("doc_id"), "text": col("text"), "n_chars": n_chars}
    return joined.select(
        *(overrides.get(c, col(f"before.`{c}`")).alias(c) for c in docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest doc_id in each group of near duplicates."""
    return _exclude_docs(docs, lambda: group_near_duplicates(docs).where(~col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a long line from one."""
    benchmark_items = add_long_line_items(read_table(spark, sf_dir, "benchmark"))
    return _exclude_docs(docs, lambda: find_benchmark_matches(docs, benchmark_items))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the mix, in training order."""
    return plan_mix(docs, SOURCE_WEIGHTS).ordered(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize_with_cleanup(partial(stage_fn, spark, docs, sf_dir))
    return docs


def _exclude_docs(docs: DataFrame, find_excluded: Callable[[], DataFrame]) -> DataFrame:
    """Anti-join on the excluded IDs, materialized first so Spark can tell whether to broadcast."""
    excluded_ids = materialize_with_cleanup(lambda: find_excluded().select("doc_id"))
    docs = deduplicate_by_doc_id(docs)
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )

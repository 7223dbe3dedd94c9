"""Spark helpers shared by corpus operators: document loading, text expressions and materialization."""

from __future__ import annotations

import string
from collections.abc import Callable
from contextlib import ExitStack
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    max_by,
    named_struct,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    translate,
)

from martwright.operators.frames import stage, materialize_temporarily
from martwright.session import enable_skew_join_optimization

_TEMP_TABLES: ContextVar[ExitStack] = ContextVar("temporaries")

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHARDS_PER_CORE = 4


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and keep the row with the greatest text for each id.

    Only the ids are shuffled unless duplicates exist.
    """
    enable_skew_join_optimization(docs.sparkSession)
    docs = docs.where(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    packed_df = docs.select("doc_id", struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json("row")))
    return materialize(
        packed_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
    )


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Deduplicate documents by id and select (doc_id, text) plus any extra columns."""
    return deduplicate_by_doc_id(docs).select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
        *extra_columns,
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared scratch directory and clean up the shuffle files used to compute it."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        scope = _TEMP_TABLES.get(None)
        return scope.enter_context(materialize_temporarily(df)) if scope else stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables it materialized."""
    with ExitStack() as scope:
        token = _TEMP_TABLES.set(scope)
        try:
            result = build()
        finally:
            _TEMP_TABLES.reset(token)
        return materialize(result)


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of `column`, or 0 if `df` is empty."""
    return df.select(F.sum(column)).first()[0] or 0


def compute_shard_count(spark: SparkSession, load: int, load_per_shard: int) -> int:
    """Return the minimum shard count that caps per-shard load and keeps all cores evenly utilized."""
    return max(
        -(-load // load_per_shard),
        _SHARDS_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches(text: Column, pattern: Column | str) -> Column:
    """Extract all matches of a regex pattern, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def record(**fields: Column) -> Column:
    """Build a named struct. Unlike aliases, its field names are preserved inside nested lambdas."""
    return named_struct(
        *(x for name, value in fields.items() for x in (lit(name), value))
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark inlines a column's expression into every lambda that references it, so it would otherwise
    be re-evaluated for each array element.
    """
    return transform(array(value), lambda bound: func(bound))[0]

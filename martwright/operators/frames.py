"""Helpers for materializing, unioning, deduplicating and zero-filling DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from martwright.storage.folders import zstd_writer, new_scratch_path, temporary_folder


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared scratch directory and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics.
    """
    return _write_and_read_back(new_scratch_path(rows.sparkSession, "stage"), rows)


@contextmanager
def materialize_temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `stage`, but delete the files on exit so long-running streams do not accumulate them."""
    with temporary_folder(rows.sparkSession) as path:
        yield _write_and_read_back(path, rows)


def _write_and_read_back(path: str, rows: DataFrame) -> DataFrame:
    zstd_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame from a plan literal, so that reading it starts no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    parsed = from_json(lit(rows_json), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(inline(parsed))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are exact duplicates.

    Unlike `distinct`, this lets Spark prune unused columns and reuse the shuffle for a join on the
    key. Unlike `dropDuplicates`, it adds no per-column flag to the shuffled rows.
    """
    agg_exprs = (
        expr(f"max({name}) AS {name}") for name in rows.columns if name not in keys
    )
    return rows.groupBy(*keys).agg(*agg_exprs)


def fill_missing_counts(
    counts: DataFrame, keys: Sequence[str], expected_keys: Iterable[tuple]
) -> DataFrame:
    """Return one row per expected key, with zeros for keys missing from `counts`."""
    key_structs = [
        struct(*(lit(v).alias(k) for k, v in zip(keys, row))) for row in expected_keys
    ]
    expected_df = counts.sparkSession.range(1, numPartitions=1).select(
        inline(array(*key_structs))
    )
    return expected_df.join(counts, list(keys), "left").fillna(0)

"""Helpers for building test tables, comparing results and inspecting query plans."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.sources.schemas import SOURCE_TABLES

Tables = Mapping[str, list[dict]]

at = datetime.fromisoformat


def make_arrow_table(schema: StructType, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from records with the given schema. Missing fields are null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = (dict(zip(schema.names, row, strict=True)) for row in rows)
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_table(path: Path, name: str, records: Iterable[dict]) -> None:
    """Write records of one source table as a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SOURCE_TABLES[name].schema, records), path)


def write_source_tables(source_dir: Path, tables: Tables) -> str:
    """Write all source tables and return their directory. Omitted tables are written empty."""
    for name in SOURCE_TABLES:
        write_table(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def database(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by their non-float values with nulls first."""
    return _sort_rows(tuple(row) for row in df.select(*(columns or "*")).collect())


def collect_values(df: DataFrame, column: str) -> list:
    """Collect one column's values, sorted as in `collect_rows`."""
    return [value for (value,) in collect_rows(df, column)]


def assert_same_result(actual_df: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that columns and rows match, ignoring row order. Doubles must agree to nine digits."""

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return type(a) is type(b) and a == b

    assert actual_df.columns == expected.columns
    actual_rows = collect_rows(actual_df)
    expected_rows = _sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def measure_shuffles(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute the query and return the column names and row count of each shuffle."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    shuffles = []
    while nodes:
        node = nodes.pop()
        if (name := node.nodeName()) == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append((set(node.schema().fieldNames()), records_written))
        children = node.children()
        nodes += [children.apply(index) for index in range(children.size())]
    return shuffles


def count_shuffled_rows(shuffles: list[tuple[set[str], int]], *columns: str) -> int:
    """Sum the row counts of the `measure_shuffles` entries that contain all the given columns."""
    return sum(count for names, count in shuffles if names.issuperset(columns))

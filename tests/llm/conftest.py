"""Fixtures for the corpus operators."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS
from tests.support import make_df

CONFLICTING_COLUMN_NAMES = "count key kept size spans score row level shard position stratum label n a.b".split()


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Return `EDGE_CASE_TEXTS` with duplicate rows and ids, null ids and fields, and name conflicts."""
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    rows += [
        *rows[:4],
        (2, "a lesser text", "en", "web", 13),
        (None, "no id", "en", "web", 5),
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows).select(
        "*", *(lit("?").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, [])


@pytest.fixture(scope="session")
def sample_database(sample_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    return connection


@pytest.fixture(scope="session")
def sample_texts(sample_database: duckdb.DuckDBPyConnection) -> dict[int, str]:
    return dict(sample_database.sql("SELECT doc_id, text FROM documents").fetchall())

"""Publish the stored marts and deltas as Spark catalog views for SQL reporting.

Each view reads the directories of one committed version, so superseded and partially written rows
are never visible. The database name is saved in the store, and every job that changes a mart
updates the views on completion. With a shared metastore the views are visible to all sessions;
otherwise each session publishes its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright.marts.listing import DELTAS, MARTS
from martwright.operators.frames import union_by_name
from martwright.storage.folders import escape_glob
from martwright.storage.store import PendingChanges, Store
from martwright.storage.tables import Table

_DATABASE_KEY = "views: database"
_PINNED_VERSION_KEY = "views: held at version"
_NOT_PINNED = -1


class Publication:
    """Pins the views to the last completed refresh while another commits its marts one by one."""

    def __init__(self, store: Store) -> None:
        self._store = store
        self._finished = _get_published_version(store)

    def hold_back(self, changes: PendingChanges) -> None:
        """Keep these changes unpublished until `release`, even if the run is interrupted."""
        changes.record(_PINNED_VERSION_KEY, self._finished)

    def release(self) -> None:
        """Unpin the views and publish all committed changes."""
        if _get_published_version(self._store) != self._store.version:
            with self._store.commit() as changes:
                changes.record(_PINNED_VERSION_KEY, _NOT_PINNED)
        update_views(self._store)


def publish_views(store: Store, database: str = "marts") -> None:
    """Publish the nine tables as `<database>.<table>` and save the database name for later runs."""
    if store.progress(_DATABASE_KEY) != database:
        with store.commit() as changes:
            changes.record(_DATABASE_KEY, database)
    update_views(store)


def update_views(store: Store) -> None:
    """Point the store's views, if any, at the last completed run."""
    if not (database := store.progress(_DATABASE_KEY)):
        return
    spark = store.spark
    snapshot = Store(store.spark, store.root.path, _get_published_version(store))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for table in MARTS + DELTAS:
        view_name = f"{_quote_identifier(database)}.{table.name}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS {_build_view_query(snapshot, table)}"
        )


def describe_views(spark: SparkSession, database: str) -> DataFrame:
    """Return each view's columns, total and valid-patient row counts and latest run_date via SQL."""
    database = _quote_identifier(database)
    valid_patients_sql = f"SELECT DISTINCT pat_id1 AS real_id FROM {database}.patients WHERE is_valid = 'Y'"

    def describe_view(table_name: str) -> DataFrame:
        relation = f"{database}.{table_name}"
        columns = spark.table(relation).columns
        valid_count_expr = "CAST(NULL AS bigint)"
        if "pat_id1" in columns:
            relation = (
                f"{relation} LEFT JOIN ({valid_patients_sql}) ON pat_id1 = real_id"
            )
            valid_count_expr = "count(real_id)"
        stats_df = spark.sql(
            f"""SELECT count(*) AS row_count, {valid_count_expr} AS real_patient_rows,
            max(run_date) AS latest_run_date FROM {relation}"""
        )
        metadata_cols = lit(table_name).alias("table_name"), lit(columns).alias(
            "column_names"
        )
        return stats_df.select(*metadata_cols, "*")

    return union_by_name(describe_view(table.name) for table in MARTS + DELTAS)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _get_published_version(store: Store) -> int:
    pinned_version = store.progress(_PINNED_VERSION_KEY)
    return store.version if pinned_version in (None, _NOT_PINNED) else pinned_version


def _build_view_query(store: Store, table: Table) -> str:
    root_prefix = (store.root / "").path
    if not (
        relative_paths := [
            path.removeprefix(root_prefix) for path in store.paths(table.name)
        ]
    ):
        return table.empty_query
    path_glob = f"{escape_glob(store.root.full_path)}/{{{','.join(relative_paths)}}}"
    return (
        f"SELECT {', '.join(table.columns)} FROM parquet.{_quote_identifier(path_glob)}"
    )

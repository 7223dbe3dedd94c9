"""Access to a snapshot of the source tables, with schema validation on read."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.times import timestamp_ntz_lit
from martwright.session import run_concurrently
from martwright.sources.schemas import MART_SOURCES, SOURCE_TABLES


class Sources:
    """Exposes the source tables as attributes, such as `sources.charge`.

    Each table is loaded and validated on first access. A missing or mistyped column raises
    `SchemaError`, whereas a plain read with an explicit schema would silently fill in nulls.
    """

    def __init__(
        self, spark: SparkSession, load_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> Sources:
        """Read tables from `<source_dir>/<name>.parquet`, each a file or a directory of files."""

        def load_table(name: str) -> DataFrame:
            table = SOURCE_TABLES[name]
            path = f"{source_dir}/{name}.parquet"
            table.check(spark.read.parquet(path).schema)
            return spark.read.schema(table.schema).parquet(path)

        return cls(spark, load_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Sources:
        """Read tables or views registered as `<database>.<name>`."""
        return cls(spark, lambda name: spark.table(f"{database}.{name}"))

    def table(self, name: str) -> DataFrame:
        """Return a source table conformed to its declared schema."""
        if name not in self._opened:
            self._opened[name] = SOURCE_TABLES[name].conform(self._open_table(name))
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_TABLES:
            raise AttributeError(name)
        return self.table(name)

    def check_all(self) -> None:
        """Validate all mart source tables so that a bad schema fails the run before any write."""
        run_concurrently(self.spark, self.table, [table.name for table in MART_SOURCES])

    def replacing(self, **tables: DataFrame) -> Sources:
        """Return a copy with the given tables overridden, e.g. by a remote dimension table."""
        if unknown_tables := sorted(tables.keys() - SOURCE_TABLES.keys()):
            raise ValueError(f"not a source table: {', '.join(unknown_tables)}")
        return Sources(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
        )

    def entered_before(self, cutoff: datetime) -> Sources:
        """Keep only rows created before `cutoff`. Tables without `create_dttm` are not filtered."""

        def load_table(name: str) -> DataFrame:
            df = self.table(name)
            if "create_dttm" not in df.columns:
                return df
            return df.where(col("create_dttm") < timestamp_ntz_lit(cutoff))

        return Sources(self.spark, load_table)

    def _dictionary(self, kind: str, *columns: str) -> DataFrame:
        return self.code_book.where(col("kind") == kind).selectExpr(*columns)

    @property
    def facility_book(self) -> DataFrame:
        """Lookup table of rendering facilities: rend_fac_id and facility_name."""
        return self._dictionary(
            "facility", "entry_id AS rend_fac_id", "entry_text AS facility_name"
        )

    @property
    def diagnosis_book(self) -> DataFrame:
        """Lookup table of diagnoses: tpg_id, diag_code and diag_desc."""
        return self._dictionary(
            "topog", "entry_id AS tpg_id", "diag_code", "entry_text AS diag_desc"
        )

    @property
    def label_book(self) -> DataFrame:
        """Lookup table of drug types, units and routes: label_id and label."""
        return self._dictionary(
            "obs_def", "entry_id AS label_id", "entry_text AS label"
        )

"""Table definitions: the expected schemas of source tables and job outputs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


@dataclass(frozen=True)
class Table:
    """A table's name, schema and partitioning.

    `partition` is a SQL expression that maps each row to a low-cardinality integer partition id. A
    partitioned table can be read and overwritten one partition at a time. With `few_partitions`
    (for example, when partitioning by year), each task writes one file per partition and the
    shuffle before the write is skipped.
    """

    name: str
    ddl: str
    partition: str | None = None
    few_partitions: bool = False

    @cached_property
    def schema(self) -> StructType:
        """The declared schema."""
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        """The column names in declared order."""
        return self.schema.fieldNames()

    @cached_property
    def delta(self) -> Table:
        """The companion table that holds only the rows added by the latest run."""
        return replace(self, name=f"{self.name}_delta")

    @cached_property
    def added(self) -> Table:
        """The change log of rows inserted across runs, for downstream consumers."""
        return replace(self, name=f"{self.name}_added")

    @cached_property
    def removed(self) -> Table:
        """The change log of rows deleted across runs."""
        return replace(self, name=f"{self.name}_removed")

    def check(self, actual_schema: StructType) -> None:
        """Raise `SchemaError` listing each missing or mistyped column. Extra columns are allowed."""
        actual_types = {
            field.name.lower(): field.dataType.simpleString() for field in actual_schema
        }
        errors = [
            f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected_type}"
            for field in self.schema
            if actual_types.get(field.name)
            != (expected_type := field.dataType.simpleString())
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate the schema of `df` and select the declared columns in order."""
        self.check(df.schema)
        return df.selectExpr(*self.columns)

    @property
    def empty_query(self) -> str:
        """SQL for an empty result, written so the optimizer can prune joins and unions with it."""
        null_columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return spark.sql(self.empty_query)


def partition_by_id(column: str, span: int = 1 << 20, stripes: int = 256) -> str:
    """Return a partition expression for tables keyed by a sequential id.

    Each range of `span` consecutive ids shares a partition, so a batch of recent rows touches few
    partitions. There are at most `stripes` partitions, however sparse the ids are.
    """
    return f"pmod({column} div {span}, {stripes})"


def partition_by_month(column: str) -> str:
    """Return a partition expression that maps a date or timestamp to a calendar month index."""
    return f"year({column}) * 12 + month({column})"

"""Referential integrity checks and column profiling for source tables, run before a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StringType

from martwright.functions.rules import first_matching_label
from martwright.functions.text import normalize_text
from martwright.operators.frames import union_by_name, fill_missing_counts
from martwright.operators.joins import flag_matching
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.sources.delivery import Sources

# Foreign keys that the marts join on, as {table: {column: referenced entity}}.
FOREIGN_KEYS = {
    "schedule_rev": {"pat_id1": "patient"},
    "vw_schedule": {"sch_id": "revision"},
    "obs_req": {"prs_id": "code", "orc_set_id": "order"},
    "charge": {
        "pat_id1": "patient",
        "sch_id": "revision",
        "prs_id": "code",
        "rend_fac_id": "facility",
        "tpg_id1": "diagnosis",
        "tpg_id2": "diagnosis",
        "tpg_id3": "diagnosis",
        "tpg_id4": "diagnosis",
    },
    "pharm_adm": {
        "pat_id1": "patient",
        "orc_set_id": "order",
        "adm_code": "drug",
        "adm_units": "label",
    },
}
FACT_TABLES = ("vw_schedule", "charge", "pharm_adm")

_COLUMN_KEYS = ["table_name", "column_name"]


def _get_referenced_keys(sources: Sources) -> DataFrame:
    targets = {
        "patient": sources.patient.select("pat_id1"),
        "revision": sources.schedule_rev.select("sch_id"),
        "code": sources.cpt.select("prs_id"),
        "order": sources.clinical_orders.select("orc_set_id"),
        "drug": sources.drug.select("drg_id"),
        "label": sources.label_book.select("label_id"),
        "facility": sources.facility_book.select("rend_fac_id"),
        "diagnosis": sources.diagnosis_book.select("tpg_id"),
    }
    return union_by_name(
        ids.toDF("id").withColumn("target", lit(name)) for name, ids in targets.items()
    )


def _count_foreign_key_values(sources: Sources, table_name: str) -> DataFrame:
    """Count rows per foreign key column and value, grouping by column index rather than name."""
    columns, targets = map(list, zip(*FOREIGN_KEYS[table_name].items()))
    ids = sources.table(table_name).select(
        posexplode(array(*columns)).alias("link", "id")
    )
    return (
        ids.groupBy("link", "id")
        .count()
        .withColumns(
            {
                "table_name": lit(table_name),
                "column_name": get(lit(columns), "link"),
                "target": get(lit(targets), "link"),
            }
        )
    )


def check_referential_integrity(sources: Sources) -> DataFrame:
    """Count each foreign key's null, zero, matched and orphan rows, with one scan per table."""
    key_counts = union_by_name(
        _count_foreign_key_values(sources, table) for table in FOREIGN_KEYS
    )
    flagged = flag_matching(
        key_counts, _get_referenced_keys(sources), ["id", "target"], "found"
    )
    outcome_conditions = {
        "null_rows": col("id").isNull(),
        "zero_rows": col("id") == 0,
        "matched_rows": col("found"),
        "orphan_rows": ~col("found"),
    }
    outcome = first_matching_label(outcome_conditions)
    totals = flagged.groupBy(_COLUMN_KEYS).agg(
        F.sum("count").alias("total_rows"),
        *(
            F.sum(when(outcome == name, col("count"))).alias(name)
            for name in outcome_conditions
        ),
    )
    expected_keys = [
        (table, column) for table, columns in FOREIGN_KEYS.items() for column in columns
    ]
    return fill_missing_counts(totals, _COLUMN_KEYS, expected_keys)


def _count_values(df: DataFrame) -> DataFrame:
    """Count rows per column and value in a single scan.

    Each data type is unpivoted into its own field to avoid casting numbers and timestamps to
    strings.
    """
    non_string_types = {field.dataType.simpleString() for field in df.schema} - {
        "string"
    }
    field_by_type = {"string": "text"} | {
        dtype: f"slot{n}" for n, dtype in enumerate(sorted(non_string_types))
    }
    value_structs = (
        struct(
            lit(index).alias("column"),
            *(
                (col(name) if dtype == column_type else lit(None).cast(dtype)).alias(
                    field_name
                )
                for dtype, field_name in field_by_type.items()
            ),
        )
        for index, (name, column_type) in enumerate(df.dtypes)
    )
    value_counts = (
        df.select(inline(array(*value_structs)))
        .groupBy("column", *field_by_type.values())
        .count()
    )
    is_not_null = greatest(
        lit(False),
        *(col(field_name).isNotNull() for field_name in field_by_type.values()),
    )
    column_name = get(lit(df.columns), col("column"))
    return value_counts.select(
        column_name.alias("column_name"), "text", is_not_null.alias("filled"), "count"
    )


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute exact null, blank, distinct and most-frequent-value counts for every column."""
    value_counts = union_by_name(
        _count_values(table).withColumn("table_name", lit(name))
        for name, table in tables.items()
    )
    normalized_counts = value_counts.groupBy(
        *_COLUMN_KEYS, "filled", normalize_text("text").alias("folded")
    ).agg(
        F.sum("count").alias("rows"),
        count("*").alias("values"),
        F.max("count").alias("top"),
    )
    is_not_null = col("filled")
    row_count = col("rows")
    profile = normalized_counts.groupBy(_COLUMN_KEYS).agg(
        F.sum(row_count).alias("total_rows"),
        F.sum(when(~is_not_null, row_count)).alias("null_rows"),
        F.sum(when(is_not_null, col("values"))).alias("distinct_values"),
        F.max(when(is_not_null, col("top"))).alias("top_value_rows"),
        F.sum(when(col("folded") == "", row_count)).alias("blank_rows"),
        count("folded").alias("folded_values"),
    )
    fields = [(name, field) for name, table in tables.items() for field in table.schema]
    string_columns = [
        f"{name}.{field.name}"
        for name, field in fields
        if field.dataType == StringType()
    ]
    is_string_column = concat_ws(".", *_COLUMN_KEYS).isin(string_columns)
    full_profile = fill_missing_counts(
        profile, _COLUMN_KEYS, [(name, field.name) for name, field in fields]
    )
    return full_profile.withColumns(
        {
            name: when(is_string_column, col(name))
            for name in ("blank_rows", "folded_values")
        }
    )


def source_reference_check(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count missing and orphaned values in every foreign key that the marts join on."""
    return check_referential_integrity(
        Workspace.open(spark, source_dir, options).sources
    )


def source_column_profile(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Profile every column of the appointment, charge and drug tables to find data entry issues."""
    sources = Workspace.open(spark, source_dir, options).sources
    return profile_columns({name: sources.table(name) for name in FACT_TABLES})

"""Grain checks that find duplicate keys in marts expected to have one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count, expr, lit, when

from martwright.marts.charges import CHARGES
from martwright.marts.codes import CODES
from martwright.marts.drugs import DRUGS
from martwright.marts.patients import PATIENTS
from martwright.marts.visits import VISITS
from martwright.operators.frames import union_by_name, stage
from martwright.operators.incremental import filter_to_batch_keys
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace

EXPECTED_UNIQUE_KEYS = {
    PATIENTS: "pat_id1",
    CODES: "prs_id",
    VISITS: "sch_set_id",
    CHARGES: "chg_id",
    DRUGS: "rxa_set_id",
}


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its row count and the columns in which its rows differ.

    Duplicates are detected from the key column alone, so only their rows are compared in full.
    """

    def has_differing_values(col_name: str) -> Column:
        return expr(
            f"min({col_name}) <> max({col_name}) OR count({col_name}) NOT IN (0, count(*))"
        )

    duplicate_keys_df = stage(
        df.groupBy(key).count().where(col("count") > 1).select(key)
    )
    differing_cols = array(
        *(
            when(has_differing_values(col_name), col_name)
            for col_name in sorted(df.columns)
        )
    )
    return (
        filter_to_batch_keys(df, duplicate_keys_df, key)
        .groupBy(col(key).alias("key_value"))
        .agg(
            count("*").alias("row_count"),
            array_compact(differing_cols).alias("differing_columns"),
        )
    )


def mart_grain_audit(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List duplicate keys in the marts so that reports can avoid double counting."""
    workspace = Workspace.open(spark, source_dir, options).keep(*EXPECTED_UNIQUE_KEYS)
    return union_by_name(
        find_duplicate_keys(workspace.mart(mart), key).select(
            lit(mart.name).alias("mart"), "*"
        )
        for mart, key in EXPECTED_UNIQUE_KEYS.items()
    )

"""Diagnosis frequency and co-occurrence reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
)

from martwright.functions.text import canonicalize_code, is_blank
from martwright.operators.cooccurrence import find_frequent_pairs, collect_item_sets
from martwright.operators.ranking import top_per_group
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace


def rank_diagnoses(diagnoses: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's top codes by patient count, with first-time and prior-year counts."""
    year = col("service_year")
    yearly_counts = (
        diagnoses.where(~is_blank("diag_code"))
        .groupBy("pat_id1", canonicalize_code("diag_code").alias("diag_code"))
        .agg(collect_set(F.year("appt_date")).alias("years"))
        .withColumn("service_year", explode("years"))
        .groupBy(year, "diag_code")
        .agg(
            count("*").alias("patients"),
            count_if(year == array_min("years")).alias("first_time_patients"),
        )
    )
    prior_year_window = (
        Window.partitionBy("diag_code").orderBy(year).rangeBetween(-1, -1)
    )
    with_prior_year = yearly_counts.withColumn(
        "previous_patients", coalesce(F.sum("patients").over(prior_year_window), lit(0))
    )
    return top_per_group(
        with_prior_year, "service_year", [desc("patients"), "diag_code"], top_n
    ).select(
        year,
        "position",
        "diag_code",
        "patients",
        "first_time_patients",
        "previous_patients",
    )


def find_diagnosis_pairs(diagnoses: DataFrame, min_patients: int = 3) -> DataFrame:
    """Find diagnosis pairs that co-occur in at least `min_patients` patients, with their lift."""
    pairs = find_frequent_pairs(
        collect_item_sets(diagnoses, "pat_id1", "tpg_id"), min_patients
    )
    return pairs.toDF(
        "tpg_id_a", "tpg_id_b", "patients_both", "patients_a", "patients_b", "lift"
    )


def top_diagnoses(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report each year's ten most common diagnosis codes, compared with the prior year."""
    return rank_diagnoses(Workspace.open(spark, source_dir, options).diagnosed)


def diagnosis_pairs(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report pairs of diagnoses that co-occur in the same patients, with their lift."""
    return find_diagnosis_pairs(Workspace.open(spark, source_dir, options).diagnosed)

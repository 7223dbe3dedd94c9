"""Cohort selection: per-patient summaries and patient similarity search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by, size, struct

from martwright.marts.charges import CHARGES
from martwright.operators.cooccurrence import collect_item_sets
from martwright.operators.frames import stage
from martwright.operators.neighbours import nearest_sets
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.storage.tables import Table

PATIENT_SUMMARY = Table(
    "patient_summary",
    """pat_id1 bigint, first_visit date, last_visit date, visit_days bigint, charges bigint,
    diagnoses bigint, administrations bigint, main_tpg_id bigint""",
)


def summarize_patients(workspace: Workspace) -> DataFrame:
    """Return one row per non-test patient, aggregating each mart to that grain before joining."""
    if not workspace.store.holds(CHARGES):
        workspace = workspace.narrowed(charges=stage(workspace.billed))
    visit_stats = workspace.visits.groupBy("pat_id1").agg(
        F.min("appt_date").alias("first_visit"),
        F.max("appt_date").alias("last_visit"),
        count_distinct("appt_date").alias("visit_days"),
    )
    charge_stats = workspace.billed.groupBy("pat_id1").agg(
        count_distinct("chg_id").alias("charges")
    )
    dose_stats = workspace.dosed.groupBy("pat_id1").agg(
        count_distinct("rxa_set_id").alias("administrations")
    )
    diagnosis_stats = (
        workspace.diagnosed.groupBy("pat_id1", "tpg_id")
        .agg(count_distinct("appt_date").alias("days"))
        .groupBy("pat_id1")
        .agg(
            count("*").alias("diagnoses"),
            min_by("tpg_id", struct(-col("days"), "tpg_id")).alias("main_tpg_id"),
        )
    )
    summary = workspace.real_patients.distinct()
    for stats in (visit_stats, charge_stats, diagnosis_stats, dose_stats):
        summary = summary.join(stats, "pat_id1", "left")
    return summary.fillna(0, ["visit_days", "charges", "diagnoses", "administrations"])


def find_similar_patients(
    diagnoses: DataFrame, top_k: int = 5, threshold: float = 0.4, min_diagnoses: int = 3
) -> DataFrame:
    """Return up to `top_k` nearest neighbours per patient, ranked by diagnosis set similarity."""
    diagnosis_sets = collect_item_sets(diagnoses, "pat_id1", "tpg_id").where(
        size("items") >= min_diagnoses
    )
    neighbours = nearest_sets(diagnosis_sets, top_k, threshold)
    return neighbours.toDF("pat_id1", "similar_pat_id", "similarity", "position")


def patient_summary(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish one summary row per non-test patient across all marts, for cohort selection."""
    workspace = Workspace.open(spark, source_dir, options)
    return workspace.store.publish(PATIENT_SUMMARY, summarize_patients(workspace))


def similar_patients(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """For each patient, find up to five other patients with the most similar diagnoses."""
    return find_similar_patients(Workspace.open(spark, source_dir, options).diagnosed)

"""Suggest the primary diagnosis of a charge to medical coders.

The model uses four features: the patient's most frequently coded diagnosis to date, the diagnosis
on their latest order, the procedure code, and a constant that falls back to the clinic's most
common diagnosis. It is a lookup table that maps each feature value to a suggestion and its
historical accuracy. The suggestion with the highest confidence is used.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    struct,
    try_divide,
    when,
)

from martwright.functions.rules import all_not_null
from martwright.functions.times import to_calendar_date, timestamp_ntz_lit
from martwright.marts.charges import is_not_voided
from martwright.operators.frames import union_by_name, stage
from martwright.operators.joins import lookup_join
from martwright.plans.replays import CUTOFF
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.storage.tables import Table

# `clue` is the feature name. A null tpg_id means "suggest the patient's most frequent diagnosis".
SUGGESTION_MODEL = Table(
    "diagnosis_suggestion_model",
    "clue string, value bigint, tpg_id bigint, confidence double",
)

_FEATURES = ("habit", "ordered", "prs_id", "clinic")
# Pseudo-count of misses added to every feature value, so that rare values get low confidence.
_CONFIDENCE_SMOOTHING = 5


def get_coded_charges(charge: DataFrame, diagnosis_book: DataFrame) -> DataFrame:
    """Return non-voided charges, with their primary diagnosis if it is in `diagnosis_book`."""
    known_diagnoses = diagnosis_book.select(col("tpg_id").alias("coded_tpg_id"))
    return (
        charge.where(is_not_voided() & all_not_null("create_dttm"))
        .join(known_diagnoses, col("tpg_id1") == col("coded_tpg_id"), "left")
        .select("chg_id", "pat_id1", "prs_id", "create_dttm", "coded_tpg_id")
        .distinct()
    )


def add_history_features(charges: DataFrame, clinical_orders: DataFrame) -> DataFrame:
    """Add features derived from the patient's history before the day of each charge.

    `usual` is the patient's most frequent diagnosis. `habit` buckets it by its share of the prior
    coded charges and by their total count. Both windows run over rows pre-aggregated by day.
    """
    with_day = charges.withColumn("day", to_calendar_date("create_dttm"))
    running_count = F.sum("count").over(
        Window.partitionBy("pat_id1", "coded_tpg_id").orderBy("day")
    )
    frequency = struct(running_count.alias("times"), "day", "coded_tpg_id")
    diagnosis_counts = (
        with_day.groupBy("pat_id1", "coded_tpg_id", "day")
        .agg(count("coded_tpg_id").alias("count"))
        .select(
            "pat_id1",
            "day",
            "count",
            when(all_not_null("coded_tpg_id"), frequency).alias("tally"),
        )
    )
    orders = clinical_orders.where(all_not_null("tpg_id", "edit_dttm")).select(
        "pat_id1",
        to_calendar_date("edit_dttm").alias("day"),
        struct("edit_dttm", "tpg_id").alias("order"),
    )
    patient_days = (
        union_by_name([diagnosis_counts, orders])
        .groupBy("pat_id1", "day")
        .agg(
            F.sum("count").alias("count"),
            *(F.max(c).alias(c) for c in ("tally", "order")),
        )
    )

    patient_window = Window.partitionBy("pat_id1").orderBy("day")
    prior_window = patient_window.rowsBetween(Window.unboundedPreceding, -1)
    most_frequent = F.max("tally").over(prior_window)
    prior_count = F.sum("count").over(prior_window)
    share_bucket = floor(try_divide(most_frequent["times"] * 5, prior_count))
    history = patient_days.select(
        "pat_id1",
        "day",
        most_frequent["coded_tpg_id"].alias("usual"),
        (share_bucket * 10 + least(floor(log2(prior_count)), lit(3))).alias("habit"),
        F.max("order").over(prior_window)["tpg_id"].alias("ordered"),
    )
    return lookup_join(with_day, history, ["pat_id1", "day"]).withColumn(
        "clinic", lit(0).cast("long")
    )


def fit_suggestion_model(examples: DataFrame) -> DataFrame:
    """Build the model's lookup table from coded charges and their features."""
    is_habit_feature = col("clue") == "habit"
    outcome_counts = (
        examples.where(all_not_null("coded_tpg_id"))
        .unpivot(["coded_tpg_id", "usual"], list(_FEATURES), "clue", "value")
        .where(all_not_null("value"))
        .groupBy(
            "clue",
            "value",
            when(~is_habit_feature, col("coded_tpg_id")).alias("tpg_id"),
        )
        .agg(
            count("*").alias("cases"),
            count_if(~is_habit_feature | (col("usual") == col("coded_tpg_id"))).alias(
                "hits"
            ),
        )
    )
    return outcome_counts.groupBy("clue", "value").agg(
        max_by("tpg_id", struct("hits", "tpg_id")).alias("tpg_id"),
        (F.max("hits") / (F.sum("cases") + _CONFIDENCE_SMOOTHING)).alias("confidence"),
    )


def predict_diagnoses(charges: DataFrame, model: DataFrame) -> DataFrame:
    """Return each charge's highest-confidence suggestion, null only if the model is empty."""
    candidates = []
    for feature in _FEATURES:
        rules = model.where(col("clue") == feature).select(
            col("value").alias(feature),
            struct("confidence", "tpg_id").alias(f"{feature}_rule"),
        )
        charges = charges.join(rules, feature, "left")
        rule = col(f"{feature}_rule")
        candidates.append(rule.withField("tpg_id", coalesce(rule["tpg_id"], "usual")))
    best = greatest(*candidates)
    return charges.select(
        "chg_id",
        "coded_tpg_id",
        best["tpg_id"].alias("suggested_tpg_id"),
        coalesce(best["confidence"], lit(0.0)).alias("confidence"),
    )


def diagnosis_suggestions(
    spark: SparkSession,
    source_dir: str,
    options: Options = DEFAULT_OPTIONS,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train on charges before `cutoff` and suggest the primary diagnosis for later charges."""
    workspace = Workspace.open(spark, source_dir, options)
    charges = get_coded_charges(
        workspace.sources.charge, workspace.sources.diagnosis_book
    )
    features_df = stage(
        add_history_features(charges, workspace.sources.clinical_orders)
    )
    is_train = col("create_dttm") < timestamp_ntz_lit(cutoff)
    model = workspace.store.publish(
        SUGGESTION_MODEL, fit_suggestion_model(features_df.where(is_train))
    )
    return predict_diagnoses(features_df.where(~is_train), model)

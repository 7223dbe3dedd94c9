"""Detect test patients missed by the deny lists, based on their booking and billing patterns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, hour, lit, log1p, pmod, xxhash64

from martwright.functions.rules import holds
from martwright.functions.text import is_one_of
from martwright.functions.times import to_calendar_date, is_weekday
from martwright.learning.classifier import fit_classifier, predict_probability
from martwright.marts.charges import is_finalized
from martwright.marts.drugs import was_given
from martwright.marts.patients import get_patient_test_flags
from martwright.marts.visits import facility_columns, is_radiation, is_missing_status
from martwright.operators.frames import union_by_name, stage
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.session import run_concurrently

OPENING_HOURS = (7, 17)


def _aggregate_trait_shares(
    df: DataFrame, key: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Compute each patient's log-scaled distinct record count and share matching each condition.

    Shares are smoothed towards zero for patients with few records.
    """
    flagged = df.select(
        "pat_id1", key, *(holds(cond).alias(name) for name, cond in conditions.items())
    )
    count = F.count("*")
    shares = ((count_if(name) / (count + 1)).alias(name) for name in conditions)
    return (
        flagged.distinct()
        .groupBy("pat_id1")
        .agg(log1p(count).alias(f"{key}s"), *shares)
    )


def build_behaviour_features(workspace: Workspace) -> DataFrame:
    """Build activity features for each patient with an appointment, using no identity attributes."""
    sources, site = workspace.sources, workspace.site
    booking_features = _aggregate_trait_shares(
        sources.vw_schedule.select("*", *facility_columns(site.facilities)),
        "sch_id",
        {
            "unstatused": is_missing_status(),
            "missed": is_one_of(
                "status", site.statuses.no_show + site.statuses.cancelled
            ),
            "after_hours": ~hour("app_dttm").between(*OPENING_HOURS),
            "weekend": ~is_weekday(to_calendar_date("app_dttm")),
            "on_machines": is_radiation(site.facilities),
        },
    )
    charge_features = _aggregate_trait_shares(
        sources.charge, "chg_id", {"finalized": is_finalized()}
    )
    dose_features = _aggregate_trait_shares(
        sources.pharm_adm, "rxa_set_id", {"given": was_given(site.drugs)}
    )
    return booking_features.join(charge_features, "pat_id1", "left").join(
        dose_features, "pat_id1", "left"
    )


def score_suspects(
    patients: DataFrame, features_df: DataFrame, num_folds: int = 3
) -> DataFrame:
    """Compute out-of-fold scores, so no patient is scored by a model trained on their own data."""
    features = [
        coalesce(name, lit(0.0)) for name in features_df.columns if name != "pat_id1"
    ]
    labeled = stage(get_patient_test_flags(patients).join(features_df, "pat_id1"))

    def score_fold(fold: int) -> DataFrame:
        is_held_out = pmod(xxhash64("pat_id1"), lit(num_folds)) == fold
        model = fit_classifier(
            labeled.where(~is_held_out), "known_test", features, penalty=0.01
        )
        score = predict_probability(model, features).alias("score")
        return labeled.where(is_held_out).select("pat_id1", "known_test", score)

    return union_by_name(
        run_concurrently(labeled.sparkSession, score_fold, range(num_folds))
    )


def suspected_test_patients(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Score how closely each patient's activity resembles that of a test patient.

    A high score with `known_test` false indicates a suspected test patient.
    """
    workspace = Workspace.open(spark, source_dir, options)
    return score_suspects(workspace.patients, build_behaviour_features(workspace))

"""Predict each appointment's no-show probability, for reminders and overbooking."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    greatest,
    hour,
    lit,
    log,
    log1p,
    pmod,
    sqrt,
    weekday,
    xxhash64,
)

from martwright.functions.rules import all_not_null
from martwright.functions.text import canonicalize_code, is_one_of
from martwright.functions.times import to_calendar_date, timestamp_ntz_lit
from martwright.learning.classifier import fit_classifier, one_hot, predict_probability
from martwright.marts.visits import is_captured, map_revisions_to_schedule_sets
from martwright.operators.frames import stage
from martwright.operators.joins import semi_join, lookup_join, salted_lookup_join
from martwright.plans.replays import CUTOFF
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.settings import Site

MODEL_NAME = "no_show_model"

# Cardinality of each categorical feature. Departments are hashed into this many buckets.
_CATEGORY_SIZES = {"dept": 32, "weekday": 7, "hour": 24}
_NUMERIC_FEATURES = ("lead", "earlier_odds", "earlier_volume")


def get_labeled_appointments(
    vw_schedule: DataFrame, real_patients: DataFrame, site: Site
) -> DataFrame:
    """Return real patients' attended and missed appointments with a `no_show` label."""
    is_no_show = is_one_of("status", site.statuses.no_show)
    with_outcome = vw_schedule.where(
        all_not_null("app_dttm") & (is_captured(site) | is_no_show)
    )
    labeled = with_outcome.select(
        "sch_id", "pat_id1", "app_dttm", "dept", is_no_show.alias("no_show")
    )
    return semi_join(labeled.distinct(), real_patients, "pat_id1")


def build_appointment_features(
    appointments: DataFrame, schedule_rev: DataFrame
) -> DataFrame:
    """Build slot, lead time and attendance features as of the day before each appointment."""
    with_day = appointments.withColumn("day", to_calendar_date("app_dttm"))
    daily_counts = with_day.groupBy("pat_id1", "day").agg(
        count_if("no_show").alias("missed"), count_if(~col("no_show")).alias("kept")
    )
    # There is at most one row per patient and day here, which bounds the window partition size.
    patient_window = Window.partitionBy("pat_id1").orderBy("day")
    prior_window = patient_window.rowsBetween(Window.unboundedPreceding, -1)
    missed, attended = (
        coalesce(F.sum(name).over(prior_window), lit(0)) for name in ("missed", "kept")
    )
    attendance_history = daily_counts.select(
        "pat_id1",
        "day",
        # Additive smoothing: a patient with no history gets prior no-show odds of 1:9.
        log((missed + 1) / (attended + 9)).alias("earlier_odds"),
        (1 - 1 / sqrt(missed + attended + 1)).alias("earlier_volume"),
    )
    booking_dates = schedule_rev.groupBy("sch_set_id").agg(
        F.min(to_calendar_date("create_dttm")).alias("booked")
    )
    return (
        lookup_join(with_day, map_revisions_to_schedule_sets(schedule_rev), "sch_id")
        .transform(salted_lookup_join, booking_dates, "sch_set_id", salt="sch_id")
        .transform(lookup_join, attendance_history, ["pat_id1", "day"])
        .withColumns(
            {
                "dept": pmod(
                    xxhash64(canonicalize_code("dept")), lit(_CATEGORY_SIZES["dept"])
                ),
                "weekday": weekday("day"),
                "hour": hour("app_dttm"),
                "lead": log1p(greatest(datediff("day", "booked"), lit(0)) / 7),
            }
        )
        .select("sch_id", "app_dttm", "no_show", *_CATEGORY_SIZES, *_NUMERIC_FEATURES)
    )


def score_no_shows(workspace: Workspace, cutoff: datetime) -> DataFrame:
    """Train and save a model on appointments before `cutoff`, then score the remaining ones."""
    appointments = get_labeled_appointments(
        workspace.sources.vw_schedule, workspace.real_patients, workspace.site
    )
    features_df = stage(
        build_appointment_features(appointments, workspace.sources.schedule_rev)
    )
    features = [col(name) for name in _NUMERIC_FEATURES]
    for name, size in _CATEGORY_SIZES.items():
        features += one_hot(col(name), size)
    is_train = col("app_dttm") < timestamp_ntz_lit(cutoff)

    fitted_model = fit_classifier(
        features_df.where(is_train), "no_show", features, penalty=0.002
    )
    with workspace.store.commit() as txn:
        txn.replace_folder(MODEL_NAME, fitted_model.save)
    model = LogisticRegressionModel.load(*workspace.store.paths(MODEL_NAME))
    return features_df.where(~is_train).select(
        "sch_id", "no_show", predict_probability(model, features).alias("risk")
    )


def no_show_risk(
    spark: SparkSession,
    source_dir: str,
    options: Options = DEFAULT_OPTIONS,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train on past appointments and predict the no-show probability of later ones."""
    return score_no_shows(Workspace.open(spark, source_dir, options), cutoff)

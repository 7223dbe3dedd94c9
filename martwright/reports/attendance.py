"""Attendance reports: visit volume, active patient census and cohort retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    flatten,
    inline,
    lag,
    lead,
    lit,
    month,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from martwright.marts.visits import filter_keyed_visits, get_visit_days
from martwright.operators.frames import union_by_name, stage
from martwright.operators.sequences import (
    with_running_columns,
    lead_struct,
    reverse_running_total,
    running_total,
)
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace

_DIMENSIONS = ("facility_id", "visit_year", "visit_month")
# Rollup level names, indexed by the number of dimensions they group by.
_LEVELS = ("total", "facility", "year", "month")


def _rollup_groups(cell: Column) -> Column:
    """Return an array of the four rollup groups that contain a (facility, year, month) cell."""

    def build_group_key(depth: int) -> Column:
        fields = (
            (cell[name] if index < depth else lit(None)).alias(name)
            for index, name in enumerate(_DIMENSIONS)
        )
        return struct(lit(_LEVELS[depth]).alias("level"), *fields)

    return array(*(build_group_key(depth) for depth in range(len(_LEVELS))))


def _get_group_memberships(
    df: DataFrame, entity_keys: list[str], measure: str
) -> DataFrame:
    """Return one row per entity and rollup group that it belongs to.

    The cells per entity are bounded by the number of facility-month combinations. Collecting them
    first covers every level in one shuffle, whereas a rollup of distinct counts expands the input.
    """
    groups = array_distinct(flatten(transform(collect_set("cell"), _rollup_groups)))
    groups_per_entity = df.groupBy(entity_keys).agg(groups.alias("groups"))
    return groups_per_entity.select(inline("groups"), lit(True).alias(measure))


def roll_up_visits(visits: DataFrame) -> DataFrame:
    """Count distinct schedule sets, visit days, patients and new patients at each rollup level."""
    cell = struct(
        "facility_id",
        F.year("appt_date").alias("visit_year"),
        month("appt_date").alias("visit_month"),
    )
    keyed_visits = filter_keyed_visits(visits).select(
        "sch_set_id", "pat_id1", "appt_date", "facility_id"
    )
    distinct_visits = stage(keyed_visits.distinct()).withColumn("cell", cell)
    # One row per patient, day and facility, which bounds the window partition size.
    visit_days = distinct_visits.drop("sch_set_id").distinct()
    visit_days = visit_days.withColumn(
        "first_date", F.min("appt_date").over(Window.partitionBy("pat_id1"))
    )
    measure_inputs = {
        "appointment_sets": (distinct_visits, ["sch_set_id"]),
        "visit_days": (visit_days, ["pat_id1", "appt_date"]),
        "patients": (visit_days, ["pat_id1"]),
        "new_patients": (
            visit_days.where(col("appt_date") == col("first_date")),
            ["pat_id1"],
        ),
    }
    return (
        union_by_name(
            _get_group_memberships(*inputs, measure)
            for measure, inputs in measure_inputs.items()
        )
        .groupBy("level", *_DIMENSIONS)
        .agg(*(count(measure).alias(measure) for measure in measure_inputs))
    )


def count_active_patients(
    visits: DataFrame, lookback: timedelta = timedelta(days=90)
) -> DataFrame:
    """For each calendar day, count the patients seen that day and within the trailing `lookback`.

    A patient changes the active count only on the days they become active or lapse. The census
    is the running total of those deltas.
    """
    visit_date = col("appt_date")
    expiry = date_add(visit_date, lookback.days)
    # At most one row per patient and calendar day, which bounds the window partition size.
    patient_window = Window.partitionBy("pat_id1").orderBy(visit_date)
    visit_days = get_visit_days(visits).select(
        visit_date,
        expiry.alias("expiry"),
        coalesce(lag(expiry).over(patient_window) < visit_date, lit(True)).alias(
            "starts"
        ),
        coalesce(lead(visit_date).over(patient_window) > expiry, lit(True)).alias(
            "ends"
        ),
    )
    daily_deltas = (
        visit_days.selectExpr(
            """stack(2, appt_date, true, starts, false, expiry, false, false, ends)
            AS (day, seen, starts, ends)"""
        )
        .groupBy("day")
        .agg(*(count_if(name).alias(name) for name in ("seen", "starts", "ends")))
    )
    timeline = with_running_columns(
        daily_deltas,
        [],
        ["day"],
        active=running_total(col("starts") - col("ends")),
        later=lead_struct("day"),
        still_to_see=reverse_running_total(col("seen")),
    ).where(col("still_to_see") > 0)
    is_last_day = col("still_to_see") == col("seen")
    interval_end = when(is_last_day, col("day")).otherwise(date_sub("later.day", 1))

    def zero_on_gap_days(name: str) -> Column:
        return when(col("census_date") == col("day"), col(name)).otherwise(0)

    return timeline.withColumn(
        "census_date", explode(sequence("day", interval_end))
    ).select(
        "census_date",
        zero_on_gap_days("seen").alias("seen_patients"),
        col("active").alias("active_patients"),
        zero_on_gap_days("starts").alias("became_active"),
        zero_on_gap_days("ends").alias("lapsed"),
    )


def measure_retention(visits: DataFrame) -> DataFrame:
    """Compute yearly retention for patient cohorts, defined by the year of the first visit.

    A patient counts as retained in a year if they have a visit in that year or any later one.
    """
    visit_patterns = stage(
        filter_keyed_visits(visits)
        .groupBy("pat_id1")
        .agg(sort_array(collect_set(F.year("appt_date"))).alias("years"))
        .groupBy("years")
        .count()
    )
    cohort_year = array_min("years")
    last_year = array_max("years")
    year = col("year")

    def count_patients_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        visit_patterns.withColumn(
            "latest", visit_patterns.select(F.max(last_year)).scalar()
        )
        .withColumn("year", explode(sequence(cohort_year, "latest")))
        .groupBy(
            cohort_year.alias("cohort_year"), (year - cohort_year).alias("years_since")
        )
        .agg(
            F.sum("count").alias("cohort_patients"),
            count_patients_if(array_contains("years", year)).alias("seen_patients"),
            count_patients_if(last_year >= year).alias("retained_patients"),
        )
        .withColumn("retained_share", col("retained_patients") / col("cohort_patients"))
    )


def visit_volume_rollup(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report visits, patients and new patients by facility, year and month, with subtotals."""
    return roll_up_visits(Workspace.open(spark, source_dir, options).visits)


def active_patient_census(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report the daily count of active patients, defined as those seen in the last 90 days."""
    return count_active_patients(Workspace.open(spark, source_dir, options).visits)


def follow_up_retention(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report the share of each year's new patients that is retained in later years."""
    return measure_retention(Workspace.open(spark, source_dir, options).visits)

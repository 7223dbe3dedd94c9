"""Reports on radiation courses and concurrent anticancer drug treatment."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    lit,
    sequence,
    sort_array,
)

from martwright.functions.times import (
    to_calendar_date,
    is_weekday,
    month_index,
    weekdays_between,
)
from martwright.marts.drugs import normalized_ingredient, is_anticancer
from martwright.marts.visits import is_radiation, get_visit_days
from martwright.operators.episodes import number_episodes
from martwright.operators.joins import lookup_join
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.settings import Site


def find_courses(
    visits: DataFrame, site: Site, max_gap: timedelta = timedelta(days=14)
) -> DataFrame:
    """Sessionize each patient's radiation days into courses.

    Returns one row per course, including its longest gap and number of missed weekdays.
    """
    radiation_days = get_visit_days(visits.where(is_radiation(site.facilities)))
    start_date = F.min("appt_date")
    end_date = F.max("appt_date")
    missed_weekdays = weekdays_between(start_date, end_date) - count_if(
        is_weekday("appt_date")
    )
    return (
        number_episodes(radiation_days, ["pat_id1"], "appt_date", max_gap)
        .groupBy("pat_id1", col("episode").alias("course_number"))
        .agg(
            start_date.alias("start_date"),
            end_date.alias("end_date"),
            count("*").alias("treatment_days"),
            coalesce(F.max("gap").cast("int"), lit(0)).alias("longest_gap_days"),
            missed_weekdays.cast("int").alias("missed_weekdays"),
        )
    )


def find_concurrent_drugs(
    courses: DataFrame, doses: DataFrame, site: Site, lead_days: int = 7
) -> DataFrame:
    """Find courses with anticancer doses from `lead_days` before their start through their end.

    The range join is bucketed by month as well as patient, so each dose is compared only with
    the few courses that overlap its month.
    """
    range_start = date_sub("start_date", lead_days)
    month_buckets = explode(sequence(month_index(range_start), month_index("end_date")))
    anticancer_doses = doses.where(is_anticancer(site.drugs)).withColumn(
        "day", to_calendar_date("adm_start_dttm")
    )
    candidates = lookup_join(
        anticancer_doses.withColumn("month", month_index("day")),
        courses.withColumn("month", month_buckets),
        ["pat_id1", "month"],
        "inner",
    )
    return (
        candidates.where(col("day").between(range_start, col("end_date")))
        .groupBy("pat_id1", "course_number", "start_date")
        .agg(
            F.min("day").alias("first_drug_date"),
            count_distinct("rxa_set_id").alias("administrations"),
            count_distinct("day").alias("drug_days"),
            sort_array(collect_set(normalized_ingredient())).alias("ingredients"),
        )
    )


def radiation_courses(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Group each patient's radiation visits into courses and measure their interruptions."""
    workspace = Workspace.open(spark, source_dir, options)
    return find_courses(workspace.visits, workspace.site)


def chemoradiation_cohort(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find the radiation courses during which the patient also received anticancer drugs."""
    workspace = Workspace.open(spark, source_dir, options)
    return find_concurrent_drugs(
        find_courses(workspace.visits, workspace.site), workspace.doses, workspace.site
    )

"""Schedule data quality checks: reused schedule sets and unmapped appointment statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    split,
    trim,
    upper,
)

from martwright.functions.rules import first_matching_label, all_not_null
from martwright.functions.text import canonicalize_code, null_if_blank
from martwright.functions.times import to_calendar_date
from martwright.marts.visits import (
    get_appointments_with_set_id,
    build_outcome_conditions,
)
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.settings import Site


def find_reused_schedule_sets(
    schedule_rev: DataFrame, vw_schedule: DataFrame
) -> DataFrame:
    """Find schedule sets with multiple statuses in their history or multiple appointment days."""
    status_tokens = posexplode(split(coalesce("status_hist", lit("")), ","))
    status = nullif(upper(trim("piece")), lit(""))
    status_histories = (
        schedule_rev.where(all_not_null("sch_set_id"))
        .select("sch_set_id", status_tokens.alias("index", "piece"))
        .groupBy("sch_set_id")
        .agg(
            count_if(col("index") == 0).alias("revisions"),
            sort_array(collect_set(status)).alias("statuses"),
        )
    )
    date_stats = (
        get_appointments_with_set_id(vw_schedule, schedule_rev)
        .groupBy("sch_set_id")
        .agg(
            count_distinct("day").alias("appointment_days"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    return (
        status_histories.join(date_stats, "sch_set_id", "left")
        .fillna(0, ["appointment_days"])
        .where((size("statuses") > 1) | (col("appointment_days") > 1))
    )


def count_statuses(vw_schedule: DataFrame, site: Site) -> DataFrame:
    """Return the appointment count and date range for each status and its configured outcome."""
    return vw_schedule.groupBy(
        canonicalize_code(null_if_blank(col("status"))).alias("status"),
        first_matching_label(build_outcome_conditions(site)).alias("outcome"),
    ).agg(
        count_distinct("sch_id").alias("appointments"),
        F.min(to_calendar_date("app_dttm")).alias("first_date"),
        F.max(to_calendar_date("app_dttm")).alias("last_date"),
    )


def appointment_status_usage(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List the statuses in use, so that a new one does not silently drop visits from the mart."""
    workspace = Workspace.open(spark, source_dir, options)
    return count_statuses(workspace.sources.vw_schedule, workspace.site)


def reused_appointment_slips(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List reused schedule sets, for which the schedule's single status may be incorrect."""
    sources = Workspace.open(spark, source_dir, options).sources
    return find_reused_schedule_sets(sources.schedule_rev, sources.vw_schedule)

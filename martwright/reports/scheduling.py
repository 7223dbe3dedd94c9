"""Scheduling reports: no-show rates, peak location load and order wait times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    make_dt_interval,
    min_by,
    struct,
    trunc,
    try_divide,
)

from martwright.functions.rules import first_matching_label, all_not_null
from martwright.functions.text import canonicalize_code, normalize_text
from martwright.functions.times import to_calendar_date, timestamp_ntz_lit, month_index
from martwright.marts.orders import get_current_requests
from martwright.marts.visits import is_captured, build_outcome_conditions
from martwright.operators.asof import asof_join
from martwright.operators.joins import semi_join, lookup_join
from martwright.operators.sequences import with_running_columns, running_total
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.settings import Site

MINUTES_PER_DAY = 1440


def count_outcomes(
    vw_schedule: DataFrame, real_patients: DataFrame, site: Site
) -> DataFrame:
    """Count outcomes per department and month, with monthly and trailing 12-month no-show rates."""
    outcome_conditions = build_outcome_conditions(site)
    recent_schedule = vw_schedule.where(
        col("app_dttm") >= timestamp_ntz_lit(site.history_floor)
    )
    appointments = recent_schedule.select(
        "pat_id1",
        "sch_id",
        canonicalize_code("dept").alias("dept"),
        trunc(to_calendar_date("app_dttm"), "month").alias("month_start"),
        first_matching_label(outcome_conditions).alias("outcome"),
    )
    monthly_counts = (
        semi_join(appointments.distinct(), real_patients, "pat_id1")
        .groupBy("dept", "month_start")
        .agg(
            *(
                count_if(col("outcome") == name).alias(name)
                for name in outcome_conditions
            )
        )
    )
    no_shows = col("no_shows")
    expected_visits = col("no_shows") + col("captured")
    trailing_window = (
        Window.partitionBy("dept")
        .orderBy(month_index("month_start"))
        .rangeBetween(-11, 0)
    )
    return monthly_counts.withColumns(
        {
            "no_show_rate": try_divide(no_shows, expected_visits),
            "trailing_rate": try_divide(
                F.sum(no_shows).over(trailing_window),
                F.sum(expected_visits).over(trailing_window),
            ),
        }
    )


def find_peak_loads(vw_schedule: DataFrame, site: Site) -> DataFrame:
    """Find the peak number of concurrent appointments per location and day, and its earliest time.

    Starts and ends at the same timestamp are netted first, so back-to-back appointments do not
    count as overlapping.
    """
    group_cols = ["location_id", "appt_date"]
    duration_minutes = col("duration_time")
    is_valid = all_not_null("location_id", "app_dttm") & duration_minutes.between(
        1, MINUTES_PER_DAY
    )
    appointments = (
        vw_schedule.where(is_captured(site) & is_valid)
        .select("sch_id", "location_id", "app_dttm", duration_minutes)
        .distinct()
        .withColumn("appt_date", to_calendar_date("app_dttm"))
        .withColumn(
            "end_dttm",
            col("app_dttm") + make_dt_interval(mins=duration_minutes.cast("int")),
        )
    )
    load_deltas = (
        appointments.selectExpr(
            *group_cols,
            """stack(2, app_dttm, 1, duration_time, end_dttm, -1, NULL)
            AS (instant, change, minutes)""",
        )
        .groupBy(*group_cols, "instant")
        .agg(
            F.sum("change").alias("change"),
            count("minutes").alias("starts"),
            F.sum("minutes").alias("minutes"),
        )
    )
    return (
        with_running_columns(
            load_deltas, group_cols, ["instant"], load=running_total(col("change"))
        )
        .groupBy(group_cols)
        .agg(
            F.sum("starts").alias("appointments"),
            F.sum("minutes").alias("booked_minutes"),
            F.max("load").alias("peak_load"),
            min_by("instant", struct(-col("load"), "instant")).alias("peak_dttm"),
        )
    )


def measure_waits(
    requests: DataFrame,
    scheduling_codes: DataFrame,
    vw_schedule: DataFrame,
    site: Site,
    horizon: timedelta = timedelta(days=180),
) -> DataFrame:
    """Compute the days from each request to the patient's next captured appointment for it.

    Uses a forward as-of join on patient and activity, limited to `horizon`.
    """
    activities = scheduling_codes.select(
        "prs_id", normalize_text("sch_activity").alias("activity")
    )
    requested_activities = lookup_join(
        requests.where(all_not_null("pat_id1")),
        activities.distinct(),
        "prs_id",
        "inner",
    )
    captured_appointments = (
        vw_schedule.where(is_captured(site))
        .groupBy("pat_id1", normalize_text("activity").alias("activity"), "app_dttm")
        .agg(F.min("sch_id").alias("sch_id"))
    )
    wait_days = datediff(
        to_calendar_date("match.app_dttm"), to_calendar_date("obs_dttm")
    ).alias("wait_days")
    return asof_join(
        requested_activities,
        captured_appointments,
        ["pat_id1", "activity"],
        row_time="obs_dttm",
        event_time="app_dttm",
        direction="forward",
        within=horizon,
    ).select("orc_set_id", "prs_id", "obs_dttm", "pat_id1", "match.sch_id", wait_days)


def appointment_outcomes(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report monthly appointment outcomes and the trailing no-show rate of each department."""
    workspace = Workspace.open(spark, source_dir, options)
    return count_outcomes(
        workspace.sources.vw_schedule, workspace.real_patients, workspace.site
    )


def location_peak_load(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find each location's daily peak of concurrent appointments, for room and chair planning."""
    workspace = Workspace.open(spark, source_dir, options)
    return find_peak_loads(workspace.sources.vw_schedule, workspace.site)


def order_wait_times(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Measure the wait from each ordered activity to the first appointment that fulfils it."""
    workspace = Workspace.open(spark, source_dir, options)
    requests = get_current_requests(
        workspace.sources.obs_req, workspace.sources.clinical_orders
    )
    return measure_waits(
        requests,
        workspace.codes.scheduling,
        workspace.sources.vw_schedule,
        workspace.site,
    )

"""Forecast daily appointment volume per location, for staffing.

The forecast extrapolates a location's 52-week average level along its long-term trend and applies
day-of-week seasonality. All three components are aggregates, so all locations are fitted at once.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    get,
    greatest,
    lit,
    regr_slope,
    sequence,
    when,
)

from martwright.functions.rules import all_not_null
from martwright.functions.times import to_calendar_date
from martwright.marts.visits import is_captured
from martwright.operators.frames import stage
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.settings import Site
from martwright.storage.tables import Table

FORECAST = Table(
    "visit_volume_forecast",
    "location_id bigint, forecast_date date, actual bigint, forecast double",
)

_RECENT_DAYS = 52 * 7


def daily_volume(vw_schedule: DataFrame, site: Site) -> DataFrame:
    """Count captured appointments per location and day, omitting days with none."""
    return (
        vw_schedule.where(is_captured(site) & all_not_null("location_id", "app_dttm"))
        .groupBy("location_id", to_calendar_date("app_dttm").alias("day"))
        .agg(count_distinct("sch_id").alias("actual"))
    )


def _with_actuals(calendar: DataFrame, daily_counts: DataFrame) -> DataFrame:
    return calendar.join(daily_counts, ["location_id", "day"], "left").fillna(
        0, ["actual"]
    )


def fit_location_models(daily_counts: DataFrame, train_end: date) -> DataFrame:
    """Fit each location's level, trend and day-of-week factors on data through `train_end`."""
    start_dates = (
        daily_counts.where(col("day") <= train_end)
        .groupBy("location_id")
        .agg(F.min("day"))
    )
    calendar = start_dates.toDF("location_id", "opened").withColumn(
        "day", explode(sequence("opened", lit(train_end)))
    )
    offset = datediff("day", lit(train_end))
    actual = col("actual")
    num_days = count("*")
    is_recent = offset > -_RECENT_DAYS
    # Damp the slope: a trend fitted on less than a few years is a poor predictor of the next year.
    damping = num_days**2 / (num_days**2 + _RECENT_DAYS**2)
    weekday_factors = (
        (F.sum(when(F.weekday("day") == weekday, actual).otherwise(0)) + 1)
        / (F.sum(actual) / 7 + 1)
        for weekday in range(7)
    )
    return (
        _with_actuals(calendar, daily_counts)
        .groupBy("location_id")
        .agg(
            avg(when(is_recent, actual)).alias("level"),
            avg(when(is_recent, offset)).alias("level_offset"),
            (coalesce(regr_slope(actual, offset), lit(0.0)) * damping).alias("slope"),
            array(*weekday_factors).alias("weekday_factors"),
        )
    )


def forecast_year(daily_counts: DataFrame, year: int) -> DataFrame:
    """Forecast each day of `year` per location from prior years, and include the actual counts."""
    train_end = date(year, 1, 1) - timedelta(days=1)
    forecast_dates = explode(sequence(lit(date(year, 1, 1)), lit(date(year, 12, 31))))
    horizon = datediff("day", lit(train_end)) - col("level_offset")
    baseline = greatest(col("level") + col("slope") * horizon, lit(0.0))
    return (
        _with_actuals(
            fit_location_models(daily_counts, train_end).withColumn(
                "day", forecast_dates
            ),
            daily_counts,
        )
        .withColumn("forecast", baseline * get("weekday_factors", F.weekday("day")))
        .withColumnRenamed("day", "forecast_date")
    )


def visit_volume_forecast(
    spark: SparkSession,
    source_dir: str,
    options: Options = DEFAULT_OPTIONS,
    year: int = 2023,
) -> DataFrame:
    """Publish a one-year forecast of daily captured appointments for each location."""
    workspace = Workspace.open(spark, source_dir, options)
    daily_counts = stage(daily_volume(workspace.sources.vw_schedule, workspace.site))
    return workspace.store.publish(FORECAST, forecast_year(daily_counts, year))

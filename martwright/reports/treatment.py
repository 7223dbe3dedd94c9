"""Treatment reports: time to treatment, frequent drug combinations and cumulative doses."""

from __future__ import annotations

import math
from datetime import date, timedelta
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    datediff,
    desc,
    lit,
    product,
    row_number,
    size,
    sort_array,
    struct,
    when,
    year,
)

from martwright.functions.rules import all_not_null
from martwright.functions.text import starts_with_any
from martwright.functions.times import to_calendar_date
from martwright.marts.drugs import normalized_ingredient, is_anticancer
from martwright.marts.visits import is_radiation
from martwright.operators.frames import union_by_name, stage
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.settings import Site


def compute_treatment_waits(
    diagnoses: DataFrame,
    visits: DataFrame,
    doses: DataFrame,
    site: Site,
    censor_date: date,
) -> DataFrame:
    """Return days from tumour diagnosis to treatment per patient, censored at `censor_date`."""
    first_diagnoses = (
        diagnoses.where(starts_with_any("diag_code", site.tumour_code_prefixes))
        .where(col("appt_date") <= censor_date)
        .groupBy("pat_id1")
        .agg(F.min("appt_date").alias("entry"))
    )
    radiation_days = visits.where(is_radiation(site.facilities)).select(
        "pat_id1", "appt_date"
    )
    dosing_days = doses.where(is_anticancer(site.drugs)).select(
        "pat_id1", to_calendar_date("adm_start_dttm")
    )
    treatments = union_by_name(
        df.toDF("pat_id1", "day") for df in (radiation_days, dosing_days)
    ).distinct()
    first_treatment = F.min(
        when(col("day").between(col("entry"), censor_date), col("day"))
    )
    return (
        first_diagnoses.join(treatments, "pat_id1", "left")
        .groupBy("pat_id1", "entry")
        .agg(
            datediff(coalesce(first_treatment, lit(censor_date)), "entry").alias(
                "wait_days"
            ),
            first_treatment.isNotNull().alias("treated"),
        )
    )


def estimate_waiting_curve(waits: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier curve of time to treatment for each year of diagnosis."""
    event_counts = waits.groupBy(year("entry").alias("entry_year"), "wait_days").agg(
        count_if("treated").alias("treated"),
        count_if(~col("treated")).alias("censored"),
    )
    cohort_window = Window.partitionBy("entry_year")
    at_risk = F.sum(col("treated") + col("censored")).over(
        cohort_window.orderBy(desc("wait_days"))
    )
    survival = product(1 - col("treated") / col("at_risk")).over(
        cohort_window.orderBy("wait_days")
    )
    return event_counts.withColumn("at_risk", at_risk).select(
        "entry_year",
        "wait_days",
        "at_risk",
        "treated",
        "censored",
        survival.alias("still_waiting"),
    )


def compute_cumulative_doses(doses: DataFrame, site: Site) -> DataFrame:
    """Compute daily and cumulative amounts per patient, anticancer ingredient and unit.

    Corrected administrations are deduplicated by latest time, with ties broken by greatest amount.
    """
    group_keys = ["pat_id1", "ingredient", "adm_units"]
    daily_doses = (
        doses.withColumn("ingredient", normalized_ingredient())
        .where(
            is_anticancer(site.drugs)
            & (col("adm_amount") > 0)
            & all_not_null(*group_keys)
        )
        .groupBy(*group_keys, "rxa_set_id")
        .agg(F.max(struct("adm_start_dttm", "adm_amount")).alias("final"))
        .groupBy(
            *group_keys, to_calendar_date("final.adm_start_dttm").alias("adm_date")
        )
        .agg(F.sum("final.adm_amount").alias("day_amount"))
    )
    # Each group has at most one row per calendar day here, which bounds the window partition size.
    running_window = Window.partitionBy(group_keys).orderBy("adm_date")
    return daily_doses.withColumns(
        {
            "cumulative_amount": F.sum("day_amount")
            .over(running_window)
            .cast("decimal(28,4)"),
            "dosing_day": row_number().over(running_window),
        }
    )


def mine_regimens(
    doses: DataFrame, min_baskets: int = 3, min_support: Fraction = Fraction(5, 1000)
) -> DataFrame:
    """Find frequent itemsets of two or more ingredients, with one basket per patient-day."""
    baskets = stage(
        doses.withColumn("ingredient", normalized_ingredient())
        .where(all_not_null("pat_id1", "ingredient"))
        .groupBy("pat_id1", to_calendar_date("adm_start_dttm"))
        .agg(collect_set("ingredient").alias("items"))
        .select("items")
    )
    basket_count = max(baskets.count(), 1)
    min_count = max(min_baskets, math.ceil(min_support * basket_count))
    # FP-growth uses ceil(minSupport * basket_count), so subtracting 0.5 gives exactly `min_count`.
    model = FPGrowth(minSupport=min(1.0, (min_count - 0.5) / basket_count)).fit(baskets)
    return model.freqItemsets.where(
        (size("items") > 1) & (col("freq") >= min_count)
    ).select(
        sort_array("items").alias("ingredients"),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
        (col("freq") / basket_count).alias("support"),
    )


def time_to_treatment(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate the time from tumour diagnosis to treatment, as of the day before the run."""
    workspace = Workspace.open(spark, source_dir, options)
    censor_date = workspace.run_time.date() - timedelta(days=1)
    return estimate_waiting_curve(
        compute_treatment_waits(
            workspace.diagnosed,
            workspace.visits,
            workspace.doses,
            workspace.site,
            censor_date,
        )
    )


def cumulative_doses(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute each patient's cumulative lifetime dose of every anticancer ingredient."""
    workspace = Workspace.open(spark, source_dir, options)
    return compute_cumulative_doses(workspace.doses, workspace.site)


def frequent_drug_combinations(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find regimens: sets of ingredients frequently administered to a patient on the same day."""
    return mine_regimens(Workspace.open(spark, source_dir, options).doses)

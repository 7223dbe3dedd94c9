"""Data quality checks on drug chartings: unlinked, unmapped, skipped, late and outlier doses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    percentile_approx,
    row_number,
    some,
    year,
)

from martwright.functions.rules import first_matching_label, holds, all_not_null
from martwright.functions.text import is_one_of
from martwright.functions.times import (
    to_calendar_date,
    timestamp_ntz_lit,
    seconds_between,
)
from martwright.marts.drugs import (
    NO_DRUG,
    select_preferred_codes,
    filter_eligible_chartings,
    was_given,
)
from martwright.marts.visits import is_captured, is_missing_status
from martwright.operators.frames import stage
from martwright.operators.joins import flag_matching, lookup_join
from martwright.operators.quantiles import cumulative_distribution, median
from martwright.plans.replays import CUTOFF
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.settings import DrugRules, Site


def explain_unlinked_doses(
    drug_mart_df: DataFrame,
    vw_schedule: DataFrame,
    valid_patients_df: DataFrame,
    site: Site,
) -> DataFrame:
    """Return patient-days with doses but no linked visit, with a reason derived from the schedule."""
    patient_day_keys = ["pat_id1", "adm_date"]
    unlinked_df = (
        drug_mart_df.where(all_not_null(*patient_day_keys) & col("visit_key").isNull())
        .groupBy(patient_day_keys)
        .agg(count_distinct("rxa_set_id").alias("administrations"))
    )
    daily_schedule_df = vw_schedule.groupBy(
        "pat_id1", to_calendar_date("app_dttm").alias("adm_date")
    ).agg(
        count_distinct("sch_id").alias("appointments"),
        some(is_one_of("status", site.statuses.treatment_break)).alias("on_break"),
        some(is_missing_status()).alias("unstatused"),
        some(is_captured(site)).alias("captured"),
    )
    reason = first_matching_label(
        {
            "invalid_patient": ~col("real"),
            "no_appointment": col("appointments").isNull(),
            "break": col("on_break"),
            "unstatused": col("unstatused"),
            "not_staged": col("captured"),
        },
        "not_attended",
    )
    flagged_df = flag_matching(
        unlinked_df.join(daily_schedule_df, patient_day_keys, "left"),
        valid_patients_df,
        "pat_id1",
        "real",
    )
    appointment_count = coalesce("appointments", lit(0)).alias("appointments")
    return flagged_df.select(
        *patient_day_keys, "administrations", appointment_count, reason.alias("reason")
    )


def find_late_arriving_doses(
    pharm_adm: DataFrame, site: Site, loaded_at: datetime
) -> DataFrame:
    """Return doses missed by the load at `loaded_at` that are at or below its high-water mark."""
    start_time = col("adm_start_dttm")
    high_water_mark = col("mark_dttm")
    chartings_df = (
        filter_eligible_chartings(pharm_adm, site)
        .withColumnRenamed("adm_dttm", "adm_start_dttm")
        .where(start_time > timestamp_ntz_lit(site.history_floor))
    )
    is_loaded = col("create_dttm") < timestamp_ntz_lit(loaded_at)
    reason = first_matching_label(
        {
            "tie": start_time == high_water_mark,
            "future_mark": start_time >= timestamp_ntz_lit(loaded_at),
        },
        "late",
    )
    return (
        chartings_df.groupBy("rxa_set_id", "adm_start_dttm")
        .agg(some(holds(is_loaded)).alias("loaded"))
        .withColumn(
            "mark_dttm",
            chartings_df.where(is_loaded).select(F.max(start_time)).scalar(),
        )
        .where(~col("loaded") & (start_time <= high_water_mark))
        .select(
            "rxa_set_id",
            start_time,
            high_water_mark,
            reason.alias("reason"),
            datediff(
                to_calendar_date("mark_dttm"), to_calendar_date("adm_start_dttm")
            ).alias("days_behind"),
        )
    )


def rank_unmapped(doses_df: DataFrame, code_mapping_df: DataFrame) -> DataFrame:
    """Rank administered drugs that have neither an RxNorm nor a CVX code by descending usage."""
    usage_df = stage(
        doses_df.groupBy("adm_code", "drg_id", "med_id").agg(
            count_distinct("rxa_set_id").alias("administrations"),
            count_distinct("pat_id1").alias("patients"),
        )
    )
    mapped_df = select_preferred_codes(code_mapping_df).where(
        all_not_null("rxnorm_code_value") | all_not_null("cvx_code_value")
    )
    reason = first_matching_label(
        {
            "no_drug": col("adm_code") == NO_DRUG,
            "unknown_drug": col("drg_id").isNull(),
            "no_med_id": col("med_id").isNull(),
        },
        "no_mapping",
    )
    dose_count = col("administrations")
    unmapped_df = usage_df.join(mapped_df, "med_id", "left_anti").select(
        "adm_code",
        reason.alias("reason"),
        dose_count,
        "patients",
        (dose_count / usage_df.select(F.sum(dose_count)).scalar()).alias("share"),
    )
    # The unpartitioned window is safe because there is only one row per drug.
    priority_window = Window.orderBy(dose_count.desc(), "adm_code")
    return unmapped_df.withColumn("priority", row_number().over(priority_window))


def find_outliers(
    pharm_adm: DataFrame, rules: DrugRules, factor: int = 5, min_doses: int = 20
) -> DataFrame:
    """Return doses more than `factor` times above or below the median for their drug and unit."""
    group_keys = ["adm_code", "adm_units"]
    dose_cols = ["rxa_set_id", *group_keys, "adm_amount"]
    amount = col("adm_amount")
    median_amount = col("median_amount")
    administered_df = pharm_adm.where(
        was_given(rules) & all_not_null(*dose_cols) & (col("adm_code") != NO_DRUG)
    )
    doses_df = administered_df.select(dose_cols).distinct()
    medians_df = (
        cumulative_distribution(doses_df, group_keys, amount)
        .groupBy(group_keys)
        .agg(median().alias("median_amount"), F.sum("frequency").alias("group_doses"))
        .where((col("group_doses") >= min_doses) & (median_amount > 0))
    )
    direction = first_matching_label(
        {
            "high": amount > median_amount * factor,
            "low": amount * factor < median_amount,
        }
    )
    return (
        lookup_join(doses_df, medians_df, group_keys, "inner")
        .select(
            *dose_cols,
            median_amount.cast("double"),
            "group_doses",
            direction.alias("direction"),
        )
        .where(all_not_null("direction"))
    )


def estimate_charting_lag(
    pharm_adm: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles of the minutes from administration to charting, per year and overall."""
    lag_minutes = (
        seconds_between(col("adm_dttm"), col("create_dttm")).cast("double") / 60
    )
    percentiles = (50, 90, 99)
    lag_quantiles = percentile_approx(
        "lag", [p / 100 for p in percentiles], int(1 / rank_error)
    )
    return (
        pharm_adm.where(all_not_null("adm_dttm", "create_dttm"))
        .select(
            year(to_calendar_date("adm_dttm")).alias("adm_year"),
            lag_minutes.alias("lag"),
        )
        .rollup("adm_year")
        .agg(
            count("*").alias("chartings"),
            *(
                lag_quantiles[index].alias(f"p{p}_minutes")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def drugs_without_visit(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List patient-days with administered drugs but no visit in the mart, with the likely reason."""
    workspace = Workspace.open(spark, source_dir, options)
    return explain_unlinked_doses(
        workspace.drugs,
        workspace.sources.vw_schedule,
        workspace.real_patients,
        workspace.site,
    )


def high_water_mark_losses(
    spark: SparkSession,
    source_dir: str,
    options: Options = DEFAULT_OPTIONS,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """List the doses that a high-water-mark refresh permanently skips after a load at `cutoff`."""
    workspace = Workspace.open(spark, source_dir, options)
    return find_late_arriving_doses(workspace.sources.pharm_adm, workspace.site, cutoff)


def unmapped_drugs(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Rank administered drugs without a standard code by usage, to prioritize mapping them."""
    workspace = Workspace.open(spark, source_dir, options)
    return rank_unmapped(workspace.doses, workspace.sources.drug_code_mapping)


def dose_outliers(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Flag doses far from the median for their drug and unit, such as decimal point errors."""
    workspace = Workspace.open(spark, source_dir, options)
    return find_outliers(workspace.sources.pharm_adm, workspace.site.drugs)


def approx_charting_lag(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate the charting lag of doses, to help choose the allowed lateness for a refresh."""
    return estimate_charting_lag(
        Workspace.open(spark, source_dir, options).sources.pharm_adm
    )

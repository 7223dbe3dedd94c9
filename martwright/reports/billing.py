"""Billing reports: charge capture lag, drug waste, patient counts and audit samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    when,
    xxhash64,
)

from martwright.functions.rules import any_of, holds, all_not_null
from martwright.functions.text import (
    canonicalize_code,
    strip_code_modifier,
    is_one_of,
    like_any,
)
from martwright.functions.times import to_calendar_date
from martwright.marts.charges import (
    MODIFIER_SLOTS,
    is_finalized,
    is_not_voided,
    performed_since,
    service_year,
)
from martwright.operators.joins import lookup_join
from martwright.operators.quantiles import cumulative_distribution, percentile
from martwright.operators.ranking import top_per_group
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.settings import Site
from martwright.storage.tables import Table

PATIENT_SKETCHES = Table(
    "patient_sketches",
    "rend_fac_id bigint, service_year int, prs_id bigint, sketch binary",
)

_SKETCH_DIMENSIONS = ("rend_fac_id", "service_year", "prs_id")
# 4,096 registers: about 2 KB per sketch and a standard error of 1.6%.
_HLL_LG_CONFIG_K = 12


def measure_capture_lag(
    charge: DataFrame, site: Site, late_after_days: int = 30
) -> DataFrame:
    """Summarize the lag in days from service to charge entry per facility and year.

    Returns the mean, the exact median and 90th percentile, and the share of late charges.
    """
    group_cols = ["rend_fac_id", "service_year"]
    lag = datediff(
        to_calendar_date("create_dttm"), to_calendar_date("proc_dttm")
    ).alias("lag")
    charge_lags = (
        charge.where(
            is_not_voided()
            & all_not_null("create_dttm")
            & performed_since(site.history_floor)
        )
        .select("chg_id", "rend_fac_id", service_year(), lag)
        .distinct()
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("frequency")) / F.sum("frequency")

    return (
        cumulative_distribution(charge_lags, group_cols, col("lag"))
        .groupBy(group_cols)
        .agg(
            F.sum("frequency").alias("charges"),
            weighted_mean(col("value")).alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            weighted_mean((col("value") > late_after_days).cast("int")).alias(
                "late_share"
            ),
        )
    )


def summarize_waste(
    charge: DataFrame, supply_codes: DataFrame, site: Site
) -> DataFrame:
    """Sum used and wasted units per supply code and year.

    A charge counts as waste if either its supply code or the charge itself has the waste modifier.
    """
    waste_modifier = site.codes.waste_modifier
    supplies = supply_codes.select(
        "prs_id",
        canonicalize_code(strip_code_modifier("hsp_code")).alias("supply_code"),
        like_any("hsp_code", [f"%{waste_modifier}"]).alias("waste_code"),
    )
    valid_charges = charge.where(
        is_not_voided() & (col("days_units") > 0) & performed_since(site.history_floor)
    )
    is_waste = col("waste_code") | any_of(
        is_one_of(column, [waste_modifier]) for column in MODIFIER_SLOTS
    )

    def sum_units_if(condition: Column) -> Column:
        return F.sum(when(condition, col("days_units")).otherwise(0)).cast(
            "decimal(28,4)"
        )

    used_units = sum_units_if(~col("waste"))
    wasted_units = sum_units_if(col("waste"))
    return (
        lookup_join(valid_charges, supplies.distinct(), "prs_id", "inner")
        .select(
            "chg_id",
            "supply_code",
            service_year(),
            "days_units",
            holds(is_waste).alias("waste"),
        )
        .distinct()
        .groupBy("supply_code", "service_year")
        .agg(
            count("*").alias("charges"),
            used_units.alias("used_units"),
            wasted_units.alias("wasted_units"),
            (
                wasted_units.cast("double") / (used_units + wasted_units).cast("double")
            ).alias("waste_share"),
        )
    )


def build_patient_sketches(charge: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the charged patients for each facility, year and code."""
    return (
        charge.where(
            is_not_voided()
            & all_not_null("pat_id1", "rend_fac_id", "prs_id", "proc_dttm")
        )
        .groupBy("rend_fac_id", service_year(), "prs_id")
        .agg(hll_sketch_agg("pat_id1", _HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_patients(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct patients over a cube of facility, year and code."""
    patient_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube(*_SKETCH_DIMENSIONS).agg(patient_estimate.alias("patients"))


def draw_audit_sample(charge: DataFrame, per_stratum: int, seed: int) -> DataFrame:
    """Draw a sample of finalized charges stratified by provider and year, with sampling weights.

    The charges with the lowest seeded hash of their id are selected, so the sample is
    deterministic regardless of row order, partitioning or task retries.
    """
    stratum_cols = ["staff_id", "service_year"]
    charges = (
        charge.where(
            is_not_voided() & is_finalized() & all_not_null("staff_id", "proc_dttm")
        )
        .select("chg_id", "staff_id", service_year())
        .distinct()
    )
    sample_hash = xxhash64(lit(seed), "chg_id")
    sampled = top_per_group(charges, stratum_cols, [sample_hash, "chg_id"], per_stratum)
    stratum_size = col("count")
    return sampled.join(charges.groupBy(stratum_cols).count(), stratum_cols).select(
        "chg_id",
        *stratum_cols,
        stratum_size.alias("stratum_charges"),
        (stratum_size / least(stratum_size, lit(per_stratum))).alias("weight"),
    )


def charge_capture_lag(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Measure the lag from date of service to charge entry, per facility and year."""
    workspace = Workspace.open(spark, source_dir, options)
    return measure_capture_lag(workspace.sources.charge, workspace.site)


def drug_waste(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report used and wasted units of each drug or supply code per year."""
    workspace = Workspace.open(spark, source_dir, options)
    return summarize_waste(
        workspace.sources.charge, workspace.codes.supplies, workspace.site
    )


def approx_patient_counts(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish patient sketches and estimate distinct patients by facility, year and code."""
    workspace = Workspace.open(spark, source_dir, options)
    sketches = workspace.store.publish(
        PATIENT_SKETCHES, build_patient_sketches(workspace.sources.charge)
    )
    return estimate_patients(sketches)


def coding_audit_sample(
    spark: SparkSession,
    source_dir: str,
    options: Options = DEFAULT_OPTIONS,
    per_stratum: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of each provider's finalized charges per year."""
    charge = Workspace.open(spark, source_dir, options).sources.charge
    return draw_audit_sample(charge, per_stratum, seed)

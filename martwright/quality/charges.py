"""Worklists for medical coders: excluded, mislinked, duplicate and missing charges."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
)

from martwright.functions.rules import first_matching_label, holds, all_not_null
from martwright.functions.times import to_calendar_date
from martwright.marts.charges import (
    add_sch_set_id,
    is_exported,
    is_finalized,
    is_reviewed,
    is_not_voided,
    modifier_array,
    performed_since,
    service_year,
)
from martwright.marts.visits import (
    get_appointments_with_set_id,
    is_captured,
    map_revisions_to_schedule_sets,
)
from martwright.operators.asof import asof_join
from martwright.operators.frames import stage, deduplicate_by_key
from martwright.operators.joins import anti_join, flag_matching, semi_join, lookup_join
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.settings import Site


def count_exclusions(
    charge: DataFrame,
    valid_patients_df: DataFrame,
    billing_codes_df: DataFrame,
    history_floor: datetime,
) -> DataFrame:
    """Count charges by service year and the first mart eligibility check they fail."""
    flagged_df = charge.select(
        "chg_id",
        "pat_id1",
        "prs_id",
        service_year(),
        holds(performed_since(history_floor)).alias("in_range"),
        holds(is_reviewed()).alias("reviewed"),
        holds(is_not_voided()).alias("standing"),
        holds(is_exported()).alias("exported"),
    ).distinct()
    flagged_df = flag_matching(flagged_df, billing_codes_df, "prs_id", "billable")
    flagged_df = flag_matching(flagged_df, valid_patients_df, "pat_id1", "real")
    flag_by_reason = {
        "out_of_range": "in_range",
        "invalid_patient": "real",
        "unreviewed": "reviewed",
        "void": "standing",
        "unexported": "exported",
        "not_billable": "billable",
    }
    outcome = first_matching_label(
        {reason: ~col(flag_col) for reason, flag_col in flag_by_reason.items()},
        "staged",
    )
    return (
        flagged_df.groupBy("service_year", outcome.alias("outcome"))
        .agg(count("*").alias("charges"))
        .withColumn(
            "share", expr("charges / sum(charges) OVER (PARTITION BY service_year)")
        )
    )


def find_invalid_links(
    charge: DataFrame, schedule_rev: DataFrame, vw_schedule: DataFrame
) -> DataFrame:
    """Return charges whose appointment id is missing, unknown, or for another patient or date."""
    charges_df = deduplicate_by_key(
        charge.where(all_not_null("pat_id1", "proc_dttm")), "chg_id"
    )
    flagged_df = flag_matching(
        add_sch_set_id(charges_df, schedule_rev).withColumn(
            "day", to_calendar_date("proc_dttm")
        ),
        get_appointments_with_set_id(vw_schedule, schedule_rev),
        ["sch_set_id", "pat_id1", "day"],
        "fits",
    )
    link_error = first_matching_label(
        {
            "missing": coalesce("sch_id", lit(0)) == 0,
            "dangling": col("sch_set_id").isNull(),
            "mismatch": ~col("fits"),
        }
    )
    classified_df = flagged_df.select(
        "chg_id", "pat_id1", "proc_dttm", link_error.alias("fault")
    )
    return classified_df.where(all_not_null("fault"))


def suggest_links(
    invalid_links_df: DataFrame,
    vw_schedule: DataFrame,
    site: Site,
    tolerance: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Match each mislinked charge to the patient's nearest captured appointment within `tolerance`."""
    invalid_links_df = stage(invalid_links_df)
    start_date, end_date = (
        (col("proc_dttm") + offset).cast("date") for offset in (-tolerance, tolerance)
    )
    patient_days_df = invalid_links_df.select(
        "pat_id1", explode(sequence(start_date, end_date)).alias("day")
    )
    captured_df = vw_schedule.where(is_captured(site)).withColumn(
        "day", to_calendar_date("app_dttm")
    )
    candidates_df = (
        semi_join(captured_df, patient_days_df, ["pat_id1", "day"])
        .groupBy("pat_id1", "app_dttm")
        .agg(F.min("sch_id").alias("sch_id"))
    )
    return asof_join(
        invalid_links_df,
        candidates_df,
        ["pat_id1"],
        row_time="proc_dttm",
        event_time="app_dttm",
        direction="nearest",
        within=tolerance,
    ).select(
        "chg_id",
        "fault",
        col("match.sch_id").alias("suggested_sch_id"),
        col("match.app_dttm").alias("suggested_dttm"),
    )


def find_duplicates(charge: DataFrame) -> DataFrame:
    """Return charges that duplicate an earlier one on patient, code, time, quantity and modifiers."""
    modifier_set = sort_array(array_distinct(modifier_array())).alias("modifiers")
    service_keys = ["pat_id1", "prs_id", "proc_dttm"]
    # Struct comparison treats null fields as equal, making the join null-safe on quantity.
    details = struct("days_units", modifier_set).alias("details")
    charges_df = (
        charge.where(is_not_voided() & all_not_null(*service_keys))
        .select("chg_id", "create_dttm", *service_keys, details)
        .distinct()
    )
    earliest_charge = F.min(
        struct(col("create_dttm").isNull(), "create_dttm", "chg_id")
    )
    duplicate_groups_df = (
        charges_df.groupBy(*service_keys, "details")
        .agg(
            earliest_charge["chg_id"].alias("original_chg_id"),
            count("*").alias("service_charges"),
        )
        .where(col("service_charges") > 1)
    )
    return (
        lookup_join(
            charges_df, duplicate_groups_df, [*service_keys, "details"], "inner"
        )
        .where(col("chg_id") != col("original_chg_id"))
        .select("chg_id", "original_chg_id", "service_charges")
    )


def find_unbilled(
    visit_mart_df: DataFrame,
    charge_mart_df: DataFrame,
    charge: DataFrame,
    schedule_rev: DataFrame,
    as_of_date: date,
) -> DataFrame:
    """Return visits with no row in the charge mart, with their source charge counts and a reason."""
    schedule_sets_df = visit_mart_df.groupBy("sch_set_id").agg(
        F.max("appt_date").alias("last_appt_date")
    )
    is_pending = holds(is_not_voided()) & ~holds(is_finalized())
    charge_counts_df = (
        charge.select("chg_id", "sch_id", is_pending.alias("pending"))
        .distinct()
        .join(map_revisions_to_schedule_sets(schedule_rev), "sch_id")
        .groupBy("sch_set_id")
        .agg(
            count("*").alias("source_charges"),
            count_if("pending").alias("pending_charges"),
        )
    )
    reason = first_matching_label(
        {
            "no_charge": col("source_charges") == 0,
            "pending": col("pending_charges") > 0,
        },
        "nothing_billable",
    )
    return (
        anti_join(schedule_sets_df, charge_mart_df, "sch_set_id")
        .join(charge_counts_df, "sch_set_id", "left")
        .fillna(0, ["source_charges", "pending_charges"])
        .select(
            "sch_set_id",
            "last_appt_date",
            datediff(lit(as_of_date), "last_appt_date").alias("age_days"),
            "source_charges",
            "pending_charges",
            reason.alias("reason"),
        )
    )


def charge_exclusion_funnel(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Reconcile source charges with the mart, counting loaded and excluded ones by year and reason."""
    workspace = Workspace.open(spark, source_dir, options)
    return count_exclusions(
        workspace.sources.charge,
        workspace.real_patients,
        workspace.codes.billing,
        workspace.site.history_floor,
    )


def charge_link_repair(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List charges with a missing or incorrect appointment id, each with a suggested appointment."""
    workspace = Workspace.open(spark, source_dir, options)
    sources = workspace.sources
    invalid_links_df = find_invalid_links(
        sources.charge, sources.schedule_rev, sources.vw_schedule
    )
    return suggest_links(invalid_links_df, sources.vw_schedule, workspace.site)


def duplicate_charges(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List procedures that were entered again under a different charge id."""
    return find_duplicates(Workspace.open(spark, source_dir, options).sources.charge)


def unbilled_visits(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List completed visits that have no billable charge, with their age as of the run time."""
    workspace = Workspace.open(spark, source_dir, options)
    sources = workspace.sources
    return find_unbilled(
        workspace.visits,
        workspace.charges,
        sources.charge,
        sources.schedule_rev,
        workspace.run_time.date(),
    )

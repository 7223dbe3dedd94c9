"""Jobs that expose individual curation steps, for maintainers of the site's rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from martwright.functions.rules import all_not_null
from martwright.marts import codes, diagnoses, drugs, patients, visits
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace


def _get_procedures_by_route(workspace: Workspace, route: str) -> DataFrame:
    sources = workspace.sources
    return codes.match_procedures_by_route(
        sources.cpt, sources.proc_dim, route, workspace.site.codes
    )


def patient_roster(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List each patient's name and record numbers as evaluated by the test-record rules."""
    return patients.build_patient_roster(
        Workspace.open(spark, source_dir, options).sources.patient
    )


def administrative_codes(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List clerical, deleted and invalid codes, each with the first rule it matches."""
    workspace = Workspace.open(spark, source_dir, options)
    return codes.find_administrative_codes(workspace.sources.cpt, workspace.site.codes)


def non_administrative_codes(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List the codes that match no administrative rule, with the uses found for each."""
    codes_df = Workspace.open(spark, source_dir, options).mart(codes.CODES)
    return codes_df.where(col("is_administrative") == "N").drop(
        "is_administrative", "run_date"
    )


def billing_codes(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List billable procedure codes, each with the procedures matched on its cpt_code."""
    workspace = Workspace.open(spark, source_dir, options)
    return _get_procedures_by_route(workspace, "billing").where(
        all_not_null("proc_key")
    )


def hcpcs_codes(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List drug and supply codes with the procedures matched on hsp_code, plus waste codes."""
    workspace = Workspace.open(spark, source_dir, options)
    return _get_procedures_by_route(workspace, "drug").where(
        all_not_null("proc_key") | codes.is_waste(workspace.site.codes)
    )


def scheduling_codes(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List the codes that are used or configured as appointment activities."""
    return Workspace.open(spark, source_dir, options).codes.find_scheduling()


def ordering_codes(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List the codes requested in observation orders, with usage counts and date ranges."""
    return Workspace.open(spark, source_dir, options).codes.find_ordering()


def code_warehouse_matches(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Crosswalk the clinic's codes to the billing warehouse's procedures."""
    workspace = Workspace.open(spark, source_dir, options)
    return codes.match_warehouse_procedures(
        workspace.sources.cpt,
        workspace.sources.proc_dim,
        workspace.codes.find_ordering(),
        workspace.site.codes,
    )


def eligible_visit_sets(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List the schedule sets that qualify as visits, with their captured revision counts."""
    workspace = Workspace.open(spark, source_dir, options)
    return (
        workspace.qualifying(workspace.sources.vw_schedule)
        .groupBy("sch_set_id")
        .agg(count("*").alias("captured_rows"), F.min("app_dttm").alias("first_dttm"))
    )


def appointment_facilities(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Assign every appointment to a reporting facility using the site's ordered rules."""
    workspace = Workspace.open(spark, source_dir, options)
    facility_cols = visits.facility_columns(workspace.site.facilities)
    return workspace.sources.vw_schedule.select("sch_id", *facility_cols).distinct()


def eligible_charges(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List the reviewed, exported and non-voided charges of valid patients, billable or not."""
    workspace = Workspace.open(spark, source_dir, options)
    return workspace.eligible_charges(workspace.sources.charge)


def charge_visit_links(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Link each finalized charge, billable or not, to its visit or assign a fallback key."""
    workspace = Workspace.open(spark, source_dir, options)
    linked_df = workspace.linked(workspace.eligible_charges(workspace.sources.charge))
    visit_cols = [
        "visit_key",
        "sch_set_id",
        "appt_dttm",
        "activity",
        "sch_loc",
        "sch_provider_id",
    ]
    return linked_df.select("chg_id", "pat_id1", "appt_date", *visit_cols)


def unpivot_diagnoses(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List the charge mart's diagnosis ids per visit, including ids missing from the dictionary."""
    return diagnoses.extract_coded_diagnoses(
        Workspace.open(spark, source_dir, options).charges
    )


def described_administrations(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List administered doses with drug, unit, route and status labels."""
    return Workspace.open(spark, source_dir, options).doses


def best_vocabulary_codes(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Select the preferred RxNorm and CVX code for each drug from its candidate mappings."""
    return drugs.select_preferred_codes(
        Workspace.open(spark, source_dir, options).sources.drug_code_mapping
    )

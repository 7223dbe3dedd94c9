"""The charge mart: finalized billable procedures, with or without an appointment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, lit, year

from martwright.functions.text import clean_tokens
from martwright.functions.times import (
    format_compact_date,
    to_calendar_date,
    timestamp_ntz_lit,
)
from martwright.marts.visits import map_revisions_to_schedule_sets
from martwright.operators.frames import deduplicate_by_key
from martwright.operators.joins import lookup_labels, lookup_join, salted_lookup_join
from martwright.storage.tables import Table

CHARGES = Table(
    "charges",
    """pat_id1 bigint, appt_date date, visit_key string, sch_set_id bigint,
    appt_dttm timestamp_ntz, activity string, sch_loc bigint, sch_provider_id bigint,
    chg_pat_id bigint, chg_id bigint, prs_id bigint, cpt_code string, cpt_desc string,
    proc_name string, proc_cat string, modifier1 string, modifier2 string, modifier3 string,
    modifier4 string, days_units decimal(18,4), chg_provider_id bigint, rend_fac_id bigint,
    facility_name string, diag_code_1 string, diag_code_2 string, diag_code_3 string,
    diag_code_4 string, tpg_id1 bigint, tpg_id2 bigint, tpg_id3 bigint, tpg_id4 bigint,
    chg_create_dttm timestamp_ntz, run_date timestamp_ntz""",
    partition="year(appt_date)",
    few_partitions=True,
)

MODIFIER_SLOTS = ("modifier1", "modifier2", "modifier3", "modifier4")
DIAGNOSIS_SLOTS = {f"tpg_id{slot}": f"diag_code_{slot}" for slot in (1, 2, 3, 4)}


def is_not_voided() -> Column:
    """True if the charge was not voided."""
    return col("is_void") == 0


def is_reviewed() -> Column:
    """True if a coder has reviewed the charge."""
    return col("reviewed") == 1


def is_exported() -> Column:
    """True if the professional or technical component has been exported to billing."""
    return (col("prof_esi") == 1) | (col("tech_esi") == 1)


def is_finalized() -> Column:
    """True if the charge is reviewed and exported, so its codes can no longer change."""
    return is_reviewed() & is_exported()


def performed_since(cutoff: datetime) -> Column:
    """True if the procedure was performed at or after `cutoff`."""
    return col("proc_dttm") >= timestamp_ntz_lit(cutoff)


def service_year() -> Column:
    """Return the year in which the procedure was performed."""
    return year(to_calendar_date("proc_dttm")).alias("service_year")


def modifier_array() -> Column:
    """Return a charge's non-blank modifiers in slot order, trimmed and upper-cased."""
    return clean_tokens(array(*MODIFIER_SLOTS))


def filter_finalized_rows(charge: DataFrame, history_floor: datetime) -> DataFrame:
    """Return finalized, non-voided charges since `history_floor`, including duplicates."""
    finalized = charge.where(
        is_not_voided() & is_finalized() & performed_since(history_floor)
    )
    return finalized.drop("reviewed", "is_void", "prof_esi", "tech_esi", "hsp_code")


def get_finalized_charges(charge: DataFrame, history_floor: datetime) -> DataFrame:
    """Return finalized, non-voided charges since `history_floor`, deduplicated by chg_id."""
    return deduplicate_by_key(filter_finalized_rows(charge, history_floor), "chg_id")


def fallback_visit_key() -> Column:
    """Build a visit key from creation date, charge ID and patient ID for a charge with no visit."""
    created_date = coalesce(
        format_compact_date(to_calendar_date("create_dttm")), lit("")
    )
    return concat_ws("-", created_date, "chg_id", "pat_id1")


def add_sch_set_id(charges: DataFrame, schedule_rev: DataFrame) -> DataFrame:
    """Add the sch_set_id of the revision that each charge references, or null if unmatched."""
    return salted_lookup_join(
        charges, map_revisions_to_schedule_sets(schedule_rev), "sch_id", salt="chg_id"
    )


def link_to_visits(
    charges: DataFrame, schedule_rev: DataFrame, visits: DataFrame
) -> DataFrame:
    """Join each charge to the staged visit rows of its schedule set.

    A charge references the revision that was current when it was coded, which may since have been
    superseded, so the join key is sch_set_id. Charges with no schedule set get sch_set_id 0.
    """
    with_set_id = add_sch_set_id(charges, schedule_rev)
    visit_lookup = _select_visit_columns(visits).distinct()
    return _fill_link_defaults(
        salted_lookup_join(with_set_id, visit_lookup, "sch_set_id", salt="chg_id")
    )


def link_through_revisions(
    charges: DataFrame, referenced_revisions: DataFrame, visits: DataFrame
) -> DataFrame:
    """Like `link_to_visits`, but join visits to revisions first so charges are shuffled only once.

    `referenced_revisions` maps only the revisions that charges reference to their schedule sets.
    With all revisions, a heavily reused set would needlessly fan out to every revision-visit pair.
    """
    revision_visits = lookup_join(
        referenced_revisions, _select_visit_columns(visits), "sch_set_id"
    ).distinct()
    return _fill_link_defaults(
        salted_lookup_join(charges, revision_visits, "sch_id", salt="chg_id")
    )


def _select_visit_columns(visits: DataFrame) -> DataFrame:
    return visits.select(
        "sch_set_id",
        "visit_key",
        "appt_dttm",
        "activity",
        "sch_loc",
        col("provider_id").alias("sch_provider_id"),
    )


def _fill_link_defaults(linked_charges: DataFrame) -> DataFrame:
    return linked_charges.withColumns(
        {
            "appt_date": to_calendar_date("proc_dttm"),
            "visit_key": coalesce("visit_key", fallback_visit_key()),
            "sch_set_id": coalesce("sch_set_id", lit(0)),
        }
    )


def enrich_charges(
    charges: DataFrame,
    codes: DataFrame,
    facility_lookup: DataFrame,
    diagnosis_lookup: DataFrame,
) -> DataFrame:
    """Add code, facility and diagnosis labels. This runs last to keep them out of the shuffles.

    A code that the warehouse lists under two names produces two rows per charge.
    """
    code_lookup = codes.select(
        "prs_id", "cpt_code", "cpt_desc", "proc_name", "proc_cat"
    ).distinct()
    enriched = lookup_join(charges, code_lookup, "prs_id").join(
        facility_lookup, "rend_fac_id", "left"
    )
    return (
        lookup_labels(
            enriched, diagnosis_lookup.select("tpg_id", "diag_code"), DIAGNOSIS_SLOTS
        )
        .withColumn("chg_pat_id", col("pat_id1"))
        .withColumnsRenamed(
            {"staff_id": "chg_provider_id", "create_dttm": "chg_create_dttm"}
        )
    )

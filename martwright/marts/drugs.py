"""The administered drug mart: doses given, with labels, standard codes, order and visit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, nullif, struct, trim, when

from martwright.functions.rules import first_match, all_not_null
from martwright.functions.text import hash_columns, is_one_of, space_if_null
from martwright.functions.times import to_calendar_date, timestamp_ntz_lit
from martwright.marts.orders import filter_current_revisions
from martwright.marts.visits import attach_same_day_visit
from martwright.operators.joins import lookup_labels, lookup_join, salted_lookup_join
from martwright.settings import DrugRules, Site
from martwright.storage.tables import Table, partition_by_id

DRUGS = Table(
    "drugs",
    """pat_id1 bigint, adm_date date, adm_start_dttm timestamp_ntz, adm_end_dttm timestamp_ntz,
    adm_code bigint, drug_label string, drug_generic_name string, drug_type string, med_id bigint,
    rxnorm_code_value string, rxnorm_code_type string, cvx_code_value string, cvx_code_type string,
    adm_amount decimal(18,4), adm_units string, adm_route string, adm_status string,
    order_type int, ordering_provider_id bigint, drg_id bigint, prs_id bigint, visit_key string,
    rxa_set_id bigint, rxo_set_id bigint, orc_set_id bigint, run_date timestamp_ntz""",
    partition=partition_by_id("rxa_set_id"),
)

# Labels for pharm_adm.status_enum.
STATUS_LABELS = {
    0: "Unknown",
    1: "Void",
    2: "Close",
    3: "Complete",
    4: "Hold",
    5: "Approve",
    6: "Process Lock",
    7: "Pending",
}
# The standard vocabularies, keyed by drug_code_mapping.code_set.
VOCABULARIES = {1: "rxnorm", 2: "cvx"}
# The adm_code of fluids that were charted under a procedure code instead of a drug.
NO_DRUG = 0
LINK_COLUMNS = ("order_type", "ordering_provider_id", "adm_date", "visit_key")
# Columns from the administration record itself. Links and drug attributes may change between runs.
CHARTED_COLUMNS = (
    *(
        "rxo_set_id",
        "orc_set_id",
        "pat_id1",
        "adm_start_dttm",
        "adm_end_dttm",
        "adm_code",
    ),
    *("adm_amount", "adm_units", "adm_route", "adm_status", "prs_id"),
)
CHARTING_KEY = ("rxa_set_id", "charted")


def was_given(rules: DrugRules) -> Column:
    """True if the administration status indicates that the patient received the dose."""
    return all_not_null("status_enum") & ~col("status_enum").isin(
        *rules.not_given_statuses
    )


def filter_eligible_chartings(pharm_adm: DataFrame, site: Site) -> DataFrame:
    """Return the records of doses given since the history floor, excluding retired drugs."""
    return pharm_adm.where(
        was_given(site.drugs)
        & all_not_null("adm_code")
        & ~col("adm_code").isin(*site.drugs.retired_drug_ids)
        & (col("adm_dttm") >= timestamp_ntz_lit(site.history_floor))
    )


def decode_chartings(administrations: DataFrame, label_lookup: DataFrame) -> DataFrame:
    """Rename and decode the CHARTED_COLUMNS to match the mart schema."""
    status_label = first_match(
        ((col("status_enum") == code, label) for code, label in STATUS_LABELS.items()),
        "other",
    )
    renamed = administrations.withColumnsRenamed(
        {"adm_dttm": "adm_start_dttm", "adm_units": "unit_id"}
    )
    label_columns = {"unit_id": "adm_units", "admin_route": "adm_route"}
    return lookup_labels(renamed, label_lookup, label_columns).withColumn(
        "adm_status", status_label
    )


def with_charting_key(doses: DataFrame) -> DataFrame:
    """Add the content hash in CHARTING_KEY, which distinguishes a correction from the original."""
    return doses.withColumn("charted", hash_columns(*CHARTED_COLUMNS))


def label_doses(
    administrations: DataFrame,
    drug: DataFrame,
    cpt: DataFrame,
    label_lookup: DataFrame,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return distinct doses with drug, unit, route and status labels, plus any `extra_columns`."""
    enriched = (
        decode_chartings(administrations, label_lookup)
        .join(drug, col("adm_code") == col("drg_id"), "left")
        .join(cpt.select("prs_id", "description"), "prs_id", "left")
    )
    drug_label = when(
        col("adm_code") == NO_DRUG, space_if_null("description")
    ).otherwise(col("drug_label"))
    return (
        lookup_labels(enriched, label_lookup, {"drug_type": "type_label"})
        .select(
            "rxa_set_id",
            "rxo_set_id",
            "orc_set_id",
            "pat_id1",
            "adm_start_dttm",
            "adm_end_dttm",
            "adm_code",
            drug_label.alias("drug_label"),
            coalesce("generic_name", lit("")).alias("drug_generic_name"),
            space_if_null("type_label").alias("drug_type"),
            "med_id",
            "adm_amount",
            "adm_units",
            "adm_route",
            "adm_status",
            "drg_id",
            "prs_id",
            *extra_columns,
        )
        .distinct()
    )


def select_preferred_codes(code_mapping: DataFrame) -> DataFrame:
    """Select one code per drug and vocabulary, by highest best_match, code_value, then code_type.

    Values are compared as strings, and nulls rank lowest.
    """
    candidate = struct("best_match", "code_value", "code_type")
    return (
        code_mapping.where(all_not_null("med_id") & col("code_set").isin(*VOCABULARIES))
        .groupBy("med_id")
        .agg(
            *(
                F.max(when(col("code_set") == code_set, candidate))[field].alias(
                    f"{vocabulary}_{field}"
                )
                for code_set, vocabulary in VOCABULARIES.items()
                for field in ("code_value", "code_type")
            )
        )
    )


def link_administrations(
    administrations: DataFrame, clinical_orders: DataFrame, visits: DataFrame
) -> DataFrame:
    """Add LINK_COLUMNS from each administration's current order and same-day visit, if any.

    These joins shuffle, so they run before the label lookups widen the rows.
    """
    orders = filter_current_revisions(clinical_orders).select(
        "orc_set_id", "order_type", col("ord_provider").alias("ordering_provider_id")
    )
    deduplicated = administrations.drop("create_dttm").distinct()
    with_orders = salted_lookup_join(
        deduplicated, orders.distinct(), "orc_set_id", salt="rxa_set_id"
    )
    with_date = with_orders.withColumn("adm_date", to_calendar_date("adm_dttm"))
    return attach_same_day_visit(with_date, visits, "adm_date")


def add_standard_codes(doses: DataFrame, code_mapping: DataFrame) -> DataFrame:
    """Add the preferred RxNorm and CVX codes for each dose's drug."""
    return lookup_join(doses, select_preferred_codes(code_mapping), "med_id")


def normalized_ingredient() -> Column:
    """Return the generic drug name, trimmed and lower-cased, or null if it is blank."""
    return nullif(lower(trim("drug_generic_name")), lit(""))


def is_anticancer(rules: DrugRules) -> Column:
    """True if the dose's drug type is one of the configured anticancer types."""
    return is_one_of("drug_type", rules.anticancer_types)

"""The code mart: classifies each entry in the clinic's multi-purpose code table by usage.

The table's own type fields are unreliable, so codes are classified by site configuration, actual
usage and matches in the billing warehouse. The classes overlap, and retired codes are kept because
historical records still reference them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode_outer,
    lit,
    lower,
    rtrim,
)

from martwright.functions.rules import (
    first_matching_label,
    holds,
    all_not_null,
    yes_no_flag,
)
from martwright.functions.text import (
    strip_code_modifier,
    normalize_text,
    is_blank,
    is_one_of,
    space_if_null,
    starts_with_any,
)
from martwright.functions.times import timestamp_ntz_lit
from martwright.marts.orders import filter_current_revisions, filter_observation_orders
from martwright.operators.joins import flag_matching, semi_join
from martwright.settings import CodeRules
from martwright.storage.tables import Table

CODES = Table(
    "codes",
    """prs_id bigint, cpt_code string, hsp_code string, drg_id bigint, cpt_desc string,
    is_administrative string, is_billing string, is_drug string, is_scheduling string,
    is_ordering string, proc_cd string, proc_name string, proc_cat string, proc_group_cat string,
    proc_key bigint, sch_activity string, run_date timestamp_ntz""",
)

WAREHOUSE_ATTRIBUTES = ("proc_cd", "proc_name", "proc_cat", "proc_group_cat")
UNKNOWN_PROCEDURE = "?"


def administrative_reason(rules: CodeRules) -> Column:
    """Return the reason a code is administrative, deleted or invalid; null for a clinical code."""
    return first_matching_label(
        {
            "activity": is_one_of("hsp_code", rules.administrative_activities),
            "id": col("prs_id").isin(*rules.administrative_ids),
            "deleted": is_blank("cpt_code")
            & starts_with_any("hsp_code", rules.deleted_prefixes),
            "invalid": is_one_of("cpt_code", rules.invalid_codes)
            | starts_with_any("cpt_code", rules.invalid_prefixes),
            "category": is_one_of("cpt_code", rules.administrative_categories),
        }
    )


def find_administrative_codes(cpt: DataFrame, rules: CodeRules) -> DataFrame:
    """Return the codes excluded from the billing, drug and scheduling classes, with the reason."""
    reason = administrative_reason(rules).alias("reason")
    return cpt.select("prs_id", "cpt_code", "hsp_code", reason).where(
        col("reason").isNotNull()
    )


def filter_clinical_codes(cpt: DataFrame, rules: CodeRules) -> DataFrame:
    """Return non-administrative codes, including those for which the rules evaluate to null."""
    return cpt.where(administrative_reason(rules).isNull())


def find_scheduling(
    cpt: DataFrame, vw_schedule: DataFrame, rules: CodeRules
) -> DataFrame:
    """Return the clinical codes that were booked as an activity or are in a scheduling category."""
    booked_activities = vw_schedule.groupBy(
        normalize_text("activity").alias("booked_as")
    ).agg(count_distinct("sch_id").alias("appointments"))
    in_scheduling_category = holds(is_one_of("cpt_code", rules.scheduling_categories))
    return (
        filter_clinical_codes(cpt, rules)
        .join(booked_activities, normalize_text("hsp_code") == col("booked_as"), "left")
        .where(all_not_null("booked_as") | in_scheduling_category)
        .select(
            "prs_id",
            space_if_null("hsp_code").alias("sch_activity"),
            coalesce("appointments", lit(0)).alias("appointments"),
            in_scheduling_category.alias("by_category"),
        )
    )


def find_ordering(
    cpt: DataFrame,
    obs_req: DataFrame,
    clinical_orders: DataFrame,
    history_floor: datetime,
) -> DataFrame:
    """Return the codes on current requests whose order was an observation order in any revision."""
    requests = filter_current_revisions(obs_req).where(
        col("obs_dttm") >= timestamp_ntz_lit(history_floor)
    )
    requests = requests.join(cpt, "prs_id", "left_semi").distinct()
    return (
        semi_join(requests, filter_observation_orders(clinical_orders), "orc_set_id")
        .groupBy("prs_id")
        .agg(
            count_distinct("orc_set_id").alias("order_sets"),
            F.min("obs_dttm").alias("first_dttm"),
            F.max("obs_dttm").alias("last_dttm"),
        )
    )


def match_warehouse_procedures(
    cpt: DataFrame, proc_dim: DataFrame, ordering_codes: DataFrame, rules: CodeRules
) -> DataFrame:
    """Return every matching (code, warehouse procedure) pair and the route it matched on.

    The join key is the base code (`stem`), with appended modifiers stripped. Procedures are billed
    under cpt_code, whereas drugs and supplies are stored in hsp_code.
    """

    def select_candidates(codes: DataFrame, route: str, column: str) -> DataFrame:
        base_code = normalize_text(strip_code_modifier(column))
        return codes.select(
            "prs_id", lit(route).alias("route"), base_code.alias("stem")
        )

    clinical_codes = filter_clinical_codes(cpt, rules)
    base_code = col("stem")
    billing_candidates = select_candidates(clinical_codes, "billing", "cpt_code").where(
        base_code.rlike("^[0-9]")
    )
    drug_candidates = select_candidates(clinical_codes, "drug", "hsp_code").where(
        starts_with_any(base_code, rules.supply_prefixes)
    )
    ordering_candidates = select_candidates(
        cpt.join(ordering_codes, "prs_id", "left_semi"), "ordering", "cpt_code"
    ).where(base_code != "")
    return (
        billing_candidates.unionByName(drug_candidates)
        .unionByName(ordering_candidates)
        .join(proc_dim, base_code == normalize_text("proc_cd"))
        .select("prs_id", "proc_key", "route", "proc_cd")
    )


def is_waste(rules: CodeRules) -> Column:
    """True if the code bills for drug waste, the discarded portion of a drug."""
    return lower("hsp_code").endswith(rules.waste_modifier.lower())


def match_procedures_by_route(
    cpt: DataFrame, proc_dim: DataFrame, route: str, rules: CodeRules
) -> DataFrame:
    """Left join each clinical code to the warehouse procedures that it matches on `route`."""
    matches = match_warehouse_procedures(
        cpt, proc_dim, CODES.empty(cpt.sparkSession), rules
    )
    matched_keys = matches.where(col("route") == route).select("prs_id", "proc_key")
    code_columns = [
        "prs_id",
        "cpt_code",
        "hsp_code",
        col("description").alias("cpt_desc"),
    ]
    joined = filter_clinical_codes(cpt, rules).join(
        matched_keys.join(proc_dim, "proc_key"), "prs_id", "left"
    )
    return joined.select(*code_columns, "proc_key", *WAREHOUSE_ATTRIBUTES)


def classify_by_warehouse(
    cpt: DataFrame, proc_dim: DataFrame, ordering_codes: DataFrame, rules: CodeRules
) -> DataFrame:
    """Classify each code, returning one row per matching warehouse procedure (one if unmatched)."""
    matches = match_warehouse_procedures(cpt, proc_dim, ordering_codes, rules)
    matches_per_code = matches.groupBy("prs_id").agg(
        collect_set("proc_key").alias("proc_keys"), collect_set("route").alias("routes")
    )
    known_procedures = proc_dim.where(rtrim("proc_cd") != UNKNOWN_PROCEDURE)
    is_administrative = administrative_reason(rules).isNotNull()
    is_drug_waste = ~is_administrative & is_waste(rules)
    return (
        cpt.join(matches_per_code, "prs_id", "left")
        .withColumn("proc_key", explode_outer("proc_keys"))
        .join(known_procedures, "proc_key", "left")
        .select(
            "prs_id",
            "cpt_code",
            "hsp_code",
            coalesce("drg_id", lit(0)).alias("drg_id"),
            col("description").alias("cpt_desc"),
            yes_no_flag(is_administrative).alias("is_administrative"),
            yes_no_flag(array_contains("routes", "billing")).alias("is_billing"),
            yes_no_flag(array_contains("routes", "drug") | is_drug_waste).alias(
                "is_drug"
            ),
            *(space_if_null(name).alias(name) for name in WAREHOUSE_ATTRIBUTES),
            coalesce("proc_key", lit(0)).alias("proc_key"),
        )
    )


def compute_usage_flags(
    cpt: DataFrame, scheduling_codes: DataFrame, ordering_codes: DataFrame
) -> DataFrame:
    """Compute is_scheduling, is_ordering and sch_activity for every code."""
    return (
        flag_matching(cpt, ordering_codes, "prs_id", "ordered")
        .join(scheduling_codes, "prs_id", "left")
        .select(
            "prs_id",
            yes_no_flag(all_not_null("sch_activity")).alias("is_scheduling"),
            yes_no_flag(col("ordered")).alias("is_ordering"),
            space_if_null("sch_activity").alias("sch_activity"),
        )
    )

"""The visit mart: appointments of real patients that took place.

Selection takes two steps. An appointment slip counts once any of its revisions qualifies, and
then all of the slip's current rows are staged, whatever their own status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, get, lit, struct, when

from martwright.functions.rules import all_of, first_match, all_not_null
from martwright.functions.text import normalize_text, is_one_of, like_any, null_if_blank
from martwright.functions.times import (
    format_compact_date,
    to_calendar_date,
    format_duration,
    timestamp_ntz_lit,
)
from martwright.operators.frames import deduplicate_by_key
from martwright.operators.joins import flag_matching, semi_join
from martwright.settings import Facility, FacilityRule, FacilityRules, Site
from martwright.storage.store import repartition_by_key
from martwright.storage.tables import Table, partition_by_id

VISITS = Table(
    "visits",
    """pat_id1 bigint, appt_date date, sch_set_id bigint, appt_dttm timestamp_ntz, activity string,
    activity_desc string, sch_loc bigint, provider_id bigint, duration_hrmin string,
    sch_set_create_dttm timestamp_ntz, visit_key string, facility_name string, facility_id bigint,
    run_date timestamp_ntz""",
    partition=partition_by_id("sch_set_id"),
)


def is_captured(site: Site) -> Column:
    """True for an appointment whose status says that the visit took place."""
    return is_one_of("status", site.statuses.captured)


def is_missing_status() -> Column:
    """True for an appointment whose outcome nobody recorded."""
    return null_if_blank(col("status")).isNull()


def build_outcome_conditions(site: Site) -> dict[str, Column]:
    """The ways an appointment can end, to be tested in this order."""
    return {
        "captured": is_captured(site),
        "no_shows": is_one_of("status", site.statuses.no_show),
        "cancelled": is_one_of("status", site.statuses.cancelled),
        "unstatused": is_missing_status(),
        "other_status": lit(True),
    }


def visit_key(day: Column) -> Column:
    """The key that all of a patient's appointments on one day share, such as '20210304-7'."""
    return concat(format_compact_date(day), lit("-"), col("pat_id1").cast("string"))


def _list_facilities(facilities: FacilityRules) -> list[Facility]:
    return [facilities.default, *(rule.facility for rule in facilities.rules)]


def facility_index(facilities: FacilityRules) -> Column:
    """A small number that stands for an appointment's facility, by the first rule that it meets."""

    def applies(rule: FacilityRule) -> Column:
        asked = {
            "dept": rule.dept,
            "location": rule.location,
            "activity": rule.activity,
        }
        return all_of(
            like_any(name, [value])
            for name, value in asked.items()
            if value is not None
        )

    number_of = _list_facilities(facilities).index
    return first_match(
        ((applies(rule), lit(number_of(rule.facility))) for rule in facilities.rules),
        lit(number_of(facilities.default)),
    )


def facility_columns(
    facilities: FacilityRules, number: Column | None = None
) -> list[Column]:
    """The facility_id and facility_name of an appointment, or of a given `facility_number`."""

    def described(facility: Facility) -> Column:
        return struct(
            lit(facility.id).cast("long").alias("id"), lit(facility.name).alias("name")
        )

    number = facility_index(facilities) if number is None else number
    chosen = get(array(*map(described, _list_facilities(facilities))), number)
    return [chosen["id"].alias("facility_id"), chosen["name"].alias("facility_name")]


def map_revisions_to_schedule_sets(schedule_rev: DataFrame) -> DataFrame:
    """The slip (sch_set_id) of every revision (sch_id) that has one, superseded or not."""
    return schedule_rev.where(all_not_null("sch_set_id")).select("sch_id", "sch_set_id")


def get_appointments_with_set_id(
    vw_schedule: DataFrame, schedule_rev: DataFrame
) -> DataFrame:
    """Each appointment that has a slip, once, with its sch_set_id and its `day`."""
    on_slips = deduplicate_by_key(vw_schedule, "sch_id").join(
        map_revisions_to_schedule_sets(schedule_rev), "sch_id"
    )
    return on_slips.withColumn("day", to_calendar_date("app_dttm"))


def get_qualifying_appointments(
    vw_schedule: DataFrame,
    schedule_rev: DataFrame,
    real_patients: DataFrame,
    scheduling: DataFrame,
    site: Site,
) -> DataFrame:
    """The captured appointments that were booked for a real patient and a scheduling activity."""
    captured = vw_schedule.where(
        is_captured(site)
        & all_not_null("pat_id1")
        & (col("app_dttm") >= timestamp_ntz_lit(site.history_floor))
    ).select("sch_id", "app_dttm")
    booked = schedule_rev.where(all_not_null("sch_set_id")).join(
        scheduling,
        normalize_text("activity") == normalize_text("sch_activity"),
        "left_semi",
    )
    booked = semi_join(booked, real_patients, "pat_id1")
    pairs = deduplicate_by_key(captured, "sch_id").join(booked, "sch_id")
    return pairs.select("sch_set_id", "sch_id", "app_dttm")


def build_visit_rows(
    vw_schedule: DataFrame,
    schedule_rev: DataFrame,
    cpt: DataFrame,
    facilities: FacilityRules,
    arranged: bool = False,
) -> DataFrame:
    """The mart rows of the given revisions, `arranged` for storing if so asked.

    Several codes can share an activity; each different description gives a row of its own.
    Facility and duration go through the shuffles as numbers and are spelled out afterwards.
    """
    revisions = schedule_rev.select("sch_id", "sch_set_id", "create_dttm")
    descriptions = cpt.select(
        normalize_text("hsp_code").alias("activity_key"),
        null_if_blank(col("description")).alias("description"),
    )
    minutes = col("duration_time")
    rows = (
        deduplicate_by_key(
            vw_schedule.withColumn("facility", facility_index(facilities)), "sch_id"
        )
        .join(revisions, "sch_id")
        .join(descriptions, normalize_text("activity") == col("activity_key"), "left")
        .select(
            "pat_id1",
            "sch_set_id",
            col("app_dttm").alias("appt_dttm"),
            "activity",
            coalesce("description", null_if_blank(col("short_desc")), "activity").alias(
                "activity_desc"
            ),
            col("location_id").alias("sch_loc"),
            col("staff_id").alias("provider_id"),
            when(minutes >= 0, minutes).alias("duration_time"),
            col("create_dttm").alias("sch_set_create_dttm"),
            "facility",
        )
    )
    rows = (
        repartition_by_key(VISITS, rows, "sch_set_id") if arranged else rows
    ).distinct()
    day = to_calendar_date("appt_dttm")
    spelled = rows.select(
        "*", *facility_columns(facilities, col("facility"))
    ).withColumns(
        {
            "appt_date": day,
            "visit_key": visit_key(day),
            "duration_hrmin": format_duration(minutes),
        }
    )
    return spelled.select([name for name in VISITS.columns if name != "run_date"])


def filter_keyed_visits(visits: DataFrame) -> DataFrame:
    """The mart rows that have both a patient and a day, and so a visit key."""
    return visits.where(all_not_null("pat_id1", "appt_date"))


def get_visit_days(visits: DataFrame) -> DataFrame:
    """One row per patient and day seen: pat_id1, appt_date and visit_key."""
    days = filter_keyed_visits(visits).select("pat_id1", "appt_date").distinct()
    return days.withColumn("visit_key", visit_key(col("appt_date")))


def attach_same_day_visit(rows: DataFrame, visits: DataFrame, day: str) -> DataFrame:
    """Add the key of the patient's visit on the date in `day`, or null. No row is repeated."""
    days = filter_keyed_visits(visits).select("pat_id1", col("appt_date").alias(day))
    flagged = flag_matching(rows, days, ["pat_id1", day], "_seen")
    key = when(col("_seen"), visit_key(col(day)))
    return flagged.withColumn("visit_key", key).drop("_seen")


def is_radiation(facilities: FacilityRules) -> Column:
    """True for a mart row at a facility that delivers radiation."""
    return col("facility_id").isin(*facilities.radiation_ids)

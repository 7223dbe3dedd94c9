"""Edge-case tests for reports and data quality checks."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from martwright import Site, quality, reports
from martwright.reports.attendance import count_active_patients, measure_retention
from martwright.reports.radiation import find_courses
from martwright.reports.treatment import estimate_waiting_curve, mine_regimens
from tests.plain_clinic import (
    VISIT_TIME,
    make_appointment,
    charge,
    make_administration,
    make_patient,
)
from tests.support import make_df, collect_rows, collect_values

MONDAY = date(2021, 3, 1)
DOSES_SCHEMA = """pat_id1 bigint, rxa_set_id bigint, drug_generic_name string,
    adm_start_dttm timestamp_ntz, adm_end_dttm timestamp_ntz"""


def date_at_offset(days):
    return MONDAY + timedelta(days)


def make_radiation_visits(spark, *day_offsets):
    schema = "pat_id1 bigint, appt_date date, facility_id bigint"
    return make_df(
        spark, schema, [(7, date_at_offset(offset), 102) for offset in day_offsets]
    )


def test_course_counts_missed_weekdays_but_not_weekends(spark):
    courses_df = find_courses(make_radiation_visits(spark, 0, 1, 5, 7, 21, 36), Site())
    assert collect_rows(courses_df) == [
        (7, 1, date_at_offset(0), date_at_offset(21), 5, 14, 12),
        (7, 2, date_at_offset(36), date_at_offset(36), 1, 0, 0),
    ]


def test_patient_lapses_ninety_days_after_last_visit(spark):
    census_df = count_active_patients(make_radiation_visits(spark, 0, 90, 181))
    assert census_df.count() == 182
    assert collect_rows(census_df.where("became_active + lapsed > 0")) == [
        (date_at_offset(0), 1, 1, 1, 0),
        (date_at_offset(180), 0, 0, 0, 1),
        (date_at_offset(181), 1, 1, 1, 0),
    ]


def test_patient_who_skips_a_year_is_retained_but_not_seen(spark):
    retention_df = measure_retention(make_radiation_visits(spark, 0, 730))
    assert collect_rows(
        retention_df, "years_since", "seen_patients", "retained_patients"
    ) == [
        (0, 1, 1),
        (1, 0, 1),
        (2, 1, 1),
    ]


def test_censored_patients_leave_the_risk_set_without_lowering_the_survival_curve(
    spark,
):
    waits = [
        (MONDAY, 1, True),
        (MONDAY, 2, False),
        (MONDAY, 3, True),
        (MONDAY, 4, True),
    ]
    curve_df = estimate_waiting_curve(
        make_df(spark, "entry date, wait_days int, treated boolean", waits)
    )
    assert [row[-1] for row in collect_rows(curve_df)] == pytest.approx(
        [0.75, 0.75, 0.375, 0]
    )


@pytest.mark.parametrize(("baskets", "regimens"), [(1400, [["a", "b"]]), (1401, [])])
def test_regimen_requires_minimum_support_of_half_a_percent(spark, baskets, regimens):
    doses = [(n, n, "a", VISIT_TIME, None) for n in range(baskets)]
    doses += [(n, n, "b", VISIT_TIME, None) for n in range(7)]
    assert (
        collect_values(
            mine_regimens(make_df(spark, DOSES_SCHEMA, doses)), "ingredients"
        )
        == regimens
    )


def test_back_to_back_appointments_do_not_overlap(spark, delivery):
    start_times = [
        VISIT_TIME + timedelta(minutes=minutes) for minutes in (0, 30, 59, 60)
    ]
    source_dir = delivery(
        vw_schedule=[
            make_appointment(sch_id=n, app_dttm=t) for n, t in enumerate(start_times)
        ]
    )
    assert collect_rows(reports.location_peak_load(spark, source_dir)) == [
        (3, VISIT_TIME.date(), 4, 120, 2, start_times[2])
    ]


def test_duplicate_charges_ignore_modifier_order_and_treat_null_quantities_as_equal(
    spark, delivery
):
    charges = [
        charge(
            chg_id=1, days_units=None, modifier1="TC", modifier2="26", create_dttm=None
        ),
        charge(
            chg_id=2, days_units=None, modifier1="26", modifier3=" tc", modifier4="26"
        ),
        charge(chg_id=3, days_units=None, modifier1="26"),
        charge(chg_id=4, modifier1="TC", modifier2="26"),
    ]
    assert collect_rows(
        quality.duplicate_charges(spark, delivery(charge=charges * 2))
    ) == [(1, 2, 2)]


def test_dose_outliers_differ_from_the_median_by_more_than_a_factor_of_five(
    spark, delivery
):
    amounts = ["1.9999", "2", *["9"] * 8, *["11"] * 8, "50", "50.0001"]
    doses = [
        make_administration(rxa_set_id=n, adm_amount=Decimal(amount))
        for n, amount in enumerate(amounts)
    ]
    outliers_df = quality.dose_outliers(spark, delivery(pharm_adm=doses))
    assert collect_rows(outliers_df, "rxa_set_id", "median_amount", "direction") == [
        (0, 10.0, "low"),
        (19, 10.0, "high"),
    ]
    assert quality.dose_outliers(spark, delivery(pharm_adm=doses[1:] * 2)).isEmpty()


def test_identity_clusters_link_patients_only_by_valid_mrns(spark, delivery):
    mrns_by_patient = {1: ["10"], 2: ["10 ", "20"], 3: ["20", "x9"], 4: ["010", "x9"]}
    source_dir = delivery(
        patient=[
            make_patient(pat_id1=n, mrns=mrns) for n, mrns in mrns_by_patient.items()
        ]
    )
    assert collect_rows(quality.patient_identity_clusters(spark, source_dir)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
    ]

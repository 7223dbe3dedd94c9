"""Tests that run jobs on small inputs and compare against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from martwright.jobs import JOBS
from tests.plain_clinic import (
    VISIT_TIME,
    make_appointment,
    charge,
    make_administration,
    make_code,
    make_order,
    make_patient,
    make_minimal_tables,
    make_request,
    make_revision,
)
from tests.support import collect_rows

SEEN_DATE = VISIT_TIME.date()
ANTICANCER_SOURCES = {
    "drug": [
        {"drg_id": n, "generic_name": name, "drug_type": 9}
        for n, name in enumerate("abc", 1)
    ],
    "code_book": [
        *make_minimal_tables()["code_book"],
        {"entry_id": 9, "kind": "obs_def", "entry_text": "ANTICANCER "},
    ],
}


def timestamp_at_offset(days=0, hours=0):
    return VISIT_TIME + timedelta(days, hours=hours)


def make_slips_with_appointments(*overrides):
    """Build one slip and one appointment per dict of field overrides, with IDs starting at 1."""
    return {
        "schedule_rev": [
            make_revision(sch_id=n, sch_set_id=n) for n in range(1, len(overrides) + 1)
        ],
        "vw_schedule": [
            make_appointment(sch_id=n, **fields)
            for n, fields in enumerate(overrides, 1)
        ],
    }


@pytest.fixture
def run(spark, delivery):
    return lambda job_name, **tables: collect_rows(
        JOBS[job_name](spark, delivery(**tables))
    )


def test_main_diagnosis_is_chosen_by_day_count_not_charge_count(run):
    charges = [charge(chg_id=n) for n in (1, 2, 3)]
    charges += [
        charge(chg_id=n, tpg_id1=2, proc_dttm=timestamp_at_offset(n)) for n in (4, 5)
    ]
    patients = [make_patient(mrns=["1", "2"]), make_patient(pat_id1=8)]
    doses = [
        make_administration(),
        make_administration(adm_amount=Decimal(5)),
        make_administration(rxa_set_id=2, status_enum=1),
    ]
    assert run(
        "patient_summary", patient=patients, charge=charges * 2, pharm_adm=doses
    ) == [
        (7, SEEN_DATE, SEEN_DATE, 1, 5, 2, 1, 2),
        (8, None, None, 0, 0, 0, 0, None),
    ]


def test_link_repair_matches_within_one_day_and_breaks_ties_by_earliest(run):
    charges = [
        charge(chg_id=1),
        charge(chg_id=2, sch_id=0, proc_dttm=timestamp_at_offset(hours=1)),
        charge(chg_id=3, sch_id=99, proc_dttm=timestamp_at_offset(hours=26)),
        charge(chg_id=4, proc_dttm=timestamp_at_offset(hours=27)),
    ]
    assert run(
        "charge_link_repair",
        charge=charges,
        **make_slips_with_appointments({}, {"app_dttm": timestamp_at_offset(0, 2)})
    ) == [
        (2, "missing", 1, VISIT_TIME),
        (3, "dangling", 2, timestamp_at_offset(hours=2)),
        (4, "mismatch", None, None),
    ]


def test_unbilled_visits_are_classified_by_reason(run):
    charges = [
        charge(),
        charge(chg_id=2, sch_id=2, reviewed=None),
        charge(chg_id=3, sch_id=3, is_void=1),
    ]
    assert run(
        "unbilled_visits",
        charge=charges * 2,
        **make_slips_with_appointments({}, {}, {}, {})
    ) == [
        (2, SEEN_DATE, 1033, 1, 1, "pending"),
        (3, SEEN_DATE, 1033, 1, 0, "nothing_billable"),
        (4, SEEN_DATE, 1033, 0, 0, "no_charge"),
    ]


def test_responsible_provider_has_most_charges(run):
    charges = [
        charge(chg_id=n, staff_id=staff_id)
        for n, staff_id in enumerate([41, 40, 41, 40, None])
    ]
    assert run(
        "responsible_providers", charge=charges, **make_slips_with_appointments({}, {})
    ) == [
        (1, 4, 40, 0.5, True),
        (2, 0, None, None, None),
    ]


def test_patient_counts_as_new_only_in_first_month(run):
    assert run(
        "visit_volume_rollup",
        **make_slips_with_appointments({}, {}, {"app_dttm": timestamp_at_offset(31)})
    ) == [
        ("facility", 5, None, None, 3, 2, 1, 1),
        ("month", 5, 2021, 3, 2, 1, 1, 1),
        ("month", 5, 2021, 4, 1, 1, 1, 0),
        ("total", None, None, None, 3, 2, 1, 1),
        ("year", 5, 2021, None, 3, 2, 1, 1),
    ]


def test_top_diagnoses_rank_by_patient_count_and_compare_to_prior_year(run):
    diagnoses = [
        (7, 1, 2019),
        (7, 2, 2020),
        (7, 1, 2021),
        (8, 1, 2021),
        (8, 2, 2021),
        (8, 2, 2021),
    ]
    charges = [
        charge(
            chg_id=n,
            pat_id1=patient_id,
            tpg_id1=diagnosis_id,
            proc_dttm=timestamp_at_offset(n).replace(year=year),
        )
        for n, (patient_id, diagnosis_id, year) in enumerate(diagnoses)
    ]
    assert run(
        "top_diagnoses",
        patient=[make_patient(), make_patient(pat_id1=8)],
        charge=charges,
    ) == [
        (2019, 1, "TU1", 1, 1, 0),
        (2020, 1, "EN1", 1, 1, 0),
        (2021, 1, "TU1", 2, 1, 0),
        (2021, 2, "EN1", 1, 1, 1),
    ]


def test_drug_waste_is_identified_by_code_or_modifier(run):
    codes = [
        make_code(prs_id=1, hsp_code="j0001"),
        make_code(prs_id=2, hsp_code="J0001 JW"),
    ]
    charges = [
        charge(chg_id=1, prs_id=1, days_units=Decimal(6)),
        charge(chg_id=2, prs_id=1, modifier3="jw "),
        charge(chg_id=3, prs_id=2),
        charge(chg_id=4, prs_id=2, days_units=Decimal(-1)),
    ]
    assert run("drug_waste", cpt=codes, charge=charges * 2) == [
        ("J0001", 2021, 3, 6, 2, 0.25)
    ]


def test_corrected_dose_counts_once_in_cumulative_total(run):
    doses = [
        make_administration(),
        make_administration(adm_dttm=timestamp_at_offset(1), adm_amount=Decimal(4)),
        make_administration(rxa_set_id=2, adm_dttm=timestamp_at_offset(1)),
        make_administration(rxa_set_id=3, adm_dttm=timestamp_at_offset(2)),
    ]
    assert run("cumulative_doses", pharm_adm=doses, **ANTICANCER_SOURCES) == [
        (7, "a", "mg", timestamp_at_offset(1).date(), 14, 14, 1),
        (7, "a", "mg", timestamp_at_offset(2).date(), 10, 24, 2),
    ]


def test_line_of_therapy_ends_on_late_new_drug_or_long_gap(run):
    dose_schedule = [(0, 2), (28, 1), (29, 3), (29, 1), (119, 1), (210, 2)]
    doses = [
        make_administration(adm_dttm=timestamp_at_offset(days), adm_code=drug_id)
        for days, drug_id in dose_schedule
    ]
    assert run("lines_of_therapy", pharm_adm=doses * 2, **ANTICANCER_SOURCES) == [
        (7, 1, SEEN_DATE, timestamp_at_offset(28).date(), 2, ["a", "b"], "first"),
        (
            7,
            2,
            timestamp_at_offset(29).date(),
            timestamp_at_offset(119).date(),
            2,
            ["a", "c"],
            "new_drug",
        ),
        (
            7,
            3,
            timestamp_at_offset(210).date(),
            timestamp_at_offset(210).date(),
            1,
            ["b"],
            "gap",
        ),
    ]


def test_request_is_fulfilled_by_first_visit_within_180_days(run):
    requests = [
        make_request(obs_dttm=timestamp_at_offset(days)) for days in (-181, -180, 1)
    ]
    schedule_tables = make_slips_with_appointments(
        {},
        {"app_dttm": timestamp_at_offset(2), "status": "X"},
        {"app_dttm": timestamp_at_offset(5)},
    )
    assert run("order_wait_times", obs_req=requests * 2, **schedule_tables) == [
        (1, 1, timestamp_at_offset(-181), 7, None, None),
        (1, 1, timestamp_at_offset(-180), 7, 1, 180),
        (1, 1, timestamp_at_offset(1), 7, 3, 4),
    ]


def test_missing_diagnosis_is_filled_from_order_within_30_days(run):
    orders = [
        make_order(tpg_id=1),
        make_order(orc_set_id=2, tpg_id=2),
        make_order(orc_set_id=3, tpg_id=99),
    ]
    schedule_tables = make_slips_with_appointments(
        {}, {"app_dttm": timestamp_at_offset(30)}, {"app_dttm": timestamp_at_offset(31)}
    )
    assert run("diagnosis_gap_fill", clinical_orders=orders, **schedule_tables) == [
        ("20210403-7", 7, timestamp_at_offset(30).date(), 2, 2, "EN1", 30),
        ("20210404-7", 7, timestamp_at_offset(31).date(), None, None, None, None),
    ]


def test_version_zero_is_latest_order_revision(run):
    orders = [
        make_order(edit_dttm=timestamp_at_offset(2)),
        make_order(version=1, ord_provider=None),
        make_order(version=2, ord_provider=None, edit_dttm=timestamp_at_offset(1)),
    ]
    assert run("order_revision_history", clinical_orders=orders * 2) == [
        (1, 0, 3, timestamp_at_offset(2), None, True, 1, 42, True),
        (1, 1, 1, VISIT_TIME, timestamp_at_offset(1), False, 1, None, False),
        (
            1,
            2,
            2,
            timestamp_at_offset(1),
            timestamp_at_offset(2),
            False,
            1,
            None,
            False,
        ),
    ]


def test_grain_audit_reports_differing_columns(run):
    doses = [
        make_administration(),
        make_administration(),
        make_administration(adm_amount=None, status_enum=2),
    ]
    assert run(
        "mart_grain_audit",
        patient=[make_patient(mrns=["1", "2", "3"])],
        pharm_adm=doses,
    ) == [
        ("drugs", 1, 2, ["adm_amount", "adm_status"]),
        ("patients", 7, 3, ["mrn"]),
    ]


def test_foreign_keys_are_counted_as_null_zero_matched_or_orphaned(run):
    charges = [
        charge(chg_id=n, pat_id1=patient_id)
        for n, patient_id in enumerate([None, 0, 0, 7, 7, 7, 8])
    ]
    result = run("source_reference_check", charge=charges, patient=[make_patient()] * 2)
    assert len(result) == 16 and ("charge", "pat_id1", 7, 1, 2, 3, 1) in result


def test_column_profile_counts_raw_and_normalized_values(run):
    schedule_tables = make_slips_with_appointments(
        *({"status": status} for status in ("F", "F", "f ", " ", None))
    )
    result = run("source_column_profile", **schedule_tables)
    assert ("vw_schedule", "status", 5, 1, 3, 2, 1, 2) in result
    assert ("vw_schedule", "sch_id", 5, 0, 5, 1, None, None) in result


def test_charge_is_excluded_for_first_matching_reason(run):
    invalid_overrides = [
        {"proc_dttm": None, "pat_id1": 99},
        {"pat_id1": 99, "reviewed": 0},
        {"reviewed": None, "is_void": 1},
        {"is_void": None, "prof_esi": 0},
        {"prof_esi": 0, "prs_id": 99},
        {"prs_id": 99},
    ]
    charges = [
        charge(chg_id=n, **fields)
        for n, fields in enumerate([*invalid_overrides, {}, {}, {}], 1)
    ]
    assert run("charge_exclusion_funnel", charge=charges * 2) == [
        (None, "out_of_range", 1, 1.0),
        (2021, "invalid_patient", 1, 0.125),
        (2021, "not_billable", 1, 0.125),
        (2021, "staged", 3, 0.375),
        (2021, "unexported", 1, 0.125),
        (2021, "unreviewed", 1, 0.125),
        (2021, "void", 1, 0.125),
    ]


def test_drug_days_without_visit_are_classified_by_reason(run):
    doses = [
        make_administration(rxa_set_id=n + 1, adm_dttm=timestamp_at_offset(n))
        for n in range(5)
    ]
    statuses = [(0, "F"), (2, "b "), (2, None), (3, " "), (4, "N")]
    schedule_tables = make_slips_with_appointments(
        *(
            {"app_dttm": timestamp_at_offset(days), "status": status}
            for days, status in statuses
        )
    )
    assert run("drugs_without_visit", pharm_adm=doses * 2, **schedule_tables) == [
        (7, timestamp_at_offset(1).date(), 1, 0, "no_appointment"),
        (7, timestamp_at_offset(2).date(), 1, 2, "break"),
        (7, timestamp_at_offset(3).date(), 1, 1, "unstatused"),
        (7, timestamp_at_offset(4).date(), 1, 1, "not_attended"),
    ]


def test_future_dated_dose_advances_high_water_mark_past_other_doses(run):
    doses = [
        make_administration(rxa_set_id=n, adm_dttm=timestamp_at_offset(days))
        for n, days in enumerate([0, -3, -63, 1], 2)
    ]
    assert run(
        "high_water_mark_losses",
        pharm_adm=[make_administration(create_dttm=timestamp_at_offset(-90)), *doses],
    ) == [
        (2, VISIT_TIME, VISIT_TIME, "tie", 0),
        (3, timestamp_at_offset(-3), VISIT_TIME, "future_mark", 3),
        (4, timestamp_at_offset(-63), VISIT_TIME, "late", 63),
    ]


def test_slip_with_multiple_statuses_or_dates_is_flagged_as_reused(run):
    history = [(1, "f, F ,"), (2, "n"), (2, "F"), (3, None), (3, None)]
    revisions = [
        make_revision(sch_id=n, sch_set_id=slip_id, status_hist=statuses)
        for n, (slip_id, statuses) in enumerate(history, 1)
    ]
    appointments = [
        make_appointment(),
        make_appointment(sch_id=4),
        make_appointment(sch_id=5, app_dttm=timestamp_at_offset(1)),
    ]
    assert run(
        "reused_appointment_slips", schedule_rev=revisions, vw_schedule=appointments
    ) == [
        (2, 2, ["F", "N"], 0, None, None),
        (3, 2, [], 2, SEEN_DATE, timestamp_at_offset(1).date()),
    ]


def test_code_usage_ignores_blanks_when_counting_shared_activities(run):
    codes = [
        make_code(prs_id=n, hsp_code=name)
        for n, name in enumerate(["V1", "v1 ", " ", " "], 1)
    ]
    usage_tables = {
        "charge": [charge(proc_dttm=timestamp_at_offset(3), is_void=1)] * 2,
        "obs_req": [make_request()] * 2,
        "pharm_adm": [make_administration(prs_id=3, adm_dttm=timestamp_at_offset(1))],
    }
    assert run("code_usage", cpt=codes, **usage_tables) == [
        (1, 1, 0, 1, 0, SEEN_DATE, 1),
        (2, 1, 1, 0, 0, timestamp_at_offset(3).date(), 1),
        (3, 0, 0, 0, 1, timestamp_at_offset(1).date(), 0),
        (4, 0, 0, 0, 0, None, 0),
    ]


def test_unmapped_drugs_are_ranked_by_administration_count(run):
    drugs = [*make_minimal_tables()["drug"], {"drg_id": 2, "drug_label": "Beta 5"}]
    doses = [
        make_administration(rxa_set_id=n, adm_code=drug_id)
        for n, drug_id in enumerate([2, 2, 99, 1], 1)
    ]
    assert run("unmapped_drugs", drug=drugs, pharm_adm=doses * 2) == [
        (1, "no_mapping", 1, 1, 0.25, 2),
        (2, "no_med_id", 2, 1, 0.5, 1),
        (99, "unknown_drug", 1, 1, 0.25, 3),
    ]


def test_only_current_requests_with_matching_order_and_code_are_staged(run):
    valid_requests = [make_request(), make_request(obs_dttm=timestamp_at_offset(1))]
    excluded_requests = [
        make_request(version=1, obs_dttm=timestamp_at_offset(2)),
        make_request(prs_id=99),
        make_request(orc_set_id=2),
    ]
    assert run(
        "observation_orders_mart",
        obs_req=valid_requests * 2 + excluded_requests,
        **make_slips_with_appointments({}, {})
    ) == [
        (1, 1, VISIT_TIME, 7, 42, "V1", "Follow-up", "20210304-7"),
        (1, 1, timestamp_at_offset(1), 7, 42, "V1", "Follow-up", None),
    ]


def test_capture_lag_can_be_negative_and_is_late_only_above_30_days(run):
    charges = [
        charge(chg_id=n, create_dttm=timestamp_at_offset(days))
        for n, days in enumerate([-1, 2, 30, 31], 1)
    ]
    result = run("charge_capture_lag", charge=[*charges * 2, charge(is_void=1)])
    assert result == [(1, 2021, 4, 15.5, 2, 31, 0.25)]


def test_trailing_no_show_rate_spans_12_calendar_months(run):
    statuses = [
        (0, "F"),
        (0, "n "),
        (0, "X"),
        (0, " "),
        (0, "B"),
        (340, "O"),
        (365, "X"),
    ]
    schedule_tables = make_slips_with_appointments(
        *(
            {"app_dttm": timestamp_at_offset(days), "status": status}
            for days, status in statuses
        )
    )
    assert run("appointment_outcomes", **schedule_tables) == [
        ("MED", date(2021, 3, 1), 1, 1, 1, 1, 1, 0.5, 0.5),
        ("MED", date(2022, 2, 1), 1, 0, 0, 0, 0, 0.0, 1 / 3),
        ("MED", date(2022, 3, 1), 0, 0, 1, 0, 0, None, 0.0),
    ]


def test_chemoradiation_includes_doses_from_week_before_course_to_course_end(run):
    dose_schedule = enumerate([(-8, 1), (-7, 2), (10, 3), (11, 1)], 1)
    doses = [
        make_administration(
            rxa_set_id=n, adm_dttm=timestamp_at_offset(days), adm_code=drug_id
        )
        for n, (days, drug_id) in dose_schedule
    ]
    schedule_tables = make_slips_with_appointments(
        {"dept": "RAD"}, {"dept": "RAD", "app_dttm": timestamp_at_offset(10)}
    )
    assert run(
        "chemoradiation_cohort",
        pharm_adm=doses,
        **schedule_tables,
        **ANTICANCER_SOURCES
    ) == [(7, 1, SEEN_DATE, timestamp_at_offset(-7).date(), 2, 2, ["b", "c"])]


def test_diagnosis_pair_lift_uses_distinct_patient_counts(run):
    diagnoses_by_patient = {7: (1, 2), 8: (2, 1), 9: (1, 2), 10: (1, 1), 11: (2, None)}
    patients = [make_patient(pat_id1=n) for n in diagnoses_by_patient]
    charges = [
        charge(chg_id=n, pat_id1=n, tpg_id1=a, tpg_id2=b)
        for n, (a, b) in diagnoses_by_patient.items()
    ]
    assert run("diagnosis_pairs", patient=patients, charge=charges * 2) == [
        (1, 2, 3, 4, 4, 15 / 16)
    ]


def test_consecutive_visits_with_same_provider_are_not_handoffs(run):
    overrides = (
        {"app_dttm": timestamp_at_offset(n), "staff_id": staff_id}
        for n, staff_id in enumerate([40, 41, 41, 40])
    )
    expected_rank = pytest.approx(0.5)
    assert run("provider_handoff_rank", **make_slips_with_appointments(*overrides)) == [
        (40, 1, 1, expected_rank),
        (41, 1, 1, expected_rank),
    ]


def test_last_names_match_within_one_edit_and_transposition_counts_as_two(run):
    patients = [
        make_patient(),
        make_patient(pat_id1=8, last_name=" river", mrns=["500002"]),
        make_patient(pat_id1=9, last_name="RIVERS"),
        make_patient(pat_id1=10, last_name="RIVRE"),
    ]
    result = run("duplicate_patient_candidates", patient=patients)
    assert result == [(7, 8, 0, False), (7, 9, 1, True), (8, 9, 1, False)]

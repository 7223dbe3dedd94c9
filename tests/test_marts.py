"""Tests for the business rules applied by each mart."""

from datetime import date

from martwright import Options, Site, plans
from martwright.marts.codes import CODES
from martwright.settings import Facility, FacilityRule, FacilityRules, PatientRules
from tests.plain_clinic import (
    BILLING_CODE,
    VISIT_CODE,
    make_appointment,
    charge,
    make_administration,
    make_code,
    make_order,
    make_patient,
    make_request,
    make_revision,
)
from tests.support import at, collect_rows, collect_values


def test_deny_rules(clinic):
    cases = [
        (make_patient(), "Y"),
        (make_patient(last_name="demo", first_name="person "), "N"),
        (make_patient(last_name="CONTEST"), "N"),
        (make_patient(last_name="Daily-QA"), "N"),
        (make_patient(first_name="Test"), "N"),
        (make_patient(first_name="Test", middle_name="B"), "Y"),
        (make_patient(mrns=["4242 "]), "N"),
        (make_patient(mrns=["04242"]), "Y"),
        (make_patient(mrns=["50k1"]), "N"),
        (make_patient(mrns=["50-é1"]), "Y"),
        (make_patient(mrns=[""]), "N"),
        (make_patient(mrns=["  "]), "N"),
        (make_patient(mrns=[None]), "Y"),
        (make_patient(mrns=[]), "Y"),
        (make_patient(mrns=None), "Y"),
    ]
    workspace = clinic(
        patient=[row | {"pat_id1": n} for n, (row, _) in enumerate(cases, 1)]
    )
    assert collect_rows(workspace.patients, "pat_id1", "is_valid") == [
        (n, flag) for n, (_, flag) in enumerate(cases, 1)
    ]


def test_patients_have_one_row_per_mrn_and_formatted_names(clinic):
    workspace = clinic(
        patient=[
            make_patient(
                last_name=" van Oak ", middle_name=" émile", mrns=["1", "x1", "1"]
            ),
            make_patient(pat_id1=None, last_name=None, first_name=None),
        ]
    )
    assert collect_rows(workspace.patients.drop("run_date")) == [
        (0, "500001", ", ", "N"),
        (7, "1", "van Oak, ANA é.", "Y"),
        (7, "x1", "van Oak, ANA é.", "N"),
    ]


def test_rule_lists_can_be_empty(spark, delivery):
    site = Site(patients=PatientRules(ids=(), names=(), name_patterns=(), mrns=()))
    source_dir = delivery(
        patient=[make_patient(pat_id1=0, last_name="PHANTOM", mrns=["4242"])]
    )
    assert collect_values(
        plans.patients_mart(spark, source_dir, Options(site=site)), "is_valid"
    ) == ["Y"]


def test_code_flags(clinic):
    # Flags are in the order administrative, billing, drug, scheduling, ordering.
    cases = [
        ("70001 TC", "H1", "NYNNN", [1]),
        ("", "J0001", "NNYNN", [2]),
        ("", "J0009 jw", "NNYNN", [0]),
        ("", "J0009 JW ", "NNNNN", [0]),
        ("70001", "J0001", "NYYNN", [1, 2]),
        ("", "xold", "YNNNN", [0]),
        (None, "xold2", "NNNYN", [0]),
        ("CLINICVISIT", "V7", "NNNYN", [0]),
        ("Admin", "A1", "YNNNN", [0]),
        ("70001", "BREAKROOM", "YNNNY", [1]),
        ("?", "H2", "NNNNY", [3]),
        ("misc", "H3", "NNNNN", [0]),
    ]
    codes_df = clinic(
        cpt=[
            make_code(prs_id=n, cpt_code=cpt, hsp_code=hsp)
            for n, (cpt, hsp, *_) in enumerate(cases)
        ],
        vw_schedule=[
            make_appointment(activity="XOLD2 "),
            make_appointment(sch_id=2, activity="A1"),
        ],
        obs_req=[
            make_request(prs_id=9),
            make_request(prs_id=10),
            make_request(prs_id=11, version=1),
        ],
    ).mart(CODES)
    flags_expr = (
        "concat(is_administrative, is_billing, is_drug, is_scheduling, is_ordering)"
    )
    assert collect_rows(codes_df.selectExpr("prs_id", flags_expr, "proc_key")) == [
        (n, expected, key)
        for n, (_, _, expected, keys) in enumerate(cases)
        for key in keys
    ]
    assert collect_rows(
        codes_df.where("proc_key = 3"), "proc_cd", "proc_name", "drg_id"
    ) == [(" ", " ", 0)]


def test_billing_and_hcpcs_codes_return_only_their_own_procedure_match(spark, delivery):
    dual_code = make_code(prs_id=1, cpt_code="70001", hsp_code="J0001")
    source_dir = delivery(
        cpt=[dual_code, make_code(prs_id=2, cpt_code="", hsp_code="J0009 JW")]
    )
    columns = ["prs_id", "proc_key", "proc_name"]
    assert collect_rows(plans.billing_codes(spark, source_dir), *columns) == [
        (1, 1, "SCAN")
    ]
    hcpcs_rows = collect_rows(plans.hcpcs_codes(spark, source_dir), *columns)
    assert hcpcs_rows == [(1, 2, "INJECTION"), (2, None, None)]


def test_visits_include_only_eligible_schedule_sets(clinic):
    appointment_overrides = {
        1: {},
        2: {"app_dttm": at("2010-01-01")},
        3: {"status": "o "},
        4: {"app_dttm": at("2009-12-31 23:59:59")},
        5: {"status": "N"},
        6: {"status": " F"},
        7: {"pat_id1": None},
        8: {},
        9: {},
    }
    revision_overrides = {8: {"pat_id1": 99}, 9: {"activity": "unknown"}}
    workspace = clinic(
        vw_schedule=[
            make_appointment(sch_id=n, **fields)
            for n, fields in appointment_overrides.items()
        ],
        schedule_rev=[
            make_revision(sch_id=n, sch_set_id=n, **revision_overrides.get(n, {}))
            for n in appointment_overrides
        ],
    )
    assert collect_rows(workspace.visits, "sch_set_id", "visit_key") == [
        (1, "20210304-7"),
        (2, "20100101-7"),
        (3, "20210304-7"),
    ]


def test_visits_include_all_rows_of_an_eligible_schedule_set(clinic):
    workspace = clinic(
        vw_schedule=[
            make_appointment(),
            make_appointment(sch_id=2, status="X", app_dttm=None),
        ],
        schedule_rev=[make_revision(), make_revision(sch_id=2)],
    )
    assert collect_values(workspace.visits, "visit_key") == [None, "20210304-7"]


def test_activity_descriptions(clinic):
    workspace = clinic(
        cpt=[
            make_code(),
            make_code(prs_id=2, hsp_code="v1 ", description=" "),
            make_code(prs_id=3),
        ],
        vw_schedule=[make_appointment(), make_appointment(sch_id=2, short_desc="")],
        schedule_rev=[make_revision(), make_revision(sch_id=2, sch_set_id=20)],
    )
    assert collect_rows(workspace.visits, "sch_set_id", "activity_desc") == [
        (10, "Follow-up"),
        (10, "Seen"),
        (20, "Follow-up"),
        (20, "V1"),
    ]


def test_facility_rules(spark, delivery):
    source_dir = delivery(
        vw_schedule=[
            make_appointment(sch_id=1, location="north "),
            make_appointment(sch_id=2, dept="rad", activity="v7"),
            make_appointment(sch_id=3, dept="RAD", activity=""),
            make_appointment(sch_id=4, dept="RAD", activity=None),
        ]
    )
    facilities_df = plans.appointment_facilities(spark, source_dir)
    assert collect_rows(facilities_df, "sch_id", "facility_id") == [
        (1, 77),
        (2, 89),
        (3, 102),
        (4, 5),
    ]

    custom_rules = FacilityRules(
        (FacilityRule(Facility(2, "Annex"), dept="RAD"),), Facility(1, "House")
    )
    facilities_df = plans.appointment_facilities(
        spark, source_dir, Options(site=Site(facilities=custom_rules))
    )
    assert collect_rows(facilities_df, "sch_id", "facility_id") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
    ]


def test_charges_are_filtered_and_deduplicated(clinic):
    variants = [
        {},
        {"prof_esi": None, "tech_esi": 1},
        {"prof_esi": 0},
        {"reviewed": None},
        {"is_void": 1},
        {"is_void": None},
        {"prs_id": VISIT_CODE},
        {"prs_id": 999},
        {"pat_id1": 99},
    ]
    workspace = clinic(
        patient=[make_patient(mrns=["1", "2"])],
        charge=[charge(chg_id=n, **overrides) for n, overrides in enumerate(variants)]
        * 2,
    )
    assert collect_values(workspace.charges, "chg_id") == [0, 1]


def test_charges_join_to_visits_or_use_fallback_keys(clinic):
    workspace = clinic(
        schedule_rev=[
            make_revision(),
            make_revision(sch_id=2),
            make_revision(sch_id=3, sch_set_id=30),
        ],
        charge=[
            charge(chg_id=1, sch_id=2),
            charge(chg_id=2, sch_id=3),
            charge(chg_id=3, sch_id=None),
            charge(chg_id=4, sch_id=0, create_dttm=None),
        ],
    )
    assert collect_rows(
        workspace.charges, "chg_id", "sch_set_id", "visit_key", "activity"
    ) == [
        (1, 10, "20210304-7", "V1"),
        (2, 30, "20210306-2-7", None),
        (3, 0, "20210306-3-7", None),
        (4, 0, "-4-7", None),
    ]
    assert set(collect_values(workspace.charges, "appt_date")) == {date(2021, 3, 4)}


def test_diagnosis_code_lookup(clinic):
    workspace = clinic(charge=[charge(tpg_id1=2, tpg_id2=999, tpg_id3=1, tpg_id4=2)])
    diagnosis_columns = [f"diag_code_{n}" for n in (1, 2, 3, 4)]
    assert collect_rows(workspace.charges, *diagnosis_columns) == [
        ("EN1", None, "TU1", "EN1")
    ]
    assert collect_rows(workspace.diagnoses, "tpg_id", "diag_desc") == [
        (1, "Tumour"),
        (2, "Pain"),
    ]


def test_dose_labels_and_exclusions(clinic):
    variants = [
        {"status_enum": 8},
        {"adm_code": 0, "prs_id": BILLING_CODE},
        {"adm_code": 0, "prs_id": 999},
        {"adm_code": 77},
        *({"status_enum": status} for status in (1, 4, 7, None)),
        *({"adm_code": drug} for drug in (929, None)),
        *({"adm_dttm": time} for time in (None, at("2010-01-01"))),
    ]
    workspace = clinic(
        pharm_adm=[
            make_administration(rxa_set_id=n, **row) for n, row in enumerate(variants)
        ]
    )
    assert collect_rows(
        workspace.drugs, "rxa_set_id", "drug_label", "drug_generic_name", "adm_status"
    ) == [
        (0, "Alpha 10", "alpha", "other"),
        (1, "Scan", "", "Complete"),
        (2, " ", "", "Complete"),
        (3, None, "", "Complete"),
    ]


def test_doses_join_to_orders_visits_and_rxnorm_codes(clinic):
    workspace = clinic(
        vw_schedule=[
            make_appointment(),
            make_appointment(sch_id=2, app_dttm=at("2021-03-04 15:00")),
        ],
        schedule_rev=[make_revision(), make_revision(sch_id=2, sch_set_id=20)],
        clinical_orders=[
            make_order(),
            make_order(),
            make_order(orc_set_id=2, version=1),
        ],
        pharm_adm=[
            make_administration(),
            make_administration(rxa_set_id=2, orc_set_id=2, pat_id1=99),
        ],
        drug_code_mapping=[
            {"med_id": 5, "code_set": 1, "best_match": best_match, "code_value": value}
            for best_match, value in [
                (1, "10"),
                (1, "9"),
                (1, None),
                (0, "99"),
                (None, "999"),
            ]
        ],
    )
    columns = ["rxa_set_id", "ordering_provider_id", "visit_key", "rxnorm_code_value"]
    assert collect_rows(workspace.drugs, *columns) == [
        (1, 42, "20210304-7", "9"),
        (2, None, None, "9"),
    ]

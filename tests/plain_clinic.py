"""Row factories with valid defaults that tests can override. All data is fictional."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from tests.support import at

VISIT_TIME = at("2021-03-04 10:00")
VISIT_CODE, BILLING_CODE = 1, 2


def _row_factory(**defaults: object) -> Callable[..., dict]:
    return lambda **overrides: defaults | overrides


make_patient = _row_factory(
    pat_id1=7, last_name="RIVER", first_name="ANA", mrns=["500001"]
)
make_revision = _row_factory(
    sch_id=1, sch_set_id=10, pat_id1=7, activity="V1", create_dttm=at("2021-02-01")
)
make_appointment = _row_factory(
    sch_id=1,
    pat_id1=7,
    app_dttm=VISIT_TIME,
    activity="V1",
    short_desc="Seen",
    location_id=3,
    location="Main",
    dept="MED",
    staff_id=40,
    duration_time=30,
    status="F",
)
charge = _row_factory(
    chg_id=55,
    pat_id1=7,
    sch_id=1,
    prs_id=BILLING_CODE,
    proc_dttm=VISIT_TIME,
    create_dttm=at("2021-03-06"),
    reviewed=1,
    is_void=0,
    prof_esi=1,
    tech_esi=0,
    days_units=Decimal(1),
    staff_id=41,
    rend_fac_id=1,
    tpg_id1=1,
)
make_administration = _row_factory(
    rxa_set_id=1,
    orc_set_id=1,
    pat_id1=7,
    adm_dttm=VISIT_TIME,
    adm_code=1,
    adm_amount=Decimal(10),
    adm_units=2,
    status_enum=3,
    create_dttm=VISIT_TIME,
)
make_order = _row_factory(
    orc_set_id=1,
    version=0,
    order_type=1,
    ord_provider=42,
    pat_id1=7,
    edit_dttm=VISIT_TIME,
)
make_request = _row_factory(
    orc_set_id=1, prs_id=VISIT_CODE, version=0, obs_dttm=VISIT_TIME
)
make_code = _row_factory(
    prs_id=VISIT_CODE, cpt_code="clinicvisit", hsp_code="V1", description="Follow-up"
)
result = _row_factory(
    obx_set_id=1,
    version=0,
    pat_id1=7,
    obs_dttm=VISIT_TIME,
    obd_id=2,
    obs_value="70",
    is_void=0,
)


def make_concept(
    concept_id: int, name: str, standard: bool = True, **links: list[int]
) -> dict:
    """Build a concept row from a "vocabulary:code" name and links such as `is_a=[3, 4]`."""
    vocabulary, _, concept_code = name.partition(":")
    return {
        "concept_id": concept_id,
        "vocabulary_id": vocabulary,
        "concept_code": concept_code,
        "standard_concept": "S" if standard else None,
        "links": [
            {
                "target_id": target_id,
                "relationship_id": relationship.replace("_", " ").capitalize(),
            }
            for relationship, target_ids in links.items()
            for target_id in target_ids
        ],
    }


def make_minimal_tables() -> dict[str, list[dict]]:
    """Build source tables for one patient with one visit, charge, order and drug administration."""
    return {
        "patient": [make_patient()],
        "schedule_rev": [make_revision()],
        "vw_schedule": [make_appointment()],
        "charge": [charge()],
        "pharm_adm": [make_administration()],
        "clinical_orders": [make_order()],
        "cpt": [
            make_code(),
            make_code(
                prs_id=BILLING_CODE, cpt_code="70001", hsp_code="H1", description="Scan"
            ),
        ],
        "proc_dim": [
            {"proc_key": 1, "proc_cd": "70001", "proc_name": "SCAN"},
            {"proc_key": 2, "proc_cd": "J0001", "proc_name": "INJECTION"},
            {"proc_key": 3, "proc_cd": "?", "proc_name": "UNKNOWN"},
        ],
        "drug": [
            {
                "drg_id": 1,
                "drug_label": "Alpha 10",
                "generic_name": "alpha",
                "med_id": 5,
            }
        ],
        "code_book": [
            {"entry_id": 1, "kind": "facility", "entry_text": "East Wing"},
            {
                "entry_id": 1,
                "kind": "topog",
                "diag_code": "TU1",
                "entry_text": "Tumour",
            },
            {"entry_id": 2, "kind": "topog", "diag_code": "EN1", "entry_text": "Pain"},
            {"entry_id": 2, "kind": "obs_def", "entry_text": "mg"},
        ],
    }

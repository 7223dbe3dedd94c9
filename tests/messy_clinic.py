"""A small synthetic source dataset full of edge cases. All data, including names, is fictional.

Values are drawn from small pools so that ties, duplicate keys, boundary values, nulls, zero IDs
and inconsistent spellings occur together. The data is skewed: one patient has about a third of
the rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

PATIENT_IDS = [*[7] * 8, *range(1, 13), 0, -3, 123456, 99]
ACTIVITIES = ["V7", "v7 ", "V8", "v8", " V8", "INF", "HUDDLE", "", "  ", "unknown"]
DIAGNOSIS_IDS = [1, 1, 2, 3, 4, 5, 6, 7, 8, 0, 900]
LABELS = ["", "Anticancer", "ANTICANCER ", "mg", "mg", "MG", None]
AMOUNTS = [
    Decimal(text) for text in ("10", "10", "10", "2", "1.9999", "50", "50.0001", "0")
]
DAY_OFFSETS = (0, 1, 7, 8, 14, 15, 29, 30, 31, 61, 151, 180)
DAYS = [
    datetime(2009, 12, 31),
    datetime(2010, 1, 1),
    *(datetime(2020, 12, 1) + timedelta(n) for n in DAY_OFFSETS),
    datetime(2022, 3, 13),
    datetime(2023, 12, 31),
    datetime(2024, 1, 1),
]
TIMES = [timedelta(hours=h) for h in (0, 0, 2, 2.5, 4)] + [
    timedelta(hours=4, microseconds=1)
]
BIRTH_DATES = [datetime(1901, 5, 6, 23), datetime(1980, 2, 29), datetime(2031, 1, 1)]
RESULTS = [
    "7",
    " -0.25 ",
    "1.",
    ".5",
    "+1",
    "1e3",
    "1.23456",
    "9" * 14,
    "9" * 15,
    "7\n",
    "٧",
    "",
]
CODES = {
    "CPT": ["70001", "70002 ", "7003"],
    "Diagnosis": ["TU1", "tu2", "EN1", " "],
    "RxNorm": ["9", "10", "A"],
    "CVX": ["9", "b"],
    "Local": ["0", "1", "77"],
    "Supply": ["4", "500"],
    "Ingredient": ["Alpha", "BÉTA"],
    "Assessment": ["1", "2", "40"],
    "Gender": ["F", "M"],
}


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all source tables, enforcing only the schemas' key and duplicate constraints."""
    rng = random.Random(seed)

    def pick(*values: object) -> object:
        return None if rng.random() < 0.06 else rng.choice(values)

    def random_time() -> datetime | None:
        return pick(rng.choice(DAYS) + rng.choice(TIMES))

    def offset_time(start: datetime | None, *hours: float) -> datetime | None:
        return (
            pick(start + timedelta(hours=rng.choice(hours))) if start else random_time()
        )

    def pick_biased(common: object, rare: object) -> object:
        return common if rng.random() < 0.8 else rare

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        return rows

    patient = [
        {
            "pat_id1": pick(pat_id1),
            "last_name": pick(
                *(
                    "RIVER",
                    " river ",
                    "RIVERS",
                    "RIVÉR",
                    "RIVE",
                    "RIV𝔈R",
                    "RVIER",
                    "R",
                    "S",
                    "",
                ),
                *("Demo", "Training", "CONTEST", "Daily-QA"),
            ),
            "first_name": pick("ANA", "ana ", "ANA", "Person", " "),
            "middle_name": pick("", " ", "", " émile"),
            "mrns": pick(
                [
                    pick(
                        "1",
                        "1 ",
                        "01",
                        "2",
                        "3",
                        "4",
                        "5",
                        "6",
                        "4242 ",
                        "5k",
                        " ",
                        "é",
                    )
                    for _ in mrn_range
                ]
            ),
        }
        for pat_id1 in [*range(13), *range(1, 9), -3, 123456]
        for mrn_range in [range(rng.randrange(3))]
    ] + [{"pat_id1": 7, "last_name": "WALK-IN", "first_name": "DESK"}]

    code_pairs = [
        *(
            ("clinicvisit", "V7"),
            ("Consult ", "v7"),
            ("misc", "V8"),
            ("infusion", None),
        ),
        *(
            ("70001", "INF"),
            ("70001 TC", "J0001"),
            ("70002", "j0001 jw"),
            ("7003 ", "H1"),
        ),
        *(("", "J0009JW "), (" ", "Z1JW"), ("", "xold"), (None, "xold2"), ("x", "A1")),
        *(
            ("X991", "A2"),
            ("70002", "HUDDLE"),
            ("admin ", "V8"),
            ("?", "H2"),
            ("lab", ""),
        ),
    ]
    cpt = [
        {
            "prs_id": prs_id,
            "cpt_code": cpt_code,
            "hsp_code": hsp_code,
            "drg_id": pick(1, None),
            "description": pick("Check", "check", "Check ", "Überblick", "", "  "),
        }
        for prs_id, (cpt_code, hsp_code) in [
            *enumerate(code_pairs),
            (10891, ("70001", "H3")),
        ]
    ]
    proc_dim = [
        {
            "proc_key": proc_key,
            "proc_cd": code,
            "proc_name": pick("Scan", "Infusion"),
            "proc_cat": pick("Imaging", ""),
            "proc_group_cat": pick("A", "B"),
        }
        for proc_key, code in enumerate(
            [
                "70001",
                "70001 ",
                "70002",
                "7003",
                "j0001",
                "? ",
                "",
                None,
                "misc",
                " 70001",
            ]
        )
    ]
    code_book = [
        {"entry_id": entry_id, "kind": kind, "diag_code": code, "entry_text": text}
        for entry_id in range(9)
        for kind, code, text in (
            ("facility", None, pick("East", "West", "")),
            (
                "topog",
                pick("TU1", "tu1 ", "TU2", "EN1", "EN2", " "),
                pick("Tumour", "Pain", ""),
            ),
            ("obs_def", None, LABELS[entry_id % len(LABELS)]),
        )
    ]

    schedule_rev = [
        {
            "sch_id": sch_id,
            "sch_set_id": pick(pick_biased(sch_id // 2, rng.randrange(4))),
            "pat_id1": pick(*PATIENT_IDS),
            "activity": pick(*ACTIVITIES),
            "create_dttm": random_time(),
            "status_hist": pick("F", "f, ", " N ,F", ",,", "", "é,Z"),
        }
        for sch_id in range(240)
    ]
    vw_schedule = [
        {
            "sch_id": pick_biased(revision["sch_id"], revision["sch_id"] + 1000),
            "pat_id1": pick_biased(revision["pat_id1"], pick(*PATIENT_IDS)),
            "app_dttm": random_time(),
            "activity": pick_biased(revision["activity"], pick(*ACTIVITIES)),
            "short_desc": pick("Seen", "", " ", 'Note, "quoted"\nand more'),
            "location_id": pick(1, 2),
            "location": pick("North", "north ", " North", "Main"),
            "dept": pick("MED", "med ", "RAD", "rad", ""),
            "staff_id": pick(*range(6)),
            "duration_time": pick(0, -5, 1, 30, 120, 240, 1440, 1441, 6001),
            "status": pick("F", "F", "f ", "O", "o", " F", "N", "n", "X", "B", "", " "),
        }
        for revision in schedule_rev
    ]
    charge = [
        {
            "chg_id": chg_id,
            "pat_id1": pick_biased(appt["pat_id1"], pick(*PATIENT_IDS)),
            "sch_id": pick_biased(
                appt["sch_id"], pick(0, None, appt["sch_id"] ^ 1, 5000)
            ),
            "prs_id": pick(4, 4, 4, 5, 6, 7, 8, 9, 14, 10891, 500),
            "hsp_code": pick("J1", ""),
            "proc_dttm": pick_biased(
                appt["app_dttm"], offset_time(appt["app_dttm"], -24, 1, 24, 25)
            ),
            "create_dttm": offset_time(appt["app_dttm"], -25, -24, 0, 168, 169, 9000),
            "reviewed": pick_biased(1, pick(0, 1, 2)),
            "is_void": pick_biased(0, pick(0, 1, 2)),
            "prof_esi": pick(1, 1, 0),
            "tech_esi": pick(1, 0, 2),
            **{
                f"modifier{n}": pick_biased(None, pick("26", " jw", "JW ", ""))
                for n in range(1, 5)
            },
            "days_units": pick_biased(
                Decimal(1), pick(None, *map(Decimal, ("0", "-1", "2.5001")))
            ),
            "staff_id": pick(*range(4)),
            "rend_fac_id": pick(0, 1, 2, 50),
            **{
                f"tpg_id{n}": pick(*DIAGNOSIS_IDS, *[None] * 12 * (n - 1))
                for n in range(1, 5)
            },
        }
        for chg_id, appt in enumerate(rng.choices(vw_schedule, k=400))
    ]

    clinical_orders = [
        {
            "orc_set_id": orc_set_id,
            "version": version,
            "order_type": pick(1, 1, 1, 4),
            "ord_provider": pick(1, 1, 2, None),
            "pat_id1": pick(*PATIENT_IDS),
            "tpg_id": pick(*DIAGNOSIS_IDS),
            "edit_dttm": random_time(),
        }
        for orc_set_id in [*range(50), -(2**40), 2**62]
        for version in rng.sample([0, 1, 2, 10], rng.randint(1, 4))
    ]
    obs_req = [
        {
            "orc_set_id": pick(*range(55)),
            "prs_id": pick(0, 0, 1, 2, 3, 4, 14, 16, 17, 500),
            "version": pick(0, 0, 0, 1),
            "obs_dttm": random_time(),
        }
        for _ in range(200)
    ]
    pharm_adm = [
        {
            "rxa_set_id": pick_biased(index, rng.choice([1, 2, 3, 2**45])),
            "rxo_set_id": pick(1, 2),
            "orc_set_id": pick(*range(55)),
            "pat_id1": pick(*PATIENT_IDS),
            "adm_dttm": start,
            "adm_end_dttm": offset_time(start, -30, 0, 1, 24, 800),
            "adm_code": pick(1, 1, 1, 1, 2, 3, 4, 5, 0, 929, 77),
            "adm_amount": pick(*AMOUNTS),
            "adm_units": pick_biased(3, pick(4, 5, 6, 40)),
            "admin_route": pick(0, 3, 40),
            "status_enum": pick_biased(3, pick(*range(9))),
            "prs_id": pick(4, 500, None),
            "create_dttm": offset_time(start, -2000, 0, 1, 800),
        }
        for index in range(400)
        for start in [random_time()]
    ]
    drug = [
        {
            "drg_id": drg_id,
            "drug_label": pick("Label", ""),
            "generic_name": pick(name),
            "drug_type": pick(1, 1, 2, 3, 40),
            "med_id": pick(*range(6)),
        }
        for drg_id, name in enumerate(
            ["saline", "Alpha", " alpha ", "béta", "gamma", " "]
        )
    ]
    drug_code_mapping = [
        {
            "med_id": pick(*range(4)),
            "rm_id": pick(1, None),
            "code_set": pick(1, 2, 3),
            "code_value": pick("9", "10", "a", "B", "", None),
            "code_description": pick("text"),
            "best_match": pick(0, 1),
            "code_type": pick("PACK", "pack", None),
        }
        for _ in range(25)
    ]
    tables = {
        "patient": add_duplicates(patient),
        "schedule_rev": schedule_rev,
        "vw_schedule": add_duplicates(vw_schedule),
        "charge": add_duplicates(charge),
        "pharm_adm": add_duplicates(pharm_adm),
        "clinical_orders": add_duplicates(clinical_orders),
        "obs_req": add_duplicates(obs_req),
        "cpt": cpt,
        "proc_dim": proc_dim,
        "drug": drug,
        "drug_code_mapping": add_duplicates(drug_code_mapping),
        "code_book": code_book,
    }

    obs_result = [
        {
            "obx_set_id": obx_set_id,
            "version": version,
            "pat_id1": pick(*PATIENT_IDS),
            "obs_dttm": random_time(),
            "obd_id": pick(1, 2, 3, 40),
            "obs_value": pick(*RESULTS),
            "obs_units": pick(0, 3, 40),
            "is_void": pick_biased(0, pick(1, 2)),
            "orc_set_id": pick(0, 0, None, *range(9)),
            "staff_id": pick(*range(9)),
            "create_dttm": random_time(),
        }
        for obx_set_id in range(150)
        for version in rng.sample([0, 1, 2], 2)
    ]
    demographics = [
        {
            "demo_id": demo_id,
            "pat_id1": pick(*PATIENT_IDS),
            "birth_dttm": pick(*BIRTH_DATES),
            "sex": pick("F", "f ", " F", "M", ""),
            "edit_dttm": pick(*DAYS[:2], None),
        }
        for demo_id in range(30)
    ]
    staff = [
        {
            "staff_id": n,
            "last_name": pick("OAK", ""),
            "specialty": pick("A"),
            "fac_id": pick(1, 60),
        }
        for n in range(2, 7)
    ]
    concept_codes = [
        (vocabulary, code) for vocabulary, codes in CODES.items() for code in codes
    ] * 2
    concept = [
        {
            "concept_id": concept_id,
            "vocabulary_id": pick(vocabulary),
            "concept_code": pick(code),
            "domain_id": pick("Drug", "Condition"),
            "standard_concept": pick("S", "S", "C", "s", None),
            "invalid_reason": pick_biased(None, "D"),
            "links": pick(
                [
                    {
                        "target_id": pick(*range(len(concept_codes) + 3)),
                        "relationship_id": pick(
                            "Maps to", "Replaced by", "Is a", "Is a", "is a"
                        ),
                        "invalid_reason": pick_biased(None, "D"),
                    }
                    for _ in range(rng.randrange(7))
                ]
            ),
        }
        for concept_id, (vocabulary, code) in enumerate(concept_codes, 1)
    ]
    return tables | {
        "obs_result": add_duplicates(obs_result),
        "demographics": add_duplicates(demographics),
        "staff": staff,
        "concept": concept,
    }

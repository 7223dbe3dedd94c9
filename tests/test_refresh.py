"""Tests for incremental refreshes: new and existing rows, idempotency and failure recovery."""

import shutil
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from martwright import Options, Site, Store
from martwright.jobs import JOBS
from martwright.marts.charges import CHARGES
from martwright.marts.diagnoses import DIAGNOSES
from martwright.marts.drugs import DRUGS
from martwright.marts.listing import DELTAS, INCREMENTAL_MARTS, MARTS
from martwright.marts.patients import PATIENTS
from martwright.marts.visits import VISITS
from martwright.plans.refresh import refresh, refresh_all, get_table_stats
from martwright.plans.replays import visits_refresh
from martwright.settings import DrugRules
from martwright.storage.tables import SchemaError
from tests.plain_clinic import (
    make_appointment,
    charge,
    make_administration,
    make_order,
    make_patient,
    make_minimal_tables,
    make_revision,
)
from tests.support import at, collect_rows, collect_values

SECOND_DAY_SOURCES = {
    "schedule_rev": [make_revision(), make_revision(sch_id=2, sch_set_id=20)],
    "vw_schedule": [
        make_appointment(),
        make_appointment(sch_id=2, app_dttm=at("2011-01-01")),
    ],
    "charge": [charge(), charge(chg_id=56, sch_id=2, proc_dttm=at("2011-01-01"))],
}


def get_row_counts(store):
    return dict(collect_rows(get_table_stats(store), "table_name", "row_count"))


def test_loaded_visit_is_not_updated_and_late_arriving_visit_is_appended(clinic):
    refresh(clinic(), VISITS)
    updated_appointments = [
        row | {"staff_id": 99} for row in SECOND_DAY_SOURCES["vw_schedule"]
    ]
    workspace = clinic(**SECOND_DAY_SOURCES | {"vw_schedule": updated_appointments})
    refresh(workspace, VISITS)
    assert collect_rows(workspace.visits, "sch_set_id", "provider_id", "run_date") == [
        (10, 40, at("2024-01-01")),
        (20, 99, at("2024-01-02")),
    ]
    assert collect_values(workspace.store.read(VISITS.delta), "sch_set_id") == [20]


def test_loaded_charge_is_retained_with_its_fallback_key_when_voided(clinic):
    refresh(clinic(vw_schedule=[]), VISITS, CHARGES)
    workspace = clinic(charge=[charge(is_void=1)])
    refresh(workspace, VISITS, CHARGES)
    assert collect_rows(workspace.charges, "chg_id", "visit_key") == [
        (55, "20210306-55-7")
    ]
    assert workspace.store.read(CHARGES.delta).isEmpty()


def test_diagnosis_gets_visit_keys_only_in_the_run_that_first_loads_it(clinic, caplog):
    charges = [charge(chg_id=n, sch_id=None) for n in (1, 2, 3)]
    refresh(clinic(charge=charges[:2]), CHARGES, DIAGNOSES)
    workspace = clinic(charge=charges)
    with caplog.at_level("INFO", logger="martwright"):
        refresh(workspace, CHARGES, DIAGNOSES)
    assert collect_values(workspace.diagnoses, "visit_key") == [
        "20210306-1-7",
        "20210306-2-7",
    ]
    assert "diagnoses held 2 rows" in caplog.text


def test_diagnosis_is_backfilled_when_its_code_is_added_to_the_code_book(clinic):
    charges = [charge(tpg_id2=3)]
    for _ in range(2):
        refresh(clinic(charge=charges), CHARGES, DIAGNOSES)
    extended_code_book = [
        *make_minimal_tables()["code_book"],
        {"entry_id": 3, "kind": "topog"},
    ]
    workspace = clinic(charge=charges, code_book=extended_code_book)
    refresh(workspace, CHARGES, DIAGNOSES)
    assert collect_rows(workspace.diagnoses.selectExpr("tpg_id", "day(run_date)")) == [
        (1, 1),
        (3, 3),
    ]


def test_diagnoses_catch_up_on_several_charge_refreshes(clinic):
    refresh(clinic(), CHARGES, DIAGNOSES)
    refresh(clinic(charge=[charge(chg_id=56, tpg_id1=2)]), CHARGES)
    workspace = clinic(charge=[])
    refresh(workspace, CHARGES, DIAGNOSES)
    assert collect_values(workspace.store.read(DIAGNOSES.delta), "tpg_id") == [2]


@pytest.mark.parametrize(
    ("accept_late", "loaded"), [(False, [1, 11]), (True, [1, 9, 10, 11])]
)
def test_doses_at_or_before_the_watermark_load_only_if_late_doses_are_accepted(
    clinic, accept_late, loaded
):
    refresh(clinic(), DRUGS)
    new_doses = [
        make_administration(rxa_set_id=h, adm_dttm=at(f"2021-03-04 {h:02}:00"))
        for h in (9, 10, 11)
    ]
    site = Site(drugs=DrugRules(accept_late_doses=accept_late))
    workspace = clinic(pharm_adm=[make_administration(), *new_doses]).next_run(
        site=site
    )
    refresh(workspace, DRUGS)
    assert collect_values(workspace.drugs, "rxa_set_id") == loaded


def test_corrected_dose_is_appended_but_changed_lookups_do_not_reload_a_dose(clinic):
    site = Site(drugs=DrugRules(accept_late_doses=True))
    refresh(clinic(vw_schedule=[]).next_run(site=site), DRUGS)
    doses = [
        make_administration(),
        make_administration(adm_amount=Decimal(12)),
        make_administration(adm_units=None),
    ]
    for _ in range(2):
        workspace = clinic(
            pharm_adm=doses * 2, clinical_orders=[make_order(ord_provider=43)]
        )
        refresh(workspace := workspace.next_run(site=site), DRUGS)
        assert collect_rows(
            workspace.drugs, "adm_amount", "adm_units", "ordering_provider_id"
        ) == [
            (10, None, 43),
            (10, "mg", 42),
            (12, "mg", 43),
        ]


def test_single_mart_jobs_match_refresh_all(spark, clinic, delivery, tmp_path):
    refresh_all(first_run := clinic())
    visit_time = at("2022-05-05 09:00")
    new_patient_sources = {
        "patient": [make_patient(pat_id1=8)],
        "schedule_rev": [make_revision(sch_id=2, sch_set_id=20, pat_id1=8)],
        "vw_schedule": [make_appointment(sch_id=2, pat_id1=8, app_dttm=visit_time)],
        "charge": [charge(chg_id=56, sch_id=2, pat_id1=8, proc_dttm=visit_time)],
        "pharm_adm": [
            make_administration(rxa_set_id=2, pat_id1=8, adm_dttm=visit_time)
        ],
    }
    job_results = {}
    for mart in INCREMENTAL_MARTS:
        store_copy = shutil.copytree(first_run.store.root.path, tmp_path / mart.name)
        job_options = Options(str(store_copy), run_time=at("2024-01-02"))
        job_results[mart] = JOBS[f"{mart.name}_mart"](
            spark, delivery(**new_patient_sources), job_options
        )
    refresh_all(second_run := clinic(**new_patient_sources))
    for mart, df in job_results.items():
        assert collect_values(df, "visit_key") == ["20210304-7", "20220505-8"]
        assert collect_rows(df) == collect_rows(second_run.mart(mart))


def test_store_dir_requires_run_time():
    with pytest.raises(ValueError, match="run_time"):
        Options(store_dir="marts")


def test_patient_mart_is_stored_in_id_order(clinic):
    workspace = clinic(patient=[make_patient(pat_id1=n) for n in (9, 3, 12, 5)])
    refresh(workspace, PATIENTS)
    assert [row.pat_id1 for row in workspace.patients.collect()] == [3, 5, 9, 12]


def test_failed_run_resumes_on_retry_and_rerun_is_idempotent(spark, clinic, options):
    refresh_all(clinic())
    workspace = clinic(**SECOND_DAY_SOURCES)
    failing_col = when(col("chg_id") == 56, raise_error("disk lost")).otherwise("")
    failing_sources = workspace.sources.replacing(
        charge=workspace.sources.charge.withColumn("modifier1", failing_col)
    )
    with pytest.raises(Exception, match="disk lost"):
        refresh_all(workspace.next_run(failing_sources))
    partial_counts = get_row_counts(Store(spark, options.store_dir))
    assert (
        partial_counts["visits"],
        partial_counts["charges"],
        partial_counts["diagnoses"],
    ) == (2, 1, 1)

    retry = workspace.next_run()
    refresh_all(retry)
    committed_paths = {
        table.name: retry.store.paths(table.name) for table in MARTS + DELTAS
    }
    assert get_row_counts(retry.store) == partial_counts | {
        "charges": 2,
        "diagnoses": 2,
    }
    for delta in DELTAS:
        assert collect_values(retry.store.read(delta), "run_date") == [
            workspace.run_time
        ]

    rerun = workspace.next_run()
    refresh_all(rerun)
    assert {
        name: rerun.store.paths(name) for name in committed_paths
    } == committed_paths


def test_out_of_order_run_is_rejected(clinic):
    earlier_run, later_run = clinic(), clinic()
    refresh(later_run, PATIENTS)
    with pytest.raises(ValueError, match="cannot go back"):
        refresh(earlier_run.next_run(), PATIENTS)


def test_replay_rejects_non_empty_store(spark, clinic, delivery, options):
    refresh(clinic(), PATIENTS)
    with pytest.raises(ValueError, match="empty store"):
        visits_refresh(spark, delivery(), options)


def test_invalid_source_schema_fails_before_any_write(clinic, options):
    workspace = clinic()
    invalid_df = workspace.sources.drug.drop("med_id").withColumn(
        "drug_type", lit("pill")
    )
    with pytest.raises(SchemaError, match="drug_type is string.*med_id is missing"):
        refresh_all(workspace.next_run(workspace.sources.replacing(drug=invalid_df)))
    assert not Path(options.store_dir).exists()

"""Tests that streaming matches batch results regardless of arrival order, batching or restarts."""

import random
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest

from martwright import Workspace, streaming
from martwright.marts.charges import CHARGES
from martwright.marts.diagnoses import DIAGNOSES
from martwright.marts.drugs import DRUGS
from martwright.marts.visits import VISITS
from martwright.sources.schemas import CHARGE
from martwright.statements import expand_statements, load_statement
from martwright.storage.tables import SchemaError
from martwright.streaming.coverage import UNCHARGED_APPOINTMENTS
from martwright.streaming.marts import deduplicate_diagnoses
from martwright.streaming.runner import build_batch_writer, read_source_streams
from martwright.streaming.sessions import SESSIONS
from martwright.streaming.tallies import CURRENT_ORDERS, DAILY_CHARGE_TOTALS
from tests.messy_clinic import generate_messy_tables
from tests.plain_clinic import (
    VISIT_TIME,
    make_appointment,
    charge,
    make_administration,
    make_order,
    make_revision,
)
from tests.support import (
    assert_same_result,
    database,
    make_df,
    collect_rows,
    collect_values,
    write_table,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that lands rows as new files and runs a restarted stream to completion.

    The helper returns the store that the stream wrote to.
    """
    file_counter = count()

    def land_and_process(follow, workspace, **tables):
        for name, records in tables.items():
            write_table(
                tmp_path / "landing" / name / f"{next(file_counter)}.parquet",
                name,
                records,
            )
        restarted = workspace.next_run()
        follow(
            restarted, read_source_streams(spark, str(tmp_path / "landing"))
        ).start().awaitTermination()
        return restarted.store

    return land_and_process


@pytest.fixture
def stream_shuffled(spark, messy_dir, options, arrive):
    def run_stream(follow, *source_names):
        workspace = Workspace.open(spark, messy_dir, options)
        tables = generate_messy_tables(seed=0)
        for name in source_names:
            random.Random(name).shuffle(tables[name])
        for batch_index in range(3):
            store = arrive(
                follow,
                workspace,
                **{name: tables[name][batch_index::3] for name in source_names},
            )
        return store

    return run_stream


@pytest.mark.parametrize(
    ("follow", "source", "mart"),
    [
        (streaming.follow_visits, "vw_schedule", VISITS),
        (streaming.follow_charges, "charge", CHARGES),
        (streaming.follow_administrations, "pharm_adm", DRUGS),
    ],
)
def test_streamed_marts_match_initial_load(
    stream_shuffled, messy_dir, follow, source, mart
):
    expected = database(messy_dir).sql(load_statement(f"{mart.name}_mart"))
    assert_same_result(stream_shuffled(follow, source).read(mart), expected)


@pytest.mark.parametrize(
    ("follow", "sources", "table"),
    [
        (streaming.follow_current_orders, ["clinical_orders"], CURRENT_ORDERS),
        (streaming.follow_daily_charge_totals, ["charge"], DAILY_CHARGE_TOTALS),
        (streaming.follow_infusion_sessions, ["pharm_adm"], SESSIONS),
        (
            streaming.follow_uncharged_appointments,
            ["vw_schedule", "charge"],
            UNCHARGED_APPOINTMENTS,
        ),
    ],
)
def test_streamed_tables_match_reference_sql(
    stream_shuffled, messy_dir, follow, sources, table
):
    expected = database(messy_dir).sql(load_statement(table.name))
    assert_same_result(stream_shuffled(follow, *sources).read(table), expected)


def test_streamed_diagnoses_match_initial_load(stream_shuffled, messy_dir):
    stored_df = stream_shuffled(streaming.follow_diagnoses, "charge").read(DIAGNOSES)
    facts_query = "SELECT DISTINCT * EXCLUDE (visit_key, run_date) FROM $diagnoses_mart"
    sql = database(messy_dir).sql
    assert_same_result(
        deduplicate_diagnoses(stored_df).drop("visit_key"),
        sql(expand_statements(facts_query)),
    )
    assert set(collect_rows(stored_df)) <= set(
        sql(load_statement("diagnoses_mart")).fetchall()
    )


def test_each_batch_publishes_only_new_rows(clinic, arrive):
    workspace = clinic()
    for batch_ids, new_ids in [([1, 1], [1]), ([1, 2], [2]), ([2], [])]:
        store = arrive(
            streaming.follow_charges,
            workspace,
            charge=[charge(chg_id=n) for n in batch_ids],
        )
        assert collect_values(store.read(CHARGES.delta), "chg_id") == new_ids


def test_late_administration_merges_sessions_across_year_boundary(clinic, arrive):
    workspace = clinic()
    new_years_eve = VISIT_TIME.replace(month=12, day=31, hour=21)

    def ingest_and_get_sessions(*hours):
        doses = [
            make_administration(
                rxa_set_id=h, adm_dttm=new_years_eve + timedelta(hours=h)
            )
            for h in hours
        ]
        store = arrive(streaming.follow_infusion_sessions, workspace, pharm_adm=doses)
        return collect_rows(
            store.read(SESSIONS).selectExpr("hour(session_start)", "administrations")
        )

    assert ingest_and_get_sessions(0, 4, 6, 8, 11) == [(1, 3), (8, 1), (21, 1)]
    assert ingest_and_get_sessions(2, 8) == [(8, 1), (21, 5)]


def test_uncharged_appointment_is_permanently_removed_once_charged(clinic, arrive):
    workspace = clinic(schedule_rev=[make_revision(), make_revision(sch_id=2)])
    deadline = VISIT_TIME + timedelta(days=7)

    def ingest_and_get_uncharged_ids(**tables):
        store = arrive(streaming.follow_uncharged_appointments, workspace, **tables)
        return collect_values(store.read(UNCHARGED_APPOINTMENTS), "sch_id")

    late_charge = charge(create_dttm=deadline + timedelta(microseconds=1))
    assert ingest_and_get_uncharged_ids(
        vw_schedule=[make_appointment()], charge=[late_charge]
    ) == [1]
    assert (
        ingest_and_get_uncharged_ids(
            charge=[charge(chg_id=56, sch_id=2, create_dttm=deadline)]
        )
        == []
    )
    assert ingest_and_get_uncharged_ids(vw_schedule=[make_appointment()]) == []


def test_administration_extends_session_started_months_earlier(clinic, arrive):
    workspace = clinic()
    follow = streaming.follow_infusion_sessions
    doses = [
        make_administration(rxa_set_id=n, adm_dttm=VISIT_TIME + timedelta(hours=2 * n))
        for n in range(1000)
    ]
    arrive(follow, workspace, pharm_adm=doses[:-1])
    sessions_df = arrive(follow, workspace, pharm_adm=doses[-1:]).read(SESSIONS)
    assert collect_rows(sessions_df, "session_start", "administrations") == [
        (VISIT_TIME, 1000)
    ]


@pytest.mark.parametrize(
    ("follow", "sources"),
    [
        (streaming.follow_visits, ["vw_schedule"]),
        (streaming.follow_charges, ["charge"]),
        (streaming.follow_diagnoses, ["charge"]),
        (streaming.follow_administrations, ["pharm_adm"]),
        (streaming.follow_current_orders, ["clinical_orders"]),
        (streaming.follow_daily_charge_totals, ["charge"]),
        (streaming.follow_infusion_sessions, ["pharm_adm"]),
        (streaming.follow_uncharged_appointments, ["vw_schedule", "charge"]),
    ],
)
def test_small_batch_prunes_unrelated_partitions(clinic, arrive, follow, sources):
    def make_source_rows(row_id, event_time):
        return {
            "schedule_rev": make_revision(sch_id=row_id, sch_set_id=row_id),
            "vw_schedule": make_appointment(sch_id=row_id, app_dttm=event_time),
            "charge": charge(
                chg_id=row_id,
                sch_id=row_id,
                proc_dttm=event_time,
                create_dttm=event_time + timedelta(9),
            ),
            "pharm_adm": make_administration(rxa_set_id=row_id, adm_dttm=event_time),
            "clinical_orders": make_order(orc_set_id=row_id),
        }

    history = [
        make_source_rows(1, VISIT_TIME.replace(year=2015)),
        make_source_rows(2**21, VISIT_TIME),
        make_source_rows(2**21 + 1, VISIT_TIME),
    ]
    workspace = clinic(
        **{name: [tables[name] for tables in history] for name in history[0]}
    )
    first_batch, *later_batches = (
        {name: [tables[name]] for name in sources} for tables in history
    )
    old_files = list(
        Path(arrive(follow, workspace, **first_batch).root.path).rglob("*.parquet")
    )
    assert old_files
    for file in old_files:
        file.write_text("damaged on purpose, so that any read of it fails")
    for tables in later_batches:
        arrive(follow, workspace, **tables)


@pytest.mark.parametrize("after_commit", [False, True])
def test_batch_is_written_exactly_once_after_crash(
    clinic, arrive, monkeypatch, after_commit
):
    def build_copy_writer(workspace, streams):
        return build_batch_writer(
            streams.charge,
            workspace.store,
            "copy",
            lambda batch_df, changes: changes.append(CHARGE, batch_df),
        )

    workspace = clinic()
    original_publish = type(workspace.store.root).publish_text

    def simulate_crash(*args):
        if after_commit:
            original_publish(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(type(workspace.store.root), "publish_text", simulate_crash)
        arrive(build_copy_writer, workspace, charge=[charge(chg_id=1)])
    store = arrive(build_copy_writer, workspace, charge=[charge(chg_id=2)])
    assert collect_values(store.read(CHARGE), "chg_id") == [1, 2]


def test_stream_with_mismatched_schema_is_rejected(spark, tmp_path):
    make_df(spark, "chg_id bigint", [(1,)]).write.parquet(str(tmp_path / "charge"))
    with pytest.raises(SchemaError):
        read_source_streams(spark, str(tmp_path)).table("charge")

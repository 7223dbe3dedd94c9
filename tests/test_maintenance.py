"""Tests for corrections, backfills, purges, deliveries and upserts of stored tables."""

import shutil
from dataclasses import replace
from decimal import Decimal
from itertools import permutations

import pytest

from martwright import Store
from martwright.maintenance.administrations import (
    live_administrations,
    upsert_chartings,
)
from martwright.maintenance.corrections import backfill_year, merge_charge_corrections
from martwright.maintenance.deliveries import (
    DeliveryError,
    Outbox,
    apply_pending_deliveries,
    deliver,
    prune_delivered_journal,
    apply_delivery,
    get_receiver_table,
)
from martwright.maintenance.purge import purge
from martwright.marts.charges import CHARGES
from martwright.marts.diagnoses import DIAGNOSES
from martwright.marts.listing import MARTS_WITH_DELTAS, DELTAS
from martwright.marts.visits import VISITS
from martwright.plans.refresh import refresh, refresh_all
from martwright.settings import PatientRules
from tests.plain_clinic import (
    make_appointment,
    charge,
    make_administration,
    make_patient,
    make_revision,
)
from tests.support import at, collect_rows, collect_values

OLD_CHARGE = charge(chg_id=1, sch_id=None, proc_dttm=at("2015-06-01"))


def test_corrections_insert_update_delete_and_keep(clinic):
    unlinked_charge = charge(chg_id=2, sch_id=None)
    stale_charges = [OLD_CHARGE, unlinked_charge, charge(chg_id=3), charge(chg_id=4)]
    refresh(clinic(vw_schedule=[], charge=stale_charges), VISITS, CHARGES)
    ctx = clinic(
        charge=[*stale_charges[:3], charge(chg_id=4, is_void=1), charge(chg_id=5)]
    )
    paths_2015 = ctx.store.paths(CHARGES.name, [2015])

    assert collect_rows(merge_charge_corrections(ctx)) == [
        (1, "keep", 1, 1),
        (2, "keep", 1, 1),
        (3, "update", 1, 1),
        (4, "delete", 1, 0),
        (5, "insert", 0, 1),
    ]
    run_days = collect_rows(ctx.charges.selectExpr("chg_id", "day(run_date)"))
    assert run_days == [(1, 1), (2, 1), (3, 2), (5, 2)]
    rebuilt_df = ctx.from_scratch().charges
    assert collect_rows(ctx.charges.drop("run_date")) == collect_rows(
        rebuilt_df.drop("run_date")
    )
    assert ctx.store.paths(CHARGES.name, [2015]) == paths_2015

    paths_before_rerun = ctx.store.paths(CHARGES.name)
    assert set(collect_values(merge_charge_corrections(ctx), "action")) == {"keep"}
    assert ctx.store.paths(CHARGES.name) == paths_before_rerun


def test_correction_can_move_charge_to_another_year_partition(clinic):
    refresh(clinic(charge=[OLD_CHARGE]), CHARGES)
    ctx = clinic(charge=[charge(chg_id=1)])
    merge_charge_corrections(ctx)
    assert collect_rows(ctx.charges.selectExpr("chg_id", "year(appt_date)")) == [
        (1, 2021)
    ]


def test_backfill_overwrites_only_target_partition_and_can_empty_it(clinic):
    refresh(clinic(vw_schedule=[], charge=[OLD_CHARGE, charge()]), CHARGES)
    ctx = clinic()
    paths_2015 = ctx.store.paths(CHARGES.name, [2015])
    for _ in range(2):
        backfill_year(ctx, 2021)
        assert collect_rows(ctx.charges, "chg_id", "activity") == [
            (1, None),
            (55, "V1"),
        ]
    assert ctx.store.paths(CHARGES.name, [2015]) == paths_2015
    backfill_year(ctx, 2015)
    assert collect_values(ctx.charges, "chg_id") == [55]


def test_purge_removes_test_patients_and_keeps_unknown_patients(clinic):
    ctx = clinic(
        patient=[
            make_patient(),
            make_patient(pat_id1=8, last_name="OAK", mrns=["1", "x"]),
        ],
        pharm_adm=[
            make_administration(rxa_set_id=n, pat_id1=pat_id)
            for n, pat_id in enumerate([7, 8, 99, None])
        ],
    )
    refresh_all(ctx)
    purge_ctx = ctx.next_run(
        site=replace(ctx.site, patients=PatientRules(names=("river, ana",)))
    )
    assert collect_rows(purge(purge_ctx)) == [
        ("charges", 1, 1, 0, 1),
        ("diagnoses", 1, 1, 0, 1),
        ("drugs", 4, 1, 3, 1),
        ("visits", 1, 1, 0, 1),
    ]
    assert collect_values(purge_ctx.drugs, "pat_id1") == [None, 8, 99]
    assert collect_values(purge_ctx.real_patients, "pat_id1") == [8]
    assert all(purge_ctx.store.read(delta).isEmpty() for delta in DELTAS)
    assert collect_values(purge(purge_ctx), "rows_removed") == [0] * 4


@pytest.fixture
def feed(spark, clinic, tmp_path):
    """Return an outbox with two single-visit deliveries, the sender's mart and an empty receiver."""
    for delivery_number in (1, 2):
        ctx = clinic(
            schedule_rev=[
                make_revision(sch_id=delivery_number, sch_set_id=delivery_number)
            ],
            vw_schedule=[make_appointment(sch_id=delivery_number)],
        )
        refresh(ctx, VISITS)
        assert deliver(ctx.store) == deliver(ctx.store) == delivery_number
    return Outbox.of(ctx.store), ctx.visits, Store(spark, str(tmp_path / "receiver"))


def test_apply_delivery_rebuilds_mart_idempotently(feed):
    outbox, mart_df, receiver = feed
    for delivery_number in (1, 1, 2, 1, 2):
        apply_delivery(receiver, outbox, delivery_number)
    assert collect_rows(
        receiver.read(get_receiver_table(VISITS)).drop("run_number")
    ) == collect_rows(mart_df)


def test_apply_delivery_rejects_sequence_gaps_and_row_count_mismatches(feed):
    outbox, mart_df, receiver = feed
    with pytest.raises(DeliveryError, match="before delivery 1"):
        apply_delivery(receiver, outbox, 2)
    added_rows_dir = outbox.folder(1) / outbox.note(1)["files"] / VISITS.added.name
    mart_df.write.mode("append").parquet(added_rows_dir.path)
    with pytest.raises(DeliveryError, match="3 rows instead of 1"):
        apply_delivery(receiver, outbox, 1)
    assert not receiver.holds(VISITS)


def test_corrections_propagate_to_delta_and_diagnoses(clinic):
    refresh(clinic(charge=[OLD_CHARGE, charge()]), DIAGNOSES)
    ctx = clinic(charge=[OLD_CHARGE, charge(is_void=1), charge(chg_id=56, tpg_id1=2)])
    merge_charge_corrections(ctx)
    assert collect_values(ctx.store.read(CHARGES.delta), "chg_id") == [56]
    diagnoses_df = ctx.diagnoses.selectExpr(
        "year(appt_date)", "tpg_id", "day(run_date)"
    )
    assert collect_rows(diagnoses_df) == [(2015, 1, 1), (2021, 2, 2)]


def test_receiver_stays_in_sync_across_refreshes_and_maintenance(
    spark, clinic, tmp_path
):
    receiver = Store(spark, str(tmp_path / "receiver"))

    def sync_and_count_charge_changes(ctx):
        prune_delivered_journal(ctx.store)
        for folder in ctx.store.unused_folders():
            shutil.rmtree(folder)
        outbox = Outbox.of(ctx.store)
        row_counts = outbox.note(deliver(ctx.store))["row_counts"]
        apply_pending_deliveries(receiver, outbox)
        apply_delivery(receiver, outbox, 1)
        for mart in MARTS_WITH_DELTAS:
            replica_df = receiver.read(get_receiver_table(mart)).drop(
                "run_number", "run_date"
            )
            assert collect_rows(replica_df) == collect_rows(
                ctx.mart(mart).drop("run_date")
            )
        return row_counts[CHARGES.added.name], row_counts[CHARGES.removed.name]

    refresh(ctx := clinic(vw_schedule=[], charge=[OLD_CHARGE, charge()]), DIAGNOSES)
    assert sync_and_count_charge_changes(ctx) == (2, 0)

    refresh(clinic(charge=[charge(chg_id=56)]), DIAGNOSES)
    merge_charge_corrections(ctx := clinic(charge=[OLD_CHARGE, charge()]))
    assert sync_and_count_charge_changes(ctx) == (1, 1)

    for year in (2015, 2021):
        backfill_year(ctx := clinic(), year)
    refresh(ctx := clinic(charge=[charge(chg_id=57)]), DIAGNOSES)
    ctx.store.compact(CHARGES)
    assert sync_and_count_charge_changes(ctx) == (1, 1)

    purge(ctx := ctx.next_run(site=replace(ctx.site, patients=PatientRules(ids=(7,)))))
    assert sync_and_count_charge_changes(ctx) == (0, 2)


def test_upserts_are_independent_of_batch_order(spark, clinic, tmp_path):
    ids = (1, 2**25)
    ctx = clinic(
        pharm_adm=[
            *(
                make_administration(rxa_set_id=n, create_dttm=at("2021-04-01"))
                for n in ids
            ),
            *(
                make_administration(
                    rxa_set_id=n, create_dttm=at("2021-04-02"), status_enum=1
                )
                for n in ids
            ),
            make_administration(create_dttm=at("2021-04-03"), adm_amount=Decimal(12)),
        ]
    )
    for index, days in enumerate(permutations((1, 2, 3))):
        store = Store(spark, str(tmp_path / str(index)))
        for day in (*days, days[0]):
            upsert_chartings(
                store, ctx.sources.pharm_adm.where(f"day(create_dttm) = {day}")
            )
        live_df = live_administrations(store, ctx.site.drugs)
        assert collect_rows(live_df, "rxa_set_id", "adm_amount") == [(1, 12)]

"""Tests that wide rows are not shuffled or sorted unnecessarily."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, isnull

from martwright import Store, Workspace
from martwright.maintenance.corrections import backfill_year, merge_charge_corrections
from martwright.maintenance.deliveries import Outbox, apply_pending_deliveries, deliver
from martwright.maintenance.purge import purge
from martwright.marts.charges import CHARGES
from martwright.marts.diagnoses import DIAGNOSES, extract_coded_diagnoses
from martwright.marts.drugs import DRUGS
from martwright.marts.visits import VISITS
from martwright.operators import differences, incremental
from martwright.operators.bitmaps import build_bitmap, filter_by_bitmap
from martwright.operators.frames import stage
from martwright.operators.joins import disable_broadcast
from martwright.operators.sequences import with_global_row_number
from martwright.plans.refresh import refresh, refresh_all
from martwright.plans.views import publish_views
from martwright.quality.grain import find_duplicate_keys
from martwright.settings import PatientRules
from martwright.streaming.marts import deduplicate_diagnoses, follow_charges
from martwright.streaming.runner import read_source_streams
from tests.plain_clinic import (
    VISIT_TIME,
    make_appointment,
    charge,
    make_administration,
    make_patient,
    make_revision,
)
from tests.support import (
    make_df,
    get_physical_plan,
    count_shuffled_rows,
    collect_rows,
    measure_shuffles,
    collect_values,
)


def get_shuffle_and_sort_columns(df):
    """Yield the output column names of each Exchange and Sort node in the physical plan."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() in ("Exchange", "Sort"):
            yield set(re.findall(r"(\w+)#", node.output().toString()))
        children = node.children()
        nodes += [children.apply(index) for index in range(children.size())]


@pytest.fixture
def moved(monkeypatch):
    """Record `get_shuffle_and_sort_columns` for every DataFrame staged or stored during the test."""
    column_sets = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        column_sets.extend(get_shuffle_and_sort_columns(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return column_sets


@pytest.fixture
def shuffled(monkeypatch):
    """Record `measure_shuffles` for every DataFrame staged or stored during the test."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        shuffles.extend(measure_shuffles(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return shuffles


def disable_broadcast_for(workspace, *table_names):
    return workspace.narrowed(
        **{
            name: disable_broadcast(workspace.sources.table(name))
            for name in table_names
        }
    )


def count_operators_with_columns(column_sets, *columns):
    return sum(column_set.issuperset(columns) for column_set in column_sets)


def test_bitmap_membership_is_exact(spark):
    member_ids = [-(2**63), -513, -1, 0, 63, 64, 511, 512, 2**63 - 1]
    other_ids = [None, -512, -2, 1, 62, 65, 575, 2**63 - 2]
    df = make_df(spark, "id bigint", [(value,) for value in member_ids + other_ids])
    bitmap = build_bitmap(
        df.where(col("id").isin(member_ids) | isnull("id")), col("id")
    )
    assert collect_values(filter_by_bitmap(df, col("id"), bitmap), "id") == member_ids
    assert (
        collect_values(filter_by_bitmap(df, col("id"), bitmap, "left_anti"), "id")
        == other_ids
    )


@pytest.mark.parametrize("hash_values", [1, 1 << 27])
def test_subtract_rows_is_exact_despite_hash_collisions(
    spark, monkeypatch, hash_values
):
    monkeypatch.setattr(differences, "_HASH_VALUES", hash_values)
    expected = [(None, "a"), ("a ", None), ("a ", None)]
    to_remove = [("a", None), (None, None)]
    dfs = (
        make_df(spark, "x string, y string", rows)
        for rows in (expected + to_remove, to_remove)
    )
    assert collect_rows(differences.subtract_rows(*dfs)) == expected


def test_initial_delivery_is_applied_without_shuffle(spark, clinic, moved, tmp_path):
    refresh(workspace := clinic(), DIAGNOSES)
    moved.clear()
    deliver(workspace.store)
    apply_pending_deliveries(
        Store(spark, str(tmp_path / "receiver")), Outbox.of(workspace.store)
    )
    assert not moved


def test_merge_detects_changed_diagnosis_descriptions_without_shuffling_them(
    clinic, moved
):
    refresh(clinic(charge=[charge(tpg_id2=2)]), DIAGNOSES)
    code_book = [
        {"entry_id": 1, "kind": "topog", "diag_code": "TU1", "entry_text": "Tumour"},
        {"entry_id": 2, "kind": "topog"},
    ]
    merge_charge_corrections(
        workspace := clinic(charge=[charge(tpg_id2=2)], code_book=code_book)
    )
    result_df = workspace.diagnoses.selectExpr("tpg_id", "diag_desc", "day(run_date)")
    assert collect_rows(result_df) == [(1, "Tumour", 1), (2, None, 2)]
    assert collect_values(workspace.store.read(DIAGNOSES.removed), "diag_desc") == [
        "Pain"
    ]
    assert not count_operators_with_columns(moved, "pat_id1", "diag_desc")


def test_merge_does_not_shuffle_charge_descriptions(clinic, moved):
    refresh(clinic(charge=[charge(), charge(chg_id=56, modifier1="a")]), CHARGES)
    workspace = clinic(charge=[charge(), charge(chg_id=56, modifier2="a")])
    assert collect_rows(merge_charge_corrections(workspace)) == [
        (55, "keep", 1, 1),
        (56, "update", 1, 1),
    ]
    assert not count_operators_with_columns(moved, "chg_id", "cpt_desc")


@pytest.mark.parametrize("most_blocks", [1, 1000])
def test_large_batch_key_filters_are_exact_for_sparse_ids(
    spark, monkeypatch, most_blocks
):
    monkeypatch.setattr(incremental, "_MOST_IDS_BROADCAST", 2)
    monkeypatch.setattr(incremental, "_MOST_BITMAP_BLOCKS", most_blocks)
    batch_df, history_df = (
        make_df(spark, "id bigint", [(value,) for value in values])
        for values in ([None, 0, 5, 5, 4000, 9000], [None, -1, 0, 5, 5, 6, 4000, 4001])
    )
    assert collect_values(
        incremental.filter_to_batch_keys(history_df, batch_df, "id"), "id"
    ) == [0, 5, 5, 4000]
    assert collect_values(
        incremental.exclude_batch_keys(history_df, batch_df, "id"), "id"
    ) == [None, -1, 6, 4001]


def test_global_row_number_uses_one_shuffle_and_one_sort(spark, many_tasks, moved):
    df = spark.range(1000, numPartitions=5).selectExpr("id * 7 % 1000 AS rank")
    numbered_df = with_global_row_number(df, ["rank"], "position")
    assert (
        count_operators_with_columns(
            [*moved, *get_shuffle_and_sort_columns(numbered_df)], "rank"
        )
        == 2
    )
    assert collect_rows(numbered_df) == [(rank, rank + 1) for rank in range(1000)]


def test_purge_rewrites_each_row_once_without_shuffle(clinic, moved):
    workspace = clinic(
        patient=[make_patient(), make_patient(pat_id1=8)],
        charge=[charge(), charge(chg_id=56, pat_id1=8)],
    )
    refresh_all(workspace)
    moved.clear()
    purge(
        workspace := workspace.next_run(
            site=replace(workspace.site, patients=PatientRules(ids=(7,)))
        )
    )
    assert not count_operators_with_columns(moved, "visit_key")
    assert workspace.store.paths(CHARGES.delta.name) == workspace.store.paths(
        CHARGES.name
    )
    assert collect_values(workspace.charges, "chg_id") == [56]


def test_diagnoses_are_deduplicated_without_shuffling_descriptions(clinic):
    refresh(
        workspace := clinic(charge=[charge(), charge(chg_id=56, sch_id=None)]),
        DIAGNOSES,
    )
    deduplicated_df = deduplicate_diagnoses(workspace.diagnoses)
    assert not count_operators_with_columns(
        get_shuffle_and_sort_columns(deduplicated_df), "diag_desc"
    )
    assert collect_rows(deduplicated_df) == [
        (7, VISIT_TIME.date(), 1, "TU1", "Tumour", "20210304-7")
    ]


def test_visits_are_deduplicated_and_partitioned_in_one_shuffle(clinic, moved):
    workspace = clinic(
        schedule_rev=[make_revision(), make_revision(sch_id=2)],
        vw_schedule=[
            make_appointment(),
            make_appointment(sch_id=2, short_desc="Seen again"),
        ],
    )
    refresh(workspace, VISITS)
    assert collect_values(workspace.visits, "visit_key") == ["20210304-7"]
    assert count_operators_with_columns(
        moved, "activity_desc"
    ) == 1 and not count_operators_with_columns(moved, "visit_key")


def test_grain_audit_shuffles_only_rows_with_duplicate_keys(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = stage(make_df(spark, "id bigint, note string", [(1, "a"), (1, "b"), (2, "c")]))
    duplicates_df = find_duplicate_keys(df, "id")
    assert "SortMergeJoin" not in get_physical_plan(duplicates_df)
    assert collect_rows(duplicates_df) == [(1, 2, ["note"])]


def test_large_charge_batch_looks_up_visits_without_shuffling_them(
    clinic, configure, monkeypatch, moved
):
    workspace = clinic(
        schedule_rev=[make_revision(sch_id=n, sch_set_id=n) for n in (1, 2, 3, 4)],
        vw_schedule=[make_appointment(sch_id=n) for n in (1, 2, 3, 4)],
        charge=[charge(chg_id=n, sch_id=n) for n in (1, 2, 4)],
    )
    refresh(workspace, VISITS)
    moved.clear()
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(incremental, "_MOST_IDS_BROADCAST", 2)
    with workspace.around_charges(workspace.sources.charge) as scoped_workspace:
        assert not count_operators_with_columns(
            [*moved, *get_shuffle_and_sort_columns(scoped_workspace.visits)], "activity"
        )
        assert collect_values(scoped_workspace.visits, "sch_set_id") == [1, 2, 4]


def test_doses_are_partitioned_before_joining_drug_labels(clinic, moved):
    later_dose = make_administration(rxa_set_id=2, adm_dttm=VISIT_TIME.replace(day=5))
    refresh(clinic(), DRUGS)
    refresh(
        workspace := clinic(pharm_adm=[make_administration(), later_dose, later_dose]),
        DRUGS,
    )
    assert collect_values(workspace.drugs, "rxa_set_id") == [1, 2]
    assert not count_operators_with_columns(moved, "rxa_set_id", "drug_label")


def test_published_views_read_zstd_compressed_files(spark, clinic):
    refresh(workspace := clinic(), VISITS)
    publish_views(workspace.store, "compressed_marts")
    files = spark.table("compressed_marts.visits").inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_backfill_joins_only_visits_referenced_in_target_year(clinic, monkeypatch):
    workspace = clinic(
        schedule_rev=[make_revision(), make_revision(sch_id=2, sch_set_id=20)],
        vw_schedule=[make_appointment(), make_appointment(sch_id=2)],
        charge=[
            charge(),
            charge(chg_id=56, sch_id=2, proc_dttm=VISIT_TIME.replace(year=2015)),
        ],
    )
    candidate_visit_ids = []
    original_linked = Workspace.linked

    def record_and_link(scoped_workspace, finalized):
        candidate_visit_ids.extend(
            collect_values(scoped_workspace.visits, "sch_set_id")
        )
        return original_linked(scoped_workspace, finalized)

    monkeypatch.setattr(Workspace, "linked", record_and_link)
    backfill_year(workspace, 2021)
    assert candidate_visit_ids == [10]
    assert collect_rows(workspace.charges, "chg_id", "visit_key") == [
        (55, "20210304-7")
    ]


def test_diagnosis_refresh_does_not_shuffle_descriptions(clinic, moved):
    refresh(clinic(), DIAGNOSES)
    refresh(
        workspace := clinic(charge=[charge(), charge(chg_id=56, tpg_id2=2)]), DIAGNOSES
    )
    assert collect_values(workspace.store.read(DIAGNOSES.delta), "diag_desc") == [
        "Pain"
    ]
    assert not count_operators_with_columns(moved, "diag_desc")


def test_linked_charges_are_written_without_extra_shuffle(clinic, moved):
    refresh(clinic(), CHARGES)
    refresh(workspace := clinic(charge=[charge(), charge(chg_id=56)]), CHARGES)
    assert collect_values(workspace.store.read(CHARGES, [2021]), "chg_id") == [55, 56]
    assert not count_operators_with_columns(moved, "chg_id", "visit_key")


def test_streamed_charge_is_shuffled_once_unless_duplicated(
    spark, clinic, shuffled, tmp_path
):
    refresh(
        workspace := clinic(charge=[charge(chg_id=n) for n in (1, 2, 3, 4, 4)]), VISITS
    )
    workspace.sources.charge.write.parquet(str(tmp_path / "landing" / "charge"))
    no_broadcast_workspace = disable_broadcast_for(workspace, "schedule_rev").narrowed(
        visits=disable_broadcast(workspace.visits)
    )
    follow_charges(
        no_broadcast_workspace, read_source_streams(spark, str(tmp_path / "landing"))
    ).start().awaitTermination()
    assert collect_rows(workspace.charges, "chg_id", "visit_key") == [
        (n, "20210304-7") for n in (1, 2, 3, 4)
    ]
    assert count_shuffled_rows(shuffled, "chg_id", "modifier1") <= 4
    assert count_shuffled_rows(shuffled, "chg_id", "max") == 1


def test_filter_new_keys_excludes_existing_ids_without_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    candidates_df, existing_df = (
        stage(make_df(spark, "id bigint", [(value,) for value in values]))
        for values in ([None, -1, 0, 5, 4000], [None, 0, 5, 5, 9000])
    )
    new_df = incremental.filter_new_keys(candidates_df, existing_df, "id")
    assert not count_operators_with_columns(get_shuffle_and_sort_columns(new_df), "id")
    assert collect_values(new_df, "id") == [None, -1, 4000]


def test_initial_load_shuffles_only_appointments_that_qualify_as_visits(
    clinic, shuffled
):
    workspace = clinic(
        schedule_rev=[make_revision(sch_id=n, sch_set_id=n) for n in (1, 2, 3)],
        vw_schedule=[
            make_appointment(),
            *(make_appointment(sch_id=n, status=None) for n in (2, 3)),
        ],
    )
    refresh(disable_broadcast_for(workspace, "schedule_rev", "vw_schedule"), VISITS)
    assert collect_rows(workspace.visits, "sch_set_id", "duration_hrmin") == [
        (1, "00:30")
    ]
    assert count_shuffled_rows(shuffled, "sch_id", "max") == 1
    assert not count_shuffled_rows(shuffled, "facility_name")


def test_appointments_differing_only_in_invalid_duration_are_deduplicated(clinic):
    workspace = clinic(
        schedule_rev=[make_revision(sch_id=n) for n in (1, 2)],
        vw_schedule=[
            make_appointment(duration_time=-5),
            make_appointment(sch_id=2, duration_time=None),
        ],
    )
    refresh(workspace, VISITS)
    assert collect_rows(workspace.visits, "sch_set_id", "duration_hrmin") == [
        (10, None)
    ]


def test_diagnoses_are_shuffled_as_one_row_per_visit(clinic):
    charges = [charge(tpg_id2=2), charge(chg_id=56, tpg_id3=2, tpg_id4=3)]
    refresh(workspace := clinic(charge=charges), CHARGES)
    diagnoses_df = extract_coded_diagnoses(stage(workspace.charges.coalesce(1)))
    assert count_shuffled_rows(measure_shuffles(diagnoses_df), "visit_key") == 1
    assert collect_values(diagnoses_df, "tpg_id") == [1, 2, 3]


def test_refresh_aggregates_only_duplicated_charges(clinic, shuffled):
    initial_charges = [charge(chg_id=n) for n in (1, 2, 3, 3)]
    for charges in (
        initial_charges,
        initial_charges + [charge(chg_id=n) for n in (4, 5, 6, 6)],
    ):
        refresh(workspace := clinic(charge=charges), CHARGES)
    result_df = workspace.charges.selectExpr("chg_id", "day(run_date)")
    assert collect_rows(result_df) == [(1, 1), (2, 1), (3, 1), (4, 2), (5, 2), (6, 2)]
    assert count_shuffled_rows(shuffled, "chg_id", "max") == 2


def test_charge_with_null_id_is_stored_once(clinic):
    for _ in range(2):
        refresh(workspace := clinic(charge=[charge(), charge(chg_id=None)]), CHARGES)
    assert collect_values(workspace.charges, "chg_id") == [None, 55]

"""Check that physical plans scale to large, skewed tables."""

import re
from itertools import takewhile

import pytest
from pyspark.sql.functions import col, explode, expr, lit, spark_partition_id, when

from martwright import Workspace, reports, research
from martwright.marts.charges import CHARGES
from martwright.marts.diagnoses import DIAGNOSES
from martwright.marts.listing import MARTS
from martwright.marts.patients import PATIENTS
from martwright.marts.visits import VISITS
from martwright.operators import incremental
from martwright.operators.frames import stage
from martwright.operators.joins import (
    anti_join,
    semi_join,
    lookup_join,
    salted_lookup_join,
    disable_broadcast,
)
from martwright.operators.sequences import with_running_columns, row_position
from martwright.plans.refresh import refresh
from tests.plain_clinic import charge
from tests.support import get_physical_plan, collect_values

ROWS = 120_000


def get_largest_task_share(df):
    partition_counts = df.groupBy(spark_partition_id()).count().collect()
    return max(row["count"] for row in partition_counts) / sum(
        row["count"] for row in partition_counts
    )


@pytest.fixture
def like_a_cluster(configure):
    """Simulate cluster scale by disabling auto-broadcast and lowering AQE partition size thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.maxMetadataStringLength": 2000,
        }
    )


def make_skewed_facts(spark, hot_key):
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 5000)
    return spark.range(ROWS, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize(
    ("join", "hot"),
    [(lookup_join, 1), (lookup_join, None), (semi_join, 1), (anti_join, None)],
)
def test_joins_to_aggregated_tables_use_skew_join(spark, like_a_cluster, join, hot):
    aggregated_df = spark.range(9000).groupBy((col("id") % 3000).alias("key")).count()
    joined_df = join(make_skewed_facts(spark, hot), aggregated_df, "key").distinct()
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_adaptive_broadcast_join_does_not_leave_skewed_partitions(
    spark, like_a_cluster, configure
):
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": "10m"})
    matched_df = semi_join(
        make_skewed_facts(spark, 1), spark.range(5000).toDF("key"), "key"
    )
    assert get_largest_task_share(matched_df.distinct()) < 0.1


@pytest.mark.parametrize("none", [None, 0])
def test_null_and_zero_keys_are_salted_and_only_zero_matches(
    spark, like_a_cluster, configure, none
):
    configure({"spark.sql.adaptive.skewJoin.enabled": False})
    lookup_df = spark.range(ROWS).selectExpr("id AS key", "id AS found")
    joined_df = salted_lookup_join(
        make_skewed_facts(spark, none), lookup_df, "key", salt="id"
    )
    assert (
        joined_df.where("key IS NOT DISTINCT FROM found").count()
        == joined_df.count()
        == ROWS
    )
    assert get_largest_task_share(joined_df) < 0.1


@pytest.mark.parametrize("sch_id", [None, 0])
def test_charge_mart_handles_skew_from_one_patient_without_appointments(
    clinic, like_a_cluster, configure, sch_id
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    workspace = clinic().keep(PATIENTS, VISITS)
    skewed_df = workspace.sources.charge.withColumn(
        "chg_id", expr(f"explode(sequence(1L, {ROWS}))")
    )
    no_broadcast_workspace = workspace.narrowed(
        charge=stage(
            skewed_df.withColumn("sch_id", lit(sch_id).cast("long")).repartition(16)
        ),
        schedule_rev=disable_broadcast(workspace.sources.schedule_rev),
        patients=disable_broadcast(workspace.patients),
        visits=disable_broadcast(workspace.visits),
    )
    result_df = no_broadcast_workspace.derive(CHARGES).select(
        "*", spark_partition_id().alias("task")
    )
    assert result_df.toArrow()["task"].to_pandas().value_counts().max() < 0.1 * ROWS
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize("most_broadcast", [2, 1000])
def test_batch_key_filter_is_exact_for_any_broadcast_limit(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(incremental, "_MOST_IDS_BROADCAST", most_broadcast)
    ids = [None, 0, 5, 5, 70, 4000, 9000]
    batch_df = spark.range(1).select(explode(lit(ids)).alias("id"))
    for keys_df, expected in (
        (batch_df, [0, 5, 70, 4000]),
        (batch_df.where("id IS NULL"), []),
    ):
        filtered_df = incremental.filter_to_batch_keys(
            spark.range(-9, 5000), keys_df, "id"
        )
        assert collect_values(filtered_df, "id") == expected


def get_shuffle_inputs(plan):
    """Yield the plan text of each shuffle's input, excluding subtrees below nested exchanges.

    Scans that feed the shuffle directly are included; broadcast inputs are not.
    """
    lines = [(len(line) - len(line.lstrip(" :+-")), line) for line in plan.splitlines()]
    for start, (depth, line) in enumerate(lines):
        if re.search(r"\bExchange", line):
            input_lines, skip_depth = [], None
            for indent, text in takewhile(
                lambda entry: entry[0] > depth, lines[start + 1 :]
            ):
                if skip_depth is None or indent <= skip_depth:
                    skip_depth = indent if "Exchange" in text else None
                    input_lines.append(text)
            yield "\n".join(input_lines)


def test_incremental_refresh_shuffles_only_keys_of_historical_rows(
    clinic, like_a_cluster, written_plans
):
    refresh(clinic(), *MARTS)
    written_plans.clear()
    refresh(clinic(charge=[charge(), charge(chg_id=56)]), *MARTS)
    shuffle_inputs = [
        subplan for plan in written_plans for subplan in get_shuffle_inputs(plan)
    ]
    payload_pattern = "ReadSchema.*(modifier1|short_desc|sch_loc|ord_provider)"
    payload_inputs = [
        subplan for subplan in shuffle_inputs if re.search(payload_pattern, subplan)
    ]
    assert len(payload_inputs) == 4 and all(
        "_block" in subplan for subplan in payload_inputs
    )


@pytest.mark.parametrize(
    "job",
    [
        research.similar_patients,
        reports.top_diagnoses,
        reports.diagnosis_pairs,
    ],
)
def test_jobs_without_visit_keys_do_not_scan_schedule_tables(
    spark, delivery, like_a_cluster, written_plans, job
):
    plans = get_physical_plan(job(spark, delivery())) + "".join(written_plans)
    assert "charge.parquet" in plans and "schedule" not in plans


def test_patient_summary_scans_charges_once(
    spark, delivery, like_a_cluster, written_plans
):
    research.patient_summary(spark, delivery())
    assert "".join(written_plans).count("charge.parquet") == 1


def test_row_numbering_distributes_hot_key_across_partitions(spark, like_a_cluster):
    numbered_df = with_running_columns(
        make_skewed_facts(spark, -1), ["key"], ["id"], position=row_position()
    )
    assert numbered_df.where("key = -1 AND position <> id / 2 + 1").isEmpty()
    assert get_largest_task_share(numbered_df.where("position > 0")) < 0.2


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_marts_use_equi_joins_without_forced_broadcasts(
    spark, sample_dir, like_a_cluster, mart
):
    plan = get_physical_plan(Workspace.open(spark, sample_dir).derive(mart))
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas|SinglePartition|Window", plan
    )


def test_charges_are_scanned_once_with_predicate_pushdown(
    spark, sample_dir, like_a_cluster
):
    plan = get_physical_plan(Workspace.open(spark, sample_dir).derive(CHARGES))
    (scan,) = [line for line in plan.splitlines() if "charge.parquet" in line]
    for predicate in (
        "EqualTo(is_void,0)",
        "EqualTo(reviewed,1)",
        "GreaterThanOrEqual(proc_dttm",
    ):
        assert predicate in scan
    assert "hsp_code" not in scan


def test_diagnoses_scan_charge_mart_once_with_column_pruning(clinic, like_a_cluster):
    workspace = clinic()
    refresh(workspace, CHARGES)
    (scan,) = [
        line
        for line in get_physical_plan(workspace.derive(DIAGNOSES)).splitlines()
        if "/charges/" in line
    ]
    assert scan.split("ReadSchema")[1].count(",") == 6


def test_sampling_limits_each_stratum_before_the_shuffle(spark, sample_dir):
    plan = get_physical_plan(reports.coding_audit_sample(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)

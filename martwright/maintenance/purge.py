"""Purge test patients that were loaded into the marts before being identified as test data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from martwright.marts.listing import MARTS_WITH_DELTAS, DELTAS, INCREMENTAL_MARTS
from martwright.marts.patients import get_patient_test_flags
from martwright.operators.frames import union_by_name, stage, fill_missing_counts
from martwright.operators.joins import anti_join, semi_join
from martwright.plans.refresh import rebuild_patients, refresh
from martwright.plans.views import update_views
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.session import run_concurrently
from martwright.storage.store import collect_partition_ids
from martwright.storage.tables import Table


def purge(workspace: Workspace) -> DataFrame:
    """Rebuild the patient mart under the workspace's rules and delete all test patients' rows.

    The patient mart, the four fact marts and their deltas are updated in a single commit, and only
    partitions with deleted rows are rewritten. Rows of unknown patients are kept. The next delivery
    propagates the deletes downstream. Returns removal counts per mart.
    """
    store = workspace.store
    before = {mart: store.read(mart) for mart in INCREMENTAL_MARTS}
    with store.commit() as changes:
        test_flags = get_patient_test_flags(rebuild_patients(workspace, changes))
        test_patient_ids = stage(test_flags.where("known_test").select("pat_id1"))

        def purge_table(table: Table) -> None:
            removed = semi_join(store.read(table), test_patient_ids, "pat_id1")
            if partition_ids := collect_partition_ids(table, removed):
                remaining = anti_join(
                    store.read(table, partition_ids), test_patient_ids, "pat_id1"
                )
                changes.replace(table, remaining, partition_ids, arranged=True)
                if table in MARTS_WITH_DELTAS:
                    changes.append(table.removed, removed, arranged=True)

        # After an initial load, a delta shares all its files with its mart, so rewrite them only once.
        mirrored_deltas = {
            mart.delta: mart
            for mart in MARTS_WITH_DELTAS
            if store.holds(mart)
            and store.paths(mart.name) == store.paths(mart.delta.name)
        }
        run_concurrently(
            workspace.spark,
            purge_table,
            [t for t in INCREMENTAL_MARTS + DELTAS if t not in mirrored_deltas],
        )
        for delta, mart in mirrored_deltas.items():
            changes.mirror(delta, mart)
    update_views(store)

    metrics = union_by_name(
        _build_removal_metrics(df, store.read(mart), test_patient_ids).withColumn(
            "mart", lit(mart.name)
        )
        for mart, df in before.items()
    )
    metric_columns = ["rows_before", "rows_removed", "rows_after", "patients_removed"]
    totals = metrics.groupBy("mart").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )
    return fill_missing_counts(
        totals, ["mart"], [(mart.name,) for mart in INCREMENTAL_MARTS]
    )


def _build_removal_metrics(
    before: DataFrame, after: DataFrame, test_patient_ids: DataFrame
) -> DataFrame:
    """Return rows whose column sums give the removal metrics for one mart."""
    removed_counts = (
        semi_join(before, test_patient_ids, "pat_id1").groupBy("pat_id1").count()
    )
    return union_by_name(
        [
            before.selectExpr("1L AS rows_before"),
            after.selectExpr("1L AS rows_after"),
            removed_counts.selectExpr(
                "count AS rows_removed", "1L AS patients_removed"
            ),
        ]
    )


def purge_test_patients(
    spark: SparkSession,
    source_dir: str,
    options: Options = DEFAULT_OPTIONS,
    new_patterns: Sequence[str] = ("training,%",),
) -> DataFrame:
    """Add name patterns to the test-patient rules and purge the marts, loading missing marts first.

    Add the patterns to the site settings too, or the next refresh will reload the purged patients.
    """
    workspace = Workspace.open(spark, source_dir, options)
    refresh(
        workspace,
        *(mart for mart in INCREMENTAL_MARTS if not workspace.store.holds(mart)),
    )
    rules = workspace.site.patients
    extended_rules = replace(rules, name_patterns=(*rules.name_patterns, *new_patterns))
    return purge(
        workspace.next_run(site=replace(workspace.site, patients=extended_rules))
    )

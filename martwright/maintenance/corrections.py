"""Correct and backfill the charge mart, whose existing rows a refresh never updates.

Each repair is a single commit containing the charges, the diagnoses derived from them, and the
added and removed rows of both marts, which feed the next downstream delivery.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, some

from martwright.functions.rules import first_matching_label
from martwright.functions.text import hash_columns
from martwright.functions.times import timestamp_ntz_lit
from martwright.marts.charges import CHARGES
from martwright.marts.diagnoses import DIAGNOSES, DiagnosisTextLookup
from martwright.operators.differences import compute_net_changes, subtract_rows
from martwright.operators.frames import union_by_name, stage
from martwright.operators.incremental import exclude_batch_keys, filter_to_batch_keys
from martwright.plans.views import update_views
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.storage.store import PendingChanges, collect_partition_ids


def compare_by_key(stored: DataFrame, recomputed: DataFrame, key: str) -> DataFrame:
    """Diff stored and recomputed rows, returning the merge action and both row counts per key.

    The comparison is null-safe and covers all columns except run_date. Only keys and row hashes
    are shuffled.
    """
    compared_columns = [name for name in stored.columns if name != "run_date"]
    combined = union_by_name(
        [stored.withColumn("old", lit(True)), recomputed.withColumn("old", lit(False))]
    )
    row_hashes = combined.select(
        key, "old", hash_columns(*compared_columns).alias("content")
    ).repartition(key)
    hash_counts = row_hashes.groupBy(key, "content").agg(
        count_if("old").alias("before"), count_if(~col("old")).alias("after")
    )
    before, after = F.sum("before"), F.sum("after")
    has_changed = some(col("before") != col("after"))
    action = first_matching_label(
        {"insert": before == 0, "delete": after == 0, "update": has_changed}, "keep"
    )
    return hash_counts.groupBy(key).agg(
        action.alias("action"), before.alias("rows_before"), after.alias("rows_after")
    )


def merge_charge_corrections(
    workspace: Workspace, stored_visits: bool = False
) -> DataFrame:
    """Insert new charges, update relinked ones and delete those voided since they were staged.

    Unchanged charges keep their rows and run_date, and unchanged year partitions are not rewritten.
    Charges are linked to the current source appointments or, with `stored_visits`, to the stored
    visit mart. Returns the merge action for each chg_id.
    """
    store = workspace.store
    stored = workspace.store.read(CHARGES)
    recomputed = stage(_build_current_workspace(workspace, stored_visits).charges)
    actions = stage(compare_by_key(stored, recomputed, "chg_id"))
    changed_keys = stage(actions.where(col("action") != "keep").select("chg_id"))
    removed, added = (
        filter_to_batch_keys(df, changed_keys, "chg_id") for df in (stored, recomputed)
    )
    if years := collect_partition_ids(CHARGES, union_by_name([removed, added])):
        unchanged = exclude_batch_keys(
            store.read(CHARGES, years), changed_keys, "chg_id"
        )
        with store.commit() as changes:
            changes.replace(CHARGES, unchanged, years)
            changes.append(CHARGES, added, as_delta=True)
            changes.append(CHARGES.removed, removed)
            _reconcile_diagnoses(workspace, changes)
    update_views(store)
    return actions


def backfill_year(workspace: Workspace, year: int, stored_visits: bool = False) -> None:
    """Overwrite one service year of the stored charge mart with rows rebuilt from the sources."""
    proc_dttm = col("proc_dttm")
    in_year = (proc_dttm >= timestamp_ntz_lit(datetime(year, 1, 1))) & (
        proc_dttm < timestamp_ntz_lit(datetime(year + 1, 1, 1))
    )
    current = _build_current_workspace(workspace, stored_visits)
    source_charges = workspace.sources.charge.where(in_year)
    with current.around_charges(
        source_charges
    ) as scoped, workspace.store.commit() as changes:
        recomputed = scoped.charge_rows(scoped.billable_links(source_charges))
        written = changes.replace(CHARGES, workspace.stamp(recomputed), [year])
        changes.journal(
            CHARGES,
            *compute_net_changes(written, workspace.store.read(CHARGES, [year])),
        )
        _reconcile_diagnoses(workspace, changes)
    update_views(workspace.store)


def _build_current_workspace(workspace: Workspace, stored_visits: bool) -> Workspace:
    current = workspace.from_scratch()
    return current.narrowed(visits=workspace.visits) if stored_visits else current


def _reconcile_diagnoses(workspace: Workspace, changes: PendingChanges) -> None:
    """Update the stored diagnosis mart, if it exists, to match the corrected charges."""
    if not workspace.store.holds(DIAGNOSES):
        return
    recomputed = DIAGNOSES.conform(
        workspace.stamp(workspace.diagnosis_rows(changes.read(CHARGES)))
    )
    text_lookup = DiagnosisTextLookup(workspace.sources.diagnosis_book)
    net_changes = compute_net_changes(
        text_lookup.left_out(recomputed), text_lookup.left_out(workspace.diagnoses)
    )
    added, removed = (DIAGNOSES.conform(text_lookup.restored(df)) for df in net_changes)
    years = collect_partition_ids(DIAGNOSES, union_by_name([added, removed]))
    unchanged = subtract_rows(workspace.store.read(DIAGNOSES, years), removed)
    changes.replace(DIAGNOSES, union_by_name([unchanged, added]), years)
    changes.journal(DIAGNOSES, added, removed)


def charges_per_year(charges: DataFrame) -> DataFrame:
    """Count rows, distinct charges and appointment-linked charges by service year and run_date."""
    group_columns = ["service_year", "run_date"]
    return (
        charges.withColumn("service_year", F.year("appt_date"))
        .groupBy(*group_columns, "chg_id")
        .agg(count("*").alias("rows"), F.max("appt_dttm").alias("appt_dttm"))
        .groupBy(group_columns)
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("charges"),
            count("appt_dttm").alias("linked_charges"),
        )
    )


def charges_year_backfill(
    spark: SparkSession,
    source_dir: str,
    options: Options = DEFAULT_OPTIONS,
    year: int = 2020,
) -> DataFrame:
    """Backfill one service year of the stored charge mart and return counts for all years."""
    workspace = Workspace.open(spark, source_dir, options)
    backfill_year(workspace, year)
    return charges_per_year(workspace.charges)

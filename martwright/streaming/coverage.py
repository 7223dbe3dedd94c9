"""Reconcile the appointment and charge streams to find uncharged visits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.rules import all_not_null
from martwright.marts.charges import is_not_voided
from martwright.marts.visits import is_captured, map_revisions_to_schedule_sets
from martwright.operators.asof import anti_join_within_interval
from martwright.operators.frames import union_by_name, materialize_temporarily
from martwright.operators.incremental import filter_to_batch_keys
from martwright.plans.workspace import Workspace
from martwright.sources.delivery import Sources
from martwright.storage.store import PendingChanges, collect_partition_ids
from martwright.storage.tables import Table, partition_by_month
from martwright.streaming.runner import build_batch_writer, get_overlapping_months

CHARGE_ENTRIES = Table(
    "charge_entries",
    "sch_set_id bigint, pat_id1 bigint, create_dttm timestamp_ntz",
    partition=partition_by_month("create_dttm"),
)
UNCHARGED_APPOINTMENTS = Table(
    "uncharged_appointments",
    "sch_id bigint, sch_set_id bigint, pat_id1 bigint, app_dttm timestamp_ntz",
    partition=partition_by_month("app_dttm"),
)

_VISIT_KEYS = ["sch_set_id", "pat_id1"]


def follow_uncharged_appointments(
    work: Workspace,
    streams: Sources,
    earliest: timedelta = timedelta(hours=24),
    latest: timedelta = timedelta(days=7),
) -> DataStreamWriter:
    """Maintain the table of captured appointments that have no matching charge.

    A charge matches if it has the same schedule set and patient and was entered between `earliest`
    before the appointment and `latest` after it. Either may arrive first: charges are persisted,
    and an appointment is removed from the table when its charge arrives.
    """
    store = work.store
    target_table = UNCHARGED_APPOINTMENTS
    appointment_stream = streams.vw_schedule.where(
        is_captured(work.site) & all_not_null("pat_id1", "app_dttm")
    )
    charge_stream = streams.charge.where(
        is_not_voided() & all_not_null("pat_id1", "create_dttm")
    )
    event_stream = union_by_name([appointment_stream, charge_stream]).select(
        "sch_id", "pat_id1", "app_dttm", "create_dttm"
    )
    schedule_sets = map_revisions_to_schedule_sets(work.sources.schedule_rev)

    def merge_batch(batch_df: DataFrame, changes: PendingChanges) -> None:
        with materialize_temporarily(
            batch_df.distinct().join(
                filter_to_batch_keys(schedule_sets, batch_df, "sch_id"), "sch_id"
            )
        ) as events:
            new_appointments = target_table.conform(
                events.where(all_not_null("app_dttm"))
            )
            new_charges = CHARGE_ENTRIES.conform(
                events.where(all_not_null("create_dttm"))
            )
            changes.append(CHARGE_ENTRIES, new_charges)
            pending_appointments = store.read(
                target_table,
                get_overlapping_months(new_charges, "create_dttm", latest, earliest),
            )
            affected_appointments = filter_to_batch_keys(
                pending_appointments, new_charges, "sch_set_id"
            )
            affected_partitions = collect_partition_ids(
                target_table, union_by_name([new_appointments, affected_appointments])
            )
            charge_months = get_overlapping_months(
                new_appointments, "app_dttm", earliest, latest
            )
            existing_charges = filter_to_batch_keys(
                store.read(CHARGE_ENTRIES, charge_months),
                new_appointments,
                "sch_set_id",
            )
            uncharged_appointments = anti_join_within_interval(
                union_by_name(
                    [store.read(target_table, affected_partitions), new_appointments]
                ),
                union_by_name([existing_charges, new_charges]),
                _VISIT_KEYS,
                event_time="create_dttm",
                start=col("app_dttm") - earliest,
                length=earliest + latest,
            )
            changes.replace(
                target_table, uncharged_appointments.distinct(), affected_partitions
            )

    return build_batch_writer(event_stream, store, target_table.name, merge_batch)

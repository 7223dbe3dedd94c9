"""Publish a change feed from which a downstream warehouse can fully rebuild the marts.

Every refresh, stream batch, repair, backfill and purge commits its added and removed rows to the
marts' journals. The first delivery is a full snapshot, and each later one contains the net changes
since the previous delivery. Deliveries are numbered folders in the store's `outbox`.
"""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from martwright.marts.listing import MARTS_WITH_DELTAS
from martwright.operators.differences import compute_net_changes, subtract_rows
from martwright.session import run_concurrently
from martwright.storage.folders import HadoopPath, zstd_writer, unique_name
from martwright.storage.store import Store, collect_partition_ids
from martwright.storage.tables import Table

_MANIFEST_FILE = "delivery.json"
_DELTA_TABLES = tuple(
    table for mart in MARTS_WITH_DELTAS for table in (mart.added, mart.removed)
)


class DeliveryError(ValueError):
    """Raised when a delivery is incomplete or arrives out of order."""


class Outbox:
    """A folder of deliveries. A delivery is complete once its manifest, written last, exists."""

    def __init__(self, root: HadoopPath) -> None:
        self.root = root

    @classmethod
    def of(cls, store: Store) -> Outbox:
        """Return the outbox of a store."""
        return cls(store.root / "outbox")

    def folder(self, number: int) -> HadoopPath:
        """Return the path of a delivery's folder."""
        return self.root / f"run-{number:06d}"

    def latest(self) -> int:
        """Return the number of the latest complete delivery, or 0 if there is none."""
        last_started = max(
            (int(name.removeprefix("run-")) for name in self.root.names()), default=1
        )
        return (
            last_started
            if (self.folder(last_started) / _MANIFEST_FILE).exists()
            else last_started - 1
        )

    def note(self, number: int) -> dict:
        """Read a delivery's manifest: its `files`, `row_counts` and source store `version`."""
        return json.loads((self.folder(number) / _MANIFEST_FILE).read_text())

    def rows(self, number: int, table: Table) -> DataFrame:
        """Read one mart's `added` or `removed` rows from a delivery."""
        table_dir = self.folder(number) / self.note(number)["files"] / table.name
        return self.root.spark.read.schema(table.schema).parquet(table_dir.path)


def get_receiver_table(mart: Table) -> Table:
    """Return the receiver's table definition: the mart's schema plus the delivery number."""
    return replace(mart, ddl=f"{mart.ddl}, run_number int")


def deliver(store: Store) -> int:
    """Write all undelivered changes of the visit, charge and diagnosis marts as a new delivery.

    Returns the latest delivery number. Nothing is written if the store has not changed.
    """
    outbox = Outbox.of(store)
    number = outbox.latest()
    delivered_version = outbox.note(number)["version"] if number else 0
    if store.version <= delivered_version:
        return number
    folder = outbox.folder(number + 1)
    data_dir = unique_name("rows")

    def write_changes(mart: Table) -> list[tuple[str, int]]:
        row_counts = []
        for table, df in zip(
            (mart.added, mart.removed),
            _get_changes_since(store, mart, delivered_version),
        ):
            zstd_writer(df).parquet((folder / data_dir / table.name).path)
            row_counts.append((table.name, df.count()))
        return row_counts

    row_counts = dict(
        sum(run_concurrently(store.spark, write_changes, MARTS_WITH_DELTAS), [])
    )
    manifest = {"files": data_dir, "row_counts": row_counts, "version": store.version}
    folder.publish_text(_MANIFEST_FILE, json.dumps(manifest))
    return number + 1


def prune_delivered_journal(store: Store) -> None:
    """Prune the journal entries that no future delivery needs."""
    outbox = Outbox.of(store)
    number = outbox.latest()
    prune_version = outbox.note(number)["version"] if number else store.version
    for table in filter(store.holds, _DELTA_TABLES):
        store.forget(table, prune_version)


def apply_delivery(receiver: Store, outbox: Outbox, number: int) -> None:
    """Validate a delivery against its manifest and apply it idempotently in a single commit."""
    expected_number = _get_last_applied_delivery(receiver) + 1
    if number < expected_number:
        return
    if number > expected_number:
        raise DeliveryError(f"delivery {number} came before delivery {expected_number}")
    row_counts = outbox.note(number)["row_counts"]

    def read_and_validate(table: Table) -> DataFrame:
        df = outbox.rows(number, table)
        if (actual_count := df.count()) != row_counts[table.name]:
            raise DeliveryError(
                f"{table.name} has {actual_count} rows instead of {row_counts[table.name]}"
            )
        return df

    deltas = dict(
        zip(
            _DELTA_TABLES,
            run_concurrently(receiver.spark, read_and_validate, _DELTA_TABLES),
        )
    )
    with receiver.commit() as changes:

        def apply_changes(mart: Table) -> None:
            target = get_receiver_table(mart)
            removed = deltas[mart.removed]
            if row_counts[mart.removed.name]:
                partition_ids = collect_partition_ids(target, removed)
                changes.replace(
                    target,
                    subtract_rows(receiver.read(target, partition_ids), removed),
                    partition_ids,
                )
            if row_counts[mart.added.name]:
                added = deltas[mart.added].withColumn("run_number", lit(number))
                # The first delivery already has the sender's partition layout.
                changes.append(target, added, arranged=number == 1)

        run_concurrently(receiver.spark, apply_changes, MARTS_WITH_DELTAS)
        changes.record("deliveries", number)


def apply_pending_deliveries(receiver: Store, outbox: Outbox) -> None:
    """Apply all pending deliveries to the receiver in order."""
    for number in range(_get_last_applied_delivery(receiver) + 1, outbox.latest() + 1):
        apply_delivery(receiver, outbox, number)


def _get_last_applied_delivery(receiver: Store) -> int:
    return receiver.progress("deliveries") or 0


def _get_changes_since(
    store: Store, mart: Table, version: int
) -> tuple[DataFrame, DataFrame]:
    if not version:
        return store.read(mart), mart.empty(store.spark)
    added, removed = (
        store.read_since(table, version) for table in (mart.added, mart.removed)
    )
    return (
        (added, removed) if removed.isEmpty() else compute_net_changes(added, removed)
    )

"""Streaming aggregates: the latest revision of each order, and daily charge totals.

Both count rows that may be redelivered at any time. Each batch is deduplicated against a state
table of rows already counted, and only the new rows are merged into the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.rules import holds
from martwright.functions.times import to_calendar_date
from martwright.marts.charges import is_finalized, is_not_voided, performed_since
from martwright.marts.orders import CURRENT_VERSION
from martwright.operators.frames import union_by_name, deduplicate_by_key
from martwright.operators.incremental import filter_to_batch_keys, filter_new_keys
from martwright.plans.workspace import Workspace
from martwright.sources.delivery import Sources
from martwright.sources.schemas import CLINICAL_ORDERS
from martwright.storage.store import PendingChanges, Store, collect_partition_ids
from martwright.storage.tables import Table, partition_by_id
from martwright.streaming.runner import build_batch_writer

SEEN_REVISIONS = Table(
    "seen_order_revisions", CLINICAL_ORDERS.ddl, partition_by_id("orc_set_id")
)
CURRENT_ORDERS = Table(
    "current_orders",
    f"{CLINICAL_ORDERS.ddl}, revisions bigint",
    partition_by_id("orc_set_id"),
)
COUNTED_CHARGES = Table(
    "counted_charges",
    """chg_id bigint, service_date date, rend_fac_id bigint, finalized_charges bigint,
    units decimal(18,4)""",
    partition=partition_by_id("chg_id"),
)
DAILY_CHARGE_TOTALS = Table(
    "daily_charge_totals",
    """service_date date, rend_fac_id bigint, charges bigint, finalized_charges bigint,
    units decimal(28,4)""",
    partition="year(service_date)",
)


def _record_new_keys(
    store: Store,
    changes: PendingChanges,
    state_table: Table,
    df: DataFrame,
    keys: list[str],
) -> DataFrame:
    """Append the rows with previously unseen keys to the state table, and return them."""
    existing_df = filter_to_batch_keys(store.read_around(state_table, df), df, keys[0])
    return changes.append(
        state_table, filter_new_keys(deduplicate_by_key(df, *keys), existing_df, keys)
    )


def follow_current_orders(work: Workspace, streams: Sources) -> DataStreamWriter:
    """Upsert each order's latest revision: version 0 if it has arrived, otherwise the highest."""
    store = work.store
    sort_key = struct(col("version") == CURRENT_VERSION, "version")
    revision = struct(
        *(name for name in CLINICAL_ORDERS.columns if name != "orc_set_id")
    )

    def merge_batch(batch_df: DataFrame, changes: PendingChanges) -> None:
        new_df = _record_new_keys(
            store, changes, SEEN_REVISIONS, batch_df, ["orc_set_id", "version"]
        )
        affected_partitions = collect_partition_ids(CURRENT_ORDERS, new_df)
        merged_df = (
            union_by_name(
                [
                    store.read(CURRENT_ORDERS, affected_partitions),
                    new_df.withColumn("revisions", lit(1)),
                ]
            )
            .groupBy("orc_set_id")
            .agg(
                max_by(revision, sort_key).alias("newest"),
                F.sum("revisions").alias("revisions"),
            )
            .select("orc_set_id", "newest.*", "revisions")
        )
        changes.replace(CURRENT_ORDERS, merged_df, affected_partitions)

    return build_batch_writer(
        streams.clinical_orders, store, CURRENT_ORDERS.name, merge_batch
    )


def follow_daily_charge_totals(work: Workspace, streams: Sources) -> DataStreamWriter:
    """Maintain daily charge counts and units by facility. Late charges update their service date."""
    store = work.store
    eligible_charges = streams.charge.where(
        is_not_voided() & performed_since(work.site.history_floor)
    )
    charge_stream = eligible_charges.select(
        "chg_id",
        to_calendar_date("proc_dttm").alias("service_date"),
        "rend_fac_id",
        holds(is_finalized()).cast("long").alias("finalized_charges"),
        coalesce("days_units", lit(0)).alias("units"),
    )

    def merge_batch(batch_df: DataFrame, changes: PendingChanges) -> None:
        new_df = _record_new_keys(store, changes, COUNTED_CHARGES, batch_df, ["chg_id"])
        affected_years = collect_partition_ids(DAILY_CHARGE_TOTALS, new_df)
        totals_df = (
            union_by_name(
                [
                    store.read(DAILY_CHARGE_TOTALS, affected_years),
                    new_df.withColumn("charges", lit(1)),
                ]
            )
            .groupBy("service_date", "rend_fac_id")
            .agg(
                F.sum("charges").alias("charges"),
                F.sum("finalized_charges").alias("finalized_charges"),
                F.sum("units").cast("decimal(28,4)").alias("units"),
            )
        )
        changes.replace(DAILY_CHARGE_TOTALS, totals_df, affected_years)

    return build_batch_writer(
        charge_stream, store, DAILY_CHARGE_TOTALS.name, merge_batch
    )

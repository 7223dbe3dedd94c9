"""Maintain a current-state table of drug administrations, with corrections and voids applied."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from martwright.functions.rules import holds, all_not_null
from martwright.functions.times import timestamp_ntz_lit
from martwright.marts.drugs import was_given
from martwright.operators.frames import union_by_name
from martwright.plans.replays import CUTOFF
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.settings import DrugRules
from martwright.storage.store import Store, collect_partition_ids
from martwright.storage.tables import Table, partition_by_id

LATEST_CHARTINGS = Table(
    "latest_chartings",
    """rxa_set_id bigint, pat_id1 bigint, adm_dttm timestamp_ntz, adm_code bigint,
    adm_amount decimal(18,4), status_enum int, create_dttm timestamp_ntz""",
    partition=partition_by_id("rxa_set_id"),
)

# Keep the latest charting. The other columns break ties independently of arrival order.
_PRECEDENCE_COLUMNS = (
    "create_dttm",
    "status_enum",
    "adm_dttm",
    "adm_amount",
    "adm_code",
    "pat_id1",
)


def upsert_chartings(store: Store, batch: DataFrame) -> None:
    """Upsert chartings into the stored table by rxa_set_id, rewriting only affected partitions.

    Voids are kept as tombstones, so a late-arriving older charting cannot undo them.
    """
    batch = LATEST_CHARTINGS.conform(batch)
    partition_ids = collect_partition_ids(LATEST_CHARTINGS, batch)
    latest = (
        union_by_name([store.read(LATEST_CHARTINGS, partition_ids), batch])
        .groupBy("rxa_set_id")
        .agg(F.max(struct(*_PRECEDENCE_COLUMNS)).alias("winner"))
    )
    with store.commit() as changes:
        changes.replace(
            LATEST_CHARTINGS, latest.select("rxa_set_id", "winner.*"), partition_ids
        )


def live_administrations(store: Store, rules: DrugRules) -> DataFrame:
    """Return the stored administrations whose latest charting records the dose as given."""
    return store.read(LATEST_CHARTINGS).where(
        all_not_null("adm_dttm") & was_given(rules)
    )


def administrations_upsert(
    spark: SparkSession,
    source_dir: str,
    options: Options = DEFAULT_OPTIONS,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Upsert chartings created before `cutoff`, then the rest; return the live administrations."""
    workspace = Workspace.open(spark, source_dir, options)
    before_cutoff = holds(col("create_dttm") < timestamp_ntz_lit(cutoff))
    for batch_filter in (before_cutoff, ~before_cutoff):
        upsert_chartings(
            workspace.store, workspace.sources.pharm_adm.where(batch_filter)
        )
    return live_administrations(workspace.store, workspace.site.drugs)

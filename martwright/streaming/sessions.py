"""Sessionize a stream of drug administrations into per-patient treatment sessions.

Time is bucketed into slots as long as the session gap. A patient's administrations in one slot
always share a session, and a new administration can only affect sessions that overlap its own slot
or the two adjacent ones. Only those sessions are rebuilt, however long the patient's history is.

Sessions are partitioned by start month, so a batch reads and rewrites only nearby months. The few
sessions longer than a day could overlap any month, so they are stored in a dedicated partition.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    lit,
    nullif,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter

from martwright.functions.rules import all_not_null
from martwright.functions.times import time_bucket
from martwright.marts.drugs import NO_DRUG, was_given
from martwright.operators.episodes import number_episodes
from martwright.operators.frames import union_by_name, materialize_temporarily
from martwright.operators.incremental import filter_to_batch_keys
from martwright.operators.joins import anti_join, semi_join, lookup_join
from martwright.plans.workspace import Workspace
from martwright.sources.delivery import Sources
from martwright.storage.store import PendingChanges, Store, collect_partition_ids
from martwright.storage.tables import Table, partition_by_month
from martwright.streaming.runner import build_batch_writer, get_overlapping_months

SESSION_ADMINISTRATIONS = Table(
    "session_chartings",
    "pat_id1 bigint, slot bigint, adm_dttm timestamp_ntz, rxa_set_id bigint, adm_code bigint",
    partition=partition_by_month("adm_dttm"),
)
_LONG_SESSION_PARTITION = 0
SESSIONS = Table(
    "infusion_sessions",
    """pat_id1 bigint, session_start timestamp_ntz, session_end timestamp_ntz,
    administrations bigint, drugs bigint""",
    partition=f"""if(session_end > session_start + INTERVAL 1 DAY,
    {_LONG_SESSION_PARTITION}, {partition_by_month("session_start")})""",
)
SESSION_GAP = timedelta(minutes=120)

_SLOT_KEYS = ["pat_id1", "slot"]
_SESSION_KEYS = ["pat_id1", "session_start"]


def sessionize(administrations: DataFrame) -> DataFrame:
    """Aggregate administrations, already bucketed into time slots, into one row per session."""
    slots = administrations.groupBy(_SLOT_KEYS).agg(
        F.min("adm_dttm").alias("first"), F.max("adm_dttm").alias("last")
    )
    slot_episodes = number_episodes(
        slots, ["pat_id1"], "first", SESSION_GAP, end="last"
    )
    return (
        lookup_join(administrations, slot_episodes, _SLOT_KEYS, "inner")
        .groupBy("pat_id1", "episode")
        .agg(
            F.min("adm_dttm").alias("session_start"),
            F.max("adm_dttm").alias("session_end"),
            count_distinct("rxa_set_id").alias("administrations"),
            count_distinct(nullif("adm_code", lit(NO_DRUG))).alias("drugs"),
        )
    )


def _explode_slots(sessions: DataFrame, margin: int) -> DataFrame:
    first_slot, last_slot = (
        time_bucket(col(name), SESSION_GAP) for name in ("session_start", "session_end")
    )
    return sessions.withColumn(
        "slot", explode(sequence(first_slot - margin, last_slot + margin))
    )


def _read_session_administrations(store: Store, sessions: DataFrame) -> DataFrame:
    month_range = sequence(
        expr(partition_by_month("session_start")),
        expr(partition_by_month("session_end")),
    )
    months = {
        month for (month,) in sessions.select(explode(month_range)).distinct().collect()
    }
    administrations = filter_to_batch_keys(
        store.read(SESSION_ADMINISTRATIONS, months), sessions, "pat_id1"
    )
    return semi_join(administrations, _explode_slots(sessions, margin=0), _SLOT_KEYS)


def follow_infusion_sessions(work: Workspace, streams: Sources) -> DataStreamWriter:
    """Maintain the sessions table, rebuilding sessions that late-arriving rows extend or merge."""
    store = work.store
    administration_stream = streams.pharm_adm.where(
        all_not_null("pat_id1", "adm_dttm") & was_given(work.site.drugs)
    )
    bucketed_stream = administration_stream.withColumn(
        "slot", time_bucket(col("adm_dttm"), SESSION_GAP)
    )

    def merge_batch(batch_df: DataFrame, changes: PendingChanges) -> None:
        new_df = changes.append(SESSION_ADMINISTRATIONS, batch_df.distinct())
        margin = 2 * SESSION_GAP
        candidate_partitions = get_overlapping_months(
            new_df, "adm_dttm", timedelta(days=1) + margin, margin
        ) | {_LONG_SESSION_PARTITION}
        candidate_sessions = filter_to_batch_keys(
            store.read(SESSIONS, candidate_partitions), new_df, "pat_id1"
        )
        matched_slots = semi_join(
            _explode_slots(candidate_sessions, margin=1), new_df, _SLOT_KEYS
        )
        with materialize_temporarily(
            matched_slots.drop("slot").distinct()
        ) as stale_sessions:
            existing_df = _read_session_administrations(store, stale_sessions)
            with materialize_temporarily(
                sessionize(union_by_name([existing_df, new_df]))
            ) as rebuilt_sessions:
                affected_partitions = collect_partition_ids(
                    SESSIONS, union_by_name([stale_sessions, rebuilt_sessions])
                )
                unchanged_sessions = anti_join(
                    store.read(SESSIONS, affected_partitions),
                    stale_sessions,
                    _SESSION_KEYS,
                )
                changes.replace(
                    SESSIONS,
                    union_by_name([unchanged_sessions, rebuilt_sessions]),
                    affected_partitions,
                )

    return build_batch_writer(
        SESSION_ADMINISTRATIONS.conform(bucketed_stream),
        store,
        SESSIONS.name,
        merge_batch,
    )

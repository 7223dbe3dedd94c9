"""Update the four incremental marts from streams, using the same rules as the batch refresh.

The large lookup tables and stored marts are first pruned to the micro-batch's partitions and keys.
A small batch therefore skips most of their files and shuffles only the rows relevant to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from martwright.marts.charges import CHARGES
from martwright.marts.diagnoses import (
    DIAGNOSES,
    DIAGNOSIS_FACT_KEY,
    DiagnosisTextLookup,
)
from martwright.marts.drugs import DRUGS
from martwright.marts.patients import PATIENTS
from martwright.marts.visits import VISITS
from martwright.operators.frames import materialize_temporarily
from martwright.operators.incremental import filter_to_batch_keys
from martwright.plans.refresh import (
    append_charges,
    append_diagnoses,
    append_doses,
    append_visits,
)
from martwright.plans.workspace import Workspace
from martwright.sources.delivery import Sources
from martwright.storage.store import PendingChanges
from martwright.streaming.runner import build_batch_writer


def _restrict_to_batch_patients(work: Workspace, batch_df: DataFrame) -> Workspace:
    return work.narrowed(
        patients=filter_to_batch_keys(work.patients, batch_df, "pat_id1")
    )


def follow_visits(work: Workspace, streams: Sources) -> DataStreamWriter:
    """Append all rows of a schedule set once a streamed appointment qualifies it as a visit."""
    work.keep(PATIENTS)

    def merge_batch(batch_df: DataFrame, changes: PendingChanges) -> None:
        with materialize_temporarily(
            filter_to_batch_keys(work.sources.schedule_rev, batch_df, "sch_id")
        ) as revisions:
            schedule_sets = (
                _restrict_to_batch_patients(work, revisions)
                .narrowed(schedule_rev=revisions)
                .qualifying(batch_df)
            )
            existing_df = filter_to_batch_keys(
                work.store.read_around(VISITS, revisions), revisions, "sch_set_id"
            )
            append_visits(work, changes, schedule_sets, existing_df)

    return build_batch_writer(streams.vw_schedule, work.store, VISITS.name, merge_batch)


def follow_charges(work: Workspace, streams: Sources) -> DataStreamWriter:
    """Append streamed charges that are not stored yet, however late they arrive."""
    work.keep(PATIENTS, VISITS)

    def merge_batch(batch_df: DataFrame, changes: PendingChanges) -> None:
        # A redelivered charge is an exact duplicate, so only its own year partition can contain it.
        dated_df = batch_df.withColumnRenamed("proc_dttm", "appt_date")
        existing_df = filter_to_batch_keys(
            work.store.read_around(CHARGES, dated_df), batch_df, "chg_id"
        )
        with _restrict_to_batch_patients(work, batch_df).new_links(
            batch_df, existing_df
        ) as links:
            append_charges(work, changes, links)

    return build_batch_writer(streams.charge, work.store, CHARGES.name, merge_batch)


def follow_diagnoses(work: Workspace, streams: Sources) -> DataStreamWriter:
    """Append patient-day diagnoses from streamed charges, skipping those already stored."""
    work.keep(PATIENTS, VISITS)

    def merge_batch(batch_df: DataFrame, changes: PendingChanges) -> None:
        with _restrict_to_batch_patients(work, batch_df).around_charges(
            batch_df
        ) as batch_workspace:
            append_diagnoses(work, changes, batch_workspace.billable_links(batch_df))

    return build_batch_writer(streams.charge, work.store, DIAGNOSES.name, merge_batch)


def follow_administrations(work: Workspace, streams: Sources) -> DataStreamWriter:
    """Append each streamed dose that differs from all stored doses, including late and tied ones."""
    work.keep(VISITS)

    def merge_batch(batch_df: DataFrame, changes: PendingChanges) -> None:
        existing_df = filter_to_batch_keys(
            work.store.read_around(DRUGS, batch_df), batch_df, "rxa_set_id"
        )
        append_doses(work, changes, batch_df, existing_df)

    return build_batch_writer(streams.pharm_adm, work.store, DRUGS.name, merge_batch)


def deduplicate_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Return one row per patient-day diagnosis, whose stored visit keys depend on the batching."""
    text_lookup = DiagnosisTextLookup(diagnoses)
    grouped_facts = text_lookup.left_out(diagnoses).groupBy(
        *DIAGNOSIS_FACT_KEY, "other_texts"
    )
    deduplicated_df = text_lookup.restored(
        grouped_facts.agg(F.min("visit_key").alias("visit_key"))
    )
    return deduplicated_df.select(
        *DIAGNOSIS_FACT_KEY, "diag_code", "diag_desc", "visit_key"
    )

"""Refresh the stored marts from a delivery of the source tables.

The patient and code marts are fully rebuilt. The other four are append-only: stored rows are never
updated, so data already sent downstream stays valid. Each mart is committed together with its
delta and the run time, so an interrupted run can be retried safely.

Rows can arrive arbitrarily late, so the full history has to be compared. The comparison uses only
key columns. Wide tables and lookup tables are then filtered to the new keys before any join.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, explode, lit, xxhash64

from martwright.functions.rules import all_not_null
from martwright.functions.times import timestamp_ntz_lit
from martwright.marts.charges import CHARGES
from martwright.marts.codes import CODES
from martwright.marts.diagnoses import (
    DIAGNOSES,
    DIAGNOSIS_FACT_KEY,
    extract_coded_diagnoses,
    enrich_diagnoses,
)
from martwright.marts.drugs import (
    CHARTING_KEY,
    DRUGS,
    decode_chartings,
    with_charting_key,
)
from martwright.marts.listing import (
    DELTAS,
    MARTS,
    FULL_REFRESH_MARTS,
    MART_DEPENDENCIES,
)
from martwright.marts.patients import PATIENTS
from martwright.marts.visits import VISITS
from martwright.operators.frames import union_by_name, materialize_temporarily
from martwright.operators.incremental import (
    filter_to_batch_keys,
    high_water_mark,
    filter_new_keys,
)
from martwright.operators.joins import disable_broadcast
from martwright.plans.views import Publication
from martwright.plans.workspace import Options, Workspace
from martwright.session import run_concurrently
from martwright.settings import Site
from martwright.storage.store import PendingChanges, Store
from martwright.storage.tables import Table

log = logging.getLogger(__name__)


def rebuild_patients(work: Workspace, changes: PendingChanges) -> DataFrame:
    """Overwrite the patient mart, sorted by id so that id lookups benefit from data skipping."""
    return changes.replace(
        PATIENTS, work.derive(PATIENTS).orderBy("pat_id1", "mrn", "pat_name")
    )


def _rebuild_codes(work: Workspace, changes: PendingChanges) -> None:
    changes.replace(CODES, work.derive(CODES))


def append_visits(
    work: Workspace,
    changes: PendingChanges,
    appointments: DataFrame,
    existing: DataFrame,
) -> None:
    """Append visits whose sch_set_id is not in `existing` to the visit mart and its delta."""
    new_keys = filter_new_keys(
        appointments.select("sch_set_id").distinct(), existing, "sch_set_id"
    )
    with (
        materialize_temporarily(new_keys) as new_keys,
        work.around_slips(new_keys) as batch_workspace,
    ):
        visits = batch_workspace.stamp(batch_workspace.visit_rows(arranged=True))
        changes.append(VISITS, visits, as_delta=True, arranged=True)


def _load_new_visits(work: Workspace, changes: PendingChanges) -> None:
    appointments = work.qualifying(work.sources.vw_schedule)
    append_visits(work, changes, appointments, work.store.read(VISITS))


def append_charges(
    work: Workspace, changes: PendingChanges, linked_charges: DataFrame
) -> None:
    """Append linked charges to the charge mart and its delta."""
    changes.append(CHARGES, work.stamp(work.charge_rows(linked_charges)), as_delta=True)


def _load_new_charges(work: Workspace, changes: PendingChanges) -> None:
    charges, existing = work.sources.charge, None
    if work.store.holds(CHARGES):
        # Drop charges with a null id, which would otherwise be appended again on every run.
        charges = charges.where(all_not_null("chg_id"))
        existing = work.store.read(CHARGES)
    with work.new_links(charges, existing) as linked_charges:
        append_charges(work, changes, linked_charges)


def append_diagnoses(
    work: Workspace, changes: PendingChanges, linked_charges: DataFrame
) -> None:
    """Append the linked charges' new patient-day diagnoses to the diagnosis mart and its delta.

    Descriptions are added after the anti join to keep them out of its shuffle.
    """
    if not work.store.holds(DIAGNOSES):
        changes.append(
            DIAGNOSES, work.stamp(work.diagnosis_rows(linked_charges)), as_delta=True
        )
        return
    with materialize_temporarily(extract_coded_diagnoses(linked_charges)) as candidates:
        existing = filter_to_batch_keys(
            work.store.read_around(DIAGNOSES, candidates), candidates, "pat_id1"
        )
        new_diagnoses = candidates.join(
            disable_broadcast(existing), list(DIAGNOSIS_FACT_KEY), "left_anti"
        )
        enriched = enrich_diagnoses(new_diagnoses, work.sources.diagnosis_book)
        changes.append(DIAGNOSES, work.stamp(enriched), as_delta=True)


def _load_new_diagnoses(work: Workspace, changes: PendingChanges) -> None:
    """Load new diagnoses, reprocessing earlier charges only if the dictionary's ids changed."""
    store, version = work.store, work.store.version
    log.info("diagnoses held %d rows before this run", store.read(DIAGNOSES).count())

    (dictionary_hash,) = work.sources.diagnosis_book.select(
        bit_xor(xxhash64("tpg_id"))
    ).first()
    reader_id = f"diagnoses from charges, dictionary {dictionary_hash}"
    if store.holds(CHARGES) and (last_read_version := store.progress(reader_id)):
        append_diagnoses(work, changes, store.read_since(CHARGES, last_read_version))
    else:
        append_diagnoses(work, changes, work.charges)
    changes.record(reader_id, version)


def append_doses(
    work: Workspace, changes: PendingChanges, chartings: DataFrame, existing: DataFrame
) -> None:
    """Append doses whose charting key is not in `existing`, including late-arriving ones."""
    decoded = with_charting_key(
        decode_chartings(work.given(chartings), work.sources.label_book)
    )
    keys = decoded.select(*CHARTING_KEY).distinct()
    with (
        materialize_temporarily(
            filter_new_keys(keys, with_charting_key(existing), CHARTING_KEY)
        ) as new_keys,
        materialize_temporarily(
            filter_to_batch_keys(chartings, new_keys, "rxa_set_id")
        ) as batch,
    ):
        doses = with_charting_key(work.around_chartings(batch).drug_rows(batch))
        changes.append(
            DRUGS, work.stamp(doses.join(new_keys, list(CHARTING_KEY), "left_semi"))
        )


def _load_new_doses(work: Workspace, changes: PendingChanges) -> None:
    existing = work.store.read(DRUGS)
    chartings = work.sources.pharm_adm
    if not work.store.holds(DRUGS):
        doses = work.around_chartings(work.given(chartings)).drug_rows(
            chartings, arranged=True
        )
        changes.append(DRUGS, work.stamp(doses), arranged=True)
    elif work.site.drugs.accept_late_doses:
        append_doses(work, changes, chartings, existing)
    else:
        watermark = high_water_mark(
            existing, "adm_start_dttm", timestamp_ntz_lit(work.site.history_floor)
        )
        with materialize_temporarily(
            work.given(chartings).where(col("adm_dttm") > watermark)
        ) as batch:
            doses = work.around_chartings(batch).drug_rows(batch, arranged=True)
            changes.append(DRUGS, work.stamp(doses), arranged=True)


_REFRESH_STEPS: dict[Table, Callable[[Workspace, PendingChanges], object]] = {
    PATIENTS: rebuild_patients,
    CODES: _rebuild_codes,
    VISITS: _load_new_visits,
    CHARGES: _load_new_charges,
    DIAGNOSES: _load_new_diagnoses,
    DRUGS: _load_new_doses,
}


def _refresh_mart(work: Workspace, mart: Table, publication: Publication) -> None:
    writer_id = f"refresh of {mart.name}"
    run_id = work.run_time.isoformat()
    if work.store.has_applied(writer_id, run_id):
        log.info("%s: run %s was finished earlier", mart.name, run_id)
        return
    with work.store.commit() as changes:
        _REFRESH_STEPS[mart](work, changes)
        changes.record(writer_id, run_id)
        publication.hold_back(changes)
    log.info("%s: run %s committed", mart.name, run_id)


def _resolve_dependencies(store: Store, marts: Iterable[Table]) -> set[Table]:
    """Return `marts` and their transitive dependencies.

    A full-refresh dependency that is not stored is skipped, as deriving it gives identical rows.
    """
    required = set(marts)
    for mart in reversed(MARTS):
        if mart in required:
            required |= {
                m
                for m in MART_DEPENDENCIES[mart]
                if m not in FULL_REFRESH_MARTS or store.holds(m)
            }
    return required


def refresh(work: Workspace, *marts: Table) -> None:
    """Refresh the given marts after their dependencies, skipping any that this run has committed.

    A run is identified by its run time, which must not be earlier than the previous run's.
    Independent marts are refreshed concurrently.
    """
    pending, publication = _resolve_dependencies(work.store, marts), Publication(
        work.store
    )
    while pending:
        ready = [
            mart
            for mart in MARTS
            if mart in pending and pending.isdisjoint(MART_DEPENDENCIES[mart])
        ]
        run_concurrently(
            work.spark, lambda mart: _refresh_mart(work, mart, publication), ready
        )
        pending -= set(ready)
    if marts:
        publication.release()


def refresh_all(work: Workspace) -> None:
    """Validate every source table, then refresh all six marts and the three deltas."""
    work.sources.check_all()
    refresh(work, *MARTS)


def refresh_marts(
    spark: SparkSession, source_dir: str, store_dir: str, site: Site, run_time: datetime
) -> DataFrame:
    """Run the nightly job: refresh all marts and return statistics for the nine tables."""
    work = Workspace.open(spark, source_dir, Options(store_dir, site, run_time))
    refresh_all(work)
    return get_table_stats(work.store)


def _read_run_dates(store: Store) -> DataFrame:
    return union_by_name(
        store.read(table).select(lit(table.name).alias("table_name"), "run_date")
        for table in MARTS + DELTAS
    )


def count_rows_per_run(store: Store) -> DataFrame:
    """Count the rows in each stored table by run_date."""
    row_count = count("*").alias("row_count")
    return _read_run_dates(store).groupBy("table_name", "run_date").agg(row_count)


def get_table_stats(store: Store) -> DataFrame:
    """Return the row count and latest run_date of each of the nine tables, including empty ones."""
    table_names = explode(lit([table.name for table in MARTS + DELTAS])).alias(
        "table_name"
    )
    run_dates = union_by_name(
        [
            store.spark.range(1, numPartitions=1).select(table_names),
            _read_run_dates(store),
        ]
    )
    return run_dates.groupBy("table_name").agg(
        count("run_date").alias("row_count"), F.max("run_date").alias("latest_run_date")
    )

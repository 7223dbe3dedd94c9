"""Jobs that replay history as a series of daily refreshes.

Stored rows are immutable, so an incrementally loaded mart differs from one built in a single load:
a charge loaded before its visit keeps a fallback key, and a late-arriving dose is never loaded. A
replay reproduces that state from the current sources by limiting each run to rows entered before
a cutoff. The last run reads all rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright.marts.charges import CHARGES
from martwright.marts.diagnoses import DIAGNOSES
from martwright.marts.drugs import DRUGS
from martwright.marts.visits import VISITS
from martwright.operators.frames import union_by_name
from martwright.plans.refresh import refresh, refresh_all, get_table_stats
from martwright.plans.views import describe_views, publish_views
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.storage.tables import Table

CUTOFF = datetime(2021, 1, 1)


def iter_daily_runs(
    work: Workspace, cutoffs: Sequence[datetime | None]
) -> Iterator[Workspace]:
    """Yield one workspace per cutoff, a day apart and sharing one store. None means no cutoff."""
    if work.store.version:
        raise ValueError("a replay dates its runs ahead, so it needs an empty store")
    for day_offset, cutoff in enumerate(cutoffs):
        sources = work.sources.entered_before(cutoff) if cutoff else work.sources
        yield work.next_run(
            sources, run_time=work.run_time + timedelta(days=day_offset)
        )


def replay(work: Workspace, cutoff: datetime, *marts: Table) -> Workspace:
    """Refresh the marts as of `cutoff`, then with all rows. Return the second run's workspace."""
    for run in iter_daily_runs(work, [cutoff, None]):
        refresh(run, *marts)
    return run


def visits_refresh(
    spark: SparkSession,
    source_dir: str,
    options: Options = DEFAULT_OPTIONS,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Replay two refreshes of the visit mart, each appending the appointments not yet loaded."""
    return replay(Workspace.open(spark, source_dir, options), cutoff, VISITS).visits


def charges_refresh(
    spark: SparkSession,
    source_dir: str,
    options: Options = DEFAULT_OPTIONS,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Replay two refreshes of the charge mart, each appending the charges not yet loaded."""
    return replay(Workspace.open(spark, source_dir, options), cutoff, CHARGES).charges


def diagnoses_refresh(
    spark: SparkSession,
    source_dir: str,
    options: Options = DEFAULT_OPTIONS,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Replay two refreshes of the diagnosis mart, each appending new patient-day diagnoses."""
    return replay(
        Workspace.open(spark, source_dir, options), cutoff, DIAGNOSES
    ).diagnoses


def drugs_refresh(
    spark: SparkSession,
    source_dir: str,
    options: Options = DEFAULT_OPTIONS,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Replay two refreshes of the drug mart, each appending doses after the high-water mark."""
    return replay(Workspace.open(spark, source_dir, options), cutoff, DRUGS).drugs


def drugs_refresh_by_key(
    spark: SparkSession,
    source_dir: str,
    options: Options = DEFAULT_OPTIONS,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Replay two key-based refreshes of the drug mart, keeping late, tied and corrected doses."""
    site = replace(
        options.site, drugs=replace(options.site.drugs, accept_late_doses=True)
    )
    return drugs_refresh(spark, source_dir, replace(options, site=site), cutoff)


def refresh_all_marts(
    spark: SparkSession,
    source_dir: str,
    options: Options = DEFAULT_OPTIONS,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Replay three refreshes of all marts, the last with no new data, and return per-run stats."""
    reports = []
    runs = iter_daily_runs(
        Workspace.open(spark, source_dir, options), [cutoff, None, None]
    )
    for run_number, run in enumerate(runs, start=1):
        refresh_all(run)
        reports.append(
            get_table_stats(run.store).select(lit(run_number).alias("run_number"), "*")
        )
    return union_by_name(reports)


def mart_sql_views(
    spark: SparkSession,
    source_dir: str,
    options: Options = DEFAULT_OPTIONS,
    cutoff: datetime = CUTOFF,
    database: str = "replayed_marts",
) -> DataFrame:
    """Replay two refreshes of all marts and describe the published SQL views after each."""
    reports = []
    runs = iter_daily_runs(Workspace.open(spark, source_dir, options), [cutoff, None])
    for run_number, run in enumerate(runs, start=1):
        refresh_all(run)
        if run_number == 1:
            publish_views(run.store, database)
        view_summary = describe_views(spark, database)
        reports.append(view_summary.select(lit(run_number).alias("run_number"), "*"))
    return union_by_name(reports)

"""Command-line interface to refresh the marts, run batch or streaming jobs and maintain the store."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from typing import get_type_hints

from pyspark.errors import AnalysisException

from martwright import streaming
from martwright.jobs import JOBS
from martwright.maintenance.corrections import merge_charge_corrections
from martwright.maintenance.deliveries import (
    Outbox,
    apply_pending_deliveries,
    deliver,
    prune_delivered_journal,
)
from martwright.marts.listing import INCREMENTAL_MARTS
from martwright.plans.refresh import refresh_all, get_table_stats
from martwright.plans.views import publish_views, update_views
from martwright.plans.workspace import Options, Workspace
from martwright.session import build_session
from martwright.settings import Site, from_json_value
from martwright.sources.delivery import Sources
from martwright.sources.extracts import ingest_extracts, get_quarantine_table
from martwright.sources.schemas import VW_SCHEDULE
from martwright.sources.warehouse import Warehouse, read_procedures
from martwright.storage.folders import HadoopPath
from martwright.storage.store import Store
from martwright.streaming.coverage import CHARGE_ENTRIES
from martwright.streaming.runner import read_source_streams
from martwright.streaming.sessions import SESSION_ADMINISTRATIONS
from martwright.streaming.tallies import COUNTED_CHARGES, SEEN_REVISIONS

STREAMS = {
    name.removeprefix("follow_"): getattr(streaming, name) for name in streaming.__all__
}
STREAM_STATE_TABLES = (
    CHARGE_ENTRIES,
    COUNTED_CHARGES,
    SEEN_REVISIONS,
    SESSION_ADMINISTRATIONS,
)


def _build_options(args: argparse.Namespace) -> Options:
    site = Site.from_json(args.site.read_text()) if args.site else Site()
    return Options(args.store, site, args.run_time)


def _build_workspace(args: argparse.Namespace) -> Workspace:
    options = _build_options(args)
    spark = build_session()
    if args.database:
        sources = Sources.from_catalog(spark, args.database)
    else:
        sources = Sources.from_folder(spark, args.sources)
    if args.warehouse:
        warehouse = Warehouse(**json.loads(args.warehouse.read_text()))
        sources = sources.replacing(proc_dim=read_procedures(spark, warehouse))
    return Workspace(sources, options)


def _refresh(args: argparse.Namespace) -> None:
    """Refresh all six marts. To resume an interrupted run, pass the same --run-time."""
    workspace = _build_workspace(args)
    refresh_all(workspace)
    get_table_stats(workspace.store).orderBy("table_name").show(truncate=False)


def _repair(args: argparse.Namespace) -> None:
    """Merge voids, relinks and other corrections into the stored charge mart."""
    actions = merge_charge_corrections(_build_workspace(args), args.stored_visits)
    actions.groupBy("action").count().show()


def _follow(args: argparse.Namespace) -> None:
    """Stream Parquet files from a landing directory to keep a stored table up to date."""
    workspace = _build_workspace(args)
    writer = STREAMS[args.stream](
        workspace, read_source_streams(workspace.spark, args.landing)
    )
    if args.every:
        writer = writer.trigger(processingTime=args.every)
    writer.start().awaitTermination()


def _run(args: argparse.Namespace) -> None:
    """Run a batch job, reading marts from --store and computing any that are missing."""
    job = JOBS[args.job]
    type_hints = get_type_hints(job)
    if unknown := sorted(args.parameters.keys() - type_hints.keys()):
        raise ValueError(f"{args.job} has no parameter {', '.join(unknown)}")
    parameters = {
        key: from_json_value(type_hints[key], v, key)
        for key, v in args.parameters.items()
    }
    result = job(build_session(), args.sources, _build_options(args), **parameters)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _land(args: argparse.Namespace) -> None:
    """Ingest new CSV extracts of the appointment view and quarantine malformed records."""
    store = Store(build_session(), args.store)
    ingested_count = ingest_extracts(store, args.extracts, VW_SCHEDULE).count()
    print(
        f"{ingested_count} rows landed, {store.read(get_quarantine_table(VW_SCHEDULE)).count()} in quarantine"
    )


def _compact(args: argparse.Namespace) -> None:
    """Compact the incremental and stream state tables, and print unused directories."""
    store = Store(build_session(), args.store)
    for table in filter(store.holds, INCREMENTAL_MARTS + STREAM_STATE_TABLES):
        store.compact(table)
    prune_delivered_journal(store)
    update_views(store)
    for folder in store.unused_folders():
        print(folder)


def _deliver(args: argparse.Namespace) -> None:
    """Write all pending changes to the visit, charge and diagnosis marts to the store's outbox."""
    print(f"delivery {deliver(Store(build_session(), args.store))} is the newest")


def _receive(args: argparse.Namespace) -> None:
    """Apply an outbox's new deliveries to a downstream store."""
    spark = build_session()
    apply_pending_deliveries(
        Store(spark, args.store), Outbox(HadoopPath(spark, args.outbox))
    )


def _views(args: argparse.Namespace) -> None:
    """Publish the marts and deltas as SQL views, and optionally query them."""
    spark = build_session()
    publish_views(Store(spark, args.store), args.database)
    if args.query:
        spark.sql(args.query).show(truncate=False)


def _jobs(_: argparse.Namespace) -> None:
    """List the jobs that `run` accepts."""
    for name, job in JOBS.items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")


def _add_run_options(
    parser: argparse.ArgumentParser, *, needs_store: bool = True
) -> None:
    parser.add_argument(
        "--store", required=needs_store, help="folder of the stored tables"
    )
    parser.add_argument("--site", type=Path, help="JSON file of site settings")
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now().replace(microsecond=0),
        help="wall-clock time that identifies the run (default: now)",
    )


def _add_workspace_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--sources", help="folder of <table>.parquet source tables"
    )
    source_group.add_argument(
        "--database", help="catalog database that holds the source tables"
    )
    parser.add_argument(
        "--warehouse",
        type=Path,
        help="JSON file with the billing warehouse's url and properties",
    )
    _add_run_options(parser)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    _add_workspace_options(add_command("refresh", _refresh))
    repair = add_command("repair", _repair)
    repair.add_argument(
        "--stored-visits", action="store_true", help="link to the stored visits"
    )
    _add_workspace_options(repair)

    follow = add_command("follow", _follow)
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument(
        "--landing", required=True, help="folder with a subfolder per table"
    )
    follow.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    _add_workspace_options(follow)

    run = add_command("run", _run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "--sources", required=True, help="folder of <table>.parquet source tables"
    )
    run.add_argument(
        "--parameters", type=json.loads, default={}, help="the job's own, as JSON"
    )
    run.add_argument(
        "--output", help="new folder for the result (default: show its first rows)"
    )
    _add_run_options(run, needs_store=False)

    land = add_command("land", _land)
    land.add_argument(
        "--extracts", required=True, help="folder of comma-separated files"
    )
    receive = add_command("receive", _receive)
    receive.add_argument(
        "--outbox", required=True, help="the sender's outbox, or a copy of it"
    )
    views = add_command("views", _views)
    views.add_argument(
        "--database", default="marts", help="catalog database for the views"
    )
    views.add_argument("--query", help="SQL to run once they are published")
    for subparser in (
        land,
        receive,
        views,
        add_command("deliver", _deliver),
        add_command("compact", _compact),
    ):
        subparser.add_argument(
            "--store", required=True, help="folder of the stored tables"
        )
    add_command("jobs", _jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On invalid settings or sources, print the error and exit with status 2."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.action(args)
    except (ValueError, AnalysisException) as exc:
        parser.exit(2, f"martwright: {exc}\n")

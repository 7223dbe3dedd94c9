"""Fault injection: drop a local session's shuffle output, as when a cluster loses a worker."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def simulate_worker_loss(spark: SparkSession, every: int = 4) -> Iterator[None]:
    """Report the local worker as lost once per `every` stages, forcing Spark to retry stages."""
    scala_context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    host = scala_context.env().blockManager().blockManagerId().host()

    def inject_failures() -> int:
        seen_stage_ids, failure_count = set(), 0
        while not stop_event.wait(0.01):
            seen_stage_ids.update(
                spark.sparkContext.statusTracker().getActiveStageIds()
            )
            if len(seen_stage_ids) // every > failure_count:
                failure_count = len(seen_stage_ids) // every
                scala_context.dagScheduler().workerRemoved(
                    "local", host, "lost on purpose"
                )
        return failure_count

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result(), "the job ended before any loss"

"""Spark session configuration and a helper for running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_FILE_WRITERS = 24

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    FORCE_SKEW_JOIN_SETTING: "true",
    # Above 2,000 shuffle partitions Spark reports only average block sizes, which hides hot keys.
    # Record accurate sizes for skewed blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh compiles more stages than the default codegen cache holds, and every later run or
    # batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the deployment."""
    config = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("martwright").config(map=config).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Let adaptive query execution split a skewed join even if that adds a shuffle.

    By default Spark leaves a hot key in one task if the next operator could reuse the join's
    partitioning, e.g. a join on patient followed by a group-by on patient and day. An explicitly
    configured value is not overridden.
    """
    if spark.conf.get(FORCE_SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_SETTING, "true")


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let a task write several partitions concurrently instead of sorting and spilling its rows.

    A task that exceeds the writer limit falls back to sorting the remaining rows. An explicitly
    configured value is not overridden.
    """
    if spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is None:
        spark.conf.set(MAX_FILE_WRITERS_SETTING, _MAX_FILE_WRITERS)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently so stragglers don't leave executors idle.

    If an action fails, its exception is raised after all actions have finished.
    """
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]

"""Write streams to the store with exactly-once semantics.

Clinical rows are entered minutes to years late, so no watermark would be safe. The stored tables
serve as the state instead: each micro-batch is merged into them and committed with its batch id,
so a batch that Spark replays after a failure is detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, sequence
from pyspark.sql.streaming import DataStreamWriter

from martwright.plans.views import update_views
from martwright.sources.delivery import Sources
from martwright.sources.schemas import SOURCE_TABLES
from martwright.storage.folders import HadoopPath
from martwright.storage.store import PendingChanges, Store
from martwright.storage.tables import partition_by_month


def read_source_streams(
    spark: SparkSession, landing_dir: str, files_per_batch: int = 1000
) -> Sources:
    """Read each source table as a stream of the Parquet files in `<landing_dir>/<name>`."""

    def open_stream(name: str) -> DataFrame:
        table = SOURCE_TABLES[name]
        source_dir = HadoopPath(spark, landing_dir) / name
        if source_dir.names():
            table.check(
                spark.read.parquet(source_dir.path, recursiveFileLookup=True).schema
            )
        reader = spark.readStream.schema(table.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(source_dir.path, recursiveFileLookup=True)

    return Sources(spark, open_stream)


def build_batch_writer(
    stream: DataFrame,
    store: Store,
    name: str,
    merge_batch: Callable[[DataFrame, PendingChanges], object],
) -> DataStreamWriter:
    """Build a writer that runs `merge_batch` on each micro-batch and commits the changes.

    The checkpoint is stored under the store root. By default the query stops once it has processed
    all available data. Set a different trigger to keep it running.
    """
    writer_id = f"stream of {name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_applied(writer_id, batch_id):
            return
        with store.commit() as changes:
            merge_batch(batch_df, changes)
            changes.record(writer_id, batch_id)
        update_views(store)

    checkpoint_dir = store.root / "checkpoints" / name
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir.path)
        .trigger(availableNow=True)
    )


def get_overlapping_months(
    df: DataFrame, time_col: str, before: timedelta, after: timedelta
) -> set[int]:
    """Return the month partitions overlapping `[time_col - before, time_col + after]` for any row."""
    bounds_df = df.select(col(time_col) - before, col(time_col) + after).toDF(
        "earliest", "latest"
    )
    month_range = sequence(
        expr(partition_by_month("earliest")), expr(partition_by_month("latest"))
    )
    return {
        month
        for (month,) in bounds_df.select(explode(month_range)).distinct().collect()
    }

"""Row-level diffs between two snapshots of a mart. Comparisons ignore run_date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from martwright.operators.bitmaps import build_bitmap, filter_by_bitmap
from martwright.operators.frames import union_by_name, stage

# A bitmap of this many hash values takes at most 16 MB.
_HASH_VALUES = 1 << 27


def compute_net_changes(
    inserts: DataFrame, deletes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the net (added, removed) rows after matching inserts and deletes cancel out."""
    signed = union_by_name(
        [inserts.withColumn("_sign", lit(1)), deletes.withColumn("_sign", lit(-1))]
    )
    aggregates = F.sum("_sign").alias("_sign"), F.max("run_date").alias("run_date")
    net_changes = stage(
        signed.groupBy(_data_columns(inserts)).agg(*aggregates).where("_sign != 0")
    )
    added, removed = (
        net_changes.where(condition).select(inserts.columns)
        for condition in ("_sign > 0", "_sign < 0")
    )
    return added, removed


def subtract_rows(df: DataFrame, to_remove: DataFrame) -> DataFrame:
    """Return the rows of `df` that are not in `to_remove`, using null-safe equality.

    Only rows that share a hash value with a row in `to_remove` are shuffled and compared in full.
    Both inputs are read twice, so they should be materialized on disk.
    """
    row_struct = struct(*_data_columns(to_remove))
    row_hash = pmod(xxhash64(*_data_columns(to_remove)), lit(_HASH_VALUES))
    bitmap = build_bitmap(to_remove, row_hash)
    false_positives = filter_by_bitmap(df, row_hash, bitmap).join(
        to_remove.select(row_struct.alias("_row")),
        row_struct == col("_row"),
        "left_anti",
    )
    return union_by_name(
        [filter_by_bitmap(df, row_hash, bitmap, "left_anti"), false_positives]
    )


def _data_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != "run_date"]

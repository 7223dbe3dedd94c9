"""New-row detection for incremental loads whose only state is the target table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, nullif, shiftright

from martwright.operators.bitmaps import build_bitmap, filter_by_bitmap
from martwright.operators.frames import materialize_temporarily, deduplicate_by_key
from martwright.operators.joins import Keys, anti_join, semi_join, as_key_list

_MOST_IDS_BROADCAST = 1_000_000
_MOST_BITMAP_BLOCKS = 500_000
_BITS_PER_COARSENING = 6


def filter_to_batch_keys(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the serial ids in `batch`, without shuffling the remaining rows.

    The batch's id range is pushed down to the scan, with the sentinel id 0 ("none") handled
    separately. A small batch is then broadcast directly, and a larger one as a bitmap. If the ids
    are too sparse for a bitmap, they are grouped into blocks coarse enough to broadcast, and the
    rows in those blocks go through a regular join. The batch is read several times, so it should
    be materialized.
    """
    nonzero_id = nullif(key, lit(0))
    count, min_id, max_id = batch.select(
        F.count(key), F.min(nonzero_id), F.max(nonzero_id)
    ).first()
    in_range = history.where(col(key).between(min_id, max_id) | (col(key) == 0))
    if (
        count > _MOST_IDS_BROADCAST
        and (bitmap := _build_bitmap_if_small(batch, key)) is not None
    ):
        return filter_by_bitmap(in_range, col(key), bitmap)
    shift_bits = 0
    blocks = batch.select(col(key).alias("_block"))
    while count > _MOST_IDS_BROADCAST:
        shift_bits += _BITS_PER_COARSENING
        blocks = batch.select(shiftright(key, shift_bits).alias("_block")).distinct()
        count = blocks.count()
    in_block = shiftright(key, shift_bits) == col("_block")
    candidates = in_range.join(broadcast(blocks), in_block, "left_semi")
    return semi_join(candidates, batch, key) if shift_bits else candidates


def exclude_batch_keys(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows that `filter_to_batch_keys` drops, with no shuffle if the bitmap is small."""
    if (bitmap := _build_bitmap_if_small(batch, key)) is None:
        return anti_join(history, batch, key)
    return filter_by_bitmap(history, col(key), bitmap, "left_anti")


@contextmanager
def deduplicate_for_batch(
    history: DataFrame, batch: DataFrame, key: str
) -> Iterator[DataFrame]:
    """Filter `history` to the batch's ids and deduplicate, shuffling only rows with duplicate ids.

    Each id in `batch` must occur there as many times as it does in `history`.
    """
    result = filter_to_batch_keys(history, batch, key)
    with materialize_temporarily(
        batch.groupBy(key).count().where("count > 1").select(key)
    ) as duplicate_keys:
        if not duplicate_keys.isEmpty():
            deduplicated = deduplicate_by_key(
                filter_to_batch_keys(history, duplicate_keys, key), key
            )
            result = exclude_batch_keys(result, duplicate_keys, key).unionByName(
                deduplicated
            )
        yield result


def _build_bitmap_if_small(batch: DataFrame, key: str) -> DataFrame | None:
    bitmap = build_bitmap(batch, col(key))
    return bitmap if bitmap.count() <= _MOST_BITMAP_BLOCKS else None


def filter_new_keys(
    candidates: DataFrame, existing: DataFrame, keys: Keys
) -> DataFrame:
    """Return the candidates whose key is not in `existing`, including late-arriving rows.

    For serial ids, the candidates are not shuffled if the bitmap of existing ids is small.
    """
    is_bigint_key = all((keys, "bigint") in df.dtypes for df in (candidates, existing))
    if is_bigint_key and (bitmap := _build_bitmap_if_small(existing, keys)) is not None:
        return filter_by_bitmap(candidates, col(keys), bitmap, "left_anti")
    existing_keys = existing.select(as_key_list(keys)).distinct()
    return candidates.join(existing_keys, as_key_list(keys), "left_anti").select(
        candidates.columns
    )


def high_water_mark(existing: DataFrame, time_column: str, default: Column) -> Column:
    """Return the latest `time_column` value, or `default` for an empty table, as a scalar subquery."""
    return existing.select(coalesce(F.max(time_column), default)).scalar()

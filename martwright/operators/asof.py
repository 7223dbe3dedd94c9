"""As-of and interval joins that avoid a per-key cross join of rows and events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from martwright.functions.rules import holds, all_not_null
from martwright.functions.times import time_bucket
from martwright.operators.frames import union_by_name
from martwright.operators.joins import lookup_join
from martwright.operators.sequences import (
    with_running_columns,
    forward_fill,
    backward_fill,
)

_SEARCHES_BY_DIRECTION = {
    "backward": {"before": forward_fill},
    "forward": {"after": backward_fill},
    "nearest": {"before": forward_fill, "after": backward_fill},
}


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    row_time: str,
    event_time: str,
    direction: Literal["backward", "forward", "nearest"],
    within: timedelta,
) -> DataFrame:
    """Add a `match` struct to each row: the closest event with the same keys, or null.

    `events` must be unique per key and time. An exact time match counts in every direction,
    `within` is inclusive, and ties go to the earlier event. Null keys and times never match.
    Rows and events are unioned into one timeline, so the cost is that of a sort regardless of how
    many of each a key has.
    """
    payload_columns = [name for name in events.columns if name not in keys]
    events_first = direction != "forward"
    timeline = union_by_name(
        [
            df.select(
                *keys,
                col(row_time).alias("time"),
                lit(events_first).alias("second_on_tie"),
                struct(*df.columns).alias("row"),
            ),
            events.where(all_not_null(*keys, event_time)).select(
                *keys,
                col(event_time).alias("time"),
                lit(not events_first).alias("second_on_tie"),
                struct(*payload_columns).alias("event"),
            ),
        ]
    )
    fills = {
        side: fill(col("event"))
        for side, fill in _SEARCHES_BY_DIRECTION[direction].items()
    }
    filled = with_running_columns(
        timeline, keys, ["time", "second_on_tie", "row"], **fills
    )

    distances = {side: F.abs(col(side)[event_time] - col("time")) for side in fills}
    min_distance = least(lit(within), *distances.values())
    match = coalesce(
        *(when(distances[side] == min_distance, col(side)) for side in fills)
    )
    return filled.where(col("row").isNotNull()).select("row.*", match.alias("match"))


def anti_join_within_interval(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    event_time: str,
    start: Column,
    length: timedelta,
) -> DataFrame:
    """Return the rows with no event for the same keys in [`start`, `start` + `length`].

    With time split into buckets of size `length`, a row's interval covers the end of one bucket
    and the beginning of the next, so only the first and last event of each bucket are needed.
    """
    event_ts = col(event_time)
    bucket = time_bucket(col(event_time), length)
    bucket_bounds = (
        events.select(
            *keys,
            event_ts,
            posexplode(array(bucket, bucket - 1)).alias("ahead", "slot"),
        )
        .groupBy(*keys, "slot")
        .agg(
            F.max(when(col("ahead") == 0, event_ts)).alias("last_in_slot"),
            F.min(when(col("ahead") == 1, event_ts)).alias("first_in_next"),
        )
    )
    has_event = (col("last_in_slot") >= start) | (
        col("first_in_next") <= start + length
    )
    bucketed = df.withColumn("slot", time_bucket(start, length))
    return (
        lookup_join(bucketed, bucket_bounds, [*keys, "slot"])
        .where(~holds(has_event))
        .select(df.columns)
    )

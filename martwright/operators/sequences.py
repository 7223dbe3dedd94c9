"""Running totals, row numbers and lag/lead over groups of any size.

A regular window processes each group in a single task. `with_running_columns` instead
range-partitions the rows into evenly sized slices, so that a skewed group spans many, and applies
the window per group and slice. Only a slice's first and last group can extend into another slice,
so at most two summary rows per slice need to be exchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from martwright.operators.frames import stage

_SLICE = "_slice"
_GROUP = "_group"


@dataclass(frozen=True)
class RunningColumn:
    """A running aggregate over an ordered group: either a sum or the nearest non-null value."""

    value: Column
    additive: bool = False
    from_end: bool = False
    own_row: bool = True

    def scan(
        self,
        value: Column,
        partition_by: Sequence[str],
        order: Sequence[str],
        own_row: bool,
    ) -> Column:
        """Accumulate `value` over a running window, including the current row if `own_row`."""
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*(desc(name) if self.from_end else asc(name) for name in order))
            .rowsBetween(
                Window.unboundedPreceding, Window.currentRow if own_row else -1
            )
        )
        if self.additive:
            return F.sum(value).over(window)
        return last(value, ignorenulls=True).over(window)

    def summary(self, order: Sequence[str]) -> Column:
        """Return the partial aggregate that a slice carries over to the next."""
        if self.additive:
            return F.sum(self.value)
        agg_func = min_by if self.from_end else max_by
        return agg_func(self.value, when(self.value.isNotNull(), struct(*order)))

    def combine(self, local: Column, carry_over: Column) -> Column:
        """Merge the slice-local result with the carry-over from earlier slices."""
        if self.additive:
            return coalesce(local + carry_over, local, carry_over)
        return coalesce(local, carry_over)


def running_total(value: Column) -> RunningColumn:
    """Sum `value` up to and including the current row."""
    return RunningColumn(value, additive=True)


def reverse_running_total(value: Column) -> RunningColumn:
    """Sum `value` from the current row to the end of its group."""
    return RunningColumn(value, additive=True, from_end=True)


def row_position() -> RunningColumn:
    """Return the 1-based row number within the group."""
    return running_total(lit(1))


def lag_struct(*columns: str) -> RunningColumn:
    """Return the previous row's `columns` as a struct, or null for a group's first row."""
    return RunningColumn(struct(*columns), own_row=False)


def lead_struct(*columns: str) -> RunningColumn:
    """Return the next row's `columns` as a struct, or null for a group's last row."""
    return RunningColumn(struct(*columns), from_end=True, own_row=False)


def forward_fill(value: Column) -> RunningColumn:
    """Return the nearest non-null `value` at or before the current row."""
    return RunningColumn(value)


def backward_fill(value: Column) -> RunningColumn:
    """Return the nearest non-null `value` at or after the current row."""
    return RunningColumn(value, from_end=True)


def with_running_columns(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **columns: RunningColumn
) -> DataFrame:
    """Add running columns per group of `keys`, or over the whole table if `keys` is empty.

    `order` sorts ascending with nulls first and should be unique within a group. Null keys form
    their own group.
    """
    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    partitioned = df.repartitionByRange(*keys, *order)
    sliced = stage(partitioned.withColumn(_SLICE, spark_partition_id()))
    local_results = sliced.withColumns(
        {
            name: spec.scan(spec.value, [_SLICE, *keys], order, spec.own_row)
            for name, spec in columns.items()
        }
    )
    group_key = struct(*keys) if keys else lit(0)
    carry_over = _compute_carry_over(
        sliced.withColumn(_GROUP, group_key), order, columns
    )
    return (
        local_results.withColumn(_GROUP, group_key)
        .join(broadcast(carry_over), [_SLICE, _GROUP], "left")
        .select(
            *df.columns,
            *(
                spec.combine(col(name), col(f"_carried_{name}")).alias(name)
                for name, spec in columns.items()
            ),
        )
    )


def with_global_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number. Unlike `with_running_columns`, this shuffles only once."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_columns = {
        _SLICE: spark_partition_id(),
        name: monotonically_increasing_id(),
    }
    sliced = stage(sorted_df.withColumns(position_columns))
    # One row per slice, so the unpartitioned window and the broadcast stay small.
    slice_stats = sliced.groupBy(_SLICE).agg(
        count("*").alias("rows"), F.max(name).alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy(_SLICE)) - col("last")
    with_offsets = sliced.join(
        broadcast(slice_stats.select(_SLICE, offset.alias("_offset"))), _SLICE
    )
    return with_offsets.select(*df.columns, (col(name) + col("_offset")).alias(name))


def _compute_carry_over(
    sliced: DataFrame, order: Sequence[str], columns: Mapping[str, RunningColumn]
) -> DataFrame:
    """Compute the carry-over from other slices for each slice's first and last group.

    The result and `boundary_groups` have at most two rows per shuffle partition, so both are safe
    to broadcast.
    """
    boundary_groups = (
        sliced.groupBy(_SLICE)
        .agg(array(F.min(_GROUP), F.max(_GROUP)).alias(_GROUP))
        .select(_SLICE, explode(_GROUP).alias(_GROUP))
    )
    summaries = (
        sliced.join(broadcast(boundary_groups), [_SLICE, _GROUP], "left_semi")
        .groupBy(_SLICE, _GROUP)
        .agg(*(spec.summary(order).alias(name) for name, spec in columns.items()))
    )
    return summaries.select(
        _SLICE,
        _GROUP,
        *(
            spec.scan(col(name), [_GROUP], [_SLICE], own_row=False).alias(
                f"_carried_{name}"
            )
            for name, spec in columns.items()
        ),
    )

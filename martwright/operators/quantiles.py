"""Exact quantiles, computed without collecting a group's values into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from martwright.operators.sequences import (
    with_running_columns,
    reverse_running_total,
    running_total,
)


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return one row per group and distinct `value`, to aggregate with `percentile` or `median`.

    `frequency` is the number of rows with that value, `at_most` the number with that value or a
    smaller one, and `total` the group's row count.
    """
    frequency = col("frequency")
    value_counts = df.groupBy(*keys, value.alias("value")).agg(
        count("*").alias("frequency")
    )
    cumulative = with_running_columns(
        value_counts,
        keys,
        ["value"],
        at_most=running_total(frequency),
        rest=reverse_running_total(frequency),
    )
    return cumulative.withColumn(
        "total", col("at_most") + col("rest") - frequency
    ).drop("rest")


def percentile(percent: int) -> Column:
    """Return the smallest value with at least `percent`% of the group's rows at or below it."""
    return F.min(when(col("at_most") * 100 >= col("total") * percent, col("value")))


def median() -> Column:
    """Return the middle value, or the mean of the two middle values."""
    upper_median = F.min(when(col("at_most") * 2 > col("total"), col("value")))
    return (percentile(50) + upper_median) / 2

"""Equi-joins that stay parallel on skewed keys.

Spark broadcasts a side whose measured size is below the broadcast threshold. Otherwise it shuffles
both sides, and adaptive query execution (AQE) splits a skewed partition, such as a house account's,
across many tasks. AQE can do so only if each side reads directly from its own shuffle, which these
helpers ensure.

Skew is detected by partition size in bytes, and duplicate rows compress to almost nothing. Callers
should therefore deduplicate before joining.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

Keys = str | Sequence[str]

_ROUTES_PER_TASK = 8


def as_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def _force_repartition_key(key: str) -> Column:
    """Return the key's value as a new expression, which forces a separate shuffle.

    Spark would otherwise run a join and an aggregation on the same key in one stage, and could not
    split its skewed partitions.
    """
    return greatest(key, key)


def lookup_join(
    facts: DataFrame, table: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Join `facts`, whose keys may be skewed, to a lookup table with few rows per key."""
    keys = as_key_list(on)
    return facts.join(
        table.withColumn(keys[0], _force_repartition_key(keys[0])), keys, how
    )


def salted_lookup_join(
    facts: DataFrame, table: DataFrame, key: str, salt: str
) -> DataFrame:
    """Left join to a lookup table on an id that is often missing (null or 0 in the sources).

    Facts with a missing id are spread across all tasks by their `salt` column. Null keys never
    match. If the table has a row with id 0, it is replicated to every salt bucket.
    """
    num_buckets = _ROUTES_PER_TASK * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    has_id = col(key) != 0
    salted_key = when(has_id, col(key)).otherwise(
        pmod(xxhash64(salt), lit(num_buckets))
    )
    lookup_keys = when(has_id, array(key)).when(
        ~has_id, sequence(lit(0), lit(num_buckets - 1))
    )
    salted_table = table.withColumn("_route", explode(lookup_keys)).withColumnRenamed(
        key, "_target"
    )
    # Compare with XOR: a plain equality would become a join key and undo the salting.
    join_condition = (salted_key == col("_route")) & (
        col(key).bitwiseXOR(col("_target")) == 0
    )
    return facts.join(salted_table, join_condition, "left").drop("_route", "_target")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for data whose size Spark underestimates, e.g. exploded rows or arrays."""
    return df.hint("merge")


def _filter_by_join(
    facts: DataFrame, other: DataFrame, on: Keys, how: str
) -> DataFrame:
    return lookup_join(
        facts, other.select(as_key_list(on)).distinct(), on, how
    ).selectExpr(*facts.columns)


def semi_join(facts: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the facts whose key occurs at least once in `other`. Null keys never match.

    AQE often finds that `other` is small only after the facts are shuffled. It then broadcasts
    `other` and does not split skewed partitions, so the next step must not reuse that partitioning.
    """
    key = as_key_list(on)[0]
    return _filter_by_join(facts, other, on, "left_semi").withColumn(
        key, _force_repartition_key(key)
    )


def anti_join(facts: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the facts whose key does not occur in `other`, including those with a null key."""
    return _filter_by_join(facts, other, on, "left_anti")


def flag_matching(
    facts: DataFrame, other: DataFrame, on: Keys, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether each fact's key occurs in `other`."""
    flagged_keys = (
        other.select(as_key_list(on)).distinct().withColumn(flag_column, lit(True))
    )
    return lookup_join(facts, flagged_keys, on).withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def lookup_labels(
    facts: DataFrame, labels: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Resolve several id columns against one (id, label) lookup table.

    `column_mapping` maps each id column to the name of the label column to add.
    """
    for id_column, label_column in column_mapping.items():
        facts = facts.join(labels.toDF(id_column, label_column), id_column, "left")
    return facts

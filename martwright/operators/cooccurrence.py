"""Exact co-occurrence counts: the number of owners with each pair of items from a vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
)

from martwright.operators.frames import stage
from martwright.operators.joins import lookup_join

_CHUNK_SIZE = 32


def collect_item_sets(df: DataFrame, owner_col: str, item_col: str) -> DataFrame:
    """Return (owner, items) with sorted, distinct items. The vocabulary bounds each set's size."""
    items = sort_array(collect_set(item_col))
    return df.groupBy(col(owner_col).alias("owner")).agg(items.alias("items"))


def find_frequent_pairs(item_sets: DataFrame, min_support: int) -> DataFrame:
    """Find the item pairs that occur in at least `min_support` item sets, with their lift.

    `item_sets` is the output of `collect_item_sets`.
    Returns item_a (the lower), item_b, owners_both, owners_a, owners_b and lift.

    The `min_support - 1` largest sets cannot make a pair frequent by themselves. They are therefore
    never exploded into pairs, only checked for pairs found in other sets, so a catch-all owner with
    every item adds negligible cost. Only their owner IDs are broadcast.
    """
    item_sets = stage(item_sets)
    largest_sets = item_sets.orderBy(size("items").desc(), "owner").limit(
        min_support - 1
    )
    flagged = item_sets.join(
        broadcast(largest_sets.selectExpr("owner", "owner AS large")), "owner", "left"
    )
    item_stats = (
        flagged.select("large", explode("items").alias("item"))
        .groupBy("item")
        .agg(count("*").alias("owners"), collect_list("large").alias("large"))
    )

    pairs = _count_pairs(flagged.where(col("large").isNull()))
    for side in "ab":
        side_stats = item_stats.toDF(f"item_{side}", f"owners_{side}", f"large_{side}")
        pairs = lookup_join(pairs, side_stats, f"item_{side}", "inner")
    support = col("owners") + size(array_intersect("large_a", "large_b"))
    total_owners = item_sets.select(count("*").cast("double")).scalar()
    lift = support * total_owners / (col("owners_a").cast("double") * col("owners_b"))
    return pairs.where(support >= min_support).select(
        "item_a",
        "item_b",
        support.alias("owners_both"),
        "owners_a",
        "owners_b",
        lift.alias("lift"),
    )


def _count_pairs(item_sets: DataFrame) -> DataFrame:
    """Count item pairs, using map-side aggregation so the vocabulary bounds the shuffle size.

    Identical sets are processed once with a weight. A large set is split into suffixes, each
    generating the pairs for its first `_CHUNK_SIZE` items, which the shuffle spreads across tasks.
    """
    set_size = size("items")
    chunk_starts = item_sets.where(set_size > 1).select(
        "items",
        explode(sequence(lit(1), set_size - 1, lit(_CHUNK_SIZE))).alias("start"),
    )
    suffix_counts = chunk_starts.groupBy(
        F.slice("items", "start", set_size).alias("items")
    ).count()
    first_items = suffix_counts.select(
        "items",
        "count",
        posexplode(F.slice("items", 1, _CHUNK_SIZE)).alias("index", "item_a"),
    )
    second_item = explode(F.slice("items", col("index") + 2, set_size))
    return (
        first_items.select("item_a", second_item.alias("item_b"), "count")
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("owners"))
    )

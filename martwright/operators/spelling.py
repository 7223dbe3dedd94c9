"""Fuzzy matching of strings within an edit distance of one, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    substr,
    xxhash64,
)

from martwright.operators.frames import union_by_name, stage
from martwright.operators.joins import lookup_join, disable_broadcast


def find_fuzzy_matches(
    df: DataFrame, key: str, blocking_key: str, text_column: str, tile_size: int = 1000
) -> DataFrame:
    """Return (key_a, key_b, edits) for keys with equal `blocking_key` and text within one edit.

    key_a is the smaller key, and edits is 0 or 1: the minimum Levenshtein distance between any of
    their texts. Distinct spellings are matched first, and only confirmed matches are expanded to
    keys. The expansion runs in tiles of about `tile_size` keys, so that a very common spelling is
    spread across tasks.
    """
    entries = (
        df.select(key, blocking_key, text_column)
        .toDF("key", "block", "text")
        .distinct()
    )
    spellings = stage(
        entries.groupBy("block", "text")
        .count()
        .withColumn("tiles", ceil(col("count") / tile_size))
        .withColumn("spelling", monotonically_increasing_id())
    )
    tiled_keys = lookup_join(entries, spellings, ["block", "text"], "inner").select(
        "spelling", pmod(xxhash64("key"), "tiles"), "key"
    )

    exact_matches = spellings.where(col("count") > 1).selectExpr(
        "spelling AS a",
        "spelling AS b",
        "tiles AS tiles_a",
        "tiles AS tiles_b",
        "0 AS edits",
    )
    pairs = union_by_name([exact_matches, _find_single_edit_pairs(spellings)])
    for side in "ab":
        tile_ids = sequence(lit(0), col(f"tiles_{side}") - 1)
        tiled_pairs = pairs.withColumn("tile", explode(tile_ids))
        pairs = tiled_pairs.join(
            tiled_keys.toDF(side, "tile", f"key_{side}"), [side, "tile"]
        )
    return (
        pairs.where(col("key_a") != col("key_b"))
        .groupBy(least("key_a", "key_b"), greatest("key_a", "key_b"))
        .min("edits")
        .toDF("key_a", "key_b", "edits")
    )


def _find_single_edit_pairs(spellings: DataFrame) -> DataFrame:
    """Find spelling pairs with the same prefix and suffix around a gap of at most one character.

    Spellings that share a gap differ only in the character that fills it, so each join key has at
    most one spelling per letter of the alphabet. Gaps are shuffled as hashes, so each candidate
    pair is verified against the original texts.
    """
    prefix = left("text", "cut")
    suffix = substr("text", col("cut") + col("width") + 1)
    gap_hashes = (
        spellings.withColumn("width", explode(lit([0, 1])))
        .where(length("text") >= col("width"))
        .withColumn("cut", explode(sequence(lit(0), length("text") - col("width"))))
        .select(xxhash64("block", "cut", prefix, suffix), "spelling")
    )
    candidates = gap_hashes.toDF("gap", "a").join(
        disable_broadcast(gap_hashes.toDF("gap", "b")), "gap"
    )
    pairs = candidates.where(col("a") < col("b")).select("a", "b").distinct()
    for side in "ab":
        side_spellings = spellings.selectExpr(
            f"spelling AS {side}", f"text AS text_{side}", f"tiles AS tiles_{side}"
        )
        pairs = pairs.join(side_spellings, side)
    edit_distance = levenshtein("text_a", "text_b", 1).alias("edits")
    return pairs.select("a", "b", "tiles_a", "tiles_b", edit_distance).where(
        col("edits") == 1
    )

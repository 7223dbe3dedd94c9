"""Integer sets encoded as bitmaps, for filtering a large table without shuffling it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    getbit,
    lit,
    shiftright,
    when,
)

_WORD_BITS = 6
_BLOCK_BITS = 9
_WORDS_PER_BLOCK = 1 << (_BLOCK_BITS - _WORD_BITS)


def _bit_address(value: Column) -> tuple[Column, Column, Column]:
    word = shiftright(value, _WORD_BITS).bitwiseAND(_WORDS_PER_BLOCK - 1).cast("int")
    bit = value.bitwiseAND((1 << _WORD_BITS) - 1).cast("int")
    return shiftright(value, _BLOCK_BITS), word, bit


def build_bitmap(df: DataFrame, value: Column) -> DataFrame:
    """Build a bitmap with one bit per value and one row per non-empty block of 512 values."""
    block, word, bit = _bit_address(value)
    mask = call_function("shiftleft", lit(1).cast("long"), bit)
    words = (
        bit_or(when(word == index, mask).otherwise(0))
        for index in range(_WORDS_PER_BLOCK)
    )
    return df.groupBy(block.alias("_block")).agg(array(*words).alias("_words"))


def filter_by_bitmap(
    df: DataFrame, value: Column, bitmap: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose `value` is in the bitmap or, with "left_anti", all other rows.

    The bitmap is broadcast, so the caller must bound its number of blocks.
    """
    block, word, bit = _bit_address(value)
    is_set = (block == col("_block")) & (getbit(get("_words", word), bit) == 1)
    return df.join(broadcast(bitmap), is_set, how)

"""Detect benchmark contamination in documents using approximate word-level matching.

An item that allows k word edits is split into k + 1 segments. By the pigeonhole principle, every
match contains at least one segment unchanged, so only regions around exact segment hits are
candidates. These are verified with the bit-parallel edit distance of Myers (1999). There are no
false negatives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count_distinct,
    explode,
    lit,
    octet_length,
    pmod,
    regexp_count,
    split,
    struct,
    xxhash64,
)

from martwright.llm.corpus import WORD_PATTERN, materialize, select_texts, total
from martwright.llm.ragged import (
    TokenizedTexts,
    build_byte_table,
    iter_chunks,
    concat_ranges,
    split_words,
    hash_windows,
)
from martwright.operators.frames import union_by_name

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_MATCH_COLUMNS = ("doc_id", "wording", "item_words", "distance", "end_word")


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    min_words: int = 8,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return (doc_id, item_id, item_words, distance, end_word) for each item found in a document.

    `benchmark` has `item_id` and `text` columns. Matching ignores case and ASCII punctuation. A
    passage matches if its word-level edit distance to the item is at most `error_percent` of the
    item's word count. The closest passage is reported, the first on a tie; `end_word` is exclusive.

    Null items and items shorter than `min_words` words are not evidence of contamination and never
    match. Duplicate items count once. The benchmark is sent to tasks in blocks of about
    `block_bytes`, and each block requires one scan of the corpus. Null or empty documents never match.

    Texts are never truncated. Rows with a null doc_id are dropped, duplicate doc_ids keep the
    greatest text, other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    texts = select_texts(docs)
    text_hash = xxhash64("text").alias("wording")
    items = benchmark.select("item_id", col("text").cast("string")).dropna(
        subset="text"
    )
    distinct_items = materialize(items.select(text_hash, "text").distinct())
    num_blocks = total(distinct_items, octet_length("text")) // block_bytes + 1
    block_matches = []
    for block in range(num_blocks):
        block_items = distinct_items.where(
            pmod("wording", lit(num_blocks)) == block
        ).toArrow()
        search = partial(
            _search_batches,
            index=BenchmarkIndex(block_items, error_percent, max(min_words, 1)),
        )
        block_matches.append(
            materialize(
                texts.mapInArrow(search, ", ".join(f"{n} long" for n in _MATCH_COLUMNS))
            )
        )
    item_matches = union_by_name(block_matches).join(
        items.select(text_hash, "item_id").distinct(), "wording"
    )
    return item_matches.select("doc_id", "item_id", *_MATCH_COLUMNS[2:])


def add_long_line_items(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Return the items plus each of their lines of at least `min_words` words, under the same item_id.

    This detects partial copies, such as a question without its answer or an item missing a line.
    """
    lines = split("text", "\n")
    long_lines = F.filter(
        lines, lambda line: regexp_count(line, lit(WORD_PATTERN)) >= min_words
    )
    texts = array_union(array("text"), long_lines)
    return benchmark.select("item_id", explode(texts).alias("text"))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return (doc_id, contaminated, n_items, distance) per document, using `find_benchmark_matches`.

    `distance` is the edit distance to the closest item, or null for an uncontaminated document.
    """
    doc_matches = find_benchmark_matches(docs, benchmark, **options).groupBy("doc_id")
    item_count = count_distinct(struct("item_id")).alias("n_items")
    doc_matches = doc_matches.agg(item_count, F.min("distance").alias("distance"))
    flagged = (
        select_texts(docs)
        .select("doc_id")
        .join(doc_matches, "doc_id", "left")
        .fillna(0, ["n_items"])
    )
    contaminated = (col("n_items") > 0).alias("contaminated")
    return flagged.select("doc_id", contaminated, "n_items", "distance")


def find_closest_substring(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring closest to a non-empty pattern.

    Bit i of `vp` or `vn` marks a vertical delta of +1 or -1 from pattern position i to i + 1.
    `hp` and `hn` hold the horizontal deltas, and `d0` marks diagonal deltas of zero.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_or_vn = symbol_masks.get(symbol, 0) | vn
        d0 = ((match_or_vn & vp) + vp) ^ vp | match_or_vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class BenchmarkIndex:
    """Index of the segments in a block of benchmark items, keyed by segment length and hash."""

    def __init__(self, items: pa.Table, error_percent: int, min_words: int) -> None:
        words = _tokenize(items["text"].combine_chunks())
        self._wordings = items["wording"].to_numpy()
        self._hashes = words.hashes()
        self._bounds = words.bounds
        self._sizes = words.counts
        self._budgets = self._sizes * error_percent // 100
        segment_lengths = np.where(
            self._sizes >= min_words, self._sizes // (self._budgets + 1), 0
        )
        self._pieces = {}
        for length in np.unique(segment_lengths[segment_lengths > 0]):
            item_indices = np.flatnonzero(segment_lengths == length)
            segment_counts = self._budgets[item_indices] + 1
            item = np.repeat(item_indices, segment_counts)
            offset = concat_ranges(0, segment_counts) * length
            hashes = hash_windows(self._hashes, length)[self._bounds[item] + offset]
            self._pieces[length] = pd.DataFrame(
                {"hash": hashes, "item": item, "offset": offset}
            )

    def matches(self, chunk: pa.RecordBatch) -> Iterator[tuple[int, ...]]:
        """Yield the best match for each (document, item) pair within the edit distance limit."""
        words = _tokenize(chunk["text"])
        hashes, best_matches = words.hashes(), {}
        for row, item, start, stop in self._regions(hashes, words.bounds):
            pattern = self._hashes[self._bounds[item] : self._bounds[item + 1]]
            distance, end = find_closest_substring(
                pattern.tolist(), hashes[start:stop].tolist()
            )
            if distance <= self._budgets[item]:
                match = distance, start + end - words.bounds[row]
                best_matches[row, item] = min(
                    match, best_matches.get((row, item), match)
                )
        for (row, item), match in best_matches.items():
            yield chunk["doc_id"][row].as_py(), self._wordings[item], self._sizes[
                item
            ], *match

    def _regions(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield (row, item, start, stop) around segment hits, merging overlaps to avoid rescanning."""
        for length, segments in self._pieces.items():
            windows = pd.Series(hash_windows(hashes, length), name="hash")
            hits = (
                windows[windows.isin(segments["hash"])]
                .reset_index()
                .merge(segments, on="hash")
            )
            position, item, offset = (
                hits[name].to_numpy() for name in ("index", "item", "offset")
            )
            row = np.searchsorted(bounds, position, "right") - 1
            max_edits = self._budgets[item]
            start = np.maximum(position - offset - max_edits, bounds[row])
            stop = np.minimum(
                position - offset + self._sizes[item] + max_edits, bounds[row + 1]
            )
            order = np.lexsort([stop, start, item])
            row = row[order]
            item = item[order]
            start = start[order]
            stop = stop[order]
            is_boundary = (
                (row[1:] != row[:-1])
                | (item[1:] != item[:-1])
                | (start[1:] > stop[:-1])
            )
            is_first = np.append(True, is_boundary)[: len(row)]
            is_last = np.append(is_boundary, True)[: len(row)]
            yield from zip(
                row[is_first], item[is_first], start[is_first], stop[is_last]
            )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts), build_byte_table(_SEPARATORS))


def _search_batches(
    batches: Iterable[pa.RecordBatch], index: BenchmarkIndex
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        if match_rows := list(index.matches(chunk)):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*match_rows)],
                _MATCH_COLUMNS,
            )

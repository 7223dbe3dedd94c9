"""Find and remove repeated passages by iteratively doubling the word window length.

A window can only repeat if all of its sub-windows do. Each level therefore searches only the
repeated spans found by the previous level, and the search ends when no span is long enough.

A level shuffles window fingerprints to shards in packed blocks, then shuffles the repeated windows
back by document. Duplicates within a chunk are resolved map-side to avoid skew: even a window that
fills a third of the corpus reaches its shard only once per chunk. Pruning levels use short
fingerprints, whose collisions only add candidates. Final results use 128-bit fingerprints.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, octet_length, pmod, size

from martwright.llm.blocks import BLOCK_SCHEMA, BlockShuffler
from martwright.llm.corpus import (
    WORD_PATTERN,
    materialize,
    compute_shard_count,
    select_texts,
    total,
)
from martwright.llm.ragged import (
    build_byte_table,
    iter_chunks,
    factorize,
    to_list_array,
    mix64,
    concat_ranges,
    run_offsets,
    split_words,
    hash_windows,
)
from martwright.operators.bitmaps import build_bitmap, filter_by_bitmap
from martwright.operators.frames import union_by_name

_WINDOWS_PER_SHARD = 750_000
_BYTES_PER_WORD = 5
# Prime, so that evenly spaced ids spread over all bits. Caps the bitmap at 16 MiB.
_DOCUMENT_BITS = (1 << 27) - 39
_SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"
_POSITION_FIELDS = [("doc_id", "<i8"), ("start", "<u4")]
_WORD_AND_SPACE_PATTERN = re.compile(rf"{WORD_PATTERN}[\x20\x09-\x0D]*")


def remove_repeated_spans(
    docs: DataFrame, length: int = 20, first_length: int = 5
) -> DataFrame:
    """Remove every window of `length` words that also occurs earlier, by doc_id and word position.

    Returns (doc_id, text, spans, n_words, n_removed). `spans` are the removed word ranges,
    zero-based with exclusive ends; they may overlap. Each word is removed with its trailing
    whitespace. All windows are evaluated against the original input. Texts shorter than `length`
    words are unchanged.

    Texts are never truncated. Rows with a null doc_id are dropped, duplicate doc_ids keep the
    maximum text, other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(docs)
    candidates = _find_candidate_spans(texts, first_length, length)
    duplicate_spans = _search_level(
        texts, candidates, length, exact=True, later_only=True
    )
    matched, unmatched = _split_by_candidates(texts, duplicate_spans)
    return union_by_name(
        [matched.join(duplicate_spans, "doc_id", "left"), unmatched]
    ).mapInArrow(
        _remove_spans_from_batches,
        f"doc_id long, text string, {_SPANS_SCHEMA}, n_words long, n_removed long",
    )


def find_repeated_spans(
    docs: DataFrame, length: int = 20, first_length: int = 5
) -> DataFrame:
    """Return (doc_id, length, spans) for each window length, doubling until nothing repeats.

    Window lengths start at `length`. Every window of the reported length within a span occurs at
    least twice in the corpus. The lengths at which a document appears distinguish a shared
    sentence from a shared chapter.
    """
    texts = select_texts(docs)
    spans = _find_candidate_spans(texts, first_length, length)
    levels = []
    for doublings in count():
        spans = _search_level(texts, spans, length << doublings, exact=True)
        levels.append(
            spans.select("doc_id", lit(length << doublings).alias("length"), "spans")
        )
        if spans.isEmpty():
            return union_by_name(levels)


def _find_candidate_spans(
    texts: DataFrame, first_length: int, length: int
) -> DataFrame | None:
    """Return the spans that pass all pruning levels below `length`, or None if no level runs."""
    if min(first_length, length) < 1:
        raise ValueError("a window needs at least one word")
    candidates = None
    while first_length < length:
        candidates = _search_level(texts, candidates, first_length)
        first_length = 2 * first_length
    return candidates


def _split_by_candidates(
    texts: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split texts into those that may have spans in `candidates` and those that can skip the join.

    Both sides are filtered without a shuffle. Bitmap collisions only send extra texts to the join.
    """
    bit_index = pmod("doc_id", lit(_DOCUMENT_BITS))
    bitmap = build_bitmap(candidates, bit_index)
    return filter_by_bitmap(texts, bit_index, bitmap), filter_by_bitmap(
        texts, bit_index, bitmap, "left_anti"
    )


def _search_level(
    texts: DataFrame,
    candidates: DataFrame | None,
    length: int,
    exact: bool = False,
    later_only: bool = False,
) -> DataFrame:
    """Return (doc_id, spans) of repeated windows within `candidates`, or in all texts if None."""

    def count_windows(span: Column) -> Column:
        return span["end"] - span["start"] - length + 1

    if candidates is None:
        n_windows = total(texts, octet_length("text")) // _BYTES_PER_WORD
    else:
        eligible_spans = F.filter("spans", lambda span: count_windows(span) > 0)
        candidates = candidates.withColumn("spans", eligible_spans).where(
            size("spans") > 0
        )
        n_windows = total(
            candidates.select(explode("spans").alias("s")), count_windows(col("s"))
        )
        if not n_windows:
            return candidates
        matched, _ = _split_by_candidates(texts, candidates)
        texts = matched.join(candidates, "doc_id")

    shards = compute_shard_count(texts.sparkSession, n_windows, _WINDOWS_PER_SHARD)
    level = _LevelSearch(length, shards, exact, later_only)
    # A window's shard depends on its chunk. Sort so that a retried task produces the same chunks,
    # since some shards may already have read the output of its first attempt.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    fingerprints = sorted_texts.mapInArrow(
        lambda batches: level.send(batches), BLOCK_SCHEMA
    )
    repeated = level.outward.deliver(fingerprints).applyInArrow(
        lambda blocks: level.compare(blocks), BLOCK_SCHEMA
    )
    by_doc = level.homeward.deliver(repeated)
    return materialize(
        by_doc.applyInArrow(
            lambda blocks: level.join_up(blocks), f"doc_id long, {_SPANS_SCHEMA}"
        )
    )


class _LevelSearch:
    """Executor-side steps of one search level."""

    def __init__(self, length: int, shards: int, exact: bool, later_only: bool) -> None:
        self.length = length
        self.exact = exact
        self.later_only = later_only
        key_field = "key", "V16" if exact else "<u4"
        self.outward = BlockShuffler(
            [*_POSITION_FIELDS, key_field, ("settled", "?")], shards
        )
        self.homeward = BlockShuffler(_POSITION_FIELDS, shards)

    def send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fingerprint candidate windows and assign them to shards. Rows must be sorted by doc_id."""
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"], build_byte_table())
            rows, starts = self._candidates(chunk, words.counts)
            positions = words.bounds[rows] + starts
            keys = hashes = hash_windows(words.hashes(), self.length)[positions]
            if self.exact:
                second_hashes = hash_windows(words.hashes(seed=1), self.length)[
                    positions
                ]
                keys = np.column_stack([hashes, second_hashes]).view("V16").ravel()

            group_ids = factorize(keys)
            is_duplicate = np.diff(np.maximum.accumulate(group_ids), prepend=-1) == 0
            is_local_repeat = (
                is_duplicate
                if self.later_only
                else np.bincount(group_ids)[group_ids] > 1
            )
            doc_ids = chunk["doc_id"].to_numpy()[rows]
            shard_keys = np.where(is_duplicate, _hash_doc_ids(doc_ids), hashes >> 32)
            keys[is_duplicate] = np.zeros(1, keys.dtype)
            yield self.outward.pack(
                shard_keys,
                doc_id=doc_ids,
                start=starts,
                key=keys,
                settled=is_local_repeat,
            )

    def compare(self, blocks: pa.Table) -> pa.Table:
        """Find the repeated windows in one shard and repartition them by doc_id."""
        records = self.outward.unpack(blocks)
        group_ids = factorize(records["key"])
        if self.later_only:
            min_doc_ids = np.full(len(records), np.iinfo(np.int64).max)
            np.minimum.at(
                min_doc_ids, group_ids, np.ascontiguousarray(records["doc_id"])
            )
            is_repeat = records["doc_id"] > min_doc_ids[group_ids]
        else:
            is_repeat = np.bincount(group_ids)[group_ids] > 1
        repeat_indices = np.flatnonzero(is_repeat | records["settled"])
        doc_ids = records["doc_id"][repeat_indices]
        starts = records["start"][repeat_indices]
        return pa.table(
            self.homeward.pack(_hash_doc_ids(doc_ids), doc_id=doc_ids, start=starts)
        )

    def join_up(self, blocks: pa.Table) -> pa.Table:
        """Merge consecutive repeated windows into spans."""
        positions = self.homeward.unpack(blocks)
        encoded_ids = pa.array(positions["doc_id"]).dictionary_encode()
        sorted_keys = np.sort(
            encoded_ids.indices.to_numpy().astype(np.int64) << 32 | positions["start"]
        )
        run_bounds = run_offsets(sorted_keys - np.arange(len(sorted_keys)))
        doc_indices, start = np.divmod(sorted_keys[run_bounds[:-1]], 1 << 32)
        end = start + np.diff(run_bounds) + self.length - 1
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        return pa.table(
            {
                "doc_id": encoded_ids.dictionary,
                "spans": to_list_array(run_offsets(doc_indices), spans),
            }
        )

    def _candidates(
        self, chunk: pa.RecordBatch, word_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row index and starting word position of each candidate window."""
        rows = np.arange(len(word_counts))
        start = np.zeros_like(word_counts)
        end = word_counts
        if "spans" in chunk.column_names:
            rows = chunk["spans"].value_parent_indices().to_numpy()
            start, end = (
                field.to_numpy() for field in chunk["spans"].flatten().flatten()
            )
        window_counts = np.maximum(end - start - self.length + 1, 0)
        return np.repeat(rows, window_counts), concat_ranges(start, window_counts)


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return mix64(doc_ids.view(np.uint64))


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = chunk["text"].to_pylist()
        removed_counts = np.zeros(len(chunk), np.int64)
        for row, spans in enumerate(chunk["spans"].to_pylist()):
            if spans:
                texts[row], removed_counts[row] = _remove_spans(texts[row], spans)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pa.array(texts, chunk["text"].type),
                "spans": chunk["spans"].fill_null([]),
                "n_words": split_words(chunk["text"], build_byte_table()).counts,
                "n_removed": removed_counts,
            }
        )


def _remove_spans(text: str, spans: list[dict]) -> tuple[str, int]:
    """Remove the sorted word spans and return the remaining text and the number of words removed."""
    words = _WORD_AND_SPACE_PATTERN.findall(text)
    kept_words = []
    cursor = 0
    for span in spans:
        kept_words += words[cursor : span["start"]]
        cursor = span["end"]
    kept_words += words[cursor:]
    leading_space = text[: text.index(words[0])]
    return leading_space + "".join(kept_words), len(words) - len(kept_words)

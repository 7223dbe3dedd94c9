"""Ragged numpy arrays for use inside tasks: many texts' words, laid end to end."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_ROW_BYTES = 256
_SPACE = ord(" ")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_table(
    separators: str = string.whitespace, fold_case: bool = False
) -> bytes:
    """A byte table for `split_words`: ASCII `separators` end a word, and A-Z may be lower-cased."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if fold_case else table


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several sequences starts when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element, the number of its sequence."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`lengths[i]` consecutive numbers from `starts[i]`, for all i in turn."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut items into stretches that exceed `limit` in total size by less than one item."""
    return [
        slice(*ends)
        for ends in pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit))
    ]


def factorize(keys: np.ndarray) -> np.ndarray:
    """Number the distinct keys from 0 in order of appearance. Keys are integers or raw bytes."""
    kind = (
        pa.binary(keys.itemsize)
        if keys.dtype.kind == "V"
        else pa.from_numpy_dtype(keys.dtype)
    )
    data = pa.py_buffer(np.ascontiguousarray(keys).view(np.uint8))
    encoded = pa.Array.from_buffers(kind, len(keys), [None, data]).dictionary_encode()
    return encoded.indices.to_numpy()


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Sequences laid end to end as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches to about `limit` bytes of whole texts, which bounds a task's working memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        for rows in slice_by_size(sizes, limit):
            yield batch[rows]


class TokenizedTexts(NamedTuple):
    """The words of some texts as byte ranges. Text i has words `bounds[i]` to `bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def prefixes(self, length: int) -> np.ndarray:
        """Up to `length` leading bytes of each word as a number; `length` is at most 8."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, length))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each whole word, taken eight bytes at a time."""
        salt = mix64(np.array([seed + 1], np.uint64))
        lengths = self.ends - self.starts
        hashes = mix64(self.prefixes(8) ^ salt)

        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        word = np.repeat(long, further)
        block = concat_ranges(1, further)
        values = self._load(
            self.starts[word] + 8 * block, np.minimum(lengths[word] - 8 * block, 8)
        )
        np.add.at(hashes, word, mix64(values ^ mix64(salt + block.view(np.uint64))))
        return mix64(hashes + lengths.view(np.uint64))

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        at_every_byte = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return at_every_byte[starts] & _LOW_BYTE_MASKS[lengths]


def split_words(texts: pa.Array, table: bytes) -> TokenizedTexts:
    """Split texts by an `alphabet`. A null text has no words."""
    encoded = texts.fill_null("").cast(pa.large_binary())
    data = b" ".join([b"", *encoded.to_pylist(), b" " * 8]).translate(table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[0::2] + 1, edges[1::2] + 1
    text_starts = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, text_starts))


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the `length` values from each position. Windows may span texts or be cut short."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        combined = hashes * GOLDEN_RATIO_64
        combined[:-step] += hashes[step:]
        hashes, covered = mix64(combined), covered + step
    return hashes

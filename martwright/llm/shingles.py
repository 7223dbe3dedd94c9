"""Executor-side near-duplicate detection: shingling, sketching, estimation and verification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from martwright.llm.ragged import (
    build_byte_table,
    lengths_to_offsets,
    iter_chunks,
    factorize,
    to_list_array,
    mix64,
    segment_ids,
    concat_ranges,
    run_offsets,
    slice_by_size,
    split_words,
    hash_windows,
)
from martwright.llm.setsketch import (
    REGISTER_DTYPE,
    NUM_REGISTERS,
    SketchComparison,
    compute_sketches,
)

SKETCH_SCHEMA = "doc_id long, size long, digest binary, registers binary"
SHINGLE_SET_SCHEMA = "doc_id long, shingles array<long>"
CANDIDATE_SCHEMA = "cells long, left array<long>, right array<long>"
ANY_BAND = -1
NOT_COUNTED = -1

_PAIRS_PER_BATCH = 20_000
_PAIRS_PER_OUTPUT = 500_000

Counts = TypeVar("Counts", np.ndarray, Column)


class SimilarityRule(NamedTuple):
    """The minimum Jaccard similarity for a match and the number of registers per LSH band."""

    threshold: Fraction
    band_width: int

    def is_met(self, intersection_size: Counts, union_size: Counts) -> Counts:
        """Check whether the Jaccard similarity meets the threshold, using exact arithmetic."""
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def compute_shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    tokenized = split_words(texts, build_byte_table(fold_case=True))
    word_counts = tokenized.counts
    # Zero-pad each text so that one shorter than the shingle size still yields a single shingle.
    padded_offsets = lengths_to_offsets(word_counts + words)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = tokenized.hashes()
    hashes = hash_windows(padded, words)
    sizes = np.maximum(word_counts - words + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + size])
        for start, size in zip(padded_offsets, sizes)
    )
    return [shingles[run_offsets(shingles)[:-1]] for shingles in sorted_hashes]


def sketch_texts(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    """Map (doc_id, text) batches to `SKETCH_SCHEMA`. Identical shingle sets get the same digest."""
    for chunk in iter_chunks(batches):
        shingle_sets = compute_shingle_sets(chunk["text"], words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "size": sizes,
                "digest": [sha256(shingles).digest()[:16] for shingles in shingle_sets],
                "registers": [
                    row.tobytes()
                    for row in compute_sketches(np.concatenate(shingle_sets), sizes)
                ],
            }
        )


def shingle_texts(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    """Map (doc_id, text) batches to `SHINGLE_SET_SCHEMA`."""
    for chunk in iter_chunks(batches):
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in compute_shingle_sets(chunk["text"], words)
        ]
        shingle_array = pa.array(shingle_sets, pa.list_(pa.int64()))
        yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": shingle_array})


class _TileSide:
    """The documents on one side of a batch of tiles, flattened into columnar arrays."""

    def __init__(self, side: pa.ListArray) -> None:
        nodes = side.flatten()
        self.counts = side.value_lengths().to_numpy().astype(np.int64)
        self.doc_id, self.tied_to, self.cell, self.size, self.own = (
            nodes.field(name).to_numpy()
            for name in ("doc_id", "tied_to", "cell", "size", "own")
        )
        register_bytes = b"".join(nodes.field("registers").to_pylist())
        self.registers = np.frombuffer(register_bytes, REGISTER_DTYPE).reshape(
            -1, NUM_REGISTERS
        )


def generate_candidates(
    batches: Iterable[pa.RecordBatch], rule: SimilarityRule
) -> Iterator[pa.RecordBatch]:
    """Map (band, left, right) tiles to `CANDIDATE_SCHEMA`, pruning pairs by sketch similarity."""
    for batch in batches:
        left_counts, right_counts = (
            batch[side].value_lengths().to_numpy() for side in ("left", "right")
        )
        for tile_slice in slice_by_size(
            (left_counts + 4) * (right_counts + 4), _PAIRS_PER_OUTPUT
        ):
            left = _TileSide(batch["left"][tile_slice])
            right = _TileSide(batch["right"][tile_slice])
            pair_batches = _iter_candidate_pairs(
                left, right, batch["band"][tile_slice].to_numpy(), rule
            )
            a, b = np.hstack([np.zeros((2, 0), np.int64), *pair_batches])
            cell_pair_keys = (
                mix64(left.cell[a].view(np.uint64) + 1).view(np.int64) ^ right.cell[b]
            )
            order = np.argsort(cell_pair_keys)
            offsets = run_offsets(cell_pair_keys[order])
            yield pa.record_batch(
                {
                    "cells": cell_pair_keys[order[offsets[:-1]]],
                    "left": to_list_array(offsets, left.doc_id[a[order]]),
                    "right": to_list_array(offsets, right.doc_id[b[order]]),
                }
            )


def _iter_candidate_pairs(
    left: _TileSide, right: _TileSide, bands: np.ndarray, rule: SimilarityRule
) -> Iterator[np.ndarray]:
    """Yield candidate index pairs. To avoid duplicates, a pair only counts in its first matching band."""
    tile_ids = segment_ids(left.counts)
    right_starts = lengths_to_offsets(right.counts)[tile_ids]
    right_counts = right.counts[tile_ids]
    for left_slice in slice_by_size(right_counts, _PAIRS_PER_BATCH):
        counts = right_counts[left_slice]
        pairs = np.stack(
            [
                left_slice.start + segment_ids(counts),
                concat_ranges(right_starts[left_slice], counts),
            ]
        )
        a, b = pairs = pairs[:, _could_link(left, right, *pairs, rule)]

        register_matches = left.registers[a] == right.registers[b]
        width = rule.band_width
        band_matches = np.logical_and.reduce(
            [register_matches[:, offset::width] for offset in range(width)]
        )
        band = bands[tile_ids[a]]
        a, b = pairs = pairs[
            :, (band == ANY_BAND) | (band == band_matches.argmax(axis=1))
        ]

        comparison = SketchComparison(
            left.registers[a], right.registers[b], left.size[a], right.size[b]
        )
        yield pairs[:, comparison.may_reach(float(rule.threshold))]


def _could_link(
    left: _TileSide,
    right: _TileSide,
    a: np.ndarray,
    b: np.ndarray,
    rule: SimilarityRule,
) -> np.ndarray:
    """Return a mask of pairs not yet connected whose maximum possible overlap meets the threshold."""
    both_counted = (left.own[a] != NOT_COUNTED) & (right.own[b] != NOT_COUNTED)
    max_overlap = np.minimum(
        left.size[a] - both_counted * left.own[a],
        right.size[b] - both_counted * right.own[b],
    )
    is_unconnected = left.tied_to[a] != right.tied_to[b]
    return is_unconnected & rule.is_met(
        max_overlap, left.size[a] + right.size[b] - max_overlap
    )


def verify_candidates(
    candidates: pa.Table, shingle_sets: pa.Table, rule: SimilarityRule
) -> pa.Table:
    """Return a spanning forest of the candidate pairs whose exact similarity meets the threshold."""
    doc_ids = shingle_sets["doc_id"].combine_chunks()
    sizes = pc.list_value_length(shingle_sets["shingles"]).to_numpy().astype(np.int64)
    shingle_ids = factorize(pc.list_flatten(shingle_sets["shingles"]).to_numpy())
    shingles_by_doc = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    left, right = (
        pc.index_in(pc.list_flatten(candidates[side]), doc_ids).to_numpy()
        for side in ("left", "right")
    )
    order = np.argsort(left)
    in_doc = np.zeros(sizes.sum(), bool)
    component_ids = np.arange(len(sizes))
    edges = []

    for start, end in pairwise(run_offsets(left[order])):
        doc, neighbors = left[order[start]], right[order[start:end]]
        neighbors = neighbors[component_ids[neighbors] != component_ids[doc]]
        if not len(neighbors):
            continue
        in_doc[shingles_by_doc[doc]] = True
        is_shared = in_doc[
            np.concatenate([shingles_by_doc[neighbor] for neighbor in neighbors])
        ]
        in_doc[shingles_by_doc[doc]] = False
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[neighbors])[:-1], dtype=np.int64
        )
        for neighbor in neighbors[
            rule.is_met(overlaps, sizes[doc] + sizes[neighbors] - overlaps)
        ]:
            if component_ids[neighbor] != component_ids[doc]:
                component_ids[component_ids == component_ids[neighbor]] = component_ids[
                    doc
                ]
                edges.append((doc, neighbor))

    edge_doc_ids = doc_ids.to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"left": edge_doc_ids[:, 0], "right": edge_doc_ids[:, 1]})

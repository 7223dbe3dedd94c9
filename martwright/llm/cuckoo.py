"""A cuckoo filter (Fan et al., "Cuckoo Filter: Practically Better Than Bloom", 2014).

Each filter stores one shard's keys within a task. Operations take arrays of 64-bit hashes.
"""

from __future__ import annotations

import numpy as np

from martwright.llm.ragged import mix64

_BUCKET_SIZE = 4
_INITIAL_LOAD_FACTOR = 0.5
_MAX_EVICTIONS = 500


class CuckooFilter:
    """Filter of 16-bit fingerprints with no false negatives and at most 1 in 8,000 false positives."""

    def __init__(self, data: bytes) -> None:
        self._table = np.frombuffer(data, "<u2").reshape(-1, _BUCKET_SIZE).copy()

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter containing the given keys, with capacity for at least twice as many."""
        num_buckets = (
            1 << int(len(hashes) / _BUCKET_SIZE / _INITIAL_LOAD_FACTOR).bit_length()
        )
        while not (cuckoo_filter := cls(bytes(2 * _BUCKET_SIZE * num_buckets))).insert(
            hashes
        ):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format accepted by the constructor."""
        return self._table.tobytes()

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means definitely absent; True means possibly present."""
        fingerprints, buckets = self._locate(hashes)
        slots = np.hstack(
            [self._table[buckets], self._table[self._other(fingerprints, buckets)]]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert keys not already present. Return False if the filter overflowed and must be rebuilt."""
        fingerprints, buckets = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(fingerprints):
                break
            # Insert one pending fingerprint per bucket. Any fingerprint it evicts becomes pending.
            targets, indices = np.unique(buckets, return_index=True)
            is_free = self._table[targets] == 0
            eviction_slots = rng.integers(_BUCKET_SIZE, size=len(targets))
            slots = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            self._table[targets, slots], fingerprints[indices] = (
                fingerprints[indices],
                self._table[targets, slots],
            )
            is_pending = fingerprints != 0
            fingerprints, buckets = (
                fingerprints[is_pending],
                self._other(fingerprints, buckets)[is_pending],
            )
        return not len(fingerprints)

    def remove(self, hashes: np.ndarray) -> None:
        """Remove previously inserted keys. Removing any other key may delete a colliding entry."""
        fingerprints, buckets = self._locate(hashes)
        for fingerprint, *candidate_buckets in zip(
            fingerprints, buckets, self._other(fingerprints, buckets)
        ):
            candidate, slot = np.argwhere(
                self._table[candidate_buckets] == fingerprint
            )[0]
            self._table[candidate_buckets[candidate], slot] = 0

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed_hashes = mix64(hashes.view(np.uint64))
        fingerprints = ((mixed_hashes >> 48) % 0xFFFF + 1).astype(np.uint16)
        return fingerprints, mixed_hashes % len(self._table)

    def _other(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return (buckets ^ mix64(fingerprints.astype(np.uint64))) % len(self._table)

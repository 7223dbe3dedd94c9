"""Shuffle small numpy records in packed blocks, which is far cheaper than one Spark row per record.

A task writing directly to a million shards would produce nearly empty blocks. Each task therefore
writes to a bounded number of shard ranges, and further shuffles split these into single shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from martwright.llm.ragged import run_offsets, slice_by_size

BLOCK_SCHEMA = "shard long, block binary"

_FAN_OUT = 4096
_BYTES_PER_RELAY = 32 << 20


class BlockShuffler:
    """Hash-partitions records with the given fields into `shards` shards."""

    def __init__(self, fields: list[tuple[str, str]], shards: int) -> None:
        self._layout = np.dtype([*fields, ("shard", "<u4")])
        self._shards = shards
        self._widths = [1]
        while self._widths[0] * _FAN_OUT < shards:
            self._widths.insert(0, self._widths[0] * _FAN_OUT)

    def pack(self, key_hashes: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
        """Pack records into `BLOCK_SCHEMA` rows, assigning each record to a shard by key hash."""
        records = np.empty(len(key_hashes), self._layout)
        for name, values in (fields | {"shard": key_hashes % self._shards}).items():
            records[name] = values
        return self._blocks(records, self._widths[0])

    def deliver(self, blocks: DataFrame) -> GroupedData:
        """Shuffle packed blocks to their final shards and group them by shard."""
        for width in self._widths[1:]:
            partitioned = blocks.hint("rebalance", "shard").sortWithinPartitions(
                "shard"
            )
            blocks = partitioned.mapInArrow(
                partial(self._relay, width=width), BLOCK_SCHEMA
            )
        return blocks.groupBy("shard")

    def unpack(self, blocks: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Deserialize one or more blocks into an array of records."""
        record_bytes = [
            np.frombuffer(block, np.uint8).reshape(self._layout.itemsize, -1).T.copy()
            for block in blocks["block"].to_pylist()
        ]
        return np.concatenate(record_bytes).view(self._layout).ravel()

    def _relay(
        self, batches: Iterable[pa.RecordBatch], width: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["block"]).to_numpy(), _BYTES_PER_RELAY
            ):
                yield self._blocks(self.unpack(batch[row_slice]), width)

    def _blocks(self, records: np.ndarray, width: int) -> pa.RecordBatch:
        """Serialize records into one row per shard range, byte-transposed for better compression."""
        range_ids = (records["shard"] // width).astype(np.min_scalar_type(self._shards))
        order = np.argsort(range_ids, kind="stable")
        offsets = run_offsets(range_ids[order])
        record_bytes = (
            records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
        )
        blocks = pa.array(
            (record_bytes[start:end].T.tobytes() for start, end in pairwise(offsets)),
            pa.binary(),
        )
        distinct_range_ids = range_ids[order[offsets[:-1]]].astype(np.int64)
        return pa.record_batch({"shard": distinct_range_ids, "block": blocks})

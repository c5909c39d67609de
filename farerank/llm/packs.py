"""Packed shuffle of one small entry per corpus word, avoiding the overhead of one Spark row per entry.

An entry is a key of a few bytes plus the document id and position where it occurs. All entries from one batch for the
same bucket are packed into a single row, with integers downcast to the narrowest type that fits. If there are so many
buckets that these rows would be nearly empty, entries are first shuffled by bucket range and then repacked by bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from farerank import settings
from farerank.llm.arrays import Ragged, is_run_start

MAX_DIRECT_BUCKETS = 16 * 1024

PACK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "role": pa.int8(),
        "count": pa.int64(),
        "least_doc_id": pa.int64(),
        "keys": pa.binary(),
        "doc_ids": pa.binary(),
        "positions": pa.binary(),
        "buckets_further": pa.binary(),
    }
)


class Entries(NamedTuple):
    """Fixed-width keys (one row of bytes each) with their document ids and positions."""

    keys: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray

    def pick(self, rows: np.ndarray) -> "Entries":
        """Select entries by an index array or a boolean mask."""
        rows = np.flatnonzero(rows) if rows.dtype == bool else rows
        return Entries(*(array.take(rows, axis=0) for array in self))

    def key_array(self) -> pa.Array:
        """Return the keys as a fixed-size binary array, for use with Arrow's hash kernels."""
        count, width = self.keys.shape
        return pa.Array.from_buffers(
            pa.binary(width), count, [None, pa.py_buffer(self.keys.tobytes())]
        )

    def key_numbers(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the keys in first-seen order. Return each entry's code and each code's first index."""
        codes = self.key_array().dictionary_encode().indices.to_numpy()
        return codes, np.flatnonzero(is_run_start(np.maximum.accumulate(codes)))


@dataclass(frozen=True)
class Exchange:
    """Hash-partitions entries into buckets 0 to ``n_buckets - 1``."""

    n_buckets: int
    stride: int

    @classmethod
    def between(cls, n_buckets: int) -> "Exchange":
        """Create a single-stage exchange or, for many buckets, a two-stage one with about equal fan-out per stage."""
        return cls(
            n_buckets, 1 if n_buckets <= MAX_DIRECT_BUCKETS else math.isqrt(n_buckets)
        )

    def pack(self, entries: Entries, hashes: np.ndarray, role: int) -> pa.RecordBatch:
        """Pack entries into ``PACK_SCHEMA`` rows, assigning each entry to a bucket by its hash."""
        return _pack_entries(
            entries, (hashes % self.n_buckets).astype(np.int64), role, self.stride
        )

    def deliver(self, packs: DataFrame) -> GroupedData:
        """Shuffle the output of :meth:`pack` into one group per bucket. Buckets are assigned to tasks round-robin."""
        if self.stride > 1:
            packs = (
                packs.hint("rebalance", "bucket")
                .sortWithinPartitions("bucket")
                .mapInArrow(_repack_batches, packs.schema)
            )
        n_tasks = settings.shuffle_partitions(packs.sparkSession)
        packs_with_task = packs.drop("buckets_further").withColumn(
            "task", (F.col("bucket") % n_tasks).cast("int")
        )
        return packs_with_task.repartitionById(n_tasks, "task").groupBy(
            "task", "bucket"
        )


def unpack_entries(packs: pa.Table, role: int, key_bytes: int = -1) -> Entries:
    """Unpack the rows with the given ``role``. ``key_bytes`` is inferred by default; pass it if no rows may match."""
    packs = packs.filter(pc.field("role") == role)
    keys = Ragged.of_bytes(packs["keys"].combine_chunks()).values.reshape(
        packs["count"].to_numpy().sum(), key_bytes
    )
    return Entries(
        keys,
        _decode_int64_column(packs, "doc_ids", "least_doc_id"),
        _decode_int64_column(packs, "positions"),
    )


def _pack_entries(
    entries: Entries, buckets: np.ndarray, role: int, stride: int
) -> pa.RecordBatch:
    order = np.argsort(_downcast(buckets // stride), kind="stable")
    entries, (range_ids, bucket_deltas) = entries.pick(order), np.divmod(
        buckets[order], stride
    )
    offsets = np.append(np.flatnonzero(is_run_start(range_ids)), len(range_ids))
    min_doc_id = entries.doc_ids.min() if len(order) else 0
    n_packs = len(offsets) - 1
    header = [
        range_ids[offsets[:-1]] * stride,
        np.full(n_packs, role),
        np.diff(offsets),
        np.full(n_packs, min_doc_id),
    ]
    columns = (
        entries.keys,
        *map(
            _downcast,
            (
                (entries.doc_ids - min_doc_id).view(np.uint64),
                entries.positions,
                bucket_deltas,
            ),
        ),
    )
    return pa.record_batch(
        [*header, *(Ragged(column, offsets).to_binary() for column in columns)],
        schema=PACK_SCHEMA,
    )


def _repack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for role in batch["role"].unique().to_pylist():
            packs = pa.table(batch).filter(pc.field("role") == role)
            yield _pack_entries(
                unpack_entries(packs, role),
                _decode_int64_column(packs, "buckets_further", "bucket"),
                role,
                stride=1,
            )


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _decode_int64_column(
    packs: pa.Table, name: str, base_column: str | None = None
) -> np.ndarray:
    packed = Ragged.of_bytes(packs[name].combine_chunks())
    counts = packs["count"].to_numpy()
    decoded = np.empty(counts.sum(), np.uint64)
    widths = packed.lengths // counts
    for width in np.unique(widths):
        has_width = widths == width
        decoded[np.repeat(has_width, counts)] = packed.values[
            np.repeat(has_width, packed.lengths)
        ].view(f"u{width}")
    return decoded.view(np.int64) + (
        np.repeat(packs[base_column].to_numpy(), counts) if base_column else 0
    )

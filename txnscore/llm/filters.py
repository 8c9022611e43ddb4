"""Filters of fixed size that tell tasks which 64-bit keys may be in a table of any size, and which keys repeat."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 28
SEGMENT = 1 << 15  # bits of one bitmap of bitmap_construct_agg
SHARD_BITS = 10
PACKED_KEYS = 1 << 20  # keys a task holds before it sends them


def bit_filter(keys: DataFrame) -> np.ndarray:
    """The bits of all keys in the only column of ``keys``, 32 MB at most whatever their number.

    Bits are set on the executors; the driver joins at most 2**FILTER_BITS / SEGMENT bitmaps. No key is
    missed; a fuller filter lets more others pass, which callers drop by an exact join.
    """
    bit = F.col(keys.columns[0]).bitwiseAND((1 << FILTER_BITS) - 1)
    parts = (keys.groupBy((bit / SEGMENT).cast("int").alias("segment"))
             .agg(F.bitmap_construct_agg(F.pmod(bit, F.lit(SEGMENT))).alias("bits")).collect())
    out = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for segment, bits in parts:
        out[segment * SEGMENT // 8:(segment + 1) * SEGMENT // 8] = np.frombuffer(bits, dtype=np.uint8)
    return out


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key (as uint64) may be in the table."""
    at = (keys & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _by_shard(keys: list[np.ndarray]) -> pa.RecordBatch:
    """The keys of each shard as one row of four bytes a key; a third copy and later ones are left out."""
    ordered = np.sort(np.concatenate(keys).view(np.uint64) & np.uint64((1 << 32 + SHARD_BITS) - 1))
    ordered = ordered[np.append([True, True], ordered[2:] != ordered[:-2])[:len(ordered)]]
    shards = (ordered >> np.uint64(32)).astype(np.int32)
    first = np.flatnonzero(np.diff(shards, prepend=-1))
    data, cuts = ordered.astype("<u4").tobytes(), [*(4 * first).tolist(), 4 * len(ordered)]
    return pa.RecordBatch.from_arrays([pa.array(shards[first]), pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                                      names=["shard", "keys"])


def repeated_keys(rows: DataFrame, keys_of: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]) -> DataFrame:
    """``key``: the last 32 bits of every 64-bit key that ``keys_of`` yields at least twice over all of ``rows``.

    Keys are compared by their last 42 bits, so a few others are in the result by chance. It is meant for
    ``bit_filter``: tasks then send only rows whose key repeats, which takes less than sending all of them.
    """
    def pack(batches):
        held, count = [], 0
        for keys in keys_of(batches):
            held.append(keys)
            count += len(keys)
            if count >= PACKED_KEYS:
                yield _by_shard(held)
                held, count = [], 0
        if count:
            yield _by_shard(held)

    def repeated(table):
        keys = np.sort(np.frombuffer(b"".join(table.column("keys").to_pylist()), dtype="<u4"))
        return pa.table({"key": pa.array(np.unique(keys[1:][keys[1:] == keys[:-1]]).astype(np.int64))})

    return rows.mapInArrow(pack, "shard int, keys binary").groupBy("shard").applyInArrow(repeated, "key long")

"""MinHash candidates and exact confirmation, shared by the line and document deduplication.

Items are distinct shingle sets. One-permutation signatures with optimal densification are cut into
bands; items that share a band meet in a bucket, and each bucket yields a star of edges from its first
item, so the number of candidate edges is linear in the number of items. The stars' components are
candidate groups. Within a group, links are confirmed on full sets: every item first against the
group's hub (the item that shares most buckets), then those that did not link against all others, in
blocks of bounded size. So no link between items of a group is lost, and no pair is ever emitted.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.components import connected_components
from txnscore.llm.text import chunks, mix
from txnscore.session import checkpointed

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
BLOCK_ITEMS = 500
COLUMNS_AT_ONCE = 1024


def signatures(values: np.ndarray, sizes: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation MinHash: the smallest hash in each of ``bins`` ranges, empty ranges filled.

    ``values`` holds the hashes of all sets in a row, ``sizes`` the number of each. An empty range copies
    the value of a non-empty one, which it finds by its own fixed sequence of random probes. ``bins`` is a
    power of two. A set without members keeps empty values.
    """
    out = np.full((len(sizes), bins), EMPTY, dtype=np.uint64)
    cell = np.repeat(np.arange(len(sizes)) * bins, sizes) + (values >> np.uint64(65 - bins.bit_length())).astype(np.int64)
    np.minimum.at(out.reshape(-1), cell, values)
    full = out != EMPTY
    found = out.copy()
    rows, cols = np.nonzero(~full & full.any(axis=1)[:, None])
    ranges = np.arange(bins, dtype=np.uint64)
    attempt = 0
    while len(rows):
        attempt += 1
        probe = (mix(ranges + np.uint64(attempt * bins)) % np.uint64(bins)).astype(np.int64)[cols]
        hit = full[rows, probe]
        found[rows[hit], cols[hit]] = out[rows[hit], probe[hit]]
        rows, cols = rows[~hit], cols[~hit]
    return found


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` signature values."""
    parts = mix(signature[:, :bands * rows] + np.arange(bands * rows, dtype=np.uint64)).reshape(-1, bands, rows)
    return mix(parts.sum(axis=2, dtype=np.uint64)).view(np.int64)


def stars(items: DataFrame) -> DataFrame:
    """``(id, first, n)``: each item's edges to the first item of its buckets, and the items it met there.

    ``items`` has ``id`` and ``bands`` (keys). Buckets are counted before they are joined, so a large one can
    be split over tasks.
    """
    rows = items.select("id", F.explode("bands").alias("key"))
    buckets = rows.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return rows.join(buckets, "key").groupBy("id", "first").agg(F.sum("n").alias("n"))


def candidate_groups(edges: DataFrame) -> DataFrame:
    """``(id, grp, weight)`` of items that ``edges(id, first, n)`` connect."""
    edges = checkpointed(edges)
    groups = connected_components(edges.select(F.col("id").alias("a"), F.col("first").alias("b")))
    weights = edges.groupBy("id").agg(F.sum("n").alias("weight"))
    return groups.withColumnRenamed("component", "grp").join(weights, "id")


def _links(left, right, left_sizes, right_sizes, percent: int) -> np.ndarray:
    """Which left and right items have ``100 * intersection >= percent * union``; items are element lists."""
    values, code = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), np.concatenate([left_sizes, right_sizes]))
    cut = left_sizes.sum()
    both = np.zeros(len(values), dtype=bool)
    both[code[:cut]] = True
    seen = np.zeros(len(values), dtype=bool)
    seen[code[cut:]] = True
    column = np.cumsum(both & seen) - 1  # only elements of both sides can meet
    keep = (both & seen)[code]
    row, code = row[keep], column[code[keep]]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(code, [start, start + COLUMNS_AT_ONCE])
        table = np.zeros((len(left) + len(right), min(COLUMNS_AT_ONCE, int(code[-1]) + 1 - start)), dtype=np.float32)
        table[row[a:b], code[a:b] - start] = 1
        common += table[:len(left)] @ table[len(left):].T
    common = common.astype(np.int64)
    return 100 * common >= percent * (left_sizes[:, None] + right_sizes[None, :] - common)


def _roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each left and right item the first left item of its component; right items without a link
    get the number of left items."""
    none = len(linked)
    left = np.arange(none)
    while True:
        right = np.where(linked, left[:, None], none).min(axis=0)
        lower = np.minimum(left, np.where(linked, right[None, :], none).min(axis=1))
        if (lower == left).all():
            return left, right
        left = lower


def similar_components(edges: DataFrame, fetch: Callable[[DataFrame], DataFrame],
                       sets_of: Callable[[list[bytes]], list[np.ndarray]], percent: int) -> DataFrame:
    """``(id, component)`` of every item that has a link, by exact Jaccard similarity of at least
    ``percent`` hundredths. ``edges`` are the candidates' stars; ``fetch`` adds each candidate's ``text`` to
    a table with ``id`` and returns it checkpointed; ``sets_of`` turns texts into sorted shingle sets."""
    groups = checkpointed(candidate_groups(edges))
    members = fetch(groups).select("id", "grp", "weight", F.col("text").cast("binary").alias("text"))
    hubs = (members.groupBy("grp").agg(F.max(F.struct("weight", "id")).alias("top"), F.count("*").alias("n"))
            .select("grp", F.col("top.id").alias("hub"), "n"))
    hub_sets = members.select(F.col("id").alias("hub"), F.col("text").alias("hub_text")).join(hubs, "hub")

    def against_hub(batches):
        for rows, texts in chunks(batches):
            linked = rows.column("id").to_numpy() == rows.column("hub").to_numpy()
            others = np.flatnonzero(~linked)
            hub_texts = rows.column("hub_text").take(pa.array(others)).to_pylist()
            distinct = [*dict.fromkeys(hub_texts)]
            hub_set = dict(zip(distinct, sets_of(distinct), strict=True))
            for i, own, text in zip(others, sets_of([texts[i] for i in others]), hub_texts, strict=True):
                hub = hub_set[text]
                at = np.minimum(np.searchsorted(hub, own), len(hub) - 1)
                common = np.count_nonzero(hub[at] == own)
                linked[i] = 100 * common >= percent * (len(own) + len(hub) - common)
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("grp"), rows.column("hub"),
                                              rows.column("n"), pa.array(linked, pa.bool_())],
                                             names=["id", "grp", "hub", "n", "linked"])

    seen = checkpointed(members.join(hub_sets, "grp").select("id", "grp", "hub", "n", "text", "hub_text")
                        .mapInArrow(against_hub, "id long, grp long, hub long, n long, linked boolean"))
    star = seen.where("linked and id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))

    # items that do not link to the hub meet every other item of their group, block by block
    rest = seen.where("not linked and n > 2").groupBy("grp").agg(F.count("*").alias("left"))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK_ITEMS).cast("int")
    spread = lambda n: F.pmod(F.xxhash64("id"), blocks(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), blocks(n) - 1)
    cell = lambda i, j, side: F.struct(i.alias("i"), j.alias("j"), F.lit(side).alias("side"))
    left = F.transform(every("n"), lambda j: cell(spread("left"), j, 0))
    right = F.transform(every("left"), lambda i: cell(i, spread("n"), 1))
    placed = members.select("id", "text").join(seen.join(rest, "grp"), "id")
    sides = placed.select("grp", "id", "text", F.explode(F.when(F.col("linked"), right).otherwise(F.concat(left, right))).alias("cell"))
    sides = sides.select("grp", "cell.i", "cell.j", "cell.side", "id", "text")

    def compare(table):
        side = table.column("side").to_numpy()
        ids = table.column("id").to_numpy()
        sets = sets_of(table.column("text").to_pylist())
        a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        x = y = np.zeros(0, dtype=np.int64)
        if len(a) and len(b):
            sizes = np.array([len(s) for s in sets])
            left, right = _roots(_links([sets[i] for i in a], [sets[i] for i in b], sizes[a], sizes[b], percent))
            x = np.concatenate([ids[a], ids[b][right < len(a)]])
            y = ids[a][np.concatenate([left, right[right < len(a)]])]
        return pa.table({"a": pa.array(x, pa.int64()), "b": pa.array(y, pa.int64())})

    found = sides.groupBy("grp", "i", "j").applyInArrow(compare, "a long, b long")
    return connected_components(star.union(found))

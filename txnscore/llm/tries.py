"""Prefix trie over conversations: which openings they share, and how many tokens that sharing saves.

Conversations are sorted by the hashes of their prefixes, so every trie node is one run of neighbours. Tasks cut
the sorted rows into shards and encode each shard's trie as balanced parentheses. Only the nodes on a shard's first
and last path, its spines, can go on in another shard; they are merged at the end.
"""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.session import checkpointed, ship_package

SHARD_TURNS = 1 << 19
IDS_A_ROW = 4096
SALTS = 16
KEY_BYTES = 16
ROOT = bytes(KEY_BYTES)
NOBODY = hashlib.sha256(b"").hexdigest()

_PARTS = ("kind string, node binary, parent binary, conv_id long, parent_conv_id long, depth long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, words long, ends string")


def _encode_paths(batches):
    """Per conversation the keys of all its prefixes, joined, and the word counts of its texts."""
    for batch in batches:
        turns = batch.column("turns")
        said = turns.flatten()
        roles, texts = (said.field(name).cast(pa.large_binary()).to_pylist() for name in ("role", "text"))
        paths, words, at = [], [], 0
        for length in turns.value_lengths().to_pylist():
            key, keys = ROOT, []
            for role, text in zip(roles[at:at + (length or 0)], texts[at:at + (length or 0)], strict=True):
                role = role or b""
                key = hashlib.blake2b(key + len(role).to_bytes(8, "little") + role + (text or b""), digest_size=KEY_BYTES).digest()
                keys.append(key)
            paths.append(b"".join(keys))
            words.append(np.array([len((t or b"").split()) for t in texts[at:at + len(keys)]], dtype=np.int64).tobytes())
            at += len(keys)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.binary()), pa.array(words, pa.binary())],
                                         names=["conv_id", "path", "words"])


class Parentheses:
    """A tree as balanced parentheses, built from the depths of its nodes in depth-first order.

    ``find_close`` uses the least excess of blocks of 1, 2, 4, ... parentheses; all nodes are searched at once.
    """

    def __init__(self, depths: np.ndarray):
        self.open = 2 * np.arange(len(depths)) - depths
        self.bits = np.zeros(2 * len(depths), dtype=bool)
        self.bits[self.open] = True
        self.blocks = [np.cumsum(np.where(self.bits, 1, -1))]
        while len(self.blocks[-1]) > 1:
            low = self.blocks[-1]
            low = np.append(low, low[-1]) if len(low) % 2 else low
            self.blocks.append(np.minimum(low[0::2], low[1::2]))

    def find_close(self) -> np.ndarray:
        """The place of each node's closing parenthesis: the first later one with less excess."""
        target = self.blocks[0][self.open]
        at, level = self.open + 1, np.full(len(target), -1)
        for k, block in enumerate(self.blocks):  # up: the first block to the right that dips below the target
            for right in (0, 1):
                look = np.flatnonzero((level < 0) & (at < len(block)) & ((at % 2 == 0) | (right == 0)))
                look = look if right == 0 else look[at[look] + 1 < len(block)]
                hit = look[block[at[look] + right] < target[look]]
                at[hit] += right
                level[hit] = k
            above = level < 0
            at[above] = at[above] // 2 + 1
        for k in range(len(self.blocks) - 2, -1, -1):  # down: the first such parenthesis inside that block
            inside = np.flatnonzero(level > k)
            at[inside] *= 2
            at[inside] += self.blocks[k][at[inside]] >= target[inside]
        return at


def _shard_nodes(conv_ids: np.ndarray, paths: list[bytes], words: list[bytes]):
    """Rows of ``_PARTS`` for the trie of neighbouring conversations, sorted by path and conv_id.

    Inner nodes are whole. A spine node counts its conversations, and of the nodes below it only inner ones.
    """
    keys = np.frombuffer(b"".join(paths), dtype=np.uint64).reshape(-1, KEY_BYTES // 8)
    length = np.array([len(p) // KEY_BYTES for p in paths])
    first = np.cumsum(length) - length
    conv = np.repeat(np.arange(len(paths)), length)
    step = np.arange(len(keys)) - first[conv]
    known = (conv > 0) & (step < length[conv - 1])
    before = np.where(known, first[conv - 1] + step, 0)
    new = ~(known & (keys[before] == keys).all(axis=1))
    depth = np.append(0, step[new] + 1)
    node = np.append(np.frombuffer(ROOT, dtype=keys.dtype).reshape(1, -1), keys[new], axis=0)
    said = np.append(0, np.frombuffer(b"".join(words), dtype=np.int64)[new])
    end = np.cumsum(np.bincount(conv[new], minlength=len(paths)))  # the node at which each conversation ends

    tree = Parentheses(depth)
    own = np.arange(len(depth))
    stop = own + (tree.find_close() - tree.open + 1) // 2  # a node's subtree is own <= node < stop
    spine = (own <= length[0]) | (stop > end[-1])
    leaf = ~tree.bits[tree.open + 1]

    def below(values):
        total = np.append(0, np.cumsum(values))
        return total[stop] - total[own]

    by_depth = np.sort(depth * len(depth) + own)
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * len(depth) + own) - 1] % len(depth)
    parent[0] = 0
    n_convs = below(np.bincount(end, minlength=len(depth)))
    members = np.stack([np.searchsorted(end, own), np.searchsorted(end, stop)], axis=1).ravel()
    smallest = np.minimum.reduceat(np.append(conv_ids, np.iinfo(np.int64).max), members)[::2]
    inner = ~spine
    children = np.bincount(parent[inner], minlength=len(depth))
    leaves = below(leaf & inner)
    saved = below(np.where(inner, (n_convs - 1) * said, 0))

    ends = np.full(len(depth), NOBODY, dtype=object)
    pieces = []
    edges = [*np.flatnonzero(np.diff(end, prepend=-1)), len(end)]
    for a, b in pairwise(edges):
        ids = conv_ids[a:b].tolist()
        if inner[end[a]]:
            ends[end[a]] = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        else:
            pieces += [(end[a], ids[i], ",".join(map(str, ids[i:i + IDS_A_ROW]))) for i in range(0, len(ids), IDS_A_ROW)]
    names = np.full(len(depth), None, dtype=object)
    for i in np.flatnonzero(spine):
        names[i] = node[i].tobytes()
    outside = spine[parent]
    frame = pd.DataFrame({
        "kind": np.where(spine, "spine", "inner"), "node": names, "parent": np.where(outside, names[parent], None),
        "conv_id": smallest, "parent_conv_id": pd.Series(smallest[parent], dtype="Int64").mask(outside), "depth": depth,
        "n_convs": n_convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "words": said, "ends": ends})
    lists = pd.DataFrame({"kind": "ends", "node": [names[p[0]] for p in pieces], "conv_id": [p[1] for p in pieces], "ends": [p[2] for p in pieces]})
    return frame, lists.reindex(columns=frame.columns)


def _build_shards(batches, shard_turns: int):
    """The rows of ``_PARTS`` of each stretch of about ``shard_turns`` turns; a conversation is never cut."""
    types = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    schema = pa.schema([(name, types[kind]) for name, kind in (field.split() for field in _PARTS.split(", "))])

    def encode(held):
        rows = pa.Table.from_batches(held)
        for frame in _shard_nodes(rows["conv_id"].to_numpy(), rows["path"].to_pylist(), rows["words"].to_pylist()):
            yield from pa.Table.from_pandas(frame, schema=schema, preserve_index=False).to_batches(max_chunksize=10_000)

    held, turns = [], 0
    for batch in batches:
        total = turns + np.cumsum(pc.binary_length(batch.column("path")).to_numpy(zero_copy_only=False) // KEY_BYTES)
        cuts = np.flatnonzero(np.diff(total // shard_turns, prepend=turns // shard_turns)) + 1
        for start, stop in pairwise([0, *cuts]):
            yield from encode([*held, batch.slice(start, stop - start)])
            held = []
        rest = batch.slice(cuts[-1] if len(cuts) else 0)
        held += [rest] if rest.num_rows else []
        turns = total[-1] if len(total) else turns
    if held:
        yield from encode(held)


def _finish_spines(frames):
    """Whole spine nodes from their sums over shards: adds what spine nodes count for those above them."""
    frames = [*frames]
    if not frames:
        return
    nodes = pd.concat(frames, ignore_index=True)
    place = pd.Series(np.arange(len(nodes)), index=nodes.node)
    depth = nodes.depth.to_numpy()
    above = np.where(depth > 0, place.reindex(nodes.parent).fillna(0).to_numpy(), 0).astype(np.int64)
    children = nodes.n_children.to_numpy() + np.bincount(above[depth > 0], minlength=len(nodes))
    leaves = (children == 0).astype(np.int64)
    saved = (nodes.n_convs.to_numpy() - 1) * nodes.words.to_numpy()
    order = np.argsort(-depth, kind="stable")
    cuts = np.flatnonzero(np.diff(depth[order])) + 1
    for level in np.split(order, cuts):
        if depth[level[0]] > 0:
            np.add.at(leaves, above[level], leaves[level])
            np.add.at(saved, above[level], saved[level])
    conv_id = nodes.conv_id.to_numpy()
    yield pd.DataFrame({"node": nodes.node, "conv_id": conv_id, "depth": depth,
                        "parent_conv_id": pd.Series(conv_id[above], dtype="Int64").where(depth > 0),
                        "n_convs": nodes.n_convs, "n_children": children, "n_leaves": nodes.n_leaves + leaves,
                        "saved_tokens": nodes.saved_tokens + saved})


def _digest_lists(batches):
    """One SHA-256 per node over its lists of ids, which arrive node by node and in order."""
    node, state = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if key != node:
                if state:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                         names=["node", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])


def prefix_trie(chats: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct opening of ``chats(conv_id, turns)``, with ``turns`` an array of ``(role, text, ...)``.

    A depth-d node is a sequence of d turns with which at least one conversation starts; the root is the empty
    one. Per node: ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` of its subtree, ``saved_tokens`` (words that its subtree's members need not repeat) and
    ``ends_sha256`` over the ids of the conversations that end in it, ascending and comma-joined.

    Null roles and texts are empty, null ``turns`` mean none. Each row counts as a conversation, so a repeated
    conv_id counts again; rows without a conv_id are left out. No rows give no nodes. A shard holds about
    ``shard_turns`` turns. The spines, two paths a shard, are finished in one task; a node's ids are
    digested by one task in a stream, as SHA-256 cannot be split.
    """
    ship_package(chats.sparkSession)
    rows = chats.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(
        F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))), F.array()).alias("turns"))
    paths = checkpointed(rows.mapInArrow(_encode_paths, "conv_id long, path binary, words binary"))
    parts = checkpointed(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                         .mapInArrow(partial(_build_shards, shard_turns=shard_turns), _PARTS))
    sums = parts.where("kind = 'spine'").groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("words").alias("words"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    spines = checkpointed(sums.coalesce(1).mapInPandas(
        _finish_spines, "node binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
                        "n_leaves long, saved_tokens long"))
    ends = (parts.where("kind = 'ends'").select("node", "conv_id", "ends").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_digest_lists, "node binary, ends_sha256 string"))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = parts.where("kind = 'inner'").withColumnRenamed("ends", "ends_sha256")
    above = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("above_id"),
                          F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    under_spines = (inner.where("parent is not null").withColumn("salt", F.pmod("conv_id", F.lit(SALTS)).cast("int"))
                    .join(above, ["parent", "salt"]).withColumn("parent_conv_id", F.col("above_id")))
    return (inner.where("parent is null").select(columns).union(under_spines.select(columns))
            .union(spines.join(ends, "node", "left").fillna(NOBODY, "ends_sha256").select(columns)))

"""Collocations from a weighted de Bruijn graph over the words of a corpus.

Every word starts one gram: the words from there on, ``words`` of them or fewer where the piece of text ends. Full
grams are edges between the overlapping nodes of one word less. Only these grams are counted. A shorter phrase
occurs as often as its edges and the piece ends in it together, so its count is the flow through its node.
"""

from __future__ import annotations

from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.llm.text import chunks, mix, word_hashes
from txnscore.session import checkpointed, ship_package

CHUNK_BYTES = 1 << 21
HELD_GRAMS = 1 << 19
SHARD_BYTES = 1 << 23
BLOCK = 1 << 14
SPREAD_BITS = 4  # the grams of one first word go to 2 ** SPREAD_BITS shards, by their second word
SALTS = 64

_END = 2
_KINDS = np.zeros(256, dtype=np.uint8)  # 0: part of a word
_KINDS[[0x09, 0x20]] = 1
_KINDS[[*range(0x0A, 0x0E), *b".,;:!?"]] = _END


def _blocks(n: int):
    """Ranges of up to BLOCK places, so that arrays with a value per byte stay small."""
    return [(a, min(a + BLOCK, n)) for a in range(0, n, BLOCK)]


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts ``data[start:end]``, which may overlap, one after the other, and their offsets."""
    offsets = np.append(0, np.cumsum(ends - starts, dtype=np.int64))
    out = np.empty(offsets[-1], dtype=np.uint8)
    for a, b in _blocks(len(starts)):
        shift = np.repeat(starts[a:b] - offsets[a:b], ends[a:b] - starts[a:b])
        out[offsets[a]:offsets[b]] = data[np.arange(offsets[a], offsets[b]) + shift]
    return out, offsets


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each text ``data[start:end]``, with ``starts`` ascending."""
    out = np.empty(len(starts), dtype=np.uint64)
    for a, b in _blocks(len(starts)):
        low = starts[a]
        out[a:b] = word_hashes(data[low:ends[a:b].max()], starts[a:b] - low, ends[a:b] - low)
    return out


def _merge(hashes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct hash, ascending, and the sum of ``n`` over all its places."""
    order = np.argsort(hashes)
    first = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    place, total = order[first], np.add.reduceat(n[order], first)
    order = np.argsort(place)
    return place[order], total[order]


def _local_graphs(batches, words: int, shard_bits: int):
    """The counted grams of each chunk of texts, as one row per shard and language.

    A gram is the words from one word on, joined by one space. The top bits of its key choose its shard.
    """
    for rows, texts in chunks(batches, size=CHUNK_BYTES):
        data = np.frombuffer((b"\n".join(texts) + b"\n").lower(), dtype=np.uint8)
        kind = _KINDS[data]
        inside = kind == 0
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[0::2], edges[1::2]
        if not len(starts):
            continue
        piece = np.cumsum(kind == _END, dtype=np.int32)[starts]
        langs = rows.column("lang").dictionary_encode()
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
        lang = langs.indices.to_numpy()[text]
        each = _hashes(data, starts, ends)
        last = np.arange(len(starts))
        whole = mix(each + lang.astype(np.uint64))
        second = np.zeros(len(starts), dtype=np.uint64)
        for k in range(1, words):
            on = np.flatnonzero(piece[k:] == piece[:-k])
            last[on] += 1
            whole[on] = mix(whole[on] * np.uint64(3) + each[on + k])
            if k == 1:
                second[on] = each[on + 1] & np.uint64((1 << SPREAD_BITS) - 1)
        key = second << np.uint64(64 - SPREAD_BITS) | each >> np.uint64(SPREAD_BITS)

        found, n = _merge(whole, np.ones(len(starts), dtype=np.int64))
        shard = (key[found] >> np.uint64(64 - shard_bits)).astype(np.int64)
        group = shard * len(langs.dictionary) + lang[found]
        order = np.lexsort((key[found], group))
        found, n, shard, group = found[order], n[order].astype("<i8"), shard[order], group[order]
        kept = inside | np.append(False, inside[:-1])  # words and one byte after each
        place = np.cumsum(kept) - 1
        grams, offsets = _cut(np.where(inside, data, 0x20).astype(np.uint8)[kept], place[starts[found]], place[ends[last[found]] - 1] + 1)
        cuts = [*np.flatnonzero(np.diff(group, prepend=-1)), len(group)]
        spans = [*pairwise(cuts)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(shard[cuts[:-1]]), langs.dictionary.take(pa.array(lang[found[cuts[:-1]]])).cast(pa.string()),
             pa.array([grams[offsets[a]:offsets[b]].tobytes() for a, b in spans], pa.binary()),
             pa.array([np.diff(offsets[a:b + 1]).astype("<i4").tobytes() for a, b in spans], pa.binary()),
             pa.array([n[a:b].tobytes() for a, b in spans], pa.binary())], names=["shard", "lang", "grams", "sizes", "counts"])


def _union(graphs: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One ``(grams, sizes, counts)`` of several, each gram once."""
    grams, sizes, n = (np.concatenate(column) for column in zip(*graphs, strict=True))
    ends = np.cumsum(sizes, dtype=np.int64)
    found, n = _merge(_hashes(grams, ends - sizes, ends), n)
    grams, offsets = _cut(grams, ends[found] - sizes[found], ends[found])
    return grams, np.diff(offsets), n


def _flows(batches, words: int, min_count: int):
    """Counts of all phrases of a shard, from its local graphs, which arrive shard by shard.

    Returned are phrases of two words or more with ``min_count`` occurrences, all single words (other shards
    may add to them) and the number of words, as a phrase of none.
    """
    def rows():
        for batch in batches:
            yield from zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True)

    for (_, lang), parts in groupby(rows(), key=itemgetter(0, 1)):
        held, merged = [], 0
        for _, _, grams, sizes, counts in parts:
            held.append((np.frombuffer(grams, dtype=np.uint8), np.frombuffer(sizes, dtype="<i4"), np.frombuffer(counts, dtype="<i8")))
            if sum(len(graph[1]) for graph in held) > max(HELD_GRAMS, 2 * merged):
                held = [_union(held)]
                merged = len(held[0][1])
        data, sizes, n = _union(held)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        gaps = np.append(np.flatnonzero(data == 0x20), len(data))
        first = np.searchsorted(gaps, starts)
        length = np.searchsorted(gaps, ends) - first + 1
        for k in range(words, 0, -1):
            if k < words:  # the flow through a node: the edges that leave it, and the pieces that end in it
                ends = np.where(length > k, gaps[np.minimum(first + k - 1, len(gaps) - 1)], ends)
                found, n = _merge(_hashes(data, starts, ends), n)
                starts, ends, first, length = starts[found], ends[found], first[found], np.minimum(length[found], k)
            out = np.flatnonzero((length == k) & ((n >= min_count) | (k == 1)))
            phrases, offsets = _cut(data, starts[out], ends[out])
            text = pa.LargeStringArray.from_buffers(len(out), pa.py_buffer(offsets), pa.py_buffer(phrases)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(out), pa.string()), pa.array([k] * len(out), pa.int32()), text,
                                              pa.array(n[out])], names=["lang", "words", "phrase", "n"])
        yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([0], pa.int32()), pa.array([""]), pa.array([n.sum()])],
                                         names=["lang", "words", "phrase", "n"])


def phrase_counts(documents: DataFrame, words: int = 3, min_count: int = 10) -> DataFrame:
    """``(lang, words, phrase, n)`` of every phrase of up to ``words`` words that occurs ``min_count`` times or more.

    A row with ``words`` 0 holds each language's number of words. Texts are read in lower case (A-Z only), split
    at ``[.,;:!?]`` and line ends into pieces and those at spaces and tabs into words; phrases stay within a piece.
    Within a task, grams are told apart by 64-bit hashes.
    A null text has no words, a null language is ``und``. Repeated rows count again.
    """
    ship_package(documents.sparkSession)
    source = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_bits = max(SPREAD_BITS, (size // SHARD_BYTES).bit_length())
    graphs = source.mapInArrow(partial(_local_graphs, words=words, shard_bits=shard_bits),
                               "shard long, lang string, grams binary, sizes binary, counts binary")
    # one shard a task: by hash, many shards could meet in one and fill its memory
    merged = (graphs.repartitionById(1 << shard_bits, F.col("shard").cast("int")).sortWithinPartitions("lang")
              .mapInArrow(partial(_flows, words=words, min_count=min_count), "lang string, words int, phrase string, n long"))
    return merged.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("words") == 0))


def _part(phrase: str | Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), F.lit(start) if isinstance(start, int) else start,
                                F.lit(length) if isinstance(length, int) else length), " ")


def unbranched_paths(counts: DataFrame, words: int = 3) -> DataFrame:
    """``(lang, phrase, path)``: for each full gram of ``counts`` the longest phrase it always stands in.

    Edges are joined where all occurrences of the node between them come in by one and leave by the other.
    Each edge finds the first one of its path by doubling steps, so a path of n edges takes log2(n) rounds.
    A path is no longer than the piece of text it stands in. Such paths have no cycles: no text could leave one.
    """
    edges = counts.where(F.col("words") == words).select("lang", "phrase", "n")
    nodes = counts.where(F.col("words") == words - 1).select("lang", F.col("phrase").alias("node"), "n")
    into = edges.withColumn("node", _part("phrase", 2, words - 1)).join(nodes, ["lang", "node", "n"])
    out = edges.withColumn("node", _part("phrase", 1, words - 1)).join(nodes, ["lang", "node", "n"])
    steps = checkpointed(into.select("lang", "node", F.col("phrase").alias("before")).join(
        out.select("lang", "node", "phrase"), ["lang", "node"]).select("lang", "phrase", "before", F.lit(1).alias("steps")))
    while True:
        back = steps.select("lang", F.col("phrase").alias("before"), F.col("before").alias("earlier"), F.col("steps").alias("more"))
        longer = checkpointed(steps.join(back, ["lang", "before"], "left").select(
            "lang", "phrase", F.coalesce("earlier", "before").alias("before"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("more").isNotNull().alias("moved")))
        steps = longer.drop("moved")
        if longer.where("moved").isEmpty():
            break
    last = F.substring_index("phrase", " ", -1)
    paths = steps.groupBy("lang", "before").agg(F.sort_array(F.collect_list(F.struct("steps", last.alias("word")))).alias("rest")).select(
        "lang", "before", F.concat_ws(" ", "before", "rest.word").alias("path"))
    joined = steps.join(paths, ["lang", "before"]).select("lang", "phrase", "path")
    return edges.select("lang", "phrase").join(joined.union(paths.select("lang", "before", "path")), ["lang", "phrase"], "left").select(
        "lang", "phrase", F.coalesce("path", "phrase").alias("path"))


def collocations(documents: DataFrame, words: int = 3, min_count: int = 10, absorbed_percent: int = 50, top: int = 2000) -> DataFrame:
    """The strongest phrases of two to ``words`` words in each language of ``documents(text, lang)``.

    Each cut of a phrase with ``a`` occurrences into parts with ``l`` and ``r`` scores ``floor(1000000 a a / (l r))``;
    the weakest cut counts. A phrase goes if a longer one around it has ``absorbed_percent`` of its occurrences or
    more. Returns the first ``top`` of each language by score, ``a`` (both descending) and phrase: ``lang, rank, phrase, a, l,
    r, n, score`` and ``path``, the longest phrase that it always stands in. Nulls and repeated rows are
    read as in ``phrase_counts``; an empty table gives no rows.
    """
    counts = checkpointed(phrase_counts(documents, words, min_count))
    found = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("words") - k + 1), lambda at: _part("phrase", at, k))))
    around = (found.where("words > 2").select("lang", F.explode(spans).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = found.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))

    def part(name: str, count: str) -> DataFrame:
        return counts.where("words > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    cuts = (kept.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumn("first", _part("phrase", 1, F.col("k"))).withColumn("rest", _part("phrase", F.col("k") + 1, F.col("words") - F.col("k")))
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]))
    big = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    score = F.call_function("div", F.lit(1000000).cast("decimal(7,0)") * (big["a"] * big["a"]), big["l"] * big["r"])
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "words", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    salted = scored.withColumn("salt", F.pmod(F.hash("phrase"), F.lit(SALTS)))
    near = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("rank") <= top)
    best = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return (best.join(totals, "lang").join(unbranched_paths(counts, words), ["lang", "phrase"], "left")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score", F.coalesce("path", "phrase").alias("path")))

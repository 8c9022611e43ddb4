"""Fuzzy line deduplication by MinHash over short runs of characters."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.llm.filters import bit_filter, may_hold, repeated_keys
from txnscore.llm.similar import band_keys, signatures, similar_components
from txnscore.llm.text import chunks, mix
from txnscore.session import checkpointed, ship_package

SHINGLE_CHARACTERS, PERCENT = 5, 80
BINS, BANDS, ROWS = 128, 18, 6
SPREAD = np.uint64(0x9E3779B97F4A7C15)
RECENT = 1 << 18  # lines a task remembers, so that a common line is not sent again by every chunk


def plain_lines(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The lines of all texts in a form to compare, and how many each text has: white-space runs are one
    space, A-Z is lower-cased."""
    out, counts = [], []
    for text in texts:
        lines = text.lower().split(b"\n")
        # most texts have single spaces only, and stripping is much faster than splitting
        plain = not any(mark in text for mark in (b"  ", b"\t", b"\r", b"\v", b"\f"))
        out += [x.strip() for x in lines] if plain else [b" ".join(x.split()) for x in lines]
        counts.append(len(lines))
    return out, np.array(counts, dtype=np.int64)


def digests(lines: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join([blake2b(x, digest_size=8).digest() for x in lines]), dtype=np.int64)


def shingles(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every run of SHINGLE_CHARACTERS characters of each line as a number, and their count per line; a shorter line is one."""
    pad = SHINGLE_CHARACTERS - 1
    data = (b"\n" * pad).join(lines) + b"\n" * (2 * pad)  # no line holds a line break
    codes = np.frombuffer(data.decode("utf-8", "surrogateescape").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    ends = np.flatnonzero(codes == 10)[:pad * len(lines):pad]
    lengths = np.diff(ends, prepend=-pad) - pad
    codes = codes.astype(np.uint64)
    three = codes[:-2] | codes[1:-1] << np.uint64(21) | codes[2:] << np.uint64(42)
    each = three[:3 - SHINGLE_CHARACTERS] * SPREAD + three[SHINGLE_CHARACTERS - 3:]
    counts = np.where(lengths > 0, np.maximum(lengths - pad, 1), 0)
    over = lengths + pad - counts  # numbers that reach into the next line
    first = np.cumsum(lengths + pad) - over
    inside = np.ones(len(each), dtype=bool)
    inside[np.repeat(first - np.cumsum(over) + over, over) + np.arange(over.sum())] = False
    return each[inside], counts


def line_sets(lines: list[bytes]) -> list[np.ndarray]:
    if not lines:
        return []
    values, counts = shingles(lines)
    out, start = [], 0
    for end in np.cumsum(counts).tolist():
        ordered = np.sort(values[start:end])
        first = np.ones(len(ordered), dtype=bool)
        np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
        out.append(ordered[first])
        start = end
    return out


def duplicate_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, version, line)`` of every line of ``documents(doc_id, text)`` that repeats an earlier one.

    ``version`` is ``xxhash64(text)``, which tells apart different texts with one doc_id. ``line`` counts from 0.
    Lines are cut at ``\\n``; white-space runs count as one space and A-Z is lower-cased. Lines are alike if the
    exact Jaccard similarity of their shingles of five characters is at least 0.8; of each connected group of
    lines the first by (doc_id, version, line) stays. Blank lines never count as repeated; rows with a null
    doc_id are left out.
    """
    spark = documents.sparkSession
    ship_package(spark)
    source = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                          F.col("text").cast("string").alias("text"))

    def bands(batches):
        """Ids of lines and the band keys of each."""
        recent = np.arange(RECENT) ^ 1  # no id has the place where its own value stands now
        for _, texts in chunks(batches):
            lines = [*{x for x in plain_lines(texts)[0] if x}]
            ids = digests(lines)
            new = np.flatnonzero(recent[ids & (RECENT - 1)] != ids)
            recent[ids & (RECENT - 1)] = ids
            if len(new):
                values, counts = shingles([lines[i] for i in new])
                yield ids[new], band_keys(signatures(mix(values), counts, BINS), BANDS, ROWS)

    def places(batches):
        for rows, texts in chunks(batches):
            lines, counts = plain_lines(texts)
            keep = np.flatnonzero([len(x) > 0 for x in lines])
            number = np.arange(len(lines)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c).take(pa.array(np.repeat(np.arange(len(texts)), counts)[keep])) for c in ("doc_id", "version")),
                 pa.array(number[keep], pa.int32()), pa.array(digests(lines)[keep])], names=["doc_id", "version", "line", "id"])

    # keys outweigh everything else here and most occur once, so only those that repeat are sent with their lines
    repeated = spark.sparkContext.broadcast(bit_filter(
        repeated_keys(source, lambda batches: (keys.reshape(-1) for _, keys in bands(batches)))))

    def shared_bands(batches):
        for ids, keys in bands(batches):
            line, band = np.nonzero(may_hold(repeated.value, keys.view(np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[line]), pa.array(keys[line, band])], names=["id", "key"])

    bucket = Window.partitionBy("key")
    edges = (source.mapInArrow(shared_bands, "id long, key long")
             .select("id", F.min("id").over(bucket).alias("first"), F.count("*").over(bucket).alias("n"))
             .where("n > 1").groupBy("id", "first").agg(F.sum("n").alias("n")))

    def fetch(found: DataFrame) -> DataFrame:
        """The text of each candidate; a filter of fixed size keeps nearly all other lines out of the join."""
        wanted = spark.sparkContext.broadcast(bit_filter(found.select("id")))

        def pick(batches):
            for _, texts in chunks(batches):
                lines = [*{x for x in plain_lines(texts)[0] if x}]
                ids = digests(lines)
                hit = np.flatnonzero(may_hold(wanted.value, ids.view(np.uint64)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array([lines[i] for i in hit], pa.binary())],
                                                 names=["id", "text"])

        lines = source.mapInArrow(pick, "id long, text binary").groupBy("id").agg(F.min("text").alias("text"))
        texts = checkpointed(lines.join(found, "id"))
        wanted.destroy()
        return texts

    linked = similar_components(edges, fetch, line_sets, PERCENT)
    repeated.destroy()
    lines = checkpointed(source.withColumn("version", F.xxhash64("text"))
                         .mapInArrow(places, "doc_id long, version long, line int, id long"))
    place = F.struct("doc_id", "version", "line")
    first = lines.groupBy("id").agg(F.min(place).alias("first"))
    stays = checkpointed(first.join(linked, "id", "left").withColumn("component", F.coalesce("component", "id")))
    least = stays.join(linked.select("component").distinct(), "component").groupBy("component").agg(F.min("first").alias("least"))
    stays = stays.join(least, "component", "left").select("id", F.coalesce("least", "first").alias("first"))
    return lines.join(stays, "id").where(place != F.col("first")).select("doc_id", "version", "line")


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until ``frame`` has no such column."""
    taken = {c.lower() for c in frame.columns}
    while name in taken:
        name += "_"
    return name


def deduplicate_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with every repeated line taken out of ``text`` and two more columns, ``n_lines``
    (lines before) and ``n_removed``.

    See ``duplicate_lines`` for what counts as repeated. All rows and columns stay; a text whose every
    line repeats earlier ones becomes empty and a null text stays null with 0 lines. Rows equal in doc_id
    and text lose the same lines. If the input has a column ``n_lines`` or ``n_removed``, it stays and the new
    one's name gets a ``_`` at its end.
    """
    spark = documents.sparkSession
    documents = documents.withColumn("text", F.col("text").cast("string"))
    removed, key, version, before_name, taken_name = (
        free_name(documents, x) for x in ("removed", "removed_id", "removed_version", "n_lines", "n_removed"))
    lists = checkpointed(duplicate_lines(documents).groupBy(F.col("doc_id").alias(key), F.col("version").alias(version))
                         .agg(F.collect_set("line").alias(removed)))
    # texts that keep all their lines stay where they are; only the others meet their lists
    changed = spark.sparkContext.broadcast(bit_filter(lists.select(F.xxhash64(key, version))))

    @F.pandas_udf("boolean")
    def may_change(texts: pd.Series) -> pd.Series:
        return pd.Series(may_hold(changed.value, texts.to_numpy().view(np.uint64)))

    found = may_change(F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")))
    some = documents.where(found)
    same = (some["doc_id"] == lists[key]) & (F.xxhash64(some["text"]) == lists[version])
    joined = (some.join(lists, same, "left").drop(key, version)
              .union(documents.where(~found).withColumn(removed, F.lit(None).cast("array<int>"))))

    def strip(batches):
        for rows, texts in chunks(batches):
            gone = rows.column(rows.schema.get_field_index(removed)).to_pylist()
            at = rows.schema.get_field_index("text")
            whole = rows.column(at).is_null().to_pylist()
            out, before, taken = [], [], []
            for text, lines, null in zip(texts, gone, whole, strict=True):
                lines = set(lines or ())
                parts = text.split(b"\n")
                out.append(None if null else text if not lines else
                           b"\n".join(x for i, x in enumerate(parts) if i not in lines))
                before.append(0 if null else len(parts))
                taken.append(len(lines))
            columns = [pa.array(out, pa.binary()).cast(pa.string()) if i == at else rows.column(i)
                       for i in range(rows.num_columns) if rows.schema.names[i] != removed]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(before, pa.int64()), pa.array(taken, pa.int64())],
                names=[*(n for n in rows.schema.names if n != removed), before_name, taken_name])

    schema = T.StructType([*joined.drop(removed).schema, T.StructField(before_name, T.LongType()),
                           T.StructField(taken_name, T.LongType())])
    return joined.mapInArrow(strip, schema)

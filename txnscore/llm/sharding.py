"""Shards along a Hilbert curve over several columns, so that readers can skip files on any of them."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.session import checkpointed, ship_package

BITS = 4


def hilbert_index(cells: list[np.ndarray], bits: int) -> np.ndarray:
    """Place of each cell on the Hilbert curve through a grid of ``2**bits`` steps a side.

    Follows J. Skilling, "Programming the Hilbert curve" (2004).
    """
    x = [np.asarray(c, dtype=np.int64).copy() for c in cells]
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            inverted = (x[i] & bit) > 0
            swap = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inverted, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | ((axis ^ turn) >> level & 1)
    return index


def _text_cuts(frame: DataFrame, column: str, steps: list[float]) -> list[str]:
    """The values of a text column at the given quantiles of its rows, by whole text.

    Rows are counted per value; the values are then sorted over all tasks, and each task starts from the
    number of rows before it. Only the cuts and one number per task reach the driver.
    """
    counted = frame.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    values = checkpointed(counted.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    sizes = dict(values.groupBy("part").agg(F.sum("n")).collect())
    before = dict(zip(sorted(sizes), accumulate([0, *(sizes[p] for p in sorted(sizes))]), strict=False))
    if not sizes:
        return []
    offsets = frame.sparkSession.createDataFrame([*before.items()], "part int, before long")
    end = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    targets = F.array(*[F.lit(int(s * sum(sizes.values()))) for s in steps])
    placed = values.join(F.broadcast(offsets), "part").select("value", "n", end.alias("end"))
    return [r[0] for r in placed.where(F.exists(targets, lambda t: (t >= F.col("end") - F.col("n")) & (t < F.col("end")))).select("value").collect()]


def hilbert_shards(frame: DataFrame, dimensions: list[str], tie: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (place in the shard, from 0) to every row.

    Each dimension, a number or a text, is cut at its quantiles into ``2**BITS`` steps (nulls go first), rows are sorted by
    their cell's place on the Hilbert curve and then by ``tie``, and the sorted rows are cut into runs
    whose sizes differ by one row at most. Repeated rows each get a slot of their own. With fewer rows
    than shards some shards stay empty. ``frame`` should carry only the columns that the result needs.
    """
    ship_package(frame.sparkSession)
    names = [f"_axis{i}" for i in range(len(dimensions))]
    numeric = [isinstance(frame.schema[d].dataType, T.NumericType) for d in dimensions]
    numbered = checkpointed(frame.withColumns({n: F.col(d).cast("double" if number else "string")
                                               for n, d, number in zip(names, dimensions, numeric, strict=True)}))
    steps = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    numbers = [n for n, number in zip(names, numeric, strict=True) if number]
    cuts = numbered.agg(F.count("*"), *[F.percentile_approx(n, steps, 10_000).alias(n) for n in numbers]).first().asDict()
    cuts |= {n: _text_cuts(numbered, n, steps) for n in names if n not in numbers}

    @F.pandas_udf("long")
    def place(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index([cells[c].to_numpy() for c in cells], BITS))

    step = lambda n: sum((F.when(F.col(n) > c, 1).otherwise(0) for c in sorted(set(cuts[n] or []))), F.lit(0)).alias(n)
    ordered = (numbered.withColumn("_curve", place(F.struct(*[step(n) for n in names]))).drop(*names)
               .repartitionByRange("_curve", *tie).sortWithinPartitions("_curve", *tie)
               .withColumn("_row", F.monotonically_increasing_id()))
    ordered = checkpointed(ordered)  # fixes each row's partition and place in it
    part = F.shiftright("_row", 33)
    sizes = {r["part"]: r["n"] for r in ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    total = sum(sizes.values())
    before = zip(sorted(sizes), accumulate([0, *(sizes[p] for p in sorted(sizes))]), strict=False)  # one number per partition
    offsets = ordered.sparkSession.createDataFrame([*before], "_part long, _before long")
    rank = F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1)
    return (ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn("_rank", rank)
            .withColumn("shard", F.expr(f"_rank * {shards} div {max(total, 1)}").cast("int"))
            .withColumn("slot", F.expr(f"_rank - (shard * {total}L + {shards - 1}) div {shards}"))
            .drop("_part", "_before", "_row", "_rank", "_curve"))


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Shard ``documents(doc_id, text, lang, source, n_chars)`` by source, language and length.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: ``size`` is the text's UTF-8 bytes
    (null: none) plus 16, ``law`` is ``rows`` as shards hold equal numbers of rows, and ``grown_shard`` is
    null as one more shard would move all cuts. Equal texts of one cell follow each other; those of different
    sources, languages or lengths may lie in different shards.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), "source", "lang", "n_chars")
    placed = hilbert_shards(rows, ["source", "lang", "n_chars"], ["text_crc32", "doc_id"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def write_shards(documents: DataFrame, shards: int, path: str) -> None:
    """Write whole documents to ``path``, one ``shard=N`` folder per shard, in slot order."""
    placed = shard_documents(documents, shards).select(F.col("doc_id").alias("_id"), "shard", "slot")
    (documents.drop("shard", "slot").join(placed, F.col("doc_id") == F.col("_id")).drop("_id")
     .repartition(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))

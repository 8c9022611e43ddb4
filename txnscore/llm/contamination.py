"""Benchmark items inside documents: SimHash of item-sized windows, then exact shingle similarity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.session import checkpointed

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 15
BLOCKS = RADIUS + 1  # fingerprints within RADIUS agree in one of RADIUS + 1 blocks at least
WORD_BREAKS = r"[^\p{L}\p{N}]+"


def words(text: str) -> Column:
    """Lower-cased runs of letters and digits; text that starts with a mark starts with an empty word."""
    return F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), WORD_BREAKS)


def shingle_hashes(column: Column, length: int = SHINGLE_WORDS) -> Column:
    """The hash of every ``length`` consecutive words, by place; none for a shorter text."""
    last = F.size(column) - length
    each = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(column, i + k) for k in range(length)]))
    return F.when(last >= 0, each)


def fingerprint(column: str) -> Column:
    """64-bit SimHash over pairs of neighbouring words."""
    return F.expr(f"""
        aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(aggregate(
            transform(sequence(1, greatest(size({column}) - 1, 1)), i -> xxhash64(get({column}, i - 1), get({column}, i))),
            0, (sum, h) -> sum + if((shiftright(h, b) & 1L) = 1L, 1, -1)) > 0, shiftleft(1L, b), 0L))""")


def blocks(column: str) -> Column:
    """One key per block of the fingerprint: the block's number and its bits."""
    width = 64 // BLOCKS
    return F.explode(F.array(*[F.expr(f"{k << width} + (shiftrightunsigned({column}, {k * width}) & {(1 << width) - 1}L)")
                               for k in range(BLOCKS)]))


def shingle_texts(column: str) -> Column:
    """The distinct shingles themselves."""
    return F.expr(f"""array_distinct(transform(sequence(1, greatest(size({column}) - {SHINGLE_WORDS - 1}, 1)),
                      i -> array_join(slice({column}, i, {SHINGLE_WORDS}), ' ')))""")


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that stand in documents: ``doc_id, item_id, start_word, distance, similarity``.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Text is compared by its
    lower-cased words without marks. A window as long as the item counts if its fingerprint is within
    RADIUS bits of the item's and the weighted Jaccard similarity of their five-word shingles, each
    weighing its number of characters, is at least SIMILARITY. The best window of each document and item
    is returned.

    A window without any shingle of the benchmark has similarity 0, so windows are taken only where such
    a shingle stands, in line with its place in the item. Null and empty texts contain nothing, items of
    fewer than five words are found where all their words stand in a row, repeated rows count once, other columns are ignored.
    """
    items = checkpointed(benchmark.select(F.col("item_id").cast("long").alias("item_id"),
                                          F.filter(words("text"), lambda w: w != "").alias("item"))
                         .where(F.size("item") > 0).distinct())
    length = F.size("item")
    # an item of fewer words is one shingle, and only items with such lengths need the documents' shorter runs
    short = sorted(r[0] for r in items.where(length < SHINGLE_WORDS).select(length).distinct().collect())
    known = reduce(DataFrame.union, [
        items.where(length == k if k < SHINGLE_WORDS else length >= k).select(
            length.alias("length"), F.posexplode(shingle_hashes(F.col("item"), k)).alias("q", "shingle")) for k in [*short, SHINGLE_WORDS]])
    # written and counted, so that Spark knows the size and broadcasts it only below its own threshold
    known = checkpointed(known.distinct())
    small = known.count() < 1_000_000
    split = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), words("text").alias("w"))
    places = reduce(DataFrame.union, [split.select("doc_id", F.posexplode(shingle_hashes(F.col("w"), k)).alias("p", "shingle"))
                                      for k in [*short, SHINGLE_WORDS]])
    starts = (places.join(F.broadcast(known) if small else known, "shingle")
              .select("doc_id", "length", F.greatest(F.col("p") - F.col("q"), F.lit(0)).alias("start"))
              .groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("starts")))
    windows = (split.join(starts, "doc_id").select("doc_id", "w", F.explode("starts").alias("x"))
               .select("doc_id", "x.start", F.expr("slice(w, x.start + 1, x.length)").alias("window")))
    windows = checkpointed(windows.withColumn("print", fingerprint("window")))
    prints = items.withColumn("item_print", fingerprint("item"))
    near = F.expr(f"bit_count(print ^ item_print) <= {RADIUS}")
    pairs = (windows.select("print").distinct().withColumn("block", blocks("print")).alias("a")
             .join(prints.select("item_id", "item_print", blocks("item_print").alias("block")).alias("b"),
                   (F.col("a.block") == F.col("b.block")) & near)
             .select("print", "item_id", F.expr("bit_count(print ^ item_print)").alias("distance")).distinct())
    weight = lambda c: F.aggregate(c, F.lit(0), lambda total, s: total + F.length(s))
    both = weight(F.array_intersect("mine", "theirs"))
    scored = (windows.join(pairs, "print").join(items, "item_id")
              .select("doc_id", "item_id", "start", "distance", shingle_texts("window").alias("mine"),
                      shingle_texts("item").alias("theirs"))
              .withColumn("similarity", both / (weight("mine") + weight("theirs") - both))
              .where(F.col("similarity") >= SIMILARITY))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "distance")).alias("best")
    return scored.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.back")).alias("start_word"), "best.distance", "best.similarity")


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that contain a benchmark item; all columns stay."""
    found = contaminated(documents, benchmark).select(F.col("doc_id").alias("_found")).distinct()
    return documents.join(found, documents["doc_id"] == found["_found"], "left_anti")

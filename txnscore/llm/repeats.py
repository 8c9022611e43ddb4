"""Removal of long passages that repeat across documents, by a suffix tree over words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.filters import bit_filter, may_hold
from txnscore.llm.text import Words, chunks, runs
from txnscore.session import ship_package

PASSAGE_WORDS = 50
PREFIX_WORDS = 25


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def _suffixes(texts: list[bytes]):
    """For every suffix with PASSAGE_WORDS words or more: its text, place, the hash of its first
    PASSAGE_WORDS words and the prefix that stands for it.

    That prefix is the run of PREFIX_WORDS words with the least hash among those in the first
    PASSAGE_WORDS words, so equal passages are stood for by equal prefixes, and neighbouring suffixes
    mostly share theirs.
    """
    words = Words(texts)
    each = words.hashes()
    count = np.diff(words.first)
    if len(each) < PASSAGE_WORDS:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64)
    passages = runs(each, PASSAGE_WORDS)
    prefixes = _sliding_least(runs(each, PREFIX_WORDS), PASSAGE_WORDS - PREFIX_WORDS + 1)
    text = np.repeat(np.arange(len(texts)), count)[:len(passages)]
    place = np.arange(len(passages)) - words.first[text]
    whole = place + PASSAGE_WORDS <= count[text]
    return text[whole], place[whole], passages[whole], prefixes[whole]


def repeated_passages(documents: DataFrame) -> DataFrame:
    """``(doc_id, place)`` of every suffix whose first PASSAGE_WORDS words also start in a smaller doc_id.

    The suffix tree is walked from short prefixes to long ones. A node is the set of suffixes with one
    prefix, and only internal nodes with suffixes of several documents are followed: first those at
    depth PREFIX_WORDS, then those at PASSAGE_WORDS. A node is known by its prefix's hash, so Spark spreads
    nodes over all tasks and even a passage in a third of all documents is counted before it is shuffled.
    Which short prefixes repeat is kept in a filter of fixed size (see ``filters``); a false match
    there only costs a row in the second step.
    """
    spark = documents.sparkSession

    def prefixes(batches):
        for rows, texts in chunks(batches):
            text, _, _, prefix = _suffixes(texts)
            change = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(prefix.view(np.int64), prepend=0) != 0))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(text[change])),
                                              pa.array(prefix[change].view(np.int64))], names=["doc_id", "prefix"])

    shared = (documents.mapInArrow(prefixes, "doc_id long, prefix long").groupBy("prefix")
              .agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a <> b"))
    repeated = spark.sparkContext.broadcast(bit_filter(shared.select("prefix")))

    def passages(batches):
        for rows, texts in chunks(batches):
            text, place, passage, prefix = _suffixes(texts)
            follow = np.flatnonzero(may_hold(repeated.value, prefix))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(text[follow])), pa.array(place[follow], pa.int32()),
                 pa.array(passage[follow].view(np.int64)),
                 pa.array((prefix[follow] >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                names=["doc_id", "place", "passage", "prefix"])

    deep = documents.mapInArrow(passages, "doc_id long, place int, passage long, prefix int")
    nodes = (deep.groupBy("passage", "prefix").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first <> last").select("passage", "prefix", "first"))
    return deep.join(nodes, ["passage", "prefix"]).where("doc_id > first").select("doc_id", "place")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents(doc_id, text)`` without the words of passages that already stand in a smaller doc_id.

    A passage is PASSAGE_WORDS consecutive words (split at ASCII white space, compared as they are). Returns
    one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.
    Passages are judged on the input, so the copy with the smallest doc_id stays whole. Null, empty and
    short texts lose nothing (null gives an empty text); neither do rows with a null doc_id. Rows that
    repeat a doc_id are judged as one document.
    """
    ship_package(documents.sparkSession)
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    places = (repeated_passages(source.where("doc_id is not null")).groupBy(F.col("doc_id").alias("id"))
              .agg(F.collect_set("place").alias("places")))

    def strip(batches):
        for rows, texts in chunks(batches):
            words, gone, kept = [], [], []
            for text, starts in zip(texts, rows.column("places").to_pylist(), strict=True):
                split = text.split()
                if starts:
                    edges = np.zeros(len(split) + PASSAGE_WORDS + 1, dtype=np.int32)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, np.array(starts) + PASSAGE_WORDS, -1)
                    covered = np.cumsum(edges)[:len(split)] > 0
                    left = [w for w, c in zip(split, covered.tolist(), strict=True) if not c]
                else:
                    left = split
                words.append(len(split))
                gone.append(len(split) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(words, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    joined = source.join(places, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "places")
    return joined.mapInArrow(strip, "doc_id long, n_words long, n_removed long, text string")

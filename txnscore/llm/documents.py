"""Near-duplicate documents by one-permutation MinHash over word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.similar import band_keys, signatures, similar_components, stars
from txnscore.llm.text import chunks, mix, word_sets
from txnscore.session import checkpointed, ship_package

BINS, BANDS, ROWS = 256, 32, 8


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document of ``documents(doc_id, text)``.

    A document's set holds its distinct shingles of ``shingle_words`` words (A-Z lower-cased, split at
    ASCII white space); a shorter text is one shingle. Two documents are linked if the exact Jaccard
    similarity of their sets is at least ``percent`` hundredths. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (smallest doc_id reachable by links,
    its own included) and ``kept`` (true for that document).

    Documents with equal sets are linked through one representative, so copies cost one row each.
    Null, empty and blank texts have no set and no links. Rows with a null doc_id are answered with a
    component of the others like them, if any, and are never kept. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def profile(batches):
        for rows, texts in chunks(batches):
            sets = word_sets(texts, shingle_words)
            sizes = np.array([len(s) for s in sets])
            keys = band_keys(signatures(np.concatenate(sets), sizes, BINS), BANDS, ROWS)
            digest = np.array([[s.sum(dtype=np.uint64), mix(s ^ np.uint64(BINS)).sum(dtype=np.uint64)] for s in sets],
                              dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digest[:, 0]), pa.array(digest[:, 1]),
                 pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, pa.array(keys.reshape(-1)))],
                names=["doc_id", "n_shingles", "d1", "d2", "bands"])

    rows = checkpointed(source.mapInArrow(profile, "doc_id long, n_shingles long, d1 long, d2 long, bands array<long>"))
    sets = checkpointed(rows.where("n_shingles > 0 and doc_id is not null").groupBy("d1", "d2")
                        .agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands")))
    linked = similar_components(stars(sets.select("id", "bands")),
                                lambda found: checkpointed(source.withColumnRenamed("doc_id", "id").join(found, "id")),
                                lambda texts: word_sets(texts, shingle_words), percent)
    least = linked.join(linked.groupBy("component").agg(F.min("id").alias("least")), "component").select("id", "least")
    of_set = sets.join(least, "id", "left").select("d1", "d2", F.coalesce("least", "id").alias("least"))
    full = rows.where("n_shingles > 0").select("doc_id", "n_shingles", "d1", "d2").join(of_set, ["d1", "d2"], "left")
    component = full.select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
    empty = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return component.union(empty).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each near-duplicate group, the one with the smallest doc_id."""
    copies = near_duplicates(documents).where("doc_id <> component_id").select(F.col("doc_id").alias("_copy"))
    return documents.join(copies, documents["doc_id"] == copies["_copy"], "left_anti")

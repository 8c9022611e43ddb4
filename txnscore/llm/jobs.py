"""Corpus jobs over the tables of a data folder: ``job(spark, data_dir)`` returns its result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.llm.contamination import contaminated
from txnscore.llm.documents import near_duplicates
from txnscore.llm.hosts import Rule, judge_pages
from txnscore.llm.lines import deduplicate_lines
from txnscore.llm.neighbours import nearest_neighbours
from txnscore.llm.packing import TOKENIZER, pack_documents
from txnscore.llm.personal import as_text, count_of, personal_data
from txnscore.llm.phrases import collocations
from txnscore.llm.repeats import remove_repeats
from txnscore.llm.sharding import shard_documents
from txnscore.llm.toxicity import toxicity_scores

URL_RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that repeat earlier ones, exactly or nearly, taken out."""
    return deduplicate_lines(table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by three-word shingles and a similarity of 0.85."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled documents outside the held-out part."""
    return toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards along a Hilbert curve over source, language and length."""
    return shard_documents(table(spark, data_dir, "documents"), shards=40)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces placed in training sequences; TOKENIZER_DIR names the tokenizer folder."""
    return pack_documents(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of every document after repeated passages are removed."""
    kept = remove_repeats(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), every=50, k=5)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of the personal data in every document."""
    found = personal_data(table(spark, data_dir, "documents"))
    counts = [count_of("base", kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(as_text("base"), 256).alias("base_sha256"), as_text("spans").alias("spans"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page."""
    return judge_pages(table(spark, data_dir, "pages"), URL_RULES)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return collocations(table(spark, data_dir, "documents"))

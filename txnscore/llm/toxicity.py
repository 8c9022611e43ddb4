"""Toxicity scores from subword-bag embeddings averaged into a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.text import chunks, mix, span_hashes
from txnscore.session import ship_package

GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 8
WINDOW_WORDS = 8
STEPS = 150
LEARNING_RATE = 0.05
DECAY = 3e-5
LEAST_TEXTS = 3
SAMPLE_PER_CLASS = 1500
WORDS_AT_ONCE = 20_000
SPACES = str.maketrans("\t\n\v\f\r", "     ")


def subwords(texts: list[str]):
    """Character n-grams of every word, with the word's ends marked by a space.

    Returns, for each n-gram size, its bucket at every start position and whether it lies within one
    word; then the bucket of every whole word, its first and end position, and the word range of
    every text.
    """
    joined = " " + " ".join(x.translate(SPACES) for x in texts).lower() + " "
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    blank = points == 32
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    values = points.astype(np.uint64)
    code, inside, grams = values, np.ones(len(points), dtype=bool), []
    for size in range(2, max(GRAM_SIZES) + 1):
        code = code[:len(points) - size + 1] * np.uint64(0x100000001B3) + values[size - 1:]
        if size > 2:
            inside = inside[:len(code)] & ~blank[size - 2:len(code) + size - 2]
        if size in GRAM_SIZES:
            grams.append(((mix(code) >> np.uint64(46)).astype(np.int64), inside[:len(code)]))
    # lower() can lengthen a text, so text ranges are counted on the lowered form
    lengths = np.array([len(x.lower()) + 1 for x in texts])
    first = np.searchsorted(starts, 1 + np.concatenate([[0], np.cumsum(lengths)]))
    whole = (span_hashes(values, starts, ends) >> np.uint64(46)).astype(np.int64)
    return grams, whole, starts, ends, first


def _pool(words: np.ndarray, first: np.ndarray, bias: float):
    """Each text's logit, and the share of each window in it.

    A text is cut into windows of WINDOW_WORDS words; a window's logit is the mean over its words. The
    text's logit weighs windows by their softmax, so a few bad words count in a text of any length.
    """
    counts = np.diff(first)
    windows = -(-counts // WINDOW_WORDS)
    begin = np.repeat(first[:-1], windows)
    number = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    start = begin + number * WINDOW_WORDS
    end = np.minimum(start + WINDOW_WORDS, np.repeat(first[1:], windows))
    total = np.concatenate([[0.0], np.cumsum(words, dtype=np.float64)])
    logits = (total[end] - total[start]) / (end - start) + bias
    text = np.repeat(np.arange(len(counts)), windows)
    top = np.full(len(counts), -np.inf)
    np.maximum.at(top, text, logits)
    share = np.exp(logits - top[text])
    share /= np.bincount(text, share, len(counts))[text]
    pooled = np.bincount(text, share * logits, len(counts))
    pooled[counts == 0] = bias
    return pooled, share, text, start, end


@dataclass
class Model:
    """What each n-gram adds to the log-odds of toxicity (its embedding times the class weights), and the
    score of a text without words."""

    grams: np.ndarray
    bias: float
    base_rate: float

    def scores(self, texts: list[str]) -> np.ndarray:
        grams, whole, starts, ends, first = subwords(texts)
        total, count = self.grams[whole].astype(np.float64), np.ones(len(starts))
        for bucket, inside in grams:
            sums = np.concatenate([[0.0], np.cumsum(np.where(inside, self.grams[bucket], 0), dtype=np.float64)])
            seen = np.concatenate([[0], np.cumsum(inside)])
            a, b = np.minimum(starts - 1, len(bucket)), np.minimum(ends - 1, len(bucket))
            total += sums[b] - sums[a]
            count += seen[b] - seen[a]
        found = 1 / (1 + np.exp(-_pool(total / count, first, self.bias)[0]))
        return np.where(np.diff(first) > 0, found, self.base_rate)


def train(texts: list[str], toxic: np.ndarray, base_rate: float | None = None) -> Model:
    """Fit embeddings and softmax weights together, by Adam over all given texts in each step.

    ``base_rate`` is the share of toxic texts, by default that of the given ones. With only one class
    given, every text gets the base rate as its score.
    """
    toxic = np.asarray(toxic, dtype=np.float64)
    share = (toxic.sum() + 1) / (len(toxic) + 2) if base_rate is None else base_rate
    if not len(toxic) or toxic.min() == toxic.max():
        return Model(np.zeros(BUCKETS, dtype=np.float32), float(np.log(share / (1 - share))), share)
    known: dict[str, int] = {}
    code = [np.fromiter((known.setdefault(w, len(known)) for w in x.translate(SPACES).split(" ") if w), np.int32)
            for x in texts]
    first = np.concatenate([[0], np.cumsum([len(x) for x in code])])
    code = np.concatenate(code)
    bucket, word, names = [], [], [*known]
    for at in range(0, len(names), WORDS_AT_ONCE):
        grams, whole, starts, _, _ = subwords(names[at:at + WORDS_AT_ONCE])
        bucket.append(whole.astype(np.int32))
        word.append(np.arange(at, at + len(whole), dtype=np.int32))
        for ids, inside in grams:
            begin = np.flatnonzero(inside)
            bucket.append(ids[begin].astype(np.int32))
            word.append((np.searchsorted(starts, begin + 1, side="right") - 1 + at).astype(np.int32))
    bucket, word = np.concatenate(bucket), np.concatenate(word)
    size = np.bincount(word, minlength=len(known))
    # an n-gram seen in a text or two says more about those texts than about toxicity
    pairs = np.unique(code.astype(np.int64) * len(texts) + np.repeat(np.arange(len(texts)), np.diff(first)))
    spread = np.bincount(bucket, np.bincount(pairs // len(texts), minlength=len(known))[word], BUCKETS)
    common = spread[bucket] >= LEAST_TEXTS
    bucket, word = bucket[common], word[common]
    used = np.flatnonzero(np.bincount(bucket, minlength=BUCKETS))
    bucket = np.searchsorted(used, bucket).astype(np.int32)
    random = np.random.default_rng(7)
    embedding = random.normal(0, 0.1, (len(used), DIMENSIONS))
    weights = random.normal(0, 0.1, (DIMENSIONS, 2))
    offset = np.zeros(2)
    balance = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (len(toxic) - toxic.sum()))
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (embedding, weights, offset)]
    for step in range(1, STEPS + 1):
        direction = weights[:, 1] - weights[:, 0]
        per_word = np.bincount(word, (embedding @ direction)[bucket], len(known)) / size
        logit, part, text, start, end = _pool(per_word[code], first, offset[1] - offset[0])
        error = (1 / (1 + np.exp(-logit)) - toxic) * balance
        flow = np.zeros(len(code) + 1)
        each = error[text] * part / (end - start)
        np.add.at(flow, start, each)
        np.add.at(flow, end, -each)
        per_gram = np.bincount(bucket, (np.bincount(code, np.cumsum(flow)[:-1], len(known)) / size)[word], len(used))
        pull = per_gram @ embedding
        slopes = (per_gram[:, None] * direction + DECAY * embedding, np.stack([-pull, pull], axis=1) + DECAY * weights,
                  np.array([-error.sum(), error.sum()]))
        for value, slope, (mean, square) in zip((embedding, weights, offset), slopes, state, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            value -= LEARNING_RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-7)
    table = np.zeros(BUCKETS, dtype=np.float32)
    table[used] = embedding @ (weights[:, 1] - weights[:, 0])
    return Model(table, float(offset[1] - offset[0]), share)


def held_out(doc_id):
    """Documents whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def fit(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model:
    """Train on up to ``per_class`` labelled documents of each class, taken in the order of a hash of doc_id.

    Only rows outside the held-out part, with a label of 0 or 1, count.
    """
    rows = (labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
            .where(~held_out("id") & F.col("toxic").isin(0, 1)))
    picked = [rows.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(per_class) for k in (0, 1)]
    sample = (documents.select("doc_id", F.col("text").cast("string").alias("text"))
              .join(F.broadcast(picked[0].union(picked[1])), F.col("doc_id") == F.col("id"))  # 2 * per_class rows at most
              .select("id", "toxic", "text").toPandas().sort_values(["id", "toxic", "text"]))
    known = rows.agg(F.count("*").alias("n"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    return train([x or "" for x in sample["text"]], sample["toxic"].to_numpy(), (known["toxic"] + 0.1) / (known["n"] + 1))


def toxicity_scores(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (score >= 0.7).

    Only ``text`` is an input of a score. Null, empty and blank texts get the model's base rate; other
    columns are ignored, repeated rows are scored alike, and an empty table gives an empty result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(fit(documents, labels, per_class))

    def score(batches):
        for rows, texts in chunks(batches):
            values = model.value.scores([x.decode("utf-8", "replace") for x in texts])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(values, pa.float64())],
                                             names=["doc_id", "score"])

    scored = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return scored.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``documents`` without those whose score reaches ``threshold``; all columns and other rows stay."""
    spark = documents.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(fit(documents, labels))

    def keep(batches):
        for rows, texts in chunks(batches):
            yield rows.filter(pa.array(model.value.scores([x.decode("utf-8", "replace") for x in texts]) < threshold))

    return documents.mapInArrow(keep, documents.schema)

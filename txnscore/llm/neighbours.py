"""Nearest neighbours by cosine: a forest of random-projection trees, then exact ranking of leaf candidates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.session import checkpointed, ship_package

TREES = 3
SAMPLE = 4000
TRIAL_QUERIES = 200
LEAF_VECTORS = 1000
RECALL = 0.97
BLOCK_VECTORS = 4000


@dataclass
class Forest:
    """Complete binary trees: ``planes[t, node]`` and ``cuts[t, node]``, children of ``node`` at ``2 * node + 1`` and ``+ 2``."""

    planes: np.ndarray
    cuts: np.ndarray
    depth: int

    @classmethod
    def grow(cls, sample: np.ndarray, depth: int) -> Forest:
        """Split the sample at the median of its projection on a random direction, level by level."""
        random = np.random.default_rng(11)
        planes = random.normal(size=(TREES, (1 << depth) - 1, sample.shape[1]))
        planes /= np.linalg.norm(planes, axis=2, keepdims=True)
        cuts = np.zeros(planes.shape[:2])
        for t in range(TREES):
            node = np.zeros(len(sample), dtype=np.int64)
            for _ in range(depth):
                side = np.zeros(len(sample), dtype=np.int64)
                for k in np.unique(node):
                    rows = node == k
                    heights = sample[rows] @ planes[t, k]
                    cuts[t, k] = np.median(heights)
                    side[rows] = heights > cuts[t, k]
                node = 2 * node + 1 + side
        return cls(planes, cuts, depth)

    def leaves(self, unit: np.ndarray) -> np.ndarray:
        """The leaf of every vector in each tree, numbered through the forest."""
        out = []
        for t in range(TREES):
            node = np.zeros(len(unit), dtype=np.int64)
            for _ in range(self.depth):
                heights = np.einsum("ij,ij->i", unit, self.planes[t, node])
                node = 2 * node + 1 + (heights > self.cuts[t, node])
            out.append(node - ((1 << self.depth) - 1) + (t << self.depth))
        return np.stack(out, axis=1)

    def order(self, unit: np.ndarray) -> np.ndarray:
        """All leaves of the forest for every query, in the order in which one priority queue over all
        trees yields them: by the squared distances to the planes that part the query from the leaf."""
        costs = []
        for t in range(TREES):
            cost = np.zeros((len(unit), 1))
            for level in range(self.depth):
                nodes = slice((1 << level) - 1, (2 << level) - 1)
                gap = unit @ self.planes[t, nodes].T - self.cuts[t, nodes]
                cost = np.stack([cost + np.maximum(gap, 0) ** 2, cost + np.minimum(gap, 0) ** 2], axis=2).reshape(len(unit), -1)
            costs.append(cost)
        return np.argsort(np.concatenate(costs, axis=1), axis=1, kind="stable")

    def visits(self, sample: np.ndarray, k: int) -> int:
        """How many leaves a query must visit so that RECALL of its ``k`` nearest are found, measured on the sample."""
        trial = np.arange(min(TRIAL_QUERIES, len(sample)))
        near = sample[trial] @ sample.T
        near[trial, trial] = -2
        best = np.argsort(-near, axis=1)[:, :k]
        place = np.argsort(self.order(sample[trial]), axis=1)
        leaf = self.leaves(sample)
        reached = np.sort(np.take_along_axis(place, leaf[best].reshape(len(trial), -1), axis=1)
                          .reshape(len(trial), -1, TREES).min(axis=2).ravel())
        return int(reached[min(len(reached) - 1, int(RECALL * len(reached)))]) + 1


def _matrix(column) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64)


def nearest_neighbours(vectors: DataFrame, every: int, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows by cosine of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are the rows whose vec_id is divisible by ``every``,
    candidates are all other rows. Vectors that are null, zero, of another length than most, or hold
    nulls or non-finite numbers take no part, nor do rows without a vec_id. Ties go to the smaller
    vec_id; rows that repeat a vec_id count once. With fewer candidates than ``k``, all are returned.

    Trees are grown on a sample of SAMPLE vectors, every vector is indexed, and the number of leaves to
    visit is measured on the sample. Of equal vectors only the first ``k + 1`` can be among the nearest, so
    only those are indexed.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    valid = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
             .where("vec_id is not null and v is not null").where(whole).groupBy("vec_id").agg(F.min("v").alias("v")))
    valid = checkpointed(valid)
    sizes = valid.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("v") == sizes["size"])
    same = Window.partitionBy("v").orderBy("vec_id")
    index = checkpointed(valid.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy"))
    count = index.count()
    sample = np.array([r[0] for r in index.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").collect()])
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    depth = int(np.clip(np.log2(max(count / LEAF_VECTORS, 1)), 0, np.log2(max(len(sample) / 8, 1))))
    forest = Forest.grow(unit, depth)
    visits = forest.visits(unit, k) if len(unit) > 1 else TREES
    shared = spark.sparkContext.broadcast(forest)
    blocks = max(1, -(-count // (BLOCK_VECTORS << depth)))

    def place(searching):
        def run(batches):
            for rows in batches:
                for at in range(0, rows.num_rows, 1000):
                    part = rows.slice(at, 1000)
                    v = _matrix(part.column("v"))
                    norm = np.linalg.norm(v, axis=1, keepdims=True)
                    leaves = shared.value.order(v / norm)[:, :visits] if searching else shared.value.leaves(v / norm)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("vec_id"), part.column("v"), pa.array(leaves.astype(np.int32).tolist(), pa.list_(pa.int32()))],
                        names=["vec_id", "v", "leaves"])
        return run

    schema = "vec_id long, v array<double>, leaves array<int>"
    stored = (index.mapInArrow(place(False), schema).select("vec_id", "v", F.explode("leaves").alias("leaf"))
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")))
    asked = (valid.where(F.col("vec_id") % every == 0).mapInArrow(place(True), schema)
             .select("vec_id", "v", F.explode("leaves").alias("leaf"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def rank(queries: pa.Table, found: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and found.num_rows:
            ids, b = found.column("vec_id").to_numpy(), _matrix(found.column("v"))
            norms = np.sqrt((b * b).sum(axis=1))
            for at in range(0, queries.num_rows, 500):
                part = queries.slice(at, 500)
                a = _matrix(part.column("v"))
                near = a @ (b / norms[:, None]).T
                for q, v, row in zip(part.column("vec_id").to_pylist(), a, near, strict=True):
                    row[ids == q] = -np.inf
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    best = np.flatnonzero((row >= least - 1e-9 * abs(row).max(where=np.isfinite(row), initial=0)) & (ids != q))
                    # the same sum for every pair, so that equal vectors get equal scores
                    scores = (b[best] * v).sum(axis=1) / (norms[best] * np.sqrt((v * v).sum()))
                    first = np.lexsort((ids[best], -scores))[:k]
                    out += zip([q] * len(first), ids[best][first].tolist(), scores[first].tolist(), strict=True)
        columns = [*zip(*out, strict=True)] or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    found = asked.groupBy("leaf", "block").cogroup(stored.groupBy("leaf", "block")).applyInArrow(
        rank, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

"""Distributed union-find: connected components of an edge table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.session import stored


def _forest(batches):
    """Union-find over the edges of one partition; keeps one edge from each node to its root."""
    ends = [np.stack([x.column(0).to_numpy(), x.column(1).to_numpy()]) for x in batches]
    if not ends:
        return
    nodes, place = np.unique(np.concatenate(ends, axis=1), return_inverse=True)
    left, right = place.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(up := root[root], root):
            root = up
        left, right = root[left], root[right]
        apart = left != right
        left, right = left[apart], right[apart]
    below = np.flatnonzero(root != np.arange(len(nodes)))
    for i in range(0, len(below), 100_000):
        part = below[i:i + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(nodes[part]), pa.array(nodes[root[part]])], names=["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges(a, b)``; ``component`` is one node of the component.

    Each partition first shrinks its edges to a forest. Then, in rounds, every node joins its neighbour
    that comes first in a fixed random order and edges move to the joined nodes, which removes a constant
    share of the nodes each round whatever the shape; a star of any size takes two rounds. Every
    round's tables are written, so that neither plans nor their estimated sizes grow with the rounds. Nothing but
    the number of rounds passes through the driver. Self-loops and edges with a null end are ignored.
    """
    order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
    edges = stored(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
                   .mapInArrow(_forest, "a long, b long"))
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy("a").agg(F.min(order("b")).alias("m"))
                      .select(F.col("a").alias("id"), F.least(order("a"), "m")["id"].alias("up")))
        labels = step.select("id", F.col("up").alias("component")) if labels is None else stored(
            labels.join(step.select(F.col("id").alias("component"), "up"), "component", "left")
            .select("id", F.coalesce("up", "component").alias("component")))
        edges = stored(edges.join(step.select(F.col("id").alias("a"), F.col("up").alias("x")), "a")
                             .join(step.select(F.col("id").alias("b"), F.col("up").alias("y")), "b")
                             .where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    return labels

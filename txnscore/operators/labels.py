"""Proxy risk label from RFM clustering.

Customers are clustered on standardised log recency, frequency and monetary value with
MLlib k-means (several seeded starts, best by within-cluster sum of squares). Clusters
are then ranked by their mean raw measures and the riskiest one is flagged. The label is
therefore a function of three of the features; it stands in for a default label that the
data does not have.

Only model-sized state reaches the driver: k centroids and per-column means and
deviations.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOG_RFM = ["Recency_log", "Frequency_log", "Monetary_log"]
RAW_RFM = ["Recency", "Frequency", "Monetary"]
RULES = ("min_rank_sum", "max_rank_sum")


@dataclass
class Scaler:
    """Per-column mean and population deviation (a constant column scales to 0)."""
    columns: list[str]
    means: list[float]
    stds: list[float]

    def to_rows(self):
        return [(c, m, s) for c, m, s in zip(self.columns, self.means, self.stds)]


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> Scaler:
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return Scaler(list(cols), [row[f"m{i}"] for i in range(len(cols))],
                  [row[f"s{i}"] for i in range(len(cols))])


def apply_scaler(df: DataFrame, scaler: Scaler, suffix: str = "_z", keep: Sequence[str] = ()) -> DataFrame:
    out = []
    for c, m, s in zip(scaler.columns, scaler.means, scaler.stds):
        x = F.col(c).cast("double")
        if m is None:
            z = F.lit(None).cast("double")
        elif not s:
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(m)) / F.lit(s)
        out.append(z.alias(c + suffix))
    return df.select(*keep, *out)


def standardize(rfm_table: DataFrame, cols: Sequence[str] = LOG_RFM) -> DataFrame:
    """z-scores of the log-RFM columns across customers; null stays null."""
    return apply_scaler(rfm_table, fit_scaler(rfm_table, cols), keep=["customer_id"])


@dataclass
class Clustering:
    assignments: DataFrame          # customer_id, Cluster
    left_out: DataFrame             # customer_id of rows with a null coordinate
    centroids: list[list[float]]    # in standardised units, index = Cluster
    scaler: Scaler
    cost: float


def _nearest(cols: Sequence[str], centers: Sequence[Sequence[float]]):
    """Index of the nearest center (lowest index on ties) as a column expression."""
    dists = [sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, ctr)) for ctr in centers]
    best, best_i = dists[0], F.lit(0)
    for i, d in enumerate(dists[1:], start=1):
        best_i = F.when(d < best, F.lit(i)).otherwise(best_i)
        best = F.least(d, best)
    return best_i


def _polish(points: DataFrame, cols: Sequence[str], centers, max_iter: int = 1000):
    """Lloyd steps until no point changes its cluster: each point is then at least as close to its own
    cluster's mean as to any other. Raises RuntimeError if that takes more than ``max_iter`` steps."""
    centers = [list(c) for c in centers]
    for _ in range(max_iter):
        assigned = points.withColumn("Cluster", _nearest(cols, centers))
        rows = assigned.groupBy("Cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        means = {r["Cluster"]: [r[c] for c in cols] for r in rows}
        new = [means.get(i, centers[i]) for i in range(len(centers))]
        moved = new != centers and not points.where(_nearest(cols, new) != _nearest(cols, centers)).isEmpty()
        centers = new
        if not moved:
            return points.withColumn("Cluster", _nearest(cols, centers)), centers
    raise RuntimeError(f"clusters still change after {max_iter} steps")


def few_partitions(points: DataFrame) -> DataFrame:
    """``points`` in at most one partition per core. Clustering runs hundreds of short jobs over them, and each task
    answers the driver, so the number of tasks must not grow with the table."""
    return points.coalesce(points.sparkSession.sparkContext.defaultParallelism)


def kmeans_clusters(df: DataFrame, cols: Sequence[str], k: int = 3, seed: int = 42,
                    starts: int = 10, max_iter: int = 100) -> Clustering:
    """Standardise ``cols``, cluster with the best of ``starts`` seeded k-means fits,
    and number clusters by their centroids (lexicographic order) so the numbering does
    not depend on the start that won."""
    scaler = fit_scaler(df, cols)
    z = apply_scaler(df, scaler, keep=["customer_id"])
    zcols = [c + "_z" for c in cols]
    complete = F.lit(True)
    for c in zcols:
        complete = complete & F.col(c).isNotNull()
    points = z.where(complete).persist()
    left_out = z.where(~complete).select("customer_id")
    near = few_partitions(points)
    vec = VectorAssembler(inputCols=zcols, outputCol="_features").transform(near)

    def fit(i):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=1e-9,
                       featuresCol="_features", predictionCol="_c").fit(vec)
        return model.summary.trainingCost, i, [list(map(float, c)) for c in model.clusterCenters()]

    # the starts are independent jobs; run them concurrently, pick the lowest cost
    # (lowest start index on equal cost) so the choice does not depend on timing
    with ThreadPoolExecutor(max_workers=min(starts, 8)) as pool:
        results = list(pool.map(fit, range(starts)))
    best_cost, _, best_centers = min(results, key=lambda r: (r[0], r[1]))
    best = (best_cost, best_centers)
    centers = sorted(best[1])
    assigned, centers = _polish(near, zcols, centers)
    order = sorted(range(len(centers)), key=lambda i: centers[i])
    remap = F.element_at(F.array(*[F.lit(order.index(i)) for i in range(len(centers))]),
                         F.col("Cluster") + 1)
    assignments = assigned.select("customer_id", remap.cast("int").alias("Cluster"))
    points.unpersist()
    return Clustering(assignments, left_out, [centers[i] for i in order], scaler, best[0])


def rfm_clusters(rfm_table: DataFrame, k: int = 3, seed: int = 42, starts: int = 10) -> Clustering:
    return kmeans_clusters(rfm_table, LOG_RFM, k, seed, starts)


def average_rank(col: str, ascending: bool = True):
    """Rank among all rows of a small table, ties sharing the average rank."""
    o = F.col(col).asc() if ascending else F.col(col).desc()
    w = Window.orderBy(o)
    ties = F.count(F.lit(1)).over(Window.partitionBy(col))
    return F.rank().over(w) + (ties - 1) / 2.0


def cluster_profile(assignments: DataFrame, rfm_table: DataFrame) -> DataFrame:
    """Members and mean raw R, F, M (2 places) per cluster, and the rank sum (recency
    descending, frequency and monetary ascending, average ranks on ties)."""
    per = (assignments.join(rfm_table, "customer_id").groupBy("Cluster")
           .agg(F.count(F.lit(1)).alias("customers"),
                *[F.round(F.avg(c), 2).alias(f"{c}_mean") for c in RAW_RFM]))
    # one row per cluster: the rank windows run over k rows
    ranked = per.select("*", (average_rank("Recency_mean", False) + average_rank("Frequency_mean")
                              + average_rank("Monetary_mean")).alias("rank_sum"))
    return ranked.select(F.col("Cluster").cast("int"), F.col("customers").cast("long"),
                         "Recency_mean", "Frequency_mean", "Monetary_mean",
                         F.col("rank_sum").cast("double"))


def flagged_cluster(profile: DataFrame, rule: str = "min_rank_sum") -> DataFrame:
    """One-row table with the chosen cluster (lowest Cluster number on ties)."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    key = F.col("rank_sum") if rule == "min_rank_sum" else -F.col("rank_sum")
    return profile.agg(F.min(F.struct(key.alias("k"), F.col("Cluster").alias("c"))).alias("_m")) \
                  .select(F.col("_m.c").alias("_flagged"))


def proxy_label(assignments: DataFrame, profile: DataFrame, rule: str = "min_rank_sum") -> DataFrame:
    """is_high_risk = 1 for members of the flagged cluster, else 0."""
    chosen = flagged_cluster(profile, rule)
    return assignments.crossJoin(F.broadcast(chosen)).select(
        "customer_id", "Cluster", (F.col("Cluster") == F.col("_flagged")).cast("int").alias("is_high_risk"))


def proxy_label_min_frequency(rfm_table: DataFrame, k: int = 3, seed: int = 42,
                              starts: int = 10) -> DataFrame:
    """Documented variant: cluster standardised raw RFM, flag the cluster with the lowest
    mean raw frequency (lowest Cluster number on ties)."""
    cl = kmeans_clusters(rfm_table, RAW_RFM, k, seed, starts)
    freq = (cl.assignments.join(rfm_table, "customer_id").groupBy("Cluster")
            .agg(F.avg("Frequency").alias("_f")))
    chosen = freq.agg(F.min(F.struct("_f", "Cluster")).alias("_m")).select(F.col("_m.Cluster").alias("_flagged"))
    return cl.assignments.crossJoin(F.broadcast(chosen)).select(
        "customer_id", "Cluster", (F.col("Cluster") == F.col("_flagged")).cast("int").alias("is_high_risk"))

"""Request parsing and validation, cluster ranking and label rules, bucket order."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from txnscore.functions.quantiles import _magnitude_bucket
from txnscore.operators import labels


def test_cluster_rank_sums_and_rules(spark):
    # three clusters with means (200, 1, 10), (50, 5, 100), (2, 40, 5000)
    rfm = spark.createDataFrame(
        [("a", 200, 1, 10.0), ("b", 50, 5, 100.0), ("c", 2, 40, 5000.0), ("d", 200, 1, 10.0)],
        "customer_id string, Recency long, Frequency long, Monetary double")
    assign = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2), ("d", 0)], "customer_id string, Cluster int")
    prof = {r.Cluster: r for r in labels.cluster_profile(assign, rfm).collect()}
    assert [prof[i].rank_sum for i in range(3)] == [3.0, 6.0, 9.0]
    low = {r.customer_id: r.is_high_risk for r in labels.proxy_label(assign, labels.cluster_profile(assign, rfm)).collect()}
    high = {r.customer_id: r.is_high_risk for r in
            labels.proxy_label(assign, labels.cluster_profile(assign, rfm), "max_rank_sum").collect()}
    assert low == {"a": 1, "b": 0, "c": 0, "d": 1}
    assert high == {"a": 0, "b": 0, "c": 1, "d": 0}


def test_average_rank_ties(spark):
    rfm = spark.createDataFrame([("a", 10, 1, 5.0), ("b", 10, 1, 5.0), ("c", 1, 9, 9.0)],
                                "customer_id string, Recency long, Frequency long, Monetary double")
    assign = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "customer_id string, Cluster int")
    prof = {r.Cluster: r.rank_sum for r in labels.cluster_profile(assign, rfm).collect()}
    # recency ties share rank 1.5 (descending); frequency and monetary ties share 1.5 (ascending)
    assert prof == {0: 4.5, 1: 4.5, 2: 9.0}


def test_magnitude_bucket_is_monotone(spark):
    rng = np.random.default_rng(9)
    vals = np.concatenate([rng.standard_cauchy(2000) * 1e3, [0.0, -0.0, 1.0, 2.0, 4.0, 0.5, -1.0, -2.0,
                                                             1e-300, -1e-300, 1e300, 3.999999999, 4.000000001]])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    rows = sorted(df.select("v", _magnitude_bucket(F.col("v")).alias("b")).collect(), key=lambda r: r.v)
    bs = [r.b for r in rows]
    assert all(a <= b for a, b in zip(bs, bs[1:]))


def test_kmeans_assignment_is_a_fixed_point(spark, small_dir):
    from txnscore.operators import cleaning, features
    raw = spark.read.parquet(f"{small_dir}/transactions.parquet")
    rfm = features.rfm(cleaning.clean_transactions(raw))
    cl = labels.rfm_clusters(rfm)
    z = labels.standardize(rfm).join(cl.assignments, "customer_id").toPandas()
    cols = ["Recency_log_z", "Frequency_log_z", "Monetary_log_z"]
    means = z.groupby("Cluster")[cols].mean()
    assert z["Cluster"].nunique() == 3
    pts = z[cols].to_numpy()
    d = ((pts[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(z)), z["Cluster"].map({c: i for i, c in enumerate(means.index)}).to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert cl.left_out.count() + cl.assignments.count() == rfm.count()


def test_clusters_settle_or_raise(spark):
    import pytest

    from txnscore.operators.labels import _polish
    points = spark.createDataFrame([(str(i), float(i)) for i in range(20)], "customer_id string, x double")
    assigned, centers = _polish(points, ["x"], [[0.0], [1.0]])
    for r in assigned.collect():
        assert abs(r["x"] - centers[r["Cluster"]][0]) <= min(abs(r["x"] - c[0]) for c in centers)
    means = {r[0]: r[1] for r in assigned.groupBy("Cluster").avg("x").collect()}
    assert [means[i] for i in range(2)] == [c[0] for c in centers]
    with pytest.raises(RuntimeError):
        _polish(points, ["x"], [[0.0], [1.0]], max_iter=1)


def test_clustering_tasks_do_not_grow_with_the_table(spark, monkeypatch):
    seen, fit = [], labels.KMeans.fit
    monkeypatch.setattr(labels.KMeans, "fit", lambda self, points: seen.append(points.rdd.getNumPartitions()) or fit(self, points))
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 300, 1, 5 * cores).select(F.col("id").cast("string").alias("customer_id"),
                                                    *[(F.col("id") % 3 * 10 + F.col("id") / 1000).alias(c) for c in labels.LOG_RFM])
    found = labels.rfm_clusters(rows, starts=2).assignments
    assert sorted(r["count"] for r in found.groupBy("Cluster").count().collect()) == [100, 100, 100]
    assert len(seen) == 2 and max(seen) <= cores

"""Labelling jobs: standardisation, clustering, proxy label and the training set."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.operators import features, labels
from txnscore.operators.features import DEFAULT_SNAPSHOT
from txnscore.plans.transactions import clean
from txnscore.session import checkpointed, output_dir
from txnscore.sources import write_table


def _rfm(spark, data_dir, snapshot):
    return features.rfm(clean(spark, data_dir), snapshot)


def standardize(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    return labels.standardize(_rfm(spark, data_dir, snapshot))


def save_clustering(spark: SparkSession, cl: labels.Clustering, path: str, **meta) -> str:
    """Store centroids, scaler and the left-out ids of a clustering under ``path``."""
    spark.createDataFrame([(i, c) for i, c in enumerate(cl.centroids)],
                          "Cluster int, centroid array<double>").write.mode("overwrite").parquet(
        os.path.join(path, "centroids"))
    spark.createDataFrame(cl.scaler.to_rows(), "column string, mean double, std double") \
        .write.mode("overwrite").parquet(os.path.join(path, "scaler"))
    write_table(cl.left_out, os.path.join(path, "left_out"))
    meta = dict(meta, cost=cl.cost, columns=cl.scaler.columns)
    spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").json(
        os.path.join(path, "meta"))
    return path


def rfm_clusters(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                 seed: int = 42) -> DataFrame:
    """Cluster assignments; centroids and the customers left out are stored."""
    cl = labels.rfm_clusters(_rfm(spark, data_dir, snapshot), seed=seed)
    base = output_dir(spark, "rfm_clusters")
    save_clustering(spark, cl, os.path.join(base, "state"), snapshot=snapshot, seed=seed)
    path = write_table(cl.assignments, os.path.join(base, "assignments"))
    return spark.read.parquet(path)


def cluster_profile(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    r = _rfm(spark, data_dir, snapshot)
    return labels.cluster_profile(labels.rfm_clusters(r).assignments, r)


def proxy_label(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                rule: str = "min_rank_sum") -> DataFrame:
    r = _rfm(spark, data_dir, snapshot)
    cl = labels.rfm_clusters(r)
    return labels.proxy_label(cl.assignments, labels.cluster_profile(cl.assignments, r), rule)


def proxy_label_min_frequency(spark: SparkSession, data_dir: str,
                              snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    return labels.proxy_label_min_frequency(_rfm(spark, data_dir, snapshot))


TRAINING_COLUMNS = ["customer_id", *features.FEATURE_COLUMNS, "Cluster", "is_high_risk"]


def training_set_frame(clean_df: DataFrame, snapshot: str = DEFAULT_SNAPSHOT,
                       rule: str = "min_rank_sum", seed: int = 42):
    """(training set, clustering, profile): the 27 features with Cluster and label."""
    feats = checkpointed(features.customer_features(clean_df, snapshot))   # read by every later step
    r = feats.select("customer_id", *labels.RAW_RFM, *labels.LOG_RFM)
    cl = labels.rfm_clusters(r, seed=seed)
    profile = labels.cluster_profile(cl.assignments, r)
    lab = labels.proxy_label(cl.assignments, profile, rule)
    ts = (feats.join(lab, "customer_id", "left")
          .withColumn("is_high_risk", F.coalesce("is_high_risk", F.lit(0)).cast("int"))
          .withColumn("Cluster", F.col("Cluster").cast("int"))
          .select(*TRAINING_COLUMNS))
    return ts, cl, profile


def build_training_set(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                       rule: str = "min_rank_sum", seed: int = 42, out: str | None = None) -> DataFrame:
    """Write the keyed training set (features and label together), the labelling state
    (snapshot, scaler, centroids, cluster profile) and the class balance; return the
    written training set."""
    base = out or output_dir(spark, "training_set")
    ts, cl, profile = training_set_frame(clean(spark, data_dir), snapshot, rule, seed)
    path = write_table(ts, os.path.join(base, "table"))
    save_clustering(spark, cl, os.path.join(base, "labelling"), snapshot=snapshot, rule=rule, seed=seed)
    write_table(profile, os.path.join(base, "labelling", "profile"))
    written = spark.read.parquet(path)
    counts = written.groupBy("is_high_risk").agg(F.count(F.lit(1)).alias("rows"))
    total = written.agg(F.count(F.lit(1)).alias("_n"))
    balance = counts.crossJoin(F.broadcast(total)).select(
        "is_high_risk", "rows", (F.col("rows") / F.col("_n")).alias("share"))
    write_table(balance, os.path.join(base, "class_balance"))
    return written

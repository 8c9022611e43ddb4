"""Encoding, imputation and preprocessing jobs, and the end-to-end profiling report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.operators import encoding, evaluation, features, imputation
from txnscore.operators.features import DEFAULT_SNAPSHOT, FEATURE_COLUMNS
from txnscore.plans.transactions import clean
from txnscore.session import checkpointed, output_dir
from txnscore.sources import read_table, write_table


def customer_feature_table(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    return features.customer_features(clean(spark, data_dir), snapshot, materialize=checkpointed)


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.target_encode(clean(spark, data_dir))


def labelled_features(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Customer features with the label of one run's evaluation rows."""
    labels = evaluation.run_labels(read_table(spark, data_dir, "risk_scores"), run_id)
    return customer_feature_table(spark, data_dir).join(labels, "customer_id")


def woe_encode(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    return encoding.woe_bins(labelled_features(spark, data_dir, run_id), FEATURE_COLUMNS)


def information_value(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    bins = checkpointed(encoding.woe_bins(labelled_features(spark, data_dir, run_id), FEATURE_COLUMNS))
    return encoding.information_value(bins)


def woe_transform(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Every customer's features as weights of evidence, for the features with predictive power.

    The fitted bins are written beside the result, so that later customers can be encoded the same way.
    """
    feats = checkpointed(customer_feature_table(spark, data_dir))  # fitted on, then transformed
    labels = evaluation.run_labels(read_table(spark, data_dir, "risk_scores"), run_id)
    base = output_dir(spark, "woe_transform")
    fitted = write_table(encoding.fit_woe(feats.join(labels, "customer_id"), FEATURE_COLUMNS), os.path.join(base, "bins"))
    return encoding.woe_transform(feats, spark.read.parquet(fitted))


def knn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return imputation.knn_impute(customer_feature_table(spark, data_dir))


def knn_impute_approx(spark: SparkSession, data_dir: str, max_donors: int = 10_000) -> DataFrame:
    return imputation.knn_impute_approx(customer_feature_table(spark, data_dir), max_donors=max_donors)


def preprocess_features(spark: SparkSession, data_dir: str, fit_ids: DataFrame | None = None) -> DataFrame:
    """Nearest-neighbour fill then standardisation; with ``fit_ids`` the donors, means
    and deviations come from those customers only."""
    feats = customer_feature_table(spark, data_dir)
    fit = None if fit_ids is None else feats.join(fit_ids.select("customer_id"), "customer_id", "left_semi")
    filled = checkpointed(imputation.knn_impute(feats, donors=fit))
    fit_filled = None if fit is None else filled.join(fit_ids.select("customer_id"), "customer_id", "left_semi")
    return imputation.standardize_columns(filled, FEATURE_COLUMNS, fit_filled)


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every profiling section over the raw feed, write each as a table and return
    an index of the sections with their row counts and locations."""
    from txnscore.plans import profiling
    sections = ["column_profile", "duplicate_audit", "numeric_summary", "skew_classes",
                "category_frequencies", "histograms", "box_statistics", "correlation_matrix",
                "correlated_pairs", "missing_values", "placeholder_scan", "iqr_outliers",
                "iqr_outliers_by_class", "zscore_outliers", "top_categories", "time_coverage",
                "volume_by_hour", "volume_by_day", "fraud_by_hour", "fraud_by_category",
                "fraud_by_amount_quintile", "top_customers", "monthly_activity"]
    base = output_dir(spark, "eda_report")
    rows = []
    for i, name in enumerate(sections):
        path = write_table(getattr(profiling, name)(spark, data_dir), os.path.join(base, name))
        rows.append((i + 1, name, spark.read.parquet(path).count(), path))
    rfm_path = write_table(features.rfm(clean(spark, data_dir)), os.path.join(base, "rfm"))
    rows.append((len(rows) + 1, "rfm", spark.read.parquet(rfm_path).count(), rfm_path))
    return spark.createDataFrame(rows, "section_order int, section string, rows long, path string") \
        .withColumn("section_order", F.col("section_order").cast("int"))

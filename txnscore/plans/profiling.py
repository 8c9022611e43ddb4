"""Profiling and report jobs over the payment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.operators import activity, features, profiling
from txnscore.operators.features import DEFAULT_SNAPSHOT
from txnscore.plans.transactions import clean, raw_transactions, typed


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(raw_transactions(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_audit(raw_transactions(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_summary(typed(spark, data_dir))


def skew_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.skew_classes(typed(spark, data_dir))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.category_frequencies(raw_transactions(spark, data_dir))


def histogram_series(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """(series, x) rows: amount and value of every row, and the customers' RFM."""
    t = typed(spark, data_dir)
    tx = profiling.unpivot(t, ["amount", "value"], name="series")
    r = profiling.unpivot(features.rfm(clean(spark, data_dir), snapshot),
                          ["Recency", "Frequency", "Monetary"], name="series")
    return tx.unionByName(r)


def histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return profiling.histograms(histogram_series(spark, data_dir), bins)


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_statistics(typed(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(typed(spark, data_dir))


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlated_pairs(profiling.correlation_matrix(typed(spark, data_dir)))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_values(raw_transactions(spark, data_dir))


def placeholder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.placeholder_scan(raw_transactions(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.iqr_outliers(typed(spark, data_dir))


def iqr_outliers_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.iqr_outliers_by_class(typed(spark, data_dir))


def zscore_outliers(spark: SparkSession, data_dir: str, limit: float = 3.0) -> DataFrame:
    return profiling.zscore_outliers(typed(spark, data_dir), limit=limit)


def top_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return profiling.top_categories(raw_transactions(spark, data_dir), n=n)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_amount_quantiles(clean(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_column_cardinality(raw_transactions(spark, data_dir))


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.time_coverage(clean(spark, data_dir))


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.volume_by_hour(clean(spark, data_dir))


def volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.volume_by_day(clean(spark, data_dir))


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.fraud_by_hour(clean(spark, data_dir))


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.fraud_by_category(clean(spark, data_dir))


def fraud_by_amount_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.fraud_by_amount_quintile(clean(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return activity.top_customers(clean(spark, data_dir), n)


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_activity(clean(spark, data_dir))


def portfolio(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    return activity.heuristic_portfolio(clean(spark, data_dir), snapshot)


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.portfolio_kpis(portfolio(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.risk_distribution(portfolio(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.segment_profile(portfolio(spark, data_dir))


def segment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.segment_trends(portfolio(spark, data_dir))

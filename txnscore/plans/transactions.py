"""Jobs over the payment feed: cleaning, customer features and heuristic decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.operators import cleaning, decisions, features
from txnscore.operators.features import DEFAULT_SNAPSHOT
from txnscore.session import checkpointed, output_dir
from txnscore.sources import read_table, write_table
from txnscore.streaming.common import upsert_version, versions


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(raw_transactions(spark, data_dir))


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.typed_transactions(raw_transactions(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions with a customer id; repeats kept."""
    return clean(spark, data_dir)


def current_transactions(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the payments into the current table at ``table`` (a new one if not given), one row per transaction_id.

    Re-sent and corrected payments replace their earlier version. Feeds may come in any order and
    repeatedly; each call reads and writes only the buckets whose transactions it brings.
    """
    target = table or output_dir(spark, "current_transactions")
    known = versions(spark, target)
    return upsert_version(spark, target, known[-1] + 1 if known else 0, cleaning.newest_versions(clean(spark, data_dir)),
                          "transaction_id", merge=lambda current, new, _: cleaning.newest_versions(current.unionByName(new)))


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cannot be used in full, with every reason; written as the
    quarantine table for review."""
    q = cleaning.quarantine_transactions(raw_transactions(spark, data_dir))
    path = write_table(q, output_dir(spark, "quarantine_transactions"))
    return spark.read.parquet(path)


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.calendar_columns(clean(spark, data_dir))


def rfm(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    return features.rfm(clean(spark, data_dir), snapshot)


def rfm_net(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rfm_net(clean(spark, data_dir))


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.amount_features(clean(spark, data_dir))


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.temporal_features(clean(spark, data_dir))


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.transaction_gaps(clean(spark, data_dir))


def gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.gap_features(clean(spark, data_dir))


def diversity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.diversity_features(clean(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                      write: bool = True) -> DataFrame:
    """The 27 features per customer, written as a table keyed by customer_id."""
    df = features.customer_features(clean(spark, data_dir), snapshot, materialize=checkpointed)
    if not write:
        return df
    path = write_table(df, output_dir(spark, "customer_features"))
    return spark.read.parquet(path)


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_stats(clean(spark, data_dir))


def category_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.category_preference(clean(spark, data_dir))


def live_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers on the live scoring list: distinct ids of live risk scores."""
    scores = read_table(spark, data_dir, "risk_scores")
    return scores.where(F.col("split") == "live").select("customer_id").distinct()


def features_for_customers(spark: SparkSession, data_dir: str,
                           snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Features for the live scoring list; listed ids without transactions are written
    to an ``unmatched`` side output."""
    feats, unmatched = features.features_for_customers(
        clean(spark, data_dir), live_customer_ids(spark, data_dir), snapshot, materialize=checkpointed)
    write_table(unmatched, output_dir(spark, "features_for_customers_unmatched"))
    return feats


def heuristic_risk(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                   caps=(90, 30, 10000)) -> DataFrame:
    return decisions.heuristic_risk(rfm(spark, data_dir, snapshot), *caps)


def driver_flags(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    return decisions.driver_flags(rfm(spark, data_dir, snapshot))


def heuristic_decisions_frame(spark: SparkSession, data_dir: str,
                              snapshot: str = DEFAULT_SNAPSHOT, caps=(90, 30, 10000)) -> DataFrame:
    """Heuristic decisions for every customer, not written."""
    return decisions.heuristic_decisions(rfm(spark, data_dir, snapshot), caps)


def heuristic_decisions(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                        caps=(90, 30, 10000)) -> DataFrame:
    """Score every customer without a model and write the decisions table."""
    df = heuristic_decisions_frame(spark, data_dir, snapshot, caps)
    path = write_table(df, output_dir(spark, "heuristic_decisions"))
    return spark.read.parquet(path)

"""Streaming versions of ingestion, RFM state, daily volume, exposure and scoring."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.operators import cleaning, decisions, features, requests, training
from txnscore.operators.features import DEFAULT_SNAPSHOT, FEATURE_COLUMNS
from txnscore.functions.parsing import utc_wall_clock
from txnscore.operators.portfolio import ImpactPolicy
from txnscore.session import output_dir
from txnscore.sources import read_table
from txnscore.streaming.common import (
    disk_state, latest_version, read_batches, run_until_done, stream_table, upsert_version, versions, write_batch,
)


CUSTOMER_BUCKETS = 256


def _base(spark, name, out):
    return out or output_dir(spark, name)


# ---------------------------------------------------------------- ingestion

def ingest_transactions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Batch ingestion with the declared schema: clean rows to the clean table, rows
    without a customer to the quarantine with their reason. Overwrites its own output,
    so a rerun leaves the same tables."""
    base = _base(spark, "ingest_transactions", out)
    raw = read_table(spark, data_dir, "transactions")
    cleaning.clean_transactions(raw).write.mode("overwrite").parquet(os.path.join(base, "clean"))
    (raw.where(F.col("customer_id").isNull())
     .select("transaction_id", "customer_id", "transaction_start_time", "amount", "ingested_at",
             F.array(F.lit("missing_customer_id")).alias("reasons"))
     .write.mode("overwrite").parquet(os.path.join(base, "quarantine")))
    return spark.read.parquet(os.path.join(base, "clean"))


def stream_ingest_transactions(spark: SparkSession, data_dir: str, out: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous ingestion: each micro-batch appends its clean rows and its quarantined
    rows (with reasons) under its batch id."""
    base = _base(spark, "stream_ingest_transactions", out)
    clean_path, quarantine_path = os.path.join(base, "clean"), os.path.join(base, "quarantine")

    def handle(batch: DataFrame, batch_id: int):
        batch.persist()
        write_batch(cleaning.clean_transactions(batch), clean_path, batch_id)
        write_batch(cleaning.quarantine_transactions(batch), quarantine_path, batch_id)
        batch.unpersist()

    src = stream_table(spark, data_dir, "transactions", max_files_per_trigger)
    run_until_done(src.writeStream.foreachBatch(handle), os.path.join(base, "_checkpoint"))
    return read_batches(spark, clean_path)


# ---------------------------------------------------------------- RFM state

def stream_rfm(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
               out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-customer running state (latest event, rows, value sum) kept by a streaming
    aggregation; every update is upserted into a versioned RFM state table."""
    base = _base(spark, "stream_rfm", out)
    table = os.path.join(base, "state_table")
    src = stream_table(spark, data_dir, "transactions", max_files_per_trigger)
    state = (cleaning.clean_transactions(src).groupBy("customer_id")
             .agg(F.max("event_time").alias("_last_time"), F.count(F.lit(1)).alias("_rows"),
                  F.sum("value").alias("_value_sum")))

    def handle(batch: DataFrame, batch_id: int):
        upsert_version(spark, table, batch_id, batch, "customer_id")

    with disk_state(spark):
        run_until_done(state.writeStream.outputMode("update").foreachBatch(handle), os.path.join(base, "_checkpoint"))
    current = latest_version(spark, table)
    if current is None:
        return features.rfm(spark.createDataFrame([], cleaning.clean_transactions(
            read_table(spark, data_dir, "transactions")).schema), snapshot)
    return current.select("customer_id", *features._rfm_finish(snapshot))


# ---------------------------------------------------------------- daily volume

_PARTIALS = "date date, customer_id string, n long, vol double, n_late long, batch_id int"


def _daily_partials(clean: DataFrame, lateness_days: int) -> DataFrame:
    t = F.col("event_time")
    late = F.timestamp_diff("MICROSECOND", t, utc_wall_clock("ingested_at")) \
        > lateness_days * 86_400_000_000
    return (clean.where(t.isNotNull())
            .groupBy(F.to_date(t).alias("date"), "customer_id")
            .agg(F.count_if(~late).alias("n"), F.sum(F.when(~late, F.col("amount"))).alias("vol"),
                 F.count_if(late).alias("n_late"), F.max("ingested_at").alias("_seen")))


def _daily_from_partials(partials: DataFrame) -> DataFrame:
    # a (date, customer) pair can appear in several batches: combine it first
    per_customer = partials.groupBy("date", "customer_id").agg(
        F.sum("n").alias("n"), F.sum("vol").alias("vol"), F.sum("n_late").alias("n_late"))
    return per_customer.groupBy("date").agg(
        F.sum("n").cast("long").alias("transactions"),
        F.coalesce(F.sum("vol"), F.lit(0.0)).alias("volume"),
        F.count_if(F.col("n") > 0).cast("long").alias("customers"),
        F.sum("n_late").cast("long").alias("dropped_late"))


def stream_daily_volume(spark: SparkSession, data_dir: str, lateness_days: int = 3,
                        out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily transactions, volume and customers by event date. A row counts when it
    arrives within the lateness allowance of its event time, otherwise it is counted as
    dropped on its date; the rule is per row, so the result does not depend on batch
    boundaries.

    State: per-batch partial counts per (date, customer), partitioned by date, and each
    batch's latest arrival time. A day closes once the latest arrival passes its end
    plus the allowance; each batch emits the days that closed in it or that it brings only
    after their closing, reading only those
    days' partials (partition pruning), so a batch's work does not grow with history.
    """
    base = _base(spark, "stream_daily_volume", out)
    partial_path, closed_path = os.path.join(base, "partials"), os.path.join(base, "closed_days")
    horizon_path = os.path.join(base, "horizons")

    def handle(batch: DataFrame, batch_id: int):
        parts = _daily_partials(cleaning.clean_transactions(batch), lateness_days).persist()
        write_batch(parts.drop("_seen"), partial_path, batch_id, partition_by=["date"])
        write_batch(batch.agg(F.max(utc_wall_clock("ingested_at")).alias("_h")), horizon_path, batch_id)
        parts.unpersist()
        hs = spark.read.schema("_h timestamp_ntz, batch_id int").parquet(horizon_path)
        bounds = hs.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("_h"))).alias("_prev"),
                        F.max("_h").alias("_cur"))
        close = F.date_add(F.col("date"), 1 + lateness_days).cast("timestamp_ntz")
        all_days = spark.read.schema(_PARTIALS).parquet(partial_path).groupBy("date").agg(F.min("batch_id").alias("_first"))
        closing = all_days.crossJoin(F.broadcast(bounds)).where(
            (close <= F.col("_cur")) & (F.col("_prev").isNull() | (close > F.col("_prev")) | (F.col("_first") == batch_id)))
        days = [r["date"] for r in closing.select("date").collect()]   # the few days closing now
        if days:
            rows = spark.read.schema(_PARTIALS).parquet(partial_path).where(F.col("date").isin(days))
            write_batch(_daily_from_partials(rows), closed_path, batch_id)

    src = stream_table(spark, data_dir, "transactions", max_files_per_trigger)
    run_until_done(src.writeStream.foreachBatch(handle), os.path.join(base, "_checkpoint"))
    return _daily_from_partials(read_batches(spark, partial_path, _PARTIALS))


# ---------------------------------------------------------------- exposure

def stream_exposure(spark: SparkSession, data_dir: str, policy: ImpactPolicy = ImpactPolicy(),
                    out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running predictions, approvals and exposure of live scores: streaming
    de-duplication by score_id feeding a checkpointed global aggregate. The ids seen so
    far are kept on disk, as they grow with the feed."""
    base = _base(spark, "stream_exposure", out)
    result = os.path.join(base, "totals")
    p = F.col("risk_probability")
    src = stream_table(spark, data_dir, "risk_scores", max_files_per_trigger)
    live = (src.where((F.col("split") == "live") & p.isNotNull() & ~F.isnan(p) & (p >= 0) & (p <= 1))
            .dropDuplicates(["score_id"]))
    approved = p < policy.threshold
    totals = live.groupBy().agg(
        F.count(F.lit(1)).alias("predictions"), F.count_if(approved).cast("long").alias("approvals"),
        F.coalesce(F.sum(F.when(approved, policy.exposure_loan * p)), F.lit(0.0)).alias("exposure"))

    def handle(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(result)

    with disk_state(spark):
        run_until_done(totals.writeStream.outputMode("complete").foreachBatch(handle), os.path.join(base, "_checkpoint"))
    t = spark.read.parquet(result)
    return t.select("predictions", "approvals", "exposure",
                    (F.col("approvals") * policy.average_loan * policy.interest).alias("expected_profit"),
                    (policy.prevention * F.col("exposure")).alias("prevented_losses"))


# ---------------------------------------------------------------- online scoring

def stream_decisions(spark: SparkSession, data_dir: str, out: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate and score each arriving request with the saved model; rejected items go
    to a side output with their reasons."""
    from txnscore.plans.models import winner
    model, meta = winner(spark, data_dir)
    base = _base(spark, "stream_decisions", out)
    dec_path, rej_path = os.path.join(base, "decisions"), os.path.join(base, "rejected")
    feature_list = meta.get("feature_list", FEATURE_COLUMNS)

    def handle(batch: DataFrame, batch_id: int):
        items = requests.validated_items(batch).persist()
        write_batch(items.where(~F.col("accepted")).select("request_id", "item_index", "customer_id", "reasons"),
                    rej_path, batch_id)
        inputs = requests.align_features(requests.features_from_rfm(items.where("accepted")), feature_list,
                                         keys=("request_id", "item_index", "customer_id"))
        income = items.where("accepted").select("request_id", "item_index", "monthly_income")
        scored = training.scored(model, inputs, keep=("request_id", "item_index", "customer_id"))
        d = decisions.decide(scored.join(income, ["request_id", "item_index"], "left")
                             .withColumnRenamed("probability", "risk_probability").drop("prediction"),
                             income="monthly_income", keep=["request_id", "item_index", "customer_id"])
        write_batch(d.select("request_id", "item_index", "customer_id", *decisions.DECISION_COLUMNS),
                    dec_path, batch_id)
        items.unpersist()

    src = stream_table(spark, data_dir, "api_requests", max_files_per_trigger)
    run_until_done(src.writeStream.foreachBatch(handle), os.path.join(base, "_checkpoint"))
    return read_batches(spark, dec_path)


# ---------------------------------------------------------------- incremental features

def incremental_customer_features(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                                  out: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the feature table current as transaction batches arrive: each batch's clean
    rows are appended, the customers it touches are recomputed over all their rows so
    far and upserted; the amount medians are recomputed over all customers on read."""
    base = _base(spark, "incremental_customer_features", out)
    seen_path, table = os.path.join(base, "seen"), os.path.join(base, "features")
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_BUCKETS)).cast("int")

    def handle(batch: DataFrame, batch_id: int):
        fresh = cleaning.clean_transactions(batch).withColumn("_cb", bucket)
        write_batch(fresh, seen_path, batch_id, partition_by=["_cb"])
        mine = spark.read.schema(fresh.schema).parquet(os.path.join(seen_path, f"batch_id={batch_id}"))
        touched = mine.select("customer_id", "_cb").distinct()
        buckets = [r["_cb"] for r in touched.select("_cb").distinct().collect()]   # at most CUSTOMER_BUCKETS
        # only the touched customers' buckets are read from the history
        history = spark.read.schema(fresh.schema).parquet(seen_path).where(F.col("_cb").isin(buckets))
        rows = history.join(touched.select("customer_id"), "customer_id", "left_semi").drop("_cb")
        upsert_version(spark, table, batch_id, features.unfilled_features(rows, snapshot), "customer_id")

    src = stream_table(spark, data_dir, "transactions", max_files_per_trigger)
    run_until_done(src.writeStream.foreachBatch(handle), os.path.join(base, "_checkpoint"))
    raw = latest_version(spark, table)
    return features.fill_amount_medians(raw, features.amount_medians(raw))


__all__ = ["ingest_transactions", "stream_ingest_transactions", "stream_rfm", "stream_daily_volume",
           "stream_exposure", "stream_decisions", "incremental_customer_features", "versions"]

"""Streams equal their batch versions for any batching, also across a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from txnscore.operators import cleaning, decisions, features
from txnscore.operators.portfolio import ImpactPolicy
from txnscore.streaming import jobs


def split_files(spark, src_dir, table, order_col, parts, dest):
    """Copy a table into ``dest/<table>/`` as ``parts`` files in ``order_col`` order."""
    df = spark.read.parquet(os.path.join(src_dir, f"{table}.parquet"))
    staged = os.path.join(dest, "_staged_" + table)
    (df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col, F.monotonically_increasing_id())))
     .repartition(1).write.partitionBy("_part").parquet(staged))
    files = []
    for p in range(1, parts + 1):
        d = os.path.join(staged, f"_part={p}")
        files += [os.path.join(d, f) for f in sorted(os.listdir(d)) if f.endswith(".parquet")]
    return files


def feed(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(target):
            shutil.copy(f, target)


@pytest.fixture(scope="module")
def feed_dir(spark, small_dir):
    root = tempfile.mkdtemp(prefix="feed-")
    files = split_files(spark, small_dir, "transactions", "ingested_at", 4, root)
    return root, files


def test_stream_rfm_and_features_with_restart(spark, small_dir, feed_dir):
    root, files = feed_dir
    data = tempfile.mkdtemp(prefix="data-", dir=root)
    folder = os.path.join(data, "transactions")
    out_rfm, out_feat = os.path.join(root, "rfm_out"), os.path.join(root, "feat_out")
    feed(files, folder, 2)
    jobs.stream_rfm(spark, data, out=out_rfm, max_files_per_trigger=1)
    jobs.incremental_customer_features(spark, data, out=out_feat, max_files_per_trigger=1)
    feed(files, folder, 4)                      # more files arrive; restart from checkpoints
    got_rfm = jobs.stream_rfm(spark, data, out=out_rfm, max_files_per_trigger=1)
    got_feat = jobs.incremental_customer_features(spark, data, out=out_feat, max_files_per_trigger=1)
    clean = cleaning.clean_transactions(spark.read.parquet(os.path.join(small_dir, "transactions.parquet")))
    assert_same_rows(got_rfm, features.rfm(clean).toPandas())
    assert_same_rows(got_feat, features.customer_features(clean).toPandas())


def test_stream_ingest_and_daily_volume(spark, small_dir, feed_dir):
    root, files = feed_dir
    data = tempfile.mkdtemp(prefix="data-", dir=root)
    folder = os.path.join(data, "transactions")
    out_i, out_d = os.path.join(root, "ingest_out"), os.path.join(root, "daily_out")
    feed(files, folder, 3)
    jobs.stream_ingest_transactions(spark, data, out=out_i, max_files_per_trigger=2)
    jobs.stream_daily_volume(spark, data, out=out_d, max_files_per_trigger=1)
    feed(files, folder, 4)
    got = jobs.stream_ingest_transactions(spark, data, out=out_i, max_files_per_trigger=2)
    daily = jobs.stream_daily_volume(spark, data, out=out_d, max_files_per_trigger=2)
    raw = spark.read.parquet(os.path.join(small_dir, "transactions.parquet"))
    assert_same_rows(got, cleaning.clean_transactions(raw).toPandas())
    q = spark.read.parquet(os.path.join(out_i, "quarantine")).drop("batch_id")
    assert_same_rows(q, cleaning.quarantine_transactions(raw).toPandas())
    # daily volume against a direct batch computation of the same rule
    c = cleaning.clean_transactions(raw).where(F.col("event_time").isNotNull())
    late = (F.unix_micros("ingested_at") - F.unix_micros(F.col("event_time").cast("timestamp"))) > 3 * 86_400_000_000
    want = c.groupBy(F.to_date("event_time").alias("date")).agg(
        F.count_if(~late).cast("long").alias("transactions"),
        F.coalesce(F.sum(F.when(~late, F.col("amount"))), F.lit(0.0)).alias("volume"),
        F.count_distinct(F.when(~late, F.col("customer_id"))).cast("long").alias("customers"),
        F.count_if(late).cast("long").alias("dropped_late"))
    assert_same_rows(daily, want.toPandas())


def test_stream_exposure_equals_batch(spark, small_dir):
    root = tempfile.mkdtemp(prefix="scores-")
    files = split_files(spark, small_dir, "risk_scores", "scored_at", 3, root)
    data = os.path.join(root, "data")
    folder = os.path.join(data, "risk_scores")
    out = os.path.join(root, "out")
    feed(files, folder, 1)
    jobs.stream_exposure(spark, data, out=out, max_files_per_trigger=1)
    feed(files, folder, 3)
    got = jobs.stream_exposure(spark, data, out=out, max_files_per_trigger=1).first()
    live = decisions.live_scores(spark.read.parquet(os.path.join(small_dir, "risk_scores.parquet")),
                                 in_unit_range=True)
    p = ImpactPolicy()
    rows = live.select("risk_probability").collect()
    approved = [r.risk_probability for r in rows if r.risk_probability < p.threshold]
    assert got.predictions == len(rows)
    assert got.approvals == len(approved)
    assert got.exposure == pytest.approx(sum(1000 * x for x in approved))


def test_day_first_seen_after_its_closing_is_emitted(spark, small_dir):
    """Made-up arrivals: the second file brings a payment whose day had closed before."""
    row = spark.read.parquet(f"{small_dir}/transactions.parquet").where("customer_id is not null").limit(1)
    root = tempfile.mkdtemp(prefix="late-")
    folder = os.path.join(root, "data", "transactions.parquet")
    arrivals = [(1, "2024-03-01T10:00:00Z", "2024-03-10 00:00:00"), (2, "2024-01-05T10:00:00Z", "2024-03-11 00:00:00")]
    for number, paid, arrived in arrivals:
        (row.withColumn("transaction_id", F.lit(number).cast("long")).withColumn("amount", F.lit("100"))
         .withColumn("transaction_start_time", F.lit(paid))
         .withColumn("ingested_at", F.lit(arrived).cast(row.schema["ingested_at"].dataType))
         .coalesce(1).write.mode("append").parquet(folder))
    out = os.path.join(root, "out")
    jobs.stream_daily_volume(spark, os.path.join(root, "data"), out=out, max_files_per_trigger=1)
    closed = spark.read.parquet(os.path.join(out, "closed_days"))
    assert {str(r["date"]): r["dropped_late"] for r in closed.collect()} == {"2024-03-01": 1, "2024-01-05": 1}

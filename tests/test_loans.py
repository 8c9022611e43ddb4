"""Loan jobs against their DuckDB restatements, and laws on rows that the tests make up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from test_features import raw_rows
from txnscore.operators import cleaning, features
from txnscore.operators.evaluation import score_drift
from txnscore.plans import scores, transactions
from txnscore.streaming.common import latest_version
from txnscore.streaming import jobs as streams

LOANS = "loan_id long, customer_id string, issued_at timestamp, amount double, repaid boolean, days_late int"
SCORES = "score_id long, run_id string, customer_id string, split string, scored_at timestamp, risk_probability double"


def day(n: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_equal_distributions_do_not_drift(spark):
    rows = [(i, "r", "C", side, day(0), p) for i, (side, p) in enumerate([(s, p) for s in ("test", "live") for p in (0.1, 0.1, 0.5, 1.5, -1.0)])]
    got = score_drift(spark.createDataFrame([*rows, (99, "only live", "C", "live", day(0), 0.5)], SCORES)).collect()
    assert len(got) == 5 and all(r.psi == 0 and not r.drifted for r in got)
    assert {r.risk_category: r.live_rows for r in got} == {"LOW RISK": 3, "MEDIUM-LOW RISK": 0, "MEDIUM RISK": 1, "MEDIUM-HIGH RISK": 0, "HIGH RISK": 1}


def test_current_transactions_take_feeds_in_any_order(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/transactions.parquet")
    expected = cleaning.newest_versions(cleaning.clean_transactions(raw))
    rows = cleaning.clean_transactions(raw).toPandas().sort_values("ingested_at")
    assert expected.count() == rows.transaction_id.nunique()
    table, parts = f"file://{tmp_path}/table", 3
    for number, part in enumerate((2, 0, 1, 0)):
        folder = f"{tmp_path}/feed{number}"
        raw.where(F.pmod(F.xxhash64("transaction_id", "ingested_at", "amount"), F.lit(parts)) == part).write.parquet(f"{folder}/transactions.parquet")
        result = transactions.current_transactions(spark, folder, table)
    assert sorted(map(str, result.collect())) == sorted(map(str, expected.collect()))
    one = raw.where("customer_id is not null").limit(1)
    one.write.parquet(f"{tmp_path}/one/transactions.parquet")
    transactions.current_transactions(spark, f"{tmp_path}/one", table)
    assert latest_version(spark, table).count() == expected.count()
    assert len({f.rsplit("/", 2)[-2] for f in spark.read.parquet(f"{table}/data/v=4").inputFiles()}) == 1  # only its bucket was written


def test_newest_version_is_a_total_order(spark):
    clean = cleaning.clean_transactions(raw_rows(spark, [(1, "A", "5", 1.0, "2024-01-01 00:00:00", "tv"), (1, "A", "7", None, "2024-01-01 00:00:00", "tv"),
                                                         (1, "A", "x", 9.0, "2024-01-01 00:00:00", "tv"), (2, "B", None, None, "junk", None)]))
    got = {r.transaction_id: r for r in cleaning.newest_versions(clean).collect()}
    assert (got[1].amount, got[1].value) == (7.0, None) and got[2].event_time is None


def test_gaps_of_a_customer_with_most_rows_and_few_times(spark):
    rows = [(i, "H", "1", 1.0, f"2024-01-01 {i // 60 % 24:02d}:{i % 60:02d}:00" if i % 3 == 0 else "junk", "tv") for i in range(900)]
    clean = cleaning.clean_transactions(raw_rows(spark, [*rows, (9999, "B", "1", 1.0, "junk", "tv")]))
    got = features.transaction_gaps(clean).collect()
    assert len(got) == 901 and sorted(r.gap_hours for r in got if r.gap_hours is not None) == pytest.approx([0.05] * 299)
    found, missing = features.features_for_customers(clean, spark.createDataFrame([("H",), ("nobody",), (None,)], "customer_id string"))
    assert [r.customer_id for r in found.collect()] == ["H"] and [r.customer_id for r in missing.collect()] == ["nobody"]


def test_streams_accept_a_feed_without_rows(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/transactions.parquet").where("false").coalesce(1).write.parquet(f"{tmp_path}/data/transactions.parquet")
    for job in (streams.stream_daily_volume, streams.incremental_customer_features, streams.stream_rfm):
        assert job(spark, f"{tmp_path}/data", out=f"{tmp_path}/{job.__name__}").count() == 0

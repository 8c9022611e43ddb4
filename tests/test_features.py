"""Customer features: reference SQL at sf0.01 and hand-worked edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from txnscore.operators import cleaning, features, features_sql
from txnscore.plans import transactions as jobs


@pytest.mark.parametrize("name,sql", [
    ("rfm", features_sql.RFM_SQL),
    ("amount_features", features_sql.AMOUNT_FEATURES_SQL),
    ("gap_features", features_sql.GAP_FEATURES_SQL),
    ("temporal_features", features_sql.TEMPORAL_FEATURES_SQL),
])
def test_family_matches_reference_sql(spark, mid_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, mid_dir), duck(mid_dir).sql(sql).df())


RAW_COLS = ("transaction_id bigint, batch_id bigint, account_id bigint, customer_id string, "
            "currency_code string, country_code int, provider_id string, product_id string, "
            "product_category string, channel_id string, amount string, value double, "
            "transaction_start_time string, pricing_strategy int, fraud_result int, "
            "ingested_at timestamp")


def raw_rows(spark, rows):
    """Made-up feed rows for the tests: (id, customer, amount text, value, time text,
    category); the other columns get fixed values."""
    ing = dt.datetime(2024, 1, 1)
    full = [(i, 1, 1, c, "UGX", 256, "PRV-01", "PRD-1000", cat, "CH-WEB", a, v, t, 0, 0, ing)
            for i, c, a, v, t, cat in rows]
    return spark.createDataFrame(full, RAW_COLS)


def test_cleaning_edge_cases(spark):
    raw = raw_rows(spark, [
        (1, None, "100", 100.0, "2024-01-01T00:00:00Z", "tv"),
        (2, "A", "x", None, "junk", "tv"),
        (3, "A", " 2650 ", 2650.0, "2018-11-15T05:18:49+03:00", "tv"),
        (4, "A", "-999", None, "2023-02-30 10:00:00", "tv"),
        (5, "A", "0000000000000000-11500.000000000", 1.0, "2024-03-05 14:22:10", "tv"),
    ])
    out = {r.transaction_id: r for r in cleaning.clean_transactions(raw).collect()}
    assert set(out) == {2, 3, 4, 5}
    assert out[2].amount is None and out[2].event_time is None
    assert out[3].amount == 2650.0 and out[3].event_time == dt.datetime(2018, 11, 15, 2, 18, 49)
    assert out[4].amount == -999.0 and out[4].event_time is None
    assert out[5].amount is None and out[5].event_time == dt.datetime(2024, 3, 5, 14, 22, 10)
    q = {r.transaction_id: r.reasons for r in cleaning.quarantine_transactions(raw).collect()}
    assert q[1] == ["missing_customer_id"]
    assert q[2] == ["bad_event_time", "bad_amount", "missing_value"]
    assert 3 not in q


def test_gaps_and_modes(spark):
    raw = raw_rows(spark, [
        (1, "A", "1", 1.0, "2024-01-01 00:00:00", "tv"),
        (2, "A", "1", 1.0, "2024-01-01 00:00:00", "tv"),
        (3, "A", "1", 1.0, "2024-01-01 01:30:00", "tv"),
        (4, "B", "1", 1.0, "2024-01-01 09:00:00", "a"),
        (5, "B", "1", 1.0, "2024-01-02 09:00:00", "b"),
        (6, "B", "1", 1.0, "2024-01-03 03:00:00", "b"),
        (7, "B", "1", 1.0, "2024-01-04 03:00:00", None),
        (8, "B", "1", 1.0, "2024-01-05 05:00:00", None),
        (9, "C", "1", None, "junk", None),
    ])
    clean = cleaning.clean_transactions(raw)
    gaps = sorted((r.gap_hours is None, r.gap_hours) for r in
                  features.transaction_gaps(clean).where("customer_id = 'A'").collect())
    assert gaps == [(False, 0.0), (False, 1.5), (True, None)]
    t = {r.customer_id: r for r in features.temporal_features(clean).collect()}
    assert t["B"].TransactionHour_mode == 3
    assert t["C"].TransactionHour_mode == 12 and t["C"].TransactionHour_mean is None
    f = {r.customer_id: r for r in features.customer_features(clean, "2024-01-01 01:00:00").collect()}
    assert f["A"].Recency == 0                      # last row after the snapshot
    assert f["C"].Recency is None and f["C"].Monetary == 0.01
    assert f["C"].Behavior_TimeSinceLast_mean is None
    assert f["B"].Behavior_ProductCategory_nunique == 2
    assert f["C"].Amount_std is not None            # median-filled


def test_gaps_cross_time_slices(spark):
    """Gaps computed slice by slice equal a lag over the whole history."""
    rows = [(i, "H", "1", 1.0, f"2024-01-{1 + i // 5:02d} {i % 24:02d}:{(7 * i) % 60:02d}:00", "tv")
            for i in range(60)]
    clean = cleaning.clean_transactions(raw_rows(spark, rows))
    got = sorted(r.gap_hours for r in features.transaction_gaps(clean, "hour").collect()
                 if r.gap_hours is not None)
    times = sorted(r.event_time for r in clean.collect())
    want = sorted((b - a).total_seconds() / 3600 for a, b in zip(times, times[1:]))
    assert got == pytest.approx(want)


def test_csv_export_reads_like_parquet(spark, small_dir, tmp_path):
    from txnscore.sources.tables import read_csv_table
    raw = spark.read.parquet(f"{small_dir}/transactions.parquet")
    out = str(tmp_path / "tx_csv")
    raw.write.option("header", True).csv(out)
    back = read_csv_table(spark, out)
    assert back.schema == raw.schema
    a = cleaning.clean_transactions(raw).select("transaction_id", "amount", "event_time")
    b = cleaning.clean_transactions(back).select("transaction_id", "amount", "event_time")
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)


def test_gap_rows_are_moved_once(spark, mid_dir, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        features.transaction_gaps(jobs.clean(spark, mid_dir)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # the rows once, and their slices three times: to be counted, chained and joined
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 4

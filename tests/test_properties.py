"""Properties: monotone scores, results independent of partitioning, plan shapes."""

from __future__ import annotations

import numpy as np
from hypothesis import settings
from pyspark.sql import functions as F

from conftest import assert_same_rows
from txnscore.operators import cleaning, decisions, evaluation, features, profiling
from txnscore.plans import transactions as tx


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/transactions.parquet")
    for parts in (1, 7):
        shuffled = raw.repartition(parts, F.rand(seed=parts))
        c1, c2 = cleaning.clean_transactions(raw), cleaning.clean_transactions(shuffled)
        assert_same_rows(features.customer_features(c2), features.customer_features(c1).toPandas())
        assert_same_rows(profiling.numeric_summary(cleaning.typed_transactions(shuffled)),
                         profiling.numeric_summary(cleaning.typed_transactions(raw)).toPandas())
    scores = spark.read.parquet(f"{small_dir}/risk_scores.parquet")
    assert_same_rows(evaluation.roc_auc(scores.repartition(5)), evaluation.roc_auc(scores).toPandas())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_aggregate_is_one_hash_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(features.rfm(tx.clean(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_scoring_has_no_python_stage(spark, small_dir):
    scores = spark.read.parquet(f"{small_dir}/risk_scores.parquet")
    plan = _plan(decisions.loan_offers(scores)) + _plan(decisions.decision_responses(scores))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    from txnscore.operators import portfolio
    raw = spark.read.parquet(f"{small_dir}/transactions.parquet")
    scores = spark.read.parquet(f"{small_dir}/risk_scores.parquet")

    def run():
        return (cleaning.clean_transactions(raw).select("transaction_id", "event_time").toPandas(),
                decisions.filter_portfolio(scores).select("score_id", "risk_category").toPandas(),
                portfolio.cumulative_impact(scores).toPandas())

    base = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for a, b in zip(base, other):
        assert a.sort_values(list(a.columns)).reset_index(drop=True).astype(str).equals(
            b.sort_values(list(b.columns)).reset_index(drop=True).astype(str))


def test_current_scores_upsert_any_batches_any_order(spark, small_dir):
    from txnscore.operators import portfolio
    scores = spark.read.parquet(f"{small_dir}/risk_scores.parquet")
    want = portfolio.current_risk_scores(scores)
    parts = scores.randomSplit([1.0, 1.0, 1.0], seed=4)
    for order in ([0, 1, 2], [2, 0, 1]):
        current = portfolio.current_risk_scores(parts[order[0]])
        for i in order[1:]:
            current = portfolio.upsert_current_scores(current, parts[i])
        assert_same_rows(current, want.toPandas())


def test_threshold_sweep_on_exact_thresholds(spark):
    rng = np.random.default_rng(8)
    ps = [k / 49 for k in range(50)] + list(rng.random(60)) + [-0.1, 1.2]
    rows = [(i, "r", "test", float(p), int(rng.random() < p)) for i, p in enumerate(ps)]
    df = spark.createDataFrame(rows, "score_id long, run_id string, split string, risk_probability double, "
                                     "is_high_risk int")
    got = {r.k: (r.precision, r.recall) for r in evaluation.threshold_sweep(df).collect()}
    pos = sum(y for *_, y in rows)
    for k in range(50):
        t = k / 49
        pred = [(p >= t, y) for _, _, _, p, y in rows]
        tp = sum(1 for a, y in pred if a and y)
        pp = sum(1 for a, _ in pred if a)
        want = (tp / pp if pp else None, tp / pos if pos else None)
        assert got[k] == want, k


def test_merged_quintile_edges_and_constant_histogram(spark):
    from txnscore.operators import activity
    # made-up clean rows: 80 equal amounts and a few others
    amounts = [100.0] * 80 + [5.0, 7.0, 300.0, 400.0, 500.0] * 4
    rows = [(i, "A", a, int(i % 10 == 0)) for i, a in enumerate(amounts)]
    clean = spark.createDataFrame(rows, "transaction_id long, customer_id string, amount double, fraud_result int")
    x = np.array(amounts)
    edges = sorted(set(float(np.percentile(x, q)) for q in (20, 40, 60, 80)))
    got = {r.quintile: (r.rows, r.lower, r.upper) for r in activity.fraud_by_amount_quintile(clean).collect()}
    bins = np.array([sum(e < a for e in edges) for a in x])
    want = {int(b): (int((bins == b).sum()), float(x[bins == b].min()), float(x[bins == b].max())) for b in set(bins)}
    assert got == want
    series = spark.createDataFrame([("s", 3.0)] * 5, "series string, x double")
    h = {r.bin: r for r in profiling.histograms(series).collect()}
    assert len(h) == 50 and h[0]["count"] == 5 and all(h[b]["count"] == 0 for b in range(1, 50))
    assert h[0].lower == 3.0 and h[0].upper == 3.0 and h[0].median == 3.0

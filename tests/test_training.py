"""Training flow on the smallest tables: search, leaderboard, publish, reload, score."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txnscore.operators import evaluation, training
from txnscore.plans import models


def test_grid_sampling_is_seeded_and_distinct():
    a = training.sample_settings("random_forest", 10, 42)
    assert a == training.sample_settings("random_forest", 10, 42)
    assert len({tuple(sorted(s.items(), key=str)) for s in a}) == 10
    assert len(training.sample_settings("logistic_regression", 10, 1)) == 10


def test_stratified_split_quotas(spark, small_dir):
    ts = models.training_set(spark, small_dir)
    s = evaluation.stratified_split(ts.select("customer_id", "is_high_risk"))
    counts = {(r.is_high_risk, r.split): r["count"] for r in s.groupBy("is_high_risk", "split").count().collect()}
    for label in (0, 1):
        n = sum(v for (lab, _), v in counts.items() if lab == label)
        test = int(0.2 * n + 0.5)
        val = int(0.25 * (n - test) + 0.5)
        assert counts.get((label, "test"), 0) == test
        assert counts.get((label, "validation"), 0) == val
    again = evaluation.stratified_split(ts.select("customer_id", "is_high_risk").repartition(3))
    assert sorted(s.collect()) == sorted(again.collect())


def test_leaderboard_publish_and_rescore(spark, small_dir):
    rows = {r.model_name: r for r in models.train_credit_models(spark, small_dir).collect()}
    assert set(rows) == set(training.FAMILIES) and sum(r.is_best for r in rows.values()) == 1
    for r in rows.values():
        for c in ("cv_roc_auc", "val_roc_auc", "accuracy", "precision", "recall", "f1"):
            assert 0.0 <= r[c] <= 1.0
    _, meta = models.winner(spark, small_dir)
    assert rows[meta["model_name"]].is_best and len(meta["feature_list"]) == 27
    small = models.train_credit_models(spark, small_dir, families=("decision_tree",), n_iter=3).collect()
    assert len(small) == 1 and small[0].is_best
    assert models.winner(spark, small_dir)[1] == meta      # a smaller search leaves the published winner alone
    log = spark.read.parquet(models.log_path(spark))
    assert log.count() == log.select("run_id").distinct().count()
    a = models.predict_risk(spark, small_dir)
    b = models.predict_risk(spark, small_dir)
    diff = a.alias("a").join(b.alias("b"), "customer_id").select(
        F.max(F.abs(F.col("a.risk_probability") - F.col("b.risk_probability")))).first()[0]
    assert diff == 0.0
    imp = models.model_importance(spark, small_dir)
    assert imp.count() <= 20
    assert sum(r.importance for r in imp.collect()) <= 1.0 + 1e-9
    name, model = models._tree_model(spark, small_dir, models.DEFAULT_SNAPSHOT)
    feats = models.training_set(spark, small_dir)
    a = training.scored(model, feats).withColumnRenamed("probability", "risk_probability")
    attr = models.shap_tree(spark, small_dir)
    assert attr.first()["model_name"] == name
    tot = attr.groupBy("customer_id").agg((F.first("base_value") + F.sum("shap_value")).alias("t"))
    assert tot.join(a, "customer_id").select(F.max(F.abs(F.col("t") - F.col("risk_probability")))).first()[0] < 1e-9


@pytest.mark.parametrize("family", training.FAMILIES)
def test_each_family_ranks_held_out_customers(spark, mid_dir, family):
    pred = models.train_family(spark, mid_dir, family)
    labels = models.training_set(spark, mid_dir).select("customer_id", "is_high_risk")
    assert training.auc_of(pred.join(labels, "customer_id")) >= 0.85

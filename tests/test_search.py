"""How the model search draws its customers and shares the cluster."""

import threading

from pyspark.sql import functions as F

from txnscore.operators.training import first_by_hash
from txnscore.plans import models


def test_drawn_rows_are_the_first_by_hash(spark):
    df = spark.range(0, 20_000, 1, 6).select(F.format_string("C%05d", "id").alias("customer_id"))
    h = F.xxhash64(F.lit(8), F.col("customer_id"))
    expected = df.orderBy(h, "customer_id").limit(300).collect()
    drawn = first_by_hash(df, 300, seed=7)
    assert drawn.collect() == expected
    assert first_by_hash(df.limit(5), 300, seed=7).count() == 5
    assert first_by_hash(df.limit(0), 300, seed=7).count() == 0


def test_families_are_tuned_side_by_side(spark, tmp_path, monkeypatch):
    both, met = threading.Barrier(2), []

    def tune(*args):
        met.append(both.wait(timeout=30))
        raise ValueError("this search is made up for the test")

    monkeypatch.setattr(models, "tune_family", tune)
    board = models.search_families(spark, spark.range(1), str(tmp_path), str, ("decision_tree", "random_forest"))
    assert sorted(met) == [0, 1]
    assert [(r["model_name"], r["val_roc_auc"]) for r in board.orderBy("model_name").collect()] == [
        ("decision_tree", None), ("random_forest", None)]

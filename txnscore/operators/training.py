"""Classifier training: grids, seeded random search, stratified folds.

Six families are tuned the same way: a seeded sample of settings from the family's grid is scored by mean
3-fold ROC AUC on the training split, and the best is refitted on the whole split. Every fit is one Spark
task, so all settings and folds of a search run side by side on the cluster. A fit sees at most
``fit_rows`` labelled customers, drawn by seeded hash with their share of each class; scoring and
evaluation cover all rows.
"""

from __future__ import annotations

import itertools
import random
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.ranking import hash_bucket, row_rank
from txnscore.operators.classifiers import Classifier, auc, fit_classifier
from txnscore.operators.evaluation import auc_table, confusion_counts, metrics_from_counts
from txnscore.operators.features import FEATURE_COLUMNS
from txnscore.session import ship_package

LABEL = "is_high_risk"
FIT_ROWS = 100_000      # 27 features of this many customers take about 22 MB

# Hyper-parameter grids of the six families.
GRIDS = {
    "logistic_regression": {"C": [0.01, 0.1, 1, 10, 100], "penalty": ["l1", "l2"]},
    "decision_tree": {"max_depth": [3, 5, 7, 10, None], "min_samples_split": [2, 5, 10],
                      "min_samples_leaf": [1, 2, 4]},
    "random_forest": {"n_estimators": [50, 100, 200], "max_depth": [5, 10, 15, None],
                      "min_samples_split": [2, 5, 10], "min_samples_leaf": [1, 2, 4]},
    "gradient_boosting": {"n_estimators": [50, 100, 200], "learning_rate": [0.01, 0.1, 0.2],
                          "max_depth": [3, 5, 7]},
    "xgboost": {"n_estimators": [50, 100, 200], "learning_rate": [0.01, 0.1, 0.2],
                "max_depth": [3, 5, 7], "subsample": [0.8, 0.9, 1.0],
                "colsample_bytree": [0.8, 0.9, 1.0]},
    "lightgbm": {"n_estimators": [50, 100, 200], "learning_rate": [0.01, 0.1, 0.2],
                 "max_depth": [3, 5, 7, None], "num_leaves": [31, 50, 100],
                 "subsample": [0.8, 0.9, 1.0]},
}
FAMILIES = tuple(GRIDS)
# Families trained with balanced class weights.
WEIGHTED = {"logistic_regression", "decision_tree", "random_forest", "lightgbm"}
TREE_FAMILIES = {"decision_tree", "random_forest", "gradient_boosting", "xgboost", "lightgbm"}


def grid_settings(family: str) -> list[dict]:
    g = GRIDS[family]
    return [dict(zip(g, values)) for values in itertools.product(*g.values())]


def sample_settings(family: str, n_iter: int = 10, seed: int = 42) -> list[dict]:
    """Distinct settings drawn from the grid (all of it when it has at most n_iter)."""
    grid = grid_settings(family)
    if len(grid) <= n_iter:
        return grid
    return random.Random(seed).sample(grid, n_iter)


def params_text(setting: dict) -> dict[str, str]:
    return {k: str(v) for k, v in setting.items()}


def stratified_folds(df: DataFrame, k: int = 3, seed: int = 42, key: str = "customer_id") -> DataFrame:
    """Add ``_fold`` in 0..k-1: each class is dealt round-robin in seeded hash order."""
    h = F.xxhash64(F.lit(seed + 1), F.col(key))
    ranked = row_rank(df.withColumn("_h", h), [LABEL], ["_h", key], hash_bucket("_h"))
    return ranked.withColumn("_fold", (F.col("_rank") % k).cast("int")).drop("_h", "_rank", "_group_rows")


def scored(model: Classifier, df: DataFrame, keep=("customer_id",)) -> DataFrame:
    """Class-1 probability and predicted class (probability >= 0.5)."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(rows: pd.Series) -> pd.Series:
        x = np.array(rows.tolist(), dtype=float).reshape(len(rows), len(shared.value.features))
        return pd.Series(shared.value.probability(x))

    inputs = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in model.features])
    out = df.select(*keep, *([LABEL] if LABEL in df.columns else []), probability(inputs).alias("probability"))
    return out.withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))


def auc_of(pred: DataFrame) -> float | None:
    t = auc_table(pred.withColumn("_g", F.lit(1)), group=["_g"], label=LABEL, score="probability")
    row = t.first()
    return None if row is None else row["auc"]


@dataclass
class SearchResult:
    family: str
    settings: list[dict]
    cv_auc: list[float | None]
    best_index: int
    model: Classifier

    @property
    def best_setting(self) -> dict:
        return self.settings[self.best_index]

    @property
    def best_cv_auc(self) -> float | None:
        return self.cv_auc[self.best_index]


def first_by_hash(df: DataFrame, rows: int, seed: int, key: str = "customer_id") -> DataFrame:
    """The first ``rows`` rows in seeded hash order. Only ranges of the hash that can hold them are sorted, so the
    rows that meet in one place do not grow with the table."""
    h = F.xxhash64(F.lit(seed + 1), F.col(key))
    last, seen = None, 0
    for bucket, count in sorted(df.groupBy(hash_bucket(h).alias("b")).count().collect()):  # 4,096 at most
        last, seen = bucket, seen + count
        if seen >= rows:
            break
    near = df if last is None else df.where(hash_bucket(h) <= last)
    return near.orderBy(h, key).limit(rows)


def _fit_in_tasks(spark: SparkSession, count: int, fit, schema: str) -> list:
    """Results of ``fit(0)`` to ``fit(count - 1)``, each computed by a task of its own."""
    def run(batches):
        for batch in batches:
            for job in batch["id"]:
                yield pd.DataFrame([fit(int(job))])

    return spark.range(0, count, 1, count).mapInPandas(run, schema).collect()


def random_search(train: DataFrame, family: str, n_iter: int = 10, folds: int = 3, seed: int = 42,
                  features=FEATURE_COLUMNS, fit_rows: int = FIT_ROWS) -> SearchResult:
    """Score sampled settings by mean held-out-fold AUC and refit the best on all folds (lowest index on ties).

    A setting that has a fold without both classes has no AUC; an empty table raises ValueError."""
    spark = train.sparkSession
    ship_package(spark)
    settings = sample_settings(family, n_iter, seed)
    names, balanced = list(features), family in WEIGHTED
    table = stratified_folds(train, folds, seed).select(*[F.col(c).cast("double").alias(c) for c in names], LABEL, "_fold",
                                                        "customer_id")
    drawn = first_by_hash(table, fit_rows, seed).select(*names, LABEL, "_fold").toArrow().to_pandas()
    if drawn.empty:
        raise ValueError("no customers to train on")
    table = spark.sparkContext.broadcast((drawn[names].to_numpy(dtype=float), drawn[LABEL].to_numpy(dtype=np.int64),
                                          drawn["_fold"].to_numpy()))

    def fold_auc(job: int) -> dict:
        x, y, fold = table.value
        held = fold == job % folds
        if held.all() or not held.any():
            return {"job": job, "auc": None}
        model = fit_classifier(family, settings[job // folds], names, x[~held], y[~held], balanced, seed)
        return {"job": job, "auc": auc(y[held], model.probability(x[held]))}

    by_job = {r["job"]: r["auc"] for r in _fit_in_tasks(spark, len(settings) * folds, fold_auc, "job long, auc double")}
    scores = [[by_job[i * folds + f] for f in range(folds)] for i in range(len(settings))]
    cv = [None if None in s else sum(s) / folds for s in scores]
    best = max(range(len(settings)), key=lambda i: (-1.0 if cv[i] is None else cv[i], -i))

    def refit(job: int) -> dict:
        x, y, _ = table.value
        return {"model": fit_classifier(family, settings[best], names, x, y, balanced, seed).to_json()}

    model = Classifier.from_json(_fit_in_tasks(spark, 1, refit, "model string")[0]["model"])
    table.destroy()
    return SearchResult(family, settings, cv, best, model)


def split_metrics(pred: DataFrame) -> dict[str, float]:
    """Accuracy, precision, recall, F1, counts and ROC AUC of scored rows."""
    g = pred.withColumn("_g", F.lit(1))
    m = metrics_from_counts(confusion_counts(g, group=["_g"], pred="prediction"), group=["_g"]).first()
    out = {} if m is None else {k: float(m[k]) for k in
                                ["accuracy", "precision", "recall", "f1", "train_samples",
                                 "true_negatives", "false_positives", "false_negatives", "true_positives"]}
    out["roc_auc"] = auc_of(pred)
    return out

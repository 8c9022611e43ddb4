"""Model jobs: tune and select classifiers, publish the winner, score with it.

Derived inputs are stored under a stable folder keyed by the data folder and parameters
(the training set, the published models), so later jobs on the same data reload them
instead of recomputing: the saved winner is what scoring, explanation and streaming
jobs use.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.operators import decisions, evaluation, features, training
from txnscore.operators.classifiers import Classifier
from txnscore.operators.features import DEFAULT_SNAPSHOT, FEATURE_COLUMNS
from txnscore.plans.labels import build_training_set
from txnscore.plans.transactions import clean
from txnscore.session import checkpointed, output_dir, ship_package
from txnscore.sources import read_table, write_csv, write_table
from txnscore.sources.paths import exists, identity
from txnscore.sources.tables import EXPERIMENT_RUNS_SCHEMA

EXPERIMENT = "credit-scoring"
_logging = threading.Lock()      # two appends to one table at a time would remove each other's files
STORE_VERSION = 2      # raise it when stored training sets or models can no longer be read or have become wrong


def _key(spark: SparkSession, data_dir: str, *params) -> str:
    """Identity of the input tables and parameters: path, size and modification time of
    the tables the models are built from."""
    parts = [str(STORE_VERSION), data_dir.rstrip("/"), *(f"{name}:{identity(spark, os.path.join(data_dir, f'{name}.parquet'))}"
                                     for name in ("transactions", "risk_scores"))]
    return hashlib.sha1("|".join([*parts, *map(str, params)]).encode()).hexdigest()[:16]


def _done(spark: SparkSession, path: str) -> bool:
    return exists(spark, os.path.join(path, "_SUCCESS"))


def store_dir(spark: SparkSession, data_dir: str, *params) -> str:
    return output_dir(spark, "store", _key(spark, data_dir, *params), fresh=False)


def training_set(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                 rule: str = "min_rank_sum") -> DataFrame:
    """The written training set for this data and parameters (built once)."""
    base = os.path.join(store_dir(spark, data_dir, snapshot, rule), "training_set")
    if not _done(spark, os.path.join(base, "table")):
        build_training_set(spark, data_dir, snapshot, rule, out=base)
    return spark.read.parquet(os.path.join(base, "table"))


def split_training_set(ts: DataFrame, seed: int = 42) -> DataFrame:
    """The training set with a ``split`` column: 60/20/20 within each class."""
    s = evaluation.stratified_split(ts.select("customer_id", "is_high_risk"), seed)
    return ts.join(s.select("customer_id", "split"), "customer_id")


# ---------------------------------------------------------------- run log

def log_runs(spark: SparkSession, runs: list[dict], path: str) -> None:
    """Append runs to the experiment log (same layout as the experiment-run table)."""
    rows = [(r["run_id"], r.get("experiment_name", EXPERIMENT), r["run_name"], r.get("status", "FINISHED"),
             r["started_at"], r.get("ended_at"), r.get("params", {}),
             {k: float(v) for k, v in r.get("metrics", {}).items() if v is not None},
             r.get("feature_list", list(FEATURE_COLUMNS)), r.get("note")) for r in runs]
    with _logging:
        spark.createDataFrame(rows, EXPERIMENT_RUNS_SCHEMA).write.mode("append").parquet(path)


def log_path(spark: SparkSession) -> str:
    return output_dir(spark, "experiment_log", fresh=False)


def save_text(spark: SparkSession, text: str, path: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path).first()[0]


def load_model(spark: SparkSession, path: str) -> Classifier:
    return Classifier.from_json(load_text(spark, path))


def _now():
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# ---------------------------------------------------------------- one family

def _family_dir(spark: SparkSession, data_dir: str, family: str, n_iter: int, seed: int,
                snapshot: str) -> str:
    return os.path.join(store_dir(spark, data_dir, snapshot, "min_rank_sum"), "families",
                        f"{family}-n{n_iter}-s{seed}")


def tune_family(spark: SparkSession, data: DataFrame, family: str, n_iter: int, seed: int,
                cache: str) -> tuple[Classifier, dict]:
    """Search one family on the train split; returns the model and its run with validation metrics.

    Both are stored under ``cache`` and reused by later jobs on the same data and parameters; a run is
    logged once, when it is trained.
    """
    if _done(spark, os.path.join(cache, "run")):
        run = json.loads(load_text(spark, os.path.join(cache, "run")))
        return load_model(spark, os.path.join(cache, "model")), run
    started = _now()
    result = training.random_search(data.where(F.col("split") == "train"), family, n_iter=n_iter, seed=seed)
    metrics = training.split_metrics(training.scored(result.model, data.where(F.col("split") == "validation")))
    metrics["cv_roc_auc"] = result.best_cv_auc
    run = dict(run_id=uuid.uuid4().hex, run_name=family, params=training.params_text(result.best_setting),
               metrics=metrics)
    log_runs(spark, [dict(run, started_at=started, ended_at=_now())], log_path(spark))
    save_text(spark, result.model.to_json(), os.path.join(cache, "model"))
    save_text(spark, json.dumps(run), os.path.join(cache, "run"))
    return result.model, run


def train_family(spark: SparkSession, data_dir: str, family: str, n_iter: int = 10,
                 seed: int = 42, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Tune and fit one family; log the run; return test-split predictions."""
    data = split_training_set(training_set(spark, data_dir, snapshot), seed).persist()
    cache = _family_dir(spark, data_dir, family, n_iter, seed, snapshot)
    model, _ = tune_family(spark, data, family, n_iter, seed, cache)
    test_pred = training.scored(model, data.where(F.col("split") == "test"))
    out = write_table(test_pred.select("customer_id", "probability", "prediction"),
                      output_dir(spark, f"predictions_{family}"))
    data.unpersist()
    return spark.read.parquet(out)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_family(spark, data_dir, "logistic_regression")


def train_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_family(spark, data_dir, "decision_tree")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_family(spark, data_dir, "random_forest")


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_family(spark, data_dir, "gradient_boosting")


def train_boosted_subsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_family(spark, data_dir, "xgboost")


def train_boosted_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_family(spark, data_dir, "lightgbm")


def random_search(spark: SparkSession, data_dir: str, family: str = "random_forest",
                  n_iter: int = 10, seed: int = 42) -> DataFrame:
    """Every sampled setting of one family with its mean CV AUC; the best is refitted
    and the search is logged."""
    data = split_training_set(training_set(spark, data_dir), seed)
    started = _now()
    result = training.random_search(data.where(F.col("split") == "train"), family, n_iter, seed=seed)
    rows = [(i, training.params_text(s), result.cv_auc[i], i == result.best_index)
            for i, s in enumerate(result.settings)]
    df = spark.createDataFrame(rows, "setting_index int, params map<string,string>, "
                                     "mean_cv_auc double, is_best boolean")
    log_runs(spark, [dict(run_id=uuid.uuid4().hex, run_name=f"{family}_search", started_at=started,
                          ended_at=_now(), params=training.params_text(result.best_setting),
                          metrics={"cv_roc_auc": result.best_cv_auc})], log_path(spark))
    save_text(spark, result.model.to_json(), output_dir(spark, f"search_{family}"))
    return df


# ---------------------------------------------------------------- all families

LEADERBOARD_SCHEMA = ("model_name string, cv_roc_auc double, val_roc_auc double, accuracy double, "
                      "precision double, recall double, f1 double, is_best boolean, test_roc_auc double")


def model_dir(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT, families=training.FAMILIES,
              n_iter: int = 10, seed: int = 42) -> str:
    """Folder of the leaderboard and winner of one search; a smaller search has a folder of its own."""
    return os.path.join(store_dir(spark, data_dir, snapshot, "min_rank_sum"), "models",
                        f"{'-'.join(families)}-n{n_iter}-s{seed}")


def search_families(spark: SparkSession, data: DataFrame, base: str, cache_of: Callable[[str], str], families=training.FAMILIES,
                    n_iter: int = 10, seed: int = 42, **meta) -> DataFrame:
    """Tune every family on the splits of ``data``, pick the best validation AUC (earlier family on ties), test the
    winner once, log all runs and save the leaderboard and the winner (with ``meta``) under ``base``.

    The families are tuned side by side: the refit of one, a single task, leaves the other cores to the rest."""
    def tune(family):
        started = _now()
        try:
            return tune_family(spark, data, family, n_iter, seed, cache_of(family))
        except Exception as exc:  # a family that fails is reported, not fatal
            log_runs(spark, [dict(run_id=uuid.uuid4().hex, run_name=family, status="FAILED", started_at=started,
                                  ended_at=_now(), note=str(exc))], log_path(spark))
            return None

    ship_package(spark)
    with ThreadPoolExecutor(max(len(families), 1)) as pool:
        results = [*pool.map(tune, families)]
    rows, tuned = [], {}
    for family, result in zip(families, results, strict=True):
        if result is None:
            rows.append([family] + [None] * 6 + [False, None])
            continue
        model, run = result
        m = run["metrics"]
        tuned[family] = (model, run, os.path.join(cache_of(family), "model"))
        rows.append([family, *(m.get(c) for c in ("cv_roc_auc", "roc_auc", "accuracy", "precision", "recall", "f1")),
                     False, None])
        if model.trees:
            write_table(spark.createDataFrame(model.importances(), "feature string, importance double"),
                        os.path.join(base, family + "_importances"))
    ok = [r for r in rows if r[2] is not None]
    if ok:
        best = max(ok, key=lambda r: (r[2], -list(families).index(r[0])))
        model, run, path = tuned[best[0]]
        started = _now()
        tested = training.split_metrics(training.scored(model, data.where(F.col("split") == "test")))
        best[7], best[8] = True, tested["roc_auc"]
        test_metrics = {f"test_{k}": v for k, v in tested.items()}
        log_runs(spark, [dict(run_id=uuid.uuid4().hex, run_name=best[0] + "_test", started_at=started, ended_at=_now(),
                              params=run["params"], metrics=test_metrics)], log_path(spark))
    board = write_table(spark.createDataFrame([tuple(r) for r in rows], LEADERBOARD_SCHEMA),
                        os.path.join(base, "leaderboard"))
    if ok:     # written last: it marks the search as complete
        save_text(spark, json.dumps(dict(
            model_name=best[0], feature_list=list(FEATURE_COLUMNS), metrics={**run["metrics"], **test_metrics},
            params=run["params"], trained_at=_now().isoformat(), model_path=path, **meta)), os.path.join(base, "winner"))
    return spark.read.parquet(board)


def train_credit_models(spark: SparkSession, data_dir: str, families=training.FAMILIES,
                        n_iter: int = 10, seed: int = 42, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """The leaderboard of all families, trained on the proxy label; the winner is saved for scoring."""
    data = split_training_set(training_set(spark, data_dir, snapshot), seed).persist()
    board = search_families(spark, data, model_dir(spark, data_dir, snapshot, families, n_iter, seed),
                            lambda family: _family_dir(spark, data_dir, family, n_iter, seed, snapshot), families, n_iter, seed,
                            snapshot=snapshot)
    data.unpersist()
    return board


def winner(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> tuple[Classifier, dict]:
    """Model and metadata of the full search's winner, training all families if needed."""
    base = model_dir(spark, data_dir, snapshot)
    if not _done(spark, os.path.join(base, "winner")):
        train_credit_models(spark, data_dir, snapshot=snapshot)
    meta = json.loads(load_text(spark, os.path.join(base, "winner")))
    return load_model(spark, meta["model_path"]), meta


def score_features(model: Classifier, feats: DataFrame, feature_list) -> DataFrame:
    """Class-1 probability of feature rows aligned to the model's feature list."""
    aligned = feats.select("customer_id", *[(F.col(c).cast("double") if c in feats.columns
                                             else F.lit(0.0)).alias(c) for c in feature_list])
    out = training.scored(model, aligned)
    return out.select("customer_id", F.col("probability").alias("risk_probability"), "prediction")


def predict_risk(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Score every customer's features with the saved winner."""
    model, meta = winner(spark, data_dir, snapshot)
    feats = features.customer_features(clean(spark, data_dir), snapshot)
    return score_features(model, feats, meta["feature_list"])


def model_importance(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Largest built-in importances of the winner, or of the best tree family when the
    winner is not a tree model; written as CSV."""
    winner(spark, data_dir)
    base = model_dir(spark, data_dir)
    board = spark.read.parquet(os.path.join(base, "leaderboard"))
    trees = board.where(F.col("model_name").isin(*training.TREE_FAMILIES) & F.col("val_roc_auc").isNotNull())
    best = trees.orderBy(F.col("is_best").desc(), F.col("val_roc_auc").desc()).first()
    imp = spark.read.parquet(os.path.join(base, best["model_name"] + "_importances"))
    from pyspark.sql import Window
    # one row per model feature, so the rank window is over a bounded table
    ranked = imp.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("importance").desc(), F.col("feature"))).cast("int")).where(F.col("rank") <= top)
    write_csv(ranked, output_dir(spark, "model_importance"))
    return ranked


def batch_decisions(spark: SparkSession, data_dir: str, requested: DataFrame | None = None,
                    as_of: str | None = None, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Decisions for requested customers (default: the live scoring list) from their
    transactions and the saved winner; unmatched ids and the CSV are written."""
    model, meta = winner(spark, data_dir, snapshot)
    scores = read_table(spark, data_dir, "risk_scores")
    live = scores.where(F.col("split") == "live")
    if requested is None:
        requested = live.select("customer_id").distinct()
    income = live.groupBy("customer_id").agg(
        F.max_by("monthly_income", F.struct("scored_at", "score_id")).alias("monthly_income"))
    if as_of is None:
        as_of_col = live.agg(F.max("scored_at").alias("timestamp"))
    else:
        as_of_col = spark.createDataFrame([(as_of,)], "t string").select(F.col("t").cast("timestamp").alias("timestamp"))
    feats, unmatched = features.features_for_customers(clean(spark, data_dir), requested, snapshot)
    probs = score_features(model, feats, meta["feature_list"]).drop("prediction")
    base = output_dir(spark, "batch_decisions")
    write_table(unmatched, os.path.join(base, "unmatched"))
    d = decisions.decide(probs.join(income, "customer_id", "left"), income="monthly_income",
                         keep=["customer_id"])
    out = d.crossJoin(F.broadcast(as_of_col)).select("customer_id", *decisions.DECISION_COLUMNS, "timestamp")
    path = write_table(out, os.path.join(base, "decisions"))
    result = spark.read.parquet(path)
    write_csv(result, os.path.join(base, "decisions_csv"))
    return result


def publish_scoring_model(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Publish labelling and scoring state; reload it and check that scores repeat."""
    model, meta = winner(spark, data_dir, snapshot)
    feats = checkpointed(features.customer_features(clean(spark, data_dir), snapshot))   # scored twice
    a = score_features(model, feats, meta["feature_list"])
    b = score_features(load_model(spark, meta["model_path"]), feats, meta["feature_list"])
    diff = a.alias("a").join(b.alias("b"), "customer_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.max(F.abs(F.col("a.risk_probability") - F.col("b.risk_probability"))).alias("max_abs_diff"))
    labelling = os.path.join(store_dir(spark, data_dir, snapshot, "min_rank_sum"), "training_set", "labelling")
    info = spark.createDataFrame(
        [(meta["model_name"], meta["model_path"], labelling, len(meta["feature_list"]), meta["feature_list"],
          {k: float(v) for k, v in meta["metrics"].items() if v is not None}, meta["trained_at"], snapshot)],
        T.StructType([T.StructField("model_name", T.StringType()), T.StructField("model_path", T.StringType()),
                      T.StructField("labelling_path", T.StringType()), T.StructField("feature_count", T.IntegerType()),
                      T.StructField("feature_list", T.ArrayType(T.StringType())),
                      T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
                      T.StructField("trained_at", T.StringType()), T.StructField("snapshot", T.StringType())]))
    return info.crossJoin(diff)


def seeded_sample(feats: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """Up to n customers in seeded hash order (a top-n, the same for any partitioning)."""
    h = F.xxhash64(F.lit(seed), F.col("customer_id"))
    return feats.withColumn("_h", h).orderBy("_h", "customer_id").limit(n).drop("_h")


def background_sample(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42,
                      snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Features of a seeded sample of customers, which stand for absent features in explanations."""
    return seeded_sample(features.customer_features(clean(spark, data_dir), snapshot), n, seed)


# ---------------------------------------------------------------- Shapley attributions

def _tree_model(spark: SparkSession, data_dir: str, snapshot: str) -> tuple[str, Classifier]:
    """The winner if it is a single tree or a forest, else the better of the two."""
    winner(spark, data_dir, snapshot)
    board = spark.read.parquet(os.path.join(model_dir(spark, data_dir, snapshot), "leaderboard"))
    name = (board.where(F.col("model_name").isin("decision_tree", "random_forest") & F.col("val_roc_auc").isNotNull())
            .orderBy(F.col("val_roc_auc").desc(), "model_name").first()["model_name"])
    return name, load_model(spark, os.path.join(_family_dir(spark, data_dir, name, 10, 42, snapshot), "model"))


def shap_tree(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Exact tree attributions of every customer's probability (tree or forest model)."""
    from txnscore.operators.treeshap import tree_attributions
    name, model = _tree_model(spark, data_dir, snapshot)
    feats = features.customer_features(clean(spark, data_dir), snapshot)
    attr = tree_attributions(model, feats)
    out = write_table(attr.select(F.lit(name).alias("model_name"), "*"), output_dir(spark, "shap_tree"))
    return spark.read.parquet(out)


def shap_kernel(spark: SparkSession, data_dir: str, n_coalitions: int | None = None, seed: int = 42,
                snapshot: str = DEFAULT_SNAPSHOT, tolerance: float = 0.01) -> DataFrame:
    """Model-agnostic attributions of the winner's probability for every customer, with
    absent features drawn from the background sample. Without ``n_coalitions``, as many are taken as bring the
    standard error on the background customers down to ``tolerance``."""
    from txnscore.operators.kernelshap import enough_coalitions, kernel_attributions
    model, meta = winner(spark, data_dir, snapshot)
    feats = checkpointed(features.customer_features(clean(spark, data_dir), snapshot))   # read by sample, pilot and result
    bg = checkpointed(seeded_sample(feats, seed=seed))
    if n_coalitions is None:
        n_coalitions = enough_coalitions(model, bg, bg, tolerance, seed=seed)
    attr = kernel_attributions(model, feats, bg, n_coalitions, seed)
    out = write_table(attr.select(F.lit(meta["model_name"]).alias("model_name"), "*"),
                      output_dir(spark, "shap_kernel"))
    return spark.read.parquet(out)

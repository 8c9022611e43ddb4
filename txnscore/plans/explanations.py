"""Explanation jobs over stored attributions and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.operators import explain
from txnscore.session import output_dir
from txnscore.sources import read_table, write_csv, write_json, write_table


def attributions(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    return explain.distinct_attributions(read_table(spark, data_dir, "feature_attributions"), run_id)


def probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.test_probabilities(read_table(spark, data_dir, "risk_scores"))


def shap_importance(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    return explain.shap_importance(attributions(spark, data_dir, run_id))


def explain_customers(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    return explain.explain_customers(attributions(spark, data_dir, run_id), probabilities(spark, data_dir))


def shap_waterfall(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    return explain.shap_waterfall(attributions(spark, data_dir, run_id))


def reason_codes(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    return explain.reason_codes(attributions(spark, data_dir, run_id), probabilities(spark, data_dir))


def shap_dependence(spark: SparkSession, data_dir: str, run_id: str | None = None,
                    feature: str | None = None, interaction: str | None = None) -> DataFrame:
    """Dependence summary per (run, feature); the points are written as a side output."""
    pts = explain.dependence_points(attributions(spark, data_dir, run_id), feature, interaction)
    path = write_table(pts, output_dir(spark, "shap_dependence_points"))
    return explain.shap_dependence(spark.read.parquet(path))


def shap_distribution(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    return explain.shap_distribution(attributions(spark, data_dir, run_id))


def explanation_report(spark: SparkSession, data_dir: str, run_id: str | None = None,
                       customer_ids: list[str] | None = None, top: int = 3) -> DataFrame:
    """Importance table of one run (default: the smallest run_id), written as CSV, plus
    dependence data for its top features and JSON explanations of chosen customers
    (default: the six smallest customer ids of the run)."""
    attr_all = read_table(spark, data_dir, "feature_attributions")
    if run_id is None:
        run_id = attr_all.agg(F.min("run_id")).first()[0]
    attr = explain.distinct_attributions(attr_all, run_id)
    base = output_dir(spark, "explanation_report")
    imp_path = write_table(explain.shap_importance(attr), base + "/importance")
    importance = spark.read.parquet(imp_path)
    write_csv(importance, base + "/importance_csv")
    top_features = importance.where(F.col("rank") <= top).select("feature")
    pts = explain.dependence_points(attr.join(F.broadcast(top_features), "feature", "left_semi"))
    pts_path = write_table(pts, base + "/dependence_points")
    write_table(explain.shap_dependence(spark.read.parquet(pts_path)), base + "/dependence_summary")
    if customer_ids is None:
        chosen = attr.select("customer_id").distinct().orderBy("customer_id").limit(6)
    else:
        chosen = spark.createDataFrame([(c,) for c in customer_ids], "customer_id string")
    mine = attr.join(F.broadcast(chosen), "customer_id", "left_semi")
    expl = explain.explain_customers(mine, probabilities(spark, data_dir))
    write_json(expl, base + "/explanations")
    return importance

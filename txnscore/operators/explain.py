"""Reporting on per-feature Shapley attributions of customers' scores.

Attributions arrive as a long table (run, customer, feature, value, contribution). Work
per customer is bounded by the number of features, so per-customer lists and windows are
small; everything per feature is an aggregate grouped by (run, feature).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.functions.parsing import nan_to_null
from txnscore.functions.quantiles import exact_quantiles
from txnscore.functions.scoring import BAND3_EDGES, BAND3_LABELS, band
from txnscore.functions.stats import ols_line, pearson

KEY = ["run_id", "customer_id"]


def distinct_attributions(attr: DataFrame, run_id: str | None = None) -> DataFrame:
    """Attribution rows of one run (or all), copies removed."""
    if run_id is not None:
        attr = attr.where(F.col("run_id") == run_id)
    return attr.dropDuplicates(["run_id", "customer_id", "feature"])


def test_probabilities(scores: DataFrame) -> DataFrame:
    """Probability of each (run, customer) on the test split (NaN as missing)."""
    return (scores.where(F.col("split") == "test").dropDuplicates(["score_id"])
            .groupBy(*KEY).agg(F.max(nan_to_null("risk_probability")).alias("probability")))


def shap_importance(attr: DataFrame) -> DataFrame:
    """Mean |attribution| per (run, feature), its share of the run's total and rank."""
    per = attr.groupBy("run_id", "feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    run = Window.partitionBy("run_id")
    total = F.sum("mean_abs_shap").over(run)
    rank = F.row_number().over(run.orderBy(F.col("mean_abs_shap").desc(), F.col("feature")))
    return per.select("run_id", "feature", "mean_abs_shap",
                      F.when(total != 0, 100.0 * F.col("mean_abs_shap") / total).alias("importance_pct"),
                      rank.cast("int").alias("rank"))


def _ordered_contributions():
    entry = F.struct((-F.abs("shap_value")).alias("k"), F.col("feature").alias("feature"),
                     F.col("feature_value").alias("value"), F.col("shap_value").alias("shap_value"))
    return F.transform(F.sort_array(F.collect_list(entry)), lambda e: F.struct(
        e["feature"].alias("feature"), e["value"].alias("value"), e["shap_value"].alias("shap_value"),
        F.when(e["shap_value"] > 0, "positive").otherwise("negative").alias("impact")))


def explain_customers(attr: DataFrame, probs: DataFrame) -> DataFrame:
    """Per (run, customer): prediction, probability, band, base and final value, and the
    contributions by descending magnitude (ties by feature name)."""
    per = attr.groupBy(*KEY).agg(
        F.first("base_value").alias("base_value"),
        (F.first("base_value") + F.sum("shap_value")).alias("final_value"),
        _ordered_contributions().alias("contributions"))
    p = F.col("probability")
    return per.join(probs, KEY, "left").select(
        *KEY, F.when(p >= 0.5, 1).when(p < 0.5, 0).cast("int").alias("prediction"), "probability",
        band(p, BAND3_EDGES, BAND3_LABELS, closed="down").alias("risk_category"),
        "base_value", "final_value", "contributions")


def shap_waterfall(attr: DataFrame) -> DataFrame:
    """Running total from the base value in magnitude order, one row per step."""
    order = Window.partitionBy(*KEY).orderBy(F.abs("shap_value").desc(), F.col("feature"))
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*KEY)
    return attr.select(
        *KEY, F.row_number().over(order).cast("int").alias("step"), "feature", "shap_value",
        (F.col("base_value") + F.sum("shap_value").over(running)).alias("cumulative"),
        F.sum("shap_value").over(whole).alias("net_effect"))


def reason_codes(attr: DataFrame, probs: DataFrame, review_at: float = 0.6) -> DataFrame:
    """Largest positive contribution (driver) and most negative one (mitigator)."""
    s = F.col("shap_value")
    drv = F.min(F.when(s > 0, F.struct((-s).alias("k"), F.col("feature").alias("f"),
                                       s.alias("s"), F.col("feature_value").alias("v"))))
    mit = F.min(F.when(s < 0, F.struct(s.alias("k"), F.col("feature").alias("f"),
                                       s.alias("s"), F.col("feature_value").alias("v"))))
    per = attr.groupBy(*KEY).agg(drv.alias("_d"), mit.alias("_m"))
    p = F.col("probability")
    rec = (F.when(p < review_at, "Consider approving with monitoring")
           .when(p.isNotNull(), "Review additional documentation before approval"))
    return per.join(probs, KEY, "left").select(
        *KEY, "probability", F.col("_d.f").alias("driver"), F.col("_d.s").alias("driver_shap"),
        F.col("_d.v").alias("driver_value"), F.col("_m.f").alias("mitigator"),
        F.col("_m.s").alias("mitigator_shap"), F.col("_m.v").alias("mitigator_value"),
        rec.alias("recommendation"))


def dependence_points(attr: DataFrame, feature: str | None = None,
                      interaction: str | None = None) -> DataFrame:
    """(run, feature, customer, value, attribution, interaction value) points."""
    pts = attr.where(F.col("feature_value").isNotNull())
    if feature is not None:
        pts = pts.where(F.col("feature") == feature)
    pts = pts.select("run_id", "feature", "customer_id", "feature_value", "shap_value")
    if interaction is None:
        return pts.withColumn("interaction_value", F.lit(None).cast("double"))
    inter = attr.where(F.col("feature") == interaction).select(
        *KEY, F.col("feature_value").alias("interaction_value"))
    return pts.join(inter, KEY, "left")


def shap_dependence(points: DataFrame, strong: float = 0.5, weak: float = 0.2) -> DataFrame:
    """Least-squares line of attribution on value, Pearson r and trend class."""
    y, x = F.col("shap_value"), F.col("feature_value")
    slope, intercept, _ = ols_line(y, x)
    per = points.groupBy("run_id", "feature").agg(
        F.count(F.lit(1)).alias("points"), slope.alias("slope"), intercept.alias("intercept"),
        pearson(y, x).alias("r"))
    r = F.abs(F.col("r"))
    trend = F.when(r > strong, "strong").when(r > weak, "weak").otherwise("none")
    return per.select("run_id", "feature", "points", "slope", "intercept", "r", trend.alias("trend"))


def shap_distribution(attr: DataFrame) -> DataFrame:
    """Attribution quantiles for low (<= median value), high and missing feature values."""
    g = ["run_id", "feature"]
    med = exact_quantiles(attr, "feature_value", [0.5], g).select(*g, F.col("q").alias("_med"))
    v = F.col("feature_value")
    bucket = F.when(v.isNull(), "missing").when(v <= F.col("_med"), "low").otherwise("high")
    rows = attr.join(med, g, "left").withColumn("bucket", bucket)
    gb = g + ["bucket"]
    counts = rows.groupBy(*gb).agg(F.count(F.lit(1)).alias("customers"),
                                   F.min("shap_value").alias("min"), F.max("shap_value").alias("max"))
    q = exact_quantiles(rows, "shap_value", [0.25, 0.5, 0.75], gb).groupBy(*gb).agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(n)
          for n, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75))])
    return counts.join(q, gb, "left").select(*gb, "customers", "min", "q25", "median", "q75", "max")

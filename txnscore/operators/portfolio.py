"""Portfolio reports over live scores and scenario tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.functions.parsing import utc_date
from txnscore.operators.decisions import live_scores


@dataclass(frozen=True)
class ImpactPolicy:
    """Constants of the lending-impact report: approve below ``threshold``; exposure is
    ``exposure_loan x p`` per approval; profit is ``average_loan x interest`` per
    approval; the model prevents ``prevention`` of the exposure."""
    threshold: float = 0.6
    exposure_loan: float = 1000.0
    average_loan: float = 2500.0
    interest: float = 0.10
    prevention: float = 0.7


def _impact_aggs(policy: ImpactPolicy):
    p = F.col("risk_probability")
    approved = p < policy.threshold
    return [F.count_if(approved).cast("long").alias("approvals"),
            F.coalesce(F.sum(F.when(approved, policy.exposure_loan * p)), F.lit(0.0)).alias("exposure")]


def portfolio_impact(scores: DataFrame, policy: ImpactPolicy = ImpactPolicy()) -> DataFrame:
    """Per model run: predictions, approvals, approved exposure, profit and prevented loss."""
    live = live_scores(scores, in_unit_range=True)
    per = live.groupBy("run_id").agg(F.count(F.lit(1)).alias("predictions"), *_impact_aggs(policy))
    return per.select("run_id", "predictions", "approvals", "exposure",
                      (F.col("approvals") * policy.average_loan * policy.interest).alias("expected_profit"),
                      (policy.prevention * F.col("exposure")).alias("prevented_losses"))


def cumulative_impact(scores: DataFrame, days: int = 30,
                      policy: ImpactPolicy = ImpactPolicy()) -> DataFrame:
    """Daily and running profit and prevented loss over the last ``days`` calendar days
    (ending on the latest live score date), empty days included."""
    live = live_scores(scores, in_unit_range=True).withColumn("date", utc_date("scored_at"))
    end = live.agg(F.max("date").alias("_end"))
    spine = end.select(F.explode(F.sequence(F.date_sub("_end", days - 1), F.col("_end"))).alias("date"))
    daily = live.join(F.broadcast(spine), "date", "left_semi").groupBy("date").agg(*_impact_aggs(policy))
    # the spine has at most ``days`` rows, so the running sum is over a bounded table
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    out = (spine.join(daily, "date", "left")
           .select("date", F.coalesce("approvals", F.lit(0)).cast("long").alias("approvals"),
                   F.coalesce("exposure", F.lit(0.0)).alias("exposure")))
    out = out.withColumn("profit", F.col("approvals") * policy.average_loan * policy.interest) \
             .withColumn("prevented", policy.prevention * F.col("exposure"))
    return out.select("date", "approvals", "exposure", "profit", "prevented",
                      F.sum("profit").over(running).alias("cumulative_profit"),
                      F.sum("prevented").over(running).alias("cumulative_prevented"))


def portfolio_roi(scenarios: DataFrame, prevention_factor: float = 0.8) -> DataFrame:
    """Loan-book return with and without the model for each lending scenario."""
    total = F.col("loan_volume") * F.col("avg_loan_size")
    revenue = total * F.col("interest_rate")
    losses_without = total * F.col("default_rate")
    profit_without = revenue - losses_without
    prevented = losses_without * prevention_factor * F.col("model_accuracy")
    profit_with = revenue - (losses_without - prevented)
    return scenarios.select(
        "scenario_id", "scenario_name", total.cast("double").alias("total_loans"),
        revenue.alias("revenue"), profit_without.alias("profit_without"),
        profit_with.alias("profit_with"), prevented.alias("prevented"),
        F.when(profit_without != 0, 100.0 * (profit_with - profit_without) / profit_without)
        .alias("improvement_pct"))


CURRENT_SCORE_COLUMNS = ["customer_id", "score_id", "run_id", "scored_at", "risk_probability",
                         "monthly_income"]


def latest_per_customer(rows: DataFrame) -> DataFrame:
    """The latest score per customer (larger score_id on equal times). The choice is a
    max over a struct, which combines map-side and is the same for any batching, so it
    serves both as the batch result and as the upsert rule."""
    best = F.max(F.struct("scored_at", "score_id", "run_id",
                          "risk_probability", "monthly_income")).alias("_b")
    return rows.groupBy("customer_id").agg(best).select(
        "customer_id", "_b.score_id", "_b.run_id", "_b.scored_at",
        "_b.risk_probability", "_b.monthly_income")


def current_risk_scores(scores: DataFrame) -> DataFrame:
    live = scores.where(F.col("split") == "live").select(*CURRENT_SCORE_COLUMNS)
    return latest_per_customer(live)


def upsert_current_scores(current: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Merge a batch of scores into the current-score table keyed by customer_id."""
    live = new_scores.where(F.col("split") == "live").select(*CURRENT_SCORE_COLUMNS)
    return latest_per_customer(current.select(*CURRENT_SCORE_COLUMNS).unionByName(live))

"""Jobs over model scores: decisions, portfolio filters and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscore.streaming.common import upsert_version, versions
from txnscore.operators import decisions
from txnscore.session import output_dir
from txnscore.sources import read_table, write_json


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_scores")


def credit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.credit_scores(scores(spark, data_dir))


def risk_bands(spark: SparkSession, data_dir: str, closed: str = "up") -> DataFrame:
    return decisions.risk_bands(scores(spark, data_dir), closed)


def loan_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.loan_offers(scores(spark, data_dir))


def decision_responses(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Nested decision records of live scores, written as JSON lines."""
    df = decisions.decision_responses(scores(spark, data_dir))
    if write:
        write_json(df, output_dir(spark, "decision_responses"))
    return df


def decision_impact(spark: SparkSession, data_dir: str, loan: float = 1000.0,
                    threshold: float = 0.6) -> DataFrame:
    return decisions.decision_impact(scores(spark, data_dir), loan, threshold)


def audit_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.audit_decisions(scores(spark, data_dir))


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.batch_summary(scores(spark, data_dir))


def filter_portfolio(spark: SparkSession, data_dir: str, start: str | None = None,
                     end: str | None = None, bands=None) -> DataFrame:
    kwargs = {} if bands is None else {"bands": bands}
    return decisions.filter_portfolio(scores(spark, data_dir), start, end, **kwargs)


# ---------------------------------------------------------------- evaluation

from txnscore.operators import evaluation, portfolio, runs as run_ops


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_metrics(scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(scores(spark, data_dir))


def model_drift(spark: SparkSession, data_dir: str, limit: float = 0.25) -> DataFrame:
    return evaluation.score_drift(scores(spark, data_dir), limit)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str, steps: int = 50) -> DataFrame:
    return evaluation.threshold_sweep(scores(spark, data_dir), steps)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(scores(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.class_balance(scores(spark, data_dir))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.balanced_weights(scores(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str, run_id: str | None = None,
                     seed: int = 42) -> DataFrame:
    return evaluation.stratified_split(evaluation.run_labels(scores(spark, data_dir), run_id), seed)


# ---------------------------------------------------------------- portfolio and runs

def portfolio_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.portfolio_impact(scores(spark, data_dir))


def cumulative_impact(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    return portfolio.cumulative_impact(scores(spark, data_dir), days)


def portfolio_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.portfolio_roi(read_table(spark, data_dir, "roi_scenarios"))


def current_risk_scores(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the live scores into the current-score table at ``table`` (a new table under the
    output folder when not given) and return the whole table as it then stands.

    Each call publishes a new version next to the earlier ones, so batches may come in any order and a
    reader of an earlier version is not disturbed."""
    target = table or output_dir(spark, "current_risk_scores")
    known = versions(spark, target)
    return upsert_version(spark, target, known[-1] + 1 if known else 0, portfolio.current_risk_scores(scores(spark, data_dir)),
                          "customer_id", merge=lambda current, new, _: portfolio.latest_per_customer(current.unionByName(new)))


def latest_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ops.latest_model_run(read_table(spark, data_dir, "experiment_runs"))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ops.run_leaderboard(read_table(spark, data_dir, "experiment_runs"))

"""Lending decisions: scores, bands, loan offers, heuristics and their audit.

All decision logic is column expressions applied in one projection, so scoring a whole
portfolio or a stream is a narrow (shuffle-free) stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.functions.parsing import utc_date
from txnscore.functions.scoring import (
    BAND5_LABELS, DECISIONS, LoanPolicy, band3, band5, credit_score, loan_terms, probability,
)

DECISION_COLUMNS = ["risk_probability", "credit_score", "risk_category",
                    "recommended_loan_amount", "recommended_duration_months",
                    "estimated_interest_rate", "estimated_monthly_payment",
                    "debt_to_income_ratio", "approval_recommendation", "confidence_score"]
LOAN_COLUMNS = ["recommended_loan_amount", "recommended_duration_months",
                "estimated_interest_rate", "estimated_monthly_payment",
                "debt_to_income_ratio", "approval_recommendation", "confidence_score"]


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Risk score rows with re-sent copies removed (rows equal in score_id are copies)."""
    return scores.dropDuplicates(["score_id"])


def live_scores(scores: DataFrame, require_probability: bool = True,
                in_unit_range: bool = False) -> DataFrame:
    """Distinct live production scores, optionally only those with a usable probability."""
    p = F.col("risk_probability")
    live = scores.where(F.col("split") == "live")
    if require_probability:
        live = live.where(p.isNotNull() & ~F.isnan(p))
    if in_unit_range:
        live = live.where((p >= 0) & (p <= 1))
    return distinct_scores(live)


def decide(df: DataFrame, p: str = "risk_probability", income: str | None = None,
           policy: LoanPolicy = LoanPolicy(), keep: list[str] | None = None) -> DataFrame:
    """Append score, band and loan offer to rows carrying a probability column."""
    keep = keep if keep is not None else [c for c in df.columns if c != p]
    terms = loan_terms(p, income, policy)
    return df.select(*keep, probability(p).alias("risk_probability"),
                     credit_score(p).alias("credit_score"), band5(p).alias("risk_category"),
                     *[terms[c].alias(c) for c in LOAN_COLUMNS])


def credit_scores(scores: DataFrame) -> DataFrame:
    """Credit score per distinct score row."""
    return distinct_scores(scores).select(
        "score_id", probability("risk_probability").alias("risk_probability"),
        credit_score("risk_probability").alias("credit_score"))


def risk_bands(scores: DataFrame, closed: str = "up") -> DataFrame:
    """Five-band and three-band risk category per distinct score row."""
    return distinct_scores(scores).select(
        "score_id", probability("risk_probability").alias("risk_probability"),
        band5("risk_probability").alias("band5"),
        band3("risk_probability", closed).alias("band3"))


def loan_offers(scores: DataFrame, policy: LoanPolicy = LoanPolicy()) -> DataFrame:
    """Loan amount, term, rate, payment, debt-to-income and decision per score row."""
    terms = loan_terms("risk_probability", "monthly_income", policy)
    return distinct_scores(scores).select(
        "score_id", "customer_id", probability("risk_probability").alias("risk_probability"),
        *[terms[c].alias(c) for c in LOAN_COLUMNS])


def decision_responses(scores: DataFrame) -> DataFrame:
    """Nested decision record of each live score, shaped like the scoring response."""
    terms = loan_terms("risk_probability", "monthly_income")
    return live_scores(scores).select(
        "score_id", "customer_id", "risk_probability",
        credit_score("risk_probability").alias("credit_score"),
        band5("risk_probability").alias("risk_category"),
        F.struct(terms["recommended_loan_amount"].alias("amount"),
                 terms["recommended_duration_months"].alias("duration_months"),
                 terms["estimated_interest_rate"].alias("interest_rate"),
                 terms["estimated_monthly_payment"].alias("monthly_payment"))
        .alias("loan_recommendation"),
        terms["approval_recommendation"].alias("approval_recommendation"),
        terms["confidence_score"].alias("confidence_score"),
        F.col("scored_at").alias("timestamp"))


def heuristic_risk(rfm_table: DataFrame, recency_cap: float = 90, frequency_cap: float = 30,
                   monetary_cap: float = 10000) -> DataFrame:
    """Model-free risk in [0, 1] from capped recency, frequency and monetary value:
    ``0.4 r/R + 0.3 (1 - f/F) + 0.3 (1 - m/M)``; null recency gives null."""
    r = F.least(F.greatest(F.col("Recency").cast("double"), F.lit(1.0)), F.lit(float(recency_cap)))
    f = F.least(F.greatest(F.col("Frequency").cast("double"), F.lit(1.0)), F.lit(float(frequency_cap)))
    m = F.least(F.greatest(F.col("Monetary"), F.lit(10.0)), F.lit(float(monetary_cap)))
    score = 0.4 * r / recency_cap + 0.3 * (1 - f / frequency_cap) + 0.3 * (1 - m / monetary_cap)
    score = F.when(F.col("Recency").isNotNull() & F.col("Frequency").isNotNull()
                   & F.col("Monetary").isNotNull(), score)
    return rfm_table.select("customer_id", "Recency", "Frequency", "Monetary",
                            score.alias("risk_score"))


def heuristic_decisions(rfm_table: DataFrame, caps=(90, 30, 10000)) -> DataFrame:
    """Score and loan offer for every customer from the heuristic risk, without income."""
    risk = heuristic_risk(rfm_table, *caps).select(
        "customer_id", F.col("risk_score").alias("risk_probability"))
    return decide(risk, keep=["customer_id"]).select("customer_id", *DECISION_COLUMNS)


def decision_impact(scores: DataFrame, loan: float = 1000.0, threshold: float = 0.6,
                    margin: float = 0.10, loss_weight: float = 0.3) -> DataFrame:
    """Approve below the threshold and book profit; otherwise reject and count the loss
    avoided. Risk-adjusted return = profit - 0.3 x loss."""
    p = F.col("risk_probability")
    approve = p < threshold
    profit = F.when(approve, F.lit(margin * loan)).otherwise(F.lit(0.0))
    loss = F.when(approve, F.lit(0.0)).otherwise(F.lit(loan) * p)
    return live_scores(scores).select(
        "score_id", "risk_probability",
        F.when(approve, "Approve").otherwise("Reject").alias("decision"),
        profit.alias("expected_profit"), loss.alias("expected_loss"),
        (profit - loss_weight * loss).alias("risk_adjusted_return"))


def driver_flags(rfm_table: DataFrame) -> DataFrame:
    """good / warning / bad per measure (recency < 30, < 60; frequency > 10, > 5;
    monetary > 500, > 200)."""
    def flag(good, warn):
        return F.when(good, "good").when(warn, "warning").otherwise("bad")
    r, f, m = F.col("Recency"), F.col("Frequency"), F.col("Monetary")
    return rfm_table.select(
        "customer_id",
        F.when(r.isNotNull(), flag(r < 30, r < 60)).alias("recency_flag"),
        F.when(f.isNotNull(), flag(f > 10, f > 5)).alias("frequency_flag"),
        F.when(m.isNotNull(), flag(m > 500, m > 200)).alias("monetary_flag"))


def audit_decisions(scores: DataFrame) -> DataFrame:
    """Violations of the response rules per rule, over decisions for every score row
    (all splits, re-sent copies included: the audit checks what was emitted)."""
    d = decide(scores, income="monthly_income", keep=[])
    rules = [
        ("probability_range", "risk_probability", lambda c: (c < 0) | (c > 1)),
        ("confidence_range", "confidence_score", lambda c: (c < 0) | (c > 1)),
        ("score_range", "credit_score", lambda c: (c < 300) | (c > 850)),
        ("amount_nonnegative", "recommended_loan_amount", lambda c: c < 0),
        ("payment_nonnegative", "estimated_monthly_payment", lambda c: c < 0),
        ("rate_range", "estimated_interest_rate", lambda c: (c < 0) | (c > 100)),
        ("category_known", "risk_category", lambda c: ~c.isin(*BAND5_LABELS)),
        ("decision_known", "approval_recommendation", lambda c: ~c.isin(*DECISIONS)),
    ]
    aggs = []
    for name, col, bad in rules:
        c = F.col(col)
        aggs += [F.count(c).alias(f"{name}__checked"), F.count_if(c.isNotNull() & bad(c)).alias(f"{name}__bad")]
    wide = d.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"{name}__checked").cast("long").alias("rows_checked"),
                 F.col(f"{name}__bad").cast("long").alias("violations"))
        for name, _, _ in rules])).alias("r")).select("r.*")


def batch_summary(scores: DataFrame) -> DataFrame:
    """Decisions on live scores: customers, high-risk count (p >= 0.5), mean credit score."""
    live = live_scores(scores)
    return live.agg(F.count(F.lit(1)).alias("total_customers"),
                    F.count_if(F.col("risk_probability") >= 0.5).cast("long").alias("high_risk_count"),
                    F.avg(credit_score("risk_probability")).alias("avg_credit_score"))


def filter_portfolio(scores: DataFrame, start: str | None = None, end: str | None = None,
                     bands=BAND5_LABELS, days: int = 30) -> DataFrame:
    """Live scores in a date range and in chosen five-band risk categories.

    Without dates, the range is the ``days`` days ending on the latest live score date
    (a one-row aggregate joined by broadcast).
    """
    live = scores.where(F.col("split") == "live")
    d = utc_date("scored_at")
    if start is None or end is None:
        bounds = live.agg(F.max(d).alias("_end")).select(
            F.date_sub("_end", days - 1).alias("_start"), "_end")
    else:
        bounds = live.sparkSession.createDataFrame([(start, end)], "_start string, _end string") \
            .select(F.to_date("_start").alias("_start"), F.to_date("_end").alias("_end"))
    cat = band5("risk_probability")
    return (live.crossJoin(F.broadcast(bounds))
            .where(d.between(F.col("_start"), F.col("_end")) & cat.isin(*bands))
            .select("score_id", "customer_id", "scored_at", "risk_probability",
                    cat.alias("risk_category")))

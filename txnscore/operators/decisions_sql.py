"""Reference SQL (DuckDB dialect) restating the decision jobs; tests compare the two.

DuckDB's ``least`` and ``greatest`` skip NULLs, so every clip is guarded explicitly.
"""

CREDIT_SCORES_SQL = r"""
WITH s AS (
  SELECT DISTINCT ON (score_id) score_id,
    CASE WHEN isnan(risk_probability) THEN NULL ELSE risk_probability END AS p FROM risk_scores
)
SELECT score_id, p AS risk_probability,
  CASE WHEN p IS NOT NULL THEN CAST(round_even(least(greatest(600 + 20 / ln(2) * ln((1 - least(greatest(p, 1e-10), 1 - 1e-10))
       / least(greatest(p, 1e-10), 1 - 1e-10) / 50), 300), 850), 0) AS INT) END AS credit_score
FROM s
"""

RISK_BANDS_SQL = r"""
WITH s AS (
  SELECT DISTINCT ON (score_id) score_id,
    CASE WHEN isnan(risk_probability) THEN NULL ELSE risk_probability END AS p FROM risk_scores
)
SELECT score_id, p AS risk_probability,
  CASE WHEN p < 0.2 THEN 'LOW RISK' WHEN p < 0.4 THEN 'MEDIUM-LOW RISK' WHEN p < 0.6 THEN 'MEDIUM RISK'
       WHEN p < 0.8 THEN 'MEDIUM-HIGH RISK' WHEN p IS NOT NULL THEN 'HIGH RISK' END AS band5,
  CASE WHEN p < 0.3 THEN 'Low Risk' WHEN p < 0.6 THEN 'Medium Risk'
       WHEN p IS NOT NULL THEN 'High Risk' END AS band3
FROM s
"""

LOAN_OFFERS_SQL = r"""
WITH s AS (
  SELECT DISTINCT ON (score_id) score_id, customer_id,
    CASE WHEN isnan(risk_probability) THEN NULL ELSE risk_probability END AS p,
    CASE WHEN monthly_income <> 0 THEN monthly_income END AS inc FROM risk_scores
), t AS (
  SELECT *, CASE WHEN p IS NULL THEN NULL WHEN inc IS NOT NULL THEN least(2000 * (1 - p), 6 * inc)
                 ELSE 2000 * (1 - p) END AS a,
    CASE WHEN p IS NOT NULL THEN CAST(least(greatest(floor(24 * (1 - p)), 6), 60) AS INT) END AS m,
    CASE WHEN p < 0.2 THEN 8.0 WHEN p < 0.5 THEN 12.0 WHEN p IS NOT NULL THEN 18.0 END AS rate
  FROM s
), u AS (SELECT *, a * (rate / 1200) * pow(1 + rate / 1200, m) / (pow(1 + rate / 1200, m) - 1) AS pay FROM t)
SELECT score_id, customer_id, p AS risk_probability, round(a, 2) AS recommended_loan_amount,
  m AS recommended_duration_months, rate AS estimated_interest_rate,
  round(pay, 2) AS estimated_monthly_payment, round(100 * pay / inc, 2) AS debt_to_income_ratio,
  CASE WHEN p < 0.5 THEN 'APPROVE' WHEN p IS NOT NULL THEN 'REVIEW' END AS approval_recommendation,
  round(1 - p, 4) AS confidence_score
FROM u
"""

DECISION_IMPACT_SQL = r"""
WITH s AS (
  SELECT DISTINCT ON (score_id) score_id, risk_probability AS p FROM risk_scores
  WHERE split = 'live' AND risk_probability IS NOT NULL AND NOT isnan(risk_probability)
)
SELECT score_id, p AS risk_probability, CASE WHEN p < 0.6 THEN 'Approve' ELSE 'Reject' END AS decision,
  CASE WHEN p < 0.6 THEN 100.0 ELSE 0.0 END AS expected_profit,
  CASE WHEN p < 0.6 THEN 0.0 ELSE 1000 * p END AS expected_loss,
  CASE WHEN p < 0.6 THEN 100.0 ELSE 0.0 END - 0.3 * CASE WHEN p < 0.6 THEN 0.0 ELSE 1000 * p END AS risk_adjusted_return
FROM s
"""

PORTFOLIO_IMPACT_SQL = r"""
WITH s AS (
  SELECT DISTINCT ON (score_id) * FROM risk_scores
  WHERE split = 'live' AND risk_probability IS NOT NULL AND NOT isnan(risk_probability)
    AND risk_probability BETWEEN 0 AND 1
), a AS (
  SELECT run_id, count(*) AS predictions, count_if(risk_probability < 0.6) AS approvals,
    coalesce(sum(CASE WHEN risk_probability < 0.6 THEN 1000 * risk_probability END), 0.0) AS exposure
  FROM s GROUP BY run_id
)
SELECT run_id, CAST(predictions AS BIGINT) AS predictions, CAST(approvals AS BIGINT) AS approvals, exposure,
  approvals * 2500 * 0.10 AS expected_profit, 0.7 * exposure AS prevented_losses FROM a
"""

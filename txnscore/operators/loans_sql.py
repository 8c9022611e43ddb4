"""Reference SQL (DuckDB dialect) restating the loan and drift reports; tests compare the two."""

SCORED_CTE = r"""
band(label, low, high) AS (VALUES
  ('LOW RISK', -1e308, 0.2), ('MEDIUM-LOW RISK', 0.2, 0.4), ('MEDIUM RISK', 0.4, 0.6), ('MEDIUM-HIGH RISK', 0.6, 0.8),
  ('HIGH RISK', 0.8, 1e308)
), outcome AS (
  SELECT DISTINCT ON (loan_id) *, CASE WHEN NOT repaid OR days_late >= 90 THEN 1 WHEN repaid THEN 0 END AS defaulted FROM loans
), candidate AS (
  SELECT o.loan_id, o.issued_at, o.amount, o.defaulted, s.run_id, s.risk_probability AS p,
    row_number() OVER (PARTITION BY o.loan_id ORDER BY s.scored_at DESC, s.score_id DESC) AS place
  FROM outcome o JOIN risk_scores s ON s.customer_id = o.customer_id AND s.scored_at <= o.issued_at
  WHERE o.defaulted IS NOT NULL AND s.split = 'live' AND s.risk_probability BETWEEN 0 AND 1
), scored AS (SELECT * FROM candidate WHERE place = 1)
"""

SCORE_BACKTEST_SQL = "WITH " + SCORED_CTE + r"""
SELECT run_id, label AS risk_category, count(*) AS loans, sum(defaulted)::BIGINT AS defaults, avg(defaulted) AS default_rate,
  avg(p) AS mean_probability, coalesce(sum(amount), 0) AS amount, coalesce(sum(amount) FILTER (defaulted = 1), 0) AS amount_defaulted
FROM scored JOIN band ON p >= low AND p < high GROUP BY run_id, label
"""

MONTHLY_RANKING_SQL = "WITH " + SCORED_CTE + r"""
, dated AS (SELECT *, CAST(date_trunc('month', issued_at) AS DATE) AS month FROM scored
), months AS (SELECT month, count(*) AS loans FROM dated GROUP BY month
), now AS (
  SELECT a.month, avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS auc
  FROM dated a JOIN dated b ON a.month = b.month WHERE a.defaulted = 1 AND b.defaulted = 0 GROUP BY a.month
), earlier AS (
  SELECT m.month, avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS baseline_auc
  FROM months m JOIN dated a ON a.month < m.month JOIN dated b ON b.month < m.month
  WHERE a.defaulted = 1 AND b.defaulted = 0 GROUP BY m.month
)
SELECT month, loans, auc, baseline_auc, coalesce(auc < baseline_auc - 0.05, false) AS degraded
FROM months LEFT JOIN now USING (month) LEFT JOIN earlier USING (month)
"""

COMPARE_MODEL_VERSIONS_SQL = "WITH " + SCORED_CTE + r"""
, ranked AS (
  SELECT a.run_id, avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS auc
  FROM scored a JOIN scored b ON a.run_id = b.run_id WHERE a.defaulted = 1 AND b.defaulted = 0 GROUP BY a.run_id
), runs AS (SELECT run_id, count(*) AS loans, sum(defaulted)::BIGINT AS defaults, avg(defaulted) AS default_rate FROM scored GROUP BY run_id
), champion AS (SELECT run_id AS best, loans AS n0, defaults AS d0 FROM runs ORDER BY loans DESC, run_id LIMIT 1
), compared AS (
  SELECT *, (defaults + d0) / (loans + n0) AS q, CASE WHEN run_id <> best THEN default_rate - d0 / n0 END AS difference
  FROM runs CROSS JOIN champion
), bounded AS (SELECT *, 1.96 * sqrt(q * (1 - q) * (1 / loans + 1 / n0)) AS margin FROM compared)
SELECT run_id, loans, defaults, default_rate, auc, difference, difference - margin AS low, difference + margin AS high,
  CASE WHEN run_id = best THEN 'champion' WHEN difference + margin < 0 THEN 'better' WHEN difference - margin > 0 THEN 'worse'
       ELSE 'undecided' END AS verdict
FROM bounded LEFT JOIN ranked USING (run_id)
"""

MODEL_DRIFT_SQL = "WITH " + SCORED_CTE + r"""
, r AS (
  SELECT DISTINCT ON (score_id) run_id, split, risk_probability AS p FROM risk_scores
  WHERE split IN ('test', 'live') AND NOT isnan(risk_probability)
), runs AS (
  SELECT run_id, count_if(split = 'test') AS t, count_if(split = 'live') AS l FROM r GROUP BY run_id HAVING t > 0 AND l > 0
), c AS (
  SELECT runs.run_id, label, t, l, count_if(split = 'test')::BIGINT AS test_rows, count_if(split = 'live')::BIGINT AS live_rows
  FROM runs CROSS JOIN band LEFT JOIN r ON r.run_id = runs.run_id AND p >= low AND p < high GROUP BY ALL
), s AS (SELECT *, (test_rows + 0.5) / (t + 2.5) AS test_share, (live_rows + 0.5) / (l + 2.5) AS live_share FROM c
), d AS (SELECT *, (live_share - test_share) * ln(live_share / test_share) AS psi_part FROM s)
SELECT run_id, label AS risk_category, test_rows, live_rows, test_share, live_share, psi_part,
  sum(psi_part) OVER (PARTITION BY run_id) AS psi, sum(psi_part) OVER (PARTITION BY run_id) > 0.25 AS drifted
FROM d
"""

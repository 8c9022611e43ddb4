"""Reference SQL (DuckDB dialect) restating report, explanation and run-log jobs."""

from txnscore.operators.features_sql import CLEAN_CTE

CUSTOMER_STATS_SQL = "WITH " + CLEAN_CTE + r"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS TransactionCount, round(coalesce(sum(amount), 0.0), 2) AS TotalAmount,
  round(avg(amount), 2) AS AvgAmount, round(stddev_samp(amount), 2) AS StdAmount,
  round(coalesce(sum(value), 0.0), 2) AS TotalValue
FROM clean GROUP BY customer_id
"""

CATEGORY_PREFERENCE_SQL = "WITH " + CLEAN_CTE + r"""
, c AS (SELECT customer_id, product_category, count(*) AS n FROM clean WHERE product_category IS NOT NULL GROUP BY ALL),
b AS (SELECT customer_id, arg_min(product_category, (-n, product_category)) AS fav, max(n) AS n FROM c GROUP BY 1)
SELECT a.customer_id, b.fav AS favourite_category, CAST(coalesce(b.n, 0) AS BIGINT) AS category_rows
FROM (SELECT DISTINCT customer_id FROM clean) a LEFT JOIN b USING (customer_id)
"""

DIVERSITY_FEATURES_SQL = "WITH " + CLEAN_CTE + r"""
SELECT customer_id, CAST(count(DISTINCT product_category) AS BIGINT) AS Behavior_ProductCategory_nunique,
  CAST(count(DISTINCT provider_id) AS BIGINT) AS Behavior_ProviderId_nunique,
  CAST(count(DISTINCT channel_id) AS BIGINT) AS Behavior_ChannelId_nunique
FROM clean GROUP BY customer_id
"""

RFM_NET_SQL = "WITH " + CLEAN_CTE + r"""
SELECT customer_id, CAST(floor((epoch_us((SELECT max(event_time) FROM clean)) - epoch_us(max(event_time)))
    / 86400000000.0) AS BIGINT) AS Recency,
  CAST(count(*) AS BIGINT) AS Frequency, coalesce(sum(amount), 0.0) AS Monetary
FROM clean GROUP BY customer_id
"""

SHAP_IMPORTANCE_SQL = r"""
WITH a AS (SELECT DISTINCT ON (run_id, customer_id, feature) * FROM feature_attributions),
m AS (SELECT run_id, feature, avg(abs(shap_value)) AS mean_abs_shap FROM a GROUP BY 1, 2)
SELECT run_id, feature, mean_abs_shap,
  CASE WHEN sum(mean_abs_shap) OVER (PARTITION BY run_id) <> 0
       THEN 100 * mean_abs_shap / sum(mean_abs_shap) OVER (PARTITION BY run_id) END AS importance_pct,
  CAST(row_number() OVER (PARTITION BY run_id ORDER BY mean_abs_shap DESC, feature) AS INT) AS rank
FROM m
"""

SHAP_WATERFALL_SQL = r"""
WITH a AS (SELECT DISTINCT ON (run_id, customer_id, feature) * FROM feature_attributions)
SELECT run_id, customer_id,
  CAST(row_number() OVER (PARTITION BY run_id, customer_id ORDER BY abs(shap_value) DESC, feature) AS INT) AS step,
  feature, shap_value,
  base_value + sum(shap_value) OVER (PARTITION BY run_id, customer_id ORDER BY abs(shap_value) DESC, feature
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative,
  sum(shap_value) OVER (PARTITION BY run_id, customer_id) AS net_effect
FROM a
"""

REASON_CODES_SQL = r"""
WITH a AS (SELECT DISTINCT ON (run_id, customer_id, feature) * FROM feature_attributions),
p AS (
  SELECT run_id, customer_id, max(CASE WHEN isnan(risk_probability) THEN NULL ELSE risk_probability END) AS probability
  FROM (SELECT DISTINCT ON (score_id) * FROM risk_scores WHERE split = 'test') GROUP BY 1, 2
),
d AS (
  -- arg_min skips NULL values, so whole rows are picked as structs
  SELECT run_id, customer_id,
    arg_min({'f': feature, 's': shap_value, 'v': feature_value}, (-shap_value, feature))
      FILTER (WHERE shap_value > 0) AS dr,
    arg_min({'f': feature, 's': shap_value, 'v': feature_value}, (shap_value, feature))
      FILTER (WHERE shap_value < 0) AS mi
  FROM a GROUP BY 1, 2
)
SELECT d.run_id, d.customer_id, p.probability, dr.f AS driver, dr.s AS driver_shap, dr.v AS driver_value,
  mi.f AS mitigator, mi.s AS mitigator_shap, mi.v AS mitigator_value,
  CASE WHEN p.probability < 0.6 THEN 'Consider approving with monitoring'
       WHEN p.probability IS NOT NULL THEN 'Review additional documentation before approval' END AS recommendation
FROM d LEFT JOIN p USING (run_id, customer_id)
"""

LATEST_MODEL_RUN_SQL = r"""
SELECT run_name, arg_max(run_id, (started_at, run_id)) AS run_id, max(started_at) AS started_at,
  arg_max(metrics, (started_at, run_id)) AS metrics,
  CAST(len(arg_max(feature_list, (started_at, run_id))) AS INT) AS feature_count,
  arg_max(feature_list, (started_at, run_id)) AS feature_list
FROM experiment_runs WHERE status = 'FINISHED' GROUP BY run_name
"""

CUMULATIVE_IMPACT_SQL = r"""
WITH s AS (
  SELECT DISTINCT ON (score_id) *, CAST(timezone('UTC', scored_at) AS DATE) AS d FROM risk_scores
  WHERE split = 'live' AND risk_probability IS NOT NULL AND NOT isnan(risk_probability)
    AND risk_probability BETWEEN 0 AND 1
), e AS (SELECT max(d) AS e FROM s),
days AS (SELECT CAST(e - INTERVAL (29 - range) DAY AS DATE) AS date FROM e, range(30)),
a AS (
  SELECT days.date, count_if(s.risk_probability < 0.6) AS approvals,
    coalesce(sum(CASE WHEN s.risk_probability < 0.6 THEN 1000 * s.risk_probability END), 0.0) AS exposure
  FROM days LEFT JOIN s ON s.d = days.date GROUP BY days.date
)
SELECT date, CAST(approvals AS BIGINT) AS approvals, exposure, approvals * 250.0 AS profit, 0.7 * exposure AS prevented,
  sum(approvals * 250.0) OVER (ORDER BY date) AS cumulative_profit,
  sum(0.7 * exposure) OVER (ORDER BY date) AS cumulative_prevented
FROM a
"""

CURRENT_RISK_SCORES_SQL = r"""
WITH b AS (
  SELECT customer_id, arg_max({'score_id': score_id, 'run_id': run_id, 'scored_at': scored_at,
                               'p': risk_probability, 'inc': monthly_income}, (scored_at, score_id)) AS r
  FROM risk_scores WHERE split = 'live' GROUP BY customer_id
)
SELECT customer_id, r.score_id AS score_id, r.run_id AS run_id, r.scored_at AS scored_at,
  r.p AS risk_probability, r.inc AS monthly_income
FROM b
"""

SHAP_DISTRIBUTION_SQL = r"""
WITH a AS (SELECT DISTINCT ON (run_id, customer_id, feature) * FROM feature_attributions),
m AS (SELECT run_id, feature, quantile_cont(feature_value, 0.5) AS med FROM a GROUP BY 1, 2),
b AS (
  SELECT a.*, CASE WHEN feature_value IS NULL THEN 'missing' WHEN feature_value <= med THEN 'low' ELSE 'high' END AS bucket
  FROM a JOIN m USING (run_id, feature)
)
SELECT run_id, feature, bucket, CAST(count(*) AS BIGINT) AS customers, min(shap_value) AS min,
  quantile_cont(shap_value, 0.25) AS q25, quantile_cont(shap_value, 0.5) AS median,
  quantile_cont(shap_value, 0.75) AS q75, max(shap_value) AS max
FROM b GROUP BY 1, 2, 3
"""

AUDIT_DECISIONS_SQL = r"""
WITH s AS (
  SELECT CASE WHEN isnan(risk_probability) THEN NULL ELSE risk_probability END AS p,
    CASE WHEN monthly_income <> 0 THEN monthly_income END AS inc FROM risk_scores
), t AS (
  SELECT p, CASE WHEN p IS NULL THEN NULL WHEN inc IS NOT NULL THEN least(2000 * (1 - p), 6 * inc)
                 ELSE 2000 * (1 - p) END AS a,
    CASE WHEN p IS NOT NULL THEN least(greatest(floor(24 * (1 - p)), 6), 60) END AS m,
    CASE WHEN p < 0.2 THEN 8.0 WHEN p < 0.5 THEN 12.0 WHEN p IS NOT NULL THEN 18.0 END AS rate
  FROM s
), d AS (
  SELECT p, round(1 - p, 4) AS conf,
    CASE WHEN p IS NOT NULL THEN round_even(least(greatest(600 + 20 / ln(2) * ln((1 - least(greatest(p, 1e-10), 1 - 1e-10))
         / least(greatest(p, 1e-10), 1 - 1e-10) / 50), 300), 850), 0) END AS score,
    round(a, 2) AS amount, round(a * (rate / 1200) * pow(1 + rate / 1200, m) / (pow(1 + rate / 1200, m) - 1), 2) AS pay,
    rate,
    CASE WHEN p < 0.2 THEN 'LOW RISK' WHEN p < 0.4 THEN 'MEDIUM-LOW RISK' WHEN p < 0.6 THEN 'MEDIUM RISK'
         WHEN p < 0.8 THEN 'MEDIUM-HIGH RISK' WHEN p IS NOT NULL THEN 'HIGH RISK' END AS cat,
    CASE WHEN p < 0.5 THEN 'APPROVE' WHEN p IS NOT NULL THEN 'REVIEW' END AS dec
  FROM t
)
SELECT * FROM (VALUES
  ('probability_range', (SELECT count(p) FROM d), (SELECT count_if(p < 0 OR p > 1) FROM d)),
  ('confidence_range', (SELECT count(conf) FROM d), (SELECT count_if(conf < 0 OR conf > 1) FROM d)),
  ('score_range', (SELECT count(score) FROM d), (SELECT count_if(score < 300 OR score > 850) FROM d)),
  ('amount_nonnegative', (SELECT count(amount) FROM d), (SELECT count_if(amount < 0) FROM d)),
  ('payment_nonnegative', (SELECT count(pay) FROM d), (SELECT count_if(pay < 0) FROM d)),
  ('rate_range', (SELECT count(rate) FROM d), (SELECT count_if(rate < 0 OR rate > 100) FROM d)),
  ('category_known', (SELECT count(cat) FROM d), 0),
  ('decision_known', (SELECT count(dec) FROM d), 0)
) t(rule, rows_checked, violations)
"""

PORTFOLIO_CTE = CLEAN_CTE + r"""
, rfm AS (
  SELECT customer_id,
    CASE WHEN max(event_time) IS NULL THEN NULL ELSE greatest(CAST(floor(
      (epoch_us(TIMESTAMP '2025-12-31 00:00:00') - epoch_us(max(event_time))) / 86400000000.0) AS BIGINT), 0) END AS Recency,
    count(*) AS Frequency, greatest(coalesce(sum(value), 0.0), 0.01) AS Monetary,
    coalesce(sum(amount), 0.0) AS TotalTransactionAmount
  FROM clean GROUP BY customer_id
), scored AS (
  SELECT *, CASE WHEN Recency IS NULL THEN NULL ELSE
      0.4 * least(greatest(Recency, 1), 90) / 90 + 0.3 * (1 - least(greatest(Frequency, 1), 30) / 30)
      + 0.3 * (1 - least(greatest(Monetary, 10), 10000) / 10000) END AS risk_score
  FROM rfm
), portfolio AS (
  SELECT *, CASE WHEN risk_score < 0.3 THEN 'Low Risk' WHEN risk_score < 0.6 THEN 'Medium Risk'
                 WHEN risk_score IS NOT NULL THEN 'High Risk' END AS risk_category
  FROM scored
)
"""

PORTFOLIO_KPIS_SQL = "WITH " + PORTFOLIO_CTE + r"""
SELECT CAST(count(*) AS BIGINT) AS total_customers,
  CAST(count_if(risk_category = 'High Risk') AS BIGINT) AS high_risk_count,
  100.0 * count_if(risk_category = 'High Risk') / count(*) AS high_risk_pct,
  avg(risk_score) AS avg_risk_score, sum(TotalTransactionAmount) AS total_volume
FROM portfolio
"""

RISK_DISTRIBUTION_SQL = "WITH " + PORTFOLIO_CTE + r"""
SELECT risk_category, CAST(count(*) AS BIGINT) AS customers,
  100.0 * count(*) / (SELECT count(*) FROM portfolio) AS share
FROM portfolio GROUP BY risk_category
"""

SEGMENT_PROFILE_SQL = "WITH " + PORTFOLIO_CTE + r"""
SELECT risk_category, CAST(count(*) AS BIGINT) AS customers, avg(Recency) AS Recency_mean,
  avg(Frequency) AS Frequency_mean, avg(Monetary) AS Monetary_mean
FROM portfolio WHERE risk_category IS NOT NULL GROUP BY risk_category
"""

SEGMENT_TRENDS_SQL = "WITH " + PORTFOLIO_CTE + r"""
, l AS (
  SELECT risk_category, 'Frequency' AS x, CAST(Frequency AS DOUBLE) AS xv, Monetary AS y FROM portfolio
  WHERE risk_category IS NOT NULL UNION ALL
  SELECT risk_category, 'Recency', CAST(Recency AS DOUBLE), Monetary FROM portfolio WHERE risk_category IS NOT NULL
), s AS (
  SELECT risk_category, x, count(xv) AS points, regr_count(y, xv) AS n, regr_sxx(y, xv) AS sxx,
    regr_syy(y, xv) AS syy, regr_sxy(y, xv) AS sxy, regr_avgx(y, xv) AS ax, regr_avgy(y, xv) AS ay
  FROM l GROUP BY 1, 2
)
SELECT risk_category, x, CAST(points AS BIGINT) AS points,
  CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
  CASE WHEN n >= 2 AND sxx > 0 THEN ay - sxy / sxx * ax END AS intercept,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM s
"""

CALENDAR_COLUMNS_SQL = "WITH " + CLEAN_CTE + r"""
SELECT transaction_id, customer_id, event_time, CAST(hour(event_time) AS INT) AS hour,
  CAST(day(event_time) AS INT) AS day, CAST(month(event_time) AS INT) AS month,
  CAST(year(event_time) AS INT) AS year, CAST(isodow(event_time) - 1 AS INT) AS weekday,
  CAST(week(event_time) AS INT) AS week, CAST(event_time AS DATE) AS date
FROM clean
"""

VOLUME_BY_HOUR_SQL = "WITH " + CLEAN_CTE + r"""
SELECT CAST(hour(event_time) AS INT) AS hour, CAST(count(*) AS BIGINT) AS transactions
FROM clean WHERE event_time IS NOT NULL GROUP BY 1
"""

VOLUME_BY_DAY_SQL = "WITH " + CLEAN_CTE + r"""
SELECT CAST(day(event_time) AS INT) AS day, CAST(count(*) AS BIGINT) AS transactions
FROM clean WHERE event_time IS NOT NULL GROUP BY 1
"""

FRAUD_BY_HOUR_SQL = "WITH " + CLEAN_CTE + r"""
SELECT CAST(hour(event_time) AS INT) AS hour, CAST(count(*) AS BIGINT) AS fraud_count
FROM clean WHERE event_time IS NOT NULL AND fraud_result = 1 GROUP BY 1
"""

HEURISTIC_RISK_SQL = "WITH " + PORTFOLIO_CTE + r"""
SELECT customer_id, Recency, CAST(Frequency AS BIGINT) AS Frequency, Monetary, risk_score FROM scored
"""

DRIVER_FLAGS_SQL = "WITH " + PORTFOLIO_CTE + r"""
SELECT customer_id,
  CASE WHEN Recency IS NULL THEN NULL WHEN Recency < 30 THEN 'good' WHEN Recency < 60 THEN 'warning' ELSE 'bad' END AS recency_flag,
  CASE WHEN Frequency > 10 THEN 'good' WHEN Frequency > 5 THEN 'warning' ELSE 'bad' END AS frequency_flag,
  CASE WHEN Monetary > 500 THEN 'good' WHEN Monetary > 200 THEN 'warning' ELSE 'bad' END AS monetary_flag
FROM rfm
"""

BATCH_SUMMARY_SQL = r"""
WITH s AS (
  SELECT DISTINCT ON (score_id) risk_probability AS p FROM risk_scores
  WHERE split = 'live' AND risk_probability IS NOT NULL AND NOT isnan(risk_probability)
)
SELECT CAST(count(*) AS BIGINT) AS total_customers, CAST(count_if(p >= 0.5) AS BIGINT) AS high_risk_count,
  avg(round_even(least(greatest(600 + 20 / ln(2) * ln((1 - least(greatest(p, 1e-10), 1 - 1e-10))
      / least(greatest(p, 1e-10), 1 - 1e-10) / 50), 300), 850), 0)) AS avg_credit_score
FROM s
"""

PORTFOLIO_ROI_SQL = r"""
SELECT scenario_id, scenario_name, loan_volume * avg_loan_size AS total_loans,
  loan_volume * avg_loan_size * interest_rate AS revenue,
  loan_volume * avg_loan_size * (interest_rate - default_rate) AS profit_without,
  loan_volume * avg_loan_size * interest_rate
    - (loan_volume * avg_loan_size * default_rate - loan_volume * avg_loan_size * default_rate * 0.8 * model_accuracy) AS profit_with,
  loan_volume * avg_loan_size * default_rate * 0.8 * model_accuracy AS prevented,
  CASE WHEN loan_volume * avg_loan_size * (interest_rate - default_rate) <> 0 THEN
    100.0 * (loan_volume * avg_loan_size * default_rate * 0.8 * model_accuracy)
      / (loan_volume * avg_loan_size * interest_rate - loan_volume * avg_loan_size * default_rate) END AS improvement_pct
FROM roi_scenarios
"""

TARGET_ENCODE_SQL = "WITH " + CLEAN_CTE + r"""
, l AS (
  SELECT unnest(['product_category', 'provider_id', 'channel_id']) AS column_name,
         unnest([coalesce(product_category, 'missing'), coalesce(provider_id, 'missing'),
                 coalesce(channel_id, 'missing')]) AS category, fraud_result FROM clean
), g AS (SELECT column_name, category, count(*) AS n, avg(fraud_result) AS m FROM l GROUP BY 1, 2),
p AS (SELECT avg(fraud_result) AS prior FROM clean)
SELECT column_name, category, CAST(n AS BIGINT) AS n, m AS category_mean,
  1 / (1 + exp(-(n - 20) / 10.0)) AS weight,
  1 / (1 + exp(-(n - 20) / 10.0)) * m + (1 - 1 / (1 + exp(-(n - 20) / 10.0))) * prior AS encoding
FROM g, p
"""

STANDARDIZE_SQL = "WITH " + PORTFOLIO_CTE + r"""
, lg AS (SELECT customer_id, ln(1 + Recency) AS r, ln(1 + Frequency) AS f, ln(1 + Monetary) AS m FROM rfm),
st AS (SELECT avg(r) AS ar, stddev_pop(r) AS sr, avg(f) AS af, stddev_pop(f) AS sf, avg(m) AS am,
              stddev_pop(m) AS sm FROM lg)
SELECT customer_id,
  CASE WHEN r IS NULL THEN NULL WHEN sr > 0 THEN (r - ar) / sr ELSE 0.0 END AS Recency_log_z,
  CASE WHEN f IS NULL THEN NULL WHEN sf > 0 THEN (f - af) / sf ELSE 0.0 END AS Frequency_log_z,
  CASE WHEN m IS NULL THEN NULL WHEN sm > 0 THEN (m - am) / sm ELSE 0.0 END AS Monetary_log_z
FROM lg, st
"""

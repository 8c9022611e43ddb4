"""Reference SQL (DuckDB dialect) restating the feature jobs; tests compare the two.

Each query reads the raw tables registered as views under their own names. CLEAN_CTE
restates the parsing rules of the transaction cleaner.
"""

# Parsing of the raw feed: event time to zone-less UTC, amount text to a double.
CLEAN_CTE = r"""
typed AS (
  SELECT t.* EXCLUDE (amount, transaction_start_time),
    CASE
      WHEN regexp_full_match(transaction_start_time,
           '(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})')
      THEN TRY_CAST(regexp_extract(transaction_start_time, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                    regexp_extract(transaction_start_time, 'T(\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1)
                    AS TIMESTAMP)
           - CASE WHEN right(transaction_start_time, 1) = 'Z' THEN INTERVAL 0 MINUTE
                  ELSE to_minutes(CAST((CASE WHEN substr(right(transaction_start_time, 6), 1, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(right(transaction_start_time, 5), 1, 2) AS INT) * 60
                           + CAST(substr(right(transaction_start_time, 5), 4, 2) AS INT)) AS BIGINT)) END
      WHEN regexp_full_match(transaction_start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      THEN TRY_CAST(transaction_start_time AS TIMESTAMP)
    END AS event_time,
    CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amount
  FROM transactions t
),
clean AS (SELECT * FROM typed WHERE customer_id IS NOT NULL)
"""

RFM_SQL = "WITH " + CLEAN_CTE + r"""
, agg AS (
  SELECT customer_id, max(event_time) AS last_time, count(*) AS n, sum(value) AS vs
  FROM clean GROUP BY customer_id
), fin AS (
  SELECT customer_id,
    CASE WHEN last_time IS NULL THEN NULL ELSE greatest(CAST(floor(
      (epoch_us(TIMESTAMP '2025-12-31 00:00:00') - epoch_us(last_time)) / 86400000000.0) AS BIGINT), 0) END AS Recency,
    CAST(greatest(n, 1) AS BIGINT) AS Frequency,
    greatest(coalesce(vs, 0.0), 0.01) AS Monetary
  FROM agg
)
SELECT customer_id, Recency, Frequency, Monetary, ln(1 + Recency) AS Recency_log,
       ln(1 + Frequency) AS Frequency_log, ln(1 + Monetary) AS Monetary_log
FROM fin
"""

AMOUNT_FEATURES_SQL = "WITH " + CLEAN_CTE + r"""
, agg AS (
  SELECT customer_id, coalesce(sum(amount), 0.0) AS Amount_sum, avg(amount) AS Amount_mean,
    stddev_samp(amount) AS Amount_std, min(amount) AS Amount_min, max(amount) AS Amount_max,
    CAST(count(amount) AS BIGINT) AS Amount_count, coalesce(sum(value), 0.0) AS Value_sum,
    avg(value) AS Value_mean, stddev_samp(value) AS Value_std
  FROM clean GROUP BY customer_id
), med AS (
  SELECT quantile_cont(Amount_mean, 0.5) AS m_mean, quantile_cont(Amount_std, 0.5) AS m_std,
         quantile_cont(Amount_min, 0.5) AS m_min, quantile_cont(Amount_max, 0.5) AS m_max,
         quantile_cont(Value_mean, 0.5) AS v_mean, quantile_cont(Value_std, 0.5) AS v_std
  FROM agg
)
SELECT customer_id, Amount_sum, coalesce(Amount_mean, m_mean) AS Amount_mean,
  coalesce(Amount_std, m_std) AS Amount_std, coalesce(Amount_min, m_min) AS Amount_min,
  coalesce(Amount_max, m_max) AS Amount_max, Amount_count, Value_sum,
  coalesce(Value_mean, v_mean) AS Value_mean, coalesce(Value_std, v_std) AS Value_std
FROM agg, med
"""

GAP_FEATURES_SQL = "WITH " + CLEAN_CTE + r"""
, g AS (
  SELECT customer_id,
    (epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time))) / 3600000000.0 AS gap
  FROM clean WHERE event_time IS NOT NULL
)
SELECT c.customer_id, avg(gap) AS Behavior_TimeSinceLast_mean, stddev_samp(gap) AS Behavior_TimeSinceLast_std,
  min(gap) AS Behavior_TimeSinceLast_min, max(gap) AS Behavior_TimeSinceLast_max
FROM (SELECT DISTINCT customer_id FROM clean) c LEFT JOIN g USING (customer_id)
GROUP BY c.customer_id
"""

TEMPORAL_FEATURES_SQL = "WITH " + CLEAN_CTE + r"""
, h AS (SELECT customer_id, hour(event_time) AS hr, isodow(event_time) - 1 AS dow FROM clean),
modes AS (
  SELECT customer_id, min(hr) AS mode_hr FROM (
    SELECT customer_id, hr, count(*) AS c, max(count(*)) OVER (PARTITION BY customer_id) AS mc
    FROM h WHERE hr IS NOT NULL GROUP BY customer_id, hr) WHERE c = mc GROUP BY customer_id
)
SELECT customer_id, avg(hr) AS TransactionHour_mean, stddev_samp(hr) AS TransactionHour_std,
  CAST(coalesce(any_value(mode_hr), 12) AS INT) AS TransactionHour_mode,
  avg(dow) AS TransactionDayOfWeek_mean, stddev_samp(dow) AS TransactionDayOfWeek_std
FROM h LEFT JOIN modes USING (customer_id) GROUP BY customer_id
"""

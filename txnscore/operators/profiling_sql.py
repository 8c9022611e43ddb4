"""Reference SQL (DuckDB dialect) restating some profiling jobs; tests compare the two."""

from txnscore.operators.features_sql import CLEAN_CTE

NUMERIC_SUMMARY_SQL = "WITH " + CLEAN_CTE + r"""
, l AS (
  SELECT 'amount' AS column_name, amount AS x FROM typed UNION ALL
  SELECT 'value', value FROM typed UNION ALL
  SELECT 'pricing_strategy', pricing_strategy FROM typed UNION ALL
  SELECT 'country_code', country_code FROM typed UNION ALL
  SELECT 'fraud_result', fraud_result FROM typed
), v AS (SELECT * FROM l WHERE x IS NOT NULL AND NOT isnan(x))
SELECT column_name, CAST(count(x) AS BIGINT) AS count, round(avg(x), 2) AS mean,
  round(stddev_samp(x), 2) AS std, round(min(x), 2) AS min, round(quantile_cont(x, 0.25), 2) AS q25,
  round(quantile_cont(x, 0.5), 2) AS median, round(quantile_cont(x, 0.75), 2) AS q75,
  round(max(x), 2) AS max,
  round(CASE WHEN count(x) >= 3 AND stddev_pop(x) > 0 THEN skewness(x) END, 2) AS skewness,
  round(CASE WHEN count(x) >= 4 AND stddev_pop(x) > 0 THEN kurtosis(x) END, 2) AS kurtosis
FROM v GROUP BY column_name
"""

IQR_OUTLIERS_SQL = "WITH " + CLEAN_CTE + r"""
, l AS (
  SELECT 'amount' AS column_name, amount AS x, fraud_result FROM typed UNION ALL
  SELECT 'value', value, fraud_result FROM typed
), f AS (
  SELECT column_name, quantile_cont(x, 0.25) - 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) AS lo,
         quantile_cont(x, 0.75) + 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) AS hi
  FROM l WHERE x IS NOT NULL GROUP BY column_name
), o AS (
  SELECT l.column_name, lo, hi, count_if(x < lo OR x > hi) AS outliers,
    min(CASE WHEN x < lo OR x > hi THEN x END) AS mn, max(CASE WHEN x < lo OR x > hi THEN x END) AS mx,
    count_if((x < lo OR x > hi) AND fraud_result = 1) AS fo
  FROM l JOIN f USING (column_name) GROUP BY l.column_name, lo, hi
)
SELECT column_name, lo AS lower_fence, hi AS upper_fence, CAST(outliers AS BIGINT) AS outliers,
  100.0 * outliers / (SELECT count(*) FROM transactions) AS pct, mn AS min, mx AS max,
  CAST(fo AS BIGINT) AS fraud_outliers, CASE WHEN outliers > 0 THEN fo / outliers END AS fraud_share
FROM o
"""

FRAUD_BY_AMOUNT_QUINTILE_SQL = "WITH " + CLEAN_CTE + r"""
, r AS (SELECT * FROM clean WHERE amount IS NOT NULL),
e AS (SELECT DISTINCT unnest([quantile_cont(amount, 0.2), quantile_cont(amount, 0.4),
                              quantile_cont(amount, 0.6), quantile_cont(amount, 0.8)]) AS edge FROM r),
b AS (SELECT r.*, (SELECT count(*) FROM e WHERE e.edge < r.amount) AS quintile FROM r)
SELECT CAST(quintile AS INT) AS quintile, CAST(count(*) AS BIGINT) AS rows,
  CAST(count_if(fraud_result = 1) AS BIGINT) AS fraud_count, count_if(fraud_result = 1) / count(*) AS fraud_rate,
  min(amount) AS lower, max(amount) AS upper
FROM b GROUP BY quintile
"""

MISSING_VALUES_SQL = r"""
WITH l AS (
  SELECT unnest(['transaction_id', 'batch_id', 'account_id', 'customer_id', 'currency_code', 'country_code',
                 'provider_id', 'product_id', 'product_category', 'channel_id', 'amount', 'value',
                 'transaction_start_time', 'pricing_strategy', 'fraud_result', 'ingested_at']) AS column_name,
         unnest([count(*) - count(transaction_id), count(*) - count(batch_id), count(*) - count(account_id),
                 count(*) - count(customer_id), count(*) - count(currency_code), count(*) - count(country_code),
                 count(*) - count(provider_id), count(*) - count(product_id), count(*) - count(product_category),
                 count(*) - count(channel_id), count(*) - count(amount), count(*) - count(value),
                 count(*) - count(transaction_start_time), count(*) - count(pricing_strategy),
                 count(*) - count(fraud_result), count(*) - count(ingested_at)]) AS null_count,
         count(*) AS n
  FROM transactions
)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, 100.0 * null_count / n AS null_pct,
  100.0 * null_count / n > 5 AS above_line
FROM l WHERE null_count > 0
"""

TOP_CUSTOMERS_SQL = r"""
WITH c AS (SELECT customer_id, count(*) AS n FROM transactions WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, customer_id) AS INT) AS rank, customer_id,
  CAST(n AS BIGINT) AS TransactionCount
FROM c ORDER BY n DESC, customer_id LIMIT 10
"""

DUPLICATE_AUDIT_SQL = r"""
SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - (SELECT count(DISTINCT transaction_id) FROM transactions) AS BIGINT) AS repeated_ids,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS BIGINT) AS repeated_rows,
  count(*) = (SELECT count(DISTINCT transaction_id) FROM transactions) AS id_unique
FROM transactions
"""

CATEGORY_FREQUENCIES_SQL = r"""
WITH l AS (
  SELECT unnest(['customer_id', 'currency_code', 'provider_id', 'product_id', 'product_category',
                 'channel_id', 'amount', 'transaction_start_time']) AS column_name,
         unnest([customer_id, currency_code, provider_id, product_id, product_category,
                 channel_id, amount, transaction_start_time]) AS value
  FROM transactions
), c AS (SELECT column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY ALL),
small AS (SELECT column_name FROM c GROUP BY column_name HAVING count(*) <= 10)
SELECT column_name, value, CAST(n AS BIGINT) AS count, 100.0 * n / (SELECT count(*) FROM transactions) AS pct
FROM c WHERE column_name IN (SELECT column_name FROM small)
"""

TOP_CATEGORIES_SQL = r"""
WITH l AS (
  SELECT unnest(['customer_id', 'currency_code', 'provider_id', 'product_id', 'product_category',
                 'channel_id', 'amount', 'transaction_start_time']) AS column_name,
         unnest([customer_id, currency_code, provider_id, product_id, product_category,
                 channel_id, amount, transaction_start_time]) AS value
  FROM transactions
), c AS (SELECT column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk,
             count(*) OVER (PARTITION BY column_name) AS d FROM c)
SELECT column_name, CAST(rk AS INT) AS rank, value, CAST(n AS BIGINT) AS count, CAST(d AS BIGINT) AS distinct_values
FROM r WHERE rk <= 10
"""

ZSCORE_OUTLIERS_SQL = "WITH " + CLEAN_CTE + r"""
, l AS (
  SELECT 'amount' AS column_name, amount AS x FROM typed UNION ALL
  SELECT 'value', value FROM typed UNION ALL
  SELECT 'pricing_strategy', pricing_strategy FROM typed UNION ALL
  SELECT 'country_code', country_code FROM typed UNION ALL
  SELECT 'fraud_result', fraud_result FROM typed
), v AS (SELECT * FROM l WHERE x IS NOT NULL AND NOT isnan(x)),
s AS (SELECT column_name, avg(x) AS m, stddev_pop(x) AS sd FROM v GROUP BY 1)
SELECT v.column_name, CAST(count_if(sd > 0 AND abs(x - m) / sd > 3) AS BIGINT) AS outliers,
  100.0 * count_if(sd > 0 AND abs(x - m) / sd > 3) / count(*) AS pct
FROM v JOIN s USING (column_name) GROUP BY v.column_name
"""

PLACEHOLDER_SCAN_SQL = r"""
WITH t AS (
  SELECT unnest(['customer_id', 'currency_code', 'provider_id', 'product_id', 'product_category',
                 'channel_id', 'amount', 'transaction_start_time']) AS column_name,
         unnest([customer_id, currency_code, provider_id, product_id, product_category,
                 channel_id, amount, transaction_start_time]) AS v
  FROM transactions
), tc AS (
  SELECT column_name, p AS placeholder, count(*) AS n
  FROM t, (SELECT unnest(['', 'NA', 'N/A', 'null', 'NULL', 'NaN', '?']) AS p) ps
  WHERE v = p GROUP BY ALL
), n AS (
  SELECT unnest(['transaction_id', 'batch_id', 'account_id', 'country_code', 'value', 'pricing_strategy',
                 'fraud_result']) AS column_name,
         unnest([CAST(transaction_id AS DOUBLE), CAST(batch_id AS DOUBLE), CAST(account_id AS DOUBLE),
                 CAST(country_code AS DOUBLE), value, CAST(pricing_strategy AS DOUBLE),
                 CAST(fraud_result AS DOUBLE)]) AS v
  FROM transactions
), nc AS (
  SELECT column_name, CAST(CAST(p AS INT) AS VARCHAR) AS placeholder, count(*) AS n
  FROM n, (SELECT unnest([-999.0, -1.0, 0.0]) AS p) ps WHERE v = p GROUP BY ALL
)
SELECT column_name, placeholder, CAST(n AS BIGINT) AS count, 100.0 * n / (SELECT count(*) FROM transactions) AS pct
FROM (SELECT * FROM tc UNION ALL SELECT * FROM nc)
"""

TIME_COVERAGE_SQL = "WITH " + CLEAN_CTE + r"""
SELECT min(event_time) AS first_time, max(event_time) AS last_time,
  CAST(count(DISTINCT CAST(event_time AS DATE)) AS BIGINT) AS dates,
  CAST(min(hour(event_time)) AS INT) AS min_hour, CAST(max(hour(event_time)) AS INT) AS max_hour
FROM clean WHERE event_time IS NOT NULL
"""

MONTHLY_ACTIVITY_SQL = "WITH " + CLEAN_CTE + r"""
SELECT CAST(year(event_time) AS INT) AS year, CAST(month(event_time) AS INT) AS month,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers, CAST(count(*) AS BIGINT) AS transactions,
  coalesce(sum(amount), 0.0) AS volume
FROM clean WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

FRAUD_BY_CATEGORY_SQL = "WITH " + CLEAN_CTE + r"""
, c AS (
  SELECT product_category, count(*) AS t, count_if(fraud_result = 1) AS f FROM clean
  WHERE product_category IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY f / t DESC, t DESC, product_category) AS INT) AS rank, product_category,
  CAST(t AS BIGINT) AS TotalTransactions, f / t AS FraudRate, CAST(f AS BIGINT) AS FraudCount
FROM c ORDER BY f / t DESC, t DESC, product_category LIMIT 10
"""

BOX_STATISTICS_SQL = "WITH " + CLEAN_CTE + r"""
, l AS (
  SELECT 'amount' AS column_name, amount AS x, fraud_result FROM typed UNION ALL
  SELECT 'value', value, fraud_result FROM typed
), g AS (
  SELECT column_name, 'all' AS grp, x FROM l WHERE x IS NOT NULL UNION ALL
  SELECT column_name, CAST(fraud_result AS VARCHAR), x FROM l WHERE x IS NOT NULL AND fraud_result IS NOT NULL
), q AS (
  SELECT column_name, grp, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3, avg(x) AS mean, quantile_cont(x, 0.99) AS p99 FROM g GROUP BY 1, 2
)
SELECT q.column_name, q.grp, q1, median, q3, mean,
  min(CASE WHEN x >= q1 - 1.5 * (q3 - q1) THEN x END) AS lower_whisker,
  max(CASE WHEN x <= q3 + 1.5 * (q3 - q1) THEN x END) AS upper_whisker, p99
FROM q JOIN g USING (column_name, grp) GROUP BY q.column_name, q.grp, q1, median, q3, mean, p99
"""

HISTOGRAMS_SQL = "WITH " + CLEAN_CTE + r"""
, rfm AS (
  SELECT customer_id,
    CASE WHEN max(event_time) IS NULL THEN NULL ELSE greatest(CAST(floor(
      (epoch_us(TIMESTAMP '2025-12-31 00:00:00') - epoch_us(max(event_time))) / 86400000000.0) AS BIGINT), 0) END AS Recency,
    count(*) AS Frequency, greatest(coalesce(sum(value), 0.0), 0.01) AS Monetary
  FROM clean GROUP BY customer_id
), s AS (
  SELECT 'amount' AS series, amount AS x FROM typed UNION ALL SELECT 'value', value FROM typed UNION ALL
  SELECT 'Recency', Recency FROM rfm UNION ALL SELECT 'Frequency', Frequency FROM rfm UNION ALL
  SELECT 'Monetary', Monetary FROM rfm
), v AS (SELECT * FROM s WHERE x IS NOT NULL),
st AS (SELECT series, min(x) AS mn, max(x) AS mx, avg(x) AS mean, quantile_cont(x, 0.5) AS median,
              (max(x) - min(x)) / 50 AS w FROM v GROUP BY 1),
b AS (SELECT series, CASE WHEN w > 0 THEN least(CAST(floor((x - mn) / w) AS INT), 49) ELSE 0 END AS bin
      FROM v JOIN st USING (series)),
c AS (SELECT series, bin, count(*) AS n FROM b GROUP BY 1, 2)
SELECT st.series, CAST(k.bin AS INT) AS bin, mn + k.bin * w AS lower, mn + k.bin * w + w AS upper,
  CAST(coalesce(c.n, 0) AS BIGINT) AS count, mean, median
FROM st CROSS JOIN (SELECT range AS bin FROM range(50)) k LEFT JOIN c ON c.series = st.series AND c.bin = k.bin
"""

CORRELATION_MATRIX_SQL = "WITH " + CLEAN_CTE + r"""
, t AS (SELECT CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, value,
               CAST(pricing_strategy AS DOUBLE) AS pricing_strategy, CAST(country_code AS DOUBLE) AS country_code,
               CAST(fraud_result AS DOUBLE) AS fraud_result FROM typed),
l AS (SELECT unnest(['amount', 'value', 'pricing_strategy', 'country_code', 'fraud_result']) AS c,
             unnest([amount, value, pricing_strategy, country_code, fraud_result]) AS x,
             row_number() OVER () AS rid FROM t),
keep AS (SELECT c FROM l WHERE x IS NOT NULL GROUP BY c HAVING stddev_pop(x) > 0),
p AS (
  SELECT a.c AS col_a, b.c AS col_b, count(*) AS n, regr_sxy(a.x, b.x) AS sxy, regr_sxx(a.x, b.x) AS sxx,
         regr_syy(a.x, b.x) AS syy
  FROM l a JOIN l b ON a.rid = b.rid
  WHERE a.x IS NOT NULL AND b.x IS NOT NULL AND a.c IN (SELECT c FROM keep) AND b.c IN (SELECT c FROM keep)
  GROUP BY 1, 2
)
SELECT col_a, col_b,
  CASE WHEN col_a = col_b THEN 1.0 WHEN n >= 2 AND sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END AS r,
  CAST(n AS BIGINT) AS pairs
FROM p
"""

IQR_OUTLIERS_BY_CLASS_SQL = "WITH " + CLEAN_CTE + r"""
, l AS (
  SELECT 'amount' AS column_name, amount AS x, fraud_result FROM typed UNION ALL
  SELECT 'value', value, fraud_result FROM typed
), v AS (SELECT * FROM l WHERE x IS NOT NULL AND fraud_result IS NOT NULL),
f AS (
  SELECT column_name, fraud_result,
    quantile_cont(x, 0.25) - 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) AS lo,
    quantile_cont(x, 0.75) + 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) AS hi
  FROM v GROUP BY 1, 2
)
SELECT v.column_name, CAST(v.fraud_result AS INT) AS fraud_result, lo AS lower_fence, hi AS upper_fence,
  CAST(count_if(x < lo OR x > hi) AS BIGINT) AS outliers, 100.0 * count_if(x < lo OR x > hi) / count(*) AS pct
FROM v JOIN f USING (column_name, fraud_result) GROUP BY v.column_name, v.fraud_result, lo, hi
"""

SKEW_CLASSES_SQL = "WITH " + CLEAN_CTE + r"""
, l AS (
  SELECT 'amount' AS column_name, amount AS x FROM typed UNION ALL
  SELECT 'value', value FROM typed UNION ALL
  SELECT 'pricing_strategy', pricing_strategy FROM typed UNION ALL
  SELECT 'country_code', country_code FROM typed UNION ALL
  SELECT 'fraud_result', fraud_result FROM typed
), s AS (
  SELECT column_name, CASE WHEN count(x) >= 3 AND stddev_pop(x) > 0 THEN skewness(x) END AS skewness
  FROM l WHERE x IS NOT NULL GROUP BY 1
)
SELECT column_name, skewness,
  CASE WHEN skewness IS NULL THEN NULL WHEN abs(skewness) > 1 THEN 'highly skewed'
       WHEN abs(skewness) > 0.5 THEN 'moderately skewed' ELSE 'approximately symmetric' END AS skew_class
FROM s
"""

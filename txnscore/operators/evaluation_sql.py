"""Reference SQL (DuckDB dialect) restating the evaluation jobs; tests compare the two."""

EVAL_ROWS_CTE = r"""
ev AS (
  SELECT DISTINCT ON (score_id) *, CAST(risk_probability >= 0.5 AS INT) AS prediction
  FROM risk_scores
  WHERE split IN ('train', 'validation', 'test') AND is_high_risk IS NOT NULL
    AND risk_probability IS NOT NULL AND NOT isnan(risk_probability)
)
"""

CLASSIFICATION_METRICS_SQL = "WITH " + EVAL_ROWS_CTE + r"""
, c AS (
  SELECT run_id, split, count(*) AS n,
    count_if(is_high_risk = 0 AND prediction = 0) AS tn, count_if(is_high_risk = 0 AND prediction = 1) AS fp,
    count_if(is_high_risk = 1 AND prediction = 0) AS fn, count_if(is_high_risk = 1 AND prediction = 1) AS tp
  FROM ev GROUP BY run_id, split
), m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS pr,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rc FROM c
)
SELECT run_id, split, (tp + tn) / n AS accuracy, pr AS precision, rc AS recall,
  CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1,
  CAST(n AS BIGINT) AS train_samples, CAST(tn AS BIGINT) AS true_negatives,
  CAST(fp AS BIGINT) AS false_positives, CAST(fn AS BIGINT) AS false_negatives,
  CAST(tp AS BIGINT) AS true_positives
FROM m
"""

ROC_AUC_SQL = "WITH " + EVAL_ROWS_CTE + r"""
, pairs AS (
  SELECT a.run_id, a.split,
    sum(CASE WHEN a.risk_probability > b.risk_probability THEN 1.0
             WHEN a.risk_probability = b.risk_probability THEN 0.5 ELSE 0 END) AS wins
  FROM ev a JOIN ev b ON a.run_id = b.run_id AND a.split = b.split
  WHERE a.is_high_risk = 1 AND b.is_high_risk = 0 GROUP BY a.run_id, a.split
), c AS (
  SELECT run_id, split, count_if(is_high_risk = 1) AS pos, count_if(is_high_risk = 0) AS neg
  FROM ev GROUP BY run_id, split
)
SELECT c.run_id, c.split, CASE WHEN pos > 0 AND neg > 0 THEN wins / (pos * neg) END AS auc,
  CAST(pos AS BIGINT) AS positives, CAST(neg AS BIGINT) AS negatives
FROM c LEFT JOIN pairs USING (run_id, split)
"""

CONFUSION_MATRIX_SQL = "WITH " + EVAL_ROWS_CTE + r"""
, g AS (SELECT DISTINCT run_id, split FROM ev), a AS (SELECT * FROM (VALUES (0), (1)) t(actual))
SELECT g.run_id, g.split, CAST(a.actual AS INT) AS actual,
  CAST(count_if(ev.prediction = 0) AS BIGINT) AS predicted_0,
  CAST(count_if(ev.prediction = 1) AS BIGINT) AS predicted_1
FROM g CROSS JOIN a LEFT JOIN ev ON ev.run_id = g.run_id AND ev.split = g.split AND ev.is_high_risk = a.actual
GROUP BY g.run_id, g.split, a.actual
"""

ROC_CURVE_SQL = "WITH " + EVAL_ROWS_CTE + r"""
, c AS (SELECT run_id, split, count_if(is_high_risk = 1) AS pos, count_if(is_high_risk = 0) AS neg
        FROM ev GROUP BY run_id, split HAVING pos > 0 AND neg > 0),
t AS (SELECT DISTINCT run_id, split, risk_probability AS threshold FROM ev)
SELECT t.run_id, t.split, t.threshold,
  (SELECT count(*) FROM ev WHERE ev.run_id = t.run_id AND ev.split = t.split AND ev.is_high_risk = 0
     AND ev.risk_probability >= t.threshold) / c.neg AS fpr,
  (SELECT count(*) FROM ev WHERE ev.run_id = t.run_id AND ev.split = t.split AND ev.is_high_risk = 1
     AND ev.risk_probability >= t.threshold) / c.pos AS tpr
FROM t JOIN c USING (run_id, split)
"""

THRESHOLD_SWEEP_SQL = "WITH " + EVAL_ROWS_CTE + r"""
, g AS (SELECT run_id, split, count_if(is_high_risk = 1) AS pos FROM ev GROUP BY run_id, split),
k AS (SELECT CAST(range AS INT) AS k, range / 49.0 AS threshold FROM range(50)),
x AS (
  SELECT g.run_id, g.split, k.k, k.threshold, g.pos,
    count(ev.score_id) AS pp, sum(CASE WHEN ev.is_high_risk = 1 THEN 1 ELSE 0 END) AS tp
  FROM g CROSS JOIN k LEFT JOIN ev ON ev.run_id = g.run_id AND ev.split = g.split
    AND ev.risk_probability >= k.threshold
  GROUP BY g.run_id, g.split, k.k, k.threshold, g.pos
)
SELECT run_id, split, k, threshold, CASE WHEN pp > 0 THEN tp / pp END AS precision,
  CASE WHEN pos > 0 THEN tp / pos END AS recall FROM x
"""

CLASS_BALANCE_SQL = r"""
WITH l AS (
  SELECT DISTINCT ON (score_id) * FROM risk_scores
  WHERE split IN ('train', 'validation', 'test') AND is_high_risk IS NOT NULL
), c AS (SELECT run_id, split, is_high_risk, count(*) AS rows FROM l GROUP BY ALL)
SELECT run_id, split, is_high_risk, CAST(rows AS BIGINT) AS rows,
  rows / sum(rows) OVER (PARTITION BY run_id, split) AS share FROM c
"""

BALANCED_WEIGHTS_SQL = r"""
WITH l AS (
  SELECT DISTINCT ON (score_id) * FROM risk_scores WHERE split = 'train' AND is_high_risk IS NOT NULL
), c AS (SELECT run_id, is_high_risk, count(*) AS rows FROM l GROUP BY ALL)
SELECT run_id, is_high_risk, CAST(rows AS BIGINT) AS rows,
  sum(rows) OVER (PARTITION BY run_id) / (count(*) OVER (PARTITION BY run_id) * rows) AS weight FROM c
"""

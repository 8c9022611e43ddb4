"""Jobs against their DuckDB restatements at sf0.01."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from txnscore.operators import decisions_sql, evaluation_sql, profiling_sql, reports_sql
from txnscore.plans import encoding, explanations, labels, profiling, scores, transactions

CASES = [
    (scores.credit_scores, decisions_sql.CREDIT_SCORES_SQL),
    (scores.risk_bands, decisions_sql.RISK_BANDS_SQL),
    (scores.loan_offers, decisions_sql.LOAN_OFFERS_SQL),
    (scores.decision_impact, decisions_sql.DECISION_IMPACT_SQL),
    (scores.portfolio_impact, decisions_sql.PORTFOLIO_IMPACT_SQL),
    (scores.classification_metrics, evaluation_sql.CLASSIFICATION_METRICS_SQL),
    (scores.roc_auc, evaluation_sql.ROC_AUC_SQL),
    (scores.confusion_matrix, evaluation_sql.CONFUSION_MATRIX_SQL),
    (scores.roc_curve, evaluation_sql.ROC_CURVE_SQL),
    (scores.threshold_sweep, evaluation_sql.THRESHOLD_SWEEP_SQL),
    (scores.class_balance, evaluation_sql.CLASS_BALANCE_SQL),
    (scores.balanced_weights, evaluation_sql.BALANCED_WEIGHTS_SQL),
    (profiling.numeric_summary, profiling_sql.NUMERIC_SUMMARY_SQL),
    (profiling.iqr_outliers, profiling_sql.IQR_OUTLIERS_SQL),
    (profiling.fraud_by_amount_quintile, profiling_sql.FRAUD_BY_AMOUNT_QUINTILE_SQL),
    (profiling.missing_values, profiling_sql.MISSING_VALUES_SQL),
    (profiling.top_customers, profiling_sql.TOP_CUSTOMERS_SQL),
    (profiling.duplicate_audit, profiling_sql.DUPLICATE_AUDIT_SQL),
    (profiling.category_frequencies, profiling_sql.CATEGORY_FREQUENCIES_SQL),
    (profiling.top_categories, profiling_sql.TOP_CATEGORIES_SQL),
    (profiling.zscore_outliers, profiling_sql.ZSCORE_OUTLIERS_SQL),
    (profiling.placeholder_scan, profiling_sql.PLACEHOLDER_SCAN_SQL),
    (profiling.time_coverage, profiling_sql.TIME_COVERAGE_SQL),
    (profiling.monthly_activity, profiling_sql.MONTHLY_ACTIVITY_SQL),
    (profiling.fraud_by_category, profiling_sql.FRAUD_BY_CATEGORY_SQL),
    (profiling.box_statistics, profiling_sql.BOX_STATISTICS_SQL),
    (profiling.histograms, profiling_sql.HISTOGRAMS_SQL),
    (transactions.customer_stats, reports_sql.CUSTOMER_STATS_SQL),
    (transactions.category_preference, reports_sql.CATEGORY_PREFERENCE_SQL),
    (transactions.diversity_features, reports_sql.DIVERSITY_FEATURES_SQL),
    (transactions.rfm_net, reports_sql.RFM_NET_SQL),
    (explanations.shap_importance, reports_sql.SHAP_IMPORTANCE_SQL),
    (explanations.shap_waterfall, reports_sql.SHAP_WATERFALL_SQL),
    (explanations.reason_codes, reports_sql.REASON_CODES_SQL),
    (scores.latest_model_run, reports_sql.LATEST_MODEL_RUN_SQL),
    (scores.cumulative_impact, reports_sql.CUMULATIVE_IMPACT_SQL),
    (scores.current_risk_scores, reports_sql.CURRENT_RISK_SCORES_SQL),
    (scores.audit_decisions, reports_sql.AUDIT_DECISIONS_SQL),
    (profiling.correlation_matrix, profiling_sql.CORRELATION_MATRIX_SQL),
    (profiling.iqr_outliers_by_class, profiling_sql.IQR_OUTLIERS_BY_CLASS_SQL),
    (profiling.skew_classes, profiling_sql.SKEW_CLASSES_SQL),
    (explanations.shap_distribution, reports_sql.SHAP_DISTRIBUTION_SQL),
    (profiling.portfolio_kpis, reports_sql.PORTFOLIO_KPIS_SQL),
    (profiling.risk_distribution, reports_sql.RISK_DISTRIBUTION_SQL),
    (profiling.segment_profile, reports_sql.SEGMENT_PROFILE_SQL),
    (profiling.segment_trends, reports_sql.SEGMENT_TRENDS_SQL),
    (transactions.calendar_columns, reports_sql.CALENDAR_COLUMNS_SQL),
    (profiling.volume_by_hour, reports_sql.VOLUME_BY_HOUR_SQL),
    (profiling.volume_by_day, reports_sql.VOLUME_BY_DAY_SQL),
    (profiling.fraud_by_hour, reports_sql.FRAUD_BY_HOUR_SQL),
    (transactions.heuristic_risk, reports_sql.HEURISTIC_RISK_SQL),
    (transactions.driver_flags, reports_sql.DRIVER_FLAGS_SQL),
    (scores.batch_summary, reports_sql.BATCH_SUMMARY_SQL),
    (scores.portfolio_roi, reports_sql.PORTFOLIO_ROI_SQL),
    (encoding.target_encode, reports_sql.TARGET_ENCODE_SQL),
    (labels.standardize, reports_sql.STANDARDIZE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), duck(mid_dir).sql(sql).df())


def test_auc_example(spark):
    from txnscore.operators.evaluation import auc_table
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "is_high_risk int, risk_probability double")
    from pyspark.sql import functions as F
    row = auc_table(df.withColumn("g", F.lit(1)), group=["g"]).first()
    assert row.auc == 0.875

"""Declared schemas of the raw tables and a reader that applies them.

All tables are Parquet files named ``<table>.parquet`` inside one data folder. Reading
with a declared schema avoids inference and fixes the types every job relies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("country_code", T.IntegerType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("transaction_start_time", T.StringType()),
    T.StructField("pricing_strategy", T.IntegerType()),
    T.StructField("fraud_result", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

API_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("body", T.StringType()),
])

RISK_SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("risk_probability", T.DoubleType()),
    T.StructField("is_high_risk", T.IntegerType()),
    T.StructField("monthly_income", T.DoubleType()),
])

FEATURE_ATTRIBUTIONS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("feature_value", T.DoubleType()),
    T.StructField("shap_value", T.DoubleType()),
    T.StructField("base_value", T.DoubleType()),
])

EXPERIMENT_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment_name", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("feature_list", T.ArrayType(T.StringType())),
    T.StructField("note", T.StringType()),
])

LOANS_SCHEMA = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("issued_at", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("repaid", T.BooleanType()),
    T.StructField("days_late", T.IntegerType()),
])

ROI_SCENARIOS_SCHEMA = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("scenario_name", T.StringType()),
    T.StructField("loan_volume", T.LongType()),
    T.StructField("avg_loan_size", T.DoubleType()),
    T.StructField("interest_rate", T.DoubleType()),
    T.StructField("default_rate", T.DoubleType()),
    T.StructField("model_accuracy", T.DoubleType()),
])

SCHEMAS = {
    "transactions": TRANSACTIONS_SCHEMA,
    "api_requests": API_REQUESTS_SCHEMA,
    "risk_scores": RISK_SCORES_SCHEMA,
    "feature_attributions": FEATURE_ATTRIBUTIONS_SCHEMA,
    "experiment_runs": EXPERIMENT_RUNS_SCHEMA,
    "loans": LOANS_SCHEMA,
    "roi_scenarios": ROI_SCENARIOS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table; known tables get their declared schema (no inference)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


# Text tokens a CSV export may use for a missing value.
DEFAULT_NULL_TOKENS = ("", "NA", "N/A", "null", "NULL", "NaN")


def read_csv_table(spark: SparkSession, path: str, name: str = "transactions",
                   null_tokens: tuple[str, ...] | None = None) -> DataFrame:
    """Read a headered CSV export of a table: every column as text, then cast to the
    declared schema with ``try_cast`` (unparseable text becomes null).

    ``null_tokens`` lists text that means missing in the export; by default none, so the
    raw text reaches the cleaning and placeholder checks unchanged. Text columns keep
    their text; columns absent from the file are added as nulls.
    """
    from pyspark.sql import functions as F

    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    schema = SCHEMAS[name]
    cols = []
    for field in schema.fields:
        if field.name not in raw.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(field.name)
        if null_tokens:
            c = F.when(~c.isin(*null_tokens), c)
        if not isinstance(field.dataType, T.StringType):
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols)

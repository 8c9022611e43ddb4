"""Typing and cleaning of the raw payment feed.

The feed delivers amounts and event times as text, customer ids that may be null and
re-sent rows. Cleaning is a single projection and filter (no shuffle): rows without a
customer are dropped, everything else is kept, repeats included, because re-sent rows are
part of what downstream counts see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.functions.parsing import parse_amount, parse_event_time

CLEAN_COLUMNS = ["transaction_id", "customer_id", "event_time", "amount", "value",
                 "product_category", "provider_id", "channel_id", "currency_code",
                 "country_code", "pricing_strategy", "fraud_result", "ingested_at"]

NUMERIC_COLUMNS = ["amount", "value", "pricing_strategy", "country_code", "fraud_result"]

# Reasons a raw row is quarantined, in the order they are listed.
QUARANTINE_REASONS = ("missing_customer_id", "bad_event_time", "bad_amount", "missing_value")


def typed_transactions(raw: DataFrame) -> DataFrame:
    """Every raw row, none dropped, with ``event_time`` and the numeric ``amount`` parsed
    (the raw text columns are replaced)."""
    return (raw.withColumn("event_time", parse_event_time("transaction_start_time"))
               .withColumn("amount", parse_amount("amount")))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Typed rows that have a customer id; ids are kept exactly as stored."""
    return (typed_transactions(raw)
            .where(F.col("customer_id").isNotNull())
            .select(*CLEAN_COLUMNS))


def newest_versions(clean: DataFrame) -> DataFrame:
    """Each transaction_id once: the row that landed last, whole, with its nulls.

    Among rows that landed together the greater one wins, column by column. A total order makes the result
    independent of the order and repetition of rows, and lets the maximum combine before the shuffle.
    """
    newest = F.max(F.struct(F.col("ingested_at").alias("_landed"), *CLEAN_COLUMNS[1:])).alias("_row")
    return clean.groupBy("transaction_id").agg(newest).select("transaction_id", *[F.col("_row")[c].alias(c) for c in CLEAN_COLUMNS[1:]])


def quarantine_transactions(raw: DataFrame) -> DataFrame:
    """Raw rows with at least one problem, with every reason that applies."""
    event_time = parse_event_time("transaction_start_time")
    amount = parse_amount("amount")
    checks = [
        F.when(F.col("customer_id").isNull(), F.lit(QUARANTINE_REASONS[0])),
        F.when(event_time.isNull(), F.lit(QUARANTINE_REASONS[1])),
        F.when(amount.isNull(), F.lit(QUARANTINE_REASONS[2])),
        F.when(F.col("value").isNull(), F.lit(QUARANTINE_REASONS[3])),
    ]
    return (raw.select("transaction_id", "customer_id", "transaction_start_time", "amount",
                       "ingested_at", F.array_compact(F.array(*checks)).alias("reasons"))
            .where(F.size("reasons") > 0))


def calendar_columns(clean: DataFrame) -> DataFrame:
    """Calendar parts of the UTC event time: hour, day, month, year, weekday (Monday = 0),
    ISO week and date; all null when the time is null."""
    t = F.col("event_time")
    return clean.select(
        "transaction_id", "customer_id", "event_time",
        F.hour(t).alias("hour"), F.dayofmonth(t).alias("day"), F.month(t).alias("month"),
        F.year(t).alias("year"), F.weekday(t).alias("weekday"),
        F.weekofyear(t).alias("week"), F.to_date(t).alias("date"))

"""Per-customer behavioural features.

Five families make up the 27 model features, in this order: RFM (6), amount (9),
temporal (5), gaps between transactions (4) and diversity (3).

Plan shape. RFM, amount and temporal features are one ``groupBy(customer_id)`` whose
aggregates all combine map-side (count, sum, avg, stddev, min, max, 24 hour counters for
the mode), so a customer holding a large share of the feed costs a partial aggregate per
map task, not one overloaded reducer. Distinct counts come from de-duplicated (customer,
column, value) pairs, which also combine map-side. Gaps need the previous transaction;
they are computed within (customer, hour) slices and the first row of each slice is
linked to the previous slice through a small per-slice table, so no single task ever
sorts one customer's whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.functions.quantiles import quantile_columns

DEFAULT_SNAPSHOT = "2025-12-31 00:00:00"

RFM_COLUMNS = ["Recency", "Frequency", "Monetary", "Recency_log", "Frequency_log", "Monetary_log"]
AMOUNT_COLUMNS = ["Amount_sum", "Amount_mean", "Amount_std", "Amount_min", "Amount_max",
                  "Amount_count", "Value_sum", "Value_mean", "Value_std"]
TEMPORAL_COLUMNS = ["TransactionHour_mean", "TransactionHour_std", "TransactionHour_mode",
                    "TransactionDayOfWeek_mean", "TransactionDayOfWeek_std"]
GAP_COLUMNS = ["Behavior_TimeSinceLast_mean", "Behavior_TimeSinceLast_std",
               "Behavior_TimeSinceLast_min", "Behavior_TimeSinceLast_max"]
DIVERSITY_COLUMNS = ["Behavior_ProductCategory_nunique", "Behavior_ProviderId_nunique",
                     "Behavior_ChannelId_nunique"]
FEATURE_COLUMNS = RFM_COLUMNS + AMOUNT_COLUMNS + TEMPORAL_COLUMNS + GAP_COLUMNS + DIVERSITY_COLUMNS

# The six features a request that carries only recency, frequency and monetary value has.
RFM_ONLY_FEATURES = RFM_COLUMNS

KEY = "customer_id"
UNTIMED_SLICES = 64
BEFORE_ALL_TIMES = "-1000-01-01 00:00:00"      # parsed event times have years from 0 on
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000.0


def snapshot_col(snapshot: str | Column) -> Column:
    return (F.lit(snapshot) if isinstance(snapshot, str) else snapshot).cast("timestamp_ntz")


def whole_days(start: Column, end: Column) -> Column:
    """Whole elapsed days from start to end, rounded down (23 hours is 0 days)."""
    return F.floor(F.timestamp_diff("MICROSECOND", start, end) / _MICROS_PER_DAY).cast("long")


# ---------------------------------------------------------------- aggregate expressions

def _rfm_aggs() -> list[Column]:
    return [F.max("event_time").alias("_last_time"),
            F.count(F.lit(1)).alias("_rows"),
            F.sum("value").alias("_value_sum")]


def _rfm_finish(snapshot: str | Column) -> list[Column]:
    recency = whole_days(F.col("_last_time"), snapshot_col(snapshot))
    recency = F.when(recency.isNotNull(), F.greatest(recency, F.lit(0)))
    frequency = F.greatest(F.col("_rows"), F.lit(1)).cast("long")
    monetary = F.greatest(F.coalesce(F.col("_value_sum"), F.lit(0.0)), F.lit(0.01))
    return [recency.alias("Recency"), frequency.alias("Frequency"), monetary.alias("Monetary"),
            F.log1p(recency).alias("Recency_log"), F.log1p(frequency).alias("Frequency_log"),
            F.log1p(monetary).alias("Monetary_log")]


def _amount_aggs() -> list[Column]:
    a, v = F.col("amount"), F.col("value")
    return [F.coalesce(F.sum(a), F.lit(0.0)).alias("Amount_sum"), F.avg(a).alias("Amount_mean"),
            F.stddev_samp(a).alias("Amount_std"), F.min(a).alias("Amount_min"),
            F.max(a).alias("Amount_max"), F.count(a).alias("Amount_count"),
            F.coalesce(F.sum(v), F.lit(0.0)).alias("Value_sum"), F.avg(v).alias("Value_mean"),
            F.stddev_samp(v).alias("Value_std")]


def hour_mode(hour: Column, default: int = 12) -> Column:
    """Most frequent hour, smallest on ties, ``default`` when there is none.

    Built from 24 counters (plain aggregates that combine map-side and stay in
    generated code) and a projection that takes the first maximum.
    """
    counts = F.array(*[F.count_if(hour == h) for h in range(24)])
    top = F.array_max(counts)
    return F.when(top > 0, F.array_position(counts, top) - 1).otherwise(F.lit(default)).cast("int")


def _temporal_aggs() -> list[Column]:
    hour, dow = F.hour("event_time"), F.weekday("event_time")
    return [F.avg(hour).alias("TransactionHour_mean"),
            F.stddev_samp(hour).alias("TransactionHour_std"),
            hour_mode(hour).alias("TransactionHour_mode"),
            F.avg(dow).alias("TransactionDayOfWeek_mean"),
            F.stddev_samp(dow).alias("TransactionDayOfWeek_std")]


_DIVERSITY_SOURCES = ["product_category", "provider_id", "channel_id"]


def _diversity_table(clean: DataFrame) -> DataFrame:
    """Exact distinct counts per customer from (customer, column, value) pairs.

    The pairs are de-duplicated by a hash aggregate that combines map-side, then counted
    per customer; sets per customer (an object aggregate that falls back to sorting with
    many customers per task) are never built.
    """
    pairs = clean.select(KEY, F.explode(F.array(*[
        F.struct(F.lit(i).alias("c"), F.col(src).alias("v")) for i, src in enumerate(_DIVERSITY_SOURCES)
    ])).alias("_kv")).where(F.col("_kv.v").isNotNull()).select(KEY, "_kv.c", "_kv.v")
    distinct = pairs.distinct()
    return distinct.groupBy(KEY).agg(*[F.count_if(F.col("c") == i).cast("long").alias(name)
                                       for i, name in enumerate(DIVERSITY_COLUMNS)])


def _with_diversity(per_customer: DataFrame, clean: DataFrame) -> DataFrame:
    div = _diversity_table(clean)
    out = per_customer.join(div, KEY, "left")
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) if c in DIVERSITY_COLUMNS
                        else F.col(c) for c in out.columns])


# ---------------------------------------------------------------- single families

def rfm(clean: DataFrame, snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Recency (whole days to the snapshot, at least 0), frequency (rows, at least 1) and
    monetary value (sum of value, at least 0.01), with ``log1p`` of each."""
    return (clean.groupBy(KEY).agg(*_rfm_aggs())
            .select(KEY, *_rfm_finish(snapshot)))


def rfm_net(clean: DataFrame) -> DataFrame:
    """Exploratory RFM: recency to the latest event in the data and the net signed
    amount, without floors or logs. The latest event time of the data is a one-row
    aggregate joined by broadcast."""
    per_customer = clean.groupBy(KEY).agg(
        F.max("event_time").alias("_last_time"), F.count(F.lit(1)).alias("Frequency"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("Monetary"))
    ref = clean.agg(F.max("event_time").alias("_ref"))
    return (per_customer.crossJoin(F.broadcast(ref))
            .select(KEY, whole_days(F.col("_last_time"), F.col("_ref")).alias("Recency"),
                    F.col("Frequency").cast("long"), "Monetary"))


def amount_medians(amount_table: DataFrame) -> DataFrame:
    """One row: the exact median over customers of each amount feature."""
    cols = AMOUNT_COLUMNS
    long = amount_table.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("x")) for c in cols]))
        .alias("kv")).select("kv.name", "kv.x")
    med = quantile_columns(long, "x", {"median": 0.5}, ["name"])
    return med.agg(*[F.max(F.when(F.col("name") == c, F.col("median"))).alias(f"_med_{c}")
                     for c in cols])


def fill_amount_medians(df: DataFrame, medians: DataFrame) -> DataFrame:
    """Replace nulls in the amount features with the given one-row medians."""
    filled = df.crossJoin(F.broadcast(medians))
    out = []
    for c in df.columns:
        if c in AMOUNT_COLUMNS:
            out.append(F.coalesce(F.col(c), F.col(f"_med_{c}").cast(df.schema[c].dataType)).alias(c))
        else:
            out.append(F.col(c))
    return filled.select(*out)


def amount_features(clean: DataFrame) -> DataFrame:
    """Sum, mean, sample std, min, max and count of amount; sum, mean and std of value;
    missing statistics filled with the median over customers."""
    raw = clean.groupBy(KEY).agg(*_amount_aggs())
    return fill_amount_medians(raw, amount_medians(raw))


def temporal_features(clean: DataFrame) -> DataFrame:
    """Mean, sample std and mode (smallest on ties, 12 if none) of the UTC hour; mean and
    sample std of the weekday (Monday = 0). Means are arithmetic, not circular."""
    return clean.groupBy(KEY).agg(*_temporal_aggs())


def diversity_features(clean: DataFrame) -> DataFrame:
    """Exact distinct counts of product categories, providers and channels used."""
    return _with_diversity(clean.select(KEY).distinct(), clean)


def transaction_gaps(clean: DataFrame, slice_unit: str = "hour") -> DataFrame:
    """Fractional hours since the same customer's previous timed transaction.

    Null for a customer's first timed row and for rows without a time. Rows are ordered
    within (customer, time slice) slices; the first row of a slice takes the last time of
    the customer's previous non-empty slice from a per-slice table, so the result equals
    a lag over the customer's whole history. Rows without a time fall in null slices
    that sort first and whose last time is null, so they never act as a predecessor and
    the feed is read once; UNTIMED_SLICES of them share a customer's rows without a time.
    Their slice is a date before all others, not a null: the join then finds the rows where
    the ordering left them, instead of moving them all again.
    """
    untimed = F.lit(BEFORE_ALL_TIMES).cast("timestamp_ntz")
    rows = clean.select("transaction_id", KEY, "event_time",
                        F.coalesce(F.date_trunc(slice_unit, "event_time").cast("timestamp_ntz"), untimed).alias("_slice"),
                        F.when(F.col("event_time").isNull(), F.pmod(F.xxhash64("transaction_id"), F.lit(UNTIMED_SLICES)))
                        .otherwise(0).alias("_part"))
    in_slice = Window.partitionBy(KEY, "_slice", "_part").orderBy("event_time")
    rows = rows.withColumn("_prev", F.lag("event_time").over(in_slice))
    slices = rows.groupBy(KEY, "_slice", "_part").agg(F.max("event_time").alias("_slice_last"))
    chain = Window.partitionBy(KEY).orderBy("_slice")
    slices = slices.select(F.col(KEY).alias("_skey"), F.col("_slice").alias("_sslice"), F.col("_part").alias("_spart"),
                           F.lag("_slice_last").over(chain).alias("_prev_slice_last"))
    prev = F.coalesce(F.col("_prev"), F.col("_prev_slice_last"))
    on = ((F.col(KEY) == F.col("_skey")) & (F.col("_slice") == F.col("_sslice"))
          & (F.col("_part") == F.col("_spart")))
    return (rows.join(slices, on, "left")
            .select("transaction_id", KEY, "event_time",
                    (F.timestamp_diff("MICROSECOND", prev, F.col("event_time"))
                     / _MICROS_PER_HOUR).alias("gap_hours")))


def gap_features(clean: DataFrame, slice_unit: str = "hour") -> DataFrame:
    """Mean, sample std, min and max of a customer's gaps in hours (null with fewer than
    two timed rows; std null with a single gap). Aggregates combine map-side."""
    g = F.col("gap_hours")
    return (transaction_gaps(clean, slice_unit).groupBy(KEY)
            .agg(F.avg(g).alias(GAP_COLUMNS[0]), F.stddev_samp(g).alias(GAP_COLUMNS[1]),
                 F.min(g).alias(GAP_COLUMNS[2]), F.max(g).alias(GAP_COLUMNS[3])))


# ---------------------------------------------------------------- the 27 features

def unfilled_features(clean: DataFrame, snapshot: str | Column = DEFAULT_SNAPSHOT,
                      carried: Sequence[Column] = ()) -> DataFrame:
    """All 27 features before the median fill: one aggregate plus the gap table.

    ``snapshot`` may be an expression over ``carried``, further aggregates of the same rows, where each key has
    a time of its own.
    """
    base = (clean.groupBy(KEY)
            .agg(*_rfm_aggs(), *_amount_aggs(), *_temporal_aggs(), *carried)
            .select(KEY, *_rfm_finish(snapshot), *AMOUNT_COLUMNS, *TEMPORAL_COLUMNS))
    gaps = gap_features(clean)
    return _with_diversity(base.join(gaps, KEY, "left"), clean).select(KEY, *FEATURE_COLUMNS)


def customer_features(clean: DataFrame, snapshot: str = DEFAULT_SNAPSHOT,
                      materialize=None) -> DataFrame:
    """The 27 model features per customer, in training order. Amount statistics are
    median-filled; temporal and gap nulls are kept.

    The unfilled table feeds both the medians and the fill; pass ``materialize`` (for
    example a checkpoint) to compute it once.
    """
    raw = unfilled_features(clean, snapshot)
    if materialize is not None:
        raw = materialize(raw)
    return fill_amount_medians(raw, amount_medians(raw))


def features_for_customers(clean: DataFrame, requested: DataFrame,
                           snapshot: str = DEFAULT_SNAPSHOT, materialize=None) -> tuple[DataFrame, DataFrame]:
    """Features only for the requested ids, and the requested ids without transactions.

    Transactions are semi-joined to the request list before aggregating, so only
    requested customers are featurised; the fill medians still come from all customers.
    """
    ids = requested.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    mine = clean.join(ids, KEY, "left_semi")
    medians = amount_medians(clean.groupBy(KEY).agg(*_amount_aggs()))
    raw = unfilled_features(mine, snapshot)
    if materialize is not None:
        medians, raw = materialize(medians), materialize(raw)
    features = fill_amount_medians(raw, medians)
    unmatched = ids.join(mine.select(KEY), KEY, "left_anti")
    return features, unmatched


def customer_stats(clean: DataFrame) -> DataFrame:
    """Transaction count, total, mean and sample std of amount and total value, in cents."""
    a = F.col("amount")
    return clean.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("TransactionCount"),
        F.round(F.coalesce(F.sum(a), F.lit(0.0)), 2).alias("TotalAmount"),
        F.round(F.avg(a), 2).alias("AvgAmount"),
        F.round(F.stddev_samp(a), 2).alias("StdAmount"),
        F.round(F.coalesce(F.sum("value"), F.lit(0.0)), 2).alias("TotalValue"))


def category_preference(clean: DataFrame) -> DataFrame:
    """Each customer's most frequent product category (smallest on ties) and its rows."""
    per_cat = clean.groupBy(KEY, "product_category").agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.when(F.col("product_category").isNotNull(),
                        F.struct((-F.col("_n")).alias("k"), F.col("product_category").alias("c"))))
    return (per_cat.groupBy(KEY).agg(best.alias("_best"))
            .select(KEY, F.col("_best.c").alias("favourite_category"),
                    F.coalesce(-F.col("_best.k"), F.lit(0)).cast("long").alias("category_rows")))

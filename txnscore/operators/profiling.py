"""Profiling of the raw payment feed: shape, duplicates, distributions and data quality.

Column-wise statistics unpivot the columns into ``(column_name, value)`` rows with one
``explode`` and aggregate grouped by column, so the table is scanned once whatever the
number of columns and every aggregate combines map-side. Exact quantiles use the
rank-based helper in :mod:`txnscore.functions.quantiles`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.functions.quantiles import quantile_columns
from txnscore.functions.stats import corrected_kurtosis, corrected_skewness, pearson
from txnscore.operators.cleaning import NUMERIC_COLUMNS

# Text values that stand for missing data, matched exactly (case and spaces matter).
TEXT_PLACEHOLDERS = ("", "NA", "N/A", "null", "NULL", "NaN", "?")
# Numbers that stand for missing data, matched only in numeric columns.
NUMERIC_PLACEHOLDERS = (-999, -1, 0)
# Text columns whose most frequent values are reported.
TOP_VALUE_COLUMNS = ("customer_id", "currency_code", "provider_id", "product_id",
                     "product_category", "channel_id", "amount", "transaction_start_time")


def unpivot(df: DataFrame, cols: Sequence[str], value_type: str = "double",
            name: str = "column_name", value: str = "x", keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., column_name, x)`` rows, one per input row and column."""
    arr = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(value_type).alias(value))
                    for c in cols])
    return df.select(*keep, F.explode(arr).alias("_kv")).select(*keep, f"_kv.{name}", f"_kv.{value}")


def _column_order(cols: Sequence[str]):
    return F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))


# ---------------------------------------------------------------- shape and duplicates

def column_profile(raw: DataFrame, max_values: int = 10) -> DataFrame:
    """Per column: position, Spark type, rows, non-null and exact distinct counts, and the
    sorted distinct values (as text) for columns with at most ``max_values`` of them."""
    cols = raw.columns
    spark = raw.sparkSession
    types = spark.createDataFrame(
        [(i + 1, c, raw.schema[c].dataType.simpleString()) for i, c in enumerate(cols)],
        "position int, column_name string, data_type string")
    rows = raw.agg(F.count(F.lit(1)).alias("rows"))
    long = raw.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.col(c).cast("string").alias("v"))
        for i, c in enumerate(cols)])).alias("_kv")).select("_kv.*").where(F.col("v").isNotNull())
    distinct_vals = long.groupBy("position", "v").agg(F.count(F.lit(1)).alias("_c"))
    # one pass: the per-value counts give both the distinct and the non-null counts
    per_column = distinct_vals.groupBy("position").agg(
        F.count(F.lit(1)).alias("distinct_count"), F.sum("_c").alias("non_null"))
    small = per_column.where(F.col("distinct_count") <= max_values).select("position")
    values = (distinct_vals.join(F.broadcast(small), "position", "left_semi")
              .groupBy("position").agg(F.sort_array(F.collect_list("v")).alias("values")))
    return (types.crossJoin(F.broadcast(rows)).join(per_column, "position", "left")
            .join(values, "position", "left")
            .select("position", "column_name", "data_type", F.col("rows").cast("long"),
                    F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
                    F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
                    "values"))


def duplicate_audit(raw: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """Rows, repeated ids and repeated whole rows (beyond the first), and id uniqueness."""
    rows = raw.agg(F.count(F.lit(1)).alias("rows"))
    ids = raw.select(id_col).distinct().agg(F.count(F.lit(1)).alias("_ids"))
    whole = raw.groupBy(*raw.columns).count().agg(F.count(F.lit(1)).alias("_whole"))
    out = rows.crossJoin(ids).crossJoin(whole)
    return out.select(F.col("rows").cast("long"),
                      (F.col("rows") - F.col("_ids")).cast("long").alias("repeated_ids"),
                      (F.col("rows") - F.col("_whole")).cast("long").alias("repeated_rows"),
                      (F.col("rows") == F.col("_ids")).alias("id_unique"))


def missing_values(raw: DataFrame, line_pct: float = 5.0) -> DataFrame:
    """Null count and share of each column that has nulls, against a reference line."""
    cols = raw.columns
    wide = raw.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    long = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(cols)])).alias("_kv")).select("_rows", "_kv.*")
    pct = 100.0 * F.col("null_count") / F.col("_rows")
    return (long.where(F.col("null_count") > 0)
            .select("column_name", F.col("null_count").cast("long"), pct.alias("null_pct"),
                    (pct > line_pct).alias("above_line")))


def placeholder_scan(raw: DataFrame) -> DataFrame:
    """Counts of placeholder values per column: exact text tokens in text columns, the
    numbers -999, -1 and 0 in numeric columns; timestamps are not scanned."""
    aggs, keys = [], []
    for c, f in ((f.name, f) for f in raw.schema.fields):
        if isinstance(f.dataType, T.StringType):
            for tok in TEXT_PLACEHOLDERS:
                keys.append((c, tok))
                aggs.append(F.count_if(F.col(c) == F.lit(tok)))
        elif isinstance(f.dataType, T.NumericType):
            for num in NUMERIC_PLACEHOLDERS:
                keys.append((c, str(num)))
                aggs.append(F.count_if(F.col(c) == F.lit(num)))
    wide = raw.agg(F.count(F.lit(1)).alias("_rows"), *[a.alias(f"_p{i}") for i, a in enumerate(aggs)])
    long = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(tok).alias("placeholder"),
                 F.col(f"_p{i}").alias("count")) for i, (c, tok) in enumerate(keys)])).alias("_kv")
    ).select("_rows", "_kv.*")
    return (long.where(F.col("count") > 0)
            .select("column_name", "placeholder", F.col("count").cast("long"),
                    (100.0 * F.col("count") / F.col("_rows")).alias("pct")))


# ---------------------------------------------------------------- numeric distributions

def numeric_long(typed: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    return unpivot(typed, cols).where(F.col("x").isNotNull() & ~F.isnan("x"))


def _moments(long: DataFrame, group=("column_name",)) -> DataFrame:
    x = F.col("x")
    return long.groupBy(*group).agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"),
        corrected_skewness(x).alias("skewness"), corrected_kurtosis(x).alias("kurtosis"))


def numeric_summary(typed: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS,
                    digits: int = 2) -> DataFrame:
    """Count, mean, std, min, quartiles, max, corrected skewness and excess kurtosis of
    each numeric column, rounded."""
    long = numeric_long(typed, cols)
    q = quantile_columns(long, "x", {"q25": 0.25, "median": 0.5, "q75": 0.75}, ["column_name"])
    m = _moments(long).join(q, "column_name", "left")
    def r(c):
        return F.round(F.col(c), digits).alias(c)
    return m.select("column_name", F.col("count").cast("long"), r("mean"), r("std"), r("min"),
                    r("q25"), r("median"), r("q75"), r("max"), r("skewness"), r("kurtosis"))


def skew_classes(typed: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Unrounded corrected skewness and its class per numeric column."""
    s = F.col("skewness")
    cls = (F.when(s.isNull(), F.lit(None)).when(F.abs(s) > 1, "highly skewed")
           .when(F.abs(s) > 0.5, "moderately skewed").otherwise("approximately symmetric"))
    all_cols = typed.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    m = _moments(numeric_long(typed, cols)).select("column_name", "skewness")
    return all_cols.join(m, "column_name", "left").select("column_name", "skewness", cls.alias("skew_class"))


def histograms(series_long: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins per series (``series``, ``x`` rows), empty bins included; the
    maximum goes in the last bin and a constant series all in bin 0."""
    x = F.col("x")
    vals = series_long.where(x.isNotNull() & ~F.isnan(x))
    stats = vals.groupBy("series").agg(F.min(x).alias("_min"), F.max(x).alias("_max"),
                                       F.avg(x).alias("mean"))
    med = quantile_columns(vals, "x", {"median": 0.5}, ["series"])
    stats = stats.join(med, "series").withColumn("_w", (F.col("_max") - F.col("_min")) / bins)
    b = F.when(F.col("_w") > 0, F.least(F.floor((x - F.col("_min")) / F.col("_w")), F.lit(bins - 1))) \
         .otherwise(F.lit(0)).cast("int")
    counts = (vals.join(F.broadcast(stats.select("series", "_min", "_w")), "series")
              .groupBy("series", b.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    spine = stats.crossJoin(F.broadcast(
        series_long.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))))
    lower = F.col("_min") + F.col("bin") * F.col("_w")
    return (spine.join(counts, ["series", "bin"], "left")
            .select("series", "bin", lower.alias("lower"), (lower + F.col("_w")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "median"))


def box_statistics(typed: DataFrame, cols: Sequence[str] = ("amount", "value"),
                   by: str = "fraud_result") -> DataFrame:
    """Quartiles, mean, whiskers (furthest values within 1.5 IQR) and 99th percentile,
    overall (``grp = 'all'``) and per class of ``by``."""
    base = unpivot(typed, cols, keep=[by]).where(F.col("x").isNotNull() & ~F.isnan("x"))
    long = base.select("column_name", "x", F.explode(F.array(
        F.lit("all"), F.col(by).cast("string"))).alias("grp")).where(F.col("grp").isNotNull())
    q = quantile_columns(long, "x", {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99},
                         ["column_name", "grp"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("*", (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    x = F.col("x")
    agg = (long.join(F.broadcast(fences.select("column_name", "grp", "_lo", "_hi")), ["column_name", "grp"])
           .groupBy("column_name", "grp").agg(
               F.avg(x).alias("mean"),
               F.min(F.when(x >= F.col("_lo"), x)).alias("lower_whisker"),
               F.max(F.when(x <= F.col("_hi"), x)).alias("upper_whisker")))
    return fences.join(agg, ["column_name", "grp"]).select(
        "column_name", "grp", "q1", "median", "q3", "mean", "lower_whisker", "upper_whisker", "p99")


def correlation_matrix(typed: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Pearson r for every ordered pair of non-constant numeric columns (diagonal 1), on
    pairwise complete rows, computed in one aggregate."""
    def v(c):
        return F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    aggs = []
    for c in cols:
        aggs += [F.count(v(c)).alias(f"_n_{c}"), F.stddev_pop(v(c)).alias(f"_s_{c}")]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    for a, b in pairs:
        aggs += [pearson(v(a), v(b)).alias(f"_r_{a}__{b}"), F.regr_count(v(a), v(b)).alias(f"_c_{a}__{b}")]
    wide = typed.agg(*aggs)
    entries = []
    for a in cols:
        for b in cols:
            keep = ((F.col(f"_n_{a}") > 0) & (F.col(f"_s_{a}") > 0)
                    & (F.col(f"_n_{b}") > 0) & (F.col(f"_s_{b}") > 0))
            if a == b:
                r, n = F.lit(1.0), F.col(f"_n_{a}")
            else:
                x, y = (a, b) if (a, b) in pairs else (b, a)
                r, n = F.col(f"_r_{x}__{y}"), F.col(f"_c_{x}__{y}")
            entries.append(F.when(keep, F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                                 r.cast("double").alias("r"), n.cast("long").alias("pairs"))))
    return wide.select(F.explode(F.array_compact(F.array(*entries))).alias("_e")).select("_e.*")


def correlated_pairs(matrix: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS,
                     high: float = 0.7, moderate: float = 0.3) -> DataFrame:
    """Upper-triangle pairs with |r| > 0.7 (high) or 0.3 < |r| < 0.7 (moderate)."""
    order = F.array(*[F.lit(c) for c in cols])
    r = F.abs(F.col("r"))
    level = F.when(r > high, "high").when((r > moderate) & (r < high), "moderate")
    return (matrix.where(F.array_position(order, F.col("col_a")) < F.array_position(order, F.col("col_b")))
            .select("col_a", "col_b", "r", level.alias("level")).where(F.col("level").isNotNull()))


def iqr_outliers(typed: DataFrame, cols: Sequence[str] = ("amount", "value"),
                 flag: str = "fraud_result") -> DataFrame:
    """Values strictly outside the 1.5 IQR fences, with their fraud count and share."""
    long = unpivot(typed, cols, keep=[flag])
    total = typed.agg(F.count(F.lit(1)).alias("_rows"))
    q = quantile_columns(long, "x", {"q1": 0.25, "q3": 0.75}, ["column_name"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("column_name", (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
                      (F.col("q3") + 1.5 * iqr).alias("upper_fence"))
    x = F.col("x")
    out = (x < F.col("lower_fence")) | (x > F.col("upper_fence"))
    agg = (long.where(x.isNotNull() & ~F.isnan(x)).join(F.broadcast(fences), "column_name")
           .groupBy("column_name").agg(
               F.count_if(out).cast("long").alias("outliers"),
               F.min(F.when(out, x)).alias("min"), F.max(F.when(out, x)).alias("max"),
               F.count_if(out & (F.col(flag) == 1)).cast("long").alias("fraud_outliers")))
    return (fences.join(agg, "column_name").crossJoin(total)
            .select("column_name", "lower_fence", "upper_fence", "outliers",
                    (100.0 * F.col("outliers") / F.col("_rows")).alias("pct"), "min", "max",
                    "fraud_outliers",
                    F.when(F.col("outliers") > 0, F.col("fraud_outliers") / F.col("outliers"))
                    .alias("fraud_share")))


def iqr_outliers_by_class(typed: DataFrame, cols: Sequence[str] = ("amount", "value"),
                          by: str = "fraud_result") -> DataFrame:
    """IQR outliers with fences computed within each class of ``by``."""
    long = unpivot(typed, cols, keep=[by]).where(
        F.col("x").isNotNull() & ~F.isnan("x") & F.col(by).isNotNull())
    g = ["column_name", by]
    q = quantile_columns(long, "x", {"q1": 0.25, "q3": 0.75}, g)
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*g, (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
                      (F.col("q3") + 1.5 * iqr).alias("upper_fence"))
    x = F.col("x")
    agg = (long.join(F.broadcast(fences), g).groupBy(*g).agg(
        F.count_if((x < F.col("lower_fence")) | (x > F.col("upper_fence"))).cast("long").alias("outliers"),
        F.count(F.lit(1)).alias("_n")))
    return fences.join(agg, g).select("column_name", F.col(by).cast("int"), "lower_fence",
                                      "upper_fence", "outliers",
                                      (100.0 * F.col("outliers") / F.col("_n")).alias("pct"))


def zscore_outliers(typed: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS,
                    limit: float = 3.0) -> DataFrame:
    """Count of values more than ``limit`` population deviations from the mean."""
    long = numeric_long(typed, cols)
    stats = long.groupBy("column_name").agg(F.avg("x").alias("_m"), F.stddev_pop("x").alias("_s"))
    z = F.abs(F.col("x") - F.col("_m")) / F.col("_s")
    agg = (long.join(F.broadcast(stats), "column_name").groupBy("column_name")
           .agg(F.count_if((F.col("_s") > 0) & (z > limit)).cast("long").alias("outliers"),
                F.count(F.lit(1)).alias("_n")))
    return agg.select("column_name", "outliers", (100.0 * F.col("outliers") / F.col("_n")).alias("pct"))


# ---------------------------------------------------------------- categorical columns

def category_frequencies(raw: DataFrame, max_distinct: int = 10) -> DataFrame:
    """Count and share of all rows for every value of text columns with at most
    ``max_distinct`` distinct values."""
    text = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
    long = unpivot(raw, text, "string", value="value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    small = (counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("_d"))
             .where(F.col("_d") <= max_distinct).select("column_name"))
    rows = raw.agg(F.count(F.lit(1)).alias("_rows"))
    return (counts.join(F.broadcast(small), "column_name", "left_semi").crossJoin(F.broadcast(rows))
            .select("column_name", "value", F.col("count").cast("long"),
                    (100.0 * F.col("count") / F.col("_rows")).alias("pct")))


def top_categories(raw: DataFrame, cols: Sequence[str] = TOP_VALUE_COLUMNS, n: int = 10) -> DataFrame:
    """The n most frequent values of each column (ties by smaller value) and its
    distinct count. The rank filter runs as a per-partition top-k before the shuffle."""
    long = unpivot(raw, cols, "string", value="value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).cast("long").alias("distinct_values"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return top.join(distinct, "column_name").select(
        "column_name", F.col("rank").cast("int"), "value", F.col("count").cast("long"), "distinct_values")


def approx_amount_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate amount percentiles per product category (null is its own group)."""
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    a = F.col("amount")
    agg = (clean.where(a.isNotNull() & ~F.isnan(a)).groupBy("product_category")
           .agg(F.count(F.lit(1)).alias("rows"), F.percentile_approx(a, probs, accuracy).alias("_q")))
    names = ["p01", "p25", "p50", "p75", "p99"]
    return agg.select("product_category", F.col("rows").cast("long"),
                      *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def approx_column_cardinality(raw: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Approximate distinct counts per column (HyperLogLog++), replaced by an exact count
    where the estimate is small, so small domains are exact."""
    cols = raw.columns
    long = unpivot(raw, cols, "string", value="v")
    est = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count("v").alias("non_null"),
        F.approx_count_distinct("v", rsd).alias("_approx"))
    small = est.where(F.col("_approx") < exact_below).select("column_name")
    exact = (long.where(F.col("v").isNotNull()).join(F.broadcast(small), "column_name", "left_semi")
             .groupBy("column_name", "v").count().groupBy("column_name")
             .agg(F.count(F.lit(1)).alias("_exact")))
    return est.join(exact, "column_name", "left").select(
        "column_name", F.col("rows").cast("long"), F.col("non_null").cast("long"),
        F.coalesce("_exact", "_approx").cast("long").alias("distinct_approx"))

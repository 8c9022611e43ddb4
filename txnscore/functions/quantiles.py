"""Exact quantiles with linear interpolation, computed without one big buffer.

``percentile`` keeps every value of a group in one aggregation buffer, which does not
survive a group holding a third of a very large table. Here a quantile is found by rank:

1. values are counted per (group, value), so repeated values collapse map-side;
2. each distinct value gets a monotone coarse bucket (octave and 1/256th of an octave of
   its magnitude), so the running count is a window per (group, bucket), never one sort
   of the whole group;
3. bucket totals give each bucket's offset, hence each distinct value's rank range;
4. the value ranks around ``(n - 1) p`` are picked and interpolated.

Results equal ``percentile`` (and numpy's linear method) exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SUB_BITS = 8
_SUB_BUCKETS = 2 ** _SUB_BITS


def _magnitude_bucket(v: Column) -> Column:
    """A bucket id that never decreases as v increases (for finite doubles)."""
    a = F.abs(v)
    e = F.floor(F.log(2.0, a))
    # floor(|v| * 2^bits / 2^e) + 2^bits e does not change when a rounding error in the
    # logarithm moves e by one next to a power of two, so monotonicity holds.
    mag = F.floor(a * F.pow(F.lit(2.0), F.lit(_SUB_BITS) - e)) + F.lit(_SUB_BUCKETS) * (e + 1100)
    return (F.when(v > 0, mag).when(v < 0, -mag).otherwise(F.lit(0))).cast("long")


def exact_quantiles(df: DataFrame, value: str | Column, probs: Sequence[float],
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Long table ``(*group_cols, p, q, n)``: the p-quantile of non-null, non-NaN values.

    ``q`` interpolates linearly between the order statistics at ``floor((n - 1) p)`` and
    ``ceil((n - 1) p)`` (0-based). Groups without values are absent.
    """
    g = list(group_cols)
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(*g, v.cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = (vals.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_b", _magnitude_bucket(F.col("_v"))))
    within = Window.partitionBy(*g, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_cum", F.sum("_c").over(within))
    buckets = counts.groupBy(*g, "_b").agg(F.sum("_c").alias("_bt"))
    over_group = Window.partitionBy(*g)
    before = over_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (buckets.withColumn("_off", F.coalesce(F.sum("_bt").over(before), F.lit(0)))
               .withColumn("_n", F.sum("_bt").over(over_group)))
    ranked = (ranked.join(buckets, g + ["_b"])
              .withColumn("_end", F.col("_off") + F.col("_cum"))
              .withColumn("_start", F.col("_end") - F.col("_c")))
    parr = F.array(*[F.lit(float(p)) for p in probs])

    def covers(p: Column, pick) -> Column:
        r = pick((F.col("_n") - 1) * p)
        return (F.col("_start") <= r) & (r < F.col("_end"))

    hits = (ranked
            .select(*g, "_v", "_n", "_start", "_end",
                    F.explode(F.filter(parr, lambda p: covers(p, F.floor) | covers(p, F.ceil)))
                    .alias("p"))
            .withColumn("_lo", covers(F.col("p"), F.floor))
            .withColumn("_hi", covers(F.col("p"), F.ceil)))
    out = hits.groupBy(*g, "p").agg(
        F.max(F.when(F.col("_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_hi"), F.col("_v"))).alias("_vhi"),
        F.max("_n").alias("n"))
    h = (F.col("n") - 1) * F.col("p")
    frac = h - F.floor(h)
    q = F.when(F.col("_vlo") == F.col("_vhi"), F.col("_vlo")).otherwise(
        F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo")))
    return out.select(*g, "p", q.alias("q"), "n")


def quantile_columns(df: DataFrame, value: str | Column, named_probs: dict[str, float],
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """Wide table: one row per group, one column per named probability."""
    g = list(group_cols)
    long = exact_quantiles(df, value, list(named_probs.values()), g)
    aggs = [F.max(F.when(F.col("p") == float(p), F.col("q"))).alias(name)
            for name, p in named_probs.items()]
    return long.groupBy(*g).agg(*aggs)

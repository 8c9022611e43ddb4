"""Ordered statistics within groups without sorting a whole group in one task.

A window ``partitionBy(group).orderBy(x)`` sends each group to one task. These helpers
split a group into buckets that are monotone in the ordering, order rows within each
bucket, and add the totals of all earlier buckets from a small per-bucket table. The
result equals the plain window, but the largest sort is one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.functions.quantiles import _magnitude_bucket


def magnitude_bucket(x: str | Column) -> Column:
    """Monotone bucket of a double (octave and 1/256th octave of its magnitude)."""
    return _magnitude_bucket(F.col(x) if isinstance(x, str) else x)


def hash_bucket(h: str | Column, bits: int = 12) -> Column:
    """Monotone bucket of a uniformly spread 64-bit hash: its top ``bits`` bits."""
    h = F.col(h) if isinstance(h, str) else h
    return F.shiftright(h, 64 - bits)


def sums_below(df: DataFrame, group_cols: Sequence[str], order_col: str,
               value_cols: Sequence[str], bucket: Column | None = None) -> DataFrame:
    """Add ``<v>_below`` = sum of v over rows of the group with a smaller ``order_col``
    and ``<v>_total`` = the group's sum, for each value column.

    ``order_col`` must be unique within a group (aggregate per value first).
    """
    g = list(group_cols)
    b = bucket if bucket is not None else magnitude_bucket(order_col)
    df = df.withColumn("_bk", b)
    within = Window.partitionBy(*g, "_bk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    for v in value_cols:
        df = df.withColumn(f"_{v}_in", F.coalesce(F.sum(v).over(within), F.lit(0)))
    per_bucket = df.groupBy(*g, "_bk").agg(*[F.sum(v).alias(f"_{v}_bt") for v in value_cols])
    earlier = Window.partitionBy(*g).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    per_bucket = per_bucket.select(
        *g, "_bk",
        *[F.coalesce(F.sum(f"_{v}_bt").over(earlier), F.lit(0)).alias(f"_{v}_off") for v in value_cols],
        *[F.sum(f"_{v}_bt").over(whole).alias(f"{v}_total") for v in value_cols])
    out = df.join(per_bucket, g + ["_bk"])
    for v in value_cols:
        out = out.withColumn(f"{v}_below", F.col(f"_{v}_off") + F.col(f"_{v}_in"))
    return out.drop("_bk", *[f"_{v}_in" for v in value_cols], *[f"_{v}_off" for v in value_cols])


def row_rank(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
             bucket: Column) -> DataFrame:
    """Add ``_rank`` (0-based position in the group's order) and ``_group_rows``.

    ``bucket`` must never decrease along ``order_cols``; ties in ``order_cols`` get
    distinct positions in an arbitrary order, so pass a total order.
    """
    g = list(group_cols)
    df = df.withColumn("_bk", bucket)
    within = Window.partitionBy(*g, "_bk").orderBy(*order_cols)
    df = df.withColumn("_rn", F.row_number().over(within) - 1)
    per_bucket = df.groupBy(*g, "_bk").agg(F.count(F.lit(1)).alias("_bt"))
    earlier = Window.partitionBy(*g).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        *g, "_bk", F.coalesce(F.sum("_bt").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_bt").over(Window.partitionBy(*g)).alias("_group_rows"))
    return (df.join(per_bucket, g + ["_bk"])
            .withColumn("_rank", F.col("_off") + F.col("_rn"))
            .drop("_bk", "_rn", "_off"))

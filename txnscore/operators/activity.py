"""Activity, fraud and heuristic-portfolio reports over clean transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.functions.quantiles import exact_quantiles
from txnscore.functions.stats import ols_line
from txnscore.operators import decisions, features
from txnscore.operators.features import DEFAULT_SNAPSHOT


def _timed(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("event_time").isNotNull())


def time_coverage(clean: DataFrame) -> DataFrame:
    """First and last event, distinct dates, lowest and highest hour."""
    t = F.col("event_time")
    per_day = _timed(clean).groupBy(F.to_date(t).alias("_d")).agg(
        F.min(t).alias("_first"), F.max(t).alias("_last"),
        F.min(F.hour(t)).alias("_hmin"), F.max(F.hour(t)).alias("_hmax"))
    return per_day.agg(F.min("_first").alias("first_time"), F.max("_last").alias("last_time"),
                       F.count(F.lit(1)).alias("dates"), F.min("_hmin").cast("int").alias("min_hour"),
                       F.max("_hmax").cast("int").alias("max_hour"))


def volume_by_hour(clean: DataFrame) -> DataFrame:
    return (_timed(clean).groupBy(F.hour("event_time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("transactions")))


def volume_by_day(clean: DataFrame) -> DataFrame:
    """Transactions per day of month, pooled across months."""
    return (_timed(clean).groupBy(F.dayofmonth("event_time").cast("int").alias("day"))
            .agg(F.count(F.lit(1)).alias("transactions")))


def fraud_by_hour(clean: DataFrame) -> DataFrame:
    return (_timed(clean).where(F.col("fraud_result") == 1)
            .groupBy(F.hour("event_time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("fraud_count")))


def fraud_by_category(clean: DataFrame, n: int = 10) -> DataFrame:
    """The n categories with the highest fraud rate (ties: more rows, then name)."""
    per = (clean.where(F.col("product_category").isNotNull()).groupBy("product_category")
           .agg(F.count(F.lit(1)).alias("TotalTransactions"),
                F.count_if(F.col("fraud_result") == 1).cast("long").alias("FraudCount"))
           .withColumn("FraudRate", F.col("FraudCount") / F.col("TotalTransactions")))
    order = [F.col("FraudRate").desc(), F.col("TotalTransactions").desc(), F.col("product_category")]
    top = per.orderBy(*order).limit(n)
    # ``top`` holds at most n rows, so the unpartitioned rank is over a bounded table
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "product_category", "TotalTransactions", "FraudRate", "FraudCount")


def fraud_by_amount_quintile(clean: DataFrame, q: int = 5) -> DataFrame:
    """Fraud rate per amount quantile bin; equal edges merge, bins are right-closed."""
    a = F.col("amount")
    rows = clean.where(a.isNotNull() & ~F.isnan(a))
    probs = [i / q for i in range(1, q)]
    edges = exact_quantiles(rows, "amount", probs).agg(
        F.array_sort(F.array_distinct(F.collect_list("q"))).alias("_edges"))
    binned = rows.crossJoin(F.broadcast(edges)).withColumn(
        "quintile", F.size(F.filter("_edges", lambda e: e < F.col("amount"))).cast("int"))
    return binned.groupBy("quintile").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("fraud_result") == 1).cast("long").alias("fraud_count"),
        F.min("amount").alias("lower"), F.max("amount").alias("upper")
    ).select("quintile", "rows", "fraud_count", (F.col("fraud_count") / F.col("rows")).alias("fraud_rate"),
             "lower", "upper")


def top_customers(clean: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with most transactions (ties by smaller id)."""
    counts = clean.groupBy("customer_id").agg(F.count(F.lit(1)).alias("TransactionCount"))
    order = [F.col("TransactionCount").desc(), F.col("customer_id")]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "TransactionCount")


def monthly_activity(clean: DataFrame) -> DataFrame:
    """Active customers, transactions and volume per calendar month. Rows are first
    reduced to customer-months, so a very active customer collapses map-side."""
    t = F.col("event_time")
    cm = (_timed(clean).groupBy(F.year(t).alias("year"), F.month(t).alias("month"), "customer_id")
          .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_v")))
    return cm.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_n").cast("long").alias("transactions"),
        F.coalesce(F.sum("_v"), F.lit(0.0)).alias("volume")
    ).select(F.col("year").cast("int"), F.col("month").cast("int"), "active_customers",
             "transactions", "volume")


# ---------------------------------------------------------------- heuristic portfolio

PORTFOLIO_EDGES = (0.3, 0.6)


def heuristic_portfolio(clean: DataFrame, snapshot: str = DEFAULT_SNAPSHOT,
                        caps=(90, 30, 10000)) -> DataFrame:
    """One row per customer: RFM, heuristic risk score, total amount and a three-band
    risk category ('Low Risk' < 0.3 <= 'Medium Risk' < 0.6 <= 'High Risk')."""
    r = decisions.heuristic_risk(features.rfm(clean, snapshot), *caps)
    totals = clean.groupBy("customer_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("TotalTransactionAmount"))
    s = F.col("risk_score")
    cat = F.when(s < PORTFOLIO_EDGES[0], "Low Risk").when(s < PORTFOLIO_EDGES[1], "Medium Risk") \
           .when(s.isNotNull(), "High Risk")
    return r.join(totals, "customer_id").withColumn("risk_category", cat)


def portfolio_kpis(portfolio: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    high = F.count_if(F.col("risk_category") == "High Risk")
    return portfolio.agg(n.alias("total_customers"), high.cast("long").alias("high_risk_count"),
                         (100.0 * high / n).alias("high_risk_pct"),
                         F.avg("risk_score").alias("avg_risk_score"),
                         F.sum("TotalTransactionAmount").alias("total_volume"))


def risk_distribution(portfolio: DataFrame) -> DataFrame:
    per = portfolio.groupBy("risk_category").agg(F.count(F.lit(1)).alias("customers"))
    total = portfolio.agg(F.count(F.lit(1)).alias("_t"))
    return per.crossJoin(F.broadcast(total)).select(
        "risk_category", "customers", (100.0 * F.col("customers") / F.col("_t")).alias("share"))


def segment_profile(portfolio: DataFrame) -> DataFrame:
    return (portfolio.where(F.col("risk_category").isNotNull()).groupBy("risk_category")
            .agg(F.count(F.lit(1)).alias("customers"), F.avg("Recency").alias("Recency_mean"),
                 F.avg("Frequency").alias("Frequency_mean"), F.avg("Monetary").alias("Monetary_mean")))


def segment_trends(portfolio: DataFrame) -> DataFrame:
    """Least-squares lines of Monetary on Frequency and on Recency per risk category."""
    rows = portfolio.where(F.col("risk_category").isNotNull())
    long = rows.select("risk_category", F.col("Monetary").cast("double").alias("y"), F.explode(F.array(
        F.struct(F.lit("Frequency").alias("x"), F.col("Frequency").cast("double").alias("xv")),
        F.struct(F.lit("Recency").alias("x"), F.col("Recency").cast("double").alias("xv")))).alias("_p")
    ).select("risk_category", "y", "_p.x", "_p.xv")
    slope, intercept, r2 = ols_line(F.col("y"), F.col("xv"))
    return long.groupBy("risk_category", "x").agg(
        F.count("xv").alias("points"), slope.alias("slope"), intercept.alias("intercept"),
        r2.alias("r2"))

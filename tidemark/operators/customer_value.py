"""Customer lifetime value, purchase sequences and churn risk.

Every operator here first aggregates to one row per customer (or per customer
and order, or per customer and month), so map-side combining absorbs customers
that hold a large share of the orders. The one ordered computation per
customer, :func:`purchase_sequence`, ranks with
:func:`tidemark.operators.ordering.ordered_positions`, which splits a hot
customer over several tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import month_start, today_utc
from tidemark.operators.ordering import ordered_positions


def completed_customer_orders(orders: DataFrame, status: str = "completed") -> DataFrame:
    """Rows with exactly the given status and a customer."""
    return orders.where((F.col("order_status") == F.lit(status)) & F.col("customer_id").isNotNull())


def customer_ltv(orders: DataFrame) -> DataFrame:
    """Per customer over all completed orders: first and last order date,
    tenure in days, distinct orders, total revenue and average order value."""
    g = completed_customer_orders(orders).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("order_amount").alias("total_revenue"),
    )
    return g.select(
        "customer_id", "first_order_date", "last_order_date",
        F.datediff("last_order_date", "first_order_date").cast("bigint").alias("tenure_days"),
        F.col("order_count").cast("bigint").alias("order_count"),
        "total_revenue",
        F.when(F.col("order_count") > 0, F.col("total_revenue") / F.col("order_count"))
        .cast("double").alias("avg_order_value"),
    )


def new_vs_returning(orders: DataFrame) -> DataFrame:
    """Per month: customers buying for the first time and returning customers,
    with their revenue (0 when none)."""
    cm = completed_customer_orders(orders).groupBy(
        "customer_id", month_start(F.col("order_date")).alias("month")
    ).agg(F.sum("order_amount").alias("rev"))
    cm = cm.withColumn("_first", F.min("month").over(Window.partitionBy("customer_id")))
    is_new = F.col("month") == F.col("_first")
    zero = F.lit(0).cast("decimal(38,2)")
    return cm.groupBy("month").agg(
        F.count_if(is_new).cast("bigint").alias("new_customers"),
        F.count_if(~is_new).cast("bigint").alias("returning_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("rev"))), zero).cast("double").alias("new_revenue"),
        F.coalesce(F.sum(F.when(~is_new, F.col("rev"))), zero).cast("double").alias("returning_revenue"),
    )


def purchase_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's orders by date (then order id) and add the days
    since the previous order (NULL for the first)."""
    per_order = completed_customer_orders(orders).where(F.col("order_id").isNotNull()).groupBy(
        "customer_id", "order_id").agg(
        F.min("order_date").alias("order_date"), F.sum("order_amount").alias("amount"))
    ranked = ordered_positions(per_order, [F.col("order_date"), F.col("order_id")], keys=["customer_id"],
                               previous=["order_date"], position_col="order_seq")
    return ranked.select(
        "customer_id", "order_id", "order_date", "amount", "order_seq",
        F.datediff("order_date", "prev_order_date").cast("bigint").alias("days_since_prev"),
    )


def churn_risk(orders: DataFrame, as_of: dt.date | None = None, factor: float = 2.0) -> DataFrame:
    """Customers with at least two distinct order dates whose days since the
    last order exceed ``factor`` times their usual gap, where the usual gap is
    (last - first) / (distinct dates - 1). ``as_of`` defaults to today, UTC."""
    as_of = as_of or today_utc()
    g = completed_customer_orders(orders).groupBy("customer_id").agg(
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_date").alias("_dates"),
    ).where(F.col("_dates") >= 2)
    gap = F.datediff("last_order_date", "_first") / (F.col("_dates") - 1)
    since = F.datediff(F.lit(as_of), F.col("last_order_date")).cast("bigint")
    return g.select(
        "customer_id", "last_order_date", since.alias("days_since_last"),
        gap.cast("double").alias("usual_gap_days"),
        (since > F.lit(factor) * gap).alias("at_risk"),
    )

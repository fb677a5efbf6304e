"""Cohort retention and cohort lifetime value.

A customer's cohort is the month of their first completed order since a start
date. For each cohort and each month after it the report counts active
customers, revenue and retention against the cohort's size.

All customer-level work is an aggregate keyed by (customer, month), so a
customer with a large share of the orders is combined map-side; the windows run
over cohort-by-month rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import month_label, month_start, months_between_starts
from tidemark.functions.rounding import div_round, div_round_decimal, unscaled
from tidemark.functions.text import percent_text

HORIZON = 12

# Grades of a cohort by its month-3 retention rate (percent): at least 40, 30 and 20.
QUALITY_THRESHOLDS = (40, 30, 20)
QUALITY_LABELS = ("excellent", "standard", "needs improvement", "problem")


def completed_since(orders: DataFrame, start: dt.date, status: str = "completed") -> DataFrame:
    """Orders with exactly the given status, dated on or after ``start``, with a customer."""
    return orders.where(
        (F.col("order_status") == F.lit(status)) & (F.col("order_date") >= F.lit(start))
        & F.col("customer_id").isNotNull())


def customer_monthly_orders(orders: DataFrame, start: dt.date) -> DataFrame:
    """Per customer and order month: revenue, distinct orders and cohort month.

    The cohort month is the customer's first order month, so joining the orders
    back to a first-purchase table is not needed.
    """
    monthly = completed_since(orders, start).groupBy(
        "customer_id", month_start(F.col("order_date")).alias("order_month")
    ).agg(
        F.sum("order_amount").alias("monthly_revenue"),
        F.count_distinct("order_id").alias("order_count"),
    )
    return monthly.withColumn(
        "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))


def cohort_activity(monthly: DataFrame) -> DataFrame:
    """Per cohort and month offset: active customers, revenue (exact decimal)
    and the mean revenue of active customers."""
    return monthly.groupBy(
        "cohort_month", months_between_starts(F.col("order_month"), F.col("cohort_month")).alias("months_since_first")
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monthly_revenue").alias("revenue"),
        F.count("monthly_revenue").alias("_n_rev"),
    )


def retention_matrix_exact(orders: DataFrame, start: dt.date) -> DataFrame:
    """Long-form cohort table with revenue kept as exact decimals."""
    act = cohort_activity(customer_monthly_orders(orders, start))
    by_cohort = Window.partitionBy("cohort_month")
    w = by_cohort.orderBy("months_since_first")
    act = act.withColumns({
        "cohort_size": F.max(F.when(F.col("months_since_first") == 0, F.col("customers"))).over(by_cohort),
        "cumulative_revenue": F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "prev_month_customers": F.lag("customers").over(w),
    })
    return act


def retention_matrix(orders: DataFrame, start: dt.date) -> DataFrame:
    """Cohort retention in long form, one row per cohort and month with orders.

    ``retention_rate`` = customers * 100 / cohort size (2 places);
    ``prev_month_customers`` is the previous offset that has a row (empty months
    are skipped); ``month_over_month_change`` = (customers - prev) * 100 / prev
    (2 places), NULL unless prev > 0.
    """
    m = retention_matrix_exact(orders, start)
    prev = F.col("prev_month_customers")
    return m.select(
        "cohort_month",
        F.col("months_since_first").cast("bigint").alias("months_since_first"),
        F.col("customers").cast("bigint").alias("customers"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        div_round(F.col("customers") * 100, F.col("cohort_size"), 2).alias("retention_rate"),
        F.col("revenue").cast("double").alias("revenue"),
        F.when(F.col("_n_rev") > 0, F.col("revenue").cast("double") / F.col("_n_rev")).alias("avg_revenue_per_customer"),
        F.col("cumulative_revenue").cast("double").alias("cumulative_revenue"),
        prev.cast("bigint").alias("prev_month_customers"),
        F.when(prev > 0, div_round((F.col("customers") - prev) * 100, prev, 2)).alias("month_over_month_change"),
    )


def retention_pivot(matrix: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """One row per cohort: ``month_0_users`` and retention ``month_0`` ..
    ``month_<horizon>``; months without orders are NULL."""
    cells = [
        F.max(F.when(F.col("months_since_first") == k, F.col("retention_rate"))).alias(f"month_{k}")
        for k in range(horizon + 1)
    ]
    return matrix.groupBy("cohort_month").agg(
        F.max("cohort_size").cast("bigint").alias("month_0_users"), *cells)


def cohort_quality(rate, thresholds=QUALITY_THRESHOLDS, labels=QUALITY_LABELS):
    """Grade from a retention rate; NULL (no data yet) gets the lowest grade."""
    hi, mid, lo = thresholds
    return (F.when(rate >= hi, labels[0]).when(rate >= mid, labels[1])
            .when(rate >= lo, labels[2]).otherwise(labels[3]))


def retention_report(pivot: DataFrame, horizon: int = HORIZON, grade_month: int = 3) -> DataFrame:
    """Printable cohort table: ``yyyy-MM`` label, initial size, ``M0``..``M12``
    as percent texts ('12.5%'), and a quality grade; newest cohort first."""
    return pivot.select(
        month_label(F.col("cohort_month")).alias("cohort"),
        F.col("month_0_users").alias("initial_customers"),
        *[percent_text(F.col(f"month_{k}")).alias(f"M{k}") for k in range(horizon + 1)],
        cohort_quality(F.col(f"month_{grade_month}")).alias("cohort_quality"),
    ).orderBy(F.col("cohort").desc())


def cohort_ltv(matrix_exact: DataFrame, months=(3, 6, 12), factor: str = "1.8") -> DataFrame:
    """Per cohort, cumulative revenue per acquired customer after 3, 6 and 12
    months (2 places) and a 12-month prediction = ltv_6m * ``factor`` (2 places)."""
    cum = {
        k: F.max(F.when(F.col("months_since_first") == k, F.col("cumulative_revenue")))
        for k in months
    }
    g = matrix_exact.groupBy("cohort_month").agg(
        F.max("cohort_size").alias("_size"), *[cum[k].alias(f"_cum_{k}") for k in months])
    ltv = {k: div_round_decimal(unscaled(F.col(f"_cum_{k}")), F.col("_size") * 100, 2) for k in months}
    six = ltv[6]
    predicted = F.round(six * F.lit(factor).cast("decimal(10,4)"), 2)
    return g.select(
        month_label(F.col("cohort_month")).alias("cohort"),
        *[ltv[k].cast("double").alias(f"ltv_{k}m") for k in months],
        predicted.cast("double").alias("predicted_ltv_12m"),
    )

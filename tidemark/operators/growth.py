"""Revenue over time: monthly totals, year over year, moving averages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import month_start
from tidemark.functions.rounding import div_round, unscaled


def year_filter(sales: DataFrame, year: int, date_col: str = "order_date") -> DataFrame:
    """Rows of one calendar year, as a half-open date range the scan can prune on."""
    return sales.where((F.col(date_col) >= F.lit(dt.date(year, 1, 1)))
                       & (F.col(date_col) < F.lit(dt.date(year + 1, 1, 1))))


def monthly_revenue(sales: DataFrame, year: int, date_col: str = "order_date",
                    amount_col: str = "order_amount") -> DataFrame:
    """Revenue per month of ``year`` (months with at least one row)."""
    return year_filter(sales, year, date_col).groupBy(month_start(F.col(date_col)).alias("month")).agg(
        F.sum(amount_col).cast("double").alias("revenue"))


def year_over_year(sales: DataFrame, year: int, date_col: str = "order_date",
                   amount_col: str = "order_amount") -> DataFrame:
    """Each month of ``year`` against the same month a year earlier.

    One scan of the two years and one aggregate by month of year with
    conditional sums; no join. ``growth_rate`` = (current - previous) / previous
    * 100, 2 places, NULL when previous is NULL or 0. Months only in the earlier
    year give no row.
    """
    d = F.col(date_col)
    two_years = sales.where((d >= F.lit(dt.date(year - 1, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1))))
    is_cur = F.year(d) == year
    g = two_years.groupBy(F.month(d).alias("_m")).agg(
        F.count_if(is_cur).alias("_rows"),
        F.sum(F.when(is_cur, F.col(amount_col))).alias("_cur"),
        F.sum(F.when(~is_cur, F.col(amount_col))).alias("_prev"),
    ).where(F.col("_rows") > 0)
    cur, prev = F.col("_cur"), F.col("_prev")
    growth = F.when(prev != 0, div_round((unscaled(cur) - unscaled(prev)) * 100, unscaled(prev), 2))
    return g.select(
        F.make_date(F.lit(year), F.col("_m"), F.lit(1)).alias("month"),
        cur.cast("double").alias("current_revenue"),
        prev.cast("double").alias("previous_revenue"),
        growth.alias("growth_rate"),
    )


def moving_average_revenue(orders: DataFrame, days: int = 7, status: str = "completed") -> DataFrame:
    """Daily revenue of completed orders with a trailing ``days``-day average.

    Covers every day from the first to the last order date, empty days as 0.
    One scan and one aggregate give one row per order day; each day row then
    fills the gap up to the next order day (``lead`` and ``sequence``), and the
    trailing sum is a window over those rows. Both windows run over one row per
    calendar day, a table bounded by the date range, not by the number of orders.
    """
    done = orders.where(F.col("order_status") == F.lit(status))
    daily = done.groupBy(F.col("order_date").alias("_d")).agg(F.sum("order_amount").alias("_rev"))
    by_day = Window.orderBy("_d")
    ends = daily.withColumn("_gap_end", F.coalesce(F.date_sub(F.lead("_d").over(by_day), 1), F.col("_d")))
    filled = ends.select("_d", "_rev", F.explode(F.sequence(F.col("_d"), F.col("_gap_end"))).alias("day"))
    zero = F.lit(0).cast("decimal(38,2)")
    revenue = F.when(F.col("day") == F.col("_d"), F.coalesce(F.col("_rev"), zero)).otherwise(zero)
    cal = filled.select("day", revenue.alias("revenue"))
    trailing = Window.orderBy("day").rowsBetween(-(days - 1), Window.currentRow)
    return cal.select(
        "day",
        F.col("revenue").cast("double").alias("revenue"),
        (F.sum("revenue").over(trailing).cast("double") / days).alias("ma_7d"),
    )

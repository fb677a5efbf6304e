"""Outlier days in a sales series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_sales_anomalies(sales: DataFrame, threshold: float = 3.0, group_col: str = "channel",
                          date_col: str = "order_date", amount_col: str = "amount") -> DataFrame:
    """Days whose total per group lies ``threshold`` or more population standard
    deviations from the group's mean daily total.

    Daily totals are one aggregate; the per-group mean and deviation are a
    window over the daily rows of a group (one row per day, bounded by the
    calendar, not by the number of sales).
    """
    daily = sales.where(F.col(date_col).isNotNull() & F.col(amount_col).isNotNull()).groupBy(
        group_col, date_col).agg(F.sum(amount_col).alias("total"))
    w = Window.partitionBy(group_col)
    stats = daily.withColumns({
        "mean": F.avg(F.col("total").cast("double")).over(w),
        "std": F.stddev_pop(F.col("total").cast("double")).over(w),
    })
    out = stats.where((F.col("std") > 0) & (F.abs(F.col("total") - F.col("mean")) >= F.lit(threshold) * F.col("std")))
    return out.select(group_col, date_col, "total", "mean", "std",
                      ((F.col("total") - F.col("mean")) / F.col("std")).alias("z"))

"""Stock turnover of products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def inventory_turnover(lines: DataFrame, orders: DataFrame, stock: DataFrame, year: int) -> DataFrame:
    """How often each product's stock was sold in ``year`` and how many days it lasts.

    Sold are the lines of orders completed in the year, each once, however many payments an order has; returns reduce
    them. The average stock is the mean count of each site, summed over the sites. ``turnover`` is NULL unless
    that is above 0, ``days_of_stock`` unless the turnover is.
    """
    done = orders.where((F.col("order_status") == "completed") & (F.year("order_date") == year)).select("order_id").distinct()
    sold = (lines.where(F.col("product_code").isNotNull()).dropDuplicates(["order_id", "line_no"]).join(done, "order_id", "left_semi")
            .groupBy("product_code").agg(F.sum("quantity").alias("units_sold")))
    counts = stock.where(F.year("stock_date") == year).dropDuplicates(["site_id", "product_code", "stock_date"]).where("units_on_hand is not null")
    held = (counts.groupBy("product_code", "site_id").agg(F.avg("units_on_hand").alias("mean"))
            .groupBy("product_code").agg(F.sum("mean").alias("avg_units_on_hand")))
    out = sold.join(held, "product_code", "full").withColumn("units_sold", F.coalesce("units_sold", F.lit(0)).cast("bigint"))
    out = out.withColumn("turnover", F.when(F.col("avg_units_on_hand") > 0, F.col("units_sold") / F.col("avg_units_on_hand")))
    return out.select("product_code", "units_sold", "avg_units_on_hand", "turnover",
                      F.when(F.col("turnover") > 0, 365 / F.col("turnover")).alias("days_of_stock"))

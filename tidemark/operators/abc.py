"""ABC classification by cumulative revenue share.

Items are ranked by revenue (descending, then by name) and classed A while the
share accumulated before them is below 80%, B below 95%, C otherwise. Ranking
and running totals use :func:`tidemark.operators.ordering.ordered_positions`,
so no single task holds the whole ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import ordered_positions

# Cumulative-share limits of classes A and B.
CLASS_LIMITS = ("0.8", "0.95")


def abc_classify(revenue: DataFrame, item_col: str, revenue_col: str = "revenue",
                 limits=CLASS_LIMITS, nulls_last: bool = True) -> DataFrame:
    """Rank items by revenue and add share, cumulative share and class.

    Shares of a total of zero are NULL.

    Comparisons with the class limits are exact: (running - revenue) * 100 is
    compared with limit * 100 * total on integers or decimals.
    """
    item = F.col(item_col)
    order = [F.col(revenue_col).desc(), item.asc_nulls_last() if nulls_last else item.asc()]
    ranked = ordered_positions(revenue, order, running=revenue_col, position_col="rank")
    total = revenue.agg(F.sum(revenue_col).alias("t")).first()["t"]
    t = F.lit(total)
    running = F.col(f"running_{revenue_col}")
    before = running - F.col(revenue_col)
    a, b = (F.lit(x).cast("decimal(10,4)") for x in limits)
    cls: Column = (F.when(before < a * t, "A").when(before < b * t, "B").otherwise("C"))
    return ranked.select(
        item_col, revenue_col, "rank",
        F.try_divide(F.col(revenue_col).cast("double"), t.cast("double")).alias("share"),
        F.try_divide(running.cast("double"), t.cast("double")).alias("cumulative_share"),
        cls.alias("abc_class"),
    )


def category_abc(sales: DataFrame) -> DataFrame:
    """ABC classes of product categories by summed sale amounts (NULL category last)."""
    rev = sales.where(F.col("amount").isNotNull()).groupBy("product_category").agg(
        F.sum("amount").alias("revenue"))
    return abc_classify(rev, "product_category")


def product_abc(lines: DataFrame) -> DataFrame:
    """ABC classes of products by line revenue quantity * unit price (returns subtract)."""
    rev = lines.where(F.col("product_code").isNotNull() & F.col("unit_price").isNotNull()).groupBy(
        "product_code").agg(F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("revenue"))
    return abc_classify(rev, "product_code")

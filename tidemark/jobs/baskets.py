"""Basket analysis jobs over itemised order lines (``order_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import basket
from tidemark.operators.abc import product_abc
from tidemark.operators.stock import inventory_turnover
from tidemark.session import use_utc
from tidemark.sources.tables import source_scan

PAIR_SUPPORT = 0.0005
ITEMSET_SUPPORT = 0.002


def _lines(spark: SparkSession, base_dir: str, columns) -> DataFrame:
    use_utc(spark)
    return source_scan(spark, base_dir, "order_lines", columns)


def _baskets(spark, base_dir):
    return basket.baskets(_lines(spark, base_dir, ["order_id", "product_code"]))


def basket_pairs_job(spark, base_dir):
    """Product pairs with support, confidence and lift."""
    return basket.basket_pairs(_baskets(spark, base_dir), PAIR_SUPPORT)


def cross_sell_top_job(spark, base_dir):
    """Top five cross-sell partners of each product."""
    return basket.cross_sell_top(basket.basket_pairs(_baskets(spark, base_dir), PAIR_SUPPORT), 5)


def frequent_itemsets_job(spark, base_dir):
    """Product sets of one to three items in at least 0.2% of baskets."""
    return basket.frequent_itemsets(_baskets(spark, base_dir), ITEMSET_SUPPORT, max_size=3)


def product_abc_analysis_job(spark, base_dir):
    """Products classed A, B, C by cumulative line revenue."""
    return product_abc(_lines(spark, base_dir, ["product_code", "quantity", "unit_price"]))


def customer_product_offers_job(spark, base_dir):
    """The five products to offer each customer next."""
    pairs = basket.basket_pairs(_baskets(spark, base_dir), PAIR_SUPPORT)
    orders = source_scan(spark, base_dir, "shop_orders", ["order_id", "customer_id", "order_status"])
    return basket.customer_offers(_lines(spark, base_dir, ["order_id", "product_code"]), orders, pairs)


def inventory_turnover_job(spark, base_dir):
    """Stock turnover and days of stock of each product in 2025."""
    return inventory_turnover(
        _lines(spark, base_dir, ["order_id", "line_no", "product_code", "quantity"]),
        source_scan(spark, base_dir, "shop_orders", ["order_id", "order_date", "order_status"]),
        source_scan(spark, base_dir, "stock_levels"), 2025)

"""Market-basket analysis: frequent product sets, pair rules, cross-sell lists.

A basket is the set of distinct products of one order. Frequent sets are
mined with Spark MLlib's parallel FP-Growth, which grows conditional trees per
item group on the executors instead of listing every product pair of every
basket. Counts are exact: FP-Growth keeps every set whose basket count reaches
the threshold, and the threshold is applied here again on exact integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def baskets(lines: DataFrame, order_col: str = "order_id", item_col: str = "product_code") -> DataFrame:
    """One row per order with at least one product: its distinct products.

    ``collect_set`` is combined map-side, and a basket is bounded by the number
    of distinct products, however many lines an order has.
    """
    return (lines.where(F.col(item_col).isNotNull()).groupBy(order_col)
            .agg(F.array_sort(F.collect_set(item_col)).alias("items")))


def min_count(min_support: float, n: int) -> int:
    """Smallest basket count whose support count / n reaches ``min_support``."""
    return max(1, math.ceil(Fraction(str(min_support)) * n))


@contextmanager
def _kept(df: DataFrame) -> Iterator[None]:
    """Keep the rows of ``df`` for several passes, unless the caller keeps them already.

    Spark may size the kept partitions by their data, as it does for other results:
    FP-Growth grows one group of trees per partition, and needless ones cost time.
    """
    if df.storageLevel.useMemory or df.storageLevel.useDisk:
        yield
        return
    conf, name = df.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        df.persist()
    finally:
        conf.set(name, before)
    try:
        yield
    finally:
        df.unpersist()


def frequent_itemsets(basket_df: DataFrame, min_support: float, max_size: int | None = None,
                      n: int | None = None) -> DataFrame:
    """Sets of products in at least ``min_support`` of the baskets: ``items``
    (sorted), ``size``, ``orders`` (baskets containing all) and ``support``.
    ``n`` is the number of baskets when already known."""
    with _kept(basket_df):
        n = basket_df.count() if n is None else n
        if n == 0:
            return basket_df.sparkSession.createDataFrame(
                [], "items array<string>, size int, orders bigint, support double")
        need = min_count(min_support, n)
        # A slightly lower fraction for FP-Growth (which rounds up a float product),
        # then the exact integer threshold.
        model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / n, minConfidence=1.0).fit(basket_df)
        # FP-Growth lists sets only when they are read. Reading one shuffles its trees while
        # the baskets are kept; all later reads start from those trees.
        model.freqItemsets.take(1)
    sets = model.freqItemsets.where(F.col("freq") >= need)
    if max_size is not None:
        sets = sets.where(F.size("items") <= max_size)
    return sets.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("orders"), (F.col("freq") / F.lit(n)).alias("support"))


def basket_pairs(basket_df: DataFrame, min_support: float) -> DataFrame:
    """Product pairs a < b bought together in at least ``min_support`` of the
    baskets, with support, confidence both ways and lift."""
    with _kept(basket_df):
        n = basket_df.count()
        sets = frequent_itemsets(basket_df, min_support, max_size=2, n=n)
    # A product's own count reaches its pairs through a window, so the sets are listed once.
    own = F.max(F.when(F.col("size") == 1, F.col("orders"))).over(Window.partitionBy("item"))
    members = sets.select("items", "size", "orders", F.explode("items").alias("item")).withColumn("n_item", own).where("size = 2")
    a, b = F.col("items")[0], F.col("items")[1]
    j = members.groupBy(a.alias("product_a"), b.alias("product_b"), F.col("orders").alias("orders_ab")).agg(
        F.max(F.when(F.col("item") == a, F.col("n_item"))).alias("n_a"), F.max(F.when(F.col("item") == b, F.col("n_item"))).alias("n_b"))
    total = F.lit(float(n))
    support = F.col("orders_ab") / total
    return j.select(
        "product_a", "product_b", "orders_ab", support.alias("support"),
        (F.col("orders_ab") / F.col("n_a")).alias("confidence_a_b"),
        (F.col("orders_ab") / F.col("n_b")).alias("confidence_b_a"),
        (support / ((F.col("n_a") / total) * (F.col("n_b") / total))).alias("lift"),
    )


def cross_sell_top(pairs: DataFrame, top: int = 5) -> DataFrame:
    """For each product, its ``top`` partners by lift, then pair count, then code.

    The window runs per product over its frequent partners only, a list bounded
    by the number of frequent products.
    """
    both = pairs.select(F.col("product_a").alias("product"), F.col("product_b").alias("partner"), "orders_ab", "lift",
                        F.col("confidence_a_b").alias("confidence")).unionByName(
        pairs.select(F.col("product_b").alias("product"), F.col("product_a").alias("partner"), "orders_ab", "lift",
                     F.col("confidence_b_a").alias("confidence")))
    w = Window.partitionBy("product").orderBy(F.col("lift").desc(), F.col("orders_ab").desc(), F.col("partner"))
    ranked = both.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("product", "rank", "partner", "orders_ab", "lift", "confidence")


def customer_offers(lines: DataFrame, orders: DataFrame, pairs: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products to offer each customer, with the owned product that speaks most for each.

    A customer owns what completed orders hold. A product pairs with an owned one as in ``pairs``; its score is the greatest
    confidence over the owned products, ties going to the smaller code.

    Pairs are few however many orders there are, as each needs its share of the baskets, so they are numbered and
    broadcast. Lines of products without a pair are dropped before they move. All but ``top - 1`` of the partners that come
    before an offer in an owned product's list must be owned too, so the rest of a long list is not joined.
    """
    rules = pairs.select(F.col("product_a").alias("because_of"), F.col("product_b").alias("offer"), F.col("confidence_a_b").alias("score")).unionAll(
        pairs.select("product_b", "product_a", "confidence_b_a"))
    # Rules by number are in the order of the offers: greatest score first, then smallest codes.
    rules = rules.withColumn("rule", F.row_number().over(Window.orderBy(F.col("score").desc(), "offer", "because_of")))
    partners = rules.select("because_of", "rule", F.min("rule").over(Window.partitionBy("offer")).alias("offer_no"),
                            F.row_number().over(Window.partitionBy("because_of").orderBy("rule")).alias("place"))
    # Each product also leads to itself, by rule 0, which takes owned products off the offers.
    itself = rules.groupBy(F.col("offer").alias("because_of")).agg(F.lit(0).alias("rule"), F.min("rule").alias("offer_no"), F.lit(0).alias("place"))

    bought = orders.where((F.col("order_status") == "completed") & F.col("customer_id").isNotNull()).select("order_id", "customer_id").distinct()
    owned = (lines.select("order_id", F.col("product_code").alias("because_of")).join(F.broadcast(itself.select("because_of")), "because_of", "left_semi")
             .join(bought, "order_id").select("customer_id", "because_of").distinct()
             .withColumn("owned", F.count(F.lit(1)).over(Window.partitionBy("customer_id"))))
    offers = (owned.join(F.broadcast(partners.unionByName(itself)), "because_of").where(F.col("place") < F.col("owned") + top)
              .groupBy("customer_id", "offer_no").agg(F.min("rule").alias("rule")).where("rule > 0"))
    ranked = offers.select("customer_id", "rule", F.row_number().over(Window.partitionBy("customer_id").orderBy("rule")).alias("rank")).where(F.col("rank") <= top)
    return (ranked.join(F.broadcast(rules), "rule")
            .select("customer_id", "rank", F.col("offer").alias("product_code"), "because_of", "score"))

"""A model of which customers will buy nothing in the next half year."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days of purchases that make a customer active, and days without one that count as churn.
ACTIVE_DAYS, CHURN_DAYS = 365, 180
FEATURES = ("recency", "days_365", "days_90", "days_all", "tenure", "gap", "recency_by_gap", "log_spend")


def behaviour(orders: DataFrame, cut: dt.date) -> DataFrame:
    """One row per customer active before ``cut``: what their purchases up to then tell.

    Purchases are completed orders of known customers; several on one day count as one purchase day.
    """
    day, end = F.col("order_date"), F.lit(cut)
    days = (orders.where((F.col("order_status") == "completed") & F.col("customer_id").isNotNull() & (day < end))
            .groupBy("customer_id", "order_date").agg(F.sum("order_amount").alias("spend")))
    ago = F.date_diff(end, day)
    found = days.groupBy("customer_id").agg(
        F.min(ago).alias("recency"), F.max(ago).alias("tenure"), F.count_if(ago <= ACTIVE_DAYS).alias("days_365"),
        F.count_if(ago <= 90).alias("days_90"), F.count("*").alias("days_all"),
        F.log1p(F.greatest(F.coalesce(F.sum("spend").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_spend"))
    gap = F.when(F.col("days_all") > 1, (F.col("tenure") - F.col("recency")) / (F.col("days_all") - 1)).otherwise(float(ACTIVE_DAYS))
    return (found.where(F.col("recency") <= ACTIVE_DAYS).withColumn("gap", gap)
            .withColumn("recency_by_gap", F.col("recency") / F.greatest("gap", F.lit(1.0))))


def outcomes(orders: DataFrame, cut: dt.date) -> DataFrame:
    """``behaviour`` at ``cut`` with ``churned``: 1 if no purchase follows within half a year, else 0."""
    day = F.col("order_date")
    back = (orders.where((F.col("order_status") == "completed") & (day >= F.lit(cut)) & (day < F.lit(cut + dt.timedelta(days=CHURN_DAYS))))
            .select("customer_id").distinct().withColumn("back", F.lit(1)))
    return behaviour(orders, cut).join(back, "customer_id", "left").withColumn("churned", F.when(F.col("back").isNull(), 1.0).otherwise(0.0)).drop("back")


def churn_probability(orders: DataFrame, cut: dt.date, periods: int = 3) -> DataFrame:
    """Probability that each customer active before ``cut`` buys nothing in the half year from then on.

    Learned from customers as they were 1 to ``periods`` half years before ``cut``, whose outcomes had come by then; no
    later row has an influence. Without both outcomes to learn from, all get the share that churned, or 0.5.
    """
    known = orders.where(F.col("order_date") < F.lit(cut))
    now = behaviour(known, cut)
    cuts: Sequence[dt.date] = [cut - dt.timedelta(days=CHURN_DAYS * i) for i in range(1, periods + 1)]
    past = outcomes(known, cuts[0])
    for earlier in cuts[1:]:
        past = past.unionByName(outcomes(known, earlier))
    seen = past.agg(F.avg("churned").alias("share")).first()["share"]
    if seen is None or seen in (0.0, 1.0):
        return now.select("customer_id", F.lit(0.5 if seen is None else seen).alias("churn_probability"))
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                             GBTClassifier(labelCol="churned", maxDepth=4, maxIter=20, stepSize=0.15, subsamplingRate=0.8, seed=7)]).fit(past)
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))

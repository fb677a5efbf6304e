"""RFM (recency, frequency, monetary) customer segmentation.

Customers are scored 1-4 on each dimension against the quartiles of all
customers, the three scores are combined into a code such as ``"434"``, and the
code is mapped to one of nine marketing segments, each with a recommended action.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import today_utc
from tidemark.functions.rounding import div_round, unscaled
from tidemark.operators.ordering import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)

# Marketing action recommended for each RFM segment.
RECOMMENDED_ACTIONS = {
    "Champions": "VIP program, early product access",
    "Loyal Customers": "Referral program, review requests",
    "Potential Loyalists": "Membership offer, cross-sell",
    "Recent Customers": "Onboarding, product education",
    "At Risk": "Special offer, collect feedback",
    "Cant Lose Them": "Urgent re-engagement",
    "Hibernating": "Reactivation campaign",
    "Lost": "Win-back campaign",
    "Others": "Standard marketing",
}


def completed_orders(status: str = "completed") -> Column:
    """Predicate for orders whose status equals ``status`` exactly."""
    return F.col("order_status") == F.lit(status)


def lookback_filter(orders: DataFrame, as_of: dt.date, days: int = 365) -> DataFrame:
    """Orders dated on or after ``as_of - days``; later dates are kept (no upper bound)."""
    return orders.where(F.col("order_date") >= F.date_sub(F.lit(as_of), days))


def rfm_base(orders: DataFrame, as_of: dt.date | None = None, days: int = 365,
             status: str = "completed") -> DataFrame:
    """Per customer over completed orders of the lookback window (``as_of``
    defaults to today, UTC).

    ``last_order_date``; ``recency_days`` from it to ``as_of``; ``frequency`` =
    distinct order ids; ``monetary`` = sum of amounts over all rows (split
    payments and repeated rows included). NULL customers form one row.
    The distinct count is planned as a two-level aggregate, so a customer with a
    large share of the orders is combined map-side and does not load one task.
    """
    as_of = as_of or today_utc()
    recent = lookback_filter(orders.where(completed_orders(status)), as_of, days)
    agg = recent.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("order_amount").alias("monetary"),
    )
    return agg.select(
        "customer_id", "last_order_date",
        F.datediff(F.lit(as_of), F.col("last_order_date")).cast("bigint").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
    )


def _quartile_row(spark, values: Mapping[str, list], monetary_type: str):
    cols = []
    data = []
    for prefix, name, typ in (("r", "recency_days", "bigint"), ("f", "frequency", "bigint"),
                              ("m", "monetary", monetary_type)):
        for q, v in zip(("p25", "p50", "p75"), values[name]):
            cols.append(f"{prefix}_{q} {typ}")
            data.append(None if v is None else (int(v) if typ == "bigint" else v))
    return spark.createDataFrame([tuple(data)], ", ".join(cols))


def exact_quartile_values(base: DataFrame) -> dict:
    """Exact quartiles as nine scalars ``r_p25`` .. ``m_p75``.

    The q-quantile of n sorted values is the one at position ceil(q * n).
    """
    values = exact_quantiles(base, ["recency_days", "frequency", "monetary"], QUARTILES)
    out = {}
    for prefix, name in (("r", "recency_days"), ("f", "frequency"), ("m", "monetary")):
        for q, v in zip(("p25", "p50", "p75"), values[name]):
            out[f"{prefix}_{q}"] = None if v is None else (v if prefix == "m" else int(v))
    return out


def rfm_quartiles(base: DataFrame) -> DataFrame:
    """Exact p25, p50, p75 of recency, frequency and monetary (one row)."""
    values = exact_quartile_values(base)
    mtype = dict(base.dtypes)["monetary"]
    grouped = {name: [values[f"{p}_{q}"] for q in ("p25", "p50", "p75")]
               for p, name in (("r", "recency_days"), ("f", "frequency"), ("m", "monetary"))}
    return _quartile_row(base.sparkSession, grouped, mtype)


def rfm_quartiles_approx(base: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate RFM quartiles from mergeable sketches (one aggregate).

    ``percentile_approx`` returns values of the column whose rank is within
    n / ``accuracy`` of the exact rank.
    """
    q = list(QUARTILES)
    row = base.agg(
        F.percentile_approx("recency_days", q, accuracy).alias("r"),
        F.percentile_approx("frequency", q, accuracy).alias("f"),
        F.percentile_approx("monetary", q, accuracy).alias("m"),
    )
    mtype = dict(base.dtypes)["monetary"]
    return row.select(
        *[F.get("r", i).cast("bigint").alias(f"r_{p}") for i, p in enumerate(("p25", "p50", "p75"))],
        *[F.get("f", i).cast("bigint").alias(f"f_{p}") for i, p in enumerate(("p25", "p50", "p75"))],
        *[F.get("m", i).cast(mtype).alias(f"m_{p}") for i, p in enumerate(("p25", "p50", "p75"))],
    )


def _higher_is_better(c: Column, p25, p50, p75) -> Column:
    return F.when(c >= p75, 4).when(c >= p50, 3).when(c >= p25, 2).otherwise(1)


def rfm_scores(base: DataFrame, quartiles: Mapping[str, object]) -> DataFrame:
    """Add recency, frequency and monetary scores 1-4.

    Recency scores 4 at or below p25, 3 at or below p50, 2 at or below p75, else
    1. Frequency and monetary score 4 at or above p75, 3 at or above p50, 2 at or
    above p25, else 1; ties take the better score and NULL scores 1. The
    quartiles are a handful of scalars, so they are inlined as literals rather
    than joined.
    """
    q = {k: F.lit(v) for k, v in quartiles.items()}
    r = F.col("recency_days")
    recency = F.when(r <= q["r_p25"], 4).when(r <= q["r_p50"], 3).when(r <= q["r_p75"], 2).otherwise(1)
    return base.withColumns({
        "recency_score": recency.cast("int"),
        "frequency_score": _higher_is_better(F.col("frequency"), q["f_p25"], q["f_p50"], q["f_p75"]).cast("int"),
        "monetary_score": _higher_is_better(F.col("monetary"), q["m_p25"], q["m_p50"], q["m_p75"]).cast("int"),
    })


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """Segment name for score columns; the first matching rule wins."""
    code = F.concat(r.cast("string"), f.cast("string"), m.cast("string"))
    return (
        F.when(code.isin("444", "344", "434"), "Champions")
        .when((r >= 3) & (f >= 3) & (m >= 3), "Loyal Customers")
        .when((m >= 3) & ((r == 4) | ((r >= 3) & (f >= 2))), "Potential Loyalists")
        .when((r == 4) & (f == 1), "Recent Customers")
        .when((r == 2) & (f >= 3) & (m >= 3), "At Risk")
        .when((r <= 2) & (f == 4) & (m == 4), "Cant Lose Them")
        .when((r <= 2) & (f <= 2), "Hibernating")
        .when(r == 1, "Lost")
        .otherwise("Others")
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Add ``rfm_score_combined`` (such as '434') and ``customer_segment``."""
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    return scores.withColumns({
        "rfm_score_combined": F.concat(r.cast("string"), f.cast("string"), m.cast("string")),
        "customer_segment": segment_of(r, f, m),
    })


def recommended_action(segment: Column, actions: Mapping[str, str] = RECOMMENDED_ACTIONS,
                       default: str = "Standard marketing") -> Column:
    """Marketing action for a segment name."""
    expr = None
    for name, action in actions.items():
        expr = F.when(segment == name, action) if expr is None else expr.when(segment == name, action)
    return expr.otherwise(default)


def rfm_segment_summary(segments: DataFrame, actions: Mapping[str, str] = RECOMMENDED_ACTIONS) -> DataFrame:
    """Per segment: customer count, share of all customers (2 places), average
    recency and frequency (1 place), average and total spend (0 places), and the
    recommended action; ordered by size descending, then name.

    Averages are rounded half away from zero on the exact ratio. After the
    customer-level aggregate at most nine rows remain, so the share uses a
    window over all of them.
    """
    g = segments.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("recency_days").alias("_sum_r"),
        F.sum("frequency").alias("_sum_f"),
        F.sum("monetary").alias("_sum_m"),
        F.count("monetary").alias("_n_m"),
    )
    total = F.sum("customer_count").over(Window.partitionBy())
    out = g.select(
        "customer_segment",
        F.col("customer_count").cast("bigint").alias("customer_count"),
        div_round(F.col("customer_count") * 100, total, 2).alias("percentage"),
        div_round(F.col("_sum_r"), F.col("customer_count"), 1).alias("avg_recency_days"),
        div_round(F.col("_sum_f"), F.col("customer_count"), 1).alias("avg_frequency"),
        div_round(unscaled(F.col("_sum_m")), F.col("_n_m") * 100, 0).alias("avg_monetary_value"),
        F.round(F.col("_sum_m"), 0).cast("double").alias("total_monetary_value"),
        recommended_action(F.col("customer_segment"), actions).alias("recommended_action"),
    )
    return out.orderBy(F.col("customer_count").desc(), F.col("customer_segment"))


def quartile_values(quartiles: DataFrame) -> dict:
    """The one quartile row as a dict of scalars (nine values)."""
    return quartiles.first().asDict()


def rfm_customer_segments(orders: DataFrame | None, as_of: dt.date | None = None, exact: bool = True,
                          days: int = 365,
                          base: DataFrame | None = None) -> DataFrame:
    """Score and segment every customer of :func:`rfm_base` (or of a given,
    already materialised ``base``)."""
    base = rfm_base(orders, as_of, days) if base is None else base
    values = exact_quartile_values(base) if exact else quartile_values(rfm_quartiles_approx(base))
    segs = rfm_segments(rfm_scores(base, values))
    return segs.select("customer_id", "recency_days", "frequency", "monetary", "recency_score",
                       "frequency_score", "monetary_score", "rfm_score_combined", "customer_segment")


def rfm_snapshots(orders: DataFrame, first: dt.date, last: dt.date, days: int = 365,
                  status: str = "completed", accuracy: int = 10000) -> DataFrame:
    """RFM segment of every customer at each month start from ``first`` to ``last``.

    A snapshot at month start ``s`` scores completed orders dated in
    ``[s - days, s)`` against that snapshot's approximate quartiles. An order with
    several dates counts from each date only for the snapshots that its earlier
    dates do not reach, so no order ids are gathered per snapshot. Orders are
    combined per customer and month, copied to the month starts whose lookback
    holds them (about ``days`` / 30 copies) and dealt anew before they are
    aggregated, so that the copies and not the orders set the size of a task.
    Quartiles are one sketch aggregate per snapshot and are joined back as a
    table with one row per snapshot (bounded by the number of months).
    """
    # Month starts s with order_date < s <= order_date + days, within [first, last].
    lo = F.greatest(F.add_months(F.trunc(F.col("order_date"), "month"), 1), F.lit(first))
    hi = F.least(F.trunc(F.date_add(F.col("order_date"), days), "month"), F.lit(last))
    done = (orders.where(completed_orders(status) & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).where(lo <= hi)
            .select("customer_id", "order_id", "order_date", "order_amount", lo.alias("_lo"), hi.alias("_hi")))
    earlier = F.lag("_hi").over(Window.partitionBy("customer_id", "order_id").orderBy("order_date"))
    monthly = done.withColumn("_new", F.greatest("_lo", F.add_months(earlier, 1))).groupBy("customer_id", "_lo", "_hi", "_new").agg(
        F.max("order_date").alias("_last"), F.count("order_id").alias("_n"), F.sum("order_amount").alias("_amt"))
    spread = monthly.select(
        "customer_id", "_last", "_amt", "_n", "_new",
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("snapshot")).repartition("snapshot", "customer_id")
    base = spread.groupBy("snapshot", "customer_id").agg(
        F.max("_last").alias("last_order_date"),
        F.sum(F.when(F.col("snapshot") >= F.col("_new"), F.col("_n")).otherwise(0)).alias("frequency"),
        F.sum("_amt").alias("monetary"),
    ).withColumn("recency_days", F.datediff("snapshot", "last_order_date").cast("bigint"))
    q = list(QUARTILES)
    quart = base.groupBy("snapshot").agg(
        F.percentile_approx("recency_days", q, accuracy).alias("_r"),
        F.percentile_approx("frequency", q, accuracy).alias("_f"),
        F.percentile_approx("monetary", q, accuracy).alias("_m"),
    ).select("snapshot", *[F.get(f"_{p}", i).alias(f"{p}_{n}") for p in "rfm"
                           for i, n in enumerate(("p25", "p50", "p75"))])
    scored = rfm_scores(base.join(F.broadcast(quart), "snapshot"),
                        {f"{p}_{n}": F.col(f"{p}_{n}") for p in "rfm" for n in ("p25", "p50", "p75")})
    return rfm_segments(scored).select("snapshot", "customer_id", "customer_segment")


def rfm_segment_migration(snapshots: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Customers moving between segments from one monthly snapshot to the next.

    One row per (snapshot, from_segment, to_segment) with the number of
    customers; ``from_segment`` is NULL for customers not scored the month
    before, ``to_segment`` NULL for customers who dropped out of scoring. The
    first snapshot (``first``) has no predecessor and gives no rows; ``last`` is
    the final snapshot.
    """
    prev = snapshots.select(F.add_months("snapshot", 1).alias("snapshot"), "customer_id",
                            F.col("customer_segment").alias("from_segment"))
    cur = snapshots.select("snapshot", "customer_id", F.col("customer_segment").alias("to_segment"))
    pairs = cur.join(prev, ["snapshot", "customer_id"], "full_outer").where(
        (F.col("snapshot") > F.lit(first)) & (F.col("snapshot") <= F.lit(last)))
    return pairs.groupBy("snapshot", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"))

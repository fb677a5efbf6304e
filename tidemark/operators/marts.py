"""Sales mart: staged sales and their aggregates by calendar grain and dimension.

Aggregates return ``total_sales`` (sum of non-NULL amounts) and
``transaction_count`` (rows). NULL dimension values form their own groups and
values are compared exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import calendar_columns, month_label, month_start, now_utc

DIMS = ["channel", "customer_segment", "product_category"]
SALES_COLUMNS = ["transaction_id", "order_date", "channel", "customer_segment", "product_category", "amount"]
GRAIN_COLUMNS = ["year", "month", "week", "day"]
STAGING_FLOOR = dt.date(2018, 1, 1)


def stage_sales(raw: DataFrame, run_ts: dt.datetime | None = None, floor: dt.date = STAGING_FLOOR) -> DataFrame:
    """First load of staged sales: raw rows dated on or after ``floor``, the six
    source columns unchanged (repeats kept for the uniqueness check), plus
    ``processed_at`` (``run_ts``, default now, UTC)."""
    run_ts = run_ts or now_utc()
    return raw.where(F.col("order_date") >= F.lit(floor)).select(
        *SALES_COLUMNS, F.lit(run_ts).cast("timestamp").alias("processed_at"))


def _with_calendar(stg: DataFrame) -> DataFrame:
    return stg.withColumns(calendar_columns(F.col("order_date")))


def _totals():
    return [F.sum("amount").alias("total_sales"), F.count(F.lit(1)).alias("transaction_count")]


def _grain(stg: DataFrame, keep: list[str]) -> DataFrame:
    g = _with_calendar(stg).groupBy(*keep, *DIMS).agg(*_totals())
    cols = [F.col(c) if c in keep else F.lit(None).cast("bigint").alias(c) for c in GRAIN_COLUMNS]
    return g.select(*cols, *DIMS, "total_sales", "transaction_count")


def sales_by_year(stg: DataFrame) -> DataFrame:
    """Totals by year and dimensions; month, week and day are NULL."""
    return _grain(stg, ["year"])


def sales_by_month(stg: DataFrame) -> DataFrame:
    """Totals by year, month and dimensions; week and day are NULL."""
    return _grain(stg, ["year", "month"])


def sales_by_week(stg: DataFrame) -> DataFrame:
    """Totals by year, Sunday-based week and dimensions; month and day are NULL."""
    return _grain(stg, ["year", "week"])


def sales_by_day(stg: DataFrame) -> DataFrame:
    """Totals by year, month, day of month and dimensions; week is NULL."""
    return _grain(stg, ["year", "month", "day"])


def sales_by_dimensions(stg: DataFrame, order: list[str] = DIMS) -> DataFrame:
    """Totals, counts and average sale by the three dimensions, columns in ``order``."""
    g = stg.groupBy(*DIMS).agg(*_totals(), F.count("amount").alias("_n"))
    avg = F.when(F.col("_n") > 0, F.col("total_sales").cast("double") / F.col("_n"))
    return g.select(*order, "total_sales", "transaction_count", avg.alias("avg_sales"))


def sales_by_channel(stg: DataFrame) -> DataFrame:
    """Dimension totals ordered channel, segment, category."""
    return sales_by_dimensions(stg, ["channel", "customer_segment", "product_category"])


def sales_by_category(stg: DataFrame) -> DataFrame:
    """Dimension totals ordered category, channel, segment."""
    return sales_by_dimensions(stg, ["product_category", "channel", "customer_segment"])


def sales_by_segment(stg: DataFrame) -> DataFrame:
    """Dimension totals ordered segment, channel, category."""
    return sales_by_dimensions(stg, ["customer_segment", "channel", "product_category"])


def sales_multi_grain(stg: DataFrame) -> DataFrame:
    """Yearly, monthly, weekly and daily totals in one table.

    The grain shows in which calendar columns are NULL. Written as one
    ``GROUPING SETS`` aggregate: one scan and one shuffle instead of four, with
    the same rows as the union of the four grain tables.
    """
    cal = _with_calendar(stg)
    sets = [["year", *DIMS], ["year", "month", *DIMS], ["year", "week", *DIMS], ["year", "month", "day", *DIMS]]
    g = cal.groupingSets([[F.col(c) for c in s] for s in sets], *GRAIN_COLUMNS, *DIMS).agg(*_totals())
    return g.select(*GRAIN_COLUMNS, *DIMS, "total_sales", "transaction_count")


def calendar_parts(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Calendar fields of every sale date: year, month, Sunday-based week, day,
    month start, ``yyyy-MM`` label and days to ``as_of``."""
    d = F.col("order_date")
    cal = calendar_columns(d)
    return sales.select(
        "transaction_id", "order_date", cal["year"].alias("year"), cal["month"].alias("month"),
        cal["week"].alias("week"), cal["day"].alias("day"), month_start(d).alias("month_start"),
        month_label(d).alias("label"), F.datediff(F.lit(as_of), d).cast("bigint").alias("days_to_as_of"))


def latest_transactions(raw: DataFrame, floor: dt.date = STAGING_FLOOR) -> DataFrame:
    """Staged feed rows deduplicated to the latest delivery of each transaction
    id (by ``ingested_at``; exact repeats count once). A partial aggregate, so
    an id delivered many times is combined map-side."""
    from tidemark.operators.customers import latest_version
    staged = raw.where(F.col("order_date") >= F.lit(floor)).select(*SALES_COLUMNS, "ingested_at")
    return latest_version(staged, "transaction_id", "ingested_at").select(*SALES_COLUMNS, "ingested_at")


DIMENSION_LEVELS = (DIMS, ["channel"], [])


def sales_rollup_grains(stg: DataFrame) -> DataFrame:
    """Twelve-pattern sales mart: the four calendar grains crossed with three
    dimension levels (all dimensions, channel only, no dimension).

    One ``GROUPING SETS`` aggregate (one scan, one shuffle). ``grain_id`` is
    Spark's grouping id over (year, month, week, day, channel, segment,
    category): a bit is set for each column rolled up, so rollup NULLs are never
    confused with NULL values in the data.
    """
    cal = _with_calendar(stg)
    grains = [["year"], ["year", "month"], ["year", "week"], ["year", "month", "day"]]
    sets = [[F.col(c) for c in g + dims] for g in grains for dims in DIMENSION_LEVELS]
    g = cal.groupingSets(sets, *GRAIN_COLUMNS, *DIMS).agg(
        *_totals(), F.grouping_id(*GRAIN_COLUMNS, *DIMS).cast("bigint").alias("grain_id"))
    return g.select("grain_id", *GRAIN_COLUMNS, *DIMS, "total_sales", "transaction_count")

"""Customer analytics jobs over the order system extract (``shop_orders``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import rfm
from tidemark.operators.churn_model import churn_probability
from tidemark.operators.visits import visit_conversion
from tidemark.session import use_utc, work_path
from tidemark.sources.tables import source_scan

AS_OF = dt.date(2026, 1, 1)

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "order_amount", "order_status"]


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return source_scan(spark, base_dir, "shop_orders", ORDER_COLUMNS)


def _written_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer-level RFM base written once to the work folder: the quartile
    passes and the scoring pass then read it instead of re-aggregating orders."""
    path = work_path(spark, "rfm_base")
    rfm.rfm_base(_orders(spark, base_dir), AS_OF).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def rfm_base_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer recency, frequency and spend over the year before the analysis date."""
    return rfm.rfm_base(_orders(spark, base_dir), AS_OF)


def rfm_quartiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact RFM quartiles across customers."""
    return rfm.rfm_quartiles(_written_base(spark, base_dir))


def rfm_quartiles_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate RFM quartiles from sketches."""
    return rfm.rfm_quartiles_approx(rfm.rfm_base(_orders(spark, base_dir), AS_OF))


def rfm_customer_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM scores, code and segment per customer (exact quartiles)."""
    return rfm.rfm_customer_segments(None, AS_OF, exact=True, base=_written_base(spark, base_dir))


def rfm_segment_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment sizes, shares, averages and recommended actions (exact quartiles)."""
    return rfm.rfm_segment_summary(rfm.rfm_customer_segments(None, AS_OF, exact=True,
                                                             base=_written_base(spark, base_dir)))


def rfm_segment_summary_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The segment summary scored against approximate quartiles."""
    return rfm.rfm_segment_summary(rfm.rfm_customer_segments(_orders(spark, base_dir), AS_OF, exact=False))


# -- cohorts, growth, customer value -------------------------------------------------

COHORT_START = dt.date(2023, 1, 1)
GROWTH_YEAR = 2024


def retention_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort retention in long form from 2023 on."""
    from tidemark.operators.cohorts import retention_matrix
    return retention_matrix(_orders(spark, base_dir), COHORT_START)


def retention_pivot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per cohort with retention for months 0-12."""
    from tidemark.operators.cohorts import retention_matrix, retention_pivot
    return retention_pivot(retention_matrix(_orders(spark, base_dir), COHORT_START))


def retention_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Printable retention table with percent texts and a quality grade."""
    from tidemark.operators.cohorts import retention_matrix, retention_pivot, retention_report
    return retention_report(retention_pivot(retention_matrix(_orders(spark, base_dir), COHORT_START)))


def cohort_ltv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per acquired customer after 3, 6 and 12 months, with a prediction."""
    from tidemark.operators.cohorts import cohort_ltv, retention_matrix_exact
    return cohort_ltv(retention_matrix_exact(_orders(spark, base_dir), COHORT_START))


def year_over_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """2024 monthly revenue against 2023."""
    from tidemark.operators.growth import year_over_year
    return year_over_year(_orders(spark, base_dir), GROWTH_YEAR)


def monthly_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per month of 2024 from all orders."""
    from tidemark.operators.growth import monthly_revenue
    return monthly_revenue(_orders(spark, base_dir), GROWTH_YEAR)


def moving_average_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily completed-order revenue with a trailing 7-day average."""
    from tidemark.operators.growth import moving_average_revenue
    return moving_average_revenue(_orders(spark, base_dir))


def customer_ltv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer lifetime value over all completed orders."""
    from tidemark.operators.customer_value import customer_ltv
    return customer_ltv(_orders(spark, base_dir))


def new_vs_returning_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """New versus returning customers and revenue per month."""
    from tidemark.operators.customer_value import new_vs_returning
    return new_vs_returning(_orders(spark, base_dir))


def purchase_sequence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's orders numbered in time order with the gap since the previous."""
    from tidemark.operators.customer_value import purchase_sequence
    return purchase_sequence(_orders(spark, base_dir))


def churn_risk_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers overdue by more than twice their usual purchase gap."""
    from tidemark.operators.customer_value import churn_risk
    return churn_risk(_orders(spark, base_dir), AS_OF, 2.0)


MIGRATION_FIRST = dt.date(2024, 1, 1)
MIGRATION_LAST = dt.date(2026, 1, 1)


def rfm_segment_migration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly flows of customers between RFM segments, 2024-01 to 2026-01."""
    snaps = rfm.rfm_snapshots(_orders(spark, base_dir), MIGRATION_FIRST, MIGRATION_LAST)
    return rfm.rfm_segment_migration(snaps, MIGRATION_FIRST, MIGRATION_LAST)


def churn_prediction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each active customer buys nothing in the half year from July 2025."""
    return churn_probability(_orders(spark, base_dir), dt.date(2025, 7, 1))


def visit_conversion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits to the site per day and the shares of them that browse on and buy."""
    use_utc(spark)
    return visit_conversion(source_scan(spark, base_dir, "events", ["event_id", "user_id", "ts", "event_type"]))

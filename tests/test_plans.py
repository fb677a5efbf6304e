"""Physical plan shapes: one scan and one shuffle for the fact, no Python UDFs,
no single-partition funnel for per-customer ordering, filters at the scan."""

import os

import pytest

from tidemark.jobs import customers_analytics as ca
from tidemark.jobs import sales_mart as sm


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_multi_grain_is_one_scan_and_one_shuffle(spark, data_root, static_plans):
    p = plan(sm.sales_multi_grain_job(spark, base(data_root)))
    assert p.count("FileScan") == 1 and p.count("Exchange hashpartitioning") == 1 and "Expand" in p


@pytest.mark.parametrize("job", [ca.rfm_base_job, ca.retention_matrix_job, ca.year_over_year_job, ca.customer_ltv_job,
                                 ca.new_vs_returning_job, ca.churn_risk_job, sm.sales_multi_grain_job,
                                 sm.quality_report_job, sm.daily_sales_anomalies_job, sm.late_rows_skipped_job])
def test_no_python_evaluation(spark, data_root, static_plans, job):
    p = plan(job(spark, base(data_root)))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_per_customer_order_has_no_single_partition_window(spark, data_root, static_plans):
    p = plan(ca.purchase_sequence_job(spark, base(data_root)))
    assert "SinglePartition" not in p


def test_date_filters_reach_the_scan(spark, data_root, static_plans):
    p = plan(ca.year_over_year_job(spark, base(data_root)))
    assert "GreaterThanOrEqual(order_date,2023-01-01)" in p and "LessThan(order_date,2025-01-01)" in p
    p = plan(sm.sales_by_year_job(spark, base(data_root)))
    assert "GreaterThanOrEqual(order_date,2018-01-01)" in p


def test_column_profile_does_not_multiply_rows_by_columns(spark, data_root, static_plans):
    p = plan(sm.column_profile_job(spark, base(data_root)))
    assert "Expand" not in p and "keys=[value" in p

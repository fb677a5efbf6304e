"""Cohort figures, class limits and ingestion rules on small hand-built tables."""

import datetime as dt
from decimal import Decimal

import pytest

from tidemark.jobs import streams
from tidemark.operators import abc, cleanse, cohorts
from tidemark.sinks.tables import append_new_columns, read_table

START = dt.date(2024, 1, 1)


@pytest.fixture
def orders(spark):
    """Two customers start in January, one in March; one order is too early and one cancelled."""
    rows = [
        (1, 10, dt.date(2024, 1, 5), Decimal("100.00"), "completed"),
        (2, 10, dt.date(2024, 1, 9), Decimal("50.00"), "completed"),
        (3, 11, dt.date(2024, 1, 31), Decimal("30.00"), "completed"),
        (4, 10, dt.date(2024, 4, 1), Decimal("20.00"), "completed"),
        (5, 12, dt.date(2024, 3, 2), Decimal("7.00"), "completed"),
        (6, 11, dt.date(2024, 2, 2), Decimal("99.00"), "cancelled"),
        (7, 11, dt.date(2023, 12, 31), Decimal("99.00"), "completed"),
        (8, None, dt.date(2024, 2, 2), Decimal("99.00"), "completed"),
    ]
    return spark.createDataFrame(rows, "order_id long, customer_id long, order_date date, order_amount decimal(18,2), order_status string")


def test_retention(orders):
    matrix = cohorts.retention_matrix(orders, START)
    rows = {(r.cohort_month.month, r.months_since_first): r for r in matrix.collect()}
    assert set(rows) == {(1, 0), (1, 3), (3, 0)}
    first, later = rows[1, 0], rows[1, 3]
    assert (first.customers, first.cohort_size, float(first.retention_rate), first.revenue, first.avg_revenue_per_customer) == (2, 2, 100, 180, 90)
    assert (later.customers, float(later.retention_rate), later.cumulative_revenue, later.prev_month_customers) == (1, 50, 200, 2)
    assert float(later.month_over_month_change) == -50
    report = cohorts.retention_report(cohorts.retention_pivot(matrix)).collect()
    assert [(r.cohort, r.initial_customers, r.M0, r.M3) for r in report][1][:2] == ("2024-01", 2)
    assert report[1].M3.startswith("50") and report[0].M3 is None


def test_cohort_value(orders):
    rows = {r.cohort: r for r in cohorts.cohort_ltv(cohorts.retention_matrix_exact(orders, START)).collect()}
    assert rows["2024-01"].ltv_3m == 100.0 and rows["2024-03"].ltv_3m is None


def test_classes_of_a_zero_total(spark):
    items = spark.createDataFrame([("a", 5), ("b", -5)], "item string, revenue long")
    assert [r.share for r in abc.abc_classify(items, "item").collect()] == [None, None]


def test_integers_beyond_bigint_stay_text(spark):
    df = spark.createDataFrame([("12345678901234567890", "007"), ("1", "")], "a string, b string")
    assert [tuple(r) for r in cleanse.coerce_numerics(df).collect()] == [("12345678901234567890", 7), ("1", None)]


def test_numbers_append_to_a_text_column(spark, scratch):
    append_new_columns(spark.createDataFrame([("x",)], "a string"), f"{scratch}/t")
    append_new_columns(spark.createDataFrame([(7,)], "a long"), f"{scratch}/t")
    assert sorted(r.a for r in read_table(spark, f"{scratch}/t").collect()) == ["7", "x"]


@pytest.mark.parametrize("files", [None, 3])
def test_streams_read_tables_of_one_file_or_many(spark, data_root, scratch, files):
    folder = f"{data_root}/sf0.001"
    if files:
        source = spark.read.parquet(f"{folder}/raw_sales.parquet")
        source.repartition(files).write.parquet(f"{scratch}/raw_sales.parquet")
        folder = scratch
    expected = spark.read.parquet(f"{data_root}/sf0.001/raw_sales.parquet").where("order_date >= '2018-01-01'").select("transaction_id").distinct().count()
    assert streams.streaming_sales_staging_job(spark, folder).count() == expected

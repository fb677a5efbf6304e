"""Laws of the sales mart: grains reconcile, the fact is the union of its grains,
segment counts add up, month-0 retention is 100, upserts do not lose keys."""

import os

from pyspark.sql import functions as F

from tidemark.jobs import customers_analytics as ca
from tidemark.jobs import sales_mart as sm
from tidemark.operators import marts


def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_each_grain_sums_to_the_staged_total(spark, data_root):
    stg = sm.staged(spark, base(data_root))
    total = stg.agg(F.sum("amount")).first()[0]
    fact = marts.sales_multi_grain(stg)
    grain = (F.when(F.col("month").isNull() & F.col("week").isNull(), "year")
             .when(F.col("week").isNotNull(), "week").when(F.col("day").isNotNull(), "day").otherwise("month"))
    sums = {r.g: r.s for r in fact.groupBy(grain.alias("g")).agg(F.sum("total_sales").alias("s")).collect()}
    assert sums == {"year": total, "month": total, "week": total, "day": total}


def test_fact_is_the_union_of_the_four_grains(spark, data_root):
    stg = sm.staged(spark, base(data_root))
    union = (marts.sales_by_year(stg).unionByName(marts.sales_by_month(stg))
             .unionByName(marts.sales_by_week(stg)).unionByName(marts.sales_by_day(stg)))
    fact = marts.sales_multi_grain(stg)
    assert fact.exceptAll(union).count() == 0 and union.exceptAll(fact).count() == 0


def test_dimension_tables_hold_the_same_rows(spark, data_root):
    stg = sm.staged(spark, base(data_root))
    cols = ["channel", "customer_segment", "product_category", "total_sales", "transaction_count", "avg_sales"]
    a = marts.sales_by_channel(stg).select(*cols)
    for other in (marts.sales_by_category(stg), marts.sales_by_segment(stg)):
        assert a.exceptAll(other.select(*cols)).count() == 0


def test_rollup_grains_reconcile(spark, data_root):
    stg = sm.staged(spark, base(data_root))
    total = stg.agg(F.sum("amount")).first()[0]
    rolled = marts.sales_rollup_grains(stg)
    sums = rolled.groupBy("grain_id").agg(F.sum("total_sales").alias("s")).collect()
    assert len(sums) == 12 and all(r.s == total for r in sums)


def test_segment_counts_sum_to_customers(spark, data_root):
    summary = ca.rfm_segment_summary_job(spark, base(data_root)).collect()
    customers = ca.rfm_base_job(spark, base(data_root)).count()
    assert sum(r.customer_count for r in summary) == customers
    assert abs(sum(r.percentage for r in summary) - 100) < 0.05


def test_month_zero_retention_is_100(spark, data_root):
    m = ca.retention_matrix_job(spark, base(data_root))
    assert {r.retention_rate for r in m.where("months_since_first = 0").collect()} == {100.0}


def test_approximate_summary_within_bounds(spark, data_root):
    exact = {r.customer_segment: r.customer_count for r in ca.rfm_segment_summary_job(spark, base(data_root)).collect()}
    approx = {r.customer_segment: r.customer_count
              for r in ca.rfm_segment_summary_approx_job(spark, base(data_root)).collect()}
    n = sum(exact.values())
    assert sum(approx.values()) == n
    for seg in set(exact) | set(approx):
        assert abs(exact.get(seg, 0) - approx.get(seg, 0)) <= 0.03 * n


def _raw(spark, rows):
    schema = ("transaction_id string, order_date date, channel string, customer_segment string, "
              "product_category string, amount bigint, ingested_at timestamp")
    return spark.createDataFrame(rows, schema)


def _customers(spark):
    import datetime as dt
    # Made-up customer rows for the test.
    return spark.createDataFrame([(1, "Ann", "Lee", "ann@example.test", dt.datetime(2024, 1, 1))],
                                 "customer_id bigint, first_name string, last_name string, email string, "
                                 "updated_at timestamp")


def test_build_fails_on_error_after_writing_everything(spark, scratch):
    import datetime as dt

    import pytest

    from tidemark.operators.quality import QualityCheckFailed
    from tidemark.sinks.tables import read_table
    day, ts = dt.date(2024, 5, 1), dt.datetime(2024, 5, 2)
    raw = _raw(spark, [("T1", day, "online", "Retail", "Books", 5, ts), ("T1", day, "online", "Retail", "Books", 5, ts)])
    with pytest.raises(QualityCheckFailed) as err:
        sm.build_sales_mart(spark, raw, _customers(spark), f"{scratch}/mart", fail_on_error=True)
    failed = {(r["model"], r["column_name"], r["check_name"]) for r in err.value.report_rows if r["status"] == "fail"}
    assert failed == {("stage_sales", "transaction_id", "unique")}
    assert read_table(spark, f"{scratch}/mart/quality_report").count() == 27
    assert read_table(spark, f"{scratch}/mart/sales_multi_grain").count() == 4


def test_build_passes_on_clean_rows(spark, scratch):
    import datetime as dt
    day, ts = dt.date(2024, 5, 1), dt.datetime(2024, 5, 2)
    raw = _raw(spark, [("T1", day, "online", "Retail", "Books", 5, ts), ("T2", day, "store", "Retail", "Books", 7, ts)])
    paths = sm.build_sales_mart(spark, raw, _customers(spark), f"{scratch}/mart", fail_on_error=True)
    assert "sales_multi_grain" in paths

"""Hand-built cases for the exact rules of the analytics operators."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.functions.calendar import sunday_week
from tidemark.functions.rounding import div_round
from tidemark.functions.text import percent_text
from tidemark.operators import cohorts, customers, quality, rfm

ORDER_SCHEMA = "order_id bigint, customer_id bigint, order_date date, order_amount decimal(18,2), order_status string"
AS_OF = dt.date(2026, 1, 1)


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_lookback_keeps_365_days_and_drops_366(spark):
    df = orders(spark, [(1, 1, AS_OF - dt.timedelta(days=365), Decimal("1.00"), "completed"),
                        (2, 2, AS_OF - dt.timedelta(days=366), Decimal("1.00"), "completed")])
    assert [r.customer_id for r in rfm.rfm_base(df, AS_OF).collect()] == [1]


def test_split_payment_counts_once_and_sums_both(spark):
    df = orders(spark, [(7, 1, dt.date(2025, 6, 1), Decimal("2.50"), "completed"),
                        (7, 1, dt.date(2025, 6, 1), Decimal("3.25"), "completed"),
                        (8, 1, dt.date(2025, 6, 2), None, "completed"),
                        (9, 1, dt.date(2025, 6, 3), Decimal("9.00"), "Completed ")])
    row = rfm.rfm_base(df, AS_OF).collect()[0]
    assert (row.frequency, row.monetary) == (2, Decimal("5.75"))


def test_null_customers_form_one_row(spark):
    df = orders(spark, [(1, None, dt.date(2025, 6, 1), Decimal("1.00"), "completed"),
                        (2, None, dt.date(2025, 7, 1), Decimal("2.00"), "completed")])
    rows = rfm.rfm_base(df, AS_OF).collect()
    assert len(rows) == 1 and rows[0].customer_id is None and rows[0].frequency == 2


def test_ties_take_the_better_score(spark):
    df = orders(spark, [(i, i, dt.date(2025, 6, 1), Decimal("1.00"), "completed") for i in range(1, 9)])
    segs = rfm.rfm_customer_segments(df, AS_OF).collect()
    assert {r.frequency_score for r in segs} == {4}


def test_segment_cells_over_all_64_codes(spark):
    codes = [(r, f, m) for r in range(1, 5) for f in range(1, 5) for m in range(1, 5)]
    df = spark.createDataFrame(codes, "r int, f int, m int")
    seg = df.select(rfm.segment_of(F.col("r"), F.col("f"), F.col("m")).alias("s")).groupBy("s").count()
    cells = {r.s: r["count"] for r in seg.collect()}
    assert cells == {"Champions": 3, "Loyal Customers": 5, "Potential Loyalists": 6, "Recent Customers": 2,
                     "At Risk": 4, "Cant Lose Them": 1, "Hibernating": 16, "Lost": 7, "Others": 20}


def test_named_segment_examples(spark):
    cases = {"244": "At Risk", "144": "Cant Lose Them", "111": "Hibernating", "131": "Lost",
             "413": "Potential Loyalists", "411": "Recent Customers", "314": "Others"}
    df = spark.createDataFrame([tuple(int(c) for c in k) + (k,) for k in cases], "r int, f int, m int, code string")
    got = {r.code: r.s for r in df.select("code", rfm.segment_of(F.col("r"), F.col("f"), F.col("m")).alias("s")).collect()}
    assert got == cases


def test_exact_quartiles_equal_sorted_positions(spark):
    import math
    import random
    rnd = random.Random(7)
    values = [rnd.randint(-50, 50) for _ in range(997)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "x bigint").withColumn("y", F.col("x") * 3)
    from tidemark.operators.ordering import exact_quantiles
    got = exact_quantiles(df, ["x", "y"], [0.25, 0.5, 0.75, 1.0], accuracy=50)
    xs = sorted(v for v in values if v is not None)
    want = [xs[math.ceil(q * len(xs)) - 1] for q in (0.25, 0.5, 0.75, 1.0)]
    assert [int(v) for v in got["x"]] == want
    assert [int(v) for v in got["y"]] == [3 * w for w in want]


def test_rounding_is_half_away_from_zero_on_exact_ratios(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (1, 3), (2, 3), (5, 0), (None, 2)], "n bigint, d bigint")
    got = [r.v for r in df.select(div_round(F.col("n"), F.col("d"), 2).alias("v")).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None, None]


def test_percent_text(spark):
    df = spark.createDataFrame([(100.0,), (12.5,), (33.33,), (0.0,), (None,)], "v double")
    got = [r.t for r in df.select(percent_text(F.col("v")).alias("t")).collect()]
    assert got == ["100%", "12.5%", "33.33%", "0%", None]


def test_sunday_weeks(spark):
    days = [dt.date(2023, 1, 1), dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 7)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r.w for r in df.select(sunday_week(F.col("d")).alias("w")).collect()] == [1, 53, 0, 1]


def test_cohort_gap_month(spark):
    jan, mar = dt.date(2023, 1, 10), dt.date(2023, 3, 5)
    rows = [(i, i, jan, Decimal("10.00"), "completed") for i in range(1, 5)] + [(9, 1, mar, Decimal("5.00"), "completed")]
    matrix = cohorts.retention_matrix(orders(spark, rows), dt.date(2023, 1, 1))
    report = cohorts.retention_report(cohorts.retention_pivot(matrix)).collect()[0]
    assert (report.M0, report.M1, report.M2, report.cohort_quality) == ("100%", None, "25%", "problem")
    m2 = [r for r in matrix.collect() if r.months_since_first == 2][0]
    assert (m2.prev_month_customers, m2.month_over_month_change) == (4, -75.0)


def test_cohort_starts_at_first_order_since_start(spark):
    rows = [(1, 1, dt.date(2022, 12, 5), Decimal("1.00"), "completed"),
            (2, 1, dt.date(2023, 2, 5), Decimal("1.00"), "completed")]
    pivot = cohorts.retention_pivot(cohorts.retention_matrix(orders(spark, rows), dt.date(2023, 1, 1))).collect()
    assert [r.cohort_month for r in pivot] == [dt.date(2023, 2, 1)]


def test_customer_names_and_domains(spark):
    # Made-up customer rows for the test.
    raw = spark.createDataFrame(
        [(1, "Ann", None, "a@b@c", dt.datetime(2024, 1, 1)), (2, "Bo ", "Li", "ABC", dt.datetime(2024, 1, 1)),
         (3, "Ça", "Ö", " X@Ünï.example ", dt.datetime(2024, 1, 1))],
        "customer_id bigint, first_name string, last_name string, email string, updated_at timestamp")
    rows = {r.customer_id: r for r in customers.customer_summary(customers.customers(raw)).collect()}
    assert rows[1].full_name is None and rows[1].name_length is None and rows[1].email_domain == "b"
    assert rows[2].full_name == "Bo  Li" and rows[2].email_domain is None and rows[2].name_length == 6
    assert rows[3].email_lower == " x@ünï.example " and rows[3].email_domain == "ünï.example "


def test_check_boundaries(spark):
    df = spark.createDataFrame([(0,), (None,), (1_000_000,), (1_000_001,), (5,)], "amount bigint")
    assert [r.amount for r in quality.check_positive(df, "amount").collect()] == [0]
    assert quality.check_not_null(df, "amount").count() == 1
    assert [r.amount for r in quality.check_between(df, "amount", 0, 1_000_000).collect()] == [1_000_001]


def test_quality_report_statuses(spark):
    stg = spark.createDataFrame([("T1", 0), ("T1", 5), (None, None)], "transaction_id string, amount bigint")
    checks = [quality.Check("s", "transaction_id", "unique"), quality.Check("s", "amount", "positive"),
              quality.Check("s", "amount", "between", "warn", (0, 3)), quality.Check("s", "amount", "not_null")]
    rep = {(r.column_name, r.check_name): (r.failures, r.status)
           for r in quality.quality_report(spark, {"s": stg}, checks).collect()}
    assert rep == {("transaction_id", "unique"): (1, "fail"), ("amount", "positive"): (1, "fail"),
                   ("amount", "between"): (1, "warn"), ("amount", "not_null"): (1, "fail")}


def test_suite_has_27_checks_two_warnings():
    checks = quality.mart_checks()
    assert len(checks) == 27 and sum(c.severity == "warn" for c in checks) == 2


def test_timestamp_shapes(spark):
    from tidemark.functions.timeparse import parse_utc_timestamp
    cases = {
        "2025-01-02": dt.datetime(2025, 1, 2),
        "2025/01/02": dt.datetime(2025, 1, 2),
        "2025-01-02T03:04:05Z": dt.datetime(2025, 1, 2, 3, 4, 5),
        "2025-01-02 03:04:05.25": dt.datetime(2025, 1, 2, 3, 4, 5, 250000),
        "2025-01-02T03:04:05.123456Z": dt.datetime(2025, 1, 2, 3, 4, 5, 123456),
        "2025-02-30": None, "2025-01-02T25:00:00Z": None, "02/01/2025": None, "junk": None, "": None,
        " 2025-01-02": None, "2025-01-02T03:04": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_utc_timestamp(F.col("s")).alias("t")).collect()}
    assert got == cases


def test_time_named_columns():
    from tidemark.operators.cleanse import is_time_name
    assert [is_time_name(n) for n in ("creation_date", "updated_by", "lifetime_value", "last_modified", "created_at")] \
        == [True, True, True, False, False]


def test_segment_migration_agrees_with_direct_scoring(spark):
    import random
    rnd = random.Random(8)
    rows = []
    for i in range(1, 400):
        cust = rnd.choice([None] + list(range(1, 60)))
        day = dt.date(2023, 1, 1) + dt.timedelta(days=rnd.randint(0, 800))
        rows.append((i, cust, day, Decimal(f"{rnd.randint(1, 9999)}.{rnd.randint(0, 99):02d}"),
                     rnd.choice(["completed", "completed", "cancelled"])))
        if rnd.random() < 0.1:
            rows.append(rows[-1])
    df = orders(spark, rows)
    first, last = dt.date(2024, 1, 1), dt.date(2024, 6, 1)
    snaps = rfm.rfm_snapshots(df, first, last)
    moves = rfm.rfm_segment_migration(snaps, first, last).collect()
    for s in (dt.date(2024, 3, 1), dt.date(2024, 6, 1)):
        window = df.where((F.col("order_date") < F.lit(s)) & F.col("customer_id").isNotNull())
        direct = rfm.rfm_customer_segments(window, s, exact=False).groupBy("customer_segment").count().collect()
        want = {r.customer_segment: r["count"] for r in direct}
        got = {}
        for r in moves:
            if r.snapshot == s and r.to_segment is not None:
                got[r.to_segment] = got.get(r.to_segment, 0) + r.customers
        assert got == want
        prev_total = snaps.where(F.col("snapshot") == F.lit(s.replace(month=s.month - 1))).count()
        assert sum(r.customers for r in moves if r.snapshot == s and r.from_segment is not None) == prev_total


def test_snapshot_copies_are_dealt_before_they_are_combined(spark):
    rows = [(1, 7, dt.date(2023, 3, 5), Decimal("10.00"), "completed"), (1, 7, dt.date(2023, 11, 20), Decimal("5.00"), "completed"),
            (1, 7, dt.date(2023, 11, 20), Decimal("5.00"), "completed"), (None, 7, dt.date(2023, 12, 1), Decimal("1.00"), "completed"),
            (2, 7, dt.date(2023, 12, 31), Decimal("2.00"), "completed"), (1, 8, dt.date(2023, 2, 1), Decimal("3.00"), "completed")]
    snaps = rfm.rfm_snapshots(orders(spark, rows), dt.date(2024, 1, 1), dt.date(2024, 12, 1))
    assert snaps.where("customer_id = 7").count() == 12
    assert snaps.where("customer_id = 8").count() == 2
    plan = snaps._jdf.queryExecution().optimizedPlan().toString()
    copies = plan.index("Generate explode")
    assert plan[plan.rindex("Aggregate", 0, copies):copies].count("RepartitionByExpression") == 1

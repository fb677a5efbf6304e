"""Upserts, high-water marks and the daily replay against literal step-by-step runs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import incremental, marts
from tidemark.plans.replay import read_progress, replay_feed
from tidemark.sinks.tables import read_table

RAW = ("transaction_id string, order_date date, channel string, customer_segment string, "
       "product_category string, amount bigint, ingested_at timestamp")
UTC = dt.timezone.utc
RUN = dt.datetime(2026, 1, 2, tzinfo=UTC)


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, RAW)


def row(tid, day, amount, ingested):
    return (tid, day, "online", "Retail", "Books", amount, ingested)


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*marts.SALES_COLUMNS).collect())


def test_late_row_skipped_and_newer_row_replaces(spark):
    d = dt.date(2024, 1, 10)
    target = marts.stage_sales(raw_rows(spark, [row("A", d, 1, dt.datetime(2024, 1, 11))]), RUN)
    raw = raw_rows(spark, [row("B", d, 2, dt.datetime(2024, 1, 12)),
                           row("A", d + dt.timedelta(days=1), 3, dt.datetime(2024, 1, 12)),
                           row("A", d + dt.timedelta(days=1), 4, dt.datetime(2024, 1, 13))])
    out = incremental.stage_sales_incremental(raw, target, RUN)
    assert rows_of(out) == [("A", d + dt.timedelta(days=1), "online", "Retail", "Books", 4)]


def test_empty_target_is_a_full_load(spark):
    raw = raw_rows(spark, [row("A", dt.date(2024, 1, 1), 1, dt.datetime(2024, 1, 2))])
    empty = marts.stage_sales(raw, RUN).limit(0)
    assert incremental.stage_sales_incremental(raw, empty, RUN).count() == 1


def test_rerun_is_idempotent(spark):
    rnd = random.Random(3)
    rows = [row(f"T{rnd.randint(1, 30)}", dt.date(2024, 1, rnd.randint(1, 20)), rnd.randint(-5, 50),
                dt.datetime(2024, 1, rnd.randint(1, 25), rnd.randint(0, 23))) for _ in range(120)]
    raw = raw_rows(spark, rows)
    target = marts.stage_sales(raw.where(F.col("ingested_at") < F.lit(dt.datetime(2024, 1, 10))), RUN)
    once = incremental.stage_sales_incremental(raw, target, RUN).checkpoint()
    twice = incremental.stage_sales_incremental(raw, once, RUN)
    assert rows_of(once) == rows_of(twice)


def literal_replay(rows):
    """One batch per ingestion day, applied in order with plain Python."""
    staged = [r for r in rows if r[1] is not None and r[1] >= dt.date(2018, 1, 1)]
    days = sorted({r[6].date() for r in staged})
    table = None
    for day in days:
        batch = [r for r in staged if r[6].date() == day]
        if table is None:
            table = [r[:6] for r in batch]
            continue
        mark = max(r[1] for r in table)
        cands = [r for r in batch if r[1] > mark]
        best = {}
        # Latest ingestion wins; ties go to the greater values, NULL lowest.
        for r in sorted(cands, key=lambda r: (r[6], *[(v is not None, v) for v in r[1:6]])):
            best[r[0]] = r
        table = [r for r in table if r[0] not in best] + [r[:6] for r in best.values()]
    return sorted(table)


def random_feed(seed, n=300):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        ing = dt.datetime(2024, 3, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 40))
        late = rnd.random() < 0.2
        day = (ing - dt.timedelta(days=rnd.randint(2, 30) if late else 1)).date()
        out.append(row(f"T{rnd.randint(1, 120)}", day, rnd.randint(-3, 99), ing))
    out.append(row("OLD", dt.date(2017, 12, 31), 1, dt.datetime(2024, 3, 2)))
    return out


def test_replay_closed_form_equals_literal_batches(spark):
    rows = random_feed(11)
    table, skipped = incremental.replay_batches(raw_rows(spark, rows), None, None)
    assert rows_of(table) == literal_replay(rows)


def test_replay_stop_and_resume(spark, scratch):
    rows = random_feed(5)
    raw = raw_rows(spark, rows)
    root = f"{scratch}/replay"
    replay_feed(spark, raw, root, max_runs=4)
    assert read_progress(spark, root)["run"] == 4
    final = replay_feed(spark, raw, root)
    assert rows_of(final) == literal_replay(rows)
    again = replay_feed(spark, raw, root)
    assert rows_of(again) == rows_of(final)


def test_customers_upsert_keeps_unmatched(spark):
    schema = "customer_id bigint, first_name string, last_name string, email string, updated_at timestamp"
    # Made-up customer rows for the test.
    raw = spark.createDataFrame([(1, "A", "B", "X@Y", dt.datetime(2025, 1, 1)),
                                 (1, "A", "B", "new@y", dt.datetime(2025, 2, 1))], schema)
    target = spark.createDataFrame([(2, "C", "D", "C D", "c@d", dt.datetime(2024, 1, 1))],
                                   "customer_id bigint, first_name string, last_name string, full_name string, "
                                   "email_lower string, processed_at timestamp")
    out = {r.customer_id: r for r in incremental.stage_customers_incremental(raw, target, RUN).collect()}
    assert out[1].email_lower == "new@y" and out[2].email_lower == "c@d"


def test_table_read_back(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    df.write.parquet(f"{scratch}/t")
    assert read_table(spark, f"{scratch}/t").count() == 1


@pytest.mark.parametrize("keys", [[1, 1], [None]])
def test_upsert_rejects_repeated_and_null_keys(spark, keys):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    with pytest.raises(Exception, match="NULL or repeated key"):
        incremental.upsert_by_key(target, spark.createDataFrame([(k, "new") for k in keys], "id int, v string"), "id").collect()

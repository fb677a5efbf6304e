"""Late rows, days without rows and reported duplicates."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import cleanse, incremental
from tidemark.operators.profile import column_profile
from tidemark.plans.backfill import backfill_day, write_partitioned

RUN = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
RAW = ("transaction_id string, order_date date, channel string, customer_segment string, "
       "product_category string, amount bigint, ingested_at timestamp")


def sale(key, day, amount=5):
    return key, day, "online", "new", "books", amount, dt.datetime(2025, 1, 20)


def test_lookback_loads_late_rows(spark):
    target = (spark.createDataFrame([sale("a", dt.date(2025, 1, 10))], RAW).drop("ingested_at")
              .withColumn("processed_at", F.lit(RUN)))
    raw = spark.createDataFrame([sale("late", dt.date(2025, 1, 8)), sale("older", dt.date(2025, 1, 7)),
                                 sale("new", dt.date(2025, 1, 11))], RAW)

    def loaded(**options):
        out = incremental.stage_sales_incremental(raw, target, RUN, **options)
        return {r.transaction_id for r in out.collect()}

    assert loaded() == {"a", "new"}
    assert loaded(lookback_days=3) == {"a", "new", "late"}


def test_backfill_of_a_day_without_source_rows_empties_it(spark, scratch):
    kept, gone = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    raw = spark.createDataFrame([sale("a", kept), sale("b", gone), sale("c", gone)], RAW)
    path = f"{scratch}/sales"
    write_partitioned(raw.drop("ingested_at").withColumn("processed_at", F.lit(RUN)), path)
    got = backfill_day(spark, raw.where(F.col("order_date") == F.lit(kept)), path, gone, RUN).first()
    assert tuple(got) == (gone, 2, 0, 0)
    assert [r.transaction_id for r in spark.read.parquet(path).collect()] == ["a"]


def test_removed_duplicates_are_counted(spark, scratch):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "x")], "id int, name string")
    out, seen_in, seen_out = cleanse.drop_exact_duplicates(rows)
    out.write.parquet(f"{scratch}/distinct")
    assert cleanse.removed_count(seen_in, seen_out) == 1


def test_column_profile_of_nulls_repeats_and_no_rows(spark):
    schema = "`the id` string, rows bigint, value double, day date, at timestamp, none string"
    at = dt.datetime(2024, 5, 1, 12, 0, 0, 250, tzinfo=dt.timezone.utc)
    rows = [("b", 10, 0.5, dt.date(2024, 1, 31), at, None), ("B", 9, None, None, at, None), ("b", 10, 0.5, dt.date(2023, 2, 1), None, None),
            (None, None, -2.0, None, None, None), ("", 10, 0.5, None, at, None)]
    got = [tuple(r) for r in column_profile(spark.createDataFrame(rows, schema)).collect()]
    shown = "2024-05-01T12:00:00.000250Z"
    assert sorted(got) == sorted([
        ("the id", 4, 1, 3, "", "b"), ("rows", 4, 1, 2, "9", "10"), ("value", 4, 1, 2, "-2.0", "0.5"),
        ("day", 2, 3, 2, "2023-02-01", "2024-01-31"), ("at", 3, 2, 1, shown, shown), ("none", 0, 5, 0, None, None)])
    empty = [tuple(r) for r in column_profile(spark.createDataFrame([], schema)).collect()]
    assert len(empty) == 6 and {r[1:] for r in empty} == {(0, 0, 0, None, None)}

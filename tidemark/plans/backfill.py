"""Rebuilding one day of a date-partitioned staging table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.marts import stage_sales


def write_partitioned(df: DataFrame, path: str, by: str = "order_date") -> None:
    """Write a table partitioned by day, so one day can be replaced alone.

    Rows are brought together by day first, large days split over several tasks, so that
    small days do not get a file from every task.
    """
    df.hint("rebalance", by).write.mode("errorifexists").partitionBy(by).parquet(path)


def backfill_day(spark: SparkSession, raw: DataFrame, table_path: str, day: dt.date,
                 run_ts: dt.datetime) -> DataFrame:
    """Replace the ``day`` partition with all staged feed rows of that date and
    reconcile counts: one row with rows before, rows after and source rows.

    Dynamic partition overwrite replaces only the partitions present in the
    written data, so every other day stays as it was. A day without source rows
    becomes empty. Raises if the rebuilt partition does not hold exactly the source rows.
    """
    def day_rows() -> int:
        return spark.read.parquet(table_path).where(F.col("order_date") == F.lit(day)).count()

    before = day_rows()
    fresh = stage_sales(raw.where(F.col("order_date") == F.lit(day)), run_ts)
    source = fresh.count()
    cols = [c for c in fresh.columns if c != "order_date"] + ["order_date"]
    if source:
        (fresh.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("order_date").parquet(table_path))
    elif before:
        # No row names the partition, so it is written by its own path.
        fresh.drop("order_date").write.mode("overwrite").parquet(f"{table_path}/order_date={day}")
    after = day_rows()
    if after != source:
        raise RuntimeError(f"backfill of {day}: {after} rows written, {source} in the source")
    return spark.createDataFrame([(day, before, after, source)],
                                 "order_date date, rows_before bigint, rows_after bigint, source_rows bigint")

"""Replay of the daily sales feed through the incremental staging load.

A scheduled job loads one feed day (one UTC day of ``ingested_at``) per run. To
catch up, :func:`replay_feed` applies the pending days one after the other.

After every run the new table version is written, then a progress record naming
the last completed day, the table version and its high-water mark. A restarted
replay reads the newest progress record and goes on from the next day, so a
stop at any point neither loses nor repeats a day.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.incremental import replay_batches
from tidemark.operators.marts import STAGING_FLOOR
from tidemark.sinks.tables import read_table

log = logging.getLogger(__name__)

PROGRESS_SCHEMA = "run bigint, last_day date, table_path string, mark date"


def read_progress(spark: SparkSession, root: str) -> dict | None:
    """The newest completed run's progress record, or None before the first run."""
    try:
        rows = spark.read.parquet(f"{root}/progress").orderBy(F.col("run").desc()).limit(1).collect()
    except AnalysisException:
        return None
    return rows[0].asDict() if rows else None


def replay_feed(spark: SparkSession, raw: DataFrame, root: str,
                floor: dt.date = STAGING_FLOOR, max_runs: int | None = None) -> DataFrame | None:
    """Apply all pending feed days to the staging table kept under ``root``.

    ``max_runs`` stops early (as a scheduler stop would); calling again resumes.
    Returns the current table (None while no staged row has been loaded).
    """
    state = read_progress(spark, root) or {"run": 0, "last_day": None, "table_path": None, "mark": None}
    feed = raw.withColumn("_day", F.to_date("ingested_at"))
    if state["last_day"] is not None:
        feed = feed.where(F.col("_day") > F.lit(state["last_day"]))
    # One row per feed day: bounded by the calendar.
    days = [r["_day"] for r in feed.select("_day").distinct().orderBy("_day").collect()]
    for day in days[:max_runs]:
        batch = feed.where(F.col("_day") == F.lit(day)).drop("_day")
        table = read_table(spark, state["table_path"]) if state["table_path"] else None
        new_table, _ = replay_batches(batch, table, state["mark"], floor)
        run = state["run"] + 1
        table_path = state["table_path"]
        mark = state["mark"]
        staged_rows = batch.where(F.col("order_date") >= F.lit(floor)).agg(F.max("order_date").alias("m")).first()["m"]
        if table is not None or staged_rows is not None:
            table_path = f"{root}/table/v{run:06d}"
            new_table.write.mode("errorifexists").parquet(table_path)
            mark = max(d for d in (mark, staged_rows) if d is not None)
        spark.createDataFrame([(run, day, table_path, mark)], PROGRESS_SCHEMA).write.mode(
            "errorifexists").parquet(f"{root}/progress/run={run:06d}")
        state = {"run": run, "last_day": day, "table_path": table_path, "mark": mark}
        log.info("replayed feed day %s into %s", day, table_path)
    return read_table(spark, state["table_path"]) if state["table_path"] else None

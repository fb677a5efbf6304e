"""Streaming jobs: the sales feed and the landed API pages read as streams.

Each job runs its query with an available-now trigger over the table's files
and returns the maintained table. Progress and state are checkpointed under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import use_utc, work_path
from tidemark.streaming import upserts


FILES_PER_TRIGGER = 64


def _stream(spark: SparkSession, base_dir: str, table: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The table's files as a stream, oldest first, ``files_per_trigger`` per micro-batch."""
    use_utc(spark)
    path = f"{base_dir.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    # Only as a pattern may a stream's path be a single file as well as a folder.
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(f"{path[:-1]}[{path[-1]}]")


def streaming_sales_staging_job(spark, base_dir):
    """Staging table kept current from the sales feed, one row per transaction."""
    root = work_path(spark, "stream_staging")
    upserts.run_to_end(upserts.start_sales_staging(_stream(spark, base_dir, "raw_sales"), f"{root}/out",
                                                   f"{root}/checkpoint"))
    return upserts.read_sales_staging(spark, f"{root}/out")


def streaming_daily_revenue_job(spark, base_dir):
    """Daily sales totals maintained from the sales feed, late rows included."""
    root = work_path(spark, "stream_daily")
    upserts.run_to_end(upserts.start_daily_revenue(_stream(spark, base_dir, "raw_sales"), f"{root}/out",
                                                   f"{root}/checkpoint"))
    return upserts.read_daily_revenue(spark, f"{root}/out")


def streaming_api_ingest_job(spark, base_dir):
    """Newest version of each catalogue record from pages as they arrive."""
    root = work_path(spark, "stream_api")
    upserts.run_to_end(upserts.start_api_latest(_stream(spark, base_dir, "api_pages"), f"{root}/out",
                                                f"{root}/checkpoint"))
    return upserts.read_api_latest(spark, f"{root}/out")

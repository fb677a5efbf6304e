"""Keyed upserts and running totals maintained from a stream.

State lives in the streaming aggregation's state store, checkpointed with the
source offsets, so a restarted query neither loses nor repeats input. Each
micro-batch's output is written under its batch id with ``overwrite``; a batch
replayed after a failure rewrites the same folder, which makes the sink
idempotent. Late rows are accepted (no watermark): the state is one row per key,
which is the table being maintained.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.timeparse import parse_utc_timestamp
from tidemark.operators.marts import SALES_COLUMNS, STAGING_FLOOR
from tidemark.sources.api_pages import unwrap_hits

OLDEST = dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc)


def _batch_writer(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
    return write


def _start(agg: DataFrame, mode: str, out_path: str, checkpoint: str, name: str) -> StreamingQuery:
    return (agg.writeStream.outputMode(mode).foreachBatch(_batch_writer(out_path))
            .option("checkpointLocation", checkpoint).queryName(name)
            .trigger(availableNow=True).start())


def latest_by_key(stream: DataFrame, key: str, version: F.Column, payload: list[str]) -> DataFrame:
    """Streaming aggregate: per key, the payload of the greatest version (ties
    broken by the payload's values, NULL lowest, so the pick is repeatable)."""
    return stream.groupBy(key).agg(
        F.max(F.struct(version.alias("_version"), *[F.col(c) for c in payload])).alias("_row"))


def start_sales_staging(raw_stream: DataFrame, out_path: str, checkpoint: str,
                        floor: dt.date = STAGING_FLOOR) -> StreamingQuery:
    """Upsert staged sales by transaction id, the latest ``ingested_at`` winning."""
    staged = raw_stream.where(F.col("order_date") >= F.lit(floor))
    payload = [c for c in SALES_COLUMNS if c != "transaction_id"] + ["ingested_at"]
    agg = latest_by_key(staged, "transaction_id", F.col("ingested_at"), payload)
    return _start(agg, "update", out_path, checkpoint, "sales_staging")


def read_sales_staging(spark: SparkSession, out_path: str) -> DataFrame:
    """The staging table as of the last completed micro-batch."""
    changes = spark.read.parquet(out_path)
    payload = [c for c in SALES_COLUMNS if c != "transaction_id"] + ["ingested_at"]
    best = changes.groupBy("transaction_id").agg(F.max("_row").alias("_row"))
    return best.select("transaction_id", *[F.col(f"_row.{c}").alias(c) for c in payload])


def start_daily_revenue(raw_stream: DataFrame, out_path: str, checkpoint: str,
                        floor: dt.date = STAGING_FLOOR) -> StreamingQuery:
    """Daily totals and counts of staged sales; late rows update their day."""
    staged = raw_stream.where(F.col("order_date") >= F.lit(floor))
    agg = staged.groupBy("order_date").agg(F.sum("amount").alias("total_sales"),
                                           F.count(F.lit(1)).alias("transaction_count"))
    return _start(agg, "update", out_path, checkpoint, "daily_revenue")


def read_daily_revenue(spark: SparkSession, out_path: str) -> DataFrame:
    """Daily totals as of the last completed micro-batch (latest update per day)."""
    changes = spark.read.parquet(out_path)
    best = changes.groupBy("order_date").agg(
        F.max_by(F.struct("total_sales", "transaction_count"), "batch_id").alias("_row"))
    return best.select("order_date", F.col("_row.total_sales").alias("total_sales"),
                       F.col("_row.transaction_count").cast("bigint").alias("transaction_count"))


def start_api_latest(pages_stream: DataFrame, out_path: str, checkpoint: str,
                     endpoint: str = "products") -> StreamingQuery:
    """Newest version of each catalogue record from landed pages as they arrive.

    Pages fetched twice give the same versions again and failed attempts give
    no records, so neither changes the result.
    """
    records = unwrap_hits(pages_stream.where(F.col("endpoint") == endpoint))
    keyed = records.select(
        F.get_json_object("record", "$.id").alias("id"),
        F.get_json_object("record", "$.lastModified").alias("last_modified"),
        "record")
    version = F.coalesce(parse_utc_timestamp(F.col("last_modified")), F.lit(OLDEST).cast("timestamp"))
    agg = latest_by_key(keyed.where(F.col("id").isNotNull()), "id", version, ["last_modified", "record"])
    return _start(agg, "update", out_path, checkpoint, "api_latest")


def read_api_latest(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest record per id as of the last completed micro-batch."""
    changes = spark.read.parquet(out_path)
    best = changes.groupBy("id").agg(F.max("_row").alias("_row"))
    return best.select("id", F.col("_row.last_modified").alias("last_modified"), F.col("_row.record").alias("record"))


def run_to_end(query: StreamingQuery) -> None:
    """Block until an available-now query has processed all input; re-raise failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

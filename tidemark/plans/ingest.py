"""Loading landed API pages into a typed target table.

A run picks its sync range (explicit bounds, the target's last load time, or a
30-day default), takes the landed pages of that range, lands their records
once, types and cleanses them and appends them to the target in bounded
batches, possibly adding columns. Errors raise; they are not turned into a
status value.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeparse import parse_utc_timestamp
from tidemark.operators.cleanse import cleanse_typed, removed_count
from tidemark.sinks.tables import append_new_columns, read_table, table_exists
from tidemark.sources.api_pages import records_to_table, unwrap_hits

log = logging.getLogger(__name__)

FALLBACK_DAYS = 30


class EmptyInput(ValueError):
    """Raised by the cleanser when there is no record to cleanse."""


def land_pages(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Unwrap the pages' records once and land them (page, position, endpoint,
    record text); every later step of the run reads this copy."""
    unwrap_hits(pages).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def pages_in_range(pages: DataFrame, endpoint: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Pages of ``endpoint`` whose window lies inside ``[start, end)``."""
    return pages.where((F.col("endpoint") == endpoint) & (F.col("window_start") >= F.lit(start))
                       & (F.col("window_end") <= F.lit(end)))


def cleanse_records(spark: SparkSession, records: DataFrame, mapping: dict, run_ts: dt.datetime,
                    landing_path: str):
    """Type and cleanse records: reject empty input, land once, type, rename,
    coerce, blank to NULL, drop duplicates, check required columns, stamp.

    Returns ``(frame, rows_in, rows_out)``; the observations fill when the frame
    is written.
    """
    if records.isEmpty():
        raise EmptyInput("no records to cleanse")
    typed = records_to_table(spark, records, landing_path)
    return cleanse_typed(typed, mapping, run_ts)


def last_sync(spark: SparkSession, target_path: str | None, now: dt.datetime,
              fallback_days: int = FALLBACK_DAYS) -> dt.datetime:
    """The target's latest ``_loaded_at``, or ``now`` minus 30 days when the
    target is missing, empty or has no such value."""
    fallback = now - dt.timedelta(days=fallback_days)
    if not target_path or not table_exists(spark, target_path):
        return fallback
    target = read_table(spark, target_path)
    if "_loaded_at" not in target.columns:
        return fallback
    us = target.agg(F.max(F.unix_micros("_loaded_at")).alias("m")).first()["m"]
    if us is None:
        return fallback
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


def select_sync_range(spark: SparkSession, target_path: str | None, now: dt.datetime, incremental: bool = True,
                      full_refresh: bool = False, start: dt.datetime | None = None,
                      end: dt.datetime | None = None) -> tuple[dt.datetime, dt.datetime]:
    """Explicit bounds when both are given; else from the last sync to ``now``
    for an incremental run that is not a full refresh; else the last 30 days."""
    if start is not None and end is not None:
        return start, end
    if incremental and not full_refresh:
        return last_sync(spark, target_path, now), now
    return now - dt.timedelta(days=FALLBACK_DAYS), now


@dataclass
class IngestReport:
    """Outcome of one ingestion run."""

    status: str
    records: int
    batches: int
    duplicates_removed: int
    duration_sec: float
    sample: list


def sample_records(records: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` records by modification time (unparseable last), then id,
    page and position. A top-n: each task keeps n rows."""
    ts = parse_utc_timestamp(F.get_json_object("record", "$.lastModified"))
    keyed = records.select(
        F.get_json_object("record", "$.id").alias("id"),
        F.get_json_object("record", "$.lastModified").alias("lastModified"),
        "record", ts.alias("_ts"), "page_id", "position")
    return keyed.orderBy(F.col("_ts").asc_nulls_last(), "id", "page_id", "position").limit(n).select(
        "id", "lastModified", "record")


def ingest(spark: SparkSession, pages: DataFrame, mapping: dict, target_path: str, work_root: str,
           endpoint: str, start: dt.datetime, end: dt.datetime, batch_size: int = 100_000) -> IngestReport:
    """One run over the landed pages of ``[start, end)``; ``_loaded_at`` = ``end``.

    No record in the range is a success with 0 records.
    """
    t0 = time.time()
    records = land_pages(spark, pages_in_range(pages, endpoint, start, end), f"{work_root}/records")
    try:
        clean, seen_in, seen_out = cleanse_records(spark, records, mapping, end, f"{work_root}/landing")
    except EmptyInput:
        return IngestReport("success", 0, 0, 0, time.time() - t0, [])
    sample = [r.asDict() for r in sample_records(records).collect()]
    written = append_new_columns(clean, target_path, batch_size)
    report = IngestReport("success", written["rows_written"], written["batches"],
                          removed_count(seen_in, seen_out), time.time() - t0, sample)
    log.info("ingest %s %s..%s: %s", endpoint, start, end, report)
    return report


def full_refresh(spark: SparkSession, pages: DataFrame, mapping: dict, target_path: str, new_path: str,
                 work_root: str, endpoint: str, start: dt.datetime, end: dt.datetime,
                 types_from: DataFrame | None = None) -> DataFrame:
    """Replace the target's rows of ``[start, end)`` with freshly fetched ones.

    Target rows whose ``last_modified`` parses to a time in the range are
    dropped, all others (unparseable times included) kept; the fresh rows are
    the cleansed records of the range's pages stamped with ``end``. The result
    is written as a new table version at ``new_path`` and returned.
    """
    old = read_table(spark, target_path)
    ts = parse_utc_timestamp(F.col("last_modified"))
    kept = old.where(~(ts.isNotNull() & (ts >= F.lit(start)) & (ts < F.lit(end))))
    records = land_pages(spark, pages_in_range(pages, endpoint, start, end), f"{work_root}/records")
    fresh, _, _ = cleanse_records(spark, records, mapping, end, f"{work_root}/landing")
    if types_from is not None:
        types = dict(types_from.dtypes)
        kept = kept.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in kept.columns])
        fresh = fresh.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in fresh.columns])
    merged = kept.unionByName(fresh, allowMissingColumns=True)
    order = list((types_from or fresh).columns)
    merged = merged.select(*order, *[c for c in merged.columns if c not in order])
    merged.write.mode("errorifexists").parquet(new_path)
    return read_table(spark, new_path)


def ingest_from_api(spark: SparkSession, url: str, windows, mapping: dict, target_path: str, work_root: str,
                    end: dt.datetime, batch_size: int = 100_000, **source_options) -> IngestReport:
    """One run against the live API: read every planned window through the REST
    data source (one task per window), land the raw records once, then type,
    cleanse and append them as :func:`ingest` does; ``_loaded_at`` = ``end``.

    The remote source is read exactly once, by the landing write; task retries
    refetch only their own window.
    """
    from tidemark.sources.rest import rest_window_scan

    t0 = time.time()
    fetched = rest_window_scan(spark, url, windows, **source_options)
    landed = f"{work_root}/records"
    fetched.select(F.monotonically_increasing_id().alias("page_id"), "position", "record").write.mode(
        "errorifexists").parquet(landed)
    records = spark.read.parquet(landed)
    try:
        clean, seen_in, seen_out = cleanse_records(spark, records, mapping, end, f"{work_root}/landing")
    except EmptyInput:
        return IngestReport("success", 0, 0, 0, time.time() - t0, [])
    sample = [r.asDict() for r in sample_records(records).collect()]
    written = append_new_columns(clean, target_path, batch_size)
    return IngestReport("success", written["rows_written"], written["batches"],
                        removed_count(seen_in, seen_out), time.time() - t0, sample)

"""Incremental loading: high-water marks and keyed upserts.

A later load of a table takes only source rows beyond the table's high-water
mark (its newest date) and upserts them by key: matched rows are replaced, new
ones inserted, nothing deleted. Parquet has no MERGE, so the new version of the
table is returned as a DataFrame and written to a new location by the caller.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.customers import customers, latest_version
from tidemark.operators.marts import SALES_COLUMNS, STAGING_FLOOR


def one_row_per_key(delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``delta`` as it is; reading it fails when a key is NULL or repeated.

    Costs no shuffle when ``delta`` comes from an aggregate over the same keys.
    """
    row = F.first(F.struct(*[c for c in delta.columns if c not in keys]))
    valid = F.count("*") == 1
    for k in keys:
        valid = valid & F.first(F.col(k).isNotNull())
    found = delta.groupBy(*keys).agg(row.alias("_row"), valid.alias("_valid"))
    error = F.raise_error(F.concat(F.lit("NULL or repeated key in an upsert: "), F.to_json(F.struct(*keys))))
    found = found.withColumn("_row", F.when(F.col("_valid"), F.col("_row")).otherwise(error))
    return found.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in delta.columns])


def upsert_by_key(target: DataFrame, delta: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``delta``, plus all of ``delta``.

    Reading the result fails when ``delta`` has a NULL key or more than one row per key, so deduplicate it first.
    An anti join never repeats target rows, so the delta keys need no separate distinct; AQE splits skewed key partitions.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(delta.select(*keys), keys, "left_anti")
    return kept.unionByName(one_row_per_key(delta.select(*target.columns), keys))


def high_water_mark(target: DataFrame, col: str):
    """The target's maximum of ``col`` as a scalar subquery (NULL when empty)."""
    return target.select(F.max(col)).scalar()


def newer_than_target(source: DataFrame, target: DataFrame, col: str, lookback_days: int = 0) -> DataFrame:
    """Source rows strictly above the target's maximum; all rows when the target is empty.

    ``lookback_days`` lowers the mark of a date column by so many days, for rows that arrive late.
    """
    mark = high_water_mark(target, col)
    if lookback_days:
        mark = F.date_sub(mark, lookback_days)
    return source.where(mark.isNull() | (F.col(col) > mark))


def stage_sales_incremental(raw: DataFrame, target: DataFrame, run_ts: dt.datetime,
                            floor: dt.date = STAGING_FLOOR, lookback_days: int = 0) -> DataFrame:
    """Later load of staged sales.

    Candidates are staged raw rows dated strictly after the target's newest
    order date (all rows for an empty target), or after ``lookback_days`` before
    it, so that late rows are not skipped. Among candidates sharing a
    transaction id the latest ``ingested_at`` wins; winners replace target rows
    of the same id or are inserted, stamped with ``run_ts``. Running again with
    the same input changes nothing but ``processed_at`` of the upserted rows.
    """
    staged = raw.where(F.col("order_date") >= F.lit(floor))
    candidates = newer_than_target(staged, target, "order_date", lookback_days)
    winners = latest_version(candidates.select(*SALES_COLUMNS, "ingested_at"), "transaction_id", "ingested_at")
    delta = winners.select(*SALES_COLUMNS, F.lit(run_ts).cast("timestamp").alias("processed_at"))
    return upsert_by_key(target.select(*SALES_COLUMNS, "processed_at"), delta, "transaction_id")


def stage_customers_incremental(raw: DataFrame, target: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Incremental customer staging: the latest version of every source
    customer is cleaned and upserted on ``customer_id`` with ``processed_at``."""
    latest = latest_version(raw.select("customer_id", "first_name", "last_name", "email", "updated_at"),
                            "customer_id", "updated_at")
    delta = customers(latest).withColumn("processed_at", F.lit(run_ts).cast("timestamp"))
    return upsert_by_key(target, delta, "customer_id")


# -- daily replay -----------------------------------------------------------------

def _batch_marks(staged: DataFrame, prior_mark) -> DataFrame:
    """Per batch day: the high-water mark in force before the batch ran.

    The table's newest date after a batch is the running maximum of staged
    order dates over all batches so far (a candidate is always newer than the
    mark, so an upsert never lowers it). One row per batch day: small, bounded
    by the calendar.
    """
    per_day = staged.groupBy("batch_day").agg(F.max("order_date").alias("_day_max"))
    w = Window.orderBy("batch_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.max("_day_max").over(w)
    if prior_mark is not None:
        earlier = F.greatest(earlier, F.lit(prior_mark))
    first_day = F.min("batch_day").over(Window.orderBy("batch_day").rowsBetween(Window.unboundedPreceding, 0))
    return per_day.select("batch_day", earlier.alias("mark_before"), first_day.alias("_first_day"))


def replay_batches(raw: DataFrame, table: DataFrame | None, prior_mark: dt.date | None,
                   floor: dt.date = STAGING_FLOOR, with_ingested: bool = False) -> tuple[DataFrame, DataFrame]:
    """Apply daily feed batches, in day order, to a staging table.

    ``raw`` holds the feed rows of the batches to apply; a batch is the rows of
    one UTC day of ``ingested_at`` and runs with ``run_ts`` = the end of that
    day. Applying them one job per day gives the same table as this closed
    form:

    * with no existing table, the first batch with staged rows is a full load
      (repeats kept);
    * in every later batch the candidates are staged rows dated strictly after
      the mark in force before the batch (the running maximum of earlier order
      dates); the latest candidate per transaction id over all batches replaces
      every earlier row of that id.

    Returns ``(new_table, skipped)`` where ``skipped`` lists staged rows that
    the strict mark never loaded, with the mark they missed.
    """
    staged = raw.where(F.col("order_date") >= F.lit(floor)).withColumn(
        "batch_day", F.to_date("ingested_at"))
    marks = _batch_marks(staged, prior_mark)
    tagged = staged.join(F.broadcast(marks), "batch_day")
    run_ts = F.to_timestamp(F.date_add("batch_day", 1))
    if table is None:
        is_first = F.col("batch_day") == F.col("_first_day")
    else:
        is_first = F.lit(False)
    mark = F.col("mark_before")
    is_candidate = ~is_first & (mark.isNull() | (F.col("order_date") > mark))
    tagged = tagged.withColumn("_first", is_first).withColumn("_cand", is_candidate)

    out_cols = [*SALES_COLUMNS, "processed_at"]
    candidates = tagged.where("_cand").withColumn("processed_at", run_ts)
    winners = latest_version(candidates.select(*SALES_COLUMNS, "ingested_at", "processed_at"),
                             "transaction_id", "ingested_at").select(*out_cols)
    base = tagged.where("_first").withColumn("processed_at", run_ts).select(*out_cols)
    if table is not None:
        base = table.select(*out_cols)
    new_table = upsert_by_key(base, winners, "transaction_id")
    skipped = tagged.where(~F.col("_first") & ~F.col("_cand")).select(
        "transaction_id", "order_date", "ingested_at", F.col("mark_before").alias("high_water_date"))
    return new_table, skipped

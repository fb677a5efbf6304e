"""Sales mart jobs over the daily sales feed (``raw_sales``) and the customer
extract (``raw_customers``)."""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import customers as cust
from tidemark.operators import marts, quality
from tidemark.session import use_utc, work_path
from tidemark.sinks.tables import read_table
from tidemark.sources.tables import source_scan

log = logging.getLogger(__name__)

UTC = dt.timezone.utc
RUN_TS = dt.datetime(2026, 1, 2, tzinfo=UTC)
AS_OF = dt.date(2026, 1, 1)
RAW_SALES_COLUMNS = [*marts.SALES_COLUMNS, "ingested_at"]


def raw_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return source_scan(spark, base_dir, "raw_sales", RAW_SALES_COLUMNS)


def raw_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return source_scan(spark, base_dir, "raw_customers", cust.RAW_CUSTOMER_COLUMNS)


def staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged sales as a lazy frame (no write), for aggregates and checks."""
    return marts.stage_sales(raw_sales(spark, base_dir), RUN_TS)


def stage_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First full load of the staging table, written and read back."""
    path = work_path(spark, "stage_sales")
    staged(spark, base_dir).write.mode("errorifexists").parquet(path)
    return read_table(spark, path)


def sales_by_year_job(spark, base_dir):
    """Staged totals by year and dimensions."""
    return marts.sales_by_year(staged(spark, base_dir))


def sales_by_month_job(spark, base_dir):
    """Staged totals by year, month and dimensions."""
    return marts.sales_by_month(staged(spark, base_dir))


def sales_by_week_job(spark, base_dir):
    """Staged totals by year, Sunday-based week and dimensions."""
    return marts.sales_by_week(staged(spark, base_dir))


def sales_by_day_job(spark, base_dir):
    """Staged totals by calendar day and dimensions."""
    return marts.sales_by_day(staged(spark, base_dir))


def sales_by_channel_job(spark, base_dir):
    """Staged totals, counts and averages by channel, segment, category."""
    return marts.sales_by_channel(staged(spark, base_dir))


def sales_by_category_job(spark, base_dir):
    """Staged totals, counts and averages by category, channel, segment."""
    return marts.sales_by_category(staged(spark, base_dir))


def sales_by_segment_job(spark, base_dir):
    """Staged totals, counts and averages by segment, channel, category."""
    return marts.sales_by_segment(staged(spark, base_dir))


def sales_multi_grain_job(spark, base_dir):
    """All four calendar grains in one fact table."""
    return marts.sales_multi_grain(staged(spark, base_dir))


def calendar_parts_job(spark, base_dir):
    """Calendar fields of every sale date."""
    return marts.calendar_parts(raw_sales(spark, base_dir), AS_OF)


def customers_clean_job(spark, base_dir):
    """Customer model with full name and lower-case email."""
    return cust.customers(raw_customers(spark, base_dir))


def customer_summary_job(spark, base_dir):
    """Customer summary with email domain and name length."""
    return cust.customer_summary(cust.customers(raw_customers(spark, base_dir)))


def customer_latest_job(spark, base_dir):
    """Latest version of each customer."""
    return cust.customer_latest(raw_customers(spark, base_dir))


# -- checks ----------------------------------------------------------------------------

def _staged_six(spark, base_dir):
    return staged(spark, base_dir).select(*marts.SALES_COLUMNS)


def check_unique_job(spark, base_dir):
    """Staged transaction ids occurring more than once."""
    return quality.check_unique(_staged_six(spark, base_dir), "transaction_id")


def check_not_null_job(spark, base_dir):
    """Customer rows without an email."""
    return quality.check_not_null(raw_customers(spark, base_dir), "email")


def check_positive_job(spark, base_dir):
    """Staged sales with an amount of zero or less."""
    return quality.check_positive(_staged_six(spark, base_dir), "amount")


def check_date_range_job(spark, base_dir):
    """Staged sales dated outside 2020-01-01..2025-12-31."""
    return quality.check_date_range(_staged_six(spark, base_dir), "order_date",
                                    dt.date(2020, 1, 1), dt.date(2025, 12, 31))


def check_allowed_values_job(spark, base_dir):
    """Staged sales whose channel is not exactly 'online' or 'store'."""
    return quality.check_allowed_values(_staged_six(spark, base_dir), "channel", ["online", "store"])


def check_between_job(spark, base_dir):
    """Staged sales with an amount outside 0..1,000,000."""
    return quality.check_between(_staged_six(spark, base_dir), "amount", 0, 1_000_000)


def mart_models(stg: DataFrame, raw_cust: DataFrame) -> dict[str, DataFrame]:
    """The models the quality suite runs on, keyed by model name."""
    customers_df = cust.customers(raw_cust)
    return {
        "customers_clean": customers_df,
        "customer_summary": cust.customer_summary(customers_df),
        "stage_sales": stg,
        "sales_by_year": marts.sales_by_year(stg),
        "sales_by_month": marts.sales_by_month(stg),
        "sales_by_channel": marts.sales_by_channel(stg),
        "sales_by_category": marts.sales_by_category(stg),
    }


def quality_report_job(spark, base_dir):
    """The 27-check suite over the mart models, one row per check."""
    models = mart_models(staged(spark, base_dir), raw_customers(spark, base_dir))
    return quality.quality_report(spark, models, quality.mart_checks())


def build_sales_mart(spark: SparkSession, raw: DataFrame, raw_cust: DataFrame, root: str,
                     run_ts: dt.datetime = RUN_TS, fail_on_error: bool = True,
                     parallel_writes: int = 4) -> dict[str, str]:
    """Write the staging table, every aggregate, the fact and the customer
    models under ``root``, then run the quality suite over what was written.

    Every check is evaluated; an error-severity failure raises
    :class:`tidemark.operators.quality.QualityCheckFailed` after the report is
    logged (the built tables stay, as in any warehouse build), warnings are
    logged. Returns the written paths by model name.
    """
    paths: dict[str, str] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        paths[name] = f"{root}/{name}"
        df.write.mode("errorifexists").parquet(paths[name])
        return read_table(spark, paths[name])

    stg = write("stage_sales", marts.stage_sales(raw, run_ts))
    customers_df = write("customers_clean", cust.customers(raw_cust))
    # The aggregates only read the written staging and customer tables, so they
    # are submitted as concurrent Spark jobs.
    builds = [("sales_by_year", marts.sales_by_year), ("sales_by_month", marts.sales_by_month),
              ("sales_by_week", marts.sales_by_week), ("sales_by_day", marts.sales_by_day),
              ("sales_by_channel", marts.sales_by_channel), ("sales_by_category", marts.sales_by_category),
              ("sales_by_segment", marts.sales_by_segment), ("sales_multi_grain", marts.sales_multi_grain)]
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        futures = [pool.submit(write, name, fn(stg)) for name, fn in builds]
        futures.append(pool.submit(write, "customer_summary", cust.customer_summary(customers_df)))
        for f in futures:
            f.result()

    models = {name: read_table(spark, paths[name]) for name in (
        "customers_clean", "customer_summary", "stage_sales", "sales_by_year", "sales_by_month",
        "sales_by_channel", "sales_by_category")}
    report = quality.quality_report(spark, models, quality.mart_checks())
    report_path = f"{root}/quality_report"
    report.write.mode("errorifexists").parquet(report_path)
    paths["quality_report"] = report_path
    rows = [r.asDict() for r in read_table(spark, report_path).collect()]
    for r in rows:
        if r["status"] == "warn":
            log.warning("quality warning: %s.%s %s (%d rows)", r["model"], r["column_name"], r["check_name"],
                        r["failures"])
    if fail_on_error and any(r["status"] == "fail" for r in rows):
        raise quality.QualityCheckFailed(rows)
    return paths


def sales_mart_build_job(spark, base_dir):
    """Build the whole mart and test it; returns the multi-grain fact.

    Error-severity failures are reported in the written quality report and the
    log instead of aborting, so the built fact can be returned.
    """
    root = work_path(spark, "sales_mart")
    paths = build_sales_mart(spark, raw_sales(spark, base_dir), raw_customers(spark, base_dir), root,
                             fail_on_error=False)
    return read_table(spark, paths["sales_multi_grain"])


def customer_history_job(spark, base_dir):
    """Every state of each customer's name and email with its period."""
    return cust.customer_history(raw_customers(spark, base_dir))


# -- incremental --------------------------------------------------------------------------

def late_rows_skipped_job(spark, base_dir):
    """Feed rows the strict high-water mark never loads."""
    from tidemark.operators.incremental import replay_batches
    _, skipped = replay_batches(raw_sales(spark, base_dir), None, None)
    return skipped


# -- profiles, classes, outliers, protection ---------------------------------------------

def abc_analysis_job(spark, base_dir):
    """Product categories classed A, B, C by cumulative revenue share."""
    from tidemark.operators.abc import category_abc
    return category_abc(raw_sales(spark, base_dir))


def daily_sales_anomalies_job(spark, base_dir):
    """Channel days three or more standard deviations from the channel mean."""
    from tidemark.operators.anomalies import daily_sales_anomalies
    stg = raw_sales(spark, base_dir).where(F.col("order_date") >= F.lit(marts.STAGING_FLOOR))
    return daily_sales_anomalies(stg)


def column_profile_job(spark, base_dir):
    """Nulls, distinct values and range of every column of the sales feed."""
    from tidemark.operators.profile import column_profile
    use_utc(spark)
    return column_profile(source_scan(spark, base_dir, "raw_sales"))


PROFILED_TABLES = ("shop_orders", "order_lines", "raw_sales", "raw_customers", "api_pages", "column_mappings")


def table_profile_job(spark, base_dir):
    """Catalog of the input tables: column positions, types and row counts."""
    from tidemark.operators.profile import table_profile
    return table_profile(spark, {t: source_scan(spark, base_dir, t) for t in PROFILED_TABLES})


# Made-up key for demonstrations; production keys come from a secret store.
DEMO_KEY = b"k3y-for-tests-only-0123456789abc"


def pii_protection_job(spark, base_dir):
    """Customer emails encrypted with AES-256-GCM."""
    from tidemark.operators.protection import protect_emails
    return protect_emails(raw_customers(spark, base_dir), DEMO_KEY)


def stage_sales_deduplicated_job(spark, base_dir):
    """Staged sales keeping only the latest delivery of each transaction id."""
    return marts.latest_transactions(raw_sales(spark, base_dir))


def sales_rollup_grains_job(spark, base_dir):
    """Twelve-pattern mart: calendar grains by all dimensions, by channel, and in total."""
    return marts.sales_rollup_grains(staged(spark, base_dir))

"""Jobs over the landed responses of the paged product catalogue API
(``api_pages``) and its rename dictionary (``column_mappings``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cleanse, windows
from tidemark.plans import daily_loads, recorded_api
from tidemark.plans import ingest as ing
from tidemark.session import use_utc, work_path
from tidemark.sinks.tables import batched_append, read_table
from tidemark.sources.api_pages import load_audit, record_versions, records_to_table, unwrap_hits
from tidemark.sources.tables import source_scan

UTC = dt.timezone.utc
ENDPOINT = "products"
RANGE_START = dt.datetime(2025, 1, 1, tzinfo=UTC)
RANGE_END = dt.datetime(2026, 1, 1, tzinfo=UTC)
RUN_TS = RANGE_END


def pages(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return source_scan(spark, base_dir, "api_pages")


def mapping(spark: SparkSession, base_dir: str) -> dict[str, str]:
    return cleanse.load_mapping(source_scan(spark, base_dir, "column_mappings"), ENDPOINT)


def product_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product records of all landed pages, unwrapped once and written, so
    the several passes of typing and cleansing read records, not page bodies."""
    return ing.land_pages(spark, pages(spark, base_dir).where(F.col("endpoint") == ENDPOINT),
                          work_path(spark, "records"))


def typed_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return records_to_table(spark, product_records(spark, base_dir), work_path(spark, "landing"))


def unwrap_hits_job(spark, base_dir):
    """One row per record entry of the landed pages."""
    return unwrap_hits(pages(spark, base_dir))


def records_to_table_job(spark, base_dir):
    """Product records as typed columns."""
    return typed_products(spark, base_dir)


def rename_columns_job(spark, base_dir):
    """Product columns renamed to snake case, the dictionary winning."""
    return cleanse.rename_columns(typed_products(spark, base_dir), mapping(spark, base_dir))


def coerce_timestamps_job(spark, base_dir):
    """Date and time columns parsed as UTC timestamps."""
    return cleanse.coerce_timestamps(rename_columns_job(spark, base_dir))


def coerce_numerics_job(spark, base_dir):
    """Numeric text columns converted to numbers."""
    return cleanse.coerce_numerics(coerce_timestamps_job(spark, base_dir))


def blank_to_null_job(spark, base_dir):
    """Empty text replaced by NULL."""
    return cleanse.blank_to_null(coerce_numerics_job(spark, base_dir))


def _written(found, label: str) -> DataFrame:
    """Write (frame, rows in, rows out) of a deduplication, log how many rows it removed, and read it back."""
    out, seen_in, seen_out = found
    path = work_path(out.sparkSession, label)
    out.write.parquet(path)
    cleanse.removed_count(seen_in, seen_out)
    return out.sparkSession.read.schema(out.schema).parquet(path)


def drop_exact_duplicates_job(spark, base_dir):
    """Exact duplicate records removed; the log says how many."""
    return _written(cleanse.drop_exact_duplicates(blank_to_null_job(spark, base_dir)), "distinct")


def add_audit_columns_job(spark, base_dir):
    """Records stamped with load time and loader version."""
    return cleanse.add_audit_columns(drop_exact_duplicates_job(spark, base_dir), RUN_TS)


def cleanse_records_job(spark, base_dir):
    """The full record cleanser over all product pages; the log says how many duplicates it removed."""
    return _written(ing.cleanse_records(spark, product_records(spark, base_dir), mapping(spark, base_dir), RUN_TS,
                                        work_path(spark, "landing")), "cleansed")


def check_required_columns_job(spark, base_dir):
    """Whether the cleansed records carry the required columns."""
    from tidemark.operators.quality import check_required_columns
    return check_required_columns(cleanse_records_job(spark, base_dir), ["id", "created_at"])


def api_ingest_job(spark, base_dir):
    """Whole API load of 2025 into a new target; returns the target's rows."""
    root = work_path(spark, "api_ingest")
    target = f"{root}/target"
    report = ing.ingest(spark, pages(spark, base_dir), mapping(spark, base_dir), target, root, ENDPOINT,
                        RANGE_START, RANGE_END)
    if report.records == 0:
        return spark.createDataFrame([], "_loaded_at timestamp, _pipeline_version string")
    return read_table(spark, target)


def batched_append_job(spark, base_dir):
    """Cleansed records appended in batches of 100,000; reports rows and batches."""
    target = work_path(spark, "batched_append")
    out = batched_append(cleanse_records_job(spark, base_dir), target, 100_000)
    return spark.createDataFrame([(out["rows_written"], out["batches"])], "rows_written bigint, batches bigint")


def api_record_latest_job(spark, base_dir):
    """The newest version of each catalogue record."""
    from tidemark.operators.customers import latest_version
    from tidemark.functions.timeparse import parse_utc_timestamp
    clean = cleanse_records_job(spark, base_dir)
    version = F.coalesce(parse_utc_timestamp(F.col("last_modified")), F.lit(dt.datetime(1, 1, 1, tzinfo=UTC)))
    keyed = clean.withColumn("_version", version)
    return latest_version(keyed, "id", "_version").select(*clean.columns)


def sample_records_job(spark, base_dir):
    """The first three product records by modification time."""
    return ing.sample_records(product_records(spark, base_dir), 3)


# -- windows -------------------------------------------------------------------------------

def versions(spark, base_dir):
    """Distinct (id, lastModified) product versions with the time parsed."""
    return record_versions(product_records(spark, base_dir))


def window_count_job(spark, base_dir):
    """Versions per calendar month of 2025, empty months as 0."""
    return windows.window_count(spark, versions(spark, base_dir), windows.month_windows(2025))


def adaptive_day_windows_job(spark, base_dir):
    """Greedy whole-day windows of at most 1,500 versions over 2025."""
    return windows.adaptive_windows(spark, versions(spark, base_dir), RANGE_START, RANGE_END, 1500)


def adaptive_hour_windows_job(spark, base_dir):
    """The greedy cut with a cap of 100, falling back to hours on busy days."""
    return windows.adaptive_windows(spark, versions(spark, base_dir), RANGE_START, RANGE_END, 100)


def bisect_oversize_windows_job(spark, base_dir):
    """Day windows halved until their payload fits 200,000 bytes (depth 5)."""
    recs = product_records(spark, base_dir)
    from tidemark.functions.timeparse import parse_utc_timestamp
    keyed = recs.select(
        F.get_json_object("record", "$.id").alias("id"),
        F.get_json_object("record", "$.lastModified").alias("lm"),
        F.struct("page_id", "position").alias("at"),
        F.octet_length("record").alias("size"))
    first = keyed.groupBy("id", "lm").agg(F.min_by("size", "at").alias("size"))
    sized = first.withColumn("ts", parse_utc_timestamp(F.col("lm")))
    day_windows = windows.windows_of(windows.adaptive_windows(spark, sized, RANGE_START, RANGE_END, 1500))
    return windows.bisect_oversize_windows(spark, sized, day_windows, 200_000, 5)


def api_load_audit_job(spark, base_dir):
    """Announced against received records of every fetched window."""
    return load_audit(pages(spark, base_dir))


def api_window_extract_job(spark, base_dir):
    """All records of the product windows, read page by page from the recorded replies."""
    path = work_path(spark, "extract")
    recorded_api.extract_windows(pages(spark, base_dir).where(F.col("endpoint") == ENDPOINT)).write.parquet(path)
    return recorded_api.complete_records(spark.read.parquet(path))


def api_daily_loads_job(spark, base_dir):
    """The product table after a year of daily runs, which catch up a quarter at a time."""
    own = pages(spark, base_dir).where(F.col("endpoint") == ENDPOINT)
    names, path = mapping(spark, base_dir), work_path(spark, "daily_loads")
    quarters = [dt.date(RANGE_START.year, month, 1) for month in (1, 4, 7, 10)] + [RANGE_END.date()]
    for first, following in zip(quarters, quarters[1:]):
        daily_loads.load_days(spark, own, names, path, work_path(spark, "daily_load"), first, following - dt.timedelta(days=1))
    table = read_table(spark, path).drop(daily_loads.RUN)
    audit = ["_loaded_at", "_pipeline_version"]
    return table.select(*[c for c in table.columns if c not in audit], *audit)

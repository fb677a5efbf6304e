"""Landed REST API responses: pages to records, records to typed columns.

A landed page holds the JSON body of one paged request. Records are the entries
of its ``hits`` array; an entry of the form ``{"data": record}`` is unwrapped.
Failed attempts (non-200 status or a body that is not a JSON object) give no
records: their retries are landed as pages of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timeparse import parse_utc_timestamp

def _is_object(value: F.Column) -> F.Column:
    return F.startswith(F.schema_of_variant(value), F.lit("OBJECT"))


def unwrap_hits(pages: DataFrame, body_col: str = "body", keep: Sequence[str] = ()) -> DataFrame:
    """One row per record entry: page_id, position (0-based in ``hits``), endpoint and the record as JSON text.

    Object records are as landed, byte for byte. Other entries keep their JSON type, so text stays quoted.
    Columns of ``pages`` named in ``keep`` come along.
    """
    ok = pages.where(F.col("http_status") == 200)
    # Texts keep the order of keys; variants know the type of each entry.
    parsed = ok.select(*keep, "page_id", "endpoint", F.from_json(body_col, "struct<hits:array<string>>").alias("_t"),
                       F.from_json(body_col, "struct<hits:array<variant>>").alias("_v"))
    entries = parsed.select(*keep, "page_id", "endpoint", F.posexplode(
        F.arrays_zip(F.col("_t.hits").alias("text"), F.col("_v.hits").alias("value"))).alias("position", "_e"))
    text, value = F.col("_e.text"), F.col("_e.value")
    wrapped = F.coalesce(_is_object(value) & F.array_contains(F.json_object_keys(text), "data"), F.lit(False))
    entries = entries.select(
        *keep, "page_id", "endpoint", "position",
        F.when(wrapped, F.get_json_object(text, "$.data")).otherwise(text).alias("_text"),
        F.when(wrapped, F.variant_get(value, "$.data", "variant")).otherwise(value).alias("_value"))
    record = F.when(_is_object(F.col("_value")), F.col("_text")).otherwise(F.coalesce(F.to_json("_value"), F.lit("null")))
    return entries.select(*keep, "page_id", F.col("position").cast("int").alias("position"), "endpoint", record.alias("record"))


WINDOW = ("run_id", "endpoint", "window_start", "window_end")


def load_audit(pages: DataFrame) -> DataFrame:
    """One row per fetched window: what the API announced against what arrived.

    Of each ``page_offset`` the first good reply counts, so fetching a page again changes nothing. A good reply has
    status 200 and a JSON object as its body; all others are failed attempts. ``status`` is ``unknown`` without an
    announced number, else ``complete``, ``missing`` or ``surplus``.
    """
    reply = F.from_json("body", "struct<total:bigint,hits:array<string>>")
    good = (F.col("http_status") == 200) & F.json_object_keys("body").isNotNull()
    offsets = pages.withColumn("good", F.coalesce(good, F.lit(False))).groupBy(*WINDOW, "page_offset").agg(
        F.min_by(F.when(F.col("good"), F.struct(reply["total"].alias("total"), F.greatest(F.size(reply["hits"]), F.lit(0)).alias("n"))),
                 F.when(F.col("good"), F.struct("fetched_at", "page_id"))).alias("first"),
        F.count_if(~F.col("good")).alias("failed"))
    found = offsets.groupBy(*WINDOW).agg(
        F.count("first").alias("pages"), F.sum("failed").alias("failed_attempts"), F.max("first.total").alias("announced"),
        F.coalesce(F.sum("first.n"), F.lit(0)).cast("bigint").alias("received"))
    left = F.col("announced") - F.col("received")
    return found.withColumn("status", F.when(left.isNull(), "unknown").when(left > 0, "missing").when(left < 0, "surplus").otherwise("complete"))


def record_versions(records: DataFrame, id_key: str = "id", ts_key: str = "lastModified") -> DataFrame:
    """Distinct (id, modification time) versions with the time parsed (UTC)."""
    v = records.select(F.get_json_object("record", f"$.{id_key}").alias("id"),
                       F.get_json_object("record", f"$.{ts_key}").alias("last_modified")).distinct()
    return v.withColumn("ts", parse_utc_timestamp(F.col("last_modified")))


def land_records(records: DataFrame, path: str, by: Sequence[str] = ()) -> str:
    """Write record texts once as JSON lines, so typing reads them from storage
    and never calls the source again. Returns ``path``.

    A raw line break can only sit between JSON tokens (inside strings it is
    escaped), so replacing it with a space keeps each record on one line
    without changing its value.
    """
    records.select(*by, F.regexp_replace("record", "[\r\n]", " ").alias("record")).write.mode(
        "errorifexists").partitionBy(*by).text(path)
    return path


def _first_seen_key_order(records: DataFrame, field_path: str | None = None) -> list[str]:
    """Keys of the records (or of one nested object) in order of first appearance.

    One aggregate keyed by key name; its result is one row per distinct key, as
    many as the inferred schema has.
    """
    target = F.col("record") if field_path is None else F.get_json_object("record", f"$['{field_path}']")
    keyed = records.select("page_id", "position", F.posexplode(F.json_object_keys(target)).alias("kpos", "key"))
    firsts = keyed.groupBy("key").agg(F.min(F.struct("page_id", "position", "kpos")).alias("first"))
    return [r["key"] for r in sorted(firsts.collect(), key=lambda r: tuple(r["first"]))]


def _reorder(dtype: T.DataType, order: list[str]) -> T.DataType:
    if not isinstance(dtype, T.StructType):
        return dtype
    by_name = {f.name: f for f in dtype.fields}
    names = [n for n in order if n in by_name] + [n for n in by_name if n not in order]
    return T.StructType([by_name[n] for n in names])


def records_to_table(spark: SparkSession, records: DataFrame, landing_path: str, by: Sequence[str] = ()) -> DataFrame:
    """Records as columns: one per top-level key (absent or JSON null is NULL).

    Records are landed once; Spark's JSON reader infers one schema over all of
    them (strings stay text, booleans, arrays and objects keep their shape) and
    columns, and fields of nested objects, follow the order in which keys first
    appear in the feed. Columns named in ``by`` follow the keys.
    """
    land_records(records, landing_path, by)
    typed = spark.read.json(landing_path)
    order = _first_seen_key_order(records)
    if "_corrupt_record" in typed.columns and "_corrupt_record" not in order:
        # Records that are not objects have no keys: their row is all NULL.
        typed = typed.drop("_corrupt_record")
    schema = typed.schema
    cols = []
    for name in [n for n in order if n in schema.names] + [n for n in schema.names if n not in order]:
        field = schema[name]
        if isinstance(field.dataType, T.StructType):
            nested = _reorder(field.dataType, _first_seen_key_order(records, name))
            inner = [F.col(f"`{name}`.`{f.name}`").alias(f.name) for f in nested.fields]
            cols.append(F.when(F.col(f"`{name}`").isNotNull(), F.struct(*inner)).alias(name))
        else:
            cols.append(F.col(f"`{name}`"))
    return typed.select(*cols)

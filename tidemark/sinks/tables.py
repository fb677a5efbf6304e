"""Parquet table writers.

A table is a folder of Parquet files. Appends add files and never rewrite
earlier ones; readers merge the schemas of all files, so a column added by a
later append reads as NULL in earlier rows.
"""

from __future__ import annotations

import logging
import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sinks.widening import loses_digits, merge_types, stored_name, wider

log = logging.getLogger(__name__)

DISPOSITIONS = ("append", "overwrite", "errorifexists")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result to SQL and to later jobs of the session under ``name``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with the schemas of all its files merged, each column in the widest type it ever had."""
    return merge_types(_stored(spark, path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable table is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def load_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write with a disposition: ``append`` (created when missing), ``overwrite``
    (replaces all rows) or ``errorifexists`` (fails when the table exists and
    leaves it unchanged)."""
    if mode not in DISPOSITIONS:
        raise ValueError(f"unknown write disposition {mode!r}")
    df.write.mode(mode).parquet(path)


def batched_append(df: DataFrame, path: str, batch_size: int = 100_000) -> dict:
    """Append in batches of at most ``batch_size`` rows and report the rows and
    batches written.

    Each task writes its rows as files of at most ``batch_size`` records, so no
    batch is ever held or shipped whole; the count comes from an observation
    of the same write, not from a second pass.
    """
    seen = Observation("append")
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("append").option("maxRecordsPerFile", batch_size).parquet(path)
    rows = int(seen.get["rows"])
    return {"rows_written": rows, "batches": math.ceil(rows / batch_size) if rows else 0}


def append_new_columns(df: DataFrame, path: str, batch_size: int = 100_000) -> dict:
    """Append rows whose schema may have gained columns or changed types.

    Rows of a narrower number type, or of any plain type for a text column, are cast to the type the table has. Values of a
    wider or another type are stored beside the earlier ones, which stay as written; ``read_table`` then gives the
    column the widest type.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        existing = {f.name: f.dataType for f in _stored(spark, path).schema.fields}
        cols = []
        for f in df.schema.fields:
            old, value = existing.get(f.name), F.col(f"`{f.name}`")
            if old is None or old == f.dataType:
                cols.append(value)
            elif wider(old, f.dataType) == old and isinstance(f.dataType, T.AtomicType) and not loses_digits(f.dataType, old):
                cols.append(value.cast(old).alias(f.name))
            else:
                cols.append(value.alias(stored_name(f.name, f.dataType)))
        df = df.select(*cols)
    return batched_append(df, path, batch_size)

"""Named Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def source_scan(spark: SparkSession, base_dir: str, name: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Selecting ``columns`` here lets the Parquet scan prune everything else.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df

"""Table catalogs and column profiles."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: position (1-based), Spark type name and
    the table's row count (a count per table; Parquet answers it from footers)."""
    rows = []
    for name, df in tables.items():
        n = df.count()
        for i, f in enumerate(df.schema.fields, start=1):
            rows.append((name, f.name, i, f.dataType.simpleString(), n))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, row_count bigint")


def _as_text(c, dtype: T.DataType):
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: non-NULL and NULL counts, exact distinct non-NULL values, and
    the least and greatest value in the column's own order, shown as text
    (ISO form for dates and timestamps).

    Each column is read and counted by value on its own, so a task holds the values
    of one column; everything else follows from those counts. A ``df`` that is not a
    stored table is computed once per column.
    """
    value, rows = F.col("value"), F.col("rows")
    profiles = []
    for f in df.schema.fields:
        values = df.select(F.col(f"`{f.name}`").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
        profiles.append(values.agg(
            F.coalesce(F.sum(F.when(value.isNotNull(), rows)), F.lit(0)).alias("non_null"),
            F.coalesce(F.sum(F.when(value.isNull(), rows)), F.lit(0)).alias("nulls"),
            F.count(value).alias("distinct_values"),
            _as_text(F.min(value), f.dataType).alias("min_value"), _as_text(F.max(value), f.dataType).alias("max_value"),
        ).select(F.lit(f.name).alias("column_name"), "*"))
    return reduce(DataFrame.unionAll, profiles)

"""Daily loads of the catalogue API into one table that survives new columns and changed types.

Each run takes the pages of one UTC day, decides the column types from its own records and appends them in a
folder of its own. Runs that are due together share the work of reading and writing; their rows and types stay apart.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cleanse
from tidemark.sinks.widening import NO_VALUE, stored_name
from tidemark.sources.api_pages import records_to_table, unwrap_hits

RUN = "_run"


def last_run(spark: SparkSession, path: str) -> dt.date | None:
    """The latest day that added rows to the table at ``path``."""
    try:
        return spark.read.parquet(path).agg(F.max(RUN).alias("day")).first()["day"]
    except AnalysisException:
        return None


def load_days(spark: SparkSession, pages: DataFrame, mapping: Mapping[str, str], path: str, work_root: str,
              first: dt.date, last: dt.date) -> int:
    """Run the loads of the days ``first`` to ``last`` that come after the table's last one; returns the rows added.

    The run of a day takes the pages whose window ends after its start and up to its end, and stamps their rows with its
    end. Copies within a run count once; rows that different runs bring stay repeated. Days without records add nothing.
    """
    done = last_run(spark, path)
    first = max(first, done + dt.timedelta(days=1)) if done else first
    day = F.to_date(F.col("window_end") - F.expr("interval 1 microsecond"))
    due = pages.withColumn(RUN, day).where(F.col(RUN).between(F.lit(first), F.lit(last)))
    landed = f"{work_root}/records"
    unwrap_hits(due, keep=[RUN]).write.mode("errorifexists").parquet(landed)
    records = spark.read.parquet(landed)
    if records.isEmpty():
        return 0
    typed = records_to_table(spark, records, f"{work_root}/landing", by=[RUN])
    named = cleanse.coerce_timestamps(cleanse.rename_columns(typed, mapping))
    text = cleanse.text_types_by(named, RUN)
    unique = cleanse.blank_to_null(named).dropDuplicates()
    cleanse.check_required_columns(unique, ("id", "created_at"))
    columns = []
    for f in named.schema.fields:
        value = F.col(f"`{f.name}`")
        if f.name == RUN:
            continue
        if f.name not in text:
            columns.append(value.alias(stored_name(f.name, f.dataType)))
        elif not text[f.name]:
            columns.append(value.alias(stored_name(f.name, NO_VALUE)))
        for kind, days in text.get(f.name, {}).items():
            columns.append(F.when(F.col(RUN).isin(days), value).try_cast(kind).alias(stored_name(f.name, kind)))
    stamps = {"_loaded_at": F.date_add(RUN, 1).cast("timestamp"), "_pipeline_version": F.lit(cleanse.PIPELINE_VERSION)}
    stamped = unique.select(*columns, *[c.alias(stored_name(n, unique.select(c).schema[0].dataType)) for n, c in stamps.items()], RUN)
    # Rows of a day lie together, but a very large day is spread over several files.
    stamped.hint("rebalance", RUN).write.mode("append").partitionBy(RUN).parquet(path)
    return spark.read.parquet(path).where(F.col(RUN).between(F.lit(first), F.lit(last))).count()

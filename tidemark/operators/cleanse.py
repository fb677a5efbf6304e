"""Cleansing of API records before loading.

The steps run in this order: rename keys, coerce timestamps, coerce numbers,
blank text to NULL, drop exact duplicates, check required columns, stamp audit
columns. Types are decided once over all records of a run. Renaming touches only
the schema; each coercion is a single ``select``; the numeric test for all
columns is one aggregate.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timeparse import parse_utc_timestamp
from tidemark.operators.quality import check_required_columns

log = logging.getLogger(__name__)

PIPELINE_VERSION = "1.0.0"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_CAPITAL = re.compile(r"(?<!^)([A-Z])")


def snake_case(name: str) -> str:
    """'_' before every ASCII capital not at the start, then lower case:
    ``productID`` -> ``product_i_d``."""
    return _CAPITAL.sub(r"_\1", name).lower()


def load_mapping(mappings: DataFrame, endpoint: str, limit: int = 100_000) -> dict[str, str]:
    """The rename dictionary of one endpoint (repeated rows count once).

    A dictionary is small; ``limit`` guards against collecting a table that is not.
    """
    rows = (mappings.where(F.col("endpoint") == endpoint).select("source_key", "target_name")
            .distinct().limit(limit + 1).collect())
    if len(rows) > limit:
        raise ValueError(f"rename dictionary for {endpoint!r} exceeds {limit} entries")
    out: dict[str, str] = {}
    for r in sorted(rows, key=lambda r: (r["source_key"], r["target_name"])):
        out.setdefault(r["source_key"], r["target_name"])
    return out


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Mapped names take their target; others become snake case. An empty mapping
    leaves every name unchanged. Two columns landing on one name is an error."""
    if not mapping:
        return df
    names = [mapping.get(c, snake_case(c)) for c in df.columns]
    dupes = {n for n in names if names.count(n) > 1}
    if dupes:
        raise ValueError(f"renaming makes duplicate column names: {sorted(dupes)}")
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, names)])


def is_time_name(name: str) -> bool:
    """Whether a column name marks a time: it contains 'date' or 'time'."""
    low = name.lower()
    return "date" in low or "time" in low


def coerce_timestamps(df: DataFrame) -> DataFrame:
    """Columns whose name contains 'date' or 'time' become UTC timestamps; values
    that do not parse, '' included, become NULL."""
    return df.select(*[
        parse_utc_timestamp(F.col(f"`{c}`")).alias(c) if is_time_name(c) else F.col(f"`{c}`")
        for c in df.columns
    ])


def _numeric_tests(text: Sequence[str]) -> list[Column]:
    aggs = []
    for i, c in enumerate(text):
        v = F.col(f"`{c}`")
        filled = v.isNotNull() & (v != "")
        aggs += [F.count_if(filled).alias(f"n{i}"),
                 F.count_if(filled & ~v.rlike(INTEGER_TEXT)).alias(f"i{i}"),
                 F.count_if(filled & v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNull()).alias(f"l{i}"),
                 F.count_if(filled & ~v.rlike(DECIMAL_TEXT)).alias(f"d{i}")]
    return aggs


def _text_type(row: Row, i: int) -> str | None:
    """Type of text column ``i`` by its tests; None without a value."""
    if not row[f"n{i}"]:
        return None
    if row[f"l{i}"] or row[f"d{i}"]:
        return "string"
    return "double" if row[f"i{i}"] else "bigint"


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_types(df: DataFrame) -> dict[str, str]:
    """For each text column, ``bigint`` if every non-empty value is an integer,
    else ``double`` if every one is a decimal number; columns staying text are
    left out, as are those with an integer that no bigint holds. One aggregate over all columns."""
    text = _text_columns(df)
    if not text:
        return {}
    row = df.agg(*_numeric_tests(text)).first()
    types = {c: _text_type(row, i) for i, c in enumerate(text)}
    return {c: t for c, t in types.items() if t in ("bigint", "double")}


def text_types_by(df: DataFrame, key: str) -> dict[str, dict[str, list]]:
    """For each text column, the values of ``key`` for whose rows it is ``bigint``, ``double`` or ``string``.

    Values of ``key`` without a value in the column are left out. One aggregate; ``key`` is expected to have few values.
    """
    text = _text_columns(df)
    out: dict[str, dict[str, list]] = {c: {} for c in text}
    for row in df.groupBy(key).agg(*_numeric_tests(text)).collect():
        for i, c in enumerate(text):
            if kind := _text_type(row, i):
                out[c].setdefault(kind, []).append(row[key])
    return out


def coerce_numerics(df: DataFrame, types: Mapping[str, str] | None = None) -> DataFrame:
    """Convert text columns that hold only numbers; empty text becomes NULL and
    '007' becomes 7. ``types`` defaults to :func:`numeric_types` of ``df``."""
    types = numeric_types(df) if types is None else types
    cols = []
    for c in df.columns:
        v = F.col(f"`{c}`")
        if c in types:
            cols.append(F.when(v != "", v).try_cast(types[c]).alias(c))
        else:
            cols.append(v)
    return df.select(*cols)


def blank_to_null(df: DataFrame) -> DataFrame:
    """In text columns, '' becomes NULL; whitespace stays."""
    cols = []
    for f in df.schema.fields:
        v = F.col(f"`{f.name}`")
        cols.append(F.when(v != "", v).alias(f.name) if isinstance(f.dataType, T.StringType) else v)
    return df.select(*cols)


def drop_exact_duplicates(df: DataFrame) -> tuple[DataFrame, Observation, Observation]:
    """Rows equal in every column (nested values by value, NULLs equal) kept once.

    Returns the deduplicated frame and two observations, rows in and rows out,
    filled when the result is written; their difference is the number removed.
    Copies are combined map-side, so a large group of copies does not load a task.
    """
    seen_in, seen_out = Observation("rows_in"), Observation("rows_out")
    counted = df.observe(seen_in, F.count(F.lit(1)).alias("rows"))
    out = counted.dropDuplicates().observe(seen_out, F.count(F.lit(1)).alias("rows"))
    return out, seen_in, seen_out


def add_audit_columns(df: DataFrame, run_ts: dt.datetime, version: str = PIPELINE_VERSION) -> DataFrame:
    """Stamp ``_loaded_at`` (the end of the fetched range) and ``_pipeline_version``."""
    return df.withColumns({"_loaded_at": F.lit(run_ts).cast("timestamp"),
                           "_pipeline_version": F.lit(version)})


def cleanse_typed(typed: DataFrame, mapping: Mapping[str, str], run_ts: dt.datetime,
                  required=("id", "created_at")):
    """The cleansing steps after typing; returns (frame, rows_in, rows_out)."""
    renamed = rename_columns(typed, mapping)
    stamped_times = coerce_timestamps(renamed)
    numbers = coerce_numerics(stamped_times)
    blanks = blank_to_null(numbers)
    unique, seen_in, seen_out = drop_exact_duplicates(blanks)
    check_required_columns(unique, required)
    return add_audit_columns(unique, run_ts), seen_in, seen_out


def removed_count(seen_in: Observation, seen_out: Observation) -> int:
    """Rows removed by :func:`drop_exact_duplicates`, once the result was written."""
    removed = seen_in.get["rows"] - seen_out.get["rows"]
    log.info("exact duplicates removed: %d", removed)
    return removed

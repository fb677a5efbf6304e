"""Shared test helpers: result normalisation and DuckDB evaluation of oracle SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
import pkgutil
from collections import Counter
from pathlib import Path

import duckdb

import tidemark.jobs

TABLES = ("shop_orders", "order_lines", "raw_sales", "raw_customers", "api_pages", "column_mappings", "stock_levels", "events")
JOBS_DIR = Path(tidemark.jobs.__file__).parent


def job_registry() -> dict:
    """Query name -> job function, for every ``<name>_job`` in the jobs modules."""
    out = {}
    for mod in pkgutil.iter_modules([str(JOBS_DIR)]):
        m = importlib.import_module(f"tidemark.jobs.{mod.name}")
        for attr in dir(m):
            if attr.endswith("_job"):
                out[attr[: -len("_job")]] = getattr(m, attr)
    return out


def oracle_files() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(JOBS_DIR.glob("*.sql"))}


def duckdb_rows(sql: str, base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(base_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return float(v) if isinstance(v, decimal.Decimal) else v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes):
        return v.hex()
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def compare(spark_df, sql: str, base_dir: str) -> str | None:
    """None when the Spark result equals the SQL result as a multiset of rows
    (doubles to 9 significant digits), else a short description of the difference."""
    cols, expected = duckdb_rows(sql, base_dir)
    got_cols = spark_df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return f"columns differ: {got_cols} vs {cols}"
    got = normalise(spark_df.collect())
    want = normalise(expected)
    if got == want:
        return None
    missing = list((want - got).elements())[:3]
    extra = list((got - want).elements())[:3]
    return f"rows differ: {sum(got.values())} vs {sum(want.values())}; missing {missing}; extra {extra}"

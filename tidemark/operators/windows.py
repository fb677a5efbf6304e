"""Time windows over record versions, for planning paged API extraction.

An API serves a bounded number of records per time window, so extraction cuts
its range into windows. Counting is done by Spark; only histograms whose size
is bounded by the length of the range (one row per hour or per window, never
per record) reach the driver, where the sequential greedy cut runs.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_HOURS = 24
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, records bigint, over_cap boolean"
MAX_BUCKETS = 5_000_000


def _micros(t: dt.datetime) -> int:
    t = t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp()) * 1_000_000 + t.microsecond


def _from_micros(us: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


def month_windows(year: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """The twelve half-open calendar months of a year."""
    utc = dt.timezone.utc
    starts = [dt.datetime(year, m, 1, tzinfo=utc) for m in range(1, 13)] + [dt.datetime(year + 1, 1, 1, tzinfo=utc)]
    return list(zip(starts[:-1], starts[1:]))


def locate_windows(df: DataFrame, windows, ts_col: str = "ts") -> DataFrame:
    """Add ``w``, the 0-based index of the half-open window holding ``ts_col``;
    rows in no window are dropped.

    ``windows`` is a list of (start, end) pairs sorted by start and not
    overlapping. MLlib's ``Bucketizer`` binary-searches the sorted start
    points in the JVM (log of the window count per row), so no join and no
    shuffle of the records is needed.
    """
    from pyspark.ml.feature import Bucketizer

    if len(windows) > MAX_BUCKETS:
        raise ValueError("too many windows")
    starts = [_micros(s) for s, _ in windows]
    ends = F.array(*[F.lit(_micros(e)) for _, e in windows])
    splits = [-float("inf"), *[float(x) for x in starts], float("inf")]
    us = F.unix_micros(F.col(ts_col))
    keyed = df.where(F.col(ts_col).isNotNull()).withColumn("_us", us).withColumn("_usd", F.col("_us").cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_usd", outputCol="_b").transform(keyed)
    w = (F.col("_b") - 1).cast("int")
    located = bucketed.withColumn("w", w).where(
        (F.col("w") >= 0) & (F.col("_us") < F.element_at(ends, F.col("w") + 1)))
    return located.drop("_usd", "_b")


def window_count(spark: SparkSession, versions: DataFrame, windows, ts_col: str = "ts") -> DataFrame:
    """Versions per half-open window ``[start, end)``, empty windows as 0.

    Rows are placed with :func:`locate_windows`; the aggregate holds one row
    per window, so only that bounded result reaches the driver.
    """
    located = locate_windows(versions, windows, ts_col)
    counts = {r["w"]: r["n"] for r in located.groupBy("w").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(s, e, int(counts.get(i, 0))) for i, (s, e) in enumerate(windows)]
    return spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, records bigint")


def hourly_histogram(versions: DataFrame, start: dt.datetime, end: dt.datetime, ts_col: str = "ts") -> list[int]:
    """Versions per hour counted from ``start`` (the last hour clipped to ``end``)."""
    s, e = _micros(start), _micros(end)
    hours = -(-(e - s) // HOUR_US)
    if hours > MAX_BUCKETS:
        raise ValueError("range too long for an hourly histogram")
    us = F.unix_micros(F.col(ts_col))
    h = versions.where((us >= s) & (us < e)).select(F.floor((us - F.lit(s)) / HOUR_US).cast("bigint").alias("h"))
    counts = {r["h"]: r["n"] for r in h.groupBy("h").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [int(counts.get(i, 0)) for i in range(hours)]


def greedy_cut(hist: list[int], cap: int, day: int = DAY_HOURS) -> list[tuple[int, int, int]]:
    """Cut an hourly histogram into windows ``(first hour, end hour, count)``.

    With a cursor at hour 0: if the next day holds at most ``cap`` records, take
    the most whole days from the cursor within ``cap`` (at least one; the range
    end clips); otherwise the most whole hours within ``cap`` (at least one).
    Unused capacity does not carry over, so the cut is sequential.
    """
    n = len(hist)
    prefix = [0, *accumulate(hist)]

    def count(a: int, b: int) -> int:
        return prefix[min(b, n)] - prefix[a]

    out, cur = [], 0
    while cur < n:
        if count(cur, cur + day) <= cap:
            days = 1
            while cur + days * day < n and count(cur, cur + (days + 1) * day) <= cap:
                days += 1
            end = min(cur + days * day, n)
        else:
            limit = prefix[cur] + cap
            end = max(cur + 1, bisect_right(prefix, limit) - 1)
            end = min(end, n)
        out.append((cur, end, count(cur, end)))
        cur = end
    return out


def adaptive_windows(spark: SparkSession, versions: DataFrame, start: dt.datetime, end: dt.datetime,
                     cap: int, ts_col: str = "ts") -> DataFrame:
    """Windows of whole days (whole hours on busy days) holding at most ``cap``
    versions where possible; ``over_cap`` marks single hours above the cap.
    The windows tile ``[start, end)`` and their counts sum to all versions."""
    hist = hourly_histogram(versions, start, end, ts_col)
    s, e = _micros(start), _micros(end)
    rows = [(_from_micros(s + a * HOUR_US), _from_micros(min(s + b * HOUR_US, e)), c, c > cap)
            for a, b, c in greedy_cut(hist, cap)]
    return spark.createDataFrame(rows, WINDOW_SCHEMA)


def label_windows(versions: DataFrame, windows, ts_col: str = "ts") -> DataFrame:
    """Attach each version's window bounds ``window_start``, ``window_end``
    (windows as a sorted list of bounds, for example from :func:`windows_of`).

    A binary search per row (:func:`locate_windows`), with the bounds looked up
    from literal arrays: no join, and the window list is bounded by the range,
    not by the data.
    """
    starts = F.array(*[F.lit(s).cast("timestamp") for s, _ in windows])
    ends = F.array(*[F.lit(e).cast("timestamp") for _, e in windows])
    located = locate_windows(versions, windows, ts_col)
    return located.withColumns({
        "window_start": F.element_at(starts, F.col("w") + 1),
        "window_end": F.element_at(ends, F.col("w") + 1),
    }).drop("w", "_us")


def bisect_oversize_windows(spark: SparkSession, sized: DataFrame, windows, max_bytes: int,
                            max_depth: int = 5, ts_col: str = "ts", size_col: str = "size") -> DataFrame:
    """Halve windows whose summed ``size`` exceeds ``max_bytes`` until each part
    fits or ``max_depth`` is reached.

    A window splits at ``start + (end - start) div 2`` microseconds. Each version
    is routed down the halving tree by ``max_depth`` column expressions; one
    aggregate then gives records and bytes for every node (at most
    2^(depth+1) - 1 per window), and the driver walks that small tree. The rows
    tile every original window.
    """
    if len(windows) * (2 ** (max_depth + 1)) > MAX_BUCKETS:
        raise ValueError("too many windows to bisect")
    starts = F.array(*[F.lit(_micros(s)) for s, _ in windows])
    ends = F.array(*[F.lit(_micros(e)) for _, e in windows])
    v = locate_windows(sized, windows, ts_col).select("w", F.col("_us").alias("us"), F.col(size_col).alias("size"))
    v = v.select("w", "us", "size", F.element_at(starts, F.col("w") + 1).alias("lo0"),
                 F.element_at(ends, F.col("w") + 1).alias("hi0"))
    # One projection per level: each level reads the previous level's columns,
    # so the expression stays linear in the depth.
    for d in range(1, max_depth + 1):
        lo, hi = F.col(f"lo{d - 1}"), F.col(f"hi{d - 1}")
        mid = lo + F.floor((hi - lo) / 2).cast("bigint")
        v = v.withColumn(f"mid{d}", mid)
        left = F.col("us") < F.col(f"mid{d}")
        v = v.withColumns({f"lo{d}": F.when(left, lo).otherwise(F.col(f"mid{d}")),
                           f"hi{d}": F.when(left, F.col(f"mid{d}")).otherwise(hi)})
    nodes = [F.struct(F.lit(d).alias("d"), F.col(f"lo{d}").alias("s")) for d in range(max_depth + 1)]
    per_node = v.select("w", "size", F.explode(F.array(*nodes)).alias("node")).groupBy(
        "w", F.col("node.d").alias("d"), F.col("node.s").alias("s")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("size").alias("bytes"))
    stats = {(r["w"], r["d"], r["s"]): (r["records"], r["bytes"]) for r in per_node.collect()}

    rows = []

    def walk(w, d, s, e):
        records, size = stats.get((w, d, s), (0, 0))
        if size > max_bytes and d < max_depth:
            mid = s + (e - s) // 2
            walk(w, d + 1, s, mid)
            walk(w, d + 1, mid, e)
        else:
            rows.append((_from_micros(s), _from_micros(e), d, int(records), int(size), size > max_bytes))

    for i, (s, e) in enumerate(windows):
        walk(i, 0, _micros(s), _micros(e))
    return spark.createDataFrame(
        rows, "window_start timestamp, window_end timestamp, depth int, records bigint, bytes bigint, "
              "too_large boolean")


def windows_of(df: DataFrame) -> list[tuple[dt.datetime, dt.datetime]]:
    """A window table as a sorted list of bounds (one row per window)."""
    rows = df.select(F.unix_micros("window_start").alias("s"), F.unix_micros("window_end").alias("e")).collect()
    return sorted((_from_micros(r["s"]), _from_micros(r["e"])) for r in rows)

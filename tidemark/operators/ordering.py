"""Positions, running sums and previous values in a sort order, without hot tasks.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task, and a window with no ``partitionBy`` sends the whole table to one task. A
single customer or a global ranking can then hold a large share of all rows.

:func:`ordered_positions` instead range-partitions the rows on (key, order), so a
hot key is cut into several slices handled by different tasks. Each slice is
ranked locally; the few per-slice totals (one row per slice and key) are turned
into offsets with a small window, and joined back. The result equals the plain
window while no task sees more than about one slice of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import work_path

_SLICE = "_slice"


def _pinned_slices(df: DataFrame, sort_cols: Sequence[Column], partitions: int) -> DataFrame:
    """Range-partition and tag each row with its slice, then write the tagged rows.

    Range bounds come from sampling; writing the slices to the shared work
    folder fixes them (and cuts the lineage), so every later use sees the same
    split without recomputing the input.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(partitions, *sort_cols).withColumn(_SLICE, F.spark_partition_id())
    path = work_path(spark, "slices")
    ranged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ordered_positions(
    df: DataFrame,
    order_by: Sequence[Column],
    keys: Sequence[str] = (),
    running: str | None = None,
    previous: Sequence[str] = (),
    position_col: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` within each key in ``order_by`` order.

    ``order_by`` must be a total order within a key (add a unique tiebreaker).
    With ``running``, adds ``running_<col>``: the inclusive running sum of that
    column. For each name in ``previous``, adds ``prev_<name>``: the value on
    the row before in the same key, NULL on the first row.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [F.col(k) for k in keys]
    sliced = _pinned_slices(df, [*key_cols, *order_by], parts)

    local_w = Window.partitionBy(_SLICE, *keys).orderBy(*order_by)
    local = sliced.withColumn("_lpos", F.row_number().over(local_w))
    local = local.withColumn("_is_last", F.lead(F.lit(1)).over(local_w).isNull())
    if running:
        local = local.withColumn(
            "_lrun", F.sum(running).over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    for name in previous:
        local = local.withColumn(f"_lprev_{name}", F.lag(name).over(local_w))

    # One row per (slice, key): the slice's row count, sum and last values.
    seg_cols = [F.col(_SLICE), *key_cols, F.col("_lpos").alias("_n")]
    if running:
        seg_cols.append(F.col("_lrun").alias("_segsum"))
    seg_cols += [F.col(name).alias(f"_last_{name}") for name in previous]
    seg = local.filter("_is_last").select(*seg_cols)
    seg_w = Window.partitionBy(*keys).orderBy(_SLICE)
    before = seg_w.rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.col(_SLICE).alias("_seg_slice"), *[F.col(k).alias(f"_seg_{k}") for k in keys],
               F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_pos_off")]
    if running:
        offsets.append(F.sum("_segsum").over(before).alias("_run_off"))
    offsets += [F.lag(f"_last_{name}").over(seg_w).alias(f"_carry_{name}") for name in previous]
    seg = seg.select(*offsets)

    # Null-safe on the keys: a NULL key is a group of its own, as in a window.
    cond = F.col(_SLICE) == F.col("_seg_slice")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_seg_{k}"))
    out = local.join(seg, cond)
    out = out.withColumn(position_col, (F.col("_lpos") + F.col("_pos_off")).cast("bigint"))
    if running:
        out = out.withColumn(
            f"running_{running}",
            F.when(F.col("_run_off").isNull(), F.col("_lrun")).otherwise(F.col("_lrun") + F.col("_run_off")))
    for name in previous:
        out = out.withColumn(
            f"prev_{name}", F.when(F.col("_lpos") == 1, F.col(f"_carry_{name}")).otherwise(F.col(f"_lprev_{name}")))
    keep = [c for c in df.columns] + [position_col]
    if running:
        keep.append(f"running_{running}")
    keep += [f"prev_{name}" for name in previous]
    return out.select(*keep)


def exact_quantiles(df: DataFrame, columns: Sequence[str], quantiles: Sequence[float],
                    value_type: str = "decimal(38,2)", accuracy: int = 100000) -> dict[str, list]:
    """Exact discrete quantiles: for n non-NULL values sorted ascending, the value
    at 1-based position k = ceil(q * n).

    Two passes, whatever the data size. The first builds mergeable
    ``percentile_approx`` sketches of each column at q - d and q + d, which
    bracket the wanted value (rank error at most n / ``accuracy``). The second
    counts the values below each bracket and a histogram of the values inside
    it; a bracket holds about 2 d n values, a bounded share of the data, and
    only that histogram reaches the driver. If a bracket misses position k
    (it cannot under the sketch's guarantee) the column is re-read with an
    open bracket. Returns ``{column: [value per q]}``, None for a column without
    values.
    """
    import math
    from fractions import Fraction

    spread = 4.0 / accuracy
    qs = list(quantiles)
    probes = sorted({min(1.0, max(0.0, q + s)) for q in qs for s in (-spread, spread)})
    vals = {c: F.col(c).cast(value_type) for c in columns}
    first = df.agg(
        *[F.count(vals[c]).alias(f"n_{i}") for i, c in enumerate(columns)],
        *[F.percentile_approx(vals[c], probes, accuracy).alias(f"p_{i}") for i, c in enumerate(columns)],
    ).first()

    result: dict[str, list] = {c: [None] * len(qs) for c in columns}
    jobs = []  # (column, q index, k, lo, hi)
    for i, c in enumerate(columns):
        n = first[f"n_{i}"]
        if not n:
            continue
        sketch = dict(zip(probes, first[f"p_{i}"]))
        for j, q in enumerate(qs):
            k = max(1, math.ceil(Fraction(str(q)) * n))
            lo = sketch[min(1.0, max(0.0, q - spread))]
            hi = sketch[min(1.0, max(0.0, q + spread))]
            jobs.append((c, j, k, lo, hi))

    def select(pending):
        # One pass: per target, the count below its bracket (kind 0) and the
        # histogram of values inside it (kind 1).
        tagged = []
        for t, (c, j, k, lo, hi) in enumerate(pending):
            v = vals[c]
            inside = v.isNotNull()
            if lo is not None:
                inside = inside & (v >= F.lit(lo))
            if hi is not None:
                inside = inside & (v <= F.lit(hi))
            if lo is not None:
                tagged.append(F.when(v < F.lit(lo), F.struct(F.lit(t).alias("t"), F.lit(0).alias("kind"),
                                                            F.lit(None).cast(value_type).alias("v"))))
            tagged.append(F.when(inside, F.struct(F.lit(t).alias("t"), F.lit(1).alias("kind"), v.alias("v"))))
        rows = (df.select(F.explode(F.array(*tagged)).alias("e")).where(F.col("e").isNotNull())
                .groupBy(F.col("e.t").alias("t"), F.col("e.kind").alias("kind"), F.col("e.v").alias("v"))
                .count().collect())
        missed = []
        for t, (c, j, k, lo, hi) in enumerate(pending):
            below = sum(r["count"] for r in rows if r["t"] == t and r["kind"] == 0)
            seen, hit = below, None
            for row in sorted((r for r in rows if r["t"] == t and r["kind"] == 1), key=lambda r: r["v"]):
                seen += row["count"]
                if seen >= k:
                    hit = row["v"]
                    break
            if hit is None or below >= k:
                missed.append((c, j, k, None, None))
            else:
                result[c][j] = hit
        return missed

    missed = select(jobs) if jobs else []
    if missed:
        select(missed)
    return result

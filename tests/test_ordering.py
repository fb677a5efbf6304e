"""Sliced ranking equals a plain window, also when one key holds most rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.ordering import ordered_positions


def test_positions_running_sums_and_previous_with_hot_key(spark):
    rnd = random.Random(1)
    rows = [(0 if rnd.random() < 0.6 else rnd.randint(1, 40), i, rnd.randint(-5, 20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, o bigint, v bigint")
    got = ordered_positions(df, [F.col("o")], keys=["k"], running="v", previous=["o"], partitions=7)
    w = Window.partitionBy("k").orderBy("o")
    want = df.select("k", "o", "v", F.row_number().over(w).alias("position"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_v"),
                     F.lag("o").over(w).alias("prev_o"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_global_descending_order(spark):
    df = spark.createDataFrame([(c, v) for c, v in zip("abcdefgh", [5, 9, 9, 1, 7, 3, 9, 0])], "c string, v bigint")
    got = ordered_positions(df, [F.col("v").desc(), F.col("c")], running="v", partitions=3)
    order = [r.c for r in got.orderBy("position").collect()]
    assert order == ["b", "c", "g", "e", "a", "f", "d", "h"]


def test_null_keys_form_their_own_group(spark):
    rows = [(None, 1, 5), (None, 2, 6), (1, 1, 7), (None, 3, 1)]
    df = spark.createDataFrame(rows, "k bigint, o bigint, v bigint")
    got = ordered_positions(df, [F.col("o")], keys=["k"], running="v", partitions=2)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, 1, 5, 1, 5), (None, 2, 6, 2, 11), (None, 3, 1, 3, 12), (1, 1, 7, 1, 7)], key=str)

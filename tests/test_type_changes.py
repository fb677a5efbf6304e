"""Tables whose columns change type between appends, daily API loads, and text entries that look like other values."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.test_api_records import PAGE, pages
from tidemark.plans.daily_loads import load_days
from tidemark.sinks.tables import append_new_columns, read_table
from tidemark.sources.api_pages import unwrap_hits

UTC = dt.timezone.utc


def test_text_entries_keep_their_type(spark):
    # Made-up entries: texts that look like a number, an object and a wrapped record.
    entries = ["123", "true", '{"id": 1}', '{"data": 2}', {"data": "5"}, {"data": {"b": 1, "a": "é"}}, 5, 1.5, False, {"data": [1]}]
    got = unwrap_hits(pages(spark, [json.dumps({"hits": entries})])).orderBy("position").collect()
    assert [json.loads(r.record) for r in got] == [e["data"] if isinstance(e, dict) else e for e in entries]
    assert got[5].record.index('"b"') < got[5].record.index('"a"')


def append_all(spark, path, appends):
    for i, (schema, rows) in enumerate(appends):
        append_new_columns(spark.createDataFrame([(i, *r) for r in rows], f"n int, {schema}"), path)
    return read_table(spark, path).orderBy("n")


def test_columns_take_the_widest_type(spark, scratch):
    first = append_all(spark, f"{scratch}/a", [("v bigint", [(7,)])])
    files = set(first.inputFiles())
    found = append_all(spark, f"{scratch}/b", [
        ("v bigint, s struct<w:bigint>", [(7, (1,))]), ("v double, s struct<w:double,h:string>", [(0.5, (2.5, "x"))]), ("v int, s struct<w:bigint>", [(3, None)])])
    assert dict(found.dtypes)["v"] == "double" and [r.v for r in found.collect()] == [7.0, 0.5, 3.0]
    assert [r.s and tuple(r.s) for r in found.collect()] == [(1.0, None), (2.5, "x"), None]
    append_new_columns(spark.createDataFrame([(1, "n/a")], "n int, v string"), f"{scratch}/a")
    again = read_table(spark, f"{scratch}/a")
    assert [r.v for r in again.orderBy("n").collect()] == ["7", "n/a"] and files < set(again.inputFiles())


def test_no_digit_is_lost(spark, scratch):
    long = 9007199254740993
    for name, order in (("up", [("v bigint", [(long,)]), ("v double", [(0.5,)])]), ("down", [("v double", [(0.5,)]), ("v bigint", [(long,)])])):
        found = append_all(spark, f"{scratch}/{name}", order)
        assert {r.v for r in found.collect()} == {str(long), "0.5"}


def test_daily_loads(spark, scratch):
    # Made-up records: a column is whole, then decimal, then text, then empty; another one is new on the last day.
    days = [[{"id": "A", "createdAt": "x", "price": "007", "code": "12345678901234567890"}] * 2, [{"id": "A", "createdAt": "x", "price": "7.5", "code": "1"}], [],
            [{"id": "A", "createdAt": "x", "price": "", "code": None, "label": "new"}]]
    start = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows = [(i, 1, "products", start + dt.timedelta(days=i), start + dt.timedelta(days=i + 1), 0, start, 200, json.dumps({"hits": hits}))
            for i, hits in enumerate(days)]
    landed, path = spark.createDataFrame(rows, PAGE), f"{scratch}/table"
    names = {"createdAt": "created_at"}
    first = start.date()
    added = [load_days(spark, landed, names, path, f"{scratch}/{i}", first, first + dt.timedelta(days=last)) for i, last in enumerate([0, 1, 1, 3])]
    assert added == [1, 1, 0, 1]
    table = read_table(spark, path).orderBy("_loaded_at")
    assert dict(table.dtypes)["price"] == "double" and dict(table.dtypes)["code"] == "string"
    assert [(r.price, r.code, r.label) for r in table.collect()] == [(7.0, "12345678901234567890", None), (7.5, "1", None), (None, None, "new")]
    assert [r.day for r in table.select(F.date_format("_loaded_at", "d H").alias("day")).collect()] == ["2 0", "3 0", "5 0"]
    at_once = f"{scratch}/at_once"
    load_days(spark, landed, names, at_once, f"{scratch}/all", first, first + dt.timedelta(days=9))
    assert read_table(spark, at_once).select(*table.columns).orderBy("_loaded_at").collect() == table.collect()

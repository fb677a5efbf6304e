"""Landed API pages: unwrapping, typing, renaming, coercion and loading."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators import cleanse
from tidemark.plans import ingest
from tidemark.sinks.tables import append_new_columns, batched_append, load_table, read_table
from tidemark.sources.api_pages import records_to_table, unwrap_hits

PAGE = ("page_id bigint, run_id bigint, endpoint string, window_start timestamp, window_end timestamp, "
        "page_offset int, fetched_at timestamp, http_status int, body string")
UTC = dt.timezone.utc
T0 = dt.datetime(2025, 1, 1, tzinfo=UTC)


def pages(spark, bodies, status=200):
    rows = [(i, 1, "products", T0, T0 + dt.timedelta(days=1), 20 * i, T0, status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAGE)


# Made-up catalogue records for the tests.
REC_A = {"id": "P1", "lastModified": "2025-01-01T03:00:00Z", "creationDate": "2024-02-30",
         "unitPrice": "007", "productID": "0001", "stockQty": "n/a", "isActive": True,
         "tags": ["x"], "dimensions": {"w": 1.5, "h": 2.0}}
REC_B = {"id": "P2", "lastModified": "2025/01/02", "creationDate": "2024-01-02 10:00:00.5",
         "unitPrice": "", "productID": "12", "stockQty": "3", "isActive": False,
         "tags": [], "dimensions": {"w": 3.0, "h": 1.0}, "ecoLabel": " "}


def test_unwrap_data_entries_and_skip_failures(spark):
    body = json.dumps({"total": 3, "hits": [REC_A, {"data": REC_B}, "junk"]})
    df = pages(spark, [body, "not json", json.dumps({"total": 0})]).unionByName(
        pages(spark, [json.dumps({"hits": [REC_A]})], status=503))
    got = unwrap_hits(df).orderBy("page_id", "position").collect()
    assert [(r.page_id, r.position) for r in got] == [(0, 0), (0, 1), (0, 2)]
    assert json.loads(got[1].record) == REC_B


def test_records_to_columns_in_first_seen_order(spark, scratch):
    recs = unwrap_hits(pages(spark, [json.dumps({"hits": [REC_A, {"data": REC_B}]})]))
    typed = records_to_table(spark, recs, f"{scratch}/landing")
    assert typed.columns == list(REC_A) + ["ecoLabel"]
    types = dict(typed.dtypes)
    assert types["isActive"] == "boolean" and types["tags"] == "array<string>"
    assert types["dimensions"] == "struct<w:double,h:double>"


def test_cleanse_steps(spark, scratch):
    recs = unwrap_hits(pages(spark, [json.dumps({"hits": [REC_A, REC_B, REC_A]})]))
    mapping = {"stockQty": "stock_quantity"}
    out, seen_in, seen_out = ingest.cleanse_records(spark, recs, mapping, T0, f"{scratch}/landing")
    out.write.parquet(f"{scratch}/out")
    rows = {r.id: r for r in read_table(spark, f"{scratch}/out").collect()}
    assert cleanse.removed_count(seen_in, seen_out) == 1
    a, b = rows["P1"], rows["P2"]
    assert a.creation_date is None and b.creation_date == dt.datetime(2024, 1, 2, 10, 0, 0, 500000)
    assert a.unit_price == 7 and b.unit_price is None and a.product_i_d == 1
    assert a.stock_quantity == "n/a" and b.eco_label == " " and a.eco_label is None
    assert a._pipeline_version == "1.0.0"


def test_rename_rules():
    assert cleanse.snake_case("productID") == "product_i_d"
    assert cleanse.snake_case("lastModified") == "last_modified"


def test_rename_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "aB int, a_b int")
    with pytest.raises(ValueError):
        cleanse.rename_columns(df, {"x": "y"})


def test_empty_mapping_leaves_names(spark):
    df = spark.createDataFrame([(1,)], "productID int")
    assert cleanse.rename_columns(df, {}).columns == ["productID"]


def test_numeric_decision_is_over_all_rows(spark):
    df = spark.createDataFrame([("1", "1"), ("2", "x"), ("", None)], "a string, b string")
    out = cleanse.coerce_numerics(df)
    assert dict(out.dtypes) == {"a": "bigint", "b": "string"}
    assert [r.a for r in out.collect()] == [1, 2, None]


def test_empty_input_is_rejected(spark, scratch):
    recs = unwrap_hits(pages(spark, [json.dumps({"hits": []})]))
    with pytest.raises(ingest.EmptyInput):
        ingest.cleanse_records(spark, recs, {}, T0, f"{scratch}/landing")


def test_dispositions_batches_and_schema_growth(spark, scratch):
    df = spark.range(250).withColumn("v", F.col("id") * 2)
    path = f"{scratch}/t"
    load_table(df, path, "errorifexists")
    with pytest.raises(Exception):
        load_table(df, path, "errorifexists")
    load_table(df, path, "overwrite")
    report = batched_append(df, path, batch_size=100)
    assert report == {"rows_written": 250, "batches": 3}
    assert read_table(spark, path).count() == 500
    grown = spark.range(5).withColumn("v", F.col("id").cast("int")).withColumn("extra", F.lit("e"))
    append_new_columns(grown, path)
    back = read_table(spark, path)
    assert back.where("extra IS NULL").count() == 500 and dict(back.dtypes)["v"] == "bigint"
    for f in spark.read.parquet(path).inputFiles():
        assert spark.read.parquet(f).count() <= 100


def test_non_object_entries_stay_valid_json(spark, scratch):
    # Made-up entries of every JSON kind for the test.
    body = json.dumps({"hits": [{"id": "P1"}, "junk", 5, None, [1, 2], {"data": None}, {"data": "s"}]})
    got = unwrap_hits(pages(spark, [body])).orderBy("position").collect()
    assert [json.loads(r.record) for r in got] == [{"id": "P1"}, "junk", 5, None, [1, 2], None, "s"]
    typed = records_to_table(spark, unwrap_hits(pages(spark, [body])), f"{scratch}/landing")
    assert typed.columns == ["id"] and typed.count() == 7

"""The REST data source against a canned transport (no network)."""

import datetime as dt
from pathlib import Path

import pytest

from tidemark.sources.rest import rest_window_scan

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def shipped(spark):
    spark.sparkContext.addPyFile(str(Path(__file__).with_name("fake_api.py")))


def test_every_record_arrives_once_under_failures(spark, shipped):
    windows = [(T0, T0 + dt.timedelta(hours=1)), (T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=3))]
    df = rest_window_scan(spark, "http://api.invalid/search", windows, transport="fake_api:transport",
                          page_size=20, page_pause=0, backoff_scale=0.001)
    rows = df.collect()
    ids = sorted(int(__import__("json").loads(r.record)["id"][1:]) for r in rows)
    assert ids == list(range(130))


def test_pages_left_raises(spark, shipped):
    windows = [(T0, T0 + dt.timedelta(minutes=25))]
    df = rest_window_scan(spark, "http://api.invalid/search", windows, transport="fake_api:transport",
                          page_size=5, max_pages=2, page_pause=0, backoff_scale=0.001)
    with pytest.raises(Exception, match="more than 2 pages"):
        df.collect()


def test_ingest_from_api_lands_cleanses_and_appends(spark, shipped, scratch):
    from tidemark.plans.ingest import ingest_from_api
    from tidemark.sinks.tables import read_table
    windows = [(T0, T0 + dt.timedelta(hours=2)), (T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=3))]
    end = T0 + dt.timedelta(hours=3)
    report = ingest_from_api(spark, "http://api.invalid/search", windows, {"lastModified": "last_modified"},
                             f"{scratch}/target", scratch, end, batch_size=50, transport="fake_api:transport",
                             page_pause=0, backoff_scale=0.001)
    table = read_table(spark, f"{scratch}/target")
    assert report.records == 130 and report.batches == 3 and len(report.sample) == 3
    assert sorted(table.columns) == ["_loaded_at", "_pipeline_version", "id", "last_modified"]
    assert table.select("id").distinct().count() == 130

"""Windows read from recorded replies, and what the audit says of them."""

import datetime as dt
import json

from tests.test_api_records import PAGE
from tidemark.plans.recorded_api import complete_records, extract_windows
from tidemark.sources.api_pages import load_audit

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def replies(spark, attempts):
    """Made-up recorded attempts: (window, offset, status, body), in the order of their arrival."""
    rows = [(i, 1, "products", T0 + dt.timedelta(hours=w), T0 + dt.timedelta(hours=w + 1), offset, T0 + dt.timedelta(seconds=i), status, body)
            for i, (w, offset, status, body) in enumerate(attempts)]
    return spark.createDataFrame(rows, PAGE)


def page(first, n, **more):
    return json.dumps({"hits": [{"data": {"id": i}} if i % 2 else {"id": i} for i in range(first, first + n)], **more})


def test_requests_are_repeated_and_followed(spark, scratch):
    recorded = replies(spark, [
        (0, 20, 200, page(20, 20)), (0, 0, 503, "busy"), (0, 0, 200, "not json"), (0, 0, 200, page(0, 20)), (0, 0, 200, page(900, 3)),
        (0, 40, 200, page(40, 5)), (0, 45, 200, page(700, 1)),
        (1, 0, 200, page(0, 20)), (1, 20, 500, "{}"), (1, 40, 200, page(40, 2)),
        (2, 0, 200, json.dumps({"total": 0})), (3, 0, 200, "[]"), (4, 0, 200, page(0, 25)), (4, 25, 200, page(25, 0))])
    extract_windows(recorded).write.parquet(f"{scratch}/windows")
    written = spark.read.parquet(f"{scratch}/windows")
    found = {}
    for r in complete_records(written).orderBy("window_start", "position").collect():
        found.setdefault(r.window_start.hour, []).append((r.position, json.loads(r.record)["id"]))
    assert found == {0: [(i, i) for i in range(45)], 1: [(i, i) for i in range(20)], 4: [(i, i) for i in range(25)]}
    assert sorted(r.window_start.hour for r in written.where("record is null").collect()) == [1, 3]


def test_audit_counts_each_offset_once(spark):
    attempts = [(0, 0, 503, "busy"), (0, 0, 200, page(0, 20, total=25)), (0, 20, 200, page(20, 5, total=24)),
                (1, 0, 200, page(0, 2, total=3)), (2, 0, 200, page(0, 2, total=1)), (3, 0, 200, page(0, 2)), (4, 0, 200, "[1]"), (5, 0, 200, '{"total": 0}')]
    def audit(rows):
        return [tuple(r)[4:] for r in load_audit(replies(spark, rows)).orderBy("window_start").collect()]
    expected = [(2, 1, 25, 25, "complete"), (1, 0, 3, 2, "missing"), (1, 0, 1, 2, "surplus"), (1, 0, None, 2, "unknown"), (0, 1, None, 0, "unknown"), (1, 0, 0, 0, "complete")]
    assert audit(attempts) == expected
    assert audit([*attempts, (0, 0, 200, page(0, 7, total=99)), (3, 0, 200, page(0, 1, total=1))]) == expected

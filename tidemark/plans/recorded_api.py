"""Replaying recorded responses of the paged API through the paging of the REST source."""

from __future__ import annotations

import json
import logging

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.rest import page_through

log = logging.getLogger(__name__)

KEY = ["run_id", "window_start", "window_end"]


def _good(status: int, body: str | None) -> dict | None:
    """The reply of a successful request: status 200 with a JSON object."""
    try:
        reply = json.loads(body or "") if status == 200 else None
    except ValueError:
        return None
    return reply if isinstance(reply, dict) else None


def _window(replies: pd.DataFrame, page_size: int) -> pd.DataFrame:
    """Records of one window, and a row without a record if a request had no good reply."""
    waiting: dict[int, list] = {}
    for r in replies.sort_values(["fetched_at", "page_id"]).itertuples():
        waiting.setdefault(r.page_offset, []).append((r.http_status, r.body))
    broken = False

    def request(offset: int) -> dict | None:
        nonlocal broken
        for attempt in waiting.pop(offset, []):
            if (reply := _good(*attempt)) is not None:
                return reply
        broken = True
        return None

    records = [record for _, page in page_through(request, page_size) for record in page]
    out = pd.DataFrame({"position": pd.array([*range(len(records)), *[None] * broken], "Int64"), "record": pd.Series(records + [None] * broken, dtype=object)})
    for k in KEY:
        out[k] = replies[k].iloc[0]
    return out[[*KEY, "position", "record"]]


def extract_windows(pages: DataFrame, page_size: int = 20) -> DataFrame:
    """Records of all windows in ``pages``, the recorded attempts, by their position in the window.

    Each window is read by one task: it starts at offset 0, repeats a request until a good reply comes, and goes on behind
    the entries received. ``record`` is NULL in the row, if any, that tells that a window ended at a request without
    a good reply. A window is expected to hold what one planned extraction fetches.
    """
    return (pages.select(*KEY, "page_offset", "fetched_at", "page_id", "http_status", "body").groupBy(*KEY)
            .applyInPandas(lambda replies: _window(replies, page_size),
                           "run_id bigint, window_start timestamp, window_end timestamp, position bigint, record string"))


def complete_records(extracted: DataFrame) -> DataFrame:
    """The records of written ``extract_windows`` output; windows that ended early are logged."""
    broken = extracted.where(F.col("record").isNull())
    if n := broken.count():
        log.warning("%d windows ended at a request without a good reply, the first: %s", n, broken.select(*KEY).orderBy(*KEY).limit(5).collect())
    return extracted.where(F.col("record").isNotNull())

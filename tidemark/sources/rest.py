"""A paged REST API read as a Spark data source, one partition per time window.

The driver plans windows (see :mod:`tidemark.operators.windows`); each window
becomes one input partition and is read on an executor by offset paging, so
windows are fetched in parallel and a failed task refetches only its window.
Read the result once and land it (``write``) before typing it: every action or
task retry on the remote source calls the API again.

Options (all strings):

``url``            endpoint URL of the search call
``windows``        JSON list of ``[start, end]`` ISO UTC bounds, half-open
``page_size``      records per page (default 20)
``max_pages``      pages per window (default 100); data left after them raises
``params``         JSON object merged into every request body
``api_key_env``    name of an environment variable on the executors holding a
                   bearer key, so the key never appears in options or plans
``token``          ``module:function`` returning a fresh bearer token, called
                   once after a 401 before giving up
``transport``      ``module:function`` sending ``(url, body, headers, timeout)``
                   and returning ``(status, text)``; default is ``urllib``
``retries``        retries of 5xx, 429 and network errors (default 3), after
                   ``2, 4, 8`` seconds times ``backoff_scale`` (default 1)
``page_pause``     seconds between pages (default 0.5)
``max_depth``      halvings of a window whose reply is too large (default 5)
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import os
import time
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "window_start timestamp, window_end timestamp, page_offset int, position int, record string"
TOO_LARGE = "Response Entity Too Large"


class ApiError(RuntimeError):
    """A reply that cannot be retried, or retries that ran out."""


class WindowTooLarge(ApiError):
    """The server refused a page as too large."""


class PagesLeft(ApiError):
    """Data remained in a window after ``max_pages`` pages."""


def _load(spec: str):
    module, _, attr = spec.partition(":")
    return getattr(importlib.import_module(module), attr)


def urllib_transport(url: str, body: dict, headers: dict, timeout: float):
    """POST a JSON body with the standard library; returns (status, text)."""
    import urllib.error
    import urllib.request

    req = urllib.request.Request(url, data=json.dumps(body).encode(), method="POST",
                                 headers={"Content-Type": "application/json", **headers})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def _iso(t: dt.datetime) -> str:
    return t.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def _parse(s: str) -> dt.datetime:
    t = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


def page_through(request: Callable[[int], dict | None], page_size: int) -> Iterator[tuple[int, list[str]]]:
    """Offset and records (JSON texts) of the pages of a window, each offset following from the replies before.

    ``request`` returns the reply for an offset, or None when there is no good one. A page with fewer than ``page_size``
    entries is the last. An entry ``{"data": record}`` stands for the record.
    """
    offset = 0
    while (reply := request(offset)) is not None:
        hits = reply.get("hits") or []
        yield offset, [json.dumps(h["data"] if isinstance(h, dict) and "data" in h else h, ensure_ascii=False) for h in hits]
        if len(hits) < page_size:
            return
        offset += len(hits)


class WindowPartition(InputPartition):
    def __init__(self, start: str, end: str):
        super().__init__((start, end))
        self.start, self.end = start, end


class RestWindowReader(DataSourceReader):
    def __init__(self, options: dict):
        self.o = options
        self.page_size = int(options.get("page_size", 20))
        self.max_pages = int(options.get("max_pages", 100))
        self.retries = int(options.get("retries", 3))
        self.backoff = float(options.get("backoff_scale", 1.0))
        self.pause = float(options.get("page_pause", 0.5))
        self.max_depth = int(options.get("max_depth", 5))
        self.params = json.loads(options.get("params", "{}"))

    def partitions(self):
        return [WindowPartition(s, e) for s, e in json.loads(self.o["windows"])]

    def _headers(self, token: str | None) -> dict:
        key = token or (os.environ.get(self.o["api_key_env"]) if self.o.get("api_key_env") else None)
        return {"Authorization": f"Bearer {key}"} if key else {}

    def _post(self, send, body: dict, state: dict) -> dict:
        attempt = 0
        while True:
            try:
                status, text = send(self.o["url"], body, self._headers(state.get("token")), 60.0)
            except (OSError, TimeoutError) as err:
                status, text = None, repr(err)
            if status == 200:
                return json.loads(text)
            if status == 500 and TOO_LARGE in (text or ""):
                raise WindowTooLarge(text[:200])
            if status == 401 and self.o.get("token") and not state.get("refreshed"):
                state["token"], state["refreshed"] = _load(self.o["token"])(), True
                continue
            retryable = status is None or status == 429 or status >= 500
            if not retryable or attempt >= self.retries:
                raise ApiError(f"HTTP {status}: {(text or '')[:200]}")
            time.sleep(self.backoff * 2 ** (attempt + 1))
            attempt += 1

    def _window(self, send, start: dt.datetime, end: dt.datetime, depth: int, state: dict):
        def request(offset: int) -> dict:
            if offset and self.pause:
                time.sleep(self.pause)
            return self._post(send, {**{
                "offset": offset, "limit": self.page_size, "sort": [{"lastModified": "asc"}],
                "filter": {"range": {"last_modified": {"gte": _iso(start), "lt": _iso(end)}}}}, **self.params}, state)

        rows = []
        try:
            for page, (offset, records) in enumerate(page_through(request, self.page_size), 1):
                rows += [(start, end, offset, pos, record) for pos, record in enumerate(records)]
                if page == self.max_pages and len(records) >= self.page_size:
                    raise PagesLeft(f"window {_iso(start)}..{_iso(end)} has more than {self.max_pages} pages")
            return rows
        except WindowTooLarge:
            if depth >= self.max_depth:
                raise
            mid = start + (end - start) / 2
            return (self._window(send, start, mid, depth + 1, state)
                    + self._window(send, mid, end, depth + 1, state))

    def read(self, partition: WindowPartition):
        send = _load(self.o["transport"]) if self.o.get("transport") else urllib_transport
        state: dict = {}
        yield from self._window(send, _parse(partition.start), _parse(partition.end), 0, state)


class RestWindowSource(DataSource):
    """``spark.read.format("tidemark_rest")``: records of each time window."""

    @classmethod
    def name(cls) -> str:
        return "tidemark_rest"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return RestWindowReader(self.options)


def rest_window_scan(spark, url: str, windows, **options):
    """Records of every window in ``windows`` (pairs of UTC datetimes), read in
    parallel by offset paging. Other options as in the module docstring."""
    spark.dataSource.register(RestWindowSource)
    opts = {k: (v if isinstance(v, str) else json.dumps(v)) for k, v in options.items()}
    opts["windows"] = json.dumps([[_iso(s), _iso(e)] for s, e in windows])
    opts["url"] = url
    return spark.read.format(RestWindowSource.name()).options(**opts).load()

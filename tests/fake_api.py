"""A canned stand-in for the paged catalogue API, used by the REST source tests.

Records are made up for the tests: record i is modified at 2025-01-01 plus i
minutes. The first request for each page fails once with a 503 to exercise
retries, and windows holding more than 30 records reply "too large".
"""

import datetime as dt
import json

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
N = 130
_seen = set()


def _ts(i):
    return T0 + dt.timedelta(minutes=i)


def _parse(s):
    return dt.datetime.fromisoformat(s.replace("Z", "+00:00"))


def transport(url, body, headers, timeout):
    rng = body["filter"]["range"]["last_modified"]
    lo, hi = _parse(rng["gte"]), _parse(rng["lt"])
    matching = [i for i in range(N) if lo <= _ts(i) < hi]
    key = (rng["gte"], rng["lt"], body["offset"])
    if key not in _seen:
        _seen.add(key)
        return 503, "temporarily unavailable"
    if len(matching) > 30:
        return 500, "Response Entity Too Large"
    page = matching[body["offset"]: body["offset"] + body["limit"]]
    hits = [{"data": {"id": f"P{i}", "lastModified": _ts(i).isoformat()}} if i % 2 else
            {"id": f"P{i}", "lastModified": _ts(i).isoformat()} for i in page]
    return 200, json.dumps({"total": len(matching), "hits": hits})

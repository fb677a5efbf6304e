"""Cleaned tracks against a plain version, route flows, customer history and the churn model, on made-up rows."""

import datetime as dt
import math
import random

import pytest

from tidemark.operators.churn_model import churn_probability
from tidemark.operators.customers import customer_history
from tidemark.operators.tracks import clean_tracks, route_flows

T0 = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def km(a, b):
    (x1, y1), (x2, y2) = (map(math.radians, p) for p in (a, b))
    return 6371 * math.acos(max(-1.0, min(1.0, math.sin(x1) * math.sin(x2) + math.cos(x1) * math.cos(x2) * math.cos(y1 - y2))))


def plain_clean(rows):
    """Status and position per time of one device's log."""
    rows = sorted(rows)
    valid = [r for r in rows if None not in r[1:] and abs(r[1]) <= 90 and abs(r[2]) <= 180 and r[1:] != (0, 0)]
    status = {r[0]: "invalid" for r in rows} | {r[0]: "ok" for r in valid}
    for a, r, b in zip(valid, valid[1:], valid[2:]):
        before, after, direct = km(a[1:], r[1:]), km(r[1:], b[1:]), km(a[1:], b[1:])
        if before > 200 * (r[0] - a[0]) and after > 200 * (b[0] - r[0]) and before > 2 * direct and after > 2 * direct:
            status[r[0]] = "v_shape"
    last = None
    for r in valid:
        if status[r[0]] == "ok":
            if last and km(last[1:], r[1:]) > 1000 * (r[0] - last[0]):
                status[r[0]] = "too_fast"
            else:
                last = r
    good = [r for r in valid if status[r[0]] == "ok"]
    out = {}
    for t, *place in rows:
        if status[t] != "ok":
            a, b = max((g for g in good if g[0] < t), default=None), min((g for g in good if g[0] > t), default=None)
            place = ([x + (y - x) * (t - a[0]) / (b[0] - a[0]) for x, y in zip(a[1:], b[1:])] if a and b else list((a or b or (0, None, None))[1:]))
        out[t] = status[t], place
    return out


def test_tracks_match_a_plain_scan(spark):
    rng, logs = random.Random(6), {}
    for device in range(40):
        lat, lon, t, rows = 35.0, 139.0, 0.0, []
        for _ in range(rng.choice([1, 2, 3, 60])):
            t += rng.randrange(1, 16) / 64
            lat, lon = lat + rng.uniform(-0.05, 0.05), lon + rng.uniform(-0.05, 0.05)
            place = rng.choice([(lat, lon)] * 12 + [(lat + rng.uniform(-9, 9), lon), (lon, lat), (0.0, 0.0), (None, lon), (lat, None)])
            if rng.random() < 0.05:
                lat += 8  # a jump that lasts
            rows.append((t, *place))
        logs[device] = rows
    positions = [(d, T0 + dt.timedelta(hours=t), lat, lon) for d, rows in logs.items() for t, lat, lon in rows]
    positions += positions[::7]
    found = clean_tracks(spark.createDataFrame(positions, "device_id bigint, recorded_at timestamp, latitude double, longitude double")
                         .repartition(5)).selectExpr("*", "unix_micros(recorded_at) as at").collect()
    expected = {(d, round((T0.timestamp() + t * 3600) * 1e6)): v for d, rows in logs.items() for t, v in plain_clean(rows).items()}
    assert len(found) == len(expected)
    for r in found:
        status, place = expected[r.device_id, r["at"]]
        assert r.status == status and [r.latitude, r.longitude] == [None if p is None else pytest.approx(p, abs=1e-9) for p in place]
    assert {r.status for r in found} == {"ok", "invalid", "v_shape", "too_fast"}


def test_route_flows(spark):
    places = [(35.0, 139.0), (35.01, 139.01), (None, 139.0), (10.0, 139.0), (35.5, 139.99), (35.0, 139.0), (35.5, 139.99)]
    rows = [(d, T0 + dt.timedelta(hours=i), *p) for d in (1, 2) for i, p in enumerate(places[:5 + 2 * (d == 1)])]
    flows = route_flows(spark.createDataFrame(rows, "device_id bigint, recorded_at timestamp, latitude double, longitude double"))
    assert sorted(map(tuple, flows.collect())) == [("523940", "533927", 3, 2), ("533927", "523940", 1, 1)]


def test_history_of_a_customer_with_many_versions(spark):
    rows = [(1, "Ann", "L", f"a{i // 3 % 2}@x", T0 + dt.timedelta(hours=i)) for i in range(3000)]
    rows += [(2, None, "L", None, T0), (2, None, "L", None, T0), (2, None, "L", None, T0 + dt.timedelta(days=1)), (2, "", "L", None, T0 + dt.timedelta(days=2))]
    found = customer_history(spark.createDataFrame(rows, "customer_id bigint, first_name string, last_name string, email string, updated_at timestamp"))
    ann, other = ([r for r in found.orderBy("valid_from").collect() if r.customer_id == c] for c in (1, 2))
    assert len(ann) == 1000 and all(a.valid_to == b.valid_from and a.email != b.email for a, b in zip(ann, ann[1:])) and ann[-1].valid_to is None
    assert [(r.first_name, r.valid_to is None) for r in other] == [(None, False), ("", True)]


def test_churn_ignores_the_future(spark):
    rng, cut, rows = random.Random(1), dt.date(2025, 7, 1), []
    for customer in range(400):
        day, gap = dt.date(2023, 1, 1), 20 if customer % 2 else 150
        quits = dt.date(2023, 6, 1) + dt.timedelta(days=rng.randrange(1100))
        while (day := day + dt.timedelta(days=rng.randrange(1, 2 * gap))) < min(quits, dt.date(2025, 12, 31)):
            rows.append((customer, day, 10.0, "completed"))
    schema = "customer_id bigint, order_date date, order_amount double, order_status string"
    orders = spark.createDataFrame(rows, schema)

    def scores(frame):
        return {r.customer_id: r.churn_probability for r in churn_probability(frame.coalesce(1), cut).collect()}
    now = scores(orders)
    assert now == scores(orders.where("order_date < '2025-07-01'"))
    active = {c for c, d, *_ in rows if cut - dt.timedelta(days=365) <= d < cut}
    back = {c for c, d, *_ in rows if cut <= d < cut + dt.timedelta(days=180)}
    assert set(now) == active and all(0 <= p <= 1 for p in now.values())
    stay, go = [now[c] for c in active & back], [now[c] for c in active - back]
    assert sum(go) / len(go) > sum(stay) / len(stay) + 0.3
    assert scores(spark.createDataFrame([(1, dt.date(2025, 6, 1), None, "completed")], schema)) == {1: 0.5}
    assert scores(orders.where("false")) == {}

"""Window planning: counts, greedy cut and bisection."""

import datetime as dt

from tidemark.operators.windows import adaptive_windows, bisect_oversize_windows, greedy_cut, window_count

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 1, 1, tzinfo=UTC)


def test_three_days_of_900_with_cap_1500():
    hist = [0] * 72
    for day in range(3):
        hist[day * 24 + 5] = 900
    assert greedy_cut(hist, 1500) == [(0, 24, 900), (24, 48, 900), (48, 72, 900)]


def test_busy_day_falls_back_to_hours():
    hist = [30] * 24 + [1] * 48
    cut = greedy_cut(hist, 100)
    assert cut[0] == (0, 3, 90) and all(b - a <= 24 for a, b, _ in cut[:8])
    assert sum(c for _, _, c in cut) == sum(hist) and cut[-1][1] == 72


def test_single_hour_over_cap_is_its_own_window():
    assert greedy_cut([500, 1], 100)[0] == (0, 1, 500)


def versions(spark, times):
    return spark.createDataFrame([(f"P{i}", t) for i, t in enumerate(times)], "id string, ts timestamp")


def test_boundary_record_counts_in_later_window(spark):
    v = versions(spark, [T0 + dt.timedelta(days=1), T0 + dt.timedelta(hours=3)])
    rows = window_count(spark, v, [(T0, T0 + dt.timedelta(days=1)), (T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2))])
    assert [r.records for r in rows.orderBy("window_start").collect()] == [1, 1]


def test_windows_tile_the_range(spark):
    times = [T0 + dt.timedelta(minutes=17 * i) for i in range(2000)]
    out = adaptive_windows(spark, versions(spark, times), T0, T0 + dt.timedelta(days=30), 100).orderBy(
        "window_start").collect()
    assert out[0].window_start == T0.replace(tzinfo=None) and out[-1].window_end == (T0 + dt.timedelta(days=30)).replace(tzinfo=None)
    assert all(a.window_end == b.window_start for a, b in zip(out, out[1:]))
    assert sum(r.records for r in out) == 2000


def test_bisection_tiles_and_fits(spark):
    times = [T0 + dt.timedelta(minutes=7 * i) for i in range(400)]
    sized = versions(spark, times).selectExpr("id", "ts", "100 AS size")
    end = T0 + dt.timedelta(days=2)
    rows = bisect_oversize_windows(spark, sized, [(T0, end)], max_bytes=5000, max_depth=5).orderBy(
        "window_start").collect()
    assert all(a.window_end == b.window_start for a, b in zip(rows, rows[1:]))
    assert sum(r.records for r in rows) == 400
    assert all(not r.too_large or r.depth == 5 for r in rows)


def brute_force_cut(times, start, end, cap):
    """The greedy cut straight from its definition, counting raw timestamps."""
    day, hour = dt.timedelta(days=1), dt.timedelta(hours=1)

    def count(a, b):
        return sum(1 for t in times if a <= t < min(b, end))

    out, cur = [], start
    while cur < end:
        if count(cur, cur + day) <= cap:
            k = 1
            while cur + k * day < end and count(cur, cur + (k + 1) * day) <= cap:
                k += 1
            stop = min(cur + k * day, end)
        else:
            j = 1
            while count(cur, cur + (j + 1) * hour) <= cap:
                j += 1
            stop = min(cur + j * hour, end)
        out.append((cur, stop, count(cur, stop)))
        cur = stop
    return out


def test_adaptive_windows_equal_brute_force(spark):
    import random
    rnd = random.Random(4)
    end = T0 + dt.timedelta(days=9, hours=5)
    times = []
    for _ in range(1500):
        burst = rnd.random() < 0.5
        offset = rnd.uniform(0, 6 * 3600) + 3 * 86400 if burst else rnd.uniform(0, 9.3 * 86400)
        times.append(T0 + dt.timedelta(seconds=offset))
    times.append(end)
    for cap in (40, 150, 900):
        got = [(r.window_start, r.window_end, r.records) for r in
               adaptive_windows(spark, versions(spark, times), T0, end, cap).orderBy("window_start").collect()]
        want = [(a.replace(tzinfo=None), b.replace(tzinfo=None), c) for a, b, c in brute_force_cut(times, T0, end, cap)]
        assert got == want


def test_label_windows(spark):
    from tidemark.operators.windows import label_windows
    wins = [(T0, T0 + dt.timedelta(days=1)), (T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=3))]
    v = versions(spark, [T0 + dt.timedelta(hours=5), T0 + dt.timedelta(days=1, hours=1), T0 + dt.timedelta(days=2)])
    got = sorted((r.id, r.window_start) for r in label_windows(v, wins).collect())
    assert got == [("P0", T0.replace(tzinfo=None)), ("P2", (T0 + dt.timedelta(days=2)).replace(tzinfo=None))]

"""Basket mining against brute force, streaming restarts, encryption round trip."""

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from tidemark.operators import basket
from tidemark.operators.protection import decrypt_column, protect_emails
from tidemark.streaming import upserts


def random_lines(spark, seed=2, orders=400):
    rnd = random.Random(seed)
    rows = []
    for o in range(orders):
        for line in range(rnd.randint(1, 6)):
            code = f"SKU-{min(int(rnd.expovariate(0.3)), 15):05d}" if rnd.random() > 0.05 else None
            rows.append((o, line + 1, code))
        if rnd.random() < 0.1:
            rows.append(rows[-1])
    return rows, spark.createDataFrame(rows, "order_id bigint, line_no int, product_code string")


def brute_sets(rows, min_support, max_size):
    baskets = {}
    for o, _, c in rows:
        if c is not None:
            baskets.setdefault(o, set()).add(c)
    n = len(baskets)
    counts = Counter()
    for items in baskets.values():
        for k in range(1, max_size + 1):
            counts.update(itertools.combinations(sorted(items), k))
    return {k: v for k, v in counts.items() if v >= min_support * n}, n


def test_frequent_itemsets_equal_brute_force(spark):
    rows, df = random_lines(spark)
    got = {tuple(r["items"]): r["orders"] for r in basket.frequent_itemsets(basket.baskets(df), 0.02, 3).collect()}
    want, _ = brute_sets(rows, 0.02, 3)
    assert got == want


def test_pairs_equal_brute_force(spark):
    rows, df = random_lines(spark, seed=9)
    pairs = {(r.product_a, r.product_b): r for r in basket.basket_pairs(basket.baskets(df), 0.01).collect()}
    want, n = brute_sets(rows, 0.01, 2)
    singles = {k[0]: v for k, v in brute_sets(rows, 0.0, 1)[0].items()}
    assert set(pairs) == {k for k in want if len(k) == 2}
    for (a, b), r in pairs.items():
        assert r.orders_ab == want[(a, b)]
        assert abs(r.lift - (want[(a, b)] / n) / ((singles[a] / n) * (singles[b] / n))) < 1e-9
    top = basket.cross_sell_top(basket.basket_pairs(basket.baskets(df), 0.01), 2).collect()
    assert max(Counter(r["product"] for r in top).values()) <= 2


def test_pairs_read_the_lines_once(spark):
    rows, _ = random_lines(spark, seed=5)
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    lines = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3).map(counted), "order_id bigint, line_no int, product_code string")
    baskets = basket.baskets(lines)
    assert basket.cross_sell_top(basket.basket_pairs(baskets, 0.01)).count() > 0
    assert read.value == len(rows)
    assert not baskets.storageLevel.useMemory


def test_mining_leaves_kept_baskets_and_settings_alone(spark):
    setting = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = spark.conf.get(setting)
    baskets = basket.baskets(random_lines(spark, seed=6)[1]).persist()
    basket.basket_pairs(baskets, 0.01)
    assert baskets.storageLevel.useMemory and spark.conf.get(setting) == before
    baskets.unpersist()
    nothing = basket.baskets(spark.createDataFrame([(1, None)], "order_id bigint, product_code string"))
    assert basket.basket_pairs(nothing, 0.01).count() == 0 and not nothing.storageLevel.useMemory


def offer_tables(spark):
    """Orders with repeated ids, other states and NULLs, and pairs whose few distinct scores tie often."""
    rnd = random.Random(4)
    codes = [f"SKU-{i:02d}" for i in range(24)]
    orders = [(o, rnd.choice([None, 1, 2, *range(3, 30)]), rnd.choice(["completed", "completed", "cancelled", " completed", None])) for o in range(150)]
    orders += orders[:20] + [(o, 7, "completed") for o in range(10)]
    lines = [(rnd.randrange(160), rnd.choice([None, "never paired", *codes])) for _ in range(400)]
    lines += lines[:50] + [(200, c) for c in codes[:12]]
    orders.append((200, 99, "completed"))
    pairs = [(a, b, rnd.randint(1, 4) / 4, rnd.randint(1, 4) / 4) for a, b in itertools.combinations(codes, 2) if rnd.random() < 0.6]
    return (lines, orders, pairs), (
        spark.createDataFrame(lines, "order_id bigint, product_code string"),
        spark.createDataFrame(orders, "order_id bigint, customer_id bigint, order_status string"),
        spark.createDataFrame(pairs, "product_a string, product_b string, confidence_a_b double, confidence_b_a double"))


def test_customer_offers_equal_brute_force(spark):
    (lines, orders, pairs), tables = offer_tables(spark)
    owned = {}
    for o, customer, status in orders:
        if customer is not None and status == "completed":
            owned.setdefault(customer, set()).update(c for i, c in lines if i == o and c is not None)
    rules = [(a, b, ab) for a, b, ab, _ in pairs] + [(b, a, ba) for a, b, _, ba in pairs]
    for top in (1, 5):
        want = set()
        for customer, mine in owned.items():
            best = {}
            for x, y, score in rules:
                if x in mine and y not in mine:
                    best[y] = min(best.get(y, (0, "~")), (-score, x))
            for rank, (lost, y, x) in enumerate(sorted((lost, y, x) for y, (lost, x) in best.items())[:top], 1):
                want.add((customer, rank, y, x, -lost))
        got = [tuple(r) for r in basket.customer_offers(*tables, top).collect()]
        assert len(got) == len(want) and set(got) == want


def test_customer_offers_sort_no_joined_rows_and_drop_lines_before_they_move(spark):
    _, tables = offer_tables(spark)
    plan = basket.customer_offers(*tables)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "LeftAnti" not in plan
    assert "LeftSemi, BuildRight" in plan


def test_streaming_staging_survives_restart(spark, scratch):
    schema = ("transaction_id string, order_date date, channel string, customer_segment string, "
              "product_category string, amount bigint, ingested_at timestamp")
    import datetime as dt
    land = f"{scratch}/land"
    first = [("T1", dt.date(2024, 1, 1), "online", "R", "B", 5, dt.datetime(2024, 1, 2)),
             ("T2", dt.date(2024, 1, 1), "store", "R", "B", 6, dt.datetime(2024, 1, 2))]
    second = [("T1", dt.date(2024, 1, 1), "online", "R", "B", 7, dt.datetime(2024, 1, 5)),
              ("T3", dt.date(2017, 1, 1), "online", "R", "B", 1, dt.datetime(2024, 1, 5))]
    spark.createDataFrame(first, schema).write.parquet(f"{land}/batch=1")
    def run():
        stream = spark.readStream.schema(schema).parquet(f"{land}/*")
        upserts.run_to_end(upserts.start_sales_staging(stream, f"{scratch}/out", f"{scratch}/ckpt"))
    run()
    spark.createDataFrame(second, schema).write.parquet(f"{land}/batch=2")
    run()
    run()
    got = {r.transaction_id: r.amount for r in upserts.read_sales_staging(spark, f"{scratch}/out").collect()}
    assert got == {"T1": 7, "T2": 6}


def test_email_encryption_round_trip(spark):
    import datetime as dt
    # Made-up key and addresses for the test.
    key = b"0123456789abcdef0123456789abcdef"
    raw = spark.createDataFrame([(1, "Ann", "L", "a@x.example", dt.datetime(2024, 1, 1)),
                                 (2, "Bo", "M", None, dt.datetime(2024, 1, 1))],
                                "customer_id bigint, first_name string, last_name string, email string, updated_at timestamp")
    enc = protect_emails(raw, key)
    back = {r.customer_id: r.e for r in enc.select("customer_id", decrypt_column(F.col("email_enc"), key).alias("e")).collect()}
    assert back == {1: "a@x.example", 2: None}
    sizes = [len(r.email_enc) for r in enc.where("email_enc IS NOT NULL").collect()]
    assert sizes == [12 + len("a@x.example") + 16]


def _sales_schema():
    return ("transaction_id string, order_date date, channel string, customer_segment string, "
            "product_category string, amount bigint, ingested_at timestamp")


def test_streaming_daily_totals_survive_restart(spark, scratch):
    import datetime as dt
    land = f"{scratch}/land"
    day = dt.date(2024, 1, 1)
    first = [("T1", day, "online", "R", "B", 5, dt.datetime(2024, 1, 2)), ("T2", day, "store", "R", "B", None,
                                                                          dt.datetime(2024, 1, 2))]
    late = [("T3", day, "online", "R", "B", 7, dt.datetime(2024, 2, 1)),
            ("T4", dt.date(2024, 1, 3), "online", "R", "B", 1, dt.datetime(2024, 2, 1))]
    spark.createDataFrame(first, _sales_schema()).write.parquet(f"{land}/batch=1")

    def run():
        stream = spark.readStream.schema(_sales_schema()).parquet(f"{land}/*")
        upserts.run_to_end(upserts.start_daily_revenue(stream, f"{scratch}/out", f"{scratch}/ckpt"))
    run()
    spark.createDataFrame(late, _sales_schema()).write.parquet(f"{land}/batch=2")
    run()
    run()
    got = {r.order_date: (r.total_sales, r.transaction_count) for r in upserts.read_daily_revenue(spark, f"{scratch}/out").collect()}
    assert got == {day: (12, 3), dt.date(2024, 1, 3): (1, 1)}


def test_streaming_api_latest_ignores_refetches_and_failures(spark, scratch):
    import datetime as dt
    import json
    schema = ("page_id bigint, run_id bigint, endpoint string, window_start timestamp, window_end timestamp, "
              "page_offset int, fetched_at timestamp, http_status int, body string")
    t = dt.datetime(2025, 1, 1)
    # Made-up catalogue records for the test.
    v1 = {"id": "P1", "lastModified": "2025-01-01T00:00:00Z"}
    v2 = {"id": "P1", "lastModified": "2025-01-02T00:00:00Z"}
    junk = {"id": "P1", "lastModified": "junk"}
    pages1 = [(1, 1, "products", t, t, 0, t, 200, json.dumps({"hits": [v2, junk]})),
              (2, 1, "products", t, t, 0, t, 503, "Service Unavailable")]
    pages2 = [(3, 1, "products", t, t, 0, t, 200, json.dumps({"hits": [{"data": v1}]})),
              (4, 1, "products", t, t, 0, t, 200, json.dumps({"hits": [v2]}))]
    land = f"{scratch}/land"
    spark.createDataFrame(pages1, schema).write.parquet(f"{land}/b=1")

    def run():
        stream = spark.readStream.schema(schema).parquet(f"{land}/*")
        upserts.run_to_end(upserts.start_api_latest(stream, f"{scratch}/out", f"{scratch}/ckpt"))
    run()
    spark.createDataFrame(pages2, schema).write.parquet(f"{land}/b=2")
    run()
    rows = upserts.read_api_latest(spark, f"{scratch}/out").collect()
    assert [(r.id, r.last_modified) for r in rows] == [("P1", "2025-01-02T00:00:00Z")]

"""Vectors, pages, archives, mixes and samples, on rows made up for the tests."""

import hashlib
import itertools
import math
import random

import numpy as np
import pytest

from tidemark.llm import jobs, mixing, neighbours, page_text, resampling, warc


def test_neighbours_against_all_products(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 700)
    monkeypatch.setattr(neighbours, "BLOCK", 40)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 24))
    points = (centres[rng.integers(0, 20, 2000)] + 0.4 * rng.standard_normal((2000, 24))) * rng.uniform(0.5, 2, (2000, 1))
    points[1500:1900] = points[3]  # many equal vectors tie
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [math.nan] + [1.0] * 23, [math.inf] + [1.0] * 23]
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)] + [(5000 + i, v, 1) for i, v in enumerate(odd)] + [(None, [1.0] * 24, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 2000, 20))
    hits = 0
    for query, near in found.items():
        scores = (points * points[query]).sum(1)
        best = sorted((i for i in range(2000) if i != query), key=lambda i: (-scores[i], i))[:20]
        assert len(near) == 20 and near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert all(abs(scores[i] - s) < 1e-9 for i, s in near)
        hits += len({i for i, _ in near} & set(best))
    assert hits >= 0.9 * 20 * len(found)
    few = vectors.where("vec_id in (0, 1, 2)")
    assert neighbours.nearest(few, few.where("vec_id = 0")).count() == 2
    assert neighbours.nearest(vectors.where("false"), vectors).count() == 0


def test_page_text_on_layouts_held_out(spark):
    model = page_text.fit_model()
    wrong = total = 0
    for page in page_text.labelled_pages(200, seed=77):
        labels = page_text.decode([f for f, _ in page], model)
        wrong += sum(a != b for a, (_, b) in zip(labels, page, strict=True))
        total += len(page)
    assert wrong <= 0.02 * total
    story = "<article><h1>A  title</h1><p>One &amp;\n two &eacute;.<p>Three.</article>"
    pages = [(1, "u", f"<html><body><nav><a href=x>Home</a></nav>{story}<script>if (a</b) x()</script><footer>&copy; me</footer>", 5),
             (2, "u", None, 5), (3, None, "", 5), (4, "u", "<<<&#xZZ; </", 5), (5, "u", "<p>" * 3000, 5)]
    rows = page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string, text int")).orderBy("page_id").collect()
    assert rows[0].text == "A title\nOne & two é.\nThree." and rows[0].n_chars == len(rows[0].text)
    assert rows[1].text == rows[2].text == rows[4].text == ""


def test_archives_round_trip(spark, scratch):
    body = "é" * 60
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = [None, "", "short", "short", body, body, body, inner * 3 + "end", "WARC/1.0\r\n", "x" * 200_000, "\r\n\r\n", inner]
    pages = [(i, "http://a/ b\r\nX: y" if i % 2 else None, h, "c") for i, h in enumerate(html)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, digest string")
    warc.write_warc(frame.coalesce(1), f"{scratch}/warc")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")  # records span the splits of a file
    try:
        rows = warc.page_records(warc.read_warc(spark, f"{scratch}/warc")).orderBy("page_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    data = [(h or "").encode() for h in html]
    expected = [(i, len(d), hashlib.sha256(d).hexdigest(), "revisit" if i in (5, 6) else "response", 4 if i in (5, 6) else None)
                for i, d in enumerate(data)]
    assert [tuple(r) for r in rows] == expected


def test_targets():
    assert mixing.targets([100, 100, 100]) == [200.0, 250 / 3, 500 / 3]
    assert mixing.targets([]) == [] and mixing.targets([0, 10]) == [0.0, 15.0]


def test_permutation():
    for size in (1, 2, 3, 17, 1000, 4097):
        found = mixing.permute(np.arange(size), np.full(size, size), np.full(size, 9))
        assert sorted(found) == list(range(size))


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    docs = [(i, " ".join(["w"] * rng.randrange(300)), rng.choice(["a", "a", "a", "b", "c", None]), 1) for i in range(600)]
    docs += [(600, None, "a", 1), (601, "w\tw", "d", 1), docs[0], (None, "w w", "b", 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, size int")
    first, again = ([tuple(r) for r in mixing.mix_sources(frame)[1].orderBy("doc_id", "source").collect()] for _ in range(2))
    assert first == again and len(first) == len(docs)
    taken, wanted = {}, {}
    for _, source, _, size, _, target, words in first:
        assert 0 <= words <= 2 * size
        taken[source] = taken.get(source, 0) + words
        wanted[source] = target
    assert all(abs(taken[s] - wanted[s]) <= max(1, 0.02 * wanted[s]) for s in wanted)
    assert mixing.mix_sources(frame.where("false"))[1].count() == 0


def test_mix_holds_the_words_of_its_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_WORDS", 5000)
    rng = random.Random(4)
    docs = [(i, rng.choice([" ", "\n  ", "\u00a0x\t"]).join(f"{i}:{k}" for k in range(rng.randrange(1, 400))), rng.choice(["a", "a", "b", None])) for i in range(300)]
    docs += [(300, None, "a"), (301, " \n", "b"), docs[0], docs[0], (None, "x y", "b"), (None, "z", "b")]
    mixed, rows = mixing.mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string"))
    texts = {(d[0], d[2], len((d[1] or "").encode().split())): d[1] for d in docs}
    words, sizes = {}, {}
    for r in sorted((r for r in rows.collect() if r["size"]), key=lambda r: r.start):
        own = words.setdefault(r.source, [])
        assert r.start == len(own)
        own += texts[r.doc_id, r.source, r["size"]].encode().split()
        sizes[r.source] = r.source_size
    assert {s: len(w) for s, w in words.items()} == sizes
    found = mixed.collect()
    assert sorted(r.shard * mixing.SHARD_SLOTS + r.slot for r in found) == list(range(len(found)))
    for r in found:
        length = max(1, min(mixing.BLOCK_WORDS, sizes[r.source] // mixing.LEAST_BLOCKS))
        assert r.text.encode().split() == words[r.source][r.block * length:(r.block + 1) * length]
        assert sum(p.words for p in r.parts) == len(r.text.encode().split())


def test_pieces_keep_white_space():
    text = "  a b\n\n\tc\u00a0d  e\n"
    assert mixing.pieces(text, 3, 4, 2) == [(1, 1, "  a "), (2, 2, "b\n\n\tc\u00a0d  "), (3, 1, "e\n")]
    assert mixing.pieces(text, 4, 4, 9) == [(0, 4, text)]


def test_resampling_prefers_the_target(spark):
    rng = random.Random(5)

    def text(good):
        return " ".join(f"{'good' if good and rng.random() < 0.3 else 'w'}{rng.randrange(50)}" for _ in range(rng.randrange(20, 200)))

    docs = [(i, text(i % 4 == 0), 1) for i in range(800)] + [(800, None, 1), (801, "", 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, draw int")
    rows = resampling.resample(frame, frame.where("doc_id % 4 = 0 and doc_id < 400"), fraction=0.25).collect()
    kept = [r.doc_id for r in rows if r.kept]
    assert len(rows) == 802 and len(kept) == 200
    assert set(kept) == {r.doc_id for r in sorted(rows, key=lambda r: (-r.draw, r.doc_id))[:200]}
    assert sum(i % 4 == 0 and i >= 400 for i in kept) >= 90  # of 100 never seen by the target model
    assert not {800, 801} & set(kept)


def test_resampling_counts_all_good_documents(spark, scratch, monkeypatch):
    spark.range(20_500).selectExpr("id as doc_id", "'w' as text").write.parquet(f"{scratch}/documents.parquet")
    spark.range(20_500).selectExpr("id as doc_id", "1 as quality").write.parquet(f"{scratch}/labels.parquet")
    monkeypatch.setattr(resampling, "resample", lambda docs, target: target)
    assert jobs.resampled_documents_job(spark, scratch).count() == 20_500


def test_resampling_weighs_every_word(spark):
    frame = spark.createDataFrame([(0, "a"), (1, "a b"), (2, "a b " * 200), (3, "c d e")], "doc_id long, text string")
    target = frame.where("doc_id = 1")
    raw = resampling.gram_counts(frame) + 1
    wanted = resampling.gram_counts(target) + resampling.BUCKETS * raw / raw.sum()
    for r in resampling.resample(frame, target).join(frame, "doc_id").collect():
        grams = resampling._buckets(r.text)
        expected = sum(math.log(wanted[g] / wanted.sum()) - math.log(raw[g] / raw.sum()) for g in grams)
        assert abs(r.log_weight - expected) < 1e-6


def test_page_text_of_ordinary_pages():
    """Pages made up for the test: names on the whole page, links within the article, comments after it, deep nesting."""
    model = page_text.fit_model()
    part = "<p>" + "The article says a good many words about one thing and then some more. " * 3 + "</p>"

    def lines(html):
        blocks = page_text.page_blocks(html)
        return sum(page_text.decode([page_text._features(b) for b in blocks], model))

    assert lines(f"<body class='has-sidebar sticky-header'><article>{part * 3}</article></body>") == 3
    assert lines(f"<article>{part}<ul><li><a href=x>First source</a><li><a href=x>Second source</a></ul>{part}</article>") == 4
    assert lines(f"<article>{part * 2}</article><div id=disqus_thread><p>I liked this a lot.</p><p>Me too, thanks.</p></div>") == 2
    assert [b[0] for b in page_text.page_blocks("<div>" * 20_000 + "deep")] == ["deep"]


def test_decoding_finds_the_best_of_all_label_sequences():
    rng = np.random.default_rng(6)
    unary, step = {f: rng.normal(size=2) for f in "abcdef"}, rng.normal(size=(2, 2))
    for n in range(9):
        page = [list(rng.choice(list("abcdefg"), 3)) for _ in range(n)]

        def score(labels, page=page):
            own = sum(unary[f][k] for fs, k in zip(page, labels, strict=True) for f in fs if f in unary)
            return own + sum(step[a, b] for a, b in itertools.pairwise(labels))

        assert page_text.decode(page, (unary, step)) == list(max(itertools.product((0, 1), repeat=n), key=score))


def test_archive_lengths_of_any_number_of_digits(spark, scratch):
    record = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    with open(f"{scratch}/long.warc", "w", newline="") as file:
        file.write(record.format("000000000005", "hello") + record.format("3", "abc"))
    assert sorted(bytes(r.payload) for r in warc.read_warc(spark, f"{scratch}/long.warc").collect()) == [b"abc", b"hello"]


@pytest.mark.parametrize("element", ["aside", "div class=gdpr", "div class=adsbygoogle", "div id=disqus_thread", "div class=sidebar", "form"])
@pytest.mark.parametrize("around", ["article", "div class=content", "main"])
def test_other_parts_between_the_paragraphs_of_an_article_go(element, around):
    line = "The river rose again in spring and the town moved its market."
    model = page_text.fit_model()
    for inner in ("<p>Read more about this here.</p>", "Buy these boots now."):
        other = f"<{element}>{inner}</{element.split()[0]}>"
        blocks = page_text.page_blocks(f"<{around}><h1>Market day</h1><p>{line}</p>{other}<p>{line}</p><ul><li><a href=x>The old map</a></ul><p>{line}</p>")
        kept = page_text.decode([page_text._features(b) for b in blocks], model)
        assert [b[0] for b, keep in zip(blocks, kept, strict=True) if keep] == ["Market day", line, line, "The old map", line]

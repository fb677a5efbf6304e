"""Periodic runs and vector codes against plain versions, on rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from tidemark.llm import runs, vector_codes


def plain_runs(words):
    """All runs by comparing the words with themselves at each distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - period:
            end = i
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - i + period >= max(12, 2 * period):
                found.setdefault((i, end - i + period), period)
            i = max(end, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_comparing_all_distances(spark, monkeypatch):
    monkeypatch.setattr(runs, "BLOCK_WORDS", 900)
    rng, texts = random.Random(1), [None, "", " \n\t", "a " * 3000, "x y " * 13, "A a " * 6]
    for _ in range(900):
        words = [rng.choice("abcdefg"[:rng.choice([1, 2, 3, 7])]) for _ in range(rng.randrange(70))]
        if words and rng.random() < 0.6:
            first, period = rng.randrange(len(words)), rng.randrange(1, 14)
            words = [words[i] if i < first + period else words[first + (i - first) % period] for i in range(len(words))]
        texts.append("\x0b".join(words))
    docs = spark.createDataFrame([(i % 900, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs int, start string")
    rows = {(r.doc_id, r.n_words, r.collapsed, tuple(map(tuple, r.runs))) for r in runs.periodic_runs(docs).collect()}
    expected = set()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        own = plain_runs(words)
        gone = {k for start, length, period in own for k in range(start + period, start + length)}
        left = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        expected.add((i % 900, len(words), left, tuple(own)))
    assert rows == expected


def test_run_report(spark):
    docs = spark.createDataFrame([(1, "a b " * 6 + "c " * 12), (None, None)], "doc_id long, text string")
    first, none = runs.run_report(docs).orderBy("doc_id", ascending=False).collect()
    assert tuple(first)[1:6] == (2, 0, 12, 2, 6000)
    assert first.runs_sha256 == hashlib.sha256(b"0,12,2\n12,12,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    assert tuple(none)[:6] == (None, 0, None, None, None, None) and none.runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert runs.run_report(docs.where("false")).count() == 0


def plain_codes(points, parts, entries, rounds):
    codes, errors, books = [], 0, []
    for part in np.split(points, parts, 1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            distance = ((part[:, None] - book) ** 2).sum(2)
            code = distance.argmin(1)
            if turn < rounds:
                for e in set(code.tolist()):
                    book[e] = part[code == e].sum(0) // (code == e).sum()
        codes.append(code)
        books.append(book)
        errors = errors + distance.min(1)
    return np.stack(codes, 1), errors, np.array(books)


@pytest.mark.parametrize("scale", [1.0, 30_000.0])
def test_codes_match_comparing_all_entries(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_codes, "TREE", 500)
    rng = np.random.default_rng(3)
    points = rng.standard_normal((30, 8))[rng.integers(0, 30, 1500)] + 0.3 * rng.standard_normal((1500, 8)) * (rng.random((1500, 1)) < 0.7)
    points = np.round(points / 5 * scale, 1)  # many parts tie
    points[700:1100] = points[5]
    odd = [None, [None] + [1.0] * 7, [float("nan")] * 8, [float("-inf")] * 8, [1.0] * 4, []]
    rows = [(i, p.tolist(), i % 3 or None, 1) for i, p in enumerate(points)] + [(3000 + i, v, 1, 1) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, error int").repartition(3)
    found, books = vector_codes.compress(vectors, entries=40)
    codes, errors, expected = plain_codes(np.floor(1024 * points).astype(np.int64), 4, 40, 4)
    assert (books == expected).all()
    assert sorted((r.vec_id, r.entries, r.error) for r in found.collect()) == [
        (i, c, e) for i, (c, e) in enumerate(zip(codes.tolist(), errors.tolist(), strict=True))]


def test_code_report_and_odd_tables(spark):
    vectors = spark.createDataFrame([(2, [1.0, 0.0, 0.0, 0.0], None), (2, [1.0, 0.0, 0.0, 0.0], None), (None, [0.0, 0.0, 0.0, -0.0001], 4)],
                                    "vec_id long, embedding array<float>, label int")
    rows = vector_codes.code_report(vectors).orderBy("vec_id").collect()
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in rows] == [(None, "02000002", 0, 0), (2, "00000000", 0, 0), (2, "00000000", 0, 0)]
    assert vector_codes.code_report(vectors.where("false")).count() == 0
    with pytest.raises(Exception, match="components must be below"):
        vector_codes.compress(vectors.selectExpr("vec_id", "transform(embedding, x -> x * 1e9) as embedding", "label"))

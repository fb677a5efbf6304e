"""Text operators against plain Python versions, on rows made up for the tests."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tidemark.llm import decontaminate, jaccard, licenses, secret_scan, toxicity
from tidemark.llm.hashing import word_hashes
from tidemark.llm.secret_scan import _checksum

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
DOC = "doc_id long, text string, source string, mark string, near string, row long, words long"


def lowered(text):
    return (text or "").encode().lower().decode()


def frame(spark, texts, schema=DOC):
    """Texts by id, with extra columns whose names clash with those inside the operators."""
    return spark.createDataFrame([(i, t, "s", "x", "y", 1, 2) for i, t in texts], schema)


def prose(rng, n, vocabulary=300):
    return " ".join(f"W{rng.randrange(vocabulary)}é" if rng.random() < 0.1 else f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Plain, empty, repeated, very long and overlapping texts."""
    rng = random.Random(4)
    items = [(i, prose(rng, n)) for i, n in enumerate([13, 14, 40, 200, 25, 5, 1, 0])] + [(8, None), (9, "W7 w7"), (2, "w1 w2")]
    texts = [None, "", " .,\n", "w5", "W7, w7!", prose(rng, 30_000)]
    for _ in range(60):
        parts = [prose(rng, rng.randrange(1, 60))]
        for _ in range(rng.randrange(3)):
            own = (rng.choice(items)[1] or "").split()
            at = rng.randrange(len(own) + 1)
            parts += [" ".join(own[at:at + rng.randrange(8, 60)]).upper().replace("É", "é"), prose(rng, 20)]
        texts.append(", ".join(parts))
    texts += texts[-3:]
    return list(enumerate(texts)) + [(3, "w5"), (None, items[2][1])], items


def test_contamination_matches_every_window(spark, corpus, monkeypatch):
    docs, items = corpus
    expected = []
    for doc_id, text in docs:
        own, hit, found = WORD.findall(lowered(text)), set(), set()
        for item_id, item in items:
            words = WORD.findall(lowered(item))
            width = min(13, len(words))
            windows = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else ()
            for i in range(len(own) - width + 1) if words else ():
                if tuple(own[i:i + width]) in windows:
                    hit |= set(range(i, i + width))
                    found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((doc_id, len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own)))
    assert any(e[2] for e in expected)
    key = repr
    bench = spark.createDataFrame(items, "item_id long, text string")
    for limit in (decontaminate.BROADCAST_ROWS, 0):
        monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", limit)
        got = [tuple(r) for r in decontaminate.contamination(frame(spark, docs), bench).collect()]
        assert sorted(got, key=key) == sorted(expected, key=key)


def test_contamination_of_empty_tables(spark, corpus):
    docs, items = corpus
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(frame(spark, docs), none).where("contaminated or n_hit > 0").count() == 0
    assert decontaminate.contamination(frame(spark, []), none).count() == 0


def set_of(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(docs, size, threshold):
    sets = [set_of(t, size) for _, t in docs]
    up = list(range(len(docs)))

    def root(i):
        while up[i] != i:
            i = up[i]
        return i

    for i, j in itertools.combinations(range(len(docs)), 2):
        both = len(sets[i] & sets[j])
        if both and both >= threshold * len(sets[i] | sets[j]):
            up[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted((d, len(s), least[root(i)]) for i, ((d, _), s) in enumerate(zip(docs, sets, strict=True)))


@pytest.mark.parametrize("chunk", [1_000_000, 1000, 1])
def test_similar_documents_match_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(jaccard, "CHUNK", chunk)
    rng = random.Random(8)
    texts = [None, "", "one two", "One\ttwo", "one two three four", "x" * 50_000]
    for n in (4, 7, 12, 30, 90, 400):
        base = prose(rng, n, 5000).split()
        for _ in range(18):
            own = list(base)
            for _ in range(rng.randrange(1 + n // 25 + 1)):
                at = rng.randrange(len(own))
                own[at:at + rng.randrange(2)] = [f"n{rng.randrange(9)}"]
            texts.append(" ".join(own))
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    got = sorted(tuple(r) for r in jaccard.shingle_components(frame(spark, docs)).collect())
    expected = components(docs, 4, Fraction(85, 100))
    assert got == expected
    kept = {r.doc_id for r in jaccard.keep_one_of_each(frame(spark, docs)).collect()}
    assert kept == {c for _, _, c in expected}


def test_similar_documents_of_an_empty_table(spark):
    assert jaccard.shingle_components(frame(spark, [])).count() == 0
    assert jaccard.keep_one_of_each(frame(spark, [])).count() == 0


def test_one_of_each_repeated_row_stays(spark):
    text = prose(random.Random(1), 50)
    docs = [(4, text), (4, text), (5, text), (6, ""), (6, ""), (7, None), (None, text), (None, "a b"), (None, "a b")]
    kept = sorted((tuple(r)[:2] for r in jaccard.keep_one_of_each(frame(spark, docs)).collect()), key=repr)
    assert kept == sorted([(4, text), (6, ""), (7, None), (None, text), (None, "a b"), (None, "a b")], key=repr)


def test_passages_shared_by_many_do_not_join_their_texts(spark):
    rng = random.Random(5)
    shared = prose(rng, 60)
    docs = [(i, f"{prose(rng, 40, 10_000)} {shared} {prose(rng, 40, 10_000)}") for i in range(300)]
    groups = Counter(r.centre for r in jaccard.candidate_groups(frame(spark, docs), 4, Fraction(85, 100)).collect())
    assert max(groups.values(), default=0) < len(docs) / 2
    assert all(r.doc_id == r.component_id for r in jaccard.shingle_components(frame(spark, docs)).collect())


def test_texts_move_once_and_only_with_similar_ones(spark, monkeypatch):
    rng = random.Random(6)
    shared, copy = prose(rng, 60), prose(rng, 200, 10_000).split()
    texts = [f"{prose(rng, 40, 10_000)} {shared} {prose(rng, 40, 10_000)}" for _ in range(60)]
    texts += [" ".join([*copy[:9 * i], f"n{i}", *copy[9 * i:]]) for i in range(12)]
    taken, search = [], jaccard.group_links

    def watched(docs, nodes, groups, *rest):
        taken.extend(r.doc_id for r in groups.join(nodes, "node").collect())
        return search(docs, nodes, groups, *rest)

    monkeypatch.setattr(jaccard, "group_links", watched)
    found = {r.doc_id: r.component_id for r in jaccard.shingle_components(frame(spark, list(enumerate(texts)))).collect()}
    assert found == {i: min(i, 60) for i in range(72)}
    assert sorted(taken) == list(range(60, 72))


def test_texts_with_nothing_in_common_are_in_no_group(spark):
    rng = random.Random(7)
    docs = [(i, " ".join(f"w{rng.random()}" for _ in range(rng.randrange(30, 900)))) for i in range(400)]
    for threshold in (Fraction(80, 100), Fraction(85, 100)):
        assert jaccard.candidate_groups(frame(spark, docs), 5, threshold).count() < 10


def test_a_small_set_does_not_hide_how_large_ones_differ():
    rng = np.random.default_rng(3)
    one, other, small = (rng.integers(0, 1 << 64, n, np.uint64) for n in (4000, 4000, 50))
    sets = [one, small, other, one[:3900]]
    found = jaccard.possible_groups(np.array([len(s) for s in sets]), [jaccard.sketch(s) for s in sets], Fraction(80, 100))
    assert found.tolist() == [0, 1, 2, 0]


@pytest.mark.parametrize("size", [1, 2, 7, 40, 300, 800, 5000])
def test_similar_sets_share_a_part(size):
    rng = np.random.default_rng(size)
    for threshold in (Fraction(85, 100), Fraction(80, 100)):
        for _ in range(40):
            own = rng.integers(0, 1 << 64, size, np.uint64)
            lost = rng.integers(0, size - math.ceil(threshold * size) + 1)
            # What is lost and what is new together stay within the threshold.
            new = max(0, math.floor((size - lost) / threshold) - size)
            other = np.concatenate([own[lost:], rng.integers(0, 1 << 64, new, np.uint64)])
            found = [set(jaccard.part_hashes(np.sort(s), threshold).tolist()) for s in (own, other)]
            assert found[0] & found[1]


def test_words_hash_alike_wherever_they_stand():
    words = ["w" * 200_000, "Ab", "é" * 40_000, *prose(random.Random(2), 60_000).split()]
    alone = [word_hashes(w)[0] for w in words[:2000]]
    assert word_hashes(" \n".join(words))[:2000].tolist() == alone
    assert word_hashes(" ".join(reversed(words)))[::-1][:2000].tolist() == alone
    assert len(word_hashes(None)) == len(word_hashes("\t")) == 0


def test_license_notices(spark):
    texts = [None, "", "CC-BY", "cc by cc by", "a " * 31 + "all rights, reserved " + "b " * 500 + "All Rights Reserved",
             "GNU General Public License v3", "general public", "rights reserved all",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this thing",
             "it is permission to any copy", "all rights reserved " * 2000]
    texts += texts[-2:-1] * 3
    expected = []
    for i, text in enumerate(texts):
        own = WORD.findall(lowered(text))
        at = [(k, label) for label, p in licenses.PHRASES for k in range(len(own)) if own[k:k + len(p.split())] == p.split()]
        expected.append((i, len(own), len(at), min(at)[0] if at else None, max(at)[0] if at else None, ",".join(sorted({x[1] for x in at}))))
    rows = {r.doc_id: r for r in licenses.license_notices(frame(spark, enumerate(texts))).collect()}
    assert [tuple(rows[i])[:6] for i in range(len(texts))] == expected
    assert rows[8].labels == "mit" and rows[8].score >= 0.8 and not rows[9].labels
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert licenses.license_notices(frame(spark, [])).count() == 0


def test_long_notices_match_comparing_all_blocks(spark):
    rng = random.Random(8)
    notices = [("long", prose(rng, 500, 2000)), ("middle", prose(rng, 90, 400)), ("short", "w1 w2 w3 w4 w5")]
    notices = [(label, lowered(text)) for label, text in notices]
    texts = [notices[0][1], "x " * 777 + notices[0][1] + " y" * 900, "x " * 490 + notices[1][1], None, ""]
    for _ in range(40):
        own = rng.choice(notices)[1].split()
        kept = [w for w in own if rng.random() < rng.choice([0.7, 0.8, 0.95])]
        texts.append(" ".join(["z"] * rng.randrange(700) + rng.sample(kept, len(kept)) + ["z"] * rng.randrange(700)))
    found = {r.doc_id: r.labels for r in licenses.license_notices(frame(spark, enumerate(texts)), phrases=(), notices=notices).collect()}
    for i, text in enumerate(texts):
        own = (text or "").split()
        blocks = [set(own[at:at + 1000]) for at in range(0, len(own), 500)]
        expected = {label for label, notice in notices for b in blocks if 5 * len(b & set(notice.split())) >= 4 * len(set(notice.split()))}
        assert found[i] == ",".join(sorted(expected))
    assert found[0] == found[1] == "long" and found[2] == "middle" and len(set(found.values())) > 3


def plain_secrets(text):
    """The three plain kinds by scanning the whole text."""
    out = []
    for rank, (kind, pattern, valid) in enumerate([
            ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
            ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 16)]):
        out += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text) if valid(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


def test_secrets_match_a_whole_scan(spark):
    # All credentials are made up for the test.
    rng = random.Random(2)
    pieces = ["token", "TOKEN", "=", ": ", '"', "api_key", "ApiKey", "passwd", "AKIA", "ABCDEF0123456789", "abcdef01", "0123", "é", "ſecret", "K", " ", "x", "-", "AKIAAKIA", "İ"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(3000)]
    assert sum(len(plain_secrets(t)) for t in texts) > 1000
    for text in texts:
        assert [s for s in secret_scan.find_secrets(text) if s[0] != "signed"] == plain_secrets(text)
    body = "A1b2C3d4E5" * 3
    good, bad = f"x ghp_{body}{_checksum(body)} y", f"x ghp_{body}AAAAAA y"
    rows = secret_scan.scan_secrets(frame(spark, enumerate([None, "", good, bad, "deadbeef" * 3]))).orderBy("doc_id").collect()
    assert [r.spans for r in rows] == ["", "", "signed:2:42", "", "hex:0:24"]
    assert [r.n_hex for r in rows] == [0, 0, 0, 0, 1]
    masked = secret_scan.mask_secrets(frame(spark, enumerate([None, good, "token=abcdefabcdefabcdef."]))).orderBy("doc_id").collect()
    assert [r.text for r in masked] == [None, "x [signed] y", "[assign]"]


def test_segments_match_their_definition():
    """The best segment, then the best left and right of it, and so on."""
    def best(scores, start, end):
        found = max(((sum(scores[a:b]), -b + a, a, b) for a in range(start, end) for b in range(a + 1, end + 1)), default=(0,))
        if found[0] <= 0:
            return []
        _, _, a, b = found
        return best(scores, start, a) + [(a, b)] + best(scores, b, end)

    rng = random.Random(6)
    for _ in range(300):
        scores = [rng.choice([-1.0, -1.0, -1.0, rng.uniform(0.1, 4)]) for _ in range(rng.randrange(14))]
        got = toxicity.segments([(i, s) for i, s in enumerate(scores) if s > 0], -1.0)
        assert [(a, b) for _, a, b in got] == best(scores, 0, len(scores))
        assert all(abs(s - sum(scores[a:b])) < 1e-9 for s, a, b in got)


def test_lexicon_holds_all_telling_words(spark):
    # Made-up words, each in twelve toxic texts after twelve different words.
    telling = [f"grue{i}" for i in range(10_400)]
    docs = [(i, " ".join(f"{w} n{(i * 31 + k) % 97}" for k, w in enumerate(telling))) for i in range(12)]
    docs += [(12 + i, " ".join(f"n{(i + k * k) % 97} m{(k * (i + 1)) % 9973}" for k in range(20_000))) for i in range(80)]
    labels = spark.createDataFrame([(i, int(i < 12)) for i in range(92)], "doc_id long, toxic int")
    assert set(toxicity.fit_lexicon(frame(spark, docs), labels)[0]) >= set(telling[1:])  # the first has no word before it


def test_toxicity_on_labels_held_out(spark):
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(900):
        words = prose(rng, rng.randrange(20, 400), 2000).split()
        if i % 9 == 0:
            for _ in range(rng.randrange(2, 6)):
                words.insert(rng.randrange(len(words)), rng.choice(["grue", "Zorp!", "FLEEB"]))
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 9 == 0)))
    frame_of = frame(spark, docs)
    lexicon, gap = toxicity.fit_lexicon(frame_of, spark.createDataFrame(labels[:600], "doc_id long, toxic int"))
    assert set(lexicon) == {"grue", "zorp", "fleeb"}
    scores = {r.doc_id: r.score for r in toxicity.toxicity(frame_of, lexicon, gap).collect()}
    right = sum((scores[i] >= 0.7) == bool(toxic) for i, toxic in labels[600:])
    assert right >= 0.97 * 300
    odd = toxicity.toxicity(frame(spark, enumerate([None, "", "grue " * 50_000])), lexicon, gap).orderBy("doc_id").collect()
    assert [round(r.score, 3) for r in odd] == [0, 0, 1]
    assert toxicity.fit_lexicon(frame(spark, []), spark.createDataFrame([], "doc_id long, toxic int")) == ({}, 0.0)

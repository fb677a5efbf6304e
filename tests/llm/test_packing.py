"""Packing against exhaustive search and a plain tokenizer, on texts made up for the tests."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm import packing


def fewest_by_trying_all(items, capacity):
    best = len(items)

    def place(i, free):
        nonlocal best
        if len(free) >= best:
            return
        if i == len(items):
            best = len(free)
            return
        for room in {f for f in free if f >= items[i]}:
            left = list(free)
            left.remove(room)
            place(i + 1, [*left, room - items[i]])
        place(i + 1, [*free, capacity - items[i]])

    items = sorted(items, reverse=True)
    place(0, [])
    return best


def test_plan_needs_no_more_sequences_than_exhaustive_search():
    rng, cases = random.Random(2), [([44, 24, 24, 22, 21, 17, 8, 8, 6, 6], 61), ([], 10)]
    for _ in range(300):
        capacity = rng.choice([10, 20, 61, 100])
        cases.append(([rng.randrange(1, capacity // rng.choice([1, 2, 3]) + 1) for _ in range(rng.randrange(10))], capacity))
    better = 0
    for items, capacity in cases:
        counts = {i: items.count(i) for i in items}
        plan, least = packing.complete(counts, capacity), fewest_by_trying_all(items, capacity)
        assert sum(n for _, n in plan) == least >= packing.fewest(counts, capacity)
        better += sum(n for _, n in packing.best_fit(counts, capacity)) > least
        placed = {}
        for pieces, times in plan:
            assert sum(size * copies for size, copies in pieces) <= capacity
            for size, copies in pieces:
                placed[size] = placed.get(size, 0) + copies * times
        assert placed == counts
    assert better


def test_every_token_has_its_place(spark):
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(5)
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    signs = ["word", " word", "'s", "  ", "\n", "\x1c", " ", "?!", "12", "日本", "😀", "<|endoftext|>", "\x00"]
    texts = [None, "", "a b" * 3000] + ["".join(rng.choice(signs) for _ in range(rng.randrange(90))) for _ in range(150)]
    texts += [texts[9]] * 60
    docs = [(i, t, 7, "x") for i, t in enumerate(texts)]
    sequences = packing.pack(spark.createDataFrame(docs, "doc_id long, text string, length int, task string").repartition(5),
                             f"{folder}/byte_bpe_50k.tiktoken", capacity=64).collect()
    found, total = {}, 0
    for row in sequences:
        at, ids = 0, np.frombuffer(row.ids, "<u4").tolist()
        for part in row.parts:
            assert part.offset == at
            found[part.doc_id, part.piece] = part.start, ids[at:at + part.length]
            at += part.length
        assert at == len(ids) <= 64
    for i, text in enumerate(texts):
        ids, at, piece = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0, 0
        total += len(ids)
        while at < len(ids):
            start, own = found.pop((i, piece))
            assert start == at and own == ids[at:at + len(own)] and (piece == 0 or len(own) == 64)
            at, piece = at + len(own), piece + 1
    assert not found and len(sequences) <= -(-total // 64) + 1
    assert len({row.sequence_id for row in sequences}) == len(sequences)


def test_checksums_and_odd_rows(spark):
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    docs = spark.createDataFrame([(None, None), (None, None), (1, "")], "doc_id long, text string")
    rows = packing.packed_pieces(packing.pack(docs, ranks)).collect()
    assert sorted((r.length, r.ids_crc32, r.offset) for r in rows) == [(1, zlib.crc32(bytes(4)), i) for i in range(3)]
    assert packing.pack(docs.where("false"), ranks).count() == 0

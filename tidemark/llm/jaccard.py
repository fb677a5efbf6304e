"""Link documents whose word shingles overlap, exactly and without listing all pairs.

1. Documents with equal shingle sets form one node.
2. The hash range is cut into more parts than two similar sets can differ in, so similar sets
   agree on a whole part. Of the nodes that agree on a part, the first is its centre. A centre and
   all nodes that share a part with it form a group, so every similar pair lies in some group.
   Texts that share a passage with the same text are not drawn into one another's groups.
3. Short sketches of the sets tell which nodes of a group can be similar at all. The others leave
   it, and groups that overlap are joined, so that each text is sent to one task, or to none.
4. Each group is searched by T-occurrence: the longest inverted lists are set aside, the
   short ones are merged to count occurrences, and the long ones are probed only for
   documents that can still reach the required overlap.
5. A group too large for one task is cut into chunks that all hold its centre. Only nodes that
   this leaves unconnected with the centre are compared with the other chunks, so that large
   groups of copies take work in proportion to their size.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, stored
from tidemark.llm.hashing import mix, shingles

#: Shingles that one task searches at a time; larger groups are cut into chunks.
CHUNK = 1_000_000
#: Parts that two large similar sets share on average, at least.
LEFT = 50
#: Sketches in a chunk of a large group.
SKETCHES = 5_000
#: Names of documents that are sent to all tasks (some 100 MB), so that other texts need not move. More are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
#: One in so many of the lists that an overlap needs, the longest, are probed instead of merged.
LONG_SHARE = 4


def set_id(own: np.ndarray) -> int:
    """A 64-bit name of a shingle set."""
    return int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "big", signed=True)


@lru_cache(maxsize=1000)
def part_count(band: int, threshold: Fraction) -> tuple[int, int]:
    """Into how many parts the hash range is cut for a band of set sizes, and how many of them similar sets may not share.

    Sets of up to ``top`` elements differ in at most ``most``, and each spoils one part. So sets with more than ``most`` parts
    that are not empty share one of these; there are enough parts that even the smallest sets of the band nearly always have as many.
    In large sets many differences fall in the same part, so fewer and longer parts do: ``LEFT`` of them are untouched
    on average, and the chance that none is, is about as small as that of equal hashes of different sets.
    """
    top = math.floor(float(1 / threshold) ** band + 1e-6)
    most = math.floor((1 - threshold) / (1 + threshold) * 2 * top)
    least = max(1, math.floor(top * threshold ** 2))

    def by_chance(parts: int) -> bool:
        return parts * math.exp(-most / parts) >= LEFT

    def enough(parts: int) -> bool:
        empty = (1 - 1 / parts) ** least
        spread = math.sqrt(max(0, parts * empty * (1 - empty * (1 + least / parts))))
        return by_chance(parts) or parts * (1 - empty) - 3 * spread >= most + 1

    parts = 1 + bisect_left(range(1, 3 * most + 1), True, key=enough)
    return parts, 0 if by_chance(parts) else most


def part_hashes(own: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Hashes of parts of a sorted set; sets at least ``threshold`` similar share one or more.

    Sizes fall in bands that grow by 1 / threshold, so similar sets lie in one band or
    neighbouring ones, and a set is cut for its own band and the next. Empty parts, which say little, only
    count for the few sets with too many of them. Hashes have 48 bits, which move in less space: a chance hit costs little.
    """
    band = math.ceil(math.log(len(own)) / -math.log(threshold) - 1e-9)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(own))])
    out = []
    for b in (band, band + 1):
        parts, most = part_count(b, threshold)
        edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // max(parts, 2))
        cuts = np.concatenate([[0], np.searchsorted(own, edges), [len(own)]])
        found = mix(sums[cuts[1:]] - sums[cuts[:-1]] + np.arange(parts, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(b))
        full = np.diff(cuts) > 0
        out.append(found[full] if full.sum() > most else found)
    return np.concatenate(out) >> np.uint64(16)


def sketch(own: np.ndarray) -> bytes:
    """Whether the number of elements in each of many bins is odd, as bits.

    Sets differ in at least as many elements as their sketches do in bits. There are two to four bins per element.
    """
    bins = 1 << max(6, (2 * len(own) - 1).bit_length())
    odd = np.bincount((own & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def possible_groups(sizes: np.ndarray, sketches: list[bytes], threshold: Fraction) -> np.ndarray:
    """For each set the first one that it may be connected to by similar sets; similar sets always have the same."""
    over, under = threshold.numerator, threshold.denominator
    first, order = np.arange(len(sizes)), np.argsort(sizes)
    # No set on one side of a wide gap between sizes is similar to one on the other, and short sketches tell nothing about large sets.
    gaps = np.flatnonzero(sizes[order[:-1]] * under < sizes[order[1:]] * over) + 1
    for rest in map(np.sort, np.split(order, gaps)):
        _connect(first, rest, sizes, [sketches[i] for i in rest], threshold)
    return first


def _connect(first: np.ndarray, rest: np.ndarray, sizes: np.ndarray, sketches: list[bytes], threshold: Fraction) -> None:
    """Set ``first`` for the sets ``rest``, which have these ``sketches``."""
    # Bins of a longer sketch are folded: the parity of a sum is that of the parities.
    width = min(map(len, sketches)) // 8
    left = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width)) for s in sketches])
    over, under = threshold.numerator, threshold.denominator
    while len(rest):
        start, todo = rest[0], [(sizes[rest[0]], left[0])]
        rest, left = rest[1:], left[1:]
        while todo and len(rest):
            size, bits = todo.pop()
            apart, other = np.bitwise_count(left ^ bits).sum(1, dtype=np.int64), sizes[rest]
            near = (apart * (under + over) <= (under - over) * (size + other)) & (np.minimum(size, other) * under >= np.maximum(size, other) * over)
            first[rest[near]] = start
            todo += zip(other[near], left[near], strict=True)
            rest, left = rest[~near], left[~near]


def similar_links(sets: list[np.ndarray], threshold: Fraction) -> list[tuple[int, int]]:
    """Links that connect every two of the distinct sets with a Jaccard similarity of ``threshold``.

    Sets that are already connected are not compared again, so there are fewer links than sets.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    n, sizes = len(order), np.array([len(sets[i]) for i in order])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    _, inverse, counts = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    # Inverted lists one after another, each sorted: an entry is token * n + set.
    entries = np.sort(inverse * n + np.repeat(np.arange(n), sizes))
    posting, begin = entries % n, np.concatenate([[0], np.cumsum(counts)])
    group, links = np.arange(n), []
    over, under = threshold.numerator, threshold.numerator + threshold.denominator
    for q in range(1, n):
        size = int(sizes[q])
        low = int(np.searchsorted(sizes, math.ceil(threshold * size)))
        if low >= q:
            continue
        own = inverse[bounds[q]:bounds[q + 1]]
        own = own[counts[own] > 1]
        own = own[np.argsort(counts[own], kind="stable")]
        want = -(-over * (size + sizes[low:q]) // under)  # the least overlap with each smaller set
        # Lists to probe: fewer than any overlap wanted, so a partner occurs in the others.
        aside = int((int(want[0]) - 1) / LONG_SHARE)
        short, long = own[:max(0, len(own) - aside)], own[max(0, len(own) - aside):]
        lengths = counts[short]
        at = np.arange(lengths.sum()) + np.repeat(begin[short] - np.cumsum(lengths) + lengths, lengths)
        seen = np.bincount(posting[at], minlength=n)[low:q]
        found = np.flatnonzero((seen + len(long) >= want) & (group[low:q] != group[q]))
        found = found[np.argsort(want[found] - seen[found], kind="stable")]
        while len(found):
            d, found = int(found[0]), found[1:]
            probes = long * n + low + d
            places = np.minimum(np.searchsorted(entries, probes), len(entries) - 1)
            if seen[d] + np.count_nonzero(entries[places] == probes) >= want[d]:
                links.append((order[q], order[low + d]))
                group[group == group[low + d]] = group[q]
                found = found[group[low + found] != group[q]]
    return links


def candidate_groups(docs: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Groups (``centre``, ``node``) that hold every two similar nodes of ``docs`` at least once.

    A node may be in several groups; a node that shares a part with no other is in none.
    """
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()  # copies of a text within a task have the same parts
        for batch in batches:
            for at in range(0, len(batch), 500):
                names, found = [], []
                for text in batch.column("text").slice(at, 500):
                    own = shingles(text.as_py(), size)
                    if len(own) and (name := set_id(own)) not in sent:
                        sent.add(name)
                        names.append(name)
                        found.append(part_hashes(own, threshold))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names, [len(f) for f in found])),
                                                      pa.array(np.concatenate(found).view(np.int64))], ["node", "part"])

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each node with the first one of the same part, and that one with itself; rows come sorted."""
        part = first = None
        for batch in batches:
            if not len(batch):
                continue
            p, n = batch.column("part").to_numpy(), batch.column("node").to_numpy()
            new = np.concatenate([[p[0] != part], p[1:] != p[:-1]])
            if not new[0]:
                n, new = np.concatenate([[first], n]), np.concatenate([[True, False], new[1:]])
            centre = n[np.maximum.accumulate(np.where(new, np.arange(len(n)), 0))]
            part, first = p[-1], centre[-1]
            found = np.stack([centre, n], 1)[centre != n]
            found = np.unique(np.concatenate([found, found[:, [0, 0]]]), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["centre", "node"])

    return (docs.select("text").mapInArrow(parts, "node long, part long").repartition("part").sortWithinPartitions("part", "node")
            .mapInArrow(stars, "centre long, node long").distinct())


def near_groups(groups: DataFrame, texts: DataFrame, threshold: Fraction) -> DataFrame:
    """``groups`` without the nodes that are similar to no other of their group, each node in as few groups as possible.

    Every two similar nodes of a group still share one. ``texts`` has the set size (``n_shingles``) and the ``sketch`` of each node.
    The sketches of a large group are cut into chunks, and a task compares two of them.
    """
    def divided(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        names = table.column("node").to_numpy()
        first = possible_groups(table.column("n_shingles").to_numpy(), table.column("sketch").to_pylist(), threshold)
        some = np.bincount(first, minlength=len(first))[first] > 1
        return pa.table({"centre": names[first[some]], "node": names[some]})

    sizes = texts.select("node", "n_shingles")
    chunks = F.greatest(F.ceil(F.count("*") / SKETCHES), F.ceil(F.sum("n_shingles") / (8 * CHUNK)))
    large = stored(groups.join(sizes, "node").groupBy("centre").agg(chunks.alias("chunks")).where("chunks > 1"), "large")
    dealt = (groups.join(large, "centre", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
             .withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks")).withColumn("other", F.explode(F.expr("sequence(0L, chunks - 1)")))
             .select("centre", "node", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")))
    parted = stored(dealt.join(texts.select("node", "n_shingles", "sketch"), "node").groupBy("centre", "low", "high")
                    .applyInArrow(divided, "centre long, node long").distinct(), "parted")
    joined = connected_components(parted.selectExpr("centre as a", "node as b")).select(F.col("component").alias("centre"), "node")
    wide = stored(joined.join(sizes, "node").groupBy("centre").agg(F.sum("n_shingles").alias("n")).where(F.col("n") > CHUNK), "wide")
    # Joined groups that are too large for one task stay apart.
    apart = parted.join(joined.join(wide, "centre", "left_semi").select("node"), "node", "left_semi").select("centre", "node")
    return joined.join(wide, "centre", "left_anti").union(apart)


def group_links(docs: DataFrame, texts: DataFrame, groups: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar nodes of each group.

    ``texts`` names a document (``doc_id``) and the set size (``n_shingles``) of each node.
    """
    def search(table: pa.Table) -> pa.Table:
        sets = {set_id(s): s for t in table.column("text") if len(s := shingles(t.as_py(), size))}
        names = sorted(sets)
        links = similar_links([sets[n] for n in names], threshold) if len(names) > 1 else []
        return pa.table({"a": pa.array([names[i] for i, _ in links], pa.int64()),
                         "b": pa.array([names[j] for _, j in links], pa.int64())})

    def searched(dealt: DataFrame) -> DataFrame:
        """``dealt`` names the documents of each (``centre``, ``low``, ``high``), which one task takes."""
        dealt = stored(dealt.select("doc_id", "centre", "low", "high"), "dealt")
        if dealt.count() <= BROADCAST_ROWS:
            dealt = F.broadcast(dealt)
        found = docs.join(dealt, "doc_id").groupBy("centre", "low", "high")
        return stored(found.applyInArrow(search, "a long, b long"), "links")

    def chunks(members: DataFrame, name: str) -> DataFrame:
        count = F.least(F.count("*"), F.ceil(F.sum("n_shingles") / CHUNK))
        return members.groupBy("centre").agg(count.alias(name))

    def every(name: str) -> Column:
        return F.explode(F.expr(f"sequence(0L, {name} - 1)"))

    members = groups.join(texts, "node")
    members = stored(members.join(chunks(members, "chunks"), "centre").withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks")), "members")
    own = F.when(F.col("node") == F.col("centre"), F.expr("sequence(0L, chunks - 1)")).otherwise(F.array("chunk"))
    links = searched(members.withColumn("low", F.explode(own)).withColumn("high", F.lit(-1)))
    large = members.where("chunks > 1")
    if large.isEmpty():
        return links
    linked = connected_components(links)
    centres = linked.select(F.col("node").alias("centre"), F.col("component").alias("home"))
    apart = (large.join(linked, "node", "left").join(centres, "centre", "left")
             .where("node <> centre and not coalesce(component = home, false)").drop("component", "home"))
    apart = stored(apart.join(chunks(apart, "others"), "centre"), "apart")
    # Each chunk of the nodes left apart meets each chunk of the whole group.
    some = apart.withColumn("low", F.pmod(F.xxhash64("node"), "others")).withColumn("high", every("chunks"))
    rest = (large.join(apart.select("centre", "others").distinct(), "centre")
            .withColumn("low", every("others")).withColumn("high", F.col("chunk")))
    taken = ["doc_id", "centre", "low", "high"]
    return links.union(searched(some.select(taken).union(rest.select(taken)).distinct()))


def shingle_components(docs: DataFrame, size: int = 4, threshold: Fraction = Fraction(85, 100)) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, and ``component_id``.

    Two documents link when their sets of ``size``-word shingles have a Jaccard similarity
    of ``threshold`` or more; ``component_id`` is the smallest ``doc_id`` reachable by links. A text
    of fewer words is one shingle; documents without words are linked with nothing. Repeated
    rows have equal sets and so one component. Rows without ``doc_id`` link only with equal sets.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Only the name, the size and the sketch of a set are kept, not the sets of a whole batch.
            named = [(len(s), set_id(s), sketch(s)) if len(s) else (0, None, None)
                     for t in batch.column("text") for s in [shingles(t.as_py(), size)]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([n for n, _, _ in named], pa.int64()),
                                              pa.array([name for _, name, _ in named], pa.int64()),
                                              pa.array([bits for _, _, bits in named], pa.binary())], ["doc_id", "n_shingles", "node", "sketch"])

    own = stored(docs.mapInArrow(nodes, f"doc_id {kind}, n_shingles long, node long, sketch binary"), "nodes")
    texts = stored(own.where("node is not null").groupBy("node")
                   .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.max("sketch").alias("sketch")), "texts")
    groups = stored(near_groups(stored(candidate_groups(docs, size, threshold), "groups"), texts, threshold), "near")
    linked = connected_components(group_links(docs, texts, groups, size, threshold))
    least = linked.join(texts, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    least = linked.join(least, "component").select("node", "component_id")
    return (own.join(least, "node", "left").join(texts.select("node", F.col("doc_id").alias("first")), "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "first", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, size: int = 4, threshold: Fraction = Fraction(85, 100)) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group of similar documents.

    Rows without words or without ``doc_id`` stay. Of rows that repeat a ``doc_id`` and its text, one stays.
    """
    found = shingle_components(docs, size, threshold).where("doc_id = component_id or doc_id is null")
    found = stored(found.groupBy(F.col("doc_id").alias("kept")).agg(F.count("*").alias("n")), "kept")
    same = docs.doc_id.eqNullSafe(F.col("kept"))
    again = found.where("n > 1 and kept is not null")
    return (docs.join(found.where("n = 1 or kept is null"), same, "left_semi")
            .union(docs.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"])))

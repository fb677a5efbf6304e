"""Compress vectors to one short code per part, by codebooks fitted with metric trees.

The parts of the vectors are kept in trees of balls, built from the middle out: anchors take the points
nearest to them, the balls of the anchors are merged in pairs up to the root, and large ones are
split in the same way. A ball knows the sum and number of its points. To assign points to the entries
of a codebook, each ball inherits from the one around it the entries that may be nearest to some point
in it. A ball left with one entry gives it all its points at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import stored

#: Vectors in a tree, and points of a ball that is not split further.
TREE, LEAF = 8192, 48
#: Components are multiples of one 1024th. Beyond this size, sums of squares could exceed 64 bits.
SCALE, LARGEST = 1024, 1 << 26


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """The points nearest to each of some anchors; an anchor is the point farthest from the one that owned it."""
    owner, anchors = np.zeros(len(points), np.int64), [0]
    near = np.sqrt(((points - points[0]) ** 2).sum(1))
    while len(anchors) < max(2, int(len(points) ** 0.5)):
        new = int(near.argmax())
        if not near[new]:
            break
        apart = np.sqrt(((points[anchors] - points[new]) ** 2).sum(1))
        # A point nearer to its anchor than half the way from there to the new one stays.
        maybe = np.flatnonzero(near > apart[owner] / 2)
        far = np.sqrt(((points[maybe] - points[new]) ** 2).sum(1))
        won = far < near[maybe]
        owner[maybe[won]], near[maybe[won]] = len(anchors), far[won]
        anchors.append(new)
    return [own for k in range(len(anchors)) if len(own := np.flatnonzero(owner == k))]


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``points`` in a tree, and a row (first point, end, left child, right child) per ball, parents first.

    Balls of few points, or of equal ones, are leaves and have -1 for children.
    """
    def grow(own: np.ndarray) -> tuple:
        groups = _anchors(points[own]) if len(own) > LEAF else []
        if len(groups) < 2:
            return own, None, None
        balls = [grow(own[g]) for g in groups]
        centres = np.array([points[own[g]].mean(0) for g in groups])
        radii = np.array([np.sqrt(((points[own[g]] - c) ** 2).sum(1)).max() for g, c in zip(groups, centres, strict=True)])
        sizes = np.array([len(g) for g in groups], float)
        reach = np.sqrt(((centres[:, None] - centres) ** 2).sum(2)) + radii[:, None] + radii
        np.fill_diagonal(reach, np.inf)
        for _ in range(len(balls) - 1):
            a, b = divmod(int(reach.argmin()), len(balls))
            apart = np.sqrt(((centres[a] - centres[b]) ** 2).sum())
            radii[a] = max(radii[a], radii[b], (apart + radii[a] + radii[b]) / 2)
            centres[a] = (sizes[a] * centres[a] + sizes[b] * centres[b]) / (sizes[a] + sizes[b])
            sizes[a] += sizes[b]
            balls[a] = (None, balls[a], balls[b])
            gone = np.isinf(reach[a]) & (np.arange(len(balls)) != a)
            reach[a] = reach[:, a] = np.where(gone, np.inf, np.sqrt(((centres - centres[a]) ** 2).sum(1)) + radii + radii[a])
            reach[a, a] = np.inf
            reach[b] = reach[:, b] = np.inf
        return balls[a]

    order, nodes, at, stack = [], [], 0, [(grow(np.arange(len(points))), -1, 0)]
    while stack:
        (own, left, right), parent, side = stack.pop()
        if parent >= 0:
            nodes[parent][side] = len(nodes)
        nodes.append([at, at, -1, -1])
        if own is None:
            stack += [(right, len(nodes) - 1, 3), (left, len(nodes) - 1, 2)]
        else:
            order.append(own)
            at += len(own)
            nodes[-1][1] = at
    rows = np.array(nodes, np.int64)
    for row in rows[::-1]:
        if row[3] >= 0:
            row[1] = rows[row[3], 1]
    return np.concatenate(order), rows


def nearest_entries(points: np.ndarray, balls: np.ndarray, sums: np.ndarray, radii: np.ndarray,
                    book: np.ndarray) -> Iterator[tuple[int, np.ndarray | int]]:
    """Balls and their nearest entries in ``book``: one for a ball wholly owned, or one per point of a leaf.

    Equal distances go to the lower entry. ``points`` are in the order of the tree.
    """
    entries = book.astype(float)
    between = np.sqrt(((entries[:, None] - entries) ** 2).sum(2))
    exact = np.float64 if 8 * points.shape[1] * max(np.abs(points).max(), np.abs(book).max()) ** 2 < 1 << 53 else np.int64
    norms = (book.astype(exact) ** 2).sum(1)
    stack = [(0, np.arange(len(book)))]
    while stack:
        ball, maybe = stack.pop()
        first, end, left, right = balls[ball].tolist()
        away = ((entries[maybe] - sums[ball] / (end - first)) ** 2).sum(1)
        best = away.argmin()
        # An entry is out if even the point of the ball nearest to it is closer to the best one; rounding never rules one out.
        maybe = maybe[away - away[best] <= 2 * radii[ball] * between[maybe, maybe[best]] + 1e-9 * (away + 1)]
        if len(maybe) == 1:
            yield ball, int(maybe[0])
        elif left >= 0:
            stack += [(right, maybe), (left, maybe)]
        else:
            own = points[first:end].astype(exact)
            yield ball, maybe[(norms[maybe] - 2 * (own @ book[maybe].astype(exact).T)).argmin(1)]


def _flat(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _trees(vectors: DataFrame, size: int, parts: int) -> DataFrame:
    """Trees of up to ``TREE`` vectors: the numbers of their rows, and per part the order, points, balls, sums and radii."""
    width = size // parts

    def trees(points: np.ndarray, rows: np.ndarray) -> Iterator[tuple]:
        for part in range(parts):
            own = points[:, part * width:(part + 1) * width]
            order, balls = build_tree(own.astype(float))
            own = own[order]
            upto = np.vstack([np.zeros((1, width), np.int64), np.cumsum(own, 0)])
            sums = upto[balls[:, 1]] - upto[balls[:, 0]]
            radii = [np.sqrt(((own[a:b] - s / (b - a)) ** 2).sum(1).max()) for (a, b), s in zip(balls[:, :2], sums, strict=True)]
            yield part, rows[order], own.ravel().astype(np.int32), balls.ravel(), sums.ravel(), np.array(radii)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, count = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            if count:
                for tree in trees(np.concatenate(held), np.concatenate(ids)):
                    yield pa.RecordBatch.from_arrays([pa.array([tree[0]], pa.int32()), *(pa.array([c]) for c in tree[1:])],
                                                     ["part", "rows", "points", "balls", "sums", "radii"])

        for batch in batches:
            for at in range(0, len(batch), TREE):
                some = batch.slice(at, TREE)
                if count + len(some) > TREE:
                    yield from flush()
                    held, ids, count = [], [], 0
                held.append(_flat(some.column("whole"), size).astype(np.int64))
                ids.append(some.column("row").to_numpy())
                count += len(some)
        yield from flush()

    return vectors.select("row", "whole").mapInArrow(
        build, "part int, rows array<long>, points array<int>, balls array<long>, sums array<long>, radii array<double>")


def _read(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    """The trees in ``batches``, one at a time."""
    for batch in batches:
        for i in range(len(batch)):
            part, rows, points, balls, sums, radii = (
                batch.column(c)[i] for c in ("part", "rows", "points", "balls", "sums", "radii"))
            yield (part.as_py(), rows.values.to_numpy(), points.values.to_numpy().astype(np.int64).reshape(-1, width),
                   balls.values.to_numpy().reshape(-1, 4), sums.values.to_numpy().reshape(-1, width), radii.values.to_numpy())


def _next_books(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of the points nearest to it, rounded down; unused entries stay."""
    parts, entries, width = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for part, _, points, balls, own, radii in _read(batches, width):
            for ball, entry in nearest_entries(points, balls, own, radii, books[part]):
                first, end = balls[ball, :2]
                if isinstance(entry, int):
                    sums[part, entry] += own[ball]
                    counts[part, entry] += end - first
                else:
                    np.add.at(sums[part], entry, points[first:end])
                    np.add.at(counts[part], entry, 1)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), *map(pa.array, sums[part, entry].T.copy())],
            ["part", "entry", "n", *(f"s{i}" for i in range(width))])

    columns = ["n", *(f"s{i}" for i in range(width))]
    found = (trees.mapInArrow(totals, "part int, entry int, " + ", ".join(f"{c} long" for c in columns))
             .groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in columns)))
    out = books.copy()
    for part, entry, n, *sums in found.collect():
        out[part, entry] = [s // n for s in sums]
    return out


def _assigned(trees: DataFrame, books: np.ndarray) -> DataFrame:
    """``row``, ``part``, ``entry`` and ``distance`` (squared) of each part of each vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows, points, balls, sums, radii in _read(batches, books.shape[2]):
            code = np.zeros(len(rows), np.int32)
            for ball, entry in nearest_entries(points, balls, sums, radii, books[part]):
                code[balls[ball, 0]:balls[ball, 1]] = entry
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(np.full(len(rows), part, np.int32)), pa.array(code), pa.array(((points - books[part][code]) ** 2).sum(1))],
                ["row", "part", "entry", "distance"])

    return trees.mapInArrow(assign, "row long, part int, entry int, distance long")


def usable(vectors: Column) -> Column:
    """Whether a vector is there and has finite components only."""
    return vectors.isNotNull() & F.forall(vectors, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``vec_id``, ``embedding``, ``label``), and the codebooks by part, entry and position.

    Components count in whole 1024ths, rounded down. A codebook starts as the parts of the vectors of smallest ``vec_id``
    and moves to the means of its points in each of ``rounds``. The codes have ``vec_id``, ``label``, ``entries`` (one per part)
    and ``error``, the squared distance to what they stand for. Vectors that are NULL or hold NULL or non-finite
    components are left out; so are those whose length differs from that of the first one, by ``vec_id``. Repeated rows stay and
    NULL ids come last. An empty table has no codes and empty codebooks. Raises ValueError for components of 65,536 or
    more, whose errors 64 bits could not hold, and for vectors that don't divide into ``parts``.
    """
    kept = vectors.where(usable(F.col("embedding"))).select("vec_id", "label", "embedding")
    first = kept.where(F.size("embedding") > 0).orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding").alias("size")).first()
    size = first["size"] if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components do not divide into {parts} parts")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    too_large = F.exists("embedding", lambda x: F.abs(x) >= LARGEST // SCALE)
    whole = F.when(too_large, F.raise_error(F.lit(f"components must be below {LARGEST // SCALE}"))).otherwise(scaled)
    numbered = stored(kept.where(F.size("embedding") == size).select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "label", whole.cast("array<long>").alias("whole")), "vectors")
    start = numbered.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    books = np.array([r["whole"] for r in start], np.int64).reshape(-1, parts, size // parts).transpose(1, 0, 2)
    trees = stored(_trees(numbered, size, parts), "trees", compression="zstd")
    for _ in range(rounds):
        books = _next_books(trees, books)
    codes = _assigned(trees, books).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("part", "entry"))).alias("codes"), F.sum("distance").alias("error"))
    return numbered.select("row", "vec_id", "label").join(codes, "row").select("vec_id", "label", F.col("codes.entry").alias("entries"), "error"), books


def code_report(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``code`` (two hexadecimal digits per part), ``error``, ``label_error`` (over equal labels) and a digest of the codebooks."""
    codes, books = compress(vectors)
    codes = stored(codes, "codes")
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("entries", lambda e: F.lpad(F.lower(F.hex(e)), 2, "0")), "")
    return codes.join(errors, codes.label.eqNullSafe(errors.of)).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

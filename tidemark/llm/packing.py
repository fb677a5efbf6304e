"""Pack tokenised texts into as few training sequences of fixed length as possible.

Only the number of pieces of each length matters for the packing, so it is planned on these counts,
which are at most as many as a sequence has tokens, whatever the size of the corpus. A best-fit packing
is the first solution. Unless it meets the lower bound, bin completion looks for a better one: it fills
the sequence around the longest piece left in every way that no other way dominates, and gives up a
branch whose unused tokens exceed what a better solution may waste. The pieces then take their places
in the planned sequences by their number among those of equal length.
"""

from __future__ import annotations

import re
from base64 import b64decode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import stored

#: Splits texts into the words and signs that byte-level BPE encodes one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens that a task holds before it hands rows on.
HELD = 1 << 19

#: Lengths of the pieces of a sequence (each with its copies), and the number of sequences filled so.
Filling = tuple[tuple[tuple[int, int], ...], int]


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Each piece, longest first, goes to the fullest sequence that has room for it."""
    room: dict[int, list[Filling]] = {capacity: []}
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            free = min((r for r in room if r >= size and room[r]), default=None)
            pieces, times = room[free].pop() if free else ((), left)
            free = free or capacity
            copies = min(free // size, left)
            filled = min(times, left // copies)
            if pieces and filled < times:
                room[free].append((pieces, times - filled))
            room.setdefault(free - copies * size, []).append(((*pieces, (size, copies)), filled))
            left -= copies * filled
    return [filling for fillings in room.values() for filling in fillings]


def fewest(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no packing can go below."""
    sizes = np.array(sorted(counts), np.int64)
    if not len(sizes):
        return 0
    number = np.array([counts[s] for s in sizes.tolist()], np.int64)
    best = -(-int((sizes * number).sum()) // capacity)
    for least in [s for s in sizes.tolist() if 2 * s <= capacity]:
        # Pieces over capacity - least leave no room for those counted from least on.
        alone, half = sizes > capacity - least, (sizes <= capacity - least) & (2 * sizes > capacity)
        small = (sizes >= least) & (2 * sizes <= capacity)
        spare = int(((capacity - sizes) * number)[half].sum())
        over = int((sizes * number)[small].sum()) - spare
        best = max(best, int(number[alone | half].sum()) + max(0, -(-over // capacity)))
    return max(best, int(number[2 * sizes > capacity].sum()))


def fillings(counts: dict[int, int], room: int, waste: int, steps: Iterator[int]) -> Iterator[tuple[int, ...]]:
    """Undominated sets of pieces for ``room`` tokens that leave at most ``waste`` of them unused.

    A set is dominated if one piece outside it fits in place of one or two smaller ones of the set. A piece that fills the
    room dominates all other sets. Each set looked at takes one of ``steps``.
    """
    if counts.get(room):
        yield (room,)
        return
    sizes = sorted(s for s, n in counts.items() if n)

    def undominated(chosen: tuple[int, ...], free: int) -> bool:
        outside = [s for s in sizes if counts[s] > chosen.count(s)]

        def fits(low: int, high: int) -> bool:
            return bisect_left(outside, low) < bisect_right(outside, high)

        return not (fits(1, free) or any(fits(s + 1, s + free) for s in set(chosen))
                    or any(fits(a + b, a + b + free) for i, a in enumerate(chosen) for b in set(chosen[i + 1:])))

    stack = [((), room, len(sizes) - 1)]
    while stack and next(steps, None) is not None:
        chosen, free, at = stack.pop()
        at = min(at, bisect_right(sizes, free) - 1)
        if at < 0:
            if free <= waste and undominated(chosen, free):
                yield chosen
            continue
        stack.append((chosen, free, at - 1))
        if counts[sizes[at]] > chosen.count(sizes[at]):
            stack.append(((*chosen, sizes[at]), free - sizes[at], at))


def complete(counts: dict[int, int], capacity: int, effort: int = 20_000) -> list[Filling]:
    """The fillings of as few sequences as found for ``counts`` pieces of each length.

    The search ends when the lower bound is met, when nothing better exists, or after ``effort`` steps;
    then the best packing found so far counts.
    """
    best = best_fit(counts, capacity)
    used, least = sum(n for _, n in best), fewest(counts, capacity)
    total = sum(s * n for s, n in counts.items())
    left, path, steps = dict(counts), [], iter(range(effort))

    def branches() -> Iterator[tuple[tuple[int, ...], int]]:
        largest = max(s for s, n in left.items() if n)
        left[largest] -= 1
        spare = (used - 1) * capacity - total - (path[-1][2] if path else 0)
        found = list(fillings(left, capacity - largest, spare, steps)) if spare >= 0 else []
        left[largest] += 1
        for rest in sorted(found, key=lambda f: (-sum(f), len(f))):
            pieces = (largest, *rest)
            for times in range(min(left[s] // pieces.count(s) for s in set(pieces)), 0, -1):
                yield pieces, times

    stack = [branches()] if used > least else []
    while stack and used > least and next(steps, None) is not None:
        pieces, times = next(stack[-1], (None, 0))
        if pieces is None:
            stack.pop()
            if path:
                for size in path[-1][0]:
                    left[size] += path[-1][1]
                path.pop()
            continue
        for size in pieces:
            left[size] -= times
        path.append((pieces, times, (path[-1][2] if path else 0) + (capacity - sum(pieces)) * times))
        if any(left.values()):
            stack.append(branches())
            continue
        if sum(n for _, n, _ in path) < used:
            best = [(tuple((s, p.count(s)) for s in sorted(set(p), reverse=True)), n) for p, n, _ in path]
            used = sum(n for _, n in best)
        for size in pieces:
            left[size] += times
        path.pop()
    return best


def encoding(ranks_file: str) -> tiktoken.Encoding:
    """Byte-level BPE by the tokens of a file, by rank; the number after the last one marks the end of a text."""
    with open(ranks_file, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def tokenised(docs: DataFrame, ranks_file: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of all texts: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, and who numbered them (``task``, ``nth``).

    ``end_id`` ends each text. Texts of more than ``capacity`` tokens are cut so that all pieces but the first are full.
    ``nth`` counts a task's pieces of equal length.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = encoding(ranks_file), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()

        def rows(batch: pa.RecordBatch, at: list[int], found: list[tuple], ids: list[bytes]) -> pa.RecordBatch:
            columns = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)]
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at, pa.int64())), columns[0].cast(pa.int32()), *columns[1:],
                 pa.array([task] * len(at), pa.int32()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "nth", "task", "ids"])

        for batch in batches:
            at, found, ids, held = [], [], [], 0
            for i, text in enumerate(batch.column("text")):
                own = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), np.uint32(end_id))
                first = (len(own) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(own) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    at.append(i)
                    found.append((piece, start, end - start, seen[end - start]))
                    ids.append(own[start:end].astype("<u4").tobytes())
                    seen[end - start] += 1
                held += len(own)
                if held > HELD:
                    yield rows(batch, at, found, ids)
                    at, found, ids, held = [], [], [], 0
            if at:
                yield rows(batch, at, found, ids)

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, nth long, task int, ids binary")


def _places(plan: list[Filling]) -> pd.DataFrame:
    """For the pieces of each length, from which number on they go where: first sequence, offset, copies in a sequence."""
    rows, sequence, given = [], 0, {}
    for pieces, times in plan:
        offset = 0
        for size, copies in pieces:
            rows.append((size, given.get(size, 0), sequence, offset, copies))
            given[size] = given.get(size, 0) + copies * times
            offset += size * copies
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset", "copies"]).sort_values(["length", "first"])


def pack(docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Sequences of at most ``capacity`` tokens that hold all texts of ``docs`` (``doc_id``, ``text``).

    One row per sequence: ``sequence_id``, its token ``ids`` (little-endian numbers of 32 bits), and its ``parts`` by ``offset``, each with the ``doc_id`` and
    number (``piece``) of the text's piece, the tokens before it in its text (``start``) and its ``length``. NULL texts count
    as empty; an empty text is its end mark alone. Repeated rows and NULL ids are packed like others; an empty table gives
    no sequence. ``ranks_file`` lists the tokens of a byte-level BPE vocabulary by rank, in base 64, and lies at the same path on all machines.
    """
    pieces = stored(tokenised(docs, ranks_file, capacity, end_id), "pieces", compression="zstd")
    counts = stored(pieces.groupBy("length", "task").count(), "lengths")
    plan = _places(complete({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (counts.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
             .groupBy("task").agg(F.map_from_entries(F.collect_list(F.struct("length", "ahead"))).alias("ahead")))
    # Planned rows in order of length and number are found by one sorted key.
    keys = list(zip(plan["length"].tolist(), plan["first"].tolist(), strict=True))
    sequences, offsets, copies = (plan[c].to_numpy() for c in ("sequence", "offset", "copies"))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.array([bisect_right(keys, key) - 1 for key in zip(length.tolist(), number.tolist(), strict=True)], np.int64)
        nth = number.to_numpy() - np.array([k[1] for k in keys], np.int64)[at]
        return pd.DataFrame({"sequence_id": sequences[at] + nth // copies[at], "offset": offsets[at] + nth % copies[at] * length.to_numpy()})

    found = (pieces.join(ahead, "task").withColumn("place", placed("length", F.col("nth") + F.col("ahead")[F.col("length")]))
             .select("place.sequence_id", F.struct("place.offset", "doc_id", "piece", "start", "length").alias("part"), "ids"))
    full = F.col("part.length") == capacity
    shared = (found.where(~full).groupBy("sequence_id")
              .agg(F.expr("listagg(ids) within group (order by part.offset)").alias("ids"), F.sort_array(F.collect_list("part")).alias("parts")))
    return found.where(full).select("sequence_id", "ids", F.array("part").alias("parts")).union(shared)


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """A row per piece in ``sequences`` with its place and the CRC-32 of its ids there."""
    parts = F.transform("parts", lambda p: F.struct(
        p.alias("part"), F.crc32(F.substring("ids", (4 * p.offset + 1).cast("int"), (4 * p.length).cast("int"))).alias("crc")))
    return (sequences.select("sequence_id", F.explode(parts).alias("own")).select(
        "own.part.doc_id", "own.part.piece", "own.part.start", "own.part.length", F.col("own.crc").alias("ids_crc32"),
        "sequence_id", "own.part.offset"))

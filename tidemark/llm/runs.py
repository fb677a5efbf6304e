"""Find stretches of words that repeat with a period, and collapse them to their first period.

The suffixes of a text are put in order by doubling the length compared. For each interval of
suffixes that share a prefix of some length, those of its smaller child are tested for a
partner that many words away in the other child: the two then form a square that the next
word ends. Squares are rotated to the left as far as they go, which gives the runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest words of a run.
LEAST_WORDS = 12
#: Words whose suffixes are put in order together, unless a single text has more.
BLOCK_WORDS = 1 << 18


def _ranks(words: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words, the order of each place by the words from it on, until all places differ.

    Texts never share ranks, and the end of a text comes before any word.
    """
    n = len(words)
    levels = [np.unique(text * (int(words.max()) + 1) + words, return_inverse=True)[1]]
    ends = np.searchsorted(text, text, side="right")
    while levels[-1].max() < n - 1:
        last, ahead = levels[-1], np.arange(n) + (1 << (len(levels) - 1))
        after = np.where(ahead < ends, last[np.minimum(ahead, n - 1)] + 1, 0)
        levels.append(np.unique(last * (n + 1) + after, return_inverse=True)[1])
    return levels


def _shared(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """Equal words from places ``a`` and ``b`` on, or before them if ``back``."""
    n, found = len(levels[0]), np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        step = 1 << k
        x, y = (a - found - step, b - found - step) if back else (a + found, b + found)
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
        same = inside & (levels[k][np.where(inside, x, 0)] == levels[k][np.where(inside, y, 0)])
        found += same * step
    return found


def _intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border between neighbours in order, the outermost places reached over borders at least as high."""
    left, right, stack = [0] * len(shared), [len(shared)] * len(shared), []
    values = shared.tolist()
    for i, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            right[stack.pop()] = i
        left[i] = stack[-1] + 1 if stack else 0
        stack.append(i)
    return np.array(left, np.int64), np.array(right, np.int64)


def _squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of each square whose next word differs from the word half a square before it."""
    place = levels[-1]
    order = np.argsort(place)
    shared = _shared(levels, order[:-1], order[1:])
    left, right = _intervals(shared)
    # Border i parts the places left[i]..i from i+1..right[i]; the smaller side looks for partners in the other one.
    at = np.flatnonzero(shared)
    low, high, depth = left[at], right[at], shared[at]
    first = at - low < high - at
    begin, size = np.where(first, low, at + 1), np.where(first, at + 1 - low, high - at)
    starts, halves = [], []
    for part in np.array_split(np.arange(len(at)), 1 + int(size.sum()) // (8 * BLOCK_WORDS)):
        rows = np.repeat(part, size[part])
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
        suffix, step = order[begin[rows] + nth], depth[rows]
        from_, to = np.where(first, at + 1, low)[rows], np.where(first, high, at)[rows]
        for partner, start in ((suffix + step, suffix), (suffix - step, suffix - step)):
            inside = (partner >= 0) & (partner < len(place))
            rank = place[np.where(inside, partner, 0)]
            hit = inside & (rank >= from_) & (rank <= to)
            starts.append(start[hit])
            halves.append(step[hit])
    return np.concatenate(starts), np.concatenate(halves)


def _recurring(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Numbers of the texts in which some half a shortest run of words occurs twice, as in every run (and perhaps a few others)."""
    size = LEAST_WORDS // 2
    if len(words) < size:
        return np.zeros(0, np.int64)
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - size + 1 + k].astype(np.uint64)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    keys = np.sort((text[:len(mixed)].astype(np.uint64) << np.uint64(40)) | (mixed >> np.uint64(24)))
    return np.unique(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64)


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in this order.

    ``words`` holds a number per word and ``text`` the ascending number of the text it belongs to. A run is a stretch of
    at least 12 words and twice its smallest period that can't be extended. ``start`` counts from the text's first word.
    """
    keep = np.isin(text, _recurring(words, text))
    words, text = words[keep], text[keep]
    if not len(words):
        return np.zeros((0, 4), np.int64)
    levels = _ranks(words, text)
    start, period = _squares(levels)
    end = start + 2 * period
    start = start - _shared(levels, start, start + period, back=True)
    # Squares of a multiple of the period span the same words, so the smallest period of a span is the one.
    rows = np.unique(np.stack([start, end, period], 1), axis=0)
    rows = rows[np.append(True, (np.diff(rows[:, :2], axis=0) != 0).any(1))[:len(rows)]]
    rows = rows[rows[:, 1] - rows[:, 0] >= LEAST_WORDS]
    own = text[rows[:, 0]]
    return np.stack([own, rows[:, 0] - np.searchsorted(text, own), rows[:, 1] - rows[:, 0], rows[:, 2]], 1)


def _blocks(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in lists of texts that are searched together."""
    block, size = [], 0
    for text in texts:
        own = (text or "").encode().split()
        if block and size + len(own) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append(own)
        size += len(own)
    if block:
        yield block


def runs_of(texts: list[str | None]) -> Iterator[tuple[int, list[tuple[int, int, int]], str]]:
    """Number of words, runs (start, length, period) and collapsed text of each text."""
    for block in _blocks(texts):
        sizes = [len(own) for own in block]
        codes: dict[bytes, int] = {}
        words = np.array([codes.setdefault(w, len(codes)) for own in block for w in own], np.int64)
        found: dict[int, list[tuple[int, int, int]]] = {}
        for number, *run in find_runs(words, np.repeat(np.arange(len(block)), sizes)).tolist():
            found.setdefault(number, []).append(tuple(run))
        for i, own in enumerate(block):
            runs = found.get(i, [])
            if runs:
                keep = np.ones(len(own), bool)
                for start, length, period in runs:
                    keep[start + period:start + length] = False
                own = [own[k] for k in np.flatnonzero(keep)]
            yield sizes[i], runs, b" ".join(own).decode()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for each row of ``docs`` (``doc_id``, ``text``).

    Words lie between ASCII white space. ``runs`` holds (``start``, ``length``, ``period``) in words, by start, then
    period. ``collapsed`` joins by one space the words left when each run keeps its first period only; a word goes if any
    run drops it. NULL and empty texts have no words and no runs. Rows are treated one by one, so repeated rows and
    NULL ids stay; other columns are ignored. A text needs some 8 bytes a word for each doubling of its longest repeat.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, texts = zip(*runs_of(batch.column("text").to_pylist()), strict=True) if len(batch) else ((), (), ())
            offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            flat = np.array([run for own in runs for run in own], np.int64).reshape(-1, 3)
            spans = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, spans), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its longest run and digests of its runs and collapsed text.

    Of runs of equal length the first counts, then that of the smallest period; a text without runs has NULLs there.
    ``runs_sha256`` covers a line ``start,length,period`` per run.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    found = periodic_runs(docs).withColumn("longest", longest)
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

"""Mix text sources to target weights in blocks of fixed length.

The words of a source, document after document, are cut into blocks. A mix draws as many
blocks of each source as its target asks for: the slots of all output shards are put in one
pseudorandom order and dealt to the sources by their shares, so that the counts in a shard
are multinomial draws whose totals over all shards meet the targets. A pseudorandom
permutation of each source's block numbers then fills its slots with the texts of the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import stored
from tidemark.llm.hashing import mix

#: Longest block in words; small sources have shorter ones, so that they still have hundreds.
BLOCK_WORDS, LEAST_BLOCKS = 1024, 512
#: Slots of an output shard.
SHARD_SLOTS = 4096
#: Words that are put in order together, on average.
SLICE_WORDS = 1 << 18


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """``index`` under a pseudorandom permutation of 0 to ``size`` - 1 chosen by ``key``.

    A Feistel network permutes the next power of four; results out of range go round again.
    """
    index, size, key = (np.asarray(x).astype(np.uint64) for x in (index, size, key))
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2).astype(float)) / 2 + 1e-9)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.copy(), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + mix(k + np.uint64(turn))) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def targets(sizes: Sequence[int], weights: Sequence[float] = (3, 1, 2), total: float = 1.5, most: float = 2.0) -> list[float]:
    """Words to take of each source, for their ``sizes`` in words.

    ``weights`` repeat over the sources and share ``total`` times all words. No target exceeds ``most`` times its size;
    what is cut off is shared again by weight among the others, until none exceeds it.
    """
    weigh = [weights[i % len(weights)] for i in range(len(sizes))]
    out, free, left = [0.0] * len(sizes), set(range(len(sizes))), total * sum(sizes)
    while free:
        share = left / sum(weigh[i] for i in free)
        full = {i for i in free if weigh[i] * share > most * sizes[i]}
        for i in full or free:
            out[i] = float(most * sizes[i]) if full else weigh[i] * share
            left -= out[i] if full else 0
        free = free - full if full else set()
    return out


def _plan(own: DataFrame) -> DataFrame:
    """A row per source: its number, size, target, block length, blocks, and first slot in the dealt order."""
    rows = own.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    out, first = [], 0
    for number, (row, target) in enumerate(zip(rows, targets([r["size"] for r in rows]), strict=True)):
        length = max(1, min(BLOCK_WORDS, row["size"] // LEAST_BLOCKS))
        blocks = -(-row["size"] // length)
        slots = min(round(target / length), 2 * blocks)
        out.append((row["source"], number, row["size"], target, length, blocks, first, slots))
        first += slots
    return own.sparkSession.createDataFrame(
        out, f"source {own.schema['source'].dataType.simpleString()}, number int, source_size long, target double, length long, blocks long, first long, slots long")


def pieces(text: str, start: int, size: int, length: int) -> list[tuple[int, int, str]]:
    """Block, words and text of each part of a text of ``size`` words that begins at word ``start`` of its source.

    White space stays as it is: the parts joined are the text.
    """
    first, last = start // length, (start + size - 1) // length
    if first == last:
        return [(first, size, text)]
    data = text.encode()
    codes = np.frombuffer(data, np.uint8)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    words = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    cuts = np.arange(first + 1, last + 1) * length - start
    at = [0, *words[cuts].tolist(), len(data)]
    counts = np.diff([0, *cuts, size]).tolist()
    return [(first + i, n, data[at[i]:at[i + 1]].decode()) for i, n in enumerate(counts)]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of all texts, each with its block."""
    for batch in batches:
        rows, found = [], []
        for i, row in enumerate(zip(*(batch.column(c).to_pylist() for c in ("text", "start", "size", "length")), strict=True)):
            own = pieces(*row)
            rows += [i] * len(own)
            found += own
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("number").take(at), pa.array([f[0] for f in found], pa.int64()), batch.column("start").take(at),
             pa.array([f[1] for f in found], pa.int64()), batch.column("doc_id").take(at), pa.array([f[2] for f in found], pa.string())],
            ["number", "block", "start", "words", "doc_id", "text"])


def _drawn(sources: DataFrame, seed: int) -> DataFrame:
    """The block that each slot of each shard takes."""
    planned = sources.where("slots > 0").select("number", "first", "slots").orderBy("first").collect()
    slots = sum(r["slots"] for r in planned)
    numbers, firsts = [r["number"] for r in planned], [r["first"] for r in planned]

    @F.pandas_udf("long")
    def shuffled(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permute(index, size, key))

    @F.pandas_udf("int")
    def source_of(dealt: pd.Series) -> pd.Series:
        return pd.Series(np.array(numbers)[np.searchsorted(firsts, dealt, side="right") - 1])

    def of(name: str) -> Column:
        return F.col(name)

    return (sources.sparkSession.range(slots).withColumn("dealt", shuffled("id", F.lit(slots), F.lit(seed)))
            .withColumn("number", source_of("dealt")).join(F.broadcast(sources), "number")
            .withColumn("nth", of("dealt") - of("first"))
            .withColumn("block", shuffled(F.pmod("nth", "blocks"), "blocks", F.lit(seed + 1) + of("number") + 1000 * F.floor(of("nth") / of("blocks"))))
            .select(F.floor(of("id") / SHARD_SLOTS).alias("shard"), F.pmod("id", F.lit(SHARD_SLOTS)).alias("slot"), "source", "number", "block"))


def mixed_text(docs: DataFrame, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (``doc_id``, ``text``, ``source``) and the place of each row in its source.

    The first table has a row per ``slot`` of each ``shard``: the ``source`` and ``block`` it takes, the block's ``text``,
    and its ``parts``, one per document in it (``doc_id``, ``start``, ``words``). Documents in a block are set
    apart by an empty line. The second has for each row of ``docs`` its ``start`` in its source's words, ``size``,
    ``source_size`` and ``target``. NULL texts have no words; NULL sources are one source. The list of sources
    is expected to fit the driver.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[\x00-\x08\x0E-\x1F\x21-\x{10FFFF}]+")).cast("long")
    sized = docs.select("doc_id", "source", "text", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("order"))
    own = stored(sized.drop("text"), "sizes")
    sources = stored(_plan(own), "sources")
    # Slices of the range of hashes are put in order one by one; the words before each are known from the sizes alone.
    slices = 1 + (own.agg(F.sum("size")).first()[0] or 0) // SLICE_WORDS
    part = F.floor((F.shiftright("order", 32) + (1 << 31)) * slices / F.lit(float(1 << 32)))

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(sources), rows.source.eqNullSafe(sources.source)).drop(sources.source).withColumn("slice", part)

    before = Window.partitionBy("number").orderBy("slice")
    ahead = stored(numbered(own).groupBy("number", "slice").agg(F.sum("size").alias("words"))
                   .select("number", "slice", (F.sum("words").over(before) - F.col("words")).alias("ahead")), "slices")

    def placed(rows: DataFrame) -> DataFrame:
        upto = Window.partitionBy("number", "slice").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
        return numbered(rows).join(ahead, ["number", "slice"]).withColumn("start", F.col("ahead") + F.sum("size").over(upto) - F.col("size"))

    parts = (placed(sized.where("size > 0")).select("doc_id", "text", "number", "start", "size", "length")
             .mapInArrow(_cut, f"number int, block long, start long, words long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string"))
    blocks = parts.groupBy("number", "block").agg(F.sort_array(F.collect_list(F.struct("start", "words", "doc_id", "text"))).alias("parts"))
    mixed = stored(_drawn(sources, seed), "slots").join(blocks, ["number", "block"]).select(
        "shard", "slot", "source", "block", F.concat_ws("\n\n", "parts.text").alias("text"),
        F.transform("parts", lambda p: F.struct(p.doc_id.alias("doc_id"), p.start.alias("start"), p.words.alias("words"))).alias("parts"))
    return mixed, placed(own).select("doc_id", "source", "start", "size", "source_size", "target")


def mix_sources(docs: DataFrame, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Both tables of ``mixed_text``, the mix written to the shared work folder.

    The second also has the words ``taken`` of each row, counted in the written blocks: repeats count, and at most
    twice the size is taken.
    """
    mixed, rows = mixed_text(docs, seed)
    mixed = stored(mixed, "mix", compression="zstd")
    used = (mixed.select(F.col("source").alias("of"), F.explode("parts").alias("part"))
            .groupBy("of", F.col("part.start").alias("at")).agg(F.sum("part.words").alias("taken")))
    found = rows.join(used, rows.source.eqNullSafe(used.of) & (rows.start == used["at"]) & (rows["size"] > 0), "left")
    return mixed, found.select("doc_id", "source", "start", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))

"""Choose training texts that resemble a target set, by importance resampling.

Two models count hashed words and word pairs, one over the target texts and one over all
texts. A text's weight is the ratio of its probabilities under both; adding Gumbel noise to
the log weights and keeping the largest draws without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import mix, word_hashes
from tidemark.operators.ordering import ordered_positions

BUCKETS = 1 << 14


def _buckets(text: str | None) -> np.ndarray:
    own = word_hashes(text)
    return (np.concatenate([own, mix(own[1:] + mix(own[:-1]))]) % np.uint64(BUCKETS)).astype(np.int64)


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts; one fixed-size row of counts per task reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                total += np.bincount(_buckets(text), minlength=BUCKETS)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    out = np.zeros(BUCKETS)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def resample(docs: DataFrame, target: DataFrame, fraction: float = 0.5, seed: int = 17) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``log_weight``, ``draw`` and whether it is ``kept``.

    ``target`` (``text``) shows what is wanted. Kept is the given ``fraction`` of the rows, those
    with the largest draws, ties to smaller ids. Texts without words weigh 0 and are drawn
    from last. The noise depends on id and seed only, so reruns agree.
    """
    raw = gram_counts(docs) + 1.0
    # Spread like all texts, the prior of a small target favours no text for its length.
    wanted = gram_counts(target) + BUCKETS * raw / raw.sum()
    ratio = np.log(wanted / wanted.sum()) - np.log(raw / raw.sum())

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_buckets(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([float(ratio[b].sum()) if len(b) else None for b in found], pa.float64())],
                ["doc_id", "log_weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    drawn = (docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, log_weight double")
             .withColumn("draw", F.coalesce("log_weight", F.lit(float("-inf"))) - F.log(-F.log(uniform))))
    ranked = ordered_positions(drawn, [F.col("draw").desc(), F.col("doc_id")])
    return ranked.select("doc_id", "log_weight", "draw", (F.col("position") <= F.lit(round(fraction * docs.count()))).alias("kept"))

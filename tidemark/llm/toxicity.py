"""Score texts for toxicity by their highest-scoring passages.

Each word scores the log-odds of occurring in toxic against other texts, with a Dirichlet
prior from both. A linear scan finds all maximal-scoring segments of a text. As the scores
are log-odds, the best segment of an ordinary text of n words stays below s with
probability exp(-n * exp(-s)), which calibrates scores over texts of any length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import stored
from tidemark.llm.texts import words

_WORD = re.compile("[0-9a-z\x80-\U0010ffff]+")
#: Words counted as seen before any text is read, spread like the words of all texts.
PRIOR = 2_000.0


def fit_lexicon(docs: DataFrame, labels: DataFrame, max_docs: int = 20_000) -> tuple[dict[str, float], float]:
    """Scores of telling words, and the score of any other word.

    Fits on at most ``max_docs`` labelled texts (``labels``: ``doc_id``, ``toxic``), chosen by a
    hash of their ids. A word counts once for each word before it, so that copied passages
    do not count again and again. Kept are words far more frequent in toxic texts than
    chance explains for a vocabulary of this size. Without toxic texts the lexicon is empty.
    """
    chosen = labels.where("toxic in (0, 1)").dropDuplicates(["doc_id"]).select("doc_id", "toxic") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    pairs = (docs.join(chosen, "doc_id")
             .select("toxic", F.monotonically_increasing_id().alias("row"), words(F.col("text")).alias("words"))
             .select("toxic", "row", F.explode_outer(F.expr("""transform(words, (word, i) -> struct(
                 word, xxhash64(if(i > 0, words[i - 1], '')) as before))""")).alias("w"))
             .select("toxic", "w.word", "w.before")
             .where("word is not null").groupBy("word", "before").agg(F.max("toxic").alias("toxic")))
    counts = pairs.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    counts = stored(counts.where("bad + good > 1"), "words")
    bad, good, size = counts.agg(F.sum("bad"), F.sum("good"), F.count("*")).first()
    if not bad or not good:
        return {}, 0.0
    n, rate = F.col("bad") + F.col("good"), bad / (bad + good)
    share = F.col("bad") / n
    evidence = n * (share * F.log(share / rate)
                    + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0.0))
    rows = counts.where((share > 3 * rate) & (evidence > math.log(100 * size))).orderBy(evidence.desc(), "word").collect()

    def odds(bad_n: float, good_n: float) -> float:
        prior = PRIOR * (bad_n + good_n) / (bad + good)
        return math.log((bad_n + prior) / (bad + PRIOR)) - math.log((good_n + prior) / (good + PRIOR))

    lexicon = {r["word"]: odds(r["bad"], r["good"]) for r in rows}
    kept_bad, kept_good = sum(r["bad"] for r in rows), sum(r["good"] for r in rows)
    return lexicon, min(-1e-4, odds(bad - kept_bad, good - kept_good))


def segments(scores: list[tuple[int, float]], gap: float) -> list[tuple[float, int, int]]:
    """All maximal-scoring segments (score, start, end) of a sequence, in linear time.

    ``scores`` holds the positions with positive scores, in order; every other position
    scores ``gap``, which is negative.
    """
    # Score, start, end, sum before, sum after, and the nearest earlier segment that starts lower.
    found: list[tuple[float, int, int, float, float, int]] = []
    total, upto = 0.0, 0
    for at, score in scores:
        left = total + gap * (at - upto)
        total, upto, start = left + score, at + 1, at
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][3] >= left:
                k = found[k][5]
            if k < 0 or found[k][4] >= total:
                break
            start, left = found[k][1], found[k][3]
            del found[k:]
        found.append((total - left, start, at + 1, left, total, k))
    return [s[:3] for s in found]


def score_text(text: str | None, lexicon: dict[str, float], gap: float) -> tuple[float, list[tuple[float, int, int]]]:
    """Toxicity from 0 to 1 and the significant passages (score, first word, end) of a text."""
    tokens = _WORD.findall((text or "").encode().lower().decode())
    hits = [(i, lexicon[w]) for i, w in enumerate(tokens) if w in lexicon]
    if not hits:
        return 0.0, []
    found = segments(hits, gap)
    chance = len(tokens) * math.exp(-max(s[0] for s in found))
    return math.exp(-chance), [s for s in found if len(tokens) * math.exp(-s[0]) <= 0.05]


def toxicity(docs: DataFrame, lexicon: dict[str, float], gap: float) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``score`` and the number of ``passages``.

    Texts without words, NULL ones included, score 0.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [score_text(t, lexicon, gap) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([r[0] for r in rows], pa.float64()),
                 pa.array([len(r[1]) for r in rows], pa.int64())], ["doc_id", "score", "passages"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, passages long")


def drop_toxic(docs: DataFrame, lexicon: dict[str, float], gap: float, threshold: float = 0.7) -> DataFrame:
    """Rows of ``docs`` whose text scores below ``threshold``."""
    @F.pandas_udf("double")
    def score(texts):
        return texts.map(lambda t: score_text(t, lexicon, gap)[0])

    return docs.where(score("text") < threshold)

"""Find benchmark passages inside training documents by winnowing.

Texts are reduced to fingerprints: of every few consecutive k-gram hashes the smallest
is kept. Two texts that share a run of words as long as the k-grams of such a window keep
the same k-gram of that run, so joining fingerprints finds every shared run; each match
is then extended word by word to the benchmark windows around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import words

#: Words of a k-gram, or fewer where a benchmark item is shorter.
GRAM = 5
#: Bits of a fingerprint that hold its position: enough for any text that fits a row.
AT_BITS = 28
#: Up to so many benchmark fingerprints (about 250 bytes each) are broadcast; more are
#: joined by a shuffle.
BROADCAST_ROWS = 200_000


def fingerprints(span: int) -> Column:
    """Winnowed k-grams of the column ``words``, each as hash * 2**AT_BITS + position from 0.

    Every run of ``span`` words keeps at least one, and equal runs keep the same one: the
    smallest hash, the leftmost of equals.
    """
    gram = min(GRAM, span)
    width = span - gram + 1
    hashed = ", ".join(f"words[i + {k}]" for k in range(gram))
    window = ", ".join(f"grams[i + {k}]" for k in range(width))
    smallest = f"least({window})" if width > 1 else window
    # The transforms of one element compute the hashes once per text.
    return F.expr(f"""if(size(words) < {span}, array(), flatten(transform(
        transform(array(transform(words, word -> xxhash64(word))),
                  words -> transform(sequence(0, size(words) - {gram}),
                                     i -> shiftleft(xxhash64({hashed}), {AT_BITS}) | i)),
        grams -> array_distinct(transform(sequence(0, size(grams) - {width}), i -> {smallest})))))""")


def _mark(mark: str) -> list[Column]:
    return [F.shiftright(mark, AT_BITS).alias("mark"),
            F.col(mark).bitwiseAND((1 << AT_BITS) - 1).cast("int").alias("at")]


def _item_marks(items: DataFrame, span: int, window: int) -> DataFrame:
    """Fingerprints of benchmark items with the words around them that a window can reach."""
    start = F.greatest(F.lit(0), F.col("at") - window)
    return (items.withColumn("m", F.explode_outer(fingerprints(span))).select("*", *_mark("m"))
            .select("mark", "item_id",
                    F.least(F.size("words"), F.lit(window)).alias("width"),
                    (F.col("at") - start).alias("offset"),
                    F.slice("words", start + 1, 2 * window).alias("near")))


def contamination(docs: DataFrame, items: DataFrame, window: int = 13,
                  least_share: int = 20) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its overlap with ``items``.

    A benchmark window is any ``window`` consecutive words of an item (``item_id``,
    ``text``); a shorter item is one window. ``n_hit`` counts the words of the document
    inside occurrences of any window; it is contaminated when these are at least one in
    ``least_share`` of its words. ``items_sha256`` digests the ids of the items found.
    NULL and empty texts have no words and are clean; an item without id counts for
    ``n_hit`` only. Repeated rows each get their own result.
    """
    items = items.select("item_id", words(F.col("text")).alias("words"))
    short = F.size("words").between(1, window - 1)
    shortest = items.where(short).agg(F.min(F.size("words"))).first()[0]
    marks = _item_marks(items.where(F.size("words") >= window), window, window)
    found = fingerprints(window)
    if shortest:
        marks = marks.union(_item_marks(items.where(short), shortest, window))
        found = F.array_union(found, fingerprints(shortest))

    # The row number keys the aggregate and keeps Spark from splitting texts into words twice.
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        words(F.col("text")).alias("words"))
    own = (texts.withColumn("found", F.concat(F.array(F.lit(None).cast("long")), found))
           .withColumn("m", F.explode_outer("found"))
           .select("doc_id", "row", F.size("words").alias("n_words"), "words", *_mark("m")))
    here = F.slice("words", F.greatest(F.lit(0), F.col("at") - window) + 1, 3 * window)
    if marks.count() <= BROADCAST_ROWS:
        own = own.join(F.broadcast(marks), "mark", "left")
        own = own.where("at is null or near is not null").withColumn("here", here)
    else:
        own = own.withColumn("here", here).drop("words").join(marks, "mark", "left")
    # Where in ``here`` a window of ``near`` starts, both aligned by the fingerprint.
    first = "(at - greatest(0, at - {0}))".format(window)
    spans = F.expr(f"""transform(filter(sequence(0, size(near) - width),
        s -> {first} - offset + s >= 0
             and slice(here, {first} - offset + s + 1, width) = slice(near, s + 1, width)),
        s -> struct(at - offset + s as start, width))""")
    covered = F.expr("""aggregate(array_sort(array_distinct(flatten(spans))), named_struct('n', 0L, 'upto', 0),
        (seen, x) -> named_struct(
            'n', seen.n + greatest(0, x.start + x.width - greatest(seen.upto, x.start)),
            'upto', greatest(seen.upto, x.start + x.width)),
        seen -> seen.n)""")
    hit = F.size("spans") > 0
    return (own.where("at is null or near is not null").withColumn("spans", spans)
            .groupBy("row", "doc_id", "n_words")
            .agg(F.collect_set(F.when(hit, F.col("spans"))).alias("spans"),
                 F.collect_set(F.when(hit, F.col("item_id").cast("string"))).alias("items"))
            .withColumn("n_hit", covered)
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"), "n_hit",
                    F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
                    ((F.col("n_hit") > 0) & (F.col("n_hit") * least_share >= F.col("n_words")))
                    .alias("contaminated")))

"""Find licence notices in texts by an exact set-similarity join.

Templates and blocks of text are sets of words in one global order, rarest first. A block
that holds the wanted share of a template must hold one of the template's rarest words,
so joining on those words finds every such block; the sizes and the positions of the
common word rule out most others before the sets are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import words

#: Phrases that count where their words stand consecutively: label, words.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
#: Opening or naming sentences of common licences: label, words.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "this work is licensed under a creative commons attribution license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
)
#: Blocks start every so many words, or as many as the longest template has, and are twice as long, so any notice lies whole in one.
STRIDE = 32


def _literals(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def word_order(texts: DataFrame, vocabulary: list[str]) -> list[str]:
    """``vocabulary`` by the number of texts that hold a word, rarest first.

    Counts over all rows of ``texts`` (array column ``words``); the result is as long as
    the templates, whatever the size of the corpus.
    """
    rows = (texts.select(F.explode_outer(F.array_intersect(_literals(vocabulary), "words")).alias("word"))
            .where("word is not null").groupBy("word").count().collect())
    counts = {r["word"]: r["count"] for r in rows}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def license_notices(docs: DataFrame, phrases=PHRASES, notices=NOTICES, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the notices it holds.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the places of
    ``phrases``; ``labels`` adds those of ``notices`` of which some block of the text holds
    at least ``threshold`` of the distinct words. ``score`` is the largest share of any
    template found, 0 without one. NULL and empty texts hold none; repeated rows each get
    their own result.
    """
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words(F.col("text")).alias("words"))
    templates = [(label, text.split(), True) for label, text in phrases]
    templates += [(label, text.split(), False) for label, text in notices]
    stride = max([STRIDE, *(len(ws) for _, ws, _ in templates)])
    order = word_order(texts, sorted({w for _, ws, _ in templates for w in ws}))
    rank = {w: i for i, w in enumerate(order)}
    index, prefixes = [], set()
    for label, sequence, phrase in templates:
        tokens = sorted(set(sequence), key=rank.get)
        need = len(tokens) if phrase else math.ceil(threshold * len(tokens))
        for at, token in enumerate(tokens[:len(tokens) - need + 1]):
            prefixes.add(token)
            index.append(F.struct(
                F.lit(token).alias("token"), F.lit(label).alias("label"), F.lit(need).alias("need"),
                F.lit(len(tokens) - at).alias("left"), _literals(tokens).alias("tokens"),
                _literals(sequence if phrase else []).cast("array<string>").alias("phrase")))
    index = docs.sparkSession.range(1).select(F.inline(F.array(*index)))

    rare = _literals(sorted(prefixes, key=rank.get))
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(stride))
    blocks = F.when(F.size(F.array_intersect(rare, F.col("words"))) > 0, F.filter(
        F.transform(starts, lambda at: F.struct(at.alias("at"), F.slice("words", at + 1, 2 * stride).alias("block"))),
        lambda b: F.size(F.array_intersect(rare, b["block"])) > 0))
    # One row of each text without a block stands for texts with no notice.
    blocks = F.concat(F.expr("array(named_struct('at', -1, 'block', cast(array() as array<string>)))"),
                      F.coalesce(blocks, F.array()))
    found = (texts.withColumn("blocks", blocks)
             .select("doc_id", "row", F.size("words").cast("long").alias("n_words"), F.explode_outer("blocks").alias("b"))
             .select("*", F.array_intersect(_literals(order), F.col("b.block")).alias("own"))
             .select("doc_id", "row", "n_words", "b", "own", F.posexplode_outer("own").alias("pos", "token"))
             .join(F.broadcast(index), "token", "left")
             .where("b.at < 0 or (need <= size(own) and need <= least(left, size(own) - pos))"))
    share = F.size(F.array_intersect("tokens", F.col("own"))) / F.size("tokens")
    places = F.expr(f"""transform(filter(sequence(0, least({stride}, size(b.block)) - 1),
        i -> size(phrase) > 0 and slice(b.block, i + 1, size(phrase)) = phrase), i -> b.at + i)""")
    kept = (found.withColumn("share", share)
            .withColumn("places", F.when(F.col("b.at") >= 0, places))
            .withColumn("hit", F.when(F.size("phrase") > 0, F.size("places") > 0)
                        .otherwise(F.size(F.array_intersect("tokens", F.col("own"))) >= F.col("need"))))
    phrase = F.col("hit") & (F.size("phrase") > 0)
    per_doc = kept.groupBy("row", "doc_id", "n_words").agg(
        F.collect_set(F.when(phrase, F.struct("label", "places"))).alias("base"),
        F.collect_set(F.when(F.col("hit"), F.col("label"))).alias("labels"),
        F.max(F.when(F.col("hit"), F.col("share"))).alias("score"))
    at = F.flatten(F.col("base.places"))
    return per_doc.select(
        "doc_id", "n_words", F.size(at).cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
        F.concat_ws(",", F.array_sort(F.array_distinct("base.label"))).alias("base_labels"),
        F.concat_ws(",", F.array_sort("labels")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))

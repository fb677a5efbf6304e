"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mask secrets and mix.

Each stage takes (spark, docs, folder of the tables) and returns the documents it keeps, with the
columns of ``documents``; the last one returns their texts, mixed in blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, jaccard, mixing, secret_scan, toxicity
from tidemark.llm.components import stored
from tidemark.llm.jobs import fit_toxicity
from tidemark.sources.tables import source_scan

#: Texts handed to a Python worker at a time. Workers keep the memory of their largest batch, and the stages share an executor.
BATCH_ROWS = 1_000


def _small_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches of the session, as a stage runs only after its function has returned."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    _small_batches(spark)
    return toxicity.drop_toxic(docs, *fit_toxicity(spark, base_dir))


def drop_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80 percent."""
    _small_batches(spark)
    return jaccard.keep_one_of_each(docs, size=5, threshold=jaccard.Fraction(80, 100))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    found = decontaminate.contamination(docs, source_scan(spark, base_dir, "benchmark", ["item_id", "text"]))
    bad = found.where("contaminated").select(F.col("doc_id").alias("bad")).distinct()
    return docs.join(bad, docs.doc_id.eqNullSafe(bad.bad), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    _small_batches(spark)
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The texts of all documents in blocks, mixed to target weights, by shard and slot."""
    _small_batches(spark)
    return mixing.mixed_text(docs)[0]


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_similar),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before has written."""
    docs = source_scan(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs

"""Ready-to-run jobs over the tables of a text corpus: (spark, folder of the tables) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontaminate, jaccard, licenses, mixing, neighbours, packing, page_text, resampling, secret_scan, toxicity, vector_codes, warc,
)
from tidemark.session import work_path
from tidemark.sources.tables import source_scan

#: Ids that are sent to all tasks (some 100 MB), so that texts need not move to find the labelled ones. More are joined by a shuffle.
BROADCAST_IDS = 5_000_000


def contamination_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages of 13 words inside each document, and whether they make it contaminated."""
    return decontaminate.contamination(source_scan(spark, base_dir, "documents", ["doc_id", "text"]),
                                       source_scan(spark, base_dir, "benchmark", ["item_id", "text"]))


def nearest_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = source_scan(spark, base_dir, "embeddings", ["vec_id", "embedding"])
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def page_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of each web page."""
    return page_text.main_text(source_scan(spark, base_dir, "pages"))


def similar_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return jaccard.shingle_components(source_scan(spark, base_dir, "documents", ["doc_id", "text"]))


def source_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write a mix of the sources to target weights and tell what it takes of each document."""
    rows = mixing.mix_sources(source_scan(spark, base_dir, "documents", ["doc_id", "text", "source"]))[1]
    return rows.select("doc_id", "size", "source_size", "target", "taken")


def page_archive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe the record of each page."""
    path = work_path(spark, "warc")
    warc.write_warc(source_scan(spark, base_dir, "pages"), path)
    return warc.page_records(warc.read_warc(spark, path))


def fit_toxicity(spark: SparkSession, base_dir: str) -> tuple[dict[str, float], float]:
    """The toxicity lexicon, learned without the third of the labels that is held out."""
    return toxicity.fit_lexicon(source_scan(spark, base_dir, "documents", ["doc_id", "text"]),
                                source_scan(spark, base_dir, "labels").where(~_held_out()))


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document; ``held_out`` marks those whose labels were never learned from."""
    found = toxicity.toxicity(source_scan(spark, base_dir, "documents", ["doc_id", "text"]), *fit_toxicity(spark, base_dir))
    return found.select("doc_id", _held_out().alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def license_notices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in each document."""
    return licenses.license_notices(source_scan(spark, base_dir, "documents", ["doc_id", "text"]))


def secrets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in each document."""
    return secret_scan.scan_secrets(source_scan(spark, base_dir, "documents", ["doc_id", "text"]))


def resampled_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The half of the documents drawn by their likeness to all those labelled as good."""
    docs = source_scan(spark, base_dir, "documents", ["doc_id", "text"])
    good = source_scan(spark, base_dir, "labels").where("quality = 1").select("doc_id").distinct()
    if good.count() <= BROADCAST_IDS:
        good = F.broadcast(good)
    return resampling.resample(docs, docs.join(good, "doc_id", "left_semi").select("text"))


def vector_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A code of four bytes for each embedding, with the error it makes."""
    return vector_codes.code_report(source_scan(spark, base_dir, "embeddings", ["vec_id", "embedding", "label"]))


def packed_documents_job(spark: SparkSession, base_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Where each document lies in training sequences of 2,048 tokens.

    The vocabulary defaults to ``byte_bpe_50k.tiktoken`` in the folder named by TOKENIZER_DIR.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.packed_pieces(packing.pack(source_scan(spark, base_dir, "documents", ["doc_id", "text"]), ranks_file))

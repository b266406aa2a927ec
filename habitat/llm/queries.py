"""Corpus jobs over a folder of tables, each returning its result for every row."""

from __future__ import annotations

import os
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitat.llm import (
    bpe,
    decontaminate,
    filter_audit,
    html_text,
    jaccard,
    packing,
    quality,
    repeats,
    toxicity,
    warc,
    whitening,
)
from habitat.sources.storage import job_folder
from habitat.sources.tables import table_path


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def _remainder(modulus: int):
    """Fold of a document, from its id written as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus, F.lit(0))


def _vocabulary(name: str, folder: str | None) -> str:
    """A public vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def byte_vocabulary(folder: str | None = None) -> str:
    """The byte-level vocabulary, which keeps every character."""
    return _vocabulary("byte_bpe_50k.json", folder)


def word_vocabulary(folder: str | None = None) -> str:
    """The vocabulary of lower-case words with marked ends."""
    return _vocabulary("word_bpe_49k.json", folder)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of at most 2048 tokens."""
    return packing.pack_documents(_read(spark, folder, "documents"), byte_vocabulary())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles agree to 90 percent or more."""
    return jaccard.similar_groups(_read(spark, folder, "documents"), shingle_words=3, min_percent=90)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = _read(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("bigint"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of a quarter of them."""
    labels = _read(spark, folder, "labels").where(_remainder(4) != 2)
    scored = toxicity.toxicity_scores(_read(spark, folder, "documents").select("doc_id", "text"), labels)
    return _predictions(scored, _remainder(4) == 2, 0.3)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned without the labels of a third of them."""
    labels = _read(spark, folder, "labels").where(_remainder(3) != 1)
    scored = quality.quality_scores(_read(spark, folder, "documents").select("doc_id", "text"), labels)
    return _predictions(scored, _remainder(3) == 1, 0.5)


def _predictions(scored: DataFrame, held_out, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier ones have."""
    return repeats.removal_report(_read(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that occur in ten-word windows of benchmark items."""
    return decontaminate.contamination_report(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from web archives written in this run."""
    return warc.archive_round_trip(_read(spark, folder, "pages"), job_folder(spark, "archives", uuid4().hex))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest whitened components of every usable embedding."""
    vectors = whitening.on_grid(_read(spark, folder, "embeddings"), "embedding", steps=64, offset=1_000_000)
    model = whitening.fit_whitening(vectors, "embedding", components=32)
    error = whitening.identity_error(vectors, "embedding", model)
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    found = vectors.select("vec_id", whitening.whitened(model, "embedding").alias("found"))
    return found.select("vec_id", "found.deviation", F.posexplode("found.components").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "place").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    vocabulary = word_vocabulary()
    encoded = bpe.encode_texts(_read(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    decoded = encoded.select("doc_id", "ids", bpe.decoded(spark, "ids", vocabulary).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove at every step of every order, for each language."""
    return filter_audit.audit_filters(_read(spark, folder, "documents"), _read(spark, folder, "labels"))

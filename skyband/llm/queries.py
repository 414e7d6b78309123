"""Queries over the text and embedding tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyband.llm import (decontamination, filter_audit, html_text, licenses, lines, neighbours, pieces, quality, sharding, simhash,
                         toxicity, warc)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, radius=2)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that stand in earlier text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs, min_words=50)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark passage, with the passage and the words that agree."""
    return decontamination.benchmark_overlaps(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), min_words=13, similarity=0.8)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near equal bytes along a Hilbert curve over text size, language and source."""
    placed = sharding.hilbert_shards(_table(spark, data_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels; the rest are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    train = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    scores = toxicity.score_toxicity(_table(spark, data_dir, "documents"), train)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document and whether resampling towards good text keeps it."""
    sampled = quality.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return sampled.select("doc_id", "log_weight", "sample_key", "kept")


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two best segmentations of every document into pieces, and whether each decodes to exactly its text."""
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    docs = _table(spark, data_dir, "documents").select(F.struct("doc_id", text_hash.alias("text_hash")).alias("doc_id"), "text")
    decoded = pieces.decode(pieces.encode(docs, n_best=2))
    return decoded.select("doc_id.doc_id", "rank", "score", "pieces",
                          F.xxhash64("text").eqNullSafe(F.col("doc_id.text_hash")).alias("exact"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that every document is, and the licences that single lines of it name."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in a WARC archive tells, after writing and reading the archives."""
    return warc.archive_pages(_table(spark, data_dir, "pages"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts, comments and markup."""
    return html_text.extract_main_text(_table(spark, data_dir, "pages"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five clean-up filters remove from the documents of each language, in all orders of application."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))

"""Corpus jobs over the tables of a data folder.

Every function takes ``(spark, data_dir)``, applies one operator with its
production settings to the whole table and returns one row per document,
page, piece or search result.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import html_text, jaccard, language, lexical, mixing, packing, quality, sharding, simhash, topk, toxicity, warc
from cardflow.session import new_run_dir

SHARDS = 24


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(folds: int, id_column: str = "doc_id") -> Column:
    """A row's part of the data, by a checksum of its id, to keep some rows from training."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; the shards' document counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.assign_shards(sized, "doc_id", SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in token sequences."""
    return packing.pack_documents(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is kept from training."""
    docs = table(spark, data_dir, "documents")
    held_out = fold(4) == 2
    model = language.fit_languages(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return topk.top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether it passes the quality rules."""
    return quality.judge_documents(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back, and report every record."""
    pages = table(spark, data_dir, "pages")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = warc.write_archives(pages, new_run_dir(spark, "archives"), date)
    page = lambda column: F.nullif(F.regexp_extract(column, r"^<urn:page:(.*)>$", 1), F.lit("")).cast(pages.schema["page_id"].dataType)
    return warc.read_archives(archives, with_payload=False).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
        "error",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is kept from training."""
    docs = table(spark, data_dir, "documents")
    held_out = fold(5) == 0
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", "predicted")


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word shingles."""
    return jaccard.similar_documents(table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that answer each benchmark item best, to see what a corpus holds of a benchmark."""
    return lexical.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))

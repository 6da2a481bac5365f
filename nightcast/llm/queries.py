"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a full table."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcast.llm import (
    decontamination,
    extraction,
    language,
    neighbours,
    packing,
    pseudonyms,
    quality,
    randomness,
    simhash,
    warc,
)
from nightcast.llm.archive import Archive
from nightcast.llm.tables import (
    is_language_holdout,
    is_quality_holdout,
    read_corpus_table,
    read_training_labels,
)
from nightcast.storage.warehouse import Warehouse

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.nightcast.pseudonyms.secret"

_TRIAL_KEY = "a public key for trial runs only"
_QUERY_SPACING = 20


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th vector, excluding the vector itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.build_index(vectors).search(
        vectors.filter(F.col("vec_id") % _QUERY_SPACING == 0)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it is in the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, read_training_labels(spark, data_dir))
    return quality.score_documents(docs, model).select(
        "doc_id",
        is_quality_holdout().alias("held_out"),
        "score",
        (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the training sequences, with a checksum of its token ids."""
    chunks = packing.tokenize_and_chunk(read_corpus_table(spark, data_dir, "documents"))
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then read the records back and return their metadata."""
    archive = Archive(Warehouse.scratch(spark))
    archive.add(
        warc.build_page_records(
            read_corpus_table(spark, data_dir, "pages"), captured_at=datetime.now(UTC)
        )
    )
    return warc.build_record_index(archive.records()).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability, holding out 20% of documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = is_language_holdout()
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and maximum item coverage."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.build_contamination_report(docs, benchmark)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's extracted main text and its length in characters."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = extraction.extract_main_text(
        pages, extraction.fit_extractor(extraction.bootstrap_labels(pages))
    )
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, using the key from the session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _TRIAL_KEY)
    if key == _TRIAL_KEY:
        logging.getLogger(__name__).warning(
            "%s is not set: anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    docs = read_corpus_table(spark, data_dir, "documents")
    pseudonymized_df = pseudonyms.pseudonymize(docs, key.encode(), pseudonyms.ALL_KINDS)
    return pseudonymized_df.select(
        "doc_id", "text", F.size("pii_spans").cast("long").alias("n_replaced")
    )

"""Queries that run each corpus operator on a full table in a folder and return a compact result."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from kinrisk.llm import language
from kinrisk.llm.embeddings import find_similar_vectors
from kinrisk.llm.extraction import extract_main_text
from kinrisk.llm.licenses import scan_licenses
from kinrisk.llm.minhash import Similarity, find_near_duplicates
from kinrisk.llm.mixing import sample_copy_counts
from kinrisk.llm.packing import pack_documents
from kinrisk.llm.passages import remove_repeated_passages
from kinrisk.llm.privacy import sanitize
from kinrisk.llm.privacy.identifiers import IDENTIFIER_RULES
from kinrisk.llm.quality import clean_lines
from kinrisk.llm.search import build_index, rank_documents
from kinrisk.llm.secrets import scan_secrets
from kinrisk.llm.secrets.patterns import KNOWN_FORMS
from kinrisk.operators.frames import union_by_name
from kinrisk.sources.scratch import materialize
from kinrisk.sources.tables import table_path


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``folder``, such as ``documents``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(folder, table))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the license families detected in each document and the matching paragraphs."""
    scanned = scan_licenses(read_corpus(spark, folder))
    return scanned.select("doc_id", "license", "terms", "licenses", "findings")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity of three-word shingles."""
    return find_near_duplicates(
        read_corpus(spark, folder), Similarity(shingle_words=3, percent=85)
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's identifier counts by kind, their span hash, and all masked spans."""
    return _span_report(sanitize(read_corpus(spark, folder)), IDENTIFIER_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, weighted 5, 2, 1, ..."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    sampled = sample_copy_counts(read_corpus(spark, folder))
    return sampled.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, filter outcome, and the lines that pass."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    outcome_cols = (
        "base_failed",
        "kept",
        "n_removed_lines",
        "lost_share",
        "broken_rules",
    )
    cleaned = clean_lines(read_corpus(spark, folder))
    return cleaned.select("doc_id", *metric_cols, *outcome_cols, "clean_text")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with previously seen passages removed."""
    deduplicated = remove_repeated_passages(read_corpus(spark, folder))
    return deduplicated.select(
        "doc_id", col("clean_text").alias("text"), "n_removed_chars", "removed_spans"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(read_corpus(spark, folder))
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate embeddings per label at cosine similarity 0.98, with link counts."""
    clustered = find_similar_vectors(read_corpus(spark, folder, "embeddings"))
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document and web page.

    Each row has either a ``doc_id`` or a ``page_id``. The text model is trained on the documents'
    labels. Pages also provide a declared language and a host; documents use their source as the host.
    """
    docs = read_corpus(spark, folder)
    pages = extract_main_text(read_corpus(spark, folder, "pages")).select(
        "page_id",
        "text",
        language.url_host(col("url")).alias("host"),
        language.declared_language(col("html")).alias("declared"),
    )
    texts = union_by_name(
        [docs.selectExpr("doc_id", "text", "source AS host"), materialize(pages)]
    )
    model = language.train_language_model(docs)
    scored = texts.withColumn("scores", model.log_likelihoods(col("text"))).drop("text")
    evidence = language.Evidence(host="host", declared="declared", scores="scores")
    identified = language.identify_languages(materialize(scored), model, evidence)
    return identified.select(
        "doc_id", "page_id", "host", "declared", "language", "confidence", "kept"
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    index = build_index(read_corpus(spark, folder))
    return rank_documents(index, read_corpus(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret counts by known format, their span hash, and all spans."""
    return _span_report(scan_secrets(read_corpus(spark, folder)), KNOWN_FORMS)


def _span_report(docs: DataFrame, base_kinds: Collection[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(items, ",")

    return docs.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("clean_text").alias("text"),
    )

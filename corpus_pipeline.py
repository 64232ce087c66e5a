"""Pipeline that turns raw documents into packed training sequences in five checkpointed stages.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, regardless of column names. Each stage processes texts of
any length without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from kinrisk.llm.language import keep_languages, train_language_model
from kinrisk.llm.minhash import Similarity, drop_near_duplicates
from kinrisk.llm.mixing import MixConfig, mix_sources
from kinrisk.llm.packing import pack_documents
from kinrisk.llm.packing.tokens import read_tokenizer_definition
from kinrisk.llm.privacy import DisclosurePolicy, sanitize
from kinrisk.llm.queries import read_corpus
from kinrisk.sources.files import digest
from kinrisk.sources.stages import StageStore

SIMILARITY_CONFIG = Similarity(shingle_words=5, percent=80)
DISCLOSURE_POLICY = DisclosurePolicy()
MIX_CONFIG = MixConfig()
SEQUENCE_TOKENS = 1024


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages labelled in ``sf_dir``.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return keep_languages(docs, train_language_model(read_corpus(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at an 80% similarity threshold on five-word shingles.

    Each cluster keeps a single row of the document with the smallest id. Null and empty texts never
    match another document and are kept.
    """
    return drop_near_duplicates(docs, SIMILARITY_CONFIG)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text that contains PII with its sanitized version.

    Also updates ``n_chars`` if that column exists. All other rows are unchanged, including those
    with null text, and duplicate rows are preserved.
    """
    sanitized = sanitize(
        docs.select(struct("*").alias("row"), "text"), DISCLOSURE_POLICY
    )
    row = col("row")
    clean_text = col("clean_text")
    dtypes = dict(docs.dtypes)
    masked = row.withField("text", clean_text)
    if "n_chars" in dtypes:
        masked = masked.withField("n_chars", length(clean_text).cast(dtypes["n_chars"]))
    output_row = when(size("spans") > 0, masked).otherwise(row)
    return sanitized.select(output_row.alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep their ``doc_id``.

    Null and empty texts are sampled like any other, and a null source is treated as its own source.
    Ties in document length are broken by hash, and duplicate rows are sampled together.
    """
    return mix_sources(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's ids, checksum and sequence position.

    A null or empty text yields only the end token. Each copy of a document has its own ``copy_id``,
    and repeats are packed after the other documents. Ties in chunk length are broken by hash.
    """
    return pack_documents(docs, capacity=SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each to Parquet for the next to read.

    Checkpoints are written to ``output``, by default a new folder under ``spark.checkpoint.dir``.
    A rerun with the same output reuses completed stages, up to the first whose documents, settings
    or tokenizer have changed.
    """
    docs = read_corpus(spark, sf_dir)
    store = StageStore(spark, sf_dir, output)
    settings = _get_stage_settings()
    cumulative_settings = []
    for name, stage in STAGES:
        cumulative_settings.append({name: settings.get(name)})
        build = partial(stage, spark, docs, sf_dir)
        docs = store.checkpoint(
            name, build, ["documents"], {"stages": cumulative_settings}
        )
    return docs


def _get_stage_settings() -> dict[str, Any]:
    return {
        "near_dedup": asdict(SIMILARITY_CONFIG),
        "pii": asdict(DISCLOSURE_POLICY),
        "mixing": repr(MIX_CONFIG),
        "packing": {
            "capacity": SEQUENCE_TOKENS,
            "tokenizer": digest(read_tokenizer_definition()),
        },
    }

"""Naive Bayes language model over hashed byte trigrams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from kinrisk.llm.common.batches import iter_texts, to_list_array

UNKNOWN = "und"
MAX_LANGUAGES = 256
BUCKET_BITS = 16
# Smoothing weight: the expected fraction of out-of-language trigrams in a text.
FOREIGN_SHARE = 0.05

_SPACE_BYTE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE_BYTE for byte in range(256)
)
_TRIGRAM_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios per language and trigram bucket, relative to a uniform background."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @property
    def classes(self) -> tuple[str, ...]:
        """The known languages, followed by the background class for all other languages."""
        return (*self.languages, UNKNOWN)

    def log_likelihoods(self, text: Column) -> Column:
        """Return an array of per-class scores for the full text, empty if it has no letters."""

        def score_document(document: str) -> np.ndarray:
            if not any(map(str.isalpha, document)):
                return np.empty(0)
            buckets = trigram_buckets(document)
            scores = np.zeros(len(self.classes))
            for start in range(0, len(buckets), _TRIGRAM_BATCH_SIZE):
                batch = buckets[start : start + _TRIGRAM_BATCH_SIZE]
                scores[:-1] += self.log_ratios.take(batch, axis=1).sum(axis=1)
            # Trigrams overlap, so each byte has been counted three times.
            return scores / 3

        @arrow_udf("array<double>")
        def log_likelihoods_udf(texts: pa.Array) -> pa.Array:
            return to_list_array(
                [score_document(document) for document in iter_texts(texts)], np.float64
            )

        return log_likelihoods_udf(text)


def trigram_buckets(text: str) -> np.ndarray:
    """Lowercase the text and return the hash bucket of each byte trigram centred inside a word."""
    data = f" {text.lower()} ".encode().translate(_LETTERS_ONLY)
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[
        codes[1:-1] != _SPACE_BYTE
    ]
    return trigrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Train a model from the trigram counts of each ``text`` that has a ``lang`` label.

    Trigrams are counted per partition and then summed. Only the aggregated counts are collected to
    the driver; their size is bounded by the bucket count and :data:`MAX_LANGUAGES`. If there are no
    labelled rows, the model has no languages.
    """
    train_df = labelled.filter(col("lang") != UNKNOWN).select("lang", "text")
    languages = sorted(
        row.lang for row in train_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
        for batch in batches:
            for language, text in zip(
                batch["lang"].to_pylist(), iter_texts(batch["text"])
            ):
                np.add.at(counts_by_language[language], trigram_buckets(text), 1)
        for language, bucket_counts in counts_by_language.items():
            buckets = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "cell": languages.index(language) * len(bucket_counts) + buckets,
                    "n": bucket_counts[buckets],
                }
            )

    cells = (
        train_df.mapInArrow(count_trigrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    counts.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    ratios = (1 - FOREIGN_SHARE) * frequencies * counts.shape[1] + FOREIGN_SHARE
    return LanguageModel(tuple(languages), np.log(ratios).astype(np.float32))

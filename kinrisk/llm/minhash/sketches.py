"""Shingle sets and their MinHash signatures."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from kinrisk.llm.common.batches import iter_texts, to_list_array

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and MinHash settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity between two shingle sets, as a percentage.
        coordinates: Signature length.
        miss_rate: Acceptable false negative rate for a pair with similarity exactly ``percent``.
        seed: Random seed for the hash functions.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.min_collisions < 1
        ):
            raise ValueError(
                "need a word per shingle, and enough coordinates for this percentage"
            )

    @property
    def min_collisions(self) -> int:
        """The match threshold. Each coordinate's collision probability equals the similarity."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)


def shingle_set(text: str, shingle_words: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes. Text shorter than a shingle counts as one.

    The text is processed as bytes, so ``lower`` only affects A-Z and ``split`` only recognizes
    ASCII whitespace.
    """
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, text.encode().lower().split()), np.uint64
    )
    width = min(shingle_words, len(word_hashes))
    hashes = word_hashes[: len(word_hashes) - width + 1]
    for i in range(1, width):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _HASH_MULTIPLIER + word_hashes[
            i : i + len(hashes)
        ]
    hashes = np.sort(hashes.view(np.int64))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def shingles(text: Column, similarity: Similarity) -> Column:
    """Apply :func:`shingle_set` to a text column and return an array column."""

    @arrow_udf("array<bigint>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = [
            shingle_set(doc_text, similarity.shingle_words)
            for doc_text in iter_texts(texts)
        ]
        return to_list_array(sets, np.int64)

    return compute_shingles(text)


def sketch(text: Column, similarity: Similarity) -> Column:
    """Return a struct of the shingle set's ``size``, 128-bit ``digest`` and ``signature``."""
    rng = np.random.default_rng(similarity.seed)
    # Multiplying by an odd number permutes the 64-bit values.
    multipliers = rng.integers(1 << 63, size=(similarity.coordinates, 1)) * 2 + 1

    def compute_signature(hashes: np.ndarray) -> np.ndarray:
        min_hashes = np.full(len(multipliers), np.iinfo(np.int64).max)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * hashes[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes

    @arrow_udf("struct<size: bigint, digest: binary, signature: array<bigint>>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = (
            shingle_set(doc_text, similarity.shingle_words)
            for doc_text in iter_texts(texts)
        )
        sizes, digests, signatures = zip(
            *((len(s), xxh3_128_digest(s), compute_signature(s)) for s in sets)
        )
        columns = (
            pa.array(sizes),
            pa.array(digests),
            to_list_array(signatures, np.int64),
        )
        return pa.StructArray.from_arrays(columns, ["size", "digest", "signature"])

    return compute_sketches(text)

"""Multi-pass sorted LSH: similar vectors share a long hash prefix, so they sort together."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asin,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    posexplode,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from kinrisk.llm.common.batches import to_list_array, to_matrix
from kinrisk.llm.common.components import local_components, min_per_component
from kinrisk.llm.common.tables import materialize_lookup_table, with_position
from kinrisk.llm.embeddings.geometry import compute_centroids, dot
from kinrisk.sources.scratch import materialize

HASH_BITS = 64
# Extra hashes that form a sketch, used to filter candidates before fetching their embeddings.
SKETCH_HASHES = 4
# Hyperplanes split real data unevenly, so narrowing it to one window takes this many extra bits.
SLACK_BITS = 2
WINDOWS_PER_BLOCK = 4


@dataclass(frozen=True)
class Search:
    """Similarity threshold and recall settings for near-duplicate search.

    Attributes:
        min_cosine: Minimum cosine similarity of a near-duplicate pair.
        window: Number of following vectors each vector is compared with in a pass.
        miss_rate: Acceptable probability that no pass finds a pair exactly at ``min_cosine``.
        max_sweeps: Maximum total number of sweeps. Where buckets are too large to meet the miss
            rate, the passes are repeated with new hashes until no more clusters merge.
        exact_crowds: Compare all pairs in buckets that remain oversized, in quadratic time.
        seed: Random seed for the hyperplanes.
    """

    min_cosine: float = 0.98
    window: int = 128
    miss_rate: float = 1e-4
    max_sweeps: int = 12
    exact_crowds: bool = False
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.miss_rate < 1):
            raise ValueError("min_cosine and miss_rate lie between 0 and 1")
        if min(self.window, self.max_sweeps) < 1:
            raise ValueError("window and max_sweeps are positive")

    def n_passes(self, n_vectors: int) -> int:
        """Return the number of passes needed to meet the miss rate when sorting ``n_vectors``.

        A pair is compared if it shares a prefix long enough to narrow uniformly distributed
        vectors to one window.
        """
        if n_vectors <= self.window + 1:
            return 1
        bits = math.log2(n_vectors / self.window) + SLACK_BITS
        collision_prob = (1 - self._flip_chance) ** bits
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))

    def prefix_bits(self, n_passes: int, radius: Column) -> Column:
        """Return the longest hash prefix length that meets the miss rate over ``n_passes``.

        ``radius`` is the distance of the unit vectors from their centroid. The smaller it is, the
        wider the angle between a pair after centering, and the more hash bits differ.
        """
        min_collision_prob = 1 - self.miss_rate ** (1 / n_passes)
        half_chord = math.sqrt((1 - self.min_cosine) / 2)
        flip_prob = (
            2 / math.pi * asin(half_chord / greatest(radius, lit(2 * half_chord)))
        )
        return least(
            lit(HASH_BITS), floor(math.log(min_collision_prob) / log1p(-flip_prob))
        )

    @property
    def max_flips(self) -> int:
        """Hamming distance threshold for sketches, allowing 1% of the miss rate to exceed it."""
        n = SKETCH_HASHES * HASH_BITS
        p = self._flip_chance
        tail_probs = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n, 0, -1)
        )
        return sum(prob > self.miss_rate / 100 for prob in tail_probs)

    @property
    def _flip_chance(self) -> float:
        return math.acos(self.min_cosine) / math.pi


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the float64 cosine similarity matrix of two sets of finite, non-zero vectors."""
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def build_lsh_entries(
    vectors: DataFrame, search: Search, start_pass: int = 0
) -> tuple[DataFrame, int]:
    """Build one entry per vector and ``pass``, with its ``hash``, ``sketch`` and bucket (``run``).

    The hyperplanes go through each label's centroid, so they split it evenly even if all its
    vectors share a direction. A bucket holds the vectors with the same label, dimension and hash
    prefix in a pass. If every bucket fits in a window, the miss rate holds for any distribution.

    The new passes follow ``start_pass`` earlier ones. Returns the entries and the total pass count.
    """
    group_cols = "label", "length"
    with_length = vectors.withColumn("length", size("embedding"))
    centroids = materialize_lookup_table(compute_centroids(with_length, *group_cols))
    (max_group_size,) = centroids.agg(F.max("n_vectors")).first()
    passes = range(start_pass, start_pass + search.n_passes(max_group_size or 0))

    radius = sqrt(greatest(lit(0.0), 1 - dot(col("centre"), col("centre"))))
    bits = search.prefix_bits(passes.stop, radius).cast("int")
    hashed = with_length.join(
        centroids.withColumn("bits", bits), list(group_cols)
    ).select(
        "key",
        *group_cols,
        "bits",
        _hyperplane_hashes(passes, search.seed).alias("hashes"),
    )
    entries = materialize(hashed).select(
        *("key", *group_cols, "bits"),
        F.slice("hashes", 1, SKETCH_HASHES).alias("sketch"),
        posexplode(F.slice("hashes", SKETCH_HASHES + 1, len(passes))).alias(
            "pass", "hash"
        ),
    )
    prefix = expr(f"IF(bits > 0, shiftright(hash, {HASH_BITS} - bits), 0)")
    return (
        entries.withColumn("run", xxhash64(*group_cols, "pass", prefix)).drop("bits"),
        passes.stop,
    )


def find_oversized_bucket_entries(
    entries: DataFrame, search: Search
) -> DataFrame | None:
    """Return the entries in buckets larger than a window, or ``None`` if there are none."""
    oversized = entries.groupBy("run").count().filter(col("count") > search.window + 1)
    oversized_ids = materialize_lookup_table(oversized.select("run"))
    return None if oversized_ids.isEmpty() else entries.join(oversized_ids, "run")


def find_window_edges(
    entries: DataFrame, vectors: DataFrame, search: Search
) -> DataFrame:
    """Return edges with the same connected components as the verified pairs from all passes.

    The sort shuffles only hashes, not embeddings. Sorted entries are split into blocks that overlap
    by one window. Each block compares sketches first and fetches an embedding only if the vector
    has a candidate match in its window. It then verifies candidates by cosine similarity and
    emits at most one edge per vector.

    Args:
        entries: Entries from :func:`build_lsh_entries`.
        vectors: Materialized distinct vectors: ``key``, ``vec_id``, ``label``, ``embedding``.
        search: Near-duplicate search settings.
    """
    max_hamming = search.max_flips
    sort_cols = "pass", "label", "length", "hash", "key"
    sorted_entries = with_position(entries.drop("run"), *sort_cols).drop("hash")

    def in_window(block: pa.Table) -> np.ndarray:
        positions = block["position"].to_numpy()
        distances = np.abs(positions[:, None] - positions)
        return (distances > 0) & (distances <= search.window)

    def find_candidates(block: pa.Table) -> pa.Table:
        signs = (
            np.unpackbits(to_matrix(block["sketch"]).view(np.uint8), axis=1)
            * np.float32(2)
            - 1
        )
        hamming = (signs.shape[1] - signs @ signs.T) / 2
        candidates = block.filter(
            ((hamming <= max_hamming) & in_window(block)).any(axis=1)
        )
        start = np.full(len(candidates), block["position"].to_numpy().min())
        return pa.table(
            {
                "start": start,
                "position": candidates["position"],
                "key": candidates["key"],
            }
        )

    def verify_candidates(block: pa.Table) -> pa.Table:
        ids = block["vec_id"].to_numpy()
        values = to_matrix(block["embedding"])
        is_match = (
            pairwise_cosine_similarity(values, values) >= search.min_cosine
        ) & in_window(block)
        labels = local_components(
            len(ids), lambda row, others: others[is_match[row, others]]
        )
        return pa.table({"vec_id": ids, "root": min_per_component(ids, labels)})

    block_size = WINDOWS_PER_BLOCK * search.window
    position = col("position")
    block_ids = sequence(
        floor((position - search.window) / block_size), floor(position / block_size)
    )
    block_entries = sorted_entries.withColumn("block", explode(block_ids)).filter(
        "block >= 0"
    )
    by_block = block_entries.groupBy("pass", "label", "length", "block")
    candidates = by_block.applyInArrow(
        find_candidates, "start long, position long, key long"
    )
    with_embeddings = candidates.join(
        vectors.select("key", "vec_id", "embedding"), "key"
    )
    return with_embeddings.groupBy("start").applyInArrow(
        verify_candidates, "vec_id long, root long"
    )


def _hyperplane_hashes(passes: range, seed: int) -> Column:
    """Compute hashes whose bits record which side of each random hyperplane a vector lies on.

    Sketch hashes come first. They estimate angles, so their hyperplanes go through the origin.
    """
    hash_ids = [*range(SKETCH_HASHES), *(SKETCH_HASHES + pass_id for pass_id in passes)]

    @arrow_udf("array<bigint>")
    def hash_embeddings(embeddings: pa.Array, centroids: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        hashes = np.empty((len(embeddings), len(hash_ids)), np.int64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            values = _rescale_vectors(to_matrix(embeddings.take(rows)))
            normalized = values / np.linalg.norm(values, axis=1, keepdims=True)
            centered = normalized - to_matrix(centroids.take(rows))
            for i, hash_id in enumerate(hash_ids):
                normals = np.random.default_rng([seed, hash_id]).standard_normal(
                    (length, HASH_BITS)
                )
                sign_bits = (
                    normalized if i < SKETCH_HASHES else centered
                ) @ normals > 0
                hashes[rows, i] = np.packbits(sign_bits, axis=1).view(">i8")[:, 0]
        return to_list_array(list(hashes), np.int64)

    return hash_embeddings("embedding", "centre")


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale to doubles near 1 by an exact power of two, so squares don't overflow or underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)

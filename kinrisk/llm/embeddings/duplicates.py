"""Cluster near-duplicate vectors and count each vector's edges in the similarity graph."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from kinrisk.llm.common.batches import to_matrix
from kinrisk.llm.common.components import connected_components
from kinrisk.llm.common.tables import left_join_lookup, materialize_lookup_table
from kinrisk.llm.common.tiles import group_into_tiles
from kinrisk.llm.embeddings.crowds import unite_crowds
from kinrisk.llm.embeddings.geometry import (
    compute_centroids,
    normalized_embedding,
    dot,
    l2_normalize,
)
from kinrisk.llm.embeddings.passes import (
    WINDOWS_PER_BLOCK,
    Search,
    pairwise_cosine_similarity,
    find_oversized_bucket_entries,
    build_lsh_entries,
    find_window_edges,
)
from kinrisk.sources.scratch import materialize, scratch_scope
from kinrisk.sources.tables import literal_table


def find_similar_vectors(embeddings: DataFrame, search: Search = Search()) -> DataFrame:
    """Cluster the vectors of each ``label`` into connected components by cosine similarity.

    Identical vectors are deduplicated first. Each LSH pass sorts the rest by a random hash and
    compares them within a sliding window, and the matches from all passes are merged into clusters.
    Further passes process only the vectors in buckets that exceed the window size. A large cluster
    does not fit in a window, so the edges within each cluster are then counted exactly.

    Adds ``n_links``, ``component_id`` (the smallest ``vec_id`` in the cluster) and ``kept``.

    A row has no matches if its id or label is null, or if its ``embedding`` is null, empty, all
    zeros, or contains a null or non-finite value. Vectors of different dimensions never match. The
    similarity threshold is inclusive. Duplicate rows match each other and share a cluster. Empty
    input returns an empty result.
    """
    hash_keys = {
        "key": xxhash64("label", "embedding"),
        "check": F.hash("label", "embedding"),
    }
    grouped = embeddings.filter(_is_valid_vector()).groupBy("label", "embedding")
    deduplicated = grouped.agg(
        F.min("vec_id").cast("long").alias("vec_id"), count("*").alias("copies")
    )
    vectors = materialize(deduplicated.withColumns(hash_keys))

    clusters = _find_duplicate_clusters(vectors, search).toDF("vec_id", "group")
    assignments = clusters.unionByName(
        clusters.selectExpr("group AS vec_id", "group").distinct()
    )
    clustered = vectors.join(materialize_lookup_table(assignments), "vec_id", "left")
    members = clustered.filter("group IS NOT NULL").select(
        "group", "key", "copies", "embedding"
    )
    results = clustered.join(_count_links(members, search), "key", "left").select(
        *hash_keys,
        (coalesce("reached", "copies") - 1).alias("n_links"),
        coalesce("group", "vec_id").alias("component_id"),
    )
    join_keys = {
        name: when(_is_valid_vector(), value) for name, value in hash_keys.items()
    }
    joined = left_join_lookup(
        embeddings, materialize_lookup_table(results.filter("n_links > 0")), join_keys
    )
    component_id = coalesce("component_id", "vec_id")
    return joined.withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("vec_id")),
        }
    )


def _find_duplicate_clusters(vectors: DataFrame, search: Search) -> DataFrame:
    """Return the connected components of the edges found by repeated sliding-window sweeps.

    A cluster of ``n`` vectors has ``n - 1`` rows, so an unchanged row count means nothing merged.
    """
    clusters = literal_table(vectors.sparkSession, [], "node long, component_id long")
    remaining, n_passes = vectors, 0
    for sweep in range(1, search.max_sweeps + 1):
        with scratch_scope() as retain:
            entries, n_passes = build_lsh_entries(remaining, search, n_passes)
            merged = connected_components(
                find_window_edges(entries, remaining, search).union(clusters)
            )
            oversized_entries = find_oversized_bucket_entries(entries, search)
            converged = sweep > 1 and merged.count() == clusters.count()
            if oversized_entries is None or converged or sweep == search.max_sweeps:
                if oversized_entries is not None and search.exact_crowds:
                    merged = unite_crowds(merged, oversized_entries, vectors, search)
                return retain(merged)
            clusters, remaining = retain(merged), retain(
                remaining.join(oversized_entries, "key", "left_semi")
            )


def _is_valid_vector() -> Column:
    all_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    any_nonzero = exists("embedding", lambda x: x != 0)
    return isnotnull("vec_id") & isnotnull("label") & all_finite & any_nonzero


def _count_links(members: DataFrame, search: Search) -> DataFrame:
    """Count the rows that each ``key`` matches in its cluster, including its own, as ``reached``.

    Core vectors lie within half the threshold angle of the centroid, so they always match each
    other and only need counting. Only non-core vectors are compared with the cluster, in tiles.
    """

    def count_tile_matches(tile: pa.Table) -> pa.Table:
        probes = tile.filter(tile["probing"])
        targets = tile.filter(tile["target"])
        if not (len(probes) and len(targets)):
            return pa.table(
                {"key": np.empty(0, np.int64), "reached": np.empty(0, np.int64)}
            )
        probe_keys = probes["key"].to_numpy()
        target_keys = targets["key"].to_numpy()
        similarity = pairwise_cosine_similarity(
            to_matrix(probes["embedding"]), to_matrix(targets["embedding"])
        )
        matches = similarity >= search.min_cosine
        is_core = targets["core"].to_numpy()
        counts = (
            matches @ targets["copies"].to_numpy(),
            probes["copies"].to_numpy() @ matches[:, is_core],
        )
        return pa.table(
            {
                "key": np.append(probe_keys, target_keys[is_core]),
                "reached": np.append(*counts),
            }
        )

    flagged = materialize(_with_core_flag(members, search.min_cosine))
    core = flagged.filter("core")
    core_sizes = materialize_lookup_table(
        core.groupBy("group").agg(F.sum("copies").alias("reached"))
    )
    row_weight = lit(1 / (WINDOWS_PER_BLOCK * search.window))
    tile_counts = group_into_tiles(
        flagged, "key", ~col("core"), row_weight
    ).applyInArrow(count_tile_matches, "key long, reached long")
    partial_counts = (
        core.join(core_sizes, "group").select("key", "reached").unionByName(tile_counts)
    )
    return partial_counts.groupBy("key").agg(F.sum("reached").alias("reached"))


def _with_core_flag(members: DataFrame, min_cosine: float) -> DataFrame:
    unit_centroids = compute_centroids(members, "group").select(
        "group", l2_normalize(col("centre")).alias("axis")
    )
    # The margin ensures that pairs sensitive to floating-point rounding are compared exactly.
    is_core = (
        dot(normalized_embedding(), col("axis"))
        >= math.sqrt((1 + min_cosine) / 2) + 1e-9
    )
    with_centroids = members.join(materialize_lookup_table(unit_centroids), "group")
    return with_centroids.withColumn("core", coalesce(is_core, lit(False))).drop("axis")

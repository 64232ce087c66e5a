"""Exact comparison within LSH buckets (shared hash prefixes) that exceed the window size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, xxhash64

from kinrisk.llm.common.batches import to_matrix
from kinrisk.llm.common.components import connected_components
from kinrisk.llm.common.tables import materialize_lookup_table
from kinrisk.llm.common.tiles import group_into_tiles
from kinrisk.llm.embeddings.passes import Search, pairwise_cosine_similarity
from kinrisk.sources.scratch import materialize

WINDOWS_PER_TILE = 16


def unite_crowds(
    clusters: DataFrame,
    oversized_entries: DataFrame,
    vectors: DataFrame,
    search: Search,
) -> DataFrame:
    """Merge ``clusters`` connected by an edge within a bucket that exceeds the window size.

    This is opt-in because it takes quadratic time when many vectors are similar but not connected.
    A bucket's largest cluster is not compared with itself, so one dominant cluster stays linear.

    Args:
        clusters: The connected components of the edges found so far.
        oversized_entries: The LSH entries in oversized buckets.
        vectors: A materialized DataFrame of distinct vectors: ``key``, ``vec_id``, ``embedding``.
        search: The search settings, including the similarity threshold for an edge.
    """

    def find_cluster_edges(tile: pa.Table) -> pa.Table:
        embeddings = to_matrix(tile["embedding"])
        root_ids, labels = np.unique(tile["root"].to_numpy(), return_inverse=True)
        probes, targets = (
            np.flatnonzero(tile[role].to_numpy()) for role in ("probing", "target")
        )
        matches = (
            pairwise_cosine_similarity(embeddings[probes], embeddings[targets])
            >= search.min_cosine
        )
        matches &= labels[probes, None] != labels[targets]
        parents = np.arange(len(root_ids))
        for row in np.flatnonzero(matches.any(axis=1)):
            to_merge = parents[labels[np.append(targets[matches[row]], probes[row])]]
            parents[np.isin(parents, to_merge, kind="table")] = to_merge.min()
        changed = root_ids != root_ids[parents]
        return pa.table(
            {"node": root_ids[changed], "component_id": root_ids[parents[changed]]}
        )

    clustered = vectors.join(clusters.toDF("vec_id", "root"), "vec_id", "left")
    roots = clustered.select("key", coalesce("root", "vec_id").alias("root"))
    groups = _choose_comparison_groups(oversized_entries.join(roots, "key"))
    members = materialize(groups.join(vectors.select("key", "embedding"), "key"))
    row_weight = lit(1 / (WINDOWS_PER_TILE * search.window))
    tiles = group_into_tiles(members, "key", col("outsider"), row_weight)
    edges = materialize(
        tiles.applyInArrow(find_cluster_edges, "node long, component_id long")
    )
    return (
        clusters
        if edges.isEmpty()
        else connected_components(edges.unionByName(clusters))
    )


def _choose_comparison_groups(entries: DataFrame) -> DataFrame:
    """Assign vectors to comparison groups, setting ``outsider`` if not in the largest cluster.

    Buckets from different passes can contain the same pairs. When it is cheaper, all of a label's
    vectors in oversized buckets are pooled into one group, so cost does not grow with the passes.
    """
    pool = xxhash64("label", "length")
    group = explode(array("run", pool)).alias("group")
    candidates = materialize(
        entries.select("key", "root", pool.alias("pool"), group).distinct()
    )
    cluster_sizes = candidates.groupBy("pool", "group", "root").count()
    size = F.sum("count").cast("double")
    largest_cluster = F.max(struct("count", "root"))["root"]
    n_pairs = size * (size - F.max("count"))
    groups = cluster_sizes.groupBy("pool", "group").agg(
        largest_cluster.alias("main"), n_pairs.alias("pairs")
    )
    groups = groups.withColumn("pooled", col("group") == col("pool"))
    costs = groups.groupBy("pool", "pooled").agg(F.sum("pairs").alias("pairs"))
    use_pool = F.min(struct("pairs", "pooled"))["pooled"].alias("pooled")
    selected = groups.join(
        costs.groupBy("pool").agg(use_pool), ["pool", "pooled"]
    ).filter("pairs > 0")
    members = candidates.join(
        materialize_lookup_table(selected.select("group", "main")), "group"
    )
    return members.selectExpr("group", "key", "root", "root != main AS outsider")

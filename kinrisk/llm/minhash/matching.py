"""Candidate matching within groups: signature filtering, then exact Jaccard verification."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from kinrisk.llm.common.batches import iter_texts, to_matrix
from kinrisk.llm.common.components import local_components, min_per_component
from kinrisk.llm.common.tables import broadcast_if_small
from kinrisk.llm.common.tiles import group_into_tiles
from kinrisk.llm.minhash.sketches import Similarity, shingle_set
from kinrisk.sources.scratch import materialize

BLOCK_BYTES = 4 << 20


def group_by_signature_matches(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Split small groups into components connected by pairs that meet the match threshold.

    Signatures are compared instead of reading the skipped posting lists, and only for rows that
    the prefix filter grouped together. Returns ``group`` and ``key`` for rows that have a match.
    """
    threshold = similarity.min_collisions
    percent = similarity.percent

    def match_signatures(group: pa.Table) -> pa.Table:
        keys = group["key"].to_numpy()
        sizes = group["size"].to_numpy()
        signatures = to_matrix(group["signature"])

        def find_neighbors(row: int, others: np.ndarray) -> np.ndarray:
            max_overlap = np.minimum(sizes[row], sizes[others])
            others = others[
                _meets_jaccard_threshold(
                    max_overlap, sizes[row] + sizes[others], percent
                )
            ]
            return others[
                (signatures[others] == signatures[row]).sum(axis=1) >= threshold
            ]

        labels = local_components(len(keys), find_neighbors)
        matched = np.bincount(labels)[labels] > 1
        return pa.table(
            {"group": min_per_component(keys, labels)[matched], "key": keys[matched]}
        )

    return members.groupBy("group").applyInArrow(
        match_signatures, "group long, key long"
    )


def find_verified_edges(
    members: DataFrame, similarity: Similarity, block_rows: int
) -> DataFrame:
    """Return edges, verified on full shingle sets, that preserve each group's true connectivity.

    Each block of a group is first compared internally and against the group's leader. Members
    connected to the leader share a component, so a group of near duplicates resolves in linear
    time. Only unresolved members are then compared against every block.

    Args:
        members: Materialized ``group``, ``key``, ``doc_id``, ``text`` and ``n_bytes`` (text size).
        similarity: Near-duplicate matching settings.
        block_rows: Number of rows per block. Blocks with long texts hold fewer rows.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        sets = [
            shingle_set(text, similarity.shingle_words)
            for text in iter_texts(tile["text"])
        ]
        labels = _exact_components(sets, similarity.percent)
        connected_to_probe = np.isin(labels, labels[tile["probing"].to_numpy()])
        result = {
            "root": min_per_component(tile["doc_id"].to_numpy(), labels),
            "settled": connected_to_probe | (tile["n_blocks"].to_numpy() == 1),
        }
        return pa.table(
            {**{name: tile[name] for name in ("group", "key", "doc_id")}, **result}
        )

    def compare_blocks(df: DataFrame, is_probe: Column) -> DataFrame:
        load = greatest(
            lit(1 / block_rows), least(col("n_bytes") / BLOCK_BYTES, lit(1))
        )
        schema = "group long, key long, doc_id long, root long, settled boolean"
        return group_into_tiles(df, "key", is_probe, load).applyInArrow(
            verify_tile, schema
        )

    edges = materialize(compare_blocks(members, col("key") == col("group")))
    unresolved = edges.filter("NOT settled").select("group", "key", "settled")
    if not unresolved.isEmpty():
        flagged = members.join(broadcast_if_small(unresolved), ["group", "key"], "left")
        edges = edges.unionByName(compare_blocks(flagged, col("settled").isNotNull()))
    return edges.select("doc_id", "root")


def _exact_components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    sizes = np.array([len(hashes) for hashes in sets])
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # Only shingles that occur in at least two sets can contribute to an intersection.
    shared = [ids[counts[ids] > 1] for ids in np.split(codes, np.cumsum(sizes)[:-1])]
    n_shared = np.array([len(ids) for ids in shared])
    present = np.zeros(len(counts), bool)

    def find_neighbors(row: int, others: np.ndarray) -> np.ndarray:
        max_overlap = np.minimum(n_shared[row], n_shared[others])
        others = others[
            _meets_jaccard_threshold(max_overlap, sizes[row] + sizes[others], percent)
        ]
        present[shared[row]] = True
        overlap = np.array(
            [np.count_nonzero(present[shared[other]]) for other in others]
        )
        present[shared[row]] = False
        return others[
            _meets_jaccard_threshold(overlap, sizes[row] + sizes[others], percent)
        ]

    return local_components(len(sets), find_neighbors)


def _meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * overlap >= percent * (size_sum - overlap)

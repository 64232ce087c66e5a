"""Clustering and removal of near-duplicate documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    octet_length,
    row_number,
    struct,
    transform,
    xxhash64,
)

from kinrisk.llm.common.components import connected_components
from kinrisk.llm.common.tables import (
    broadcast_if_small,
    materialize_lookup_table,
    unique_column_name,
)
from kinrisk.llm.minhash.matching import group_by_signature_matches, find_verified_edges
from kinrisk.llm.minhash.postings import group_by_token_overlap
from kinrisk.llm.minhash.sketches import Similarity, shingles, sketch
from kinrisk.operators.membership import anti_join_ids, semi_join_ids
from kinrisk.sources.scratch import materialize

BLOCK_ROWS = 256


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Cluster documents into connected components by the Jaccard similarity of their shingles.

    1. Deduplicate documents with identical shingle sets.
    2. Index each document by every (coordinate, value) pair in its signature.
    3. Merge the prefix posting lists and skip the longest lists.
    4. Count collisions and keep the pairs that meet the match threshold.
    5. Fetch the candidates' texts and verify the edges against the full shingle sets.

    Groups too large for one task skip step 4. They are pruned losslessly and verified in tiles.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in
    the component) and ``kept``. Other input columns are ignored.

    Null or blank texts have no shingles or edges. Texts are never truncated, and the similarity
    threshold is inclusive. Rows with a null ID have no component and are kept. Rows that share an
    ID are treated as one document with the edges of all their texts. Empty input produces an
    empty result.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        similarity: Near-duplicate matching settings.
        block_rows: Approximate maximum documents per block. A task compares one block with another.
    """
    key = xxhash64("doc_id", "text").alias("key")
    keyed_docs = docs.select(col("doc_id").cast("long"), key, "text")
    with_sketch = keyed_docs.withColumn("sketch", sketch(col("text"), similarity))
    sketches = materialize(with_sketch.select("doc_id", "key", "sketch.*"))

    first_doc = F.min(struct("doc_id", "key", "size", "signature")).alias("first")
    by_digest = sketches.filter("doc_id IS NOT NULL AND size > 0").groupBy("digest")
    unique_sketches = materialize(
        by_digest.agg(first_doc, count("*").alias("n")).select("digest", "n", "first.*")
    )
    canonical_ids = broadcast_if_small(
        unique_sketches.filter("n > 1").selectExpr("digest", "doc_id AS root")
    )
    exact_edges = sketches.join(canonical_ids, "digest").select("doc_id", "root")

    candidates = _find_candidate_groups(
        keyed_docs, unique_sketches, similarity, block_rows
    )
    edges = find_verified_edges(candidates, similarity, block_rows)
    components = connected_components(edges.unionByName(exact_edges)).toDF(
        "doc_id", "component_id"
    )
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        isnull("component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` keeps, with all columns.

    If several rows share a kept ID, only the row whose text sorts first is retained.
    """
    id_counts = find_near_duplicates(docs, similarity).groupBy("doc_id", "kept").count()
    flagged_ids = materialize(id_counts.filter("NOT kept OR count > 1"))
    doc_id = col("doc_id")
    repeated_docs = semi_join_ids(
        docs, doc_id, materialize(flagged_ids.filter("kept").select(doc_id))
    )
    rank_col = unique_column_name(docs, "turn")
    window = Window.partitionBy("doc_id").orderBy("text")
    ranked = repeated_docs.withColumn(rank_col, row_number().over(window))
    unique_docs = anti_join_ids(docs, doc_id, flagged_ids.select(doc_id))
    return unique_docs.unionByName(ranked.filter(col(rank_col) == 1).drop(rank_col))


def _find_candidate_groups(
    docs: DataFrame, sketches: DataFrame, similarity: Similarity, block_rows: int
) -> DataFrame:
    """Return candidate groups, with document texts, such that every edge lies within a group."""
    tokens = transform(
        "signature", lambda value, coordinate: xxhash64(coordinate, value)
    )
    groups = group_by_token_overlap(sketches, tokens, lit(similarity.min_collisions))
    stats = groups.groupBy("group").agg(
        count("*").alias("n"), F.min("size").alias("smallest")
    )
    oversized_groups = materialize_lookup_table(stats.filter(col("n") > block_rows))

    small_groups = materialize_lookup_table(
        groups.join(oversized_groups, "group", "left_anti")
    )
    matched = group_by_signature_matches(
        sketches.select("key", "signature").join(small_groups, "key"), similarity
    )
    members = materialize(matched.distinct())
    oversized_members = groups.join(oversized_groups, "group")
    to_refine = oversized_members.groupBy("key", "size").agg(
        F.min("smallest").alias("smallest")
    )
    candidate_keys = materialize(members.select("key").union(to_refine.select("key")))
    texts = materialize(semi_join_ids(docs, col("key"), candidate_keys).distinct())
    if not oversized_groups.isEmpty():
        refined = _refine_oversized_groups(
            texts.join(to_refine, "key"), similarity
        ).drop("size")
        members = materialize(members.unionByName(refined).distinct())
    candidates = texts.join(broadcast_if_small(members), "key")
    return candidates.withColumn("n_bytes", octet_length("text"))


def _refine_oversized_groups(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Regroup members of oversized groups by indexing their shingles instead of their signatures.

    The signature match threshold must allow for sampling error, so many loose variants of one
    template can all become candidates. The overlap bound for a true edge is exact and much tighter,
    so it prunes nearly all unmatched variants before any pairwise comparison.
    """
    size, percent = col("size"), similarity.percent
    min_match_size = greatest("smallest", ceil(size * percent / 100))
    min_overlap = (
        ceil((size + min_match_size) * percent / (100 + percent))
        .cast("int")
        .alias("needed")
    )
    sets = members.select(
        "key", "size", min_overlap, shingles(col("text"), similarity).alias("set")
    )
    return group_by_token_overlap(materialize(sets), col("set"), col("needed"))

"""Inverted index and prefix filter for selecting which posting lists to merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)

from kinrisk.sources.scratch import materialize


def group_by_token_overlap(
    df: DataFrame, tokens: Column, min_overlap: Column
) -> DataFrame:
    """Group rows so that every pair meeting both rows' ``min_overlap`` shares at least one group.

    Each row is indexed by its distinct ``tokens``, and its posting lists are sorted shortest first.
    A match cannot reach ``min_overlap`` collisions in the ``min_overlap - 1`` longest lists alone,
    so those lists, which hold the shared boilerplate, are skipped. The rest form the prefix.

    Each prefix list is then merged into the ``group`` of its leader, the member with the highest
    centrality based on total collisions. This collapses the many posting lists of a duplicate
    cluster into a few groups without materializing any pairs.

    Args:
        df: DataFrame with a unique ``key`` and the ``size`` of each row's set.
        tokens: Array column of 64-bit tokens.
        min_overlap: Minimum number of tokens that a match must share with the row.

    Returns:
        A materialized DataFrame of ``group``, ``key`` and ``size``. ``group`` is the leader's key.
    """
    postings = df.select(
        "key", "size", min_overlap.alias("needed"), explode(tokens).alias("token")
    )
    token_counts = (
        postings.groupBy("token").agg(count("*").alias("length")).filter("length > 1")
    )
    # Posting lists outnumber documents, so never broadcast them. Joining against materialized
    # tables lets adaptive query execution (AQE) split partitions skewed by a hot token.
    ranked = (
        postings.join(materialize(token_counts), "token")
        .groupBy("key", "size", "needed")
        .agg(
            sort_array(collect_list(struct("length", "token")))["token"].alias(
                "shared"
            ),
            (F.sum("length") / col("needed")).alias("centrality"),
        )
    )
    prefix = F.slice("shared", 1, greatest(size("shared") - col("needed") + 1, lit(0)))
    prefix_postings = materialize(
        ranked.select("key", "size", "centrality", explode(prefix).alias("token"))
    )
    leader = F.max(struct("centrality", "key"))["key"].alias("group")
    token_groups = (
        prefix_postings.groupBy("token")
        .agg(leader, count("*").alias("length"))
        .filter("length > 1")
    )
    members = prefix_postings.join(materialize(token_groups), "token").select(
        "group", "key", "size"
    )
    return materialize(members.distinct())

"""Build a trie by recursively halving its height, as in the van Emde Boas layout.

A *segment* is a run of consecutive turns attached to a node whose id is already known. Each step
splits all segments at half the height and assigns ids to the prefixes that end there, the *split
nodes*. This leaves two subproblems of half the height: the upper trie, in which identical halves
are deduplicated, and the subtrees below the split nodes. Both consist of segments, so they are
processed together in one DataFrame. The number of steps is logarithmic in the length of the
longest conversation, and a conversation's turns are never collected into one row or group.

A segment has these columns:

- ``conv_id`` and ``n_convs``: the minimum id and the count of the conversations that share it;
- ``start`` and ``end``: the depth range ``(start, end]`` of its nodes that have no id yet;
- ``tops``: the root and the split nodes whose subproblems contain it. The last is its parent;
- ``bottom``: the node that follows it, which already has an id; null where a conversation ends.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    bit_xor,
    col,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    isnull,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    try_element_at,
    xxhash64,
)

from kinrisk.llm.common.tables import broadcast_if_small
from kinrisk.llm.trie.turns import HASH_BYTES, hash_content
from kinrisk.operators.frames import union_by_name
from kinrisk.sources.scratch import materialize, scratch_scope

ROOT_ID = bytes(HASH_BYTES)
_TOTAL_COLUMNS = ("n_leaves", "saved_bytes")


class PrefixTrie(NamedTuple):
    """A trie of the distinct prefixes in a set of conversations.

    Attributes:
        nodes: One row per prefix: its ``node`` id, ``parent`` and ``depth``, the ``symbol`` and
            ``n_bytes`` of its last turn, the count ``n_convs`` and minimum ``conv_id`` of the
            conversations that start with it, and ``n_children``. Two totals cover the node's
            subtree, including itself: ``n_leaves``, and ``saved_bytes``, the amount of text that
            need not be stored or encoded again if each prefix is processed once.
        ends: The terminal ``node`` of each ``conv_id``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> PrefixTrie:
    """Build the prefix trie from ``turns``, the output of :func:`number_turns`.

    ``conv_ids`` may list additional conversations. Those without turns end at the root, which has
    depth 0 and no parent or symbol. Identical conversations share all nodes and are represented by
    their minimum id. If there are no conversations, the trie has no nodes, not even a root.
    """
    extra_convs = (
        []
        if conv_ids is None
        else [conv_ids.selectExpr("conv_id", "0L AS depth").dropna()]
    )
    with scratch_scope() as persist_result:
        with scratch_scope() as persist_edges:
            max_depths = (
                union_by_name([turns, *extra_convs])
                .groupBy("conv_id")
                .agg(F.max("depth").alias("end"))
            )
            lengths = materialize(max_depths)
            height = 1 << (lengths.agg(F.max("end")).first()[0] or 0).bit_length()
            upper_halves = materialize(
                _build_upper_halves(turns, broadcast_if_small(lengths))
            )
            edges = persist_edges(
                _split_segments(_build_initial_segments(lengths), upper_halves, height)
            )
        nodes = _propagate_subtree_totals(materialize(_nodes(edges)), height).drop(
            "tops"
        )
        terminal_nodes = edges.filter("bottom IS NULL").select(
            "conv_id", _top_node_id().alias("node")
        )
        return PrefixTrie(persist_result(nodes), persist_result(terminal_nodes))


def _top_node_id() -> Column:
    return try_element_at("tops", lit(-1))


def _build_initial_segments(lengths: DataFrame) -> DataFrame:
    return lengths.withColumns(
        {
            "n_convs": lit(1).cast("long"),
            "start": lit(0).cast("long"),
            "tops": array(lit(ROOT_ID)),
            "bottom": lit(None).cast(
                "struct<node: binary, symbol: binary, n_bytes: int>"
            ),
        }
    )


def _build_upper_halves(turns: DataFrame, lengths: DataFrame) -> DataFrame:
    """Add ``content``, a hash of the upper half-segment that ends at each turn.

    Each depth is a split point in exactly one step, where the half's length equals the depth's
    lowest set bit. The hash XORs (depth, symbol) hashes, so it is independent of row order.
    """
    steps = sequence(lit(0), length(F.bin("end")) - 1)
    exploded_turns = (
        turns.join(lengths, "conv_id")
        .withColumn("step", explode(steps))
        .filter("getbit(depth - 1, step) = 0")
        .withColumn("cut", expr("shiftleft(shiftright(depth - 1, step) + 1, step)"))
        .filter("cut <= end")
    )
    xor_hashes = (bit_xor(xxhash64(lit(seed), "depth", "symbol")) for seed in range(2))
    content_hashes = exploded_turns.groupBy("conv_id", "cut").agg(
        concat_ws(" ", *xor_hashes).alias("content")
    )
    return turns.join(
        content_hashes.withColumnRenamed("cut", "depth"), ["conv_id", "depth"]
    )


def _split_segments(
    segments: DataFrame, upper_halves: DataFrame, height: int
) -> DataFrame:
    """Recursively split segments until each is a single edge or the end of a conversation.

    Each input segment must have fewer than ``height`` nodes without an id.
    """
    if height == 1:
        return segments
    half_height = height // 2
    split_depth = col("start") + half_height
    long_segments = segments.filter(split_depth <= col("end")).withColumn(
        "depth", split_depth
    )
    short_segments = segments.filter(isnull("bottom") & (split_depth > col("end")))

    node_id = hash_content(concat(_top_node_id(), col("content").cast("binary")))
    splits = long_segments.join(
        upper_halves.filter(col("depth") % height == half_height), ["conv_id", "depth"]
    )
    splits = materialize(splits.withColumn("node", node_id).drop("content", "depth"))

    node_cols = "node", "symbol", "n_bytes"
    upper = (
        splits.groupBy("tops", "start", *node_cols)
        .agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
        .withColumns({"end": split_depth - 1, "bottom": struct(*node_cols)})
    )
    lower = splits.withColumns(
        {"start": split_depth, "tops": array_append("tops", col("node"))}
    )
    return _split_segments(
        union_by_name([short_segments, upper.drop(*node_cols), lower.drop(*node_cols)]),
        upper_halves,
        half_height,
    )


def _nodes(edges: DataFrame) -> DataFrame:
    """Build the root and each edge's child node, with totals that exclude descendants."""
    non_root_nodes = edges.filter("bottom IS NOT NULL").selectExpr(
        "bottom.*", "start + 1 AS depth", "tops", "conv_id", "n_convs"
    )
    root = (
        edges.filter("start = 0")
        .groupBy(_top_node_id().alias("node"), col("start").alias("depth"))
        .agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    )
    child_counts = non_root_nodes.groupBy(_top_node_id().alias("node")).agg(
        count("*").alias("n_children")
    )
    nodes = (
        union_by_name([non_root_nodes, root])
        .join(child_counts, "node", "left")
        .fillna(0, ["n_children", "n_bytes"])
    )
    return nodes.withColumns(
        {
            "parent": _top_node_id(),
            "n_leaves": (col("n_children") == 0).cast("long"),
            "saved_bytes": (col("n_convs") - 1) * col("n_bytes"),
        }
    )


def _propagate_subtree_totals(nodes: DataFrame, height: int) -> DataFrame:
    """Roll up the totals of each lower subproblem into its split node.

    The bottom level of a subproblem consists of split nodes from earlier steps. Their totals are
    already final and include all deeper nodes. The root is treated as the first split node.
    """
    offset_depth = col("depth") + height
    finalized = []
    for step in reversed(range(height.bit_length())):
        half_height = 1 << step
        path_bits = shiftright(offset_depth - 1, step)
        descendants = union_by_name(
            [nodes.filter(offset_depth % half_height != 0), *finalized[1:]]
        ).filter(path_bits % 2 == 1)
        descendant_totals = descendants.groupBy(
            element_at("tops", bit_count(path_bits)).alias("node")
        ).agg(
            struct(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)).alias(
                "forest"
            )
        )
        split_nodes = nodes.filter(
            offset_depth % (2 * half_height) == half_height
        ).join(descendant_totals, "node", "left")
        totals = {
            name: expr(f"{name} + coalesce(forest.{name}, 0)")
            for name in _TOTAL_COLUMNS
        }
        finalized.append(materialize(split_nodes.withColumns(totals).drop("forest")))
    return union_by_name(finalized)

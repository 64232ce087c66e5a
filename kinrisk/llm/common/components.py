"""Connected components, computed locally within a task or distributed over an edge table."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from kinrisk.llm.common.tables import broadcast_if_small, materialize_lookup_table
from kinrisk.sources.scratch import materialize, release, scratch_scope


def local_components(
    n: int, find_neighbours: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return a connected component label for each of ``n`` rows.

    ``find_neighbours(row, candidates)`` returns the candidate later rows adjacent to ``row``. Rows
    already connected are skipped, so a block of near duplicates needs one comparison per row.
    """
    labels = np.arange(n)
    for row in range(n - 1):
        candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
        if len(candidates) and len(neighbours := find_neighbours(row, candidates)):
            labels[np.isin(labels, labels[neighbours], kind="table")] = labels[row]
    return labels


def min_per_component(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the minimum value in each row's component, as labelled by :func:`local_components`."""
    minimums = np.full_like(values, np.iinfo(values.dtype).max)
    np.minimum.at(minimums, labels, values)
    return minimums[labels]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return a lookup table from each ``node`` to ``component_id``, its smallest reachable node.

    ``input_edges`` has two node columns; edges with a null endpoint are ignored. The smallest node
    of each component is omitted from the result.

    Edges point from a node to a smaller parent. Each iteration repoints a node and its other
    parents to the smallest parent of its smallest parent (pointer jumping). Path lengths halve and
    the edge count never grows. The loop converges when every component is a star graph. Only the
    latest iteration stays materialized.
    """
    valid_edges = input_edges.dropna().toDF("one", "other").filter("one != other")
    edges = materialize(
        valid_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS parent"
        ).distinct()
    )
    while True:
        with scratch_scope() as retain:
            previous_edges, edges = edges, retain(_contract_edges(edges))
        release(previous_edges)
        if edges.filter("moved").isEmpty():
            return broadcast_if_small(
                edges.selectExpr("node", "parent AS component_id")
            )


def _contract_edges(edges: DataFrame) -> DataFrame:
    min_parents = materialize_lookup_table(
        edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    )
    paths = edges.join(min_parents, "node").join(
        min_parents.toDF("lowest", "above"), "lowest", "left"
    )
    new_parent = coalesce("above", "lowest")
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    changed = (col("parent") != new_parent).alias("moved")
    contracted = paths.select(child.alias("node"), new_parent.alias("parent"), changed)
    return contracted.groupBy("node", "parent").agg(bool_or("moved").alias("moved"))

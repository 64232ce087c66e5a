"""Tiling of pairwise comparisons, so that groups of any size split into tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    explode,
    expr,
    pmod,
    sequence,
    when,
    xxhash64,
)

from kinrisk.llm.common.tables import materialize_lookup_table


def group_into_tiles(
    members: DataFrame, key: str, is_probe: Column, row_weight: Column
) -> GroupedData:
    """Split each ``group`` into tiles so that every probe-member pair is in exactly one tile.

    Members are hash-partitioned by ``key`` into blocks, and probes are also partitioned into
    separate probe blocks. A tile pairs one block of each kind. Groups without probes produce no
    tiles, and a group with few probes is shuffled only once regardless of its size.

    Args:
        members: A materialized DataFrame with the columns ``group`` and ``key``.
        key: The column that uniquely identifies a member within its group.
        is_probe: Whether a member must be compared with the rest of its group.
        row_weight: The fraction of a block's capacity that one member uses.

    Returns:
        The rows grouped by tile. Added columns include the flags ``probing`` and ``target`` for the
        row's roles in that tile, and ``n_blocks``, the number of blocks in its group.
    """
    block_counts = members.groupBy("group").agg(
        ceil(F.sum(row_weight)).alias("n_blocks"),
        ceil(F.sum(when(is_probe, row_weight))).alias("n_probe_blocks"),
    )
    with_counts = members.join(
        materialize_lookup_table(block_counts.filter("n_probe_blocks > 0")), "group"
    )
    width = col("n_blocks")
    height = col("n_probe_blocks")
    target_block = pmod(xxhash64(key), width)
    probe_block = pmod(xxhash64(key), height)
    target_tiles = sequence(target_block, width * height - 1, width)
    probe_tiles = sequence(probe_block * width, (probe_block + 1) * width - 1)
    tile_ids = when(is_probe, array_union(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    roles = {
        "probing": is_probe & (expr("tile div n_blocks") == probe_block),
        "target": col("tile") % width == target_block,
    }
    return (
        with_counts.withColumn("tile", explode(tile_ids))
        .withColumns(roles)
        .groupBy("group", "tile")
    )

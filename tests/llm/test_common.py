"""Tests for the utilities shared by the corpus operators."""

import random
from collections import Counter
from itertools import accumulate as running
from itertools import pairwise

import pyarrow as pa
from pyspark.sql.functions import col, greatest, lit

from kinrisk.llm.common import tables
from kinrisk.llm.common.columns import accumulate
from kinrisk.llm.common.components import connected_components
from kinrisk.llm.common.tiles import group_into_tiles
from kinrisk.sources.scratch import materialize
from kinrisk.sources.tables import literal_table
from tests.llm.corpus import reference_connected_components, with_colliding_columns
from tests.plans import sum_plan_metric, get_physical_plan, session_settings


def test_cumulative_sum_and_max_across_array_lengths(spark):
    arrays = [random.Random(n).choices(range(9), k=n) for n in range(35)]
    values = col("values")
    actual = literal_table(spark, zip(arrays), "values array<int>").select(
        accumulate(values), accumulate(values, greatest)
    )
    assert actual.collect() == [
        (list(running(a)), list(running(a, max))) for a in arrays
    ]


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *pairwise(chain),
        *pairwise(range(200, 260)),
        *((99, leaf) for leaf in range(-5, 30)),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = literal_table(
        spark, [*edges, *edges[:5], (7, None), (500, 500)], "a long, b long"
    )
    actual = connected_components(edges_df).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_positions_are_globally_ordered_across_range_partitions(spark):
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, id % 50) AS hot")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        actual = tables.with_position(df, "hot", "id").sort("hot", "id").collect()
    assert [row.position for row in actual] == list(range(3000))


def test_tiles_have_bounded_size_and_cover_each_probe_target_pair_once(spark):
    def list_pairs(tile):
        probes, targets = (
            tile.filter(tile[role])["key"].to_pylist() for role in ("probing", "target")
        )
        pairs = [1000 * probe + target for probe in probes for target in targets]
        return pa.table(
            {"pairs": pa.array([pairs], pa.list_(pa.int64())), "size": [len(tile)]}
        )

    members = spark.range(210).selectExpr("id AS key", "id div 200 AS group")
    tiles = group_into_tiles(members, "key", col("key") < 50, lit(1 / 20))
    actual = tiles.applyInArrow(list_pairs, "pairs array<long>, size long").collect()
    expected = Counter(
        1000 * probe + target for probe in range(50) for target in range(200)
    )
    assert Counter(pair for tile in actual for pair in tile.pairs) == expected
    assert max(tile.size for tile in actual) < 70


def test_uses_skew_join_when_lookup_table_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 10)
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS host", "xxhash64(id) AS x"
    )
    hosts = tables.materialize_lookup_table(
        spark.range(99).selectExpr("nullif(id, 0) AS host", "id AS rank")
    )
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, skew_settings):
        joined = tables.left_join_lookup(df, hosts, {"host": col("host")})
        assert joined.toArrow()["rank"].to_pylist().count(0) == 100_000
    assert "skew=true" in get_physical_plan(joined)


def test_sparse_join_does_not_shuffle_unmatched_rows(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 10)
    df = with_colliding_columns(
        spark.range(20_000).selectExpr("int(nullif(id div 2, 0)) AS id")
    )
    lookup_df = materialize(
        spark.range(100).selectExpr("nullif(id, 0) AS id", "array(id) AS spans")
    )
    join_keys = {"id": col("id")}
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        left_joined = tables.left_join_sparse(df, lookup_df, join_keys)
        inner_joined = tables.inner_join_sparse(spark.range(20_000), lookup_df, "id")
        for result in (left_joined, inner_joined):
            assert sum_plan_metric(result, "Exchange", "shuffleRecordsWritten") < 600
    expected = tables.left_join_lookup(df, lookup_df, join_keys)
    assert Counter(map(str, left_joined.collect())) == Counter(
        map(str, expected.collect())
    )
    assert sorted(inner_joined.collect()) == [(n, [n]) for n in range(1, 100)]

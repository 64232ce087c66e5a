"""General DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)

# The byte limit applies to Spark's size estimate, which for Parquet is the compressed size.
MAX_BROADCAST_BYTES = 16 << 20
MAX_BROADCAST_ROWS = 5_000_000


def is_small(table: DataFrame, count_rows: bool = False) -> bool:
    """Check whether ``table`` is small enough to broadcast, based on the size of its source files.

    A table that grows with the data can compress many rows into small files; set ``count_rows`` to
    check the row count as well.
    """
    size = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size <= MAX_BROADCAST_BYTES and (
        not count_rows or table.count() <= MAX_BROADCAST_ROWS
    )


def broadcast_if_small(table: DataFrame, count_rows: bool = False) -> DataFrame:
    """Add a broadcast hint to ``table`` if it passes :func:`is_small`.

    Otherwise the join shuffles, and adaptive query execution splits skewed partitions.
    """
    return broadcast(table) if is_small(table, count_rows) else table


def join_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a small lookup ``table``. The ``on`` columns must have matching types.

    The join key is a 64-bit hash of those columns, and the values themselves are compared only
    where hashes match. Probing a broadcast table is several times faster with a numeric key than
    with a string key when an executor's threads share it.
    """
    aliases = {name: f"found_{name}" for name in on}
    same_hash = xxhash64(*aliases) == xxhash64(*aliases.values())
    # Use a range predicate, because Spark would add an equality predicate to the join key.
    same_values = [
        expr(f"{name} >= {aliases[name]} AND {name} <= {aliases[name]}") for name in on
    ]
    lookup = broadcast_if_small(table.withColumnsRenamed(aliases))
    return rows.join(lookup, [same_hash, *same_values], how).drop(*aliases.values())


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables of ``rows``, skipping those of unknown size."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < default_size)


def repartition_by_key(rows: DataFrame, key: str, n_tasks: float) -> DataFrame:
    """Repartition ``rows`` by ``key``, for stages that need ``n_tasks`` to keep each task small.

    Adaptive query execution sizes tasks by compressed input bytes, but sorts and fan-outs use many
    times that in memory. It therefore picks the partition count only if one task per core suffices.
    """
    spark = rows.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_tasks <= min(n_partitions, spark.sparkContext.defaultParallelism):
        return rows.repartition(key)
    return rows.repartition(ceil(n_tasks), key)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_sources(dfs: Mapping[str | int, DataFrame], tag: str = "source") -> DataFrame:
    """Union DataFrames, keeping duplicates, with each one's name in a leading ``tag`` column."""
    return union_by_name(
        df.select(lit(name).alias(tag), "*") for name, df in dfs.items()
    )


def compute_net_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return distinct rows whose count differs between two tables, with the delta in ``change``.

    The comparison is null-safe. Duplicates are aggregated before the shuffle, which avoids skew.
    """
    signed = union_sources({-1: before, 1: after}, tag="change")
    net_changes = signed.groupBy(*before.columns).agg(F.sum("change").alias("change"))
    return net_changes.filter("change != 0")


def with_summary(
    report: DataFrame, summaries: Mapping[str, Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add aggregates over ``report`` to each of its rows, sorting the rows within each group.

    Use only for aggregated reports, with one row per category such as a region or a dose band.
    """
    sorted_rows = sort_array(collect_list(struct(*report.columns))).alias("rows")
    aggregates = (summary.alias(name) for name, summary in summaries.items())
    return (
        report.groupBy(*within)
        .agg(sorted_rows, *aggregates)
        .select(inline("rows"), *summaries)
    )


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that explodes each input row into one output row per record."""
    structs = (
        struct(*(value.alias(name) for name, value in row.items())) for row in records
    )
    return inline(array(*structs))

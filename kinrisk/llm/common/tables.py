"""Join and ordering helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from kinrisk.llm.common.columns import nested_literal, named
from kinrisk.operators.frames import is_small
from kinrisk.operators.membership import BloomFilter
from kinrisk.sources.scratch import materialize

MAX_BROADCAST_ROWS = 500_000


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame is within the broadcast byte and row limits."""
    return is_small(df) and df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it passes :func:`is_broadcastable`.

    Otherwise a join with it shuffles both sides, which is the plan shape that lets adaptive query
    execution split skewed partitions.
    """
    return broadcast(df) if is_broadcastable(df) else df


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for use as the smaller side of joins; see :func:`broadcast_if_small`."""
    return broadcast_if_small(materialize(rows))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores as needed to avoid a column collision in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate ``struct_expr`` once per row and add its fields as columns."""
    name = unique_column_name(rows, "record")
    return _flatten_struct(rows.withColumn(name, struct_expr), name)


def left_join_lookup(
    rows: DataFrame, table: DataFrame, on: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``table`` onto ``rows``.

    ``on`` maps the join key columns of ``table`` to expressions on ``rows``. The join is null-safe.
    """
    left_key, right_key, payload_col = (
        unique_column_name(rows, name) for name in ("own", "key", "found")
    )
    value_cols = [name for name in table.columns if name not in on]
    lookup = table.select(
        struct(*on).alias(right_key), struct(*value_cols).alias(payload_col)
    )
    # Compute the key before the join to avoid shuffling text that is only needed for hashing.
    keyed = rows.withColumn(left_key, struct(*named(on)))
    conditions = [col(left_key)[name].eqNullSafe(col(right_key)[name]) for name in on]
    return _flatten_struct(
        keyed.join(lookup, conditions, "left").drop(left_key, right_key), payload_col
    )


def left_join_sparse(
    rows: DataFrame, lookup: DataFrame, on: Mapping[str, Column]
) -> DataFrame:
    """Apply :func:`left_join_lookup` to a materialized table of any size that few ``rows`` match.

    ``rows`` is scanned twice. Rows rejected by a Bloom filter on the join keys get null columns
    without a shuffle, so only the texts of possible matches are shuffled.
    """
    bloom_filter = BloomFilter.of(lookup.select(xxhash64(*on).alias("key")))
    key_hash = xxhash64(
        *(value.cast(lookup.schema[name].dataType) for name, value in on.items())
    )
    null_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in lookup.schema
        if field.name not in on
    }
    unmatched = bloom_filter.certain_strangers(rows, key_hash).withColumns(null_cols)
    return left_join_lookup(
        bloom_filter.possible_members(rows, key_hash), lookup, on
    ).union(unmatched)


def inner_join_sparse(rows: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Inner join a materialized table, using a broadcast or Bloom filter to minimize shuffling."""
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), on)
    bloom_filter = BloomFilter.of(lookup.select(xxhash64(on).alias("key")))
    return bloom_filter.possible_members(rows, xxhash64(on)).join(lookup, on)


def with_position(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``position``, the zero-based global row number in the given sort order.

    Range partitions are sorted and numbered in parallel. Only each partition's first id and row
    count are collected to the driver, to compute the global offsets.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"range": spark_partition_id(), "position": monotonically_increasing_id()}
    indexed = materialize(partitioned.withColumns(id_cols))
    partition_stats = sorted(
        indexed.groupBy("range").agg(F.min("position"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    start = 0
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = start - first_id
        start += n_rows
    offset = nested_literal(offsets, "array<bigint>")[col("range")]
    return indexed.withColumn("position", col("position") + offset).drop("range")


def _flatten_struct(rows: DataFrame, name: str) -> DataFrame:
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: col(name)[field] for field in fields}).drop(name)

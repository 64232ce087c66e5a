"""Filtering, sampling and nesting of pharmacy claims."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    lit,
    lpad,
    month,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
    year,
)

from kinrisk.operators.people import restrict_to_cohort

SHARD_KEYS = ("year", "source")


def with_shard_keys(claims: DataFrame, date_column: str = "svcdate") -> DataFrame:
    """Add the year and month of ``date_column``, and the two-digit year identifying its database."""
    return claims.withColumns(
        {
            "service_year": year(date_column),
            "service_month": month(date_column),
            "service_shard": lpad(year(date_column) % 100, 2, "0"),
        }
    )


def cohort_claims(fills: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter fills to ``cohort`` members, dropping ``source`` and putting year and month first."""
    other_columns = [
        name for name in fills.columns if name not in ("year", "month", "source")
    ]
    return restrict_to_cohort(fills, cohort).select("year", "month", *other_columns)


def limit_per_shard(
    claims: DataFrame, n: int, shard: Sequence[str] = SHARD_KEYS
) -> DataFrame:
    """Return a deterministic pseudo-random sample of at most ``n`` claims per shard."""

    def limit_per_group(df: DataFrame, *group_keys: Column | str) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy(xxhash64(*claims.columns))
        ranked_df = df.withColumn("position", row_number().over(window))
        return ranked_df.filter(col("position") <= n).drop("position")

    # Up to this threshold, Spark limits each input partition before shuffling a shard to one task.
    # Above it, apply the per-partition limit explicitly.
    if n > int(
        claims.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        claims = limit_per_group(claims, *shard, spark_partition_id())
    return limit_per_group(claims, *shard)


def nest_by_period(fills: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, with ``n_fills`` and the other columns in the sorted array ``fills``.

    Spark limits a row to 2 GB, or about 20 million fills. If an ID exceeds that in one month, apply
    :func:`with_record_part` and add ``part`` to the keys.
    """
    fields = [name for name in fills.columns if name not in keys]
    fills_array = sort_array(collect_list(struct(*fields)))
    return fills.groupBy(*keys).agg(
        count("*").alias("n_fills"), fills_array.alias("fills")
    )


def with_record_part(fills: DataFrame, n_parts: int) -> DataFrame:
    """Add ``part``, a zero-based hash bucket derived only from the fill's column values."""
    return fills.withColumn("part", pmod(F.hash(*fills.columns), lit(n_parts)))


def flatten_periods(nested_df: DataFrame) -> DataFrame:
    """Explode nested records to one row per fill, reversing :func:`nest_by_period`."""
    return nested_df.select("*", inline("fills")).drop("n_fills", "fills")

"""Approximate distinct counts of people and households from mergeable yearly HLL sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from kinrisk.functions.scalars import household_id

# HyperLogLog with 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14

SUMMARY_SCHEMA = "year int, n_fills bigint, people binary, households binary"


def summarize_population(fills: DataFrame) -> DataFrame:
    """Count fills and build HLL sketches of people and households per delivery year."""
    return (
        fills.dropna(subset="enrolid")
        .groupBy("year")
        .agg(
            count("*").alias("n_fills"),
            hll_sketch_agg("enrolid", SKETCH_BITS).alias("people"),
            hll_sketch_agg(household_id(), SKETCH_BITS).alias("households"),
        )
    )


def estimate_population(summaries: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct counts of people and households.

    New deliveries only need to append summaries, even for years that are already present.
    """
    last_year = lit(summaries.agg(F.max("year")).first()[0]).cast("int")
    in_year = col("delivered") == col("year")
    sketch_cols = ("people", "households")

    def estimate_distinct(sketch: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch))

    return (
        summaries.withColumnRenamed("year", "delivered")
        .withColumn("year", explode(sequence("delivered", last_year)))
        .groupBy("year")
        .agg(
            F.sum(when(in_year, col("n_fills"))).alias("n_fills"),
            *(
                estimate_distinct(when(in_year, col(name))).alias(f"n_{name}")
                for name in sketch_cols
            ),
            *(
                estimate_distinct(col(name)).alias(f"cum_{name}")
                for name in sketch_cols
            ),
        )
        .filter(col("n_fills") > 0)
    )

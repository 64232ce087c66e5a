"""Directions of vectors and centres of groups, in built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    count,
    greatest,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from kinrisk.llm.common.columns import bind


def dot(one: Column, other: Column) -> Column:
    """The scalar product of two arrays of doubles."""
    products = zip_with(one, other, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda so_far, product: so_far + product)


def l2_normalize(vector: Column) -> Column:
    """A vector scaled to length 1, without overflow on the way. Zeros give nulls."""

    def divided(values: Column, divisor: Column) -> Column:
        return bind(divisor, lambda by: transform(values, lambda x: try_divide(x, by)))

    small = bind(vector, lambda v: divided(v, greatest(array_max(v), -array_min(v))))
    return bind(small, lambda v: divided(v, sqrt(dot(v, v))))


def normalized_embedding() -> Column:
    """The unit vector of ``embedding``."""
    return l2_normalize(col("embedding").cast("array<double>"))


def compute_centroids(vectors: DataFrame, *keys: str) -> DataFrame:
    """Per key, ``n_vectors`` and the mean of their directions, as ``centre``."""
    parts = vectors.select(
        *keys, posexplode(normalized_embedding()).alias("axis", "value")
    )
    means = parts.groupBy(*keys, "axis").agg(
        avg("value").alias("value"), count("*").alias("n")
    )
    centre = sort_array(collect_list(struct("axis", "value")))["value"]
    return means.groupBy(*keys).agg(
        centre.alias("centre"), F.max("n").alias("n_vectors")
    )

"""Running totals and quantiles that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    floor,
    inline,
    lit,
    log2,
    percentile_approx,
    when,
)

# Values are bucketed into log-scale blocks, with this many blocks per power of two.
_BLOCKS_PER_DOUBLING = 256


def with_running_total(
    df: DataFrame, keys: Sequence[str], block: str, order_by: Sequence[str], weight: str
) -> DataFrame:
    """Add the exclusive running sum (``before``) and the ``total`` of ``weight`` per key.

    Rows are ordered by ``block``, then by ``order_by``. Blocks are summed in parallel, so the
    per-key window only processes block totals. ``df`` is scanned twice.
    """

    def sum_preceding(group_cols: Sequence[str], order_cols: Sequence[str]) -> Column:
        window = Window.partitionBy(*group_cols).orderBy(*order_cols)
        return F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(weight)

    offsets = (
        df.groupBy(*keys, block)
        .agg(F.sum(weight).alias(weight))
        .withColumn("offset", sum_preceding(keys, [block]))
        .withColumn("total", F.sum(weight).over(Window.partitionBy(*keys)))
        .drop(weight)
    )
    prefix_sum = col("offset") + sum_preceding([*keys, block], order_by)
    return (
        df.join(offsets, [*keys, block]).withColumn("before", prefix_sum).drop("offset")
    )


def compute_exact_quantiles(
    counts: DataFrame, keys: Sequence[str], numerators: Sequence[int], denominator: int
) -> DataFrame:
    """Return the exact quantiles per key as the array ``cuts``, using the nearest-rank method.

    ``counts`` has one row per key and distinct non-negative ``value``, with its frequency ``n``.
    """
    bucketed = counts.withColumn(
        "block", floor(log2(col("value") + 1) * _BLOCKS_PER_DOUBLING)
    )
    ranked = with_running_total(bucketed, keys, "block", ["value"], "n")
    scaled_rank = (col("before") + col("n")) * denominator
    cut_points = (
        F.min(when(scaled_rank >= col("total") * numerator, col("value")))
        for numerator in numerators
    )
    return ranked.groupBy(*keys).agg(array(*cut_points).alias("cuts"))


def with_quantile_bands(
    counts: DataFrame, keys: Sequence[str], n_bands: int
) -> DataFrame:
    """Add ``band``, from 1 to ``n_bands``. Lower bounds are inclusive and ties share a band."""
    quantiles = compute_exact_quantiles(counts, keys, range(1, n_bands), n_bands)
    cut_flags = (
        (col("value") >= col("cuts")[i]).cast("int") for i in range(n_bands - 1)
    )
    return (
        counts.join(quantiles, list(keys))
        .withColumn("band", sum(cut_flags, lit(1)))
        .drop("cuts")
    )


def compute_approx_quantiles(
    df: DataFrame,
    by: str,
    value_col: str,
    percents: Sequence[int],
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate percentiles per ``by`` group and overall (where ``by`` is null).

    Each is an observed value with a rank error of at most ``1 / accuracy``. ``n`` is exact.
    """
    probabilities = [percent / 100 for percent in percents]
    quantiles = df.rollup(by).agg(
        count(value_col).alias("n"),
        percentile_approx(value_col, probabilities, accuracy).alias("quantiles"),
    )
    pairs = arrays_zip(
        lit(list(percents)).alias("percent"), col("quantiles").alias(value_col)
    )
    return quantiles.select(by, "n", inline(pairs))

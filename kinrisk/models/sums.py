"""Distributed aggregation of matrix statistics for iterative model fitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from kinrisk.sources.scratch import materialize

_CODEC = "zstd"


def select_numeric_columns(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Select ``columns`` as doubles for :func:`total`. They must not contain nulls."""
    return df.select(
        *(column.cast("double").alias(f"x{i}") for i, column in enumerate(columns))
    )


def total(
    df: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray | None:
    """Sum ``statistic`` over all batches of ``df``, or return ``None`` if it is empty.

    ``statistic`` takes a matrix and returns a fixed-length vector. Spark sums the per-task
    vectors, so the driver collects only one regardless of the number of tasks.
    """

    def compute_batch_statistic(batch: pa.RecordBatch) -> np.ndarray:
        return statistic(
            np.column_stack([column.to_numpy() for column in batch.columns])
        )

    return sum_over_batches(df, compute_batch_statistic)


def save_blocks(df: DataFrame) -> DataFrame:
    """Materialize the output of :func:`select_numeric_columns` as compressed blocks.

    Each batch becomes one row of compressed binary columns. Serializing individual values to Python
    costs far more than summing them, and this format incurs that cost once instead of on every pass.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [column.to_numpy() for column in batch.columns]
            compressed = (
                [pa.compress(values, _CODEC, asbytes=True)] for values in columns
            )
            yield pa.record_batch(
                [[columns[0].nbytes], *compressed], ["n_bytes", *batch.schema.names]
            )

    schema = ", ".join(["n_bytes long", *(f"{name} binary" for name in df.columns)])
    return materialize(df.mapInArrow(compress_batches, schema))


def sum_over_blocks(
    blocks: DataFrame,
    columns: Sequence[str],
    statistic: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray | None:
    """Sum ``statistic`` as in :func:`total`, over ``columns`` of the :func:`save_blocks` output."""

    def compute_block_statistic(
        n_bytes: pa.Scalar, *compressed: pa.Scalar
    ) -> np.ndarray:
        buffers = (
            pa.decompress(column.as_buffer(), n_bytes.as_py(), _CODEC)
            for column in compressed
        )
        return statistic(np.array([np.frombuffer(buffer) for buffer in buffers]).T)

    def compute_batch_statistic(batch: pa.RecordBatch) -> np.ndarray:
        return sum(map(compute_block_statistic, *batch.columns))

    return sum_over_batches(blocks.select("n_bytes", *columns), compute_batch_statistic)


def sum_over_batches(
    df: DataFrame, statistic: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray | None:
    """Sum ``statistic`` as in :func:`total`, passing it Arrow batches with any column types."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = None
        for batch in batches:
            value = statistic(batch)
            result = value if result is None else result + value
        if result is not None:
            yield pa.record_batch({"at": np.arange(len(result)), "value": result})

    sums = (
        df.mapInArrow(sum_partition, "at long, value double").groupBy("at").sum("value")
    )
    return np.array(sorted(rows))[:, 1] if (rows := sums.collect()) else None

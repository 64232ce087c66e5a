"""Conversions between Arrow batches and the Python or NumPy values used in Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa


def iter_texts(
    column: pa.Array | pa.ChunkedArray, chunk_size: int = 64
) -> Iterator[str]:
    """Yield a column's strings, with nulls as empty, copying only ``chunk_size`` at a time."""
    for start in range(0, len(column), chunk_size):
        for text in column.slice(start, chunk_size).to_pylist():
            yield text or ""


def to_list_array(rows: Sequence[np.ndarray], dtype: np.dtype | type) -> pa.ListArray:
    """Build an Arrow list array from one NumPy vector per row. Structured dtypes become structs."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate([np.empty(0, dtype), *rows])
    if fields := values.dtype.names:
        values = pa.StructArray.from_arrays(
            [values[field].copy() for field in fields], fields
        )
    return pa.ListArray.from_arrays(offsets, values)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a NumPy matrix."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def iter_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Yield groups of consecutive rows with equal numeric ``keys``, across batch boundaries."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = 1 + np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1))
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield tuple(key_values[start]), batch.slice(start, end - start)

    chunks = (chunk for batch in batches if len(batch) for chunk in split_by_key(batch))
    for _, group in groupby(chunks, key=itemgetter(0)):
        yield pa.Table.from_batches([rows for _, rows in group])

"""A block-partitioned inverted index with bounded posting lists, built without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kinrisk.llm.common.batches import iter_texts
from kinrisk.sources.scratch import materialize

# Sentinel term that occurs in no text. Its row holds the block's document list instead of postings.
DOC_LIST_TERM = ""
DOC_ENTRY_DTYPE = np.dtype([("id", "<i8"), ("length", "<i8")])
POSTING_DTYPE = np.dtype([("place", "<u2"), ("count", "<u4")])

_DOC_OFFSET_BITS = 16
_INDEX_SCHEMA = (
    "block long, term string, n_texts long, n_occurrences long, postings binary"
)
# Lowercases ASCII letters and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def build_index(
    texts: DataFrame,
    id_column: str = "doc_id",
    block_rows: int = 8192,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Index each ``text`` in full. The result is materialized and can be written out for reuse.

    A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    The index has one row per ``block`` and ``term``, holding ``n_texts``, ``n_occurrences``
    and the ``postings``, encoded as :data:`POSTING_DTYPE` records.

    Rows are skipped if the id is null or the text is null, empty or has no terms. A text longer
    than ``block_bytes`` just ends its block. Duplicate rows are indexed separately. Other
    columns are ignored. Empty input produces an empty index.
    """
    if not 0 < block_rows <= 1 << _DOC_OFFSET_BITS:
        raise ValueError(f"a block has 1 to {1 << _DOC_OFFSET_BITS} rows")

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, (ids, normalized) in enumerate(
            _blocks(batches, block_rows, block_bytes), first_block_id
        ):
            yield from _build_postings(block_id, ids, normalized)

    input_df = texts.select(col(id_column).cast("long").alias("id"), "text").dropna(
        subset="id"
    )
    return materialize(input_df.mapInArrow(index_partition, _INDEX_SCHEMA))


def unpack(postings: pa.ChunkedArray, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary postings into a flat record array and each record's source row index."""
    values = postings.to_pylist()
    sizes = np.fromiter(map(len, values), np.int64, len(values)) // dtype.itemsize
    return np.frombuffer(b"".join(values), dtype), np.repeat(
        np.arange(len(values)), sizes
    )


def _blocks(
    batches: Iterator[pa.RecordBatch], max_rows: int, max_bytes: int
) -> Iterator[tuple[list[int], list[bytes]]]:
    ids, texts, n_bytes = [], [], 0
    for batch in batches:
        for text_id, text in zip(
            batch["id"].to_pylist(), iter_texts(batch["text"]), strict=True
        ):
            if normalized := text.encode().translate(_NORMALIZATION_TABLE).strip():
                ids.append(text_id)
                texts.append(normalized)
                n_bytes += len(normalized)
            if len(ids) == max_rows or n_bytes >= max_bytes:
                yield ids, texts
                ids, texts, n_bytes = [], [], 0
    if ids:
        yield ids, texts


def _build_postings(
    block_id: int, ids: list[int], texts: list[bytes]
) -> Iterator[pa.RecordBatch]:
    tokens = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    lengths = tokens.value_lengths().to_numpy()
    doc_entries = np.rec.fromarrays([ids, lengths], dtype=DOC_ENTRY_DTYPE)
    yield _rows(
        block_id, pa.array([DOC_LIST_TERM]), doc_entries, np.array([len(ids)]), lengths
    )

    encoded = tokens.flatten().dictionary_encode()
    pairs = encoded.indices.to_numpy().astype(np.int64) << _DOC_OFFSET_BITS
    pairs, counts = np.unique(
        pairs | np.repeat(np.arange(len(ids)), lengths), return_counts=True
    )
    term_ids, doc_offsets = np.divmod(pairs, 1 << _DOC_OFFSET_BITS)
    postings = np.rec.fromarrays([doc_offsets, counts], dtype=POSTING_DTYPE)
    yield _rows(
        block_id,
        encoded.dictionary.cast(pa.string()),
        postings,
        np.bincount(term_ids),
        counts,
    )


def _rows(
    block_id: int,
    terms: pa.Array,
    records: np.ndarray,
    n_texts: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    bounds = np.append(0, np.cumsum(n_texts))
    offsets = (bounds * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return pa.record_batch(
        {
            "block": np.full(len(terms), block_id),
            "term": terms,
            "n_texts": n_texts,
            "n_occurrences": np.add.reduceat(counts, bounds[:-1], dtype=np.int64),
            "postings": pa.Array.from_buffers(pa.binary(), len(terms), buffers),
        }
    )

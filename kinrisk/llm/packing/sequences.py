"""Split documents into pieces, pack them, and assemble the training sequences."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from kinrisk.llm.common.batches import iter_texts
from kinrisk.llm.packing.bins import BestFitPacker
from kinrisk.llm.packing.tokens import build_encoder, read_tokenizer_definition

PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, "
    "copy_id long"
)
_IDS_PER_PARTITION = 1 << 36


class _Piece(NamedTuple):
    row: int
    repeat: int
    number: int
    start: int
    length: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    eos_id: int = 2,
    open_bins: int = 1024,
    escape_special: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` and pack its pieces into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token IDs followed by ``eos_id``. It is split only if it exceeds
    ``capacity``: the first piece holds the remainder and all others are full. Each partition is
    packed in one pass by :class:`BestFitPacker`, with no shuffle. Documents are processed in
    batches of ``open_bins``. Within a batch, pieces are packed longest first, starting with first
    copies, then second copies, and so on, to keep copies of a document apart. Partitions should not
    be clustered by length.

    Returns one row per piece: ``doc_id``, the ``piece`` index, its ``start`` in the document,
    ``length``, ``ids`` as little-endian uint32 values, ``sequence_id``, its ``offset`` in that
    sequence, and ``copy_id``, which identifies the input row and forms a unique key with ``piece``.
    Other input columns are ignored.

    Null or empty texts produce only the EOS token. Every row is packed, including duplicates and
    rows with a null ID. Empty input produces no pieces. Rows are sorted by a hash of the ID so that
    task retries are deterministic, and pieces of equal length keep that order.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        tokenizer_path: Path to a ``tokenizers`` file on the driver. Its contents ship with tasks.
        capacity: Maximum number of tokens per sequence.
        eos_id: Token ID appended to every document.
        open_bins: Maximum number of open sequences per task.
        escape_special: Whether to encode literal special tokens in the text as ordinary characters.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    definition = read_tokenizer_definition(tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_encoder(definition, escape_special)
        packer = BestFitPacker(capacity, open_bins)
        base_id = TaskContext.get().partitionId() * _IDS_PER_PARTITION
        n_rows = 0
        for batch in batches:
            for start in range(0, len(batch), open_bins):
                chunk = batch.slice(start, open_bins)
                copy_counts = Counter()
                pieces = []
                records = zip(
                    chunk["doc_id"].to_pylist(), iter_texts(chunk["text"]), strict=True
                )
                for row, (doc_id, text) in enumerate(records):
                    pieces += _split_into_pieces(
                        row,
                        copy_counts[doc_id],
                        np.append(encode(text), eos_id),
                        capacity,
                    )
                    copy_counts[doc_id] += doc_id is not None
                yield _pack_pieces(chunk["doc_id"], pieces, packer, base_id, n_rows)
                n_rows += len(chunk)

    df = docs.select(col("doc_id").cast("long"), "text")
    return df.sortWithinPartitions(xxhash64("doc_id"), "text").mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its ``ids``, ``doc_ids`` and their ``offsets``.

    A sequence has no more pieces than tokens, so every group is small.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        aggregate(parts["ids"], lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        parts["doc_id"].alias("doc_ids"),
        parts["offset"].alias("offsets"),
    )


def _split_into_pieces(
    row: int, copy_index: int, ids: np.ndarray, capacity: int
) -> Iterator[_Piece]:
    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    for piece_index, end in enumerate(ends):
        start = max(end - capacity, 0)
        id_bytes = ids[start:end].astype("<u4").tobytes()
        yield _Piece(row, copy_index, piece_index, start, end - start, id_bytes)


def _pack_pieces(
    doc_ids: pa.Array,
    pieces: list[_Piece],
    packer: BestFitPacker,
    base_id: int,
    row_offset: int,
) -> pa.RecordBatch:
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.repeat, -piece.length))
    row_indices, _, piece_indices, starts, lengths, ids = zip(*sorted_pieces)
    bin_ids, offsets = np.array([packer.place(length) for length in lengths]).T
    columns = {
        "doc_id": doc_ids.take(pa.array(row_indices)),
        "piece": pa.array(piece_indices, pa.int32()),
        "start": pa.array(starts),
        "length": pa.array(lengths),
        "ids": pa.array(ids),
        "sequence_id": base_id + bin_ids,
        "offset": offsets,
        "copy_id": base_id + row_offset + np.array(row_indices),
    }
    return pa.record_batch(columns)

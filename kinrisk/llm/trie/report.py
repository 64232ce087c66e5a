"""Describe trie nodes by conversation id so results can be compared across runs or systems."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_list, shiftright, sort_array

from kinrisk.llm.common.tables import materialize_lookup_table
from kinrisk.llm.trie.recursion import PrefixTrie

_CHUNK_BITS = 10
_ROWS_PER_BATCH = 10_000


def describe_nodes(trie: PrefixTrie) -> DataFrame:
    """Return one row per node, keyed by its minimum ``conv_id`` and its ``depth``.

    Each row has the node's counts, ``parent_conv_id`` (null for the root) and ``ends_sha256``, the
    digest of the ascending, comma-joined ids of the conversations that end at the node.
    ``saved_tokens`` counts each byte as one token.
    """
    # Only shared parents need a lookup; any other parent has the same conv_id as its child.
    shared_parents = trie.nodes.filter("n_convs > 1 AND n_children > 0")
    parent_lookup = materialize_lookup_table(
        shared_parents.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    )
    nodes = trie.nodes.join(parent_lookup, "parent", "left").join(
        _compute_digests(trie.ends), "node", "left"
    )
    return nodes.selectExpr(
        "conv_id",
        "depth",
        "IF(depth > 0, coalesce(parent_conv_id, conv_id), NULL) AS parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_bytes AS saved_tokens",
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )


def _compute_digests(terminal_nodes: DataFrame) -> DataFrame:
    """Hash the sorted ids of the conversations that end at each node.

    SHA-256 is sequential, so id ranges are serialized in parallel and then hashed in order.
    """
    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    )
    chunk = shiftright("conv_id", _CHUNK_BITS).alias("chunk")
    chunks = terminal_nodes.groupBy("node", chunk).agg(joined_ids.alias("ids"))
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "chunk")
    return sorted_chunks.mapInArrow(_hash_chunks, "node binary, ends_sha256 string")


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for node, chunks in groupby(rows, key=itemgetter("node")):
            digest = hashlib.sha256(next(chunks)["ids"].encode())
            for chunk in chunks:
                digest.update(f",{chunk['ids']}".encode())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    digests = iter_digests()
    while output_rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(output_rows)

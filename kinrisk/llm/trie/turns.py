"""Encode conversations as sequences of hashed symbols so later steps avoid shuffling text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    length,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from kinrisk.llm.common.columns import null_to_empty
from kinrisk.llm.common.tables import (
    left_join_lookup,
    materialize_lookup_table,
    with_position,
)
from kinrisk.sources.scratch import materialize, scratch_scope

HASH_BYTES = 16


def hash_content(content: Column) -> Column:
    """Return the SHA-256 digest of ``content``, truncated to ``HASH_BYTES`` bytes."""
    return unhex(substring(sha2(content, 256), 1, 2 * HASH_BYTES))


def number_turns(conversations: DataFrame) -> DataFrame:
    """Materialize each turn's ``conv_id``, 1-based ``depth``, ``symbol`` and ``n_bytes``.

    Turns with the same ``role`` and ``text`` get the same symbol. Numbering uses a range-partitioned
    sort, so it tolerates any skew in conversation length.

    Rows are ordered by ``turn``, nulls first, with ties broken by role and then text. A null role
    or text is treated as empty. Texts are never truncated. Duplicate rows count as separate turns.
    Rows with a null ``conv_id`` are dropped. Other columns are ignored.
    """
    turns = conversations.filter(isnotnull("conv_id")).select(
        col("conv_id").cast("long"), "turn", *_content()
    )
    key_cols = {name: col(name) for name in ("conv_id", "turn")}
    with scratch_scope() as persist_result:
        duplicate_keys = materialize_lookup_table(
            turns.groupBy(*key_cols).count().filter("count > 1")
        )
        hashed_turns = left_join_lookup(turns, duplicate_keys, key_cols).select(
            *key_cols,
            when(isnotnull("count"), struct("role", "text")).alias("tie"),
            _hash_turn(),
            octet_length("text").alias("n_bytes"),
        )
        indexed_turns = with_position(materialize(hashed_turns), *key_cols, "tie")
        start_positions = materialize_lookup_table(
            indexed_turns.groupBy("conv_id").agg(F.min("position").alias("first"))
        )
        numbered = indexed_turns.join(start_positions, "conv_id")
        return persist_result(
            numbered.selectExpr(
                "conv_id", "position - first + 1 AS depth", "symbol", "n_bytes"
            )
        )


def with_last_turn(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add ``role`` and ``text`` by looking up each node's ``symbol``. The root gets nulls."""
    symbol_lookup = conversations.select(*_content()).select(
        _hash_turn(), "role", "text"
    )
    return left_join_lookup(
        nodes,
        materialize_lookup_table(symbol_lookup.distinct()),
        {"symbol": col("symbol")},
    )


def _content() -> list[Column]:
    return [null_to_empty(name).alias(name) for name in ("role", "text")]


def _hash_turn() -> Column:
    return hash_content(concat_ws(" ", length("role"), "role", "text")).alias("symbol")

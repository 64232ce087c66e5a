"""Semi and anti joins of a large table against an id set of any size, with minimal shuffling."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from kinrisk.operators.frames import is_small
from kinrisk.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

# These settings give a false positive rate of about 1 in 190.
BITS_PER_ID = 16
_NUM_HASHES = 4

# This cap is reached at 33 million ids. At 100 million, the false positive rate rises to 1 in 11.
MAX_FILTER_BYTES = 64 << 20

_WORDS_PER_PAGE = 32


@dataclass(frozen=True)
class BloomFilter:
    """A size-bounded Bloom filter over a set of ids, with no false negatives.

    Each id sets a few bits in one 64-bit word. Words are stored in a table with one page per row,
    so the filter is built by an aggregation and probed by a broadcast join, both using codegen.
    """

    pages: DataFrame
    n_pages: int

    @classmethod
    def of(cls, ids: DataFrame) -> BloomFilter:
        """Build a filter from a materialized table of distinct ids, sized by its row count."""
        n_bytes = min(ids.count() * BITS_PER_ID / 8, MAX_FILTER_BYTES)
        n_pages = max(1, ceil(n_bytes / 8 / _WORDS_PER_PAGE))
        page, word, bits = _bloom_address(col(ids.columns[0]), n_pages)
        words = (
            expr(f"bit_or(IF(word = {n}, bits, 0L))") for n in range(_WORDS_PER_PAGE)
        )
        pages = (
            ids.select(
                page.alias("filter_page"), word.alias("word"), bits.alias("bits")
            )
            .groupBy("filter_page")
            .agg(array(*words).alias("filter_words"))
        )
        return cls(materialize(pages), n_pages)

    def possible_members(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose ``key`` is in the set, plus any false positives."""
        return self._probe(rows, key, "left_semi")

    def certain_strangers(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return the definite non-members, the complement of :meth:`possible_members`."""
        return self._probe(rows, key, "left_anti")

    def _probe(self, rows: DataFrame, key: Column, how: str) -> DataFrame:
        page, word, bits = _bloom_address(key, self.n_pages)
        pages = broadcast(self.pages.toDF(*self.pages.columns))
        all_bits_set = pages["filter_words"][word].bitwiseAND(bits) == bits
        return rows.join(pages, [page == pages["filter_page"], all_bits_set], how)


def semi_join_ids(
    rows: DataFrame, key: Column, ids: DataFrame, shrink: Transform | None = None
) -> DataFrame:
    """Return the rows whose ``key`` is in ``ids``, a single-column table that may have duplicates.

    A small id set is broadcast. For a large set, rows are pre-filtered with a Bloom filter and
    optionally pre-aggregated with ``shrink`` before the shuffle.
    """
    members = ids.toDF("member_id")
    if is_small(members, count_rows=True):
        return rows.join(broadcast(members), key == members["member_id"], "left_semi")
    members = _materialize_distinct_ids(members)
    candidates = BloomFilter.of(members).possible_members(rows, key)
    candidates = shrink(candidates) if shrink else candidates
    return candidates.join(members, key == members["member_id"], "left_semi")


def anti_join_ids(rows: DataFrame, key: Column, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in ``ids``, the complement of :func:`semi_join_ids`.

    For a large id set, ``rows`` is scanned twice: rows rejected by the Bloom filter are returned
    directly, and only the possible matches are shuffled.
    """
    members = ids.toDF("member_id")
    if is_small(members, count_rows=True):
        return rows.join(broadcast(members), key == members["member_id"], "left_anti")
    members = _materialize_distinct_ids(members)
    bloom_filter = BloomFilter.of(members)
    candidates = bloom_filter.possible_members(rows, key)
    false_positives = candidates.join(members, key == members["member_id"], "left_anti")
    return bloom_filter.certain_strangers(rows, key).unionByName(false_positives)


def _materialize_distinct_ids(ids: DataFrame) -> DataFrame:
    """Materialize the distinct non-null ids.

    AQE can only split a skewed join key if there is no aggregation below the join in the plan.
    """
    return materialize(ids.dropna().distinct())


def _bloom_address(key: Column, n_pages: int) -> tuple[Column, Column, Column]:
    """Derive an id's page index, word index and bitmask from disjoint bits of its hash."""
    key_hash = xxhash64(key.cast("long"))
    offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_NUM_HASHES)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    high_bits = shiftrightunsigned(key_hash, 6 * _NUM_HASHES)
    word = (high_bits % _WORDS_PER_PAGE).cast("int")
    page = shiftright(high_bits, (_WORDS_PER_PAGE - 1).bit_length()) % n_pages
    return page, word, reduce(Column.bitwiseOR, bits)

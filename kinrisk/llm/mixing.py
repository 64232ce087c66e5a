"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from kinrisk.llm.common.columns import WORD, count_matches, named, null_to_empty
from kinrisk.llm.common.tables import (
    left_join_lookup,
    materialize_lookup_table,
    unique_column_name,
    with_position,
)
from kinrisk.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Settings that determine how many words to sample from each source.

    Attributes:
        weights: A mapping of source name to weight, where unlisted sources get zero; or a sequence
            of weights assigned round-robin to the sources sorted by name, nulls last.
        volume: Output size as a multiple of the corpus size.
        max_repeats: Maximum sampling rate per source. Any excess is redistributed to the others.
        seed: Random seed for ordering documents of equal size and for each source's offset.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    volume: float = 1.5
    max_repeats: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_repeats) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def sample_copy_counts(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Sample a copy count for each document, keyed by ``doc_id``, ``source`` and ``text``.

    A document's expected copy count is ``target / source_size``. The expected counts are summed
    cumulatively within each source, starting from a random offset, and a document gets one copy
    for each integer the sum crosses at its position. Documents are sorted by size, so a source
    deviates from its target by less than the size of its longest document.

    Adds ``size`` and ``source_size`` (in words), the source's ``target``, and ``copies``.

    Null texts have size 0, texts are never truncated, and a null source is treated as its own
    source. Sources with no words get no copies. Rows with the same ID, source and text are all
    counted but sampled as one unit, which can increase the deviation by their total word count.
    Ties in size are broken by a seeded hash, so the result is independent of partitioning. Empty
    input produces an empty result.
    """
    return left_join_lookup(
        docs, _sample_distinct_documents(docs, config), _document_key_columns()
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its count from :func:`sample_copy_counts`."""
    copies_col = unique_column_name(docs, "copies")
    copy_counts = _sample_distinct_documents(docs, config).select(
        *_document_key_columns(), col("copies").alias(copies_col)
    )
    repeats = explode(array_repeat(lit(0), col(copies_col).cast("int")))
    return (
        left_join_lookup(docs, copy_counts, _document_key_columns())
        .withColumn(copies_col, repeats)
        .drop(copies_col)
    )


def with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` to a materialized DataFrame with one ``source_size`` per ``source``.

    Uses water-filling: each source is allocated ``scale * weight`` words, up to its cap. The scale
    increases until the uncapped sources absorb all the excess from the capped ones.
    """
    weighted = _with_weights(sources, config.weights)
    cap = config.max_repeats * col("source_size")
    scale = 0.0
    while True:
        is_capped = scale * col("weight") >= cap
        remaining = F.sum(
            config.volume * col("source_size") - when(is_capped, cap).otherwise(0)
        )
        (next_scale,) = weighted.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_scale is None or next_scale <= scale:
            target = least(cap, scale * col("weight"))
            return weighted.withColumn("target", target).drop("weight")
        scale = next_scale


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weights[name]))
            for name in weights
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    weight_index = (col("position") % len(weights)).cast("int")
    ranked = with_position(sources, col("source").asc_nulls_last())
    return ranked.withColumn("weight", lit([*map(float, weights)])[weight_index]).drop(
        "position"
    )


def _document_key_columns() -> dict[str, Column]:
    return {
        "doc_id": col("doc_id"),
        "source": col("source"),
        "digest": xxhash64("text"),
    }


def _sample_distinct_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Sample a copy count for each distinct document.

    Avoids shuffling text or processing an entire source in a single task.
    """
    key_cols = _document_key_columns()
    seed = lit(config.seed)
    word_count = count_matches(null_to_empty("text"), WORD).alias("size")
    doc_sizes = docs.select(*named(key_cols), word_count)
    distinct_docs = doc_sizes.groupBy(*doc_sizes.columns).agg(
        F.sum("size").alias("words")
    )
    ranked = with_position(
        distinct_docs, "source", "size", xxhash64(seed, *key_cols), *key_cols
    )
    sources = ranked.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.min("position").alias("first")
    )
    targets = materialize_lookup_table(with_targets(materialize(sources), config))

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    offset = shiftrightunsigned(xxhash64(seed, "source"), 32) / 2.0**32
    # Only the fractional part of the rate needs sampling. It is constant within a source, so its
    # prefix sum is the row count times the fraction.
    fraction = rate - floor(rate)
    n_before = col("position") - col("first")
    extra_copy = floor(offset + (n_before + 1) * fraction) - floor(
        offset + n_before * fraction
    )
    copies = (floor(rate) + extra_copy).alias("copies")
    joined = left_join_lookup(ranked, targets, {"source": col("source")})
    return materialize(
        joined.select(*key_cols, "size", "source_size", "target", copies)
    )

"""Tests for per-source target sizes and the systematic sampling used to reach them."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from kinrisk.llm import queries
from kinrisk.llm.mixing import MixConfig, sample_copy_counts, mix_sources
from tests.llm.corpus import (
    split_words,
    assert_columns_preserved,
    documents,
    with_colliding_columns,
)

SOURCE_FIELD = ", source string"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)
    }, set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weights[source] for source in weights.keys() - capped
        )
        over_cap = {
            source for source in sources if scale * weights[source] > 2 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(2 * sizes[source], scale * weights[source])
                for source in sources
            }
        capped |= over_cap


def assert_meets_targets(rows):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    expected_targets = reference_targets(source_sizes)
    for row in rows:
        assert (row.source_size, row.target) == pytest.approx(
            (source_sizes[row.source], expected_targets[row.source])
        )
        assert (
            abs(row.copies - row.target / max(row.source_size, 1)) < 1
            and row.copies <= 2
        )
        assert abs(sampled_sizes[row.source] - row.target) <= max_doc_sizes[row.source]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["Z", "a", "é", "\uffff", "😀", "", None]
    rows = [
        (i, "w " * int(rng.paretovariate(1) * 9), rng.choice(sources))
        for i in range(900)
    ]
    edge_cases = [
        (900, None, "a"),
        (901, "", "wordless"),
        (902, "w " * 50_000, "Z"),
        (None, "x", "a"),
    ]
    return [*rows, *edge_cases, (903, "twice", "a"), (903, "twice", "a")]


def test_sources_are_within_one_document_of_target_regardless_of_partitioning(
    spark, corpus
):
    docs_df = with_colliding_columns(documents(spark, corpus, SOURCE_FIELD))
    results = sample_copy_counts(docs_df).collect()
    assert len(results) == len(corpus) and all(
        row.size == len(split_words(row.text or "")) for row in results
    )
    assert_meets_targets(results)
    assert_columns_preserved(results, "size", "copies")

    mixed_df = mix_sources(docs_df.repartition(7))
    assert mixed_df.columns == docs_df.columns
    expected = Counter(row[:3] for row in results for _ in range(row.copies))
    assert Counter(row[:3] for row in mixed_df.collect()) == expected


def test_copy_counts_match_systematic_sampling_reference(spark, corpus):
    seed = lit(MixConfig().seed)
    offset = shiftrightunsigned(xxhash64(seed, "source"), 32) / 2**32
    sampled_df = sample_copy_counts(
        documents(spark, corpus[:-1], SOURCE_FIELD)
    ).withColumn("offset", offset)
    running_totals = {}
    tie_breaker = xxhash64(seed, "doc_id", "source", xxhash64("text"))
    for row in sampled_df.sort("size", tie_breaker).collect():
        previous_total = running_totals.get(row.source, row.offset)
        running_totals[row.source] = previous_total + row.target / max(
            row.source_size, 1
        )
        assert row.copies == int(running_totals[row.source]) - int(previous_total)


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = documents(
        spark,
        [(i, "one two", ["a", None, "c"][i % 3]) for i in range(300)],
        SOURCE_FIELD,
    )
    mixed_df = mix_sources(
        docs_df, MixConfig({"a": 4, None: 1}, volume=1, max_repeats=3)
    )
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 240, None: 60}


def test_handles_empty_corpus_and_rejects_negative_weights(spark):
    assert sample_copy_counts(documents(spark, [], SOURCE_FIELD)).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        MixConfig([1, -1])


def test_query_meets_targets_on_sample(spark, sample):
    assert_meets_targets(queries.source_mix(spark, sample).collect())

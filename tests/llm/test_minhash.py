"""Tests for near-duplicate clustering against a brute-force pairwise reference."""

import random
from itertools import combinations

import pytest

from kinrisk.llm import queries
from kinrisk.llm.common import tables
from kinrisk.llm.minhash import Similarity, drop_near_duplicates, find_near_duplicates
from kinrisk.operators import frames
from tests.llm.corpus import (
    split_words,
    assert_matches_named_query,
    assert_columns_preserved,
    documents,
    generate_text,
    reference_connected_components,
    with_colliding_columns,
)


def mutate_text(text, seed, n_changes):
    words = split_words(text)
    rng = random.Random(seed)
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def reference_clusters(texts, shingle_size, threshold_percent):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size, 0) + 1 if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    cluster_ids = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), cluster_ids[i], cluster_ids[i] == i)
        for i in range(len(texts))
    ]


def make_edge_case_texts():
    """Build a loose cluster, a chain of edits, truncations near the threshold, and edge cases."""
    base_text = generate_text(0, 120)
    numbered_words = [f"w{i}" for i in range(22)]
    long_text = generate_text(1, 20_000)
    texts = [mutate_text(base_text, seed, seed % 8) for seed in range(120)]
    for step in range(25):
        texts.append(mutate_text(texts[-1], 1000 + step, 2))
    texts += [" ".join(split_words(base_text)[:length]) for length in range(60, 120, 6)]
    texts += [
        f"{generate_text(2, 30)} {generate_text(seed, seed % 12)}"
        for seed in range(100, 160)
    ]
    texts += [
        " ".join(numbered_words),
        " ".join(numbered_words[:19]),
        " ".join(numbered_words[4:]),
        long_text,
    ]
    texts += [
        mutate_text(long_text, 0, 300),
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É",
        "é",
        "a b",
        "a\tb",
        "a\xa0b",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(("block_rows", "broadcast_rows"), [(256, 1000), (6, -1)])
def test_clusters_match_pairwise_reference(
    spark, monkeypatch, block_rows, broadcast_rows
):
    for module in (tables, frames):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", broadcast_rows)
    texts = make_edge_case_texts()
    clusters_df = find_near_duplicates(
        documents(spark, enumerate(texts)), Similarity(3, 85), block_rows
    )
    assert sorted(clusters_df.collect()) == reference_clusters(texts, 3, 85)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(3, 200)
    other_text = generate_text(4, 200)
    expected = [
        (1, text),
        (3, other_text),
        (4, None),
        (5, None),
        (None, text),
        (7, mutate_text(text, 0, 9)),
    ]
    docs_df = with_colliding_columns(
        documents(
            spark, [*expected, (2, mutate_text(text, 0, 2)), (3, other_text), (6, text)]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    results = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row[:2] for row in results), key=str) == sorted(expected, key=str)
    assert_columns_preserved(results)


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_min_collisions_is_derived_from_miss_rate():
    assert Similarity(percent=100).min_collisions == 64
    assert Similarity(percent=50, coordinates=4, miss_rate=5 / 16).min_collisions == 2
    with pytest.raises(ValueError, match="enough coordinates"):
        Similarity(percent=10)


def test_query_matches_reference_sql(spark, larger_sample):
    result_df = queries.near_duplicate_documents(spark, larger_sample)
    assert_matches_named_query(
        result_df, larger_sample, "documents", "near_duplicate_documents"
    )

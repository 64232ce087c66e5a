"""Tests of vector similarity components and link counts against a brute-force comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from kinrisk.llm import queries
from kinrisk.llm.embeddings import Search, duplicates, find_similar_vectors
from kinrisk.sources.tables import literal_table
from tests.llm.corpus import (
    assert_matches_named_query,
    assert_columns_preserved,
    reference_connected_components,
    with_colliding_columns,
)

SCHEMA = "vec_id long, embedding array<float>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_embedding_rows():
    """Generate isolated vectors, near-threshold pairs, tight and loose clusters, an arc and duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(600, 24))
    angles = np.arange(30)[:, None] * 0.15
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[:150] + 0.2 * rng.normal(size=(150, 24)),
            base_vectors[200] + 0.05 * rng.normal(size=(120, 24)),
            base_vectors[201] + 0.13 * rng.normal(size=(120, 24)),
            np.cos(angles) * base_vectors[202] + np.sin(angles) * base_vectors[203],
            np.tile(base_vectors[201], (40, 1)),
        ]
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.15).astype(int)
    return list(
        zip(rng.permutation(len(vectors)).tolist(), vectors.tolist(), labels.tolist())
    )


def test_small_window_finds_all_links(spark):
    rows = sorted(make_embedding_rows())
    vectors = np.array([row[1] for row in rows])
    labels = np.array([row[2] for row in rows])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = reference_connected_components(
        range(len(rows)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, components[n], components[n] == n)
        for n in range(len(rows))
    ]
    actual = find_similar_vectors(literal_table(spark, rows, SCHEMA), Search(window=8))
    assert sorted(actual.select(*RESULT_COLUMNS).collect()) == expected


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("options", [{}, {"max_sweeps": 1, "exact_crowds": True}])
def test_finds_pairs_in_multiple_dense_clusters_with_same_label(
    spark, monkeypatch, options
):
    if not options:
        monkeypatch.delattr(duplicates, "unite_crowds")
    rng = np.random.default_rng(1)
    clusters = rotate_vectors(
        rng, np.tile(l2_normalize(rng.normal(size=(3, 64))), (800, 1)), math.sqrt(0.9)
    )
    vectors = np.vstack([clusters, rotate_vectors(rng, clusters[:300], 0.981)])
    df = literal_table(
        spark, [(n, v, 0) for n, v in enumerate(vectors.tolist())], SCHEMA
    )
    duplicate_rows = (
        find_similar_vectors(df, Search(window=8, **options))
        .filter("NOT kept")
        .collect()
    )
    assert all(row.vec_id - row.component_id == 2400 for row in duplicate_rows)
    assert len(duplicate_rows) >= (300 if options else 297)


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [4.0, 3.0], 0), (3, [4.0, -3.001], 0)]
    actual = find_similar_vectors(
        literal_table(spark, rows, SCHEMA), Search(min_cosine=0.8)
    )
    assert sorted(actual.select("vec_id", "n_links").collect()) == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]


def test_finds_all_links_in_large_label_group_with_shared_direction(spark):
    rng = np.random.default_rng(0)
    cluster = rotate_vectors(rng, l2_normalize(np.ones((19_000, 64))), math.sqrt(0.9))
    vectors = np.vstack([cluster, rotate_vectors(rng, cluster[:1000], 0.981)])
    ids = np.arange(len(vectors))
    chunks = np.split(ids, 40)
    edges = np.vstack(
        [
            np.argwhere(vectors[chunk] @ vectors.T >= 0.98) + [chunk[0], 0]
            for chunk in chunks
        ]
    )
    components = reference_connected_components(ids.tolist(), edges.tolist())
    degrees = np.bincount(edges[:, 0])
    table = pa.table(
        {"vec_id": ids, "embedding": list(vectors), "label": np.zeros_like(ids)}
    )
    actual = sorted(
        find_similar_vectors(spark.createDataFrame(table))
        .select(*RESULT_COLUMNS)
        .collect()
    )
    assert sum(row.n_links for row in actual) == len(edges) - len(ids)
    assert actual == [
        (n, degrees[n] - 1, components[n], components[n] == n) for n in ids.tolist()
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0], 2),
        (33, [1.0] * 3, 1),
    ]
    rows += [(34, [-1.0, -1.0], 1), (None, [1.0, 1.0], 1)]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (1, [1e300, 1e300], 1),
        (2, [1e-300, 1e-300], 1),
        *[(3, [1.0, 1.0], 1)] * 2,
    ]
    expected += [(1, 3, 1, True), (2, 3, 1, False), *[(3, 3, 1, False)] * 2]
    df = with_colliding_columns(
        literal_table(spark, rows, SCHEMA.replace("float", "double"))
    )
    result_rows = find_similar_vectors(df).collect()
    actual = [tuple(row[name] for name in RESULT_COLUMNS) for row in result_rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert_columns_preserved(result_rows, "kept")


def test_empty_input_returns_empty_result(spark):
    assert find_similar_vectors(literal_table(spark, [], SCHEMA)).isEmpty()


def test_pass_count_grows_slowly_with_vector_count():
    passes = [Search().n_passes(n) for n in (100, 10**4, 10**7, 10**10)]
    assert passes == sorted(passes) and passes[0] == 1 and passes[-1] < 64


def test_near_duplicate_vectors_matches_reference_sql(spark, tmp_path):
    df = literal_table(
        spark, [*make_embedding_rows(), (-1, None, 0), (-2, [None] * 24, 0)], SCHEMA
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    result = queries.near_duplicate_vectors(spark, str(tmp_path))
    assert_matches_named_query(
        result, str(tmp_path), "embeddings", "near_duplicate_vectors"
    )

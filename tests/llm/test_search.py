"""Tests for search ranking and mask grouping against brute-force reference implementations."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kinrisk.llm import queries
from kinrisk.llm.search import Ranking, build_index, rank_documents
from kinrisk.llm.search.index import POSTING_DTYPE
from kinrisk.llm.search.masks import BitmapBlock, TopKHits, group_by_mask
from tests.llm.corpus import (
    assert_matches_named_query,
    documents,
    with_colliding_columns,
)


def tokenize(text):
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def reference_scores(docs, items, ranking):
    doc_tfs = [
        (n, Counter(tokenize(text)))
        for n, text in docs
        if n is not None and tokenize(text)
    ]
    n_docs = len(doc_tfs)
    n_terms = sum(counts.total() for _, counts in doc_tfs)
    doc_freq = Counter(term for _, counts in doc_tfs for term in counts)
    idf = {
        term: int(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
        for term in doc_freq
    }

    def bm25_score(terms, tf):
        length_norm = (
            100 - ranking.b_percent + ranking.b_percent * tf.total() * n_docs // n_terms
        )
        matched = (term for term in terms if term in tf)
        return sum(
            idf[t] * (10**9 * tf[t] // (1000 * tf[t] + ranking.k1_tenths * length_norm))
            for t in matched
        )

    rows = []
    for item_id, terms in ((n, tokenize(text)) for n, text in items if n is not None):
        hits = sorted(
            (-bm25_score(terms, counts), doc_id) for doc_id, counts in doc_tfs
        )[: ranking.top]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(hits, 1)
            if neg_score
        ]
    return sorted(rows)


def search(spark, docs, items, ranking=Ranking(), block_items=1024, **index_options):
    index = build_index(with_colliding_columns(documents(spark, docs)), **index_options)
    items_df = with_colliding_columns(
        documents(spark, items).withColumnRenamed("doc_id", "item_id")
    )
    return sorted(rank_documents(index, items_df, ranking, block_items).collect())


@pytest.mark.parametrize(
    ("ranking", "blocks"),
    [(Ranking(), {}), (Ranking(3, k1_tenths=20, b_percent=100), {"block_rows": 70})],
)
def test_ranking_matches_reference_regardless_of_block_size(spark, ranking, blocks):
    def random_text(n_words):
        return " ".join(f"w{int(rng.paretovariate(0.4)) % 900}" for _ in range(n_words))

    rng = random.Random(0)
    texts = [random_text(rng.choice([2, 20, 200])) for _ in range(500)]
    texts += [texts[7]] * 250
    docs = list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    items = list(
        enumerate(
            [texts[7], *(random_text(n) for n in (1, 2, 5, 30, 2000) for _ in range(4))]
        )
    )
    assert search(spark, docs, items, ranking, 8, **blocks) == reference_scores(
        docs, items, ranking
    )


def test_handles_edge_case_documents_and_queries(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "?! --"),
        (None, "tea"),
        (4, "Tea, TEA_time"),
        (9, "ÉTÉ x\0y"),
    ]
    docs += [(5, "été a b"), (7, "green tea"), (6, "green tea"), (6, "green tea")]
    docs += [(8, "filler " * 100_000 + "needle")]
    items = [
        (1, None),
        (2, ""),
        (3, "absent"),
        (None, "tea"),
        (4, "tea tea"),
        (4, "tea tea"),
    ]
    items += [
        (5, "été"),
        (6, "ÉtÉ y"),
        (7, "a"),
        (8, "other " * 50_000 + "needle"),
        (9, "green"),
    ]
    actual = search(spark, docs, items, block_bytes=20)
    assert actual == reference_scores(docs, items, Ranking())
    assert [row.doc_id for row in actual if row.item_id > 4] == [5, 9, 8, 6, 6, 7]


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "tea")]), ([(1, "tea")], [])])
def test_empty_input_returns_no_rows(spark, docs, items):
    assert search(spark, docs, items) == []


@pytest.mark.parametrize(("n_terms", "floor"), [(5, 1), (9, 200), (80, 1200)])
def test_group_by_mask_returns_distinct_masks_by_descending_bound(n_terms, floor):
    rng = np.random.default_rng(n_terms)
    has_term = rng.random((n_terms, 640)) < 0.3
    upper_bounds = rng.integers(1, 100, n_terms)
    expected = defaultdict(set)
    for position, mask in enumerate(has_term.T):
        if upper_bounds @ mask >= floor:
            expected[mask.tobytes()].add(position)

    bitmaps = np.packbits(has_term, axis=1, bitorder="little").view(np.uint64)
    groups = group_by_mask(bitmaps, upper_bounds, floor)
    actual = defaultdict(set)
    for i, mask in enumerate(groups.masks):
        positions = groups.places(i, i + 1)
        actual[mask].update(positions.tolist())
        assert set(upper_bounds @ has_term[:, positions]) == {groups.bounds[i]}
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected.values())
    )
    assert (np.diff(groups.bounds) <= 0).all()


def test_search_prunes_masks_without_the_rare_term():
    positions = [*range(5000), *range(0, 5000, 200)]
    terms = np.repeat(np.arange(201), 25)
    postings = np.array([(position, 1) for position in positions], POSTING_DTYPE)
    block = BitmapBlock(np.arange(5000), np.full(5000, 1200), postings, terms)
    top_hits = TopKHits(20)
    assert block.search(np.arange(201), np.array([*[1] * 200, 500]), top_hits) == 25
    assert top_hits.doc_ids.tolist() == list(range(0, 4000, 200))


def test_benchmark_query_matches_sql(spark, larger_sample):
    result_df = queries.benchmark_matches(spark, larger_sample)
    assert_matches_named_query(
        result_df, larger_sample, "documents benchmark", "benchmark_matches"
    )

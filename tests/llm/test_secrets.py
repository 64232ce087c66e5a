"""Tests for known secret formats against reference regexes, and for detecting injected random keys.

All keys and passwords here are synthetic test data.
"""

import base64
import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from kinrisk.llm import queries
from kinrisk.llm.secrets import DiscoveryPolicy, scan_secrets
from kinrisk.llm.secrets.battery import (
    ALPHABETS,
    ENCODINGS,
    combine_p_values,
    run_randomness_tests,
    compute_p_values,
)
from kinrisk.llm.secrets.discovery import (
    FAILING_GRADE,
    adjust_q_values_across_strata,
    needs_more_decoys,
    q_values,
)
from kinrisk.sources.tables import table_path
from tests.llm.corpus import assert_columns_preserved, documents, with_colliding_columns

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
WORDS = (
    "get set user account request handler factory abstract service manager config default value "
    "index buffer stream reader update table column window layout message network client result"
).split()


def reference_pattern_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match.group(group)) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def key(rng, encoding, length):
    return "".join(rng.choices(ALPHABETS[encoding], k=length))


def generate_non_secret(rng):
    """Generate a non-secret identifier, path, slug or hex-encoded phrase."""
    words = rng.sample(WORDS, rng.randint(4, 7))
    camel = "".join(map(str.title, words))
    return rng.choice(
        [
            *(separator.join(words) for separator in ("", "_", "-", "/")),
            "_".join(words).upper(),
            camel,
            f"{camel}{rng.randint(1, 2030)}",
            "".join(words).encode().hex().upper(),
        ]
    )


def get_flagged_random_tokens(row):
    return [
        row.text[span.start : span.end] for span in row.spans if span.kind == "random"
    ]


def test_known_formats_match_reference_patterns(spark):
    parts = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "é😀",
        "\n",
    ]
    parts += ["AKIA", "ABCDEFG", "0123abcd", "0123abc", "x.y/z", "-", "g"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(1500)]
    texts += [
        "token: secret: abcdefghijklmnop",
        "AKIA" + "B" * 13,
        "AKIA" + "B" * 14,
        "f" * 15,
    ]
    rows = scan_secrets(documents(spark, enumerate(texts))).collect()
    for row in rows:
        assert [
            span[:3] for span in row.spans if span.kind in SECRET_PATTERNS
        ] == reference_pattern_spans(row.text)
    assert {span.kind for row in rows for span in row.spans} >= SECRET_PATTERNS.keys()


@pytest.mark.parametrize("encoding", ENCODINGS[1:])
@pytest.mark.parametrize("length", [16, 64])
def test_random_token_rejection_rate_is_near_significance_level(encoding, length):
    rng = random.Random(length)
    tokens = [key(rng, encoding, length) for _ in range(3000)]
    for name, p_values in compute_p_values(tokens, ALPHABETS[encoding]).items():
        assert 0.015 < np.mean(p_values < 0.05) < 0.09, name


@pytest.mark.parametrize("encoding", ["upper_hex", "lower", "base32", "base62"])
def test_random_tokens_rarely_fail_combined_randomness_tests(encoding):
    rng = random.Random(0)
    p_values = run_randomness_tests(
        [key(rng, encoding, 40) for _ in range(4000)]
    ).p_values
    assert np.mean(p_values < 1e-3) < 0.01


@pytest.mark.parametrize("last", ["another", "trend"])
def test_combined_independent_p_values_are_uniform(last):
    p_values_by_test = dict(
        zip([*"abcd", last], np.random.default_rng(0).random((5, 400_000)))
    )
    p_values = combine_p_values(p_values_by_test)
    levels = [0.01, 0.1, 0.5, 0.9]
    assert [np.mean(p_values < level) for level in levels] == pytest.approx(
        levels, rel=0.05
    )


def test_trend_test_rejects_only_text_like_tokens():
    tokens = ["thereisnosecretinthisone", "ZQXJKVBWzqxjZQXJKVBWYGFP"]
    p_values_by_test = compute_p_values(tokens, ALPHABETS["letters"])
    assert max(p_values_by_test["pooled_uniformity"]) < 1e-3
    assert p_values_by_test["trend"] == pytest.approx([0, 1], abs=1e-3)


@pytest.mark.parametrize(
    ("test", "token"),
    [
        ("uniformity", "a7a77aa7a777aaa7a7aa77a7"),
        ("pooled_uniformity", "fbdcbfcdbdfccfbdfdbcdfbc"),
        ("runs", "a0c4e9b7d1f3a8c2e6b5d0f4"),
        ("serial_correlation", "0123456789abcdeffedcba98"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(test, token):
    assert compute_p_values([token], ALPHABETS["hex"])[test][0] < 1e-3


def test_infers_encoding_from_smallest_matching_alphabet():
    secret = hashlib.sha512(b"made up").digest()[:60]
    encoded = [
        secret.hex().encode(),
        base64.b16encode(secret),
        base64.b32encode(secret),
    ]
    encodings, p_values = run_randomness_tests(
        [*map(bytes.decode, encoded), "7" * 20, "a/b-" * 5]
    )
    assert [ENCODINGS[i] for i in encodings[:4]] == [
        "hex",
        "upper_hex",
        "base32",
        "decimal",
    ]
    assert min(p_values[:3]) > 0.001 and max(p_values[3:]) == 0


def test_q_values_match_benjamini_hochberg_procedure():
    rng = np.random.default_rng(0)
    candidates = rng.integers(0, 9, 30)
    decoys = np.arange(30) ** 3
    grades = np.repeat(np.arange(30), candidates)
    p_values = [
        (1 + decoys[: grade + 1].sum()) / (1 + decoys.sum()) for grade in grades
    ]
    for fdr in (0.001, 0.05, 0.3):
        passing_ranks = [
            n for n, p in enumerate(p_values, 1) if p <= fdr * n / len(grades)
        ]
        assert (q_values(candidates, decoys)[grades] <= fdr).sum() == max(
            passing_ranks, default=0
        )


def test_adjusted_q_values_match_hierarchical_fdr_procedure():
    rng = np.random.default_rng(1)
    candidates = rng.integers(0, 2, (30, 3))
    stratum_q = np.sort(rng.random((30, 3)) ** 4)
    min_q = sorted(
        q[counts > 0].min() for counts, q in zip(candidates, stratum_q) if counts.any()
    )
    for fdr in (0.001, 0.05, 0.3):
        levels = [fdr * n / len(min_q) for n in range(1, len(min_q) + 1)]
        level = max((level for q, level in zip(min_q, levels) if q <= level), default=0)
        assert (
            (adjust_q_values_across_strata(candidates, stratum_q) <= fdr)
            == (stratum_q <= level)
        ).all()


@pytest.mark.parametrize(
    ("n_passing", "n_as_good", "n_failing_decoys", "lacking"),
    [
        (1, 0, 0, True),
        (0, 0, 0, False),
        (1, 0, 20_000, True),
        (1, 1, 20_000, False),
        (500, 0, 20_000, False),
        (1, 0, 210_000, False),
        (1, 2, 410_000, False),
    ],
)
def test_needs_more_decoys_only_when_they_could_change_the_result(
    n_passing, n_as_good, n_failing_decoys, lacking
):
    candidates, decoys = np.zeros((2, FAILING_GRADE + 1), np.int64)
    candidates[[0, FAILING_GRADE]] = n_passing, 10_000
    decoys[[0, FAILING_GRADE]] = n_as_good, n_failing_decoys
    assert (
        needs_more_decoys(candidates, decoys, DiscoveryPolicy(decoys_per_candidate=40))
        == lacking
    )


def test_detects_injected_keys_with_few_false_positives(spark):
    rng = random.Random(1)
    key_specs = [
        ("upper_hex", 32),
        ("base32", 32),
        ("base36", 25),
        ("base62", 24),
        ("base64", 40),
    ]
    keys = {key(rng, *spec) for spec in key_specs for _ in range(60)}
    tokens = [*sorted(keys), *(generate_non_secret(rng) for _ in range(6000))]
    texts = [f"{' '.join(rng.sample(WORDS, 9))} {token} end." for token in tokens]
    rows = scan_secrets(documents(spark, enumerate(texts))).collect()
    reported = [
        (tokens[row.doc_id], flagged)
        for row in rows
        for flagged in get_flagged_random_tokens(row)
    ]
    assert len({token for token, _ in reported} & keys) >= 0.9 * len(keys)
    assert sum(token not in keys for token, _ in reported) <= 0.05 * len(reported)


@pytest.mark.parametrize("n_names", [100, 60_000])
def test_detects_rare_keys_regardless_of_similar_identifier_count(spark, n_names):
    rng = random.Random(4)
    keys = [key(rng, "letters", 64) for _ in range(5)]
    names = ["".join(map(str.title, rng.choices(WORDS, k=15))) for _ in range(n_names)]
    texts = [*keys, *(" ".join(names[start::100]) for start in range(100))]
    rows = scan_secrets(documents(spark, enumerate(texts))).collect()
    assert sorted(
        token for row in rows for token in get_flagged_random_tokens(row)
    ) == sorted(keys)


def test_redaction_handles_edge_cases_and_keys_inside_longer_tokens(spark):
    rng = random.Random(2)
    short_key = key(rng, "base62", 36)
    long_key = key(rng, "base64", 200_000)
    webhook = f"see host/services/notifications/incoming_webhook/{short_key} now"
    rows = [
        (1, None),
        (2, ""),
        (None, f"😀 {short_key}"),
        (4, webhook),
        (4, webhook),
        (5, "9" * 40),
    ]
    rows += [(6, "plain words " * 50_000 + long_key), (7, f"token = '{short_key}';")]
    actual = scan_secrets(with_colliding_columns(documents(spark, rows))).collect()
    assert {row.doc_id: row.clean_text for row in actual} == {
        1: "",
        2: "",
        None: "😀 [SECRET]",
        4: webhook.replace(short_key, "[SECRET]"),
        5: "[SECRET]",
        6: "plain words " * 50_000 + "[SECRET]",
        7: "[SECRET]';",
    }
    assert len(actual) == len(rows)
    assert_columns_preserved(actual, "spans")


def test_fdr_threshold_is_inclusive(spark):
    def scan_spans(**policy):
        return scan_secrets(docs_df, DiscoveryPolicy(**policy)).first().spans

    docs_df = documents(spark, [(1, key(random.Random(3), "base62", 40))])
    (span,) = scan_spans()
    assert scan_spans(false_discovery_rate=span.q_value) == [span]
    assert scan_spans(false_discovery_rate=span.q_value * 0.999) == []


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_document_secrets_hashes_pattern_spans_and_preserves_prose(
    spark, larger_sample
):
    records = pq.read_table(table_path(larger_sample, "documents")).to_pylist()
    texts = {row["doc_id"]: row["text"] for row in records}
    for row in queries.document_secrets(spark, larger_sample).collect():
        text = texts.pop(row.doc_id)
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in reference_pattern_spans(text)
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in SECRET_PATTERNS] == [
            expected_spans.count(kind) for kind in SECRET_PATTERNS
        ]
        assert expected_spans or (row.spans, row.text) == ("", text)
    assert not texts

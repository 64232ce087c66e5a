"""Tests for code sets, code lists and the diagnosis hierarchy."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from kinrisk.conditions import OPIOID_OVERDOSE
from kinrisk.operators import codes
from kinrisk.operators.frames import join_lookup, union_sources
from kinrisk.operators.hierarchy import find_ancestors
from kinrisk.sources.tables import literal_table

VOCABULARY_SCHEMA = (
    "code string, icd_version int, parent_code string, condition_group string"
)


def make_code_list(spark, *entries, column="ndcnum"):
    return literal_table(spark, zip(entries), f"{column} string")


def collect_entries(df):
    return sorted((row[0] for row in df.collect()), key=str)


def test_official_poisoning_codes_yield_130_overdose_codes(spark):
    icd9_codes = [
        "965",
        "9650",
        "96500",
        "96501",
        "96502",
        "96509",
        "9651",
        "E8500",
        "E8503",
    ]
    icd10_codes = {
        f"T40{drug}X{intent}{encounter}"[:length]
        for drug in "012345"
        for intent in ("1234" if drug == "1" else "123456")
        for encounter in "ADS"
        for length in range(3, 8)
    }
    rows = [(code, 9, None, None) for code in icd9_codes] + [
        (c, 10, None, None) for c in icd10_codes
    ]
    code_set_df = codes.build_code_set(
        literal_table(spark, rows, VOCABULARY_SCHEMA), OPIOID_OVERDOSE
    )
    assert dict(code_set_df.groupBy("icd_version").count().collect()) == {9: 8, 10: 122}


def test_intersect_and_subtract_preserve_left_duplicates(spark):
    left_df = make_code_list(spark, "01", "01", "02", "02", None)
    right_df = make_code_list(spark, "01", "2", None)
    assert collect_entries(codes.find_common_codes(left_df, right_df)) == ["01", "01"]
    assert collect_entries(codes.subtract_codes(left_df, right_df)) == [
        "02",
        "02",
        None,
    ]


def test_union_code_lists_accepts_different_column_names(spark):
    code_lists = make_code_list(
        spark, "01", "01", None, column="PACKAGE"
    ), make_code_list(spark, "1", "01")
    assert collect_entries(codes.union_code_lists(*code_lists)) == ["01", "1"]


def test_union_sources_tags_rows_with_source(spark):
    union_df = union_sources(
        {"ccae": make_code_list(spark, "01", "01"), "mdcr": make_code_list(spark, "01")}
    )
    assert sorted(union_df.collect()) == [
        ("ccae", "01"),
        ("ccae", "01"),
        ("mdcr", "01"),
    ]


@pytest.mark.parametrize(
    ("how", "expected"),
    [("inner", ["a"]), ("left_semi", ["a"]), ("left", ["A", None, "a", "a "])],
)
def test_join_lookup_matches_exactly_despite_hash_collisions(spark, how, expected):
    df = make_code_list(spark, "a", "a ", "A", None)
    lookup_df = make_code_list(spark, "a", "b", None)
    with mock.patch.object(F, "xxhash64", lambda name: F.hash(name) * 0):
        assert collect_entries(join_lookup(df, lookup_df, ["ndcnum"], how)) == expected


@pytest.mark.parametrize("top_parent", [None, "unknown", "n25"])
def test_find_ancestors_handles_deep_chains_and_cycles(spark, top_parent):
    parents = {
        f"n{depth}": f"n{depth - 1}" if depth else top_parent for depth in range(40)
    }
    rows = [(code, 9, parent, None) for code, parent in parents.items()]
    expected = set()
    for code in parents:
        node = code
        while node in parents and (code, 9, node) not in expected:
            expected.add((code, 9, node))
            node = parents[node]
    assert sorted(
        find_ancestors(literal_table(spark, rows, VOCABULARY_SCHEMA)).collect()
    ) == sorted(expected)

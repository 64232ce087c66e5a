"""Drug and diagnosis code sets. Codes are compared as exact strings, and nulls never match."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from kinrisk.operators.frames import join_lookup, union_by_name
from kinrisk.sources.tables import InputError, literal_table

# This limit exceeds the number of drug packages on the market.
MAX_LISTED_CODES = 1_000_000


@dataclass(frozen=True)
class Condition:
    """Rules for selecting the diagnosis codes of a medical condition.

    Attributes:
        name: Short name, reported as ``icd_group``.
        label: Long name, reported as ``dx_name_long``.
        roots: Code prefixes per ICD version. Each matches itself and all codes starting with it.
        exact: Exact codes per ICD version, included even if missing from the vocabulary.
        groups: Values of the vocabulary's ``condition_group`` whose codes are included.
    """

    name: str
    label: str
    roots: Mapping[int, Sequence[str]] = field(default_factory=dict)
    exact: Mapping[int, Sequence[str]] = field(default_factory=dict)
    groups: Sequence[str] = ()


def starts_with_any(code: Column, prefixes: Sequence[str]) -> Column:
    """Return whether ``code`` starts with any of the prefixes."""
    return reduce(or_, (code.startswith(prefix) for prefix in prefixes), lit(False))


def expand_code_hierarchy(
    vocabulary: DataFrame,
    roots: Mapping[int, Sequence[str]],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return vocabulary codes that match a root prefix of their ICD version or are in ``groups``."""
    prefix_predicates = (
        (col("icd_version") == version) & starts_with_any(col("code"), prefixes)
        for version, prefixes in roots.items()
    )
    is_selected = reduce(
        or_, prefix_predicates, col("condition_group").isin(list(groups))
    )
    return vocabulary.filter(is_selected).select("code", "icd_version")


def build_code_set(vocabulary: DataFrame, condition: Condition) -> DataFrame:
    """Build a condition's code set, with one labelled row per code and ICD version."""
    pairs = {
        (code, version) for version, codes in condition.exact.items() for code in codes
    }
    exact_codes = literal_table(
        vocabulary.sparkSession, sorted(pairs), "code string, icd_version int"
    )
    expanded_codes = expand_code_hierarchy(
        vocabulary, condition.roots, condition.groups
    )
    # Vocabulary codes are unique, so filtering out the exact codes avoids a deduplication shuffle.
    for version, codes in condition.exact.items():
        expanded_codes = expanded_codes.filter(
            (col("icd_version") != version) | ~col("code").isin(*codes)
        )
    return expanded_codes.union(exact_codes).select(
        lit(condition.label).alias("dx_name_long"),
        lit(condition.name).alias("icd_group"),
        "*",
    )


def filter_by_codes(df: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """Return rows whose ``column`` is in the one-column table ``codes``, preserving duplicates."""
    return join_lookup(df, codes.toDF(column), [column], "left_semi")


def subset_dictionary(drug_dictionary: DataFrame, codes: DataFrame) -> DataFrame:
    """Filter the drug dictionary to ``codes`` and lowercase its column names."""
    normalized_dictionary = drug_dictionary.toDF(
        *(name.lower() for name in drug_dictionary.columns)
    )
    return filter_by_codes(normalized_dictionary, "ndcnum", codes)


def get_code_list(code_lists: DataFrame, name: str) -> DataFrame:
    """Return the ``ndcnum`` entries of the named list."""
    return code_lists.filter(col("list_name") == name).select("ndcnum")


def union_code_lists(*code_lists: DataFrame) -> DataFrame:
    """Union one-column code lists regardless of column name, dropping nulls and duplicates."""
    return (
        union_by_name(codes.toDF("ndcnum") for codes in code_lists).dropna().distinct()
    )


def collect_codes(codes: DataFrame) -> list[str]:
    """Collect the distinct non-null codes to the driver for predicate pushdown."""
    rows = union_code_lists(codes).limit(MAX_LISTED_CODES + 1).collect()
    if len(rows) > MAX_LISTED_CODES:
        raise InputError(
            f"a code list may hold at most {MAX_LISTED_CODES} different codes"
        )
    return sorted(code for (code,) in rows)


def compute_code_digest(codes: DataFrame) -> int:
    """Compute a hash of a code set, ignoring order and duplicates."""
    return union_code_lists(codes).agg(bit_xor(xxhash64("ndcnum"))).first()[0] or 0


def find_common_codes(codes: DataFrame, other_codes: DataFrame) -> DataFrame:
    """Return rows of ``codes`` with a match in ``other_codes``, preserving duplicates."""
    return codes.join(other_codes, "ndcnum", "left_semi")


def subtract_codes(codes: DataFrame, other_codes: DataFrame) -> DataFrame:
    """Return rows of ``codes`` with no match in ``other_codes``, preserving duplicates."""
    return codes.join(other_codes, "ndcnum", "left_anti")


def describe_codes(codes: DataFrame, drug_dictionary: DataFrame) -> DataFrame:
    """Return the generic ID, generic name and product name of each code found in the dictionary."""
    return filter_by_codes(drug_dictionary, "ndcnum", codes).select(
        "ndcnum",
        col("generid").alias("genproduct_id"),
        col("gennme").alias("generic_name"),
        col("prodnme").alias("product_name"),
    )

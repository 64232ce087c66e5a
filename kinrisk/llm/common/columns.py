"""Column expressions for strings and arrays."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from operator import add
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    get,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    transform,
)

WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(col_name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(col_name), lit(""))


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in a ``select`` or a struct."""
    return [column.alias(name) for name, column in columns.items()]


def find_all(text: Column, pattern: str) -> Column:
    """Extract all leftmost non-overlapping matches of ``pattern``."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches that :func:`find_all` would return."""
    return regexp_count(text, lit(pattern)).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression every time a lambda references it, which makes a loop over the
    words of a text quadratic. Binding it to a lambda variable avoids the re-evaluation.
    """
    return transform(array(value), lambda x: func(x))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def accumulate(
    numbers: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an inclusive prefix scan of non-negative numbers, by default a cumulative sum.

    Arrays are immutable, so appending one result at a time would be quadratic. This Hillis-Steele
    scan combines each element with the one 1, 2, 4, ... positions earlier, in O(log n) steps.
    """

    def scan_step(values: Column, offset: Column) -> Column:
        def combine_at_offset(value: Column, index: Column) -> Column:
            return combine(value, coalesce(get(values, index - offset), lit(0)))

        return transform(values, combine_at_offset)

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(size(values) + 1).cast("int"))
        offsets = transform(
            exponents, lambda exponent: F.pow(lit(2), exponent).cast("int")
        )
        return aggregate(offsets, values, scan_step)

    return bind(numbers, scan)


def nested_literal(value: Any, schema: str) -> Column:
    """Encode a nested Python value as one literal, which is far cheaper than one per element."""
    return from_json(lit(json.dumps(value)), schema)

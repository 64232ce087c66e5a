"""Scalar expressions for ids, flags, amounts and raw input strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    shiftrightunsigned,
    trim,
    when,
    xxhash64,
)

# The last two digits of a person id identify the member within a household.
IDS_PER_HOUSEHOLD = 100


def household_id(person_id: str = "enrolid") -> Column:
    """Drop the last two digits of a person id, using exact 64-bit integer arithmetic."""
    return expr(
        f"({person_id} - pmod({person_id}, {IDS_PER_HOUSEHOLD})) div {IDS_PER_HOUSEHOLD}"
    )


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def positive_or_null(amount_col: str) -> Column:
    """Return the amount if it is positive. Reversals, zeros and missing values become null."""
    return when(col(amount_col) > 0, col(amount_col))


def is_blank(text_col: str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return coalesce(trim(text_col), lit("")) == ""


def parse_small_integer(text_col: str) -> Column:
    """Trim spaces and parse one to four ASCII digits as an integer. Other input becomes null."""
    trimmed = trim(text_col)
    return when(trimmed.rlike(r"\A[0-9]{1,4}\z"), trimmed.try_cast("int"))


def stable_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in (0, 1] that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 11) + 1) / float(1 << 53)

"""Month arithmetic that converts date-range conditions to integer ranges and bitmasks.

Dates and day counts are passed as column names or SQL expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class MonthSpan(NamedTuple):
    """An inclusive range of month indexes. It is empty if a bound is null or ``last < first``."""

    first: Column
    last: Column


def month_index(date_expr: str, offset: int = 0) -> Column:
    """Return a date's month index, ``12 * year + month - 1``, shifted by ``offset`` months."""
    return F.expr(f"12 * year({date_expr}) + month({date_expr}) + {offset - 1}")


def first_day(month: str) -> Column:
    """Convert a month index to the first day of that month."""
    return F.expr(f"make_date(int({month} div 12), {month} % 12 + 1, 1)")


def months_covered(start: str, end: str) -> MonthSpan:
    """Return the months fully contained in the period from ``start`` through ``end``."""
    day_before = f"date_sub({start}, 1)"
    day_after = f"date_add({end}, 1)"
    return MonthSpan(month_index(day_before, 1), month_index(day_after, -1))


def months_following(
    date_expr: str, max_days: str | int, min_days: int = 0
) -> MonthSpan:
    """Return the months that start ``min_days`` to ``max_days`` after ``date_expr``."""
    return MonthSpan(
        month_index(f"date_add({date_expr}, {min_days - 1})", 1),
        month_index(f"date_add({date_expr}, {max_days})"),
    )


def month_bit(date_expr: str) -> Column:
    """Return a bitmask with only the date's month set. January is the least significant bit."""
    return F.expr(f"shiftleft(1, month({date_expr}) - 1)")


def aggregate_by_month(agg_func: str, value: str, mask: str) -> Column:
    """Aggregate ``value`` per month over the rows with that ``mask`` bit set, defaulting to 0."""
    masked_exprs = (
        f"IF(({mask} & {1 << bit}) != 0, {value}, NULL)" for bit in range(12)
    )
    monthly_aggs = ", ".join(
        f"coalesce({agg_func}({expr}), 0)" for expr in masked_exprs
    )
    return F.expr(f"array({monthly_aggs})")

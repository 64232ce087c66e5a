"""Compact bitmask encoding of a person-month panel, with one bit per month.

A monthly boolean flag is stored as a bitmask in a column named ``<flag>_months``. The least
significant bit is January of the row's ``year``. Enrollment, fills, diagnoses and outcomes are all
encoded this way and merged with ``bit_or``. This replaces date-to-month range joins with a single
aggregation, which also deduplicates records and reduces a person with millions of rows to just a
few before the shuffle.

A panel has three representations, and is only expanded after all shuffles are complete:

*Packed* rows
    store five years in a 60-bit mask. Created by :func:`build_month_masks`.
*Person-years*
    store one year in a 12-bit mask, so each row can have an age. Monthly amounts are 12-element
    arrays named ``<value>_by_month``. Created by :func:`unpack_years`.
*Person-months*
    are ordinary rows with 0/1 flags. Created by :func:`explode_person_months`.

For example, a spell from 15 January through 30 April 2010 fully covers February to April. It is
encoded as the row ``year = 2010, enrolled_months = 0b1110``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, explode, explode_outer, expr, when

from kinrisk.config import Calendar
from kinrisk.functions.months import MonthSpan
from kinrisk.operators.frames import union_by_name

MASK_SUFFIX = "_months"
SERIES_SUFFIX = "_by_month"
COUNTS_SUFFIX = "_counts"

# Maximum number of 12-bit year masks that fit in a 64-bit integer.
PACKED_YEARS = 5

_FULL_YEAR_MASK = f"{(1 << 12) - 1}L"
_COUNT_BITS = 20


def mask(flag: str) -> Column:
    """Return the mask column for ``flag``."""
    return col(flag + MASK_SUFFIX)


def get_mask_columns(rows: DataFrame) -> list[str]:
    """Return the names of all mask columns."""
    return [column for column in rows.columns if column.endswith(MASK_SUFFIX)]


def subtract_mask(month_mask: Column, excluded_mask: Column) -> Column:
    """Clear the bits of ``month_mask`` that are set in ``excluded_mask``."""
    return month_mask.bitwiseAND(bitwise_not(excluded_mask))


def packed_month_mask(date_expr: str) -> Column:
    """Return the packed mask for the month of ``date_expr``, or null if outside the row's years."""
    return _shift_to_packed_year(
        f"year({date_expr})", f"shiftleft(1L, month({date_expr}) - 1)"
    )


def packed_year_mask(year: str) -> Column:
    """Return the packed mask for all months of ``year``, or null if outside the row's years."""
    return _shift_to_packed_year(year, _FULL_YEAR_MASK)


def build_month_masks(
    rows: DataFrame,
    span: MonthSpan,
    calendar: Calendar,
    keep_empty: bool = False,
    n_years: int = PACKED_YEARS,
) -> DataFrame:
    """Explode each row into one row per ``n_years`` block its span overlaps within the calendar.

    ``year`` is the block's first year and ``months`` is the span's mask. A row whose span has no
    months in the calendar is dropped, or kept once with a null year if ``keep_empty`` is set.
    """
    first = f"greatest(span_first, {calendar.first_month})"
    last = f"least(span_last, {calendar.last_month})"
    # greatest and least skip nulls, so the original span bounds must also be checked.
    has_months = f"span_first <= span_last AND {first} <= {last}"
    first_block = f"int({first} div {12 * n_years}) * {n_years}"
    block_years = f"sequence({first_block}, int({last} div 12), {n_years})"
    blocks = expr(f"IF({has_months}, {block_years}, NULL)")
    stop_bit = f"shiftleft(2L, least({last} - 12 * year, {12 * n_years - 1}))"
    start_bit = f"shiftleft(1L, greatest({first} - 12 * year, 0))"
    return (
        rows.withColumns({"span_first": span.first, "span_last": span.last})
        .withColumn("year", explode_outer(blocks) if keep_empty else explode(blocks))
        .selectExpr(
            "* EXCEPT (span_first, span_last)",
            f"IF(year IS NULL, 0, {stop_bit} - {start_bit}) AS months",
        )
    )


def build_flag_masks(
    rows: DataFrame,
    span: MonthSpan,
    calendar: Calendar,
    flags: Mapping[str, Column],
    person: str = "enrolid",
) -> DataFrame:
    """Build packed rows with one mask per flag, set to the row's span if the condition is true."""
    masks = (
        when(condition, col("months")).alias(name + MASK_SUFFIX)
        for name, condition in flags.items()
    )
    valid_rows = rows.filter(col(person).isNotNull())
    return build_month_masks(valid_rows, span, calendar).select(person, "year", *masks)


def merge_masks(
    rows: DataFrame,
    keys: Sequence[str] = ("enrolid",),
    aggregates: Iterable[Column] = (),
) -> DataFrame:
    """Group by ``keys`` and ``year``, computing each mask's bitwise OR and any ``aggregates``."""
    agg_exprs = (
        expr(f"coalesce(bit_or(`{name}`), 0) AS `{name}`")
        for name in get_mask_columns(rows)
    )
    return rows.groupBy(*keys, "year").agg(*agg_exprs, *aggregates)


def count_months(flag: str, window: str) -> Column:
    """Count, per month, the rows in the SQL ``window`` that have ``flag`` set.

    Widely spaced bits of a mask can be summed in one integer without carrying into each other, so
    20 sums cover all 60 months. Name the column ``<value>_counts`` and retain ``first_bit`` so that
    :func:`explode_person_months` can decode each month's count.
    """
    stride_mask = sum(1 << bit for bit in range(0, 12 * PACKED_YEARS, _COUNT_BITS))
    sums = (
        f"sum(shiftright({flag}{MASK_SUFFIX}, {shift}) & {stride_mask}L) OVER ({window})"
        for shift in range(_COUNT_BITS)
    )
    return expr(f"array({', '.join(sums)})")


def unpack_years(packed: DataFrame, within: str = "enrolled") -> DataFrame:
    """Explode packed rows into one row per year in which the ``within`` flag is set.

    Adds ``first_bit``, the year's bit offset in the packed mask.
    """

    def unpack_column(column: str) -> str:
        if column.endswith(MASK_SUFFIX):
            return f"int(shiftright(`{column}`, first_bit) & {_FULL_YEAR_MASK}) AS `{column}`"
        return "year + years_in AS year" if column == "year" else f"`{column}`"

    year_offsets = (
        f"posexplode(sequence(0, {12 * PACKED_YEARS - 1}, 12)) AS (years_in, first_bit)"
    )
    years = packed.selectExpr("*", year_offsets).selectExpr(
        *map(unpack_column, packed.columns), "first_bit"
    )
    return years.filter(f"`{within}{MASK_SUFFIX}` != 0")


def build_person_years(
    packed_dfs: Iterable[DataFrame], within: str = "enrolled"
) -> DataFrame:
    """Merge DataFrames of packed rows into person-years with a single shuffle."""
    return unpack_years(merge_masks(union_by_name(packed_dfs)), within)


def explode_person_months(years: DataFrame, within: str = "enrolled") -> DataFrame:
    """Explode person-years into one row per month in which the ``within`` flag is set.

    Adds ``month`` and ``first_date``. Each mask becomes a 0/1 flag and each monthly array becomes
    that month's value, with the suffix removed from the column name.
    """
    return (
        years.selectExpr("*", "posexplode(sequence(1, 12)) AS (bit, month)")
        .filter(f"{_month_flag_expr(within + MASK_SUFFIX)} = 1")
        .selectExpr(
            *map(_monthly_column_expr, years.columns),
            "month",
            "make_date(year, month, 1) AS first_date",
        )
    )


def _shift_to_packed_year(year: str, month_mask: str) -> Column:
    is_in_block = f"{year} >= year AND {year} < year + {PACKED_YEARS}"
    return expr(
        f"IF({is_in_block}, shiftleft({month_mask}, 12 * ({year} - year)), NULL)"
    )


def _month_flag_expr(column: str) -> str:
    return f"(shiftright(`{column}`, bit) & 1)"


def _monthly_column_expr(column: str) -> str:
    if column.endswith(MASK_SUFFIX):
        return f"{_month_flag_expr(column)} AS `{column.removesuffix(MASK_SUFFIX)}`"
    if column.endswith(SERIES_SUFFIX):
        return f"`{column}`[bit] AS `{column.removesuffix(SERIES_SUFFIX)}`"
    if column.endswith(COUNTS_SUFFIX):
        shift = f"(first_bit + bit) % {_COUNT_BITS}"
        field = f"shiftright(`{column}`[{shift}], first_bit + bit - {shift})"
        return f"int({field} & {(1 << _COUNT_BITS) - 1}) AS `{column.removesuffix(COUNTS_SUFFIX)}`"
    return f"`{column}`"

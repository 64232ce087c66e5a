"""Tests for interval merging against a reference implementation that enumerates days."""

from collections import Counter
from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from kinrisk.operators.intervals import (
    condense_whole_months,
    merge_condensed,
    merge_periods,
)
from kinrisk.sources.tables import literal_table

SCHEMA = "key bigint, dtstart date, dtend date"


def month_start(month_offset):
    return date(2011 + month_offset // 12, month_offset % 12 + 1, 1)


@st.composite
def periods(draw):
    """Generate mostly whole months, as in enrollment data, plus shifted, long or reversed periods."""
    month_offset = draw(st.integers(8, 26))
    day_offsets = st.sampled_from([0, 0, 0, 0, 0, -1, 1, 14, -45, 70])
    start = month_start(month_offset) + timedelta(draw(day_offsets))
    end = month_start(month_offset + 1) + timedelta(draw(day_offsets) - 1)
    return (
        draw(st.sampled_from([None, 1])),
        start,
        draw(st.sampled_from([end] * 9 + [None])),
    )


def reference_merge_intervals(rows, gap_days):
    valid_rows = [(key, start, end) for key, start, end in rows if end and start <= end]
    for key in {row[0] for row in valid_rows}:
        intervals = [
            (start, end) for row_key, start, end in valid_rows if row_key == key
        ]
        days = sorted(
            {a + timedelta(n) for a, b in intervals for n in range((b - a).days + 1)}
        )
        gap_indices = [
            n
            for n in range(1, len(days))
            if (days[n] - days[n - 1]).days > gap_days + 1
        ]
        for start_idx, end_idx in zip([0, *gap_indices], [*gap_indices, len(days)]):
            first_day, last_day = days[start_idx], days[end_idx - 1]
            yield key, first_day, last_day, sum(
                first_day <= start <= last_day for start, _ in intervals
            )


@settings(max_examples=25, deadline=None, derandomize=True)
@given(
    rows=st.lists(periods(), min_size=8, max_size=50),
    gap_days=st.sampled_from([0, 1, 30]),
)
def test_both_merge_strategies_match_reference(spark, rows, gap_days):
    df = literal_table(spark, rows, SCHEMA)
    expected = Counter(reference_merge_intervals(rows, gap_days))
    by_month_df = merge_condensed(condense_whole_months(df, ["key"]), ["key"], gap_days)
    assert Counter(merge_periods(df, ["key"], gap_days).collect()) == expected
    assert Counter(by_month_df.collect()) == expected


def test_condenses_year_of_monthly_records_to_one_row(spark):
    rows = [
        (1, month_start(n), month_start(n + 1) - timedelta(1)) for n in range(12)
    ] * 3
    condensed_df = condense_whole_months(literal_table(spark, rows, SCHEMA), ["key"])
    assert condensed_df.collect() == [(1, date(2011, 1, 1), date(2011, 12, 31), 36)]


def test_merge_is_idempotent(spark):
    rows = [
        (1, month_start(n), month_start(n + length))
        for n, length in [(0, 9), (2, 1), (12, 1)]
    ]
    merged_df = merge_periods(literal_table(spark, rows, SCHEMA), ["key"])
    assert sorted(merge_condensed(merged_df, ["key"]).collect()) == sorted(
        merged_df.collect()
    )
    assert merged_df.count() == 2

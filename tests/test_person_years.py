"""Check month bitmasks against brute-force date comparisons."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from kinrisk import Calendar
from kinrisk.functions.months import months_covered, months_following
from kinrisk.operators.households import with_household_id
from kinrisk.operators.panel import build_household_years
from kinrisk.operators.person_years import (
    build_flag_masks,
    explode_person_months,
    build_person_years,
)
from kinrisk.sources.tables import literal_table

# March 2014 through November 2016, which covers a leap day and two blocks of packed years.
CALENDAR = Calendar(2014 * 12 + 2, 2016 * 12 + 10)
MONTH_STARTS = [
    date(m // 12, m % 12 + 1, 1)
    for m in range(CALENDAR.first_month, CALENDAR.last_month + 2)
]
MONTH_RANGES = [
    (start, next_start - timedelta(1))
    for start, next_start in zip(MONTH_STARTS, MONTH_STARTS[1:])
]
DAYS = [date(2013, 1, 1) + timedelta(n) for n in range(1520)]


def reached(df, span):
    masks = build_flag_masks(df, span, CALENDAR, {"reached": lit(True)})
    years = build_person_years([masks], within="reached")
    return sorted(
        explode_person_months(years, within="reached")
        .select("enrolid", "first_date")
        .collect()
    )


@pytest.mark.parametrize(("min_days", "max_days"), [(0, 0), (0, 7), (0, 30), (1, 365)])
def test_months_following_matches_brute_force(spark, min_days, max_days):
    df = literal_table(
        spark, [*enumerate(DAYS), (-1, None)], "enrolid bigint, day date"
    )
    assert reached(df, months_following("day", max_days, min_days)) == [
        (enrolid, month_start)
        for enrolid, day in enumerate(DAYS)
        for month_start, _ in MONTH_RANGES
        if min_days <= (month_start - day).days <= max_days
    ]


def test_months_covered_handles_boundary_and_null_dates(spark):
    bounds = [None, date(1, 1, 1), date(9999, 12, 31)]
    bounds += [
        start + timedelta(offset)
        for start in MONTH_STARTS[::2]
        for offset in (-2, -1, 0, 1)
    ]
    periods = list(enumerate((start, end) for start in bounds for end in bounds))
    df = literal_table(
        spark, [(n, *dates) for n, dates in periods], "enrolid long, a date, b date"
    )
    assert reached(df, months_covered("a", "b")) == [
        (enrolid, month_start)
        for enrolid, (start, end) in periods
        for month_start, month_end in MONTH_RANGES
        if start and end and start <= month_start and month_end <= end
    ]


def test_household_ids_are_exact_for_any_64_bit_id(spark):
    ids = [0, 99, 100, -1, -100, 2**31 * 100 + 7, 2**53 + 107, 2**63 - 1]
    rows = with_household_id(literal_table(spark, zip(ids), "enrolid bigint")).collect()
    assert dict(rows) == {enrolid: enrolid // 100 for enrolid in ids}


def test_one_fill_exposes_all_other_members_of_max_size_household(spark):
    members = [
        (enrolid, 2011, 1980, 0b11, 0b10 * (enrolid == 750))
        for enrolid in range(699, 801)
    ]
    schema = "enrolid bigint, year int, dobyr int, enrolled_months int, prior_opioid_months int"
    panel = explode_person_months(
        build_household_years([literal_table(spark, members, schema)])
    ).collect()
    exposed = {(row.enrolid, row.month) for row in panel if row.prior_opioid_fam_expose}
    assert exposed == {(enrolid, 2) for enrolid in range(700, 800) if enrolid != 750}
    assert {(row.efamid, row.fam_size) for row in panel} == {(6, 1), (7, 100), (8, 1)}


def test_household_sizes_are_independent_across_60_packed_months(spark):
    rng = random.Random(0)
    masks = [2**60 - 1] + [rng.getrandbits(60) for _ in range(99)]
    members = [(700 + index, 2010, 1980, mask) for index, mask in enumerate(masks)]
    packed = literal_table(
        spark, members, "enrolid long, year int, dobyr int, enrolled_months long"
    )
    sizes = (
        explode_person_months(build_household_years([packed]))
        .select("first_date", "fam_size")
        .distinct()
    )
    expected = [sum(mask >> bit & 1 for mask in masks) for bit in range(60)]
    assert [size for _, size in sorted(sizes.collect())] == expected

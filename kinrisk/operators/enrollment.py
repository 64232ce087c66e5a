"""Enrollment spells and the months they cover."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, explode, lit, when

from kinrisk.config import Calendar
from kinrisk.functions.months import months_covered
from kinrisk.operators.households import with_household_id
from kinrisk.operators.intervals import (
    condense_whole_months,
    merge_condensed,
    merge_periods,
)
from kinrisk.operators.people import attach_demographics, remap_ids, with_dependent
from kinrisk.operators.person_years import mask, build_month_masks

LOCATION_COLUMNS = ("egeoloc", "msa")


def collapse_enrollment(
    enrollment: DataFrame, by: Sequence[str] = LOCATION_COLUMNS, gap_days: int = 0
) -> DataFrame:
    """Merge monthly enrollment records into spells. A change in ``by`` starts a new spell."""
    keys = ["new_enrolid", *by]
    return merge_condensed(condense_whole_months(enrollment, keys), keys, gap_days)


def cohort_enrollment(
    enrollment: DataFrame, enrollees: DataFrame, crosswalk: DataFrame, gap_days: int = 0
) -> DataFrame:
    """Build the cohort's enrollment spells, with demographics, both person IDs and household ID."""
    # Condense before joining to the cohort so that raw records are never shuffled.
    condensed = condense_whole_months(enrollment, ["new_enrolid", *LOCATION_COLUMNS])
    cohort_records = remap_ids(condensed, crosswalk.filter("in_cohort"))
    spells = merge_condensed(
        cohort_records, ["new_enrolid", "enrolid", *LOCATION_COLUMNS], gap_days
    )
    return with_household_id(attach_demographics(spells, enrollees)).select(
        "enrolid",
        "new_enrolid",
        "dtstart",
        "dtend",
        *LOCATION_COLUMNS,
        "dobyr",
        "sex",
        "efamid",
    )


def merge_continuous_enrollment(spells: DataFrame, gap_days: int = 0) -> DataFrame:
    """Merge each person's spells into continuous periods of 'medical' and 'drug' coverage."""
    benefits = when(col("rx") == 1, lit(["medical", "drug"])).otherwise(
        lit(["medical"])
    )
    periods = spells.withColumn("benefit", explode(benefits))
    n_days = datediff("dtend", "dtstart") + 1
    return merge_periods(periods, ["enrolid", "benefit"], gap_days).select(
        "enrolid", "benefit", "dtstart", "dtend", n_days.alias("n_days")
    )


def filter_continuously_enrolled(
    df: DataFrame, spells: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Keep rows where a single spell covers the person from ``start`` through ``end``."""
    return _join_coverage(df, spells, start, end, "left_semi")


def filter_unenrolled(df: DataFrame, spells: DataFrame, date_col: Column) -> DataFrame:
    """Keep rows where the person has no spell covering ``date_col``."""
    return _join_coverage(df, spells, date_col, date_col, "left_anti")


def _join_coverage(
    df: DataFrame, spells: DataFrame, start: Column, end: Column, how: str
) -> DataFrame:
    coverage = spells.selectExpr(
        "enrolid AS insured", "dtstart AS since", "dtend AS until"
    )
    same_person = col("enrolid") == col("insured")
    return df.join(
        coverage, [same_person, col("since") <= start, col("until") >= end], how
    )


def build_enrollment_masks(spells: DataFrame, calendar: Calendar) -> DataFrame:
    """Encode the months that each spell fully covers as the ``enrolled_months`` bitmask.

    A spell that covers no full month is kept with a null year to preserve the person's attributes.
    """
    packed = build_month_masks(
        spells, months_covered("dtstart", "dtend"), calendar, keep_empty=True
    )
    return packed.withColumnRenamed("months", "enrolled_months").drop(
        "dtstart", "dtend"
    )


def build_coverage_masks(spells: DataFrame, calendar: Calendar) -> DataFrame:
    """Build enrollment masks for plan periods, adding ``dependent`` and ``drug_benefit_months``."""
    packed = build_enrollment_masks(with_dependent(spells), calendar)
    return packed.withColumn(
        "drug_benefit_months", when(col("rx") == 1, mask("enrolled"))
    )

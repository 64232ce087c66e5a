"""Derive outcome events, washouts and case months from diagnoses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    desc,
    exists,
    explode,
    greatest,
    lag,
    least,
    lit,
    row_number,
    trunc,
    when,
    year,
)

from kinrisk.config import Calendar
from kinrisk.functions.months import MonthSpan, month_index
from kinrisk.operators.codes import starts_with_any
from kinrisk.operators.households import with_household_id
from kinrisk.operators.people import remap_ids
from kinrisk.operators.person_years import (
    MASK_SUFFIX,
    mask,
    build_month_masks,
    packed_month_mask,
)

STAY_COLUMNS = ("admdate", "disdate", "inpatient")

# Flag names and bit values used to encode the day of the month.
_CASE_DAY_BITS = {f"case_day_{bit}": bit for bit in (1, 2, 4, 8, 16)}


def unify_encounters(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Union inpatient and outpatient diagnoses, dropping rows with a null ``admdate``.

    An outpatient visit is treated as a one-day stay.
    """
    common_cols = ("new_enrolid", "dx")
    visit_dates = ("svcdate AS admdate", "svcdate AS disdate")
    stays = inpatient.selectExpr(*common_cols, "admdate", "disdate", "1 AS inpatient")
    visits = outpatient.selectExpr(
        *common_cols, *visit_dates, "0 AS inpatient", "emergency"
    )
    return stays.unionByName(visits, allowMissingColumns=True).filter(
        col("admdate").isNotNull()
    )


def filter_by_care_setting(encounters: DataFrame, settings: str) -> DataFrame:
    """Filter encounters by one of the ``CARE_SETTINGS``. A null ``emergency`` counts as false."""
    is_inpatient = col("inpatient") == 1
    conditions = {
        "emergency_or_inpatient": is_inpatient | col("emergency"),
        "inpatient": is_inpatient,
    }
    return encounters if settings == "any" else encounters.filter(conditions[settings])


def deduplicate_events(
    encounters: DataFrame, crosswalk: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per person, stay and value of ``by``, keyed by the insurer's ID.

    Deduplicating before the crosswalk join reduces skew from people with many encounters.
    """
    stays = encounters.select(*by, "new_enrolid", *STAY_COLUMNS).distinct()
    return remap_ids(stays, crosswalk).select(*by, "enrolid", *STAY_COLUMNS)


def event_gaps(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``days_since`` the previous event's discharge (0 if unknown) and ``is_first``.

    Pass complete histories: after a date filter, the earliest remaining event would be mistaken
    for the person's first.
    """
    person_window = Window.partitionBy(*by, "enrolid").orderBy(
        "admdate", desc("inpatient"), asc_nulls_last("disdate")
    )
    days_since = datediff("admdate", lag("disdate").over(person_window))
    return events.withColumns(
        {
            "days_since": coalesce(days_since, lit(0)),
            "is_first": row_number().over(person_window) == 1,
        }
    )


def is_incident(washout_days: Column | int, zero_gap_is_incident: bool) -> Column:
    """Check whether an event from :func:`event_gaps` follows the washout or is exempt from it.

    A first event is always exempt. ``zero_gap_is_incident`` also exempts an admission when the
    previous discharge date is the same day or unknown.
    """
    is_exempt = col("days_since") == 0 if zero_gap_is_incident else col("is_first")
    return (col("days_since") > washout_days) | is_exempt


def with_monthly_cases(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flag the earliest ``incident`` events of each person-month, ties included, with ``is_case``.

    ``in_both_settings`` is true if the ties include both an inpatient and an outpatient event.
    """
    person_month_window = Window.partitionBy(*by, "enrolid", "event_month")
    first_stay_date, first_visit_date = (
        F.min(
            when(col("incident") & (col("inpatient") == setting), col("admdate"))
        ).over(person_month_window)
        for setting in (1, 0)
    )
    is_earliest = col("admdate") == least(first_stay_date, first_visit_date)
    flags = {
        "is_case": col("incident") & is_earliest,
        "in_both_settings": coalesce(first_stay_date == first_visit_date, lit(False)),
    }
    with_month = events.withColumn("event_month", trunc("admdate", "month"))
    return with_month.withColumns(flags).drop("event_month")


def build_outcome_masks(
    events: DataFrame, calendar: Calendar, exclusion_days: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Build case and exclusion month masks from the output of :func:`with_monthly_cases`.

    ``overdose_case`` marks the month of a case, and ``second_case`` marks the same month if the
    case was seen in both settings. ``excluded`` runs from any event's admission until
    ``exclusion_days`` after its discharge, if the discharge date is known.
    """
    start_month = month_index("admdate")
    end_month = month_index(f"date_add(disdate, {exclusion_days})")
    packed = build_month_masks(
        events, MonthSpan(start_month, greatest(start_month, end_month)), calendar
    )
    case_mask = when(
        col("is_case"), packed_month_mask("admdate").bitwiseAND(col("months"))
    )
    return packed.select(
        "enrolid",
        "year",
        *keep,
        case_mask.alias("overdose_case_months"),
        when(col("in_both_settings"), case_mask).alias("second_case_months"),
        when(end_month >= start_month, col("months")).alias("excluded_months"),
    )


def with_case_days(outcomes: DataFrame) -> DataFrame:
    """Add the day of month of each case's ``admdate`` to the output of :func:`build_outcome_masks`.

    The day is encoded as five bit flags so that it propagates to the panel without a join.
    Decode it with :func:`case_date`.
    """
    day = dayofmonth("admdate")
    day_masks = {
        name + MASK_SUFFIX: when(day.bitwiseAND(bit) != 0, mask("overdose_case"))
        for name, bit in _CASE_DAY_BITS.items()
    }
    return outcomes.withColumns(day_masks)


def case_date() -> Column:
    """Decode a person-month's case date from the :func:`with_case_days` flags; null if no case."""
    day = sum(col(name) * bit for name, bit in _CASE_DAY_BITS.items())
    return when(col("overdose_case") == 1, date_add("first_date", day - 1))


def get_first_events(encounters: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return the date of each person's first encounter in any care setting as ``index_date``."""
    first_events = encounters.groupBy("new_enrolid").agg(
        F.min("admdate").alias("index_date")
    )
    return remap_ids(first_events, crosswalk).select("enrolid", "index_date")


def build_first_event_masks(first_events: DataFrame, calendar: Calendar) -> DataFrame:
    """Build outcome masks from the output of :func:`get_first_events`.

    Each event counts as a case and ends the person's time at risk.
    """
    exclusion_span = MonthSpan(month_index("index_date"), lit(calendar.last_month))
    return build_month_masks(first_events, exclusion_span, calendar).select(
        "enrolid",
        "year",
        packed_month_mask("index_date").alias("overdose_case_months"),
        col("months").alias("excluded_months"),
    )


def get_index_events(encounters: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return each person's first inpatient or emergency encounter."""
    acute_encounters = filter_by_care_setting(encounters, "emergency_or_inpatient")
    first_events = acute_encounters.groupBy("new_enrolid").agg(
        F.min("admdate").alias("index_date"),
        F.min(when(col("inpatient") == 1, col("admdate"))).alias("first_admission"),
    )
    is_inpatient = col("first_admission") == col("index_date")
    setting = when(is_inpatient, "inpatient").otherwise("emergency")
    return with_household_id(remap_ids(first_events, crosswalk)).select(
        "enrolid", "efamid", "index_date", setting.alias("setting")
    )


def get_qualifying_deaths(
    deaths: DataFrame, underlying: Sequence[str], contributing: Sequence[str]
) -> DataFrame:
    """Return each person's earliest qualifying ``death_date``.

    A death qualifies if its causes match both an ``underlying`` and a ``contributing`` code prefix.
    """
    has_contributing_cause = exists(
        "contributing", lambda cause: starts_with_any(cause, contributing)
    )
    return (
        deaths.filter(col("death_date").isNotNull())
        .filter(starts_with_any(col("underlying"), underlying) & has_contributing_cause)
        .groupBy("enrolid")
        .agg(F.min("death_date").alias("death_date"))
    )


def is_fatal(within_days: int) -> Column:
    """Check whether ``death_date`` is 0 to ``within_days`` days after ``admdate``. Never null."""
    return coalesce(
        datediff("death_date", "admdate").between(0, within_days), lit(False)
    )


def classify_fatality(
    events: DataFrame, deaths: DataFrame, within_days: int = 30
) -> DataFrame:
    """Classify each overdose date as fatal or not, and add qualifying deaths matching no claim."""
    claim_events = (
        events.select("enrolid", "admdate")
        .distinct()
        .selectExpr("enrolid", "admdate", "'claim' AS origin")
    )
    death_events = deaths.selectExpr(
        "enrolid", "death_date AS admdate", "'death' AS origin"
    )
    person_window = Window.partitionBy("enrolid")
    is_claim = col("origin") == "claim"
    return (
        claim_events.unionByName(death_events)
        .withColumn(
            "death_date", F.min(when(~is_claim, col("admdate"))).over(person_window)
        )
        .withColumn("fatal", is_fatal(within_days))
        .withColumn(
            "has_fatal_claim", bool_or(is_claim & col("fatal")).over(person_window)
        )
        .filter(is_claim | ~col("has_fatal_claim"))
        .select(
            "enrolid",
            col("admdate").alias("overdose_date"),
            "origin",
            "fatal",
            when(col("fatal"), col("death_date")).alias("death_date"),
        )
    )


def count_events_by_washout(events: DataFrame, washouts: Sequence[int]) -> DataFrame:
    """Count events from :func:`event_gaps` by washout length and year under each incidence rule."""
    washout = col("washout_days")
    person_counts = (
        events.withColumn("washout_days", explode(lit(list(washouts))))
        .groupBy("washout_days", year("admdate").alias("year"), "enrolid")
        .agg(
            count("*").alias("n_events"),
            count_if(is_incident(washout, zero_gap_is_incident=True)).alias(
                "n_incident"
            ),
            count_if(is_incident(washout, zero_gap_is_incident=False)).alias("n_new"),
        )
    )
    totals = (F.sum(name).alias(name) for name in ("n_events", "n_incident", "n_new"))
    return person_counts.groupBy("washout_days", "year").agg(
        *totals, count_if(col("n_new") > 0).alias("n_people")
    )

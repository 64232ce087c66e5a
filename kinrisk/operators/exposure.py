"""Own and household exposure to fills, measured at month starts or per-person anchor dates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    trunc,
    try_divide,
    unix_date,
    when,
)

from kinrisk.config import Calendar
from kinrisk.functions.months import aggregate_by_month, first_day, months_following
from kinrisk.functions.scalars import flag, household_id
from kinrisk.operators.frames import explode_records
from kinrisk.operators.households import (
    HOUSEHOLD_YEAR_KEYS,
    group_household_records,
    housemate_records,
    own_records,
    restrict_to_households,
    with_household_id,
)
from kinrisk.operators.person_years import (
    MASK_SUFFIX,
    build_flag_masks,
    build_month_masks,
    packed_year_mask,
)
from kinrisk.sources.scratch import materialize

OWN_EXPOSURE = "prior_opioid"
HOUSEHOLD_EXPOSURE = "prior_opioid_fam_expose"


def build_fill_masks(
    fills: DataFrame, calendar: Calendar, days: str | int, flags: Mapping[str, Column]
) -> DataFrame:
    """Build a mask per flag of months starting 0 to ``days`` days after a matching fill."""
    return build_flag_masks(fills, months_following("svcdate", days), calendar, flags)


def own_exposure(
    fills: DataFrame,
    calendar: Calendar,
    days: int,
    crosses_year: bool = True,
    further: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build the ``prior_opioid`` mask, plus one mask for each fill condition in ``further``.

    If ``crosses_year`` is false, a fill counts as exposure only within its delivery ``year``.
    """
    flags = {OWN_EXPOSURE: lit(True), **(further or {})}
    if crosses_year:
        return build_fill_masks(fills, calendar, days, flags)
    valid_fills = fills.dropna(subset="enrolid").withColumnRenamed(
        "year", "delivery_year"
    )
    in_year_mask = col("months").bitwiseAND(packed_year_mask("delivery_year"))
    masks = (
        when(condition, in_year_mask).alias(name + MASK_SUFFIX)
        for name, condition in flags.items()
    )
    packed = build_month_masks(valid_fills, months_following("svcdate", days), calendar)
    return packed.select("enrolid", "year", *masks)


def explode_exposure_months(fills: DataFrame, date_col: str, days: int) -> DataFrame:
    """Explode each fill into one row per month starting 0 to ``days`` days after ``date_col``.

    The start of the month is added as ``first_date``.
    """
    span = months_following(date_col, days)
    months = explode(when(span.first <= span.last, sequence(span.first, span.last)))
    exploded = fills.withColumn("reached", months)
    return exploded.withColumn("first_date", first_day("reached")).drop("reached")


def aggregate_fills_by_year(
    fills: DataFrame,
    calendar: Calendar,
    days: int,
    by: Sequence[str] = (),
    amounts: Sequence[str] = (),
) -> DataFrame:
    """Compute the exposed ``months`` and monthly ``amounts`` totals per person, year and ``by``."""
    sums = (
        aggregate_by_month("sum", amount, "months").alias(amount) for amount in amounts
    )
    span = months_following("svcdate", days)
    return (
        build_month_masks(fills.dropna(subset="enrolid"), span, calendar, n_years=1)
        .groupBy("enrolid", "year", *by)
        .agg(bit_or("months").cast("int").alias("months"), *sums)
    )


def attach_exposure(
    person_years: DataFrame,
    yearly_fills: DataFrame,
    by: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Add own and household exposure masks and the household's fill ``records`` to person-years.

    ``yearly_fills`` comes from :func:`aggregate_fills_by_year`. With ``by``, a person-year repeats
    for each value in its household. An inner join keeps only the households that have fills.
    """

    def union_masks(records: Column) -> Column:
        months = aggregate(
            records, lit(0), lambda acc, record: acc.bitwiseOR(record.months)
        )
        return coalesce(months, lit(0))

    # Reuse an existing ``efamid``: recomputing it makes Spark lose the table's bucketing.
    keyed = (
        person_years
        if "efamid" in person_years.columns
        else with_household_id(person_years)
    )
    joined = keyed.join(
        group_household_records(yearly_fills, by), HOUSEHOLD_YEAR_KEYS, how
    )
    return joined.withColumns(
        {
            OWN_EXPOSURE + MASK_SUFFIX: union_masks(own_records()),
            HOUSEHOLD_EXPOSURE + MASK_SUFFIX: union_masks(housemate_records()),
        }
    )


def join_fills_in_lookback(
    anchors: DataFrame, date_col: str, fills: DataFrame, days: int, how: str = "inner"
) -> DataFrame:
    """Join each anchor row to its household's fills from 0 to ``days`` days before ``date_col``.

    ``fills`` comes from :func:`get_household_fills`. Dates are binned by the lookback length, which
    turns the range join into an equi-join: each anchor is compared only with its household's fills
    in two bins. A left join returns a null-padded row for each of the two bins without a match.
    """

    def to_date_bin(column: str) -> Column:
        return floor(unix_date(column) / (days + 1))

    binned_anchors = with_household_id(anchors).withColumn(
        "block", explode(array(to_date_bin(date_col), to_date_bin(date_col) - 1))
    )
    binned_fills = fills.drop("efamid").withColumns(
        {
            "filler_efamid": household_id("filler_enrolid"),
            "fill_block": to_date_bin("fill_date"),
        }
    )
    days_before = datediff(date_col, "fill_date")
    join_conditions = [
        col("efamid") == col("filler_efamid"),
        col("block") == col("fill_block"),
        days_before.between(0, days),
    ]
    joined = binned_anchors.join(binned_fills, join_conditions, how).withColumn(
        "days_before", days_before
    )
    return joined.drop("block", "fill_block", "filler_efamid")


def get_household_fills(fills: DataFrame) -> DataFrame:
    """Return distinct non-null (``filler_enrolid``, ``fill_date``) pairs with their ``efamid``."""
    fill_dates = (
        fills.selectExpr("enrolid AS filler_enrolid", "svcdate AS fill_date")
        .dropna()
        .distinct()
    )
    return fill_dates.withColumn("efamid", household_id("filler_enrolid"))


def event_anchored_exposure(
    events: DataFrame, fills: DataFrame, days: int = 30
) -> DataFrame:
    """Compute exposure in the ``days`` before each overdose date and before its month's start."""
    overdoses = events.selectExpr("enrolid", "admdate AS overdose_date").distinct()
    # Extend the lookback because the month can start up to 30 days before the overdose.
    joined = _with_recent_fills(overdoses, "overdose_date", fills, days + 30)
    is_own = col("filler_enrolid") == col("enrolid")
    before_event = col("days_before") <= days
    before_month = datediff(trunc("overdose_date", "month"), "fill_date").between(
        0, days
    )
    return joined.groupBy("enrolid", "overdose_date").agg(
        F.max(flag(is_own & before_event)).alias("own_at_event"),
        F.max(flag(~is_own & before_event)).alias("fam_at_event"),
        F.min(when(~is_own & before_event, col("days_before"))).alias(
            "days_since_fam_fill"
        ),
        F.max(flag(is_own & before_month)).alias(OWN_EXPOSURE),
        F.max(flag(~is_own & before_month)).alias(HOUSEHOLD_EXPOSURE),
    )


def case_crossover(
    cases: DataFrame, fills: DataFrame, days: int, shift_days: int
) -> DataFrame:
    """Compare the ``days`` before each ``index_date`` with the same period ``shift_days`` earlier.

    Returns the 2x2 contingency table and the matched odds ratio, for own and for household fills.
    """
    lookback_days = days + shift_days
    days_before = col("days_before")
    joined = _with_recent_fills(cases, "index_date", fills, lookback_days)
    is_own = col("filler_enrolid") == col("enrolid")
    scopes = {"own": is_own, "household": ~is_own}
    periods = {"hazard": days_before <= days, "control": days_before >= shift_days}
    case_exposures = joined.groupBy("enrolid").agg(
        *(
            (count_if(in_scope & in_period) > 0).alias(f"{scope}_{period}")
            for scope, in_scope in scopes.items()
            for period, in_period in periods.items()
        )
    )

    def build_contingency_table(scope: str) -> dict[str, Column]:
        hazard = col(f"{scope}_hazard")
        control = col(f"{scope}_control")
        return {
            "scope": lit(scope),
            "n_both": count_if(hazard & control),
            "n_hazard_only": count_if(hazard & ~control),
            "n_control_only": count_if(~hazard & control),
            "n_neither": count_if(~hazard & ~control),
        }

    tables = case_exposures.agg(explode_records(map(build_contingency_table, scopes)))
    return tables.withColumn(
        "odds_ratio", try_divide("n_hazard_only", "n_control_only")
    )


def _with_recent_fills(
    cases: DataFrame, date_col: str, fills: DataFrame, days: int
) -> DataFrame:
    """Left-join cases to their household's fills in the lookback window.

    Few households have a case, so all other households' fills are filtered out before any shuffle.
    """
    materialized_cases = materialize(cases)
    household_fills = get_household_fills(
        restrict_to_households(fills, materialized_cases)
    )
    return join_fills_in_lookback(
        materialized_cases, date_col, household_fills, days, "left"
    )

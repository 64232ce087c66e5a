"""Transformations for the two study arms: the case cohort and the background (everyone else)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
    year,
)

from kinrisk.config import Calendar, StudyConfig
from kinrisk.functions.categories import first_match
from kinrisk.functions.months import MonthSpan, month_index
from kinrisk.operators.enrollment import build_enrollment_masks
from kinrisk.operators.events import (
    is_incident,
    build_outcome_masks,
    with_monthly_cases,
)
from kinrisk.operators.exposure import HOUSEHOLD_EXPOSURE, OWN_EXPOSURE, own_exposure
from kinrisk.operators.frames import union_sources
from kinrisk.operators.panel import build_household_years, months_at_risk
from kinrisk.operators.people import (
    DEPENDENT_CHILD,
    get_cohort_members,
    flag_membership,
    resolve_demographics,
    restrict_to_cohort,
    with_age,
    with_dependent,
)
from kinrisk.operators.person_years import (
    build_flag_masks,
    mask,
    merge_masks,
    explode_person_months,
    subtract_mask,
)
from kinrisk.operators.rates import count_person_time, pool_person_time

_MONTH_EXPRS = (
    "year",
    "month",
    "make_date(year, month, 1) AS first_date",
    "last_day(make_date(year, month, 1)) AS last_date",
)
STRATUM_COLUMNS = (
    "year",
    "month",
    "fam_size",
    "sex",
    "age",
    "dependent",
    OWN_EXPOSURE,
    HOUSEHOLD_EXPOSURE,
)

# Filter conditions by fill kind. Each kind gets exposure flags in addition to the overall flags.
FillKinds = Mapping[str, Column] | None
_KIND_PREFIXES = ("own_by_", "fam_by_")


def get_exposure_flag_names(kind: str) -> tuple[str, ...]:
    """Return the own and household exposure flag names for a fill kind."""
    return tuple(prefix + kind for prefix in _KIND_PREFIXES)


def get_kind_flag_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns holding per-kind exposure flags or their bitmasks."""
    return [name for name in df.columns if name.startswith(_KIND_PREFIXES)]


def background_panel(
    spells: DataFrame,
    fills: DataFrame,
    config: StudyConfig,
    fill_kinds: FillKinds = None,
) -> DataFrame:
    """Build person-months from non-cohort ``spells``. Anyone's fills can count toward exposure."""
    own_flags, household_flags = _build_exposure_flags(fill_kinds)
    enrollment = build_enrollment_masks(with_dependent(spells), config.arm_calendar)
    if not config.resolve_demographics_first:
        # In this mode, spells outside the calendar only affect a person's dependent status.
        enrollment = enrollment.filter("year IS NOT NULL OR dependent = 1")
    exposure = own_exposure(
        fills,
        config.arm_calendar,
        config.lookback_days,
        config.background_crosses_year,
        own_flags,
    )
    person_years = build_household_years(
        [enrollment, exposure], household_flags, _get_demographic_keys(config)
    )
    return _get_eligible_months(person_years, "enrolled", config).withColumn(
        "overdose_case", lit(0)
    )


def count_denominators(panel: DataFrame) -> DataFrame:
    """Count members as ``n`` by month, household size, demographics and exposure."""
    group_keys = (
        "fam_size",
        "dobyr",
        "sex",
        "dependent",
        OWN_EXPOSURE,
        HOUSEHOLD_EXPOSURE,
    )
    counts = panel.groupBy("year", "month", *group_keys).count()
    return counts.selectExpr(*_MONTH_EXPRS, *group_keys, "count AS n")


def case_years(
    cohort: DataFrame,
    fills: DataFrame,
    events: DataFrame,
    config: StudyConfig,
    fill_kinds: FillKinds = None,
) -> DataFrame:
    """Build the case arm's person-years, without demographics.

    Args:
        cohort: The cohort's enrollment spells.
        fills: Fills for the cohort or the full population. Only the cohort's fills are used.
        events: Outcome events with their gaps.
        config: The study configuration.
        fill_kinds: Fill kinds that get separate exposure flags.
    """
    calendar, (own_flags, household_flags) = config.arm_calendar, _build_exposure_flags(
        fill_kinds
    )
    incident = is_incident(config.washout_days, config.zero_gap_is_incident)
    cases = with_monthly_cases(events.withColumn("incident", incident))
    exposure = own_exposure(fills, calendar, config.lookback_days, further=own_flags)
    mask_dfs = [
        build_enrollment_masks(cohort, calendar).filter("year IS NOT NULL"),
        restrict_to_cohort(exposure, cohort, shrink=merge_masks),
        build_outcome_masks(cases, calendar, config.exclusion_days),
    ]
    second_case = lit(0) if config.one_case_per_month else mask("second_case")
    person_years = build_household_years(
        mask_dfs, household_flags, _get_demographic_keys(config)
    )
    return person_years.select(
        "enrolid",
        "efamid",
        "year",
        "first_bit",
        "fam_size_counts",
        mask(OWN_EXPOSURE),
        mask(HOUSEHOLD_EXPOSURE),
        *get_kind_flag_columns(person_years),
        mask("overdose_case"),
        second_case.alias("second_case_months"),
        months_at_risk(mask("overdose_case"), mask("excluded")).alias("at_risk_months"),
    )


def case_panel(
    person_years: DataFrame, cohort: DataFrame, spells: DataFrame, config: StudyConfig
) -> DataFrame:
    """Add demographics to :func:`case_years` output and explode to one row per month at risk."""
    return case_months(person_years, case_people(cohort, spells), config)


def case_people(cohort: DataFrame, spells: DataFrame) -> DataFrame:
    """Return one row per cohort member with birth year, sex and the ``dependent`` flag."""
    dependents = spells.filter(col("emprel") == DEPENDENT_CHILD)
    return flag_membership(resolve_demographics(cohort), dependents, "dependent")


def case_months(
    person_years: DataFrame, demographics: DataFrame, config: StudyConfig
) -> DataFrame:
    """Build the same panel as :func:`case_panel` from precomputed :func:`case_people` output."""
    # Materialized person-years compress so well that, without the hint, Spark would mistake them
    # for the smaller side of the join.
    enriched_years = with_age(
        person_years.join(demographics.hint("shuffle_hash"), "enrolid")
    )
    person_months = _get_eligible_months(enriched_years, "at_risk", config)
    return person_months.withColumn(
        "copy", explode(sequence(lit(0), "second_case"))
    ).selectExpr(
        *_MONTH_EXPRS,
        *(
            "enrolid",
            "efamid",
            "fam_size",
            OWN_EXPOSURE,
            HOUSEHOLD_EXPOSURE,
            "overdose_case",
        ),
        *("dobyr", "sex", "age", "dependent"),
        *get_kind_flag_columns(person_months),
    )


def count_outcomes(panel: DataFrame, *group_keys: str) -> DataFrame:
    """Count overdoses and person-months (including case months) by stratum and ``group_keys``."""
    return count_person_time(panel, *group_keys, *STRATUM_COLUMNS).select(
        *group_keys, *STRATUM_COLUMNS, "n_overdose", "n_enroll"
    )


def count_case_attrition(
    cases: DataFrame, crosswalk: DataFrame, cohort: DataFrame, config: StudyConfig
) -> DataFrame:
    """Count case person-months by year and ``fate``: 'counted' or the exclusion reason."""
    calendar = config.arm_calendar
    cases_with_year = cases.withColumn("year", year("first_date"))
    person_years = build_household_years(
        [build_enrollment_masks(cohort, calendar)],
        split_by=_get_demographic_keys(config),
    )
    enrolled_months = explode_person_months(
        person_years.join(cases_with_year, ["enrolid", "year"], "left_semi")
    )
    household_sizes = enrolled_months.select(
        "enrolid", "first_date", "fam_size"
    ).distinct()
    enriched_cases = cases_with_year.join(
        household_sizes, ["enrolid", "first_date"], "left"
    )
    enriched_cases = flag_membership(
        enriched_cases, crosswalk.filter("in_cohort"), "on_roster"
    )
    enriched_cases = flag_membership(enriched_cases, cohort, "has_spell")
    in_calendar = month_index("first_date").between(
        calendar.first_month, calendar.last_month
    )
    status_conditions = {
        "counted": col("fam_size") >= config.min_household_size,
        "household_too_small": isnotnull("fam_size"),
        "outside_calendar": ~in_calendar,
        "not_on_roster": col("on_roster") == 0,
        "no_cohort_spell": col("has_spell") == 0,
    }
    status = first_match(status_conditions, "month_not_covered").alias("fate")
    return enriched_cases.groupBy("year", status).agg(count("*").alias("n_case_months"))


def union_panels(background_df: DataFrame, case_df: DataFrame) -> DataFrame:
    """Union the person-months of both arms, tagging each row with its ``arm``."""
    combined_df = union_sources(
        {"background": background_df, "case": case_df}, tag="arm"
    )
    return combined_df.select(
        "arm",
        "enrolid",
        *STRATUM_COLUMNS,
        "overdose_case",
        *get_kind_flag_columns(combined_df),
    )


def pool_arms(background_counts: DataFrame, case_counts: DataFrame) -> DataFrame:
    """Sum the counts of both arms by stratum."""
    count_exprs = ("0 AS n_overdose", "n AS n_enroll")
    background = with_age(background_counts).selectExpr(*STRATUM_COLUMNS, *count_exprs)
    pooled = pool_person_time(background.unionByName(case_counts), *STRATUM_COLUMNS)
    return pooled.select(*case_counts.columns)


def count_split_household_months(
    mask_dfs: Iterable[DataFrame], cohort: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count person-months with a household member enrolled in the other arm, by year and arm.

    ``mask_dfs`` hold enrollment and own exposure for the full population. In addition to
    ``n_split``, the result counts split months with no other household member in the same arm
    (``n_seen_alone``) and months of household exposure due solely to fills in the other arm
    (``n_exposed_across``).

    Cohort membership is encoded as an extra bitmask, so assigning arms needs no join. Months are
    counted directly from the bitmasks without being exploded into rows.
    """
    calendar_span = MonthSpan(lit(calendar.first_month), lit(calendar.last_month))
    cohort_masks = build_flag_masks(
        get_cohort_members(cohort), calendar_span, calendar, {"in_cohort": lit(True)}
    )
    arm_masks = {
        "case": mask("in_cohort"),
        "background": bitwise_not(mask("in_cohort")),
    }
    flags_by_arm = {
        f"{flag}_{arm}": mask(flag).bitwiseAND(arm_mask)
        for flag in ("enrolled", OWN_EXPOSURE)
        for arm, arm_mask in arm_masks.items()
    }
    is_case = mask("in_cohort") != 0

    def get_household_mask(flag: str, same_arm: bool) -> Column:
        case_mask, background_mask = (mask(f"{flag}_{arm}") for arm in arm_masks)
        return when(is_case == same_arm, case_mask).otherwise(background_mask)

    split_mask = get_household_mask("enrolled", same_arm=False)
    metric_masks = {
        "n_person_months": mask("enrolled"),
        "n_split": split_mask,
        "n_seen_alone": subtract_mask(
            split_mask, get_household_mask("enrolled", same_arm=True)
        ),
        "n_exposed": mask(HOUSEHOLD_EXPOSURE),
        "n_exposed_across": subtract_mask(
            mask(HOUSEHOLD_EXPOSURE), get_household_mask(OWN_EXPOSURE, same_arm=True)
        ),
    }
    count_exprs = {
        name: bit_count(bits.bitwiseAND(mask("enrolled")))
        for name, bits in metric_masks.items()
    }
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
    return (
        build_household_years([*mask_dfs, cohort_masks], flags_by_arm)
        .withColumns(
            {"arm": when(is_case, "case").otherwise("background"), **count_exprs}
        )
        .groupBy("efamid", "year", "arm")
        .agg(*sum_exprs)
        .groupBy("year", "arm")
        .agg(
            *sum_exprs[:2],
            count_if(col("n_split") > 0).alias("n_split_households"),
            *sum_exprs[2:],
        )
    )


def _build_exposure_flags(
    fill_kinds: FillKinds,
) -> tuple[dict[str, Column], dict[str, str]]:
    """Map own exposure flags to their conditions, and household flags to their source flags."""
    flag_names = {kind: get_exposure_flag_names(kind) for kind in fill_kinds or {}}
    own_flags = {
        own_flag: fill_kinds[kind] for kind, (own_flag, _) in flag_names.items()
    }
    return own_flags, {
        household_flag: own_flag for own_flag, household_flag in flag_names.values()
    }


def _get_eligible_months(
    person_years: DataFrame, mask_name: str, config: StudyConfig
) -> DataFrame:
    person_months = explode_person_months(person_years, mask_name)
    if config.min_household_size <= 1:
        return person_months
    return person_months.filter(col("fam_size") >= config.min_household_size)


def _get_demographic_keys(config: StudyConfig) -> tuple[str, ...]:
    return () if config.resolve_demographics_first else ("dobyr", "sex")

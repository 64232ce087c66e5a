"""Jobs that expose the study's intermediate results, for tracing a count back to its records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.operators import arms, enrollment, events, exposure
from kinrisk.operators.households import with_household_id
from kinrisk.operators.panel import build_household_years
from kinrisk.operators.person_years import explode_person_months, build_person_years
from kinrisk.plans.inputs import Inputs
from kinrisk.plans.study import Study
from kinrisk.sources.catalog import InputSource


def collapse_enrollment(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Merge all monthly enrollment records into spells per person and location."""
    detail_df = Inputs(spark, folder).table("enrollment_detail")
    return enrollment.collapse_enrollment(detail_df, gap_days=config.spell_gap_days)


def household_sizes(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Return every fully enrolled person-month with its household size and drug benefit."""
    months_df = explode_person_months(
        build_household_years([Inputs(spark, folder, config).coverage()])
    )
    return months_df.select(
        "enrolid", "first_date", "efamid", "fam_size", "drug_benefit"
    )


def own_exposure(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Return the exposure months after each person's own opioid fills, regardless of enrollment."""
    exposed_df = build_person_years(
        [Inputs(spark, folder, config).own_exposure()], within=exposure.OWN_EXPOSURE
    )
    return explode_person_months(exposed_df, within=exposure.OWN_EXPOSURE).select(
        "enrolid", "first_date"
    )


def household_fills(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Return each member's opioid fill dates in the lookback window, per household and month."""
    fills_df = exposure.get_household_fills(Inputs(spark, folder).opioid_fills)
    exposure_df = exposure.explode_exposure_months(
        fills_df, "fill_date", config.lookback_days
    )
    in_study_df = exposure_df.filter(
        year("first_date").between(config.first_year, config.last_year)
    )
    return in_study_df.select("efamid", "first_date", "filler_enrolid", "fill_date")


def monthly_cases(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Return the earliest incident overdose in each person-month, with one row per care setting."""
    inputs = Inputs(spark, folder, config)
    cases_df = events.with_monthly_cases(
        inputs.with_incident(inputs.overdoses())
    ).filter("is_case")
    columns = (
        "trunc(admdate, 'month') AS first_date",
        "admdate AS overdose_date",
        "inpatient",
    )
    return (
        with_household_id(cases_df).selectExpr("enrolid", "efamid", *columns).distinct()
    )


def exclusion_months(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Return the person-months during and just after an overdose, which count only as cases."""
    inputs = Inputs(spark, folder, config)
    excluded_df = build_person_years(
        [inputs.new_event_masks(inputs.overdoses())], within="excluded"
    )
    return explode_person_months(excluded_df, within="excluded").select(
        "enrolid", "first_date"
    )


def case_attrition(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Count the incident overdose months retained in or excluded from the case arm, per year."""
    cases_df = (
        monthly_cases(spark, folder, config).select("enrolid", "first_date").distinct()
    )
    cohort_df = Study(spark, folder, config=config).cohort_enrollment()
    return arms.count_case_attrition(
        cases_df, Inputs(spark, folder).table("crosswalk"), cohort_df, config
    )

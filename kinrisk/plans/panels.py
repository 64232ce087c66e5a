"""Jobs that build full-population person-month panels with exposure, dose and covariates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kinrisk.conditions import COMEDICATIONS, RISK_FACTOR_WEIGHTS
from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.functions.scalars import flag
from kinrisk.operators import covariates
from kinrisk.operators.dose import with_opioid_type
from kinrisk.operators.events import case_date
from kinrisk.operators.exposure import (
    HOUSEHOLD_EXPOSURE,
    OWN_EXPOSURE,
    attach_exposure,
    aggregate_fills_by_year,
)
from kinrisk.operators.panel import count_people_and_households, build_household_years
from kinrisk.operators.people import FEMALE
from kinrisk.operators.person_years import explode_person_months, build_person_years
from kinrisk.plans.inputs import Inputs
from kinrisk.sources.catalog import InputSource

PERSON_MONTH_KEYS = ("enrolid", "first_date")
_PANEL_COLUMNS = (
    *PERSON_MONTH_KEYS,
    "year",
    "efamid",
    "fam_size",
    "age",
    "sex",
    "dependent",
    OWN_EXPOSURE,
    HOUSEHOLD_EXPOSURE,
)


def exposure_panel(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """List fully enrolled person-months with household size, demographics and opioid exposure."""
    inputs = Inputs(spark, folder, config)
    person_years = build_household_years([inputs.coverage(), inputs.own_exposure()])
    return explode_person_months(person_years).select(*_PANEL_COLUMNS)


def analysis_panel(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """List at-risk person-months in households of two or more, with at most one case each."""
    inputs = Inputs(spark, folder, config)
    panel = inputs.analysis_panel(inputs.dated_years())
    return panel.select(
        *_PANEL_COLUMNS, "overdose_case", case_date().alias("overdose_date")
    )


def monthly_exposure_counts(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Count people and households per month by drug benefit and own and household exposure."""
    inputs = Inputs(spark, folder, config)
    person_years = build_household_years([inputs.coverage(), inputs.own_exposure()])
    return count_people_and_households(
        person_years, ["drug_benefit", OWN_EXPOSURE, HOUSEHOLD_EXPOSURE]
    )


def exposure_by_opioid_type(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Flag own and household exposure by opioid type for each exposed person-month."""
    inputs = Inputs(spark, folder, config)
    fills = with_opioid_type(inputs.opioid_fills, inputs.table("drug_dictionary"))
    yearly_fills = aggregate_fills_by_year(
        fills, config.calendar, config.lookback_days, by=["opioid_type"]
    )
    person_years = attach_exposure(
        build_person_years([inputs.coverage()]), yearly_fills, ["opioid_type"], "inner"
    )
    exposed_months = explode_person_months(person_years).filter(
        col(OWN_EXPOSURE) + col(HOUSEHOLD_EXPOSURE) > 0
    )
    return exposed_months.select(
        *PERSON_MONTH_KEYS, "opioid_type", OWN_EXPOSURE, HOUSEHOLD_EXPOSURE
    )


def history_covariates(
    spark: SparkSession,
    folder: InputSource,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
    weights: Mapping[str, int] = RISK_FACTOR_WEIGHTS,
    history_days: int = 365,
) -> DataFrame:
    """Compute risk factor flags and a comorbidity index per person-month from prior diagnoses."""
    inputs = Inputs(spark, folder, config)
    person_months = explode_person_months(
        build_person_years([inputs.coverage(), inputs.history(weights, history_days)])
    )
    comorbidity_index = covariates.weighted_index(weights).alias("comorbidity_index")
    return person_months.select(*PERSON_MONTH_KEYS, *weights, comorbidity_index)


def comedication_covariates(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Flag recent benzodiazepine, stimulant and antidepressant fills for each person-month."""
    inputs = Inputs(spark, folder, config)
    person_months = explode_person_months(
        build_person_years([inputs.coverage(), inputs.comedication()])
    )
    return person_months.select(*PERSON_MONTH_KEYS, *COMEDICATIONS)


def area_covariates(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Add the MSA of residence, region, urban flag and median income to each person-month."""
    inputs = Inputs(spark, folder, config)
    person_years = build_household_years([inputs.coverage()], with_area=True)
    person_months = explode_person_months(
        covariates.with_area(person_years, inputs.table("areas"))
    )
    return person_months.select(
        *PERSON_MONTH_KEYS, "msa", "region_name", "urban", "median_income"
    )


def regional_prevalence(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Compute and classify each region's share of person-months with a recent opioid fill."""
    inputs = Inputs(spark, folder, config)
    person_years = build_household_years(
        [inputs.coverage(), inputs.own_exposure()], with_area=True
    )
    return covariates.compute_regional_prevalence(
        explode_person_months(person_years), inputs.table("areas"), OWN_EXPOSURE
    )


def baseline_characteristics(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Build a covariate balance table for person-time with and without household exposure."""
    inputs = Inputs(spark, folder, config)
    person_years = inputs.analysis_years(
        inputs.own_exposure(), inputs.history(), with_area=True
    )
    panel = inputs.analysis_panel(
        covariates.with_area(person_years, inputs.table("areas"))
    )
    covariate_panel = panel.withColumns(
        {
            "female": when(col("sex").isNotNull(), flag(col("sex") == FEMALE)),
            "urban": col("urban").cast("int"),
            "comorbidity_index": covariates.weighted_index(RISK_FACTOR_WEIGHTS),
        }
    )
    return covariates.build_balance_table(
        covariate_panel,
        HOUSEHOLD_EXPOSURE,
        measures=["age", "fam_size", "median_income", "comorbidity_index"],
        flags=["female", "dependent", OWN_EXPOSURE, "urban", *RISK_FACTOR_WEIGHTS],
    )

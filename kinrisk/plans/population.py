"""Jobs that describe the study population: enrollment, demographics and households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.operators import enrollment, households, panel, people
from kinrisk.plans.inputs import Inputs
from kinrisk.sources.catalog import InputSource


def continuous_enrollment(
    spark: SparkSession, folder: InputSource, gap_days: int = 0
) -> DataFrame:
    """Merge enrollment spells into continuous medical coverage and drug benefit periods."""
    return enrollment.merge_continuous_enrollment(
        Inputs(spark, folder).table("spells"), gap_days
    )


def resolve_demographics(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Resolve one birth year, sex and dependent flag per person, and report conflicting records."""
    inputs = Inputs(spark, folder)
    spells = people.with_dependent(inputs.table("spells"))
    demographics = people.resolve_demographics(spells, count_conflicts=True)
    return (
        households.with_household_id(demographics)
        .join(inputs.table("crosswalk"), "enrolid", "left")
        .fillna({"in_cohort": False})
        .select(
            "enrolid",
            "efamid",
            *people.DEMOGRAPHIC_AGGREGATES,
            "n_birth_years",
            "n_sexes",
            "in_cohort",
        )
    )


def household_cohort(
    spark: SparkSession, folder: InputSource, min_size: int = 2
) -> DataFrame:
    """Build a cohort of overdose patients and their housemates, with a minimum household size."""
    inputs = Inputs(spark, folder)
    return households.build_household_cohort(
        inputs.table("spells"), inputs.first_overdoses(), min_size
    )


def study_attrition(
    spark: SparkSession,
    folder: InputSource,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
    last_study_year: int = 2017,
) -> DataFrame:
    """Count the people, households and person-months remaining after each inclusion criterion."""
    return panel.compute_attrition(
        Inputs(spark, folder, config).coverage(), last_study_year
    )

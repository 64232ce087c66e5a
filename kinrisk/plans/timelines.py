"""Jobs that track exposure and dose at daily granularity instead of at the start of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.operators import dose, survival, timelines
from kinrisk.operators.events import is_incident
from kinrisk.plans.inputs import Inputs
from kinrisk.sources.catalog import InputSource
from kinrisk.sources.scratch import materialize


def exposure_intervals(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Split enrollment into intervals of constant own and household exposure, with their cases."""
    inputs = Inputs(spark, folder, config)
    incident_overdoses = inputs.overdoses().filter(
        is_incident(config.washout_days, zero_gap_is_incident=False)
    )
    first_day, last_day = config.first_and_last_day
    fills = materialize(inputs.opioid_fills.select("enrolid", "svcdate").dropna())
    return timelines.exposure_intervals(
        inputs.table("spells"),
        fills,
        incident_overdoses,
        first_day,
        last_day,
        config.lookback_days,
    )


def dose_timeline(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Build a timeline of each person's total daily MME, summing overlapping prescriptions."""
    inputs = Inputs(spark, folder)
    doses = dose.daily_dose(inputs.opioid_fills, inputs.table("drug_dictionary"))
    return timelines.dose_timeline(doses)


def overdose_risk_curves(
    spark: SparkSession,
    folder: InputSource,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
    baseline_days: int = 365,
) -> DataFrame:
    """Compute first-overdose risk after a household's first fill, for recipients and housemates.

    Only members continuously enrolled for the ``baseline_days`` before that fill are included.
    """
    inputs, (_, last_day) = Inputs(spark, folder, config), config.first_and_last_day
    spells = inputs.table("spells")
    overdoses = inputs.first_overdoses()
    follow_up_cohort = survival.build_follow_up_cohort(
        spells, inputs.opioid_fills, overdoses, last_day, baseline_days
    )
    return survival.compute_cumulative_risk(follow_up_cohort, ["role"])

"""Jobs that identify overdose events and measure prior exposure."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub

from kinrisk.conditions import OUTCOME_DEFINITIONS
from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.operators import events, exposure
from kinrisk.operators.codes import Condition
from kinrisk.operators.enrollment import filter_continuously_enrolled
from kinrisk.operators.households import with_household_id
from kinrisk.operators.intervals import merge_periods
from kinrisk.plans.inputs import Inputs
from kinrisk.sources.catalog import InputSource

_EVENT_COLUMNS = (*events.STAY_COLUMNS, "days_since", "is_first", "incident")


def overdose_events(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """List overdose events with days since the previous event and an incident flag."""
    inputs = Inputs(spark, folder, config)
    overdoses = with_household_id(inputs.with_incident(inputs.overdoses()))
    return overdoses.select("enrolid", "efamid", *_EVENT_COLUMNS)


def outcomes_by_definition(
    spark: SparkSession,
    folder: InputSource,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
    definitions: Mapping[str, Condition] = OUTCOME_DEFINITIONS,
) -> DataFrame:
    """List events with incident flags for any overdose, pharmaceutical overdose and dependence."""
    inputs = Inputs(spark, folder, config)
    outcomes = inputs.with_incident(inputs.events_by_definition(definitions))
    return outcomes.select("definition", "enrolid", *_EVENT_COLUMNS)


def washout_sensitivity(
    spark: SparkSession,
    folder: InputSource,
    washouts: Sequence[int] = (30, 90, 180, 365, 730),
) -> DataFrame:
    """Count yearly overdoses by washout length, with and without zero-day gaps as incident."""
    return events.count_events_by_washout(Inputs(spark, folder).overdoses(), washouts)


def index_events(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Find each person's first overdose treated in an emergency or inpatient setting."""
    inputs = Inputs(spark, folder)
    return events.get_index_events(
        inputs.overdose_encounters(), inputs.table("crosswalk")
    )


def classify_fatality(
    spark: SparkSession, folder: InputSource, fatal_within_days: int = 30
) -> DataFrame:
    """Classify overdoses as fatal or nonfatal from death records, adding deaths with no claim."""
    inputs = Inputs(spark, folder)
    return events.classify_fatality(
        inputs.overdoses(), inputs.overdose_deaths(), fatal_within_days
    )


def event_anchored_exposure(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Compare exposure anchored on the event date and the month start for incident overdoses."""
    inputs = Inputs(spark, folder, config)
    incident_events = inputs.with_incident(inputs.overdoses()).filter("incident")
    return exposure.event_anchored_exposure(
        incident_events, inputs.opioid_fills, config.lookback_days
    )


def case_crossover(
    spark: SparkSession,
    folder: InputSource,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
    shift_days: int = 90,
) -> DataFrame:
    """Compare each patient's exposure before the index overdose with an earlier control window."""
    inputs = Inputs(spark, folder, config)
    index_date = col("index_date")
    enrollment_periods = merge_periods(inputs.table("spells"), ["enrolid"])
    observation_start = date_sub(index_date, shift_days + config.lookback_days)
    cases = filter_continuously_enrolled(
        index_events(spark, folder), enrollment_periods, observation_start, index_date
    )
    return exposure.case_crossover(
        cases, inputs.opioid_fills, config.lookback_days, shift_days
    )

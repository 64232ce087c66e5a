"""Sensitivity analyses for uncleaned claims, month-start exposure and split households."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, day, last_day, lit

from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.functions.categories import exposure_group
from kinrisk.operators import arms, rates, repairs, timelines
from kinrisk.operators.events import is_incident
from kinrisk.operators.exposure import own_exposure
from kinrisk.operators.frames import explode_records, union_by_name
from kinrisk.operators.panel import build_household_years
from kinrisk.operators.person_years import explode_person_months
from kinrisk.plans.inputs import Inputs
from kinrisk.plans.study import Study
from kinrisk.session import run_concurrently
from kinrisk.sources.catalog import InputSource
from kinrisk.sources.scratch import materialize

DAYS_PER_MONTH = 365.25 / 12


def cleaned_claims_rates(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Compute the main rates on raw claims, after drug code repair, and after also netting reversals.

    The claims are read once and both arms are built once, with one pair of flags per stage.
    """
    inputs = Inputs(spark, folder, config)
    study = Study(spark, folder, config=config, save=["cohort_enrollment"])
    flagged_fills = repairs.flag_fills_by_stage(
        inputs.table("rx_claims"), inputs.opioid_codes
    )
    fills, cohort = run_concurrently(
        spark, lambda: materialize(flagged_fills), study.cohort_enrollment
    )

    stage_flags = {stage: col(stage) for stage in repairs.STAGES}
    case_years = arms.case_years(cohort, fills, inputs.overdoses(), config, stage_flags)
    panel = arms.union_panels(
        arms.background_panel(study.background_spells(), fills, config, stage_flags),
        arms.case_panel(case_years, cohort, inputs.table("spells"), config),
    )
    labels = (
        {
            "stage": lit(name),
            "exposure": exposure_group(*arms.get_exposure_flag_names(name)),
        }
        for name in stage_flags
    )
    counts = rates.count_person_time(panel, *arms.get_kind_flag_columns(panel))
    stage_counts = counts.select("n_enroll", "n_overdose", explode_records(labels))
    return _with_rate_ratios(
        rates.pool_person_time(stage_counts, "stage", "exposure"), within="stage"
    )


def interval_rate_ratios(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Compare rates based on daily exposure with rates based on month-start exposure.

    The day ``anchor`` counts all covered days; the month anchor counts only fully enrolled months.
    ``n_reclassified`` counts the overdoses whose exposure differs between the two anchors.
    """
    inputs = Inputs(spark, folder, config)
    lookback_days = config.lookback_days
    spells = inputs.table("spells")
    date_range = config.first_and_last_day
    incident_overdoses = inputs.overdoses().filter(
        is_incident(config.washout_days, zero_gap_is_incident=False)
    )
    fills, overdoses = run_concurrently(
        spark,
        lambda: materialize(inputs.opioid_fills.select("enrolid", "svcdate").dropna()),
        lambda: materialize(
            incident_overdoses.filter(col("admdate").between(*date_range))
        ),
    )

    intervals = timelines.exposure_intervals(
        spells, fills, overdoses, *date_range, lookback_days
    )
    by_day = intervals.select(
        *_anchor_exposure_columns("day", exposure_group("own_exposed", "fam_exposed")),
        "n_days",
    )
    person_years = build_household_years(
        [inputs.coverage(), own_exposure(fills, config.calendar, lookback_days)]
    )
    month_days = day(last_day("first_date")).alias("n_days")
    by_month = explode_person_months(person_years).select(
        *_anchor_exposure_columns("month", exposure_group()), month_days
    )

    labelled_overdoses = timelines.compute_exposure_by_anchor(
        overdoses, fills, spells, lookback_days
    )
    is_reclassified = (col("day") != col("month")).alias("is_reclassified")
    labels = (
        {"anchor": lit(anchor), "exposure": col(anchor)} for anchor in ("day", "month")
    )
    cases = labelled_overdoses.select(
        explode_records(labels), lit(True).alias("is_case"), is_reclassified
    )
    counts = (
        union_by_name([by_day, by_month, cases.dropna(subset="exposure")])
        .groupBy("anchor", "exposure")
        .agg(
            F.sum("n_days").alias("n_days"),
            count("is_case").alias("n_overdose"),
            count_if("is_reclassified").alias("n_reclassified"),
        )
    )
    person_month_counts = counts.withColumn("n_enroll", col("n_days") / DAYS_PER_MONTH)
    return _with_rate_ratios(person_month_counts, within="anchor").drop("n_enroll")


def split_household_audit(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Report how often the cohort roster splits a household across arms, and the exposure missed."""
    inputs = Inputs(spark, folder, config)
    cohort = Study(spark, folder, config=config, save=()).cohort_enrollment()
    masks = inputs.coverage(), inputs.own_exposure()
    return arms.count_split_household_months(masks, cohort, config.calendar)


def _anchor_exposure_columns(anchor: str, exposure: Column) -> tuple[Column, Column]:
    return lit(anchor).alias("anchor"), exposure.alias("exposure")


def _with_rate_ratios(counts: DataFrame, within: str) -> DataFrame:
    is_unexposed = col("exposure") == "none"
    ratios = rates.with_rate_ratios(counts, is_unexposed, [within])
    return rates.with_wald_interval(ratios, is_unexposed, [within])

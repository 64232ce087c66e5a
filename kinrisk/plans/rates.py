"""Jobs that compare overdose rates across exposure groups: own, household, joint and none."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, when

from kinrisk.conditions import OUTCOME_DEFINITIONS
from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.functions.categories import age_band, exposure_group
from kinrisk.operators import covariates, rates, sampling
from kinrisk.operators.codes import Condition
from kinrisk.operators.events import is_fatal
from kinrisk.operators.exposure import (
    HOUSEHOLD_EXPOSURE,
    OWN_EXPOSURE,
    build_fill_masks,
)
from kinrisk.operators.frames import explode_records
from kinrisk.operators.panel import analysis_months, build_household_years
from kinrisk.operators.person_years import mask, explode_person_months
from kinrisk.operators.rates import (
    count_person_time,
    pool_person_time,
    with_rate_ratios,
)
from kinrisk.plans.inputs import Inputs, filter_known_demographics
from kinrisk.plans.study import arm_panels
from kinrisk.sources.catalog import InputSource
from kinrisk.sources.tables import literal_table


def rate_table(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Compute rates and rate ratios by exposure, pooled over both study arms, with 95% CIs."""
    counts = count_person_time(
        arm_panels(spark, folder, config), _exposure_group_column()
    )
    return rates.with_wald_interval(
        with_rate_ratios(counts, _is_unexposed()), _is_unexposed()
    )


def age_specific_rates(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Compute rates, rate ratios and rate differences by exposure within each age band."""
    person_time = count_person_time(
        Inputs(spark, folder, config).analysis_panel(),
        "age",
        OWN_EXPOSURE,
        HOUSEHOLD_EXPOSURE,
    )
    counts = pool_person_time(
        person_time, age_band().alias("age_band"), _exposure_group_column()
    )
    return with_rate_ratios(counts, _is_unexposed(), ["age_band"], differences=True)


def standardized_rates(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Compute yearly age- and sex-standardized rates with and without household exposure."""
    inputs = Inputs(spark, folder, config)
    person_years = inputs.analysis_years(inputs.own_exposure()).withColumn(
        "age_band", age_band()
    )
    panel = inputs.analysis_panel(person_years)
    return rates.compute_standardized_rates(
        panel, ["year", HOUSEHOLD_EXPOSURE], strata=["age_band", "sex"]
    )


def stratified_rate_ratio(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Estimate the Mantel-Haenszel household rate ratio adjusted for year, sex, age and own use."""
    panel = Inputs(spark, folder, config).analysis_panel()
    return rates.compute_mantel_haenszel(
        panel, HOUSEHOLD_EXPOSURE, strata=["year", "sex", "age", OWN_EXPOSURE]
    )


def negative_control_rates(
    spark: SparkSession,
    folder: InputSource,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
    control: str = "antibiotic",
) -> DataFrame:
    """Compare household rate ratios for opioids and a negative control to detect confounding.

    ``control`` is a therapeutic class (``thercls``) from the drug dictionary.
    """
    if control == "opioid":
        raise ValueError("opioids cannot be their own control")
    inputs = Inputs(spark, folder, config)
    strata = ["year", "sex", "age", OWN_EXPOSURE]
    drug_masks = inputs.comedication(with_opioids=True, classes=[control])
    person_years = inputs.analysis_years(
        drug_masks, housemate_flags={"control_exposed": control}
    )
    flags = {"opioid": HOUSEHOLD_EXPOSURE, control: "control_exposed"}
    class_records = explode_records(
        {"drug_class": lit(name), "exposed": col(flags[name])} for name in flags
    )
    person_time = count_person_time(
        inputs.analysis_panel(person_years), *strata, *flags.values()
    )
    stratum_counts = rates.split_person_time(
        person_time.select("*", class_records), "exposed", "drug_class", *strata
    )
    pooled = rates.with_crude_interval(rates.pool_strata(stratum_counts, "drug_class"))
    rates_df = literal_table(spark, zip(flags), "drug_class string").join(
        pooled, "drug_class", "left"
    )
    ratio_columns = "crude_irr", "crude_low", "crude_high", "adjusted_irr"
    return rates_df.fillna(0, rates.TWO_BY_TWO_COLUMNS).select(
        "drug_class", *rates.TWO_BY_TWO_COLUMNS, *ratio_columns
    )


def emergency_inpatient_rates(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Compute rates by exposure, counting only overdoses in emergency or inpatient settings."""
    if config.care_settings == "any":
        config = replace(config, care_settings="emergency_or_inpatient")
    inputs = Inputs(spark, folder, config)
    is_admitted = F.max("inpatient").over(Window.partitionBy("enrolid", "admdate")) == 1
    case_masks = inputs.new_event_masks(
        inputs.overdoses().withColumn("stay", is_admitted), keep=("stay",)
    )
    outcomes = case_masks.withColumn(
        "admitted_months", when(col("stay"), mask("overdose_case"))
    )
    panel = inputs.analysis_panel(
        inputs.analysis_years(inputs.own_exposure(), outcomes=outcomes)
    )
    counts = panel.groupBy(_exposure_group_column()).agg(
        count("*").alias("n_enroll"),
        F.sum("overdose_case").alias("n_overdose"),
        F.sum("admitted").alias("n_inpatient"),
        F.sum(col("overdose_case") - col("admitted")).alias("n_emergency"),
    )
    return with_rate_ratios(counts, _is_unexposed())


def regional_rate_ratios(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Compute household exposure rate ratios by region and by prevalence level (high or low)."""
    inputs = Inputs(spark, folder, config)
    person_months = explode_person_months(
        inputs.analysis_years(inputs.own_exposure(), with_area=True)
    )
    is_at_risk = col("analysis") == 1
    count_conditions = {
        name: is_at_risk & condition
        for name, condition in rates.two_by_two_conditions(HOUSEHOLD_EXPOSURE).items()
    }
    level, region = "prevalence_level", "region_name"
    return (
        covariates.compute_regional_prevalence(
            person_months, inputs.table("areas"), OWN_EXPOSURE, count_conditions
        )
        .filter("months_exposed + months_unexposed > 0")
        .groupingSets([[level, region], [level]], level, region)
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
        .withColumn("irr", rates.crude_ratio())
    )


def lookback_sensitivity(
    spark: SparkSession,
    folder: InputSource,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
    lookbacks: Sequence[int] = (7, 30, 60, 90),
) -> DataFrame:
    """Compare rates by exposure across several lookback windows, scanning the claims once."""
    inputs = Inputs(spark, folder, config)
    lookback = col("lookback_days")
    fills = inputs.opioid_fills.withColumn(
        "lookback_days", explode(lit(list(lookbacks)))
    )
    own_flags = {f"own_{days}": lookback == days for days in lookbacks}
    housemate_flags = {f"housemate_{days}": f"own_{days}" for days in lookbacks}
    exposure_masks = build_fill_masks(
        fills, config.calendar, "lookback_days", own_flags
    )
    person_years = inputs.analysis_years(
        exposure_masks, housemate_flags=housemate_flags
    )
    exposure_records = explode_records(
        {
            "lookback_days": lit(days),
            "exposure": exposure_group(f"own_{days}", f"housemate_{days}"),
        }
        for days in set(lookbacks)
    )
    person_time = count_person_time(
        inputs.analysis_panel(person_years), *own_flags, *housemate_flags
    ).select("*", exposure_records)
    counts = pool_person_time(person_time, lookback, "exposure")
    return with_rate_ratios(counts, _is_unexposed(), ["lookback_days"])


def fatality_rates(
    spark: SparkSession,
    folder: InputSource,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
    fatal_within_days: int = 30,
) -> DataFrame:
    """Compute rates and rate ratios by exposure separately for fatal and nonfatal overdoses."""
    inputs = Inputs(spark, folder, config)
    overdoses = inputs.stored_overdoses().join(
        inputs.overdose_deaths(), "enrolid", "left"
    )
    classified_events = overdoses.withColumn("died", is_fatal(fatal_within_days))
    case_masks = inputs.new_event_masks(classified_events, keep=("died",))
    fatal_masks = case_masks.filter("died").select(
        "enrolid", "year", mask("overdose_case").alias("fatal_months")
    )
    panel = inputs.analysis_panel(
        inputs.analysis_years(inputs.own_exposure(), fatal_masks)
    )
    outcome_records = explode_records(
        {"outcome": lit(outcome), "n_overdose": col("n_overdose") * indicator}
        for outcome, indicator in {
            "fatal": col("fatal"),
            "nonfatal": 1 - col("fatal"),
        }.items()
    )
    person_time = count_person_time(
        panel, OWN_EXPOSURE, HOUSEHOLD_EXPOSURE, "fatal"
    ).select(_exposure_group_column(), "n_enroll", outcome_records)
    counts = pool_person_time(person_time, "outcome", "exposure")
    return with_rate_ratios(counts, _is_unexposed(), ["outcome"])


def outcome_definition_rates(
    spark: SparkSession,
    folder: InputSource,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
    definitions: Mapping[str, Condition] = OUTCOME_DEFINITIONS,
) -> DataFrame:
    """Repeat the primary analysis for each outcome definition, each with its own time at risk."""
    inputs = Inputs(spark, folder, config)
    outcomes = inputs.new_event_masks(
        inputs.events_by_definition(definitions), by=("definition",)
    )
    pivoted_columns = (
        when(col("definition") == name, mask(flag)).alias(f"{name}_{suffix}_months")
        for name in definitions
        for suffix, flag in (("case", "overdose_case"), ("excluded", "excluded"))
    )
    outcome_masks = outcomes.select("enrolid", "year", *pivoted_columns)
    person_years = build_household_years(
        [inputs.coverage(), inputs.own_exposure(), outcome_masks]
    )
    at_risk_masks = {
        f"{name}_at_risk_months": analysis_months(f"{name}_case", f"{name}_excluded")
        for name in definitions
    }
    totals = explode_records(
        {
            "definition": lit(name),
            "n_enroll": F.sum(f"{name}_at_risk"),
            "n_overdose": F.sum(f"{name}_case"),
        }
        for name in definitions
    )
    counts = (
        explode_person_months(person_years.withColumns(at_risk_masks))
        .filter(col("has_housemate") == 1)
        .groupBy(OWN_EXPOSURE, HOUSEHOLD_EXPOSURE)
        .agg(totals)
        .filter(col("n_enroll") > 0)
        .select("definition", _exposure_group_column(), "n_enroll", "n_overdose")
    )
    rates_df = with_rate_ratios(counts, _is_unexposed(), ["definition"])
    return rates_df.withColumnRenamed("n_overdose", "n_cases")


def bootstrap_rate_ratio(
    spark: SparkSession,
    folder: InputSource,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
    resamples: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Estimate a CI for the household exposure rate ratio using a household cluster bootstrap."""
    panel = Inputs(spark, folder, config).analysis_panel()
    return sampling.bootstrap_rate_ratio(panel, HOUSEHOLD_EXPOSURE, resamples, seed)


def risk_set_sample(
    spark: SparkSession,
    folder: InputSource,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
    n_controls: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Sample controls for each overdose from that month's risk set, matched on sex and age band."""
    inputs = Inputs(spark, folder, config)
    person_years = filter_known_demographics(
        inputs.analysis_years(inputs.own_exposure())
    )
    candidates = person_years.withColumn("decade", floor(col("age") / 10))
    return sampling.sample_risk_sets(
        candidates, ["sex", "decade"], HOUSEHOLD_EXPOSURE, n_controls, seed
    )


def _exposure_group_column() -> Column:
    return exposure_group(OWN_EXPOSURE, HOUSEHOLD_EXPOSURE).alias("exposure")


def _is_unexposed() -> Column:
    return col("exposure") == "none"

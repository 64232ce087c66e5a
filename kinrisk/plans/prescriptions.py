"""Jobs that measure opioid prescriptions: dose, duration, indication and unused supply."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.functions.categories import DOSE_DECIMALS
from kinrisk.models import clusters
from kinrisk.operators import dose, supply
from kinrisk.operators.frames import explode_records
from kinrisk.operators.person_years import explode_person_months, build_person_years
from kinrisk.operators.quantiles import compute_approx_quantiles, with_quantile_bands
from kinrisk.plans.inputs import Inputs
from kinrisk.sources.catalog import InputSource
from kinrisk.sources.scratch import materialize

_FILL_COLUMNS = ("enrolid", "ndcnum", "svcdate")


def daily_dose(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Compute the prescribed daily dose and MME per day for each opioid fill."""
    inputs = Inputs(spark, folder)
    doses = dose.daily_dose(inputs.opioid_fills, inputs.table("drug_dictionary"))
    return doses.select(
        *_FILL_COLUMNS, "daysupp", "metqty", "daily_dose", "mme_per_day"
    )


def unit_potency(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Compute MME per unit (pill, patch or ml), units dispensed and total MME per opioid fill."""
    fills = Inputs(spark, folder).dosed_fills()
    return fills.select(
        *_FILL_COLUMNS, "dose_unit", "mme_per_unit", "units", "total_mme"
    )


def household_dose(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Sum the MME and units dispensed to each person and their housemates before each month."""
    inputs = Inputs(spark, folder, config)
    person_months = explode_person_months(
        inputs.with_doses(build_person_years([inputs.coverage()]))
    )
    return person_months.select(
        "enrolid", "first_date", "own_mme", "own_units", "fam_mme", "fam_units"
    )


def dose_terciles(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Compute exact terciles of own and household dose across exposed person-months."""
    value, frequency = col("value"), col("n")
    mme_columns = {"own": "own_mme", "household": "fam_mme"}
    dose_records = explode_records(
        {"scope": lit(scope), "value": col(column)}
        for scope, column in mme_columns.items()
    )
    counts = (
        household_dose(spark, folder, config)
        .select(dose_records)
        .filter(value > 0)
        .groupBy("scope", value)
        .count()
        .groupBy("scope", F.round(value, DOSE_DECIMALS).alias("value"))
        .agg(F.sum("count").alias("n"))
    )
    return (
        with_quantile_bands(materialize(counts), ["scope"], n_bands=3)
        .groupBy("scope", col("band").alias("tercile"))
        .agg(
            F.sum(frequency).alias("n_months"),
            F.min(value).alias("min_mme"),
            F.max(value).alias("max_mme"),
            (F.sum(value * frequency) / F.sum(frequency)).alias("mean_mme"),
        )
    )


def approx_dose_quantiles(
    spark: SparkSession,
    folder: InputSource,
    percents: Sequence[int] = (10, 33, 50, 67, 90, 99),
) -> DataFrame:
    """Estimate percentiles of MME per fill, by delivery year and overall, to choose dose bands."""
    fills = (
        Inputs(spark, folder)
        .dosed_fills()
        .selectExpr("year", "total_mme AS mme")
        .dropna()
    )
    quantiles = compute_approx_quantiles(fills, "year", "mme", percents)
    return quantiles.selectExpr("year", "percent", "n AS n_fills", "mme")


def fill_episodes(
    spark: SparkSession,
    folder: InputSource,
    gap_days: int = 30,
    chronic_after_days: int = 30,
) -> DataFrame:
    """Group each person's opioid fills into acute or chronic episodes of continuous supply."""
    return supply.fill_episodes(
        Inputs(spark, folder).opioid_fills, gap_days, chronic_after_days
    )


def usage_pattern_clusters(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Cluster episodes into acute and chronic use for comparison with the fixed 30-day cutoff."""
    episodes = materialize(fill_episodes(spark, folder).drop("episode_end"))
    return clusters.cluster_usage_patterns(episodes)


def classify_indication(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Classify opioid fill days by the latest prior surgery, kidney stone or cancer diagnosis."""
    inputs = Inputs(spark, folder)
    fill_days = inputs.with_indication(supply.fill_days(inputs.opioid_fills))
    return fill_days.select(
        "enrolid", "svcdate", "diagnosis_date", "condition_group", "indication"
    )


def oversupply(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Compute the opioid supply left at the next fill, and that remainder minus the next supply."""
    return supply.oversupply(Inputs(spark, folder).opioid_fills)


def stockpile_balance(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Compute each person's running opioid supply balance, carrying unused supply forward."""
    return supply.compute_stockpile_balance(Inputs(spark, folder).opioid_fills)

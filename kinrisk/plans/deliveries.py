"""Jobs that validate, sample and reshape the delivered tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull

from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.operators import audits, claims
from kinrisk.operators.calendar import count_by_month, build_month_calendar
from kinrisk.operators.frames import union_by_name
from kinrisk.operators.households import with_household_id
from kinrisk.operators.people import validate_enrollees
from kinrisk.operators.person_years import explode_person_months, build_person_years
from kinrisk.plans.inputs import FILL_TABLES, Inputs
from kinrisk.sources.catalog import InputSource
from kinrisk.sources.stages import StageStore
from kinrisk.sources.tables import select_claims


def claims_quality_audit(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Count each delivery's duplicate, incomplete, malformed, late and out-of-coverage claims."""
    tables = map(
        Inputs(spark, folder).table, ("rx_claims", "spells", "drug_dictionary")
    )
    return audits.claims_quality_audit(*tables)


def monthly_volume(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Count enrollees, claims and diagnoses in every study month, to reveal gaps in deliveries."""
    inputs = Inputs(spark, folder, config)
    dates_by_metric = {
        "n_enrolled": explode_person_months(
            build_person_years([inputs.coverage()])
        ).select("first_date"),
        "n_claims": inputs.table("rx_claims").select("svcdate"),
        "n_inpatient": inputs.table("inpatient_visits").select("admdate"),
        "n_outpatient": inputs.table("outpatient_visits").select("svcdate"),
    }
    return count_by_month(build_month_calendar(spark, config.calendar), dates_by_metric)


def misfiled_fills(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Count the opioid fills whose service year differs from their source database's year."""
    fills = claims.with_shard_keys(Inputs(spark, folder).opioid_fills).filter(
        "service_year != year"
    )
    group_keys = ("source", "year", "service_year", "service_month", "service_shard")
    return fills.groupBy(*group_keys).agg(count("*").alias("n_fills"))


def normalize_enrollees(
    spark: SparkSession, folder: InputSource, output: str | None = None
) -> DataFrame:
    """Cast the enrollee columns and quarantine rows with an invalid birth year or sex."""
    validated = validate_enrollees(Inputs(spark, folder).table("enrollees"))
    output_columns = ("new_enrolid", "year", "source", "sex", "dobyr")
    is_valid = isnull("problem")
    stages = StageStore(spark, folder, output)
    checkpoints = [
        stages.checkpoint(
            "enrollees",
            lambda: validated.filter(is_valid).select(*output_columns),
            ["enrollees"],
        ),
        stages.checkpoint(
            "enrollee_quarantine", lambda: validated.filter(~is_valid), ["enrollees"]
        ),
    ]
    return union_by_name(checkpoints).select(*output_columns, "problem")


def trial_extract(
    spark: SparkSession,
    folder: InputSource,
    n_fills: int = 25,
    years: Sequence[int] | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Return a deterministic sample of opioid fills per year and source, for test runs."""
    fills = select_claims(Inputs(spark, folder).opioid_fills, years, sources)
    return claims.limit_per_shard(fills, n_fills)


def nest_household_fills(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    n_parts: int | None = None,
) -> DataFrame:
    """Store opioid fills as one nested record per household and month, plus a flattened copy.

    With ``n_parts``, records are split by a hash of each fill and their key includes ``part``.
    """
    stages = StageStore(spark, folder, output)
    settings = {"n_parts": n_parts}

    def build_nested_fills() -> DataFrame:
        fills = (
            Inputs(spark, folder).opioid_fills.dropna(subset="enrolid").drop("source")
        )
        group_keys = ["efamid", "year", "month"]
        if n_parts:
            fills = claims.with_record_part(fills, n_parts)
            group_keys = [*group_keys, "part"]
        return claims.nest_by_period(with_household_id(fills), group_keys)

    nested_fills = stages.checkpoint(
        "nested_fills", build_nested_fills, FILL_TABLES, settings
    )
    stages.checkpoint(
        "unpacked_fills",
        lambda: claims.flatten_periods(nested_fills),
        FILL_TABLES,
        settings,
    )
    return nested_fills

"""Jobs that store cleaned claims and measure the effect of cleaning on exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.operators import repairs
from kinrisk.operators.calendar import build_month_calendar, with_monthly_counts
from kinrisk.operators.exposure import (
    HOUSEHOLD_EXPOSURE,
    OWN_EXPOSURE,
    build_fill_masks,
)
from kinrisk.operators.panel import build_household_years
from kinrisk.operators.person_years import explode_person_months
from kinrisk.plans.inputs import FILL_TABLES, Inputs
from kinrisk.sources.catalog import InputSource
from kinrisk.sources.layouts import CLAIMS_BY_YEAR
from kinrisk.sources.stages import StageStore


def net_reversed_fills(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
) -> DataFrame:
    """Store fills net of reversals and count the exposed person-months lost by netting."""
    inputs = Inputs(spark, folder, config)
    stages = StageStore(spark, folder, output)
    claims = stages.checkpoint(
        "fill_fates",
        lambda: repairs.with_reversal_status(inputs.opioid_fills),
        FILL_TABLES,
    )
    status_conditions = {
        f"n_{status}": col("fate") == status
        for status in ("standing", "cancelled", "unmatched")
    }
    net_fills = claims.filter(status_conditions["n_standing"]).drop("fate")
    stages.checkpoint(
        "standing_fills", lambda: net_fills, FILL_TABLES, layout=CLAIMS_BY_YEAR
    )

    flags = {OWN_EXPOSURE: lit(True), "own_net": status_conditions["n_standing"]}
    exposure_masks = build_fill_masks(
        claims, config.calendar, config.lookback_days, flags
    )
    panel = explode_person_months(
        build_household_years(
            [inputs.coverage(), exposure_masks], {"fam_net": "own_net"}
        )
    )
    exposure_conditions = {
        "n_own": col(OWN_EXPOSURE) == 1,
        "n_own_lost": col(OWN_EXPOSURE) > col("own_net"),
        "n_fam": col(HOUSEHOLD_EXPOSURE) == 1,
        "n_fam_lost": col(HOUSEHOLD_EXPOSURE) > col("fam_net"),
    }
    months = build_month_calendar(spark, config.calendar).select("first_date")
    claim_counts = with_monthly_counts(months, claims, "svcdate", status_conditions)
    return with_monthly_counts(claim_counts, panel, "first_date", exposure_conditions)


def repair_drug_codes(
    spark: SparkSession, folder: InputSource, output: str | None = None
) -> DataFrame:
    """Store all claims with repaired drug codes and count opioid claims missed by exact matching."""
    inputs = Inputs(spark, folder)

    def repair_claims() -> DataFrame:
        return repairs.with_repaired_ndc(inputs.table("rx_claims"))

    repaired_claims = StageStore(spark, folder, output).checkpoint(
        "repaired_claims", repair_claims, ["rx_claims"]
    )
    return repairs.count_missed_claims(repaired_claims, inputs.opioid_codes)

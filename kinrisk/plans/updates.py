"""Jobs that incrementally update stored tables as deliveries arrive or code lists are extended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.operators import incremental, sketches
from kinrisk.operators.codes import (
    subtract_codes,
    compute_code_digest,
    get_code_list,
    filter_by_codes,
)
from kinrisk.operators.enrollment import LOCATION_COLUMNS
from kinrisk.operators.exposure import HOUSEHOLD_EXPOSURE, OWN_EXPOSURE, own_exposure
from kinrisk.operators.intervals import condense_whole_months
from kinrisk.operators.panel import build_household_years
from kinrisk.operators.person_years import mask
from kinrisk.plans.inputs import Inputs
from kinrisk.sources import files
from kinrisk.sources.catalog import Catalog, InputSource
from kinrisk.sources.delivery_table import DeliveryTable, partition_by_year
from kinrisk.sources.ledger import pending_deliveries
from kinrisk.sources.scratch import resolve_output_folder, scratch_scope
from kinrisk.sources.stages import StageStore


def merge_late_claims(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    history_through: int = 2018,
) -> DataFrame:
    """Merge late-arriving claims into the stored table of opioid fills per person-month.

    Applies the claims of every file, year and source not yet in the table's ledger. Years up to
    ``history_through`` are merged in one batch, and each later year in its own batch.
    """
    inputs = Inputs(spark, folder)
    table_path = f"{resolve_output_folder(spark, output)}/fill_months"
    table = incremental.open_fill_month_table(spark, table_path, inputs.opioid_codes)
    for delivery, fills in pending_deliveries(
        table, inputs.opioid_fills, history_through
    ):
        with scratch_scope():
            incremental.merge_fills(table, delivery, fills)
    return table.read()


def extend_enrollment_spells(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    history_through: int = 2018,
) -> DataFrame:
    """Upsert each delivery into the stored enrollment spells; late records may bridge gaps.

    Deliveries are discovered and batched as in :func:`merge_late_claims`.
    """
    keys = ["new_enrolid", *LOCATION_COLUMNS]
    table = incremental.open_period_table(
        spark, f"{resolve_output_folder(spark, output)}/spells", keys
    )
    enrollment_detail = Inputs(spark, folder).table("enrollment_detail")
    for delivery, records in pending_deliveries(
        table, enrollment_detail, history_through
    ):
        with scratch_scope():
            incremental.upsert_periods(
                table, delivery, condense_whole_months(records, keys), keys
            )
    return table.read()


def approx_exposed_population(
    spark: SparkSession, folder: InputSource, output: str | None = None
) -> DataFrame:
    """Estimate yearly and cumulative counts of people and households with an opioid fill.

    Each delivery is summarized into sketches once. Later runs read only claims from new files.
    """
    inputs = Inputs(spark, folder)
    output = resolve_output_folder(spark, output)
    table_path = f"{output}/population_summaries"
    settings = {"codes": compute_code_digest(inputs.opioid_codes)}
    table = DeliveryTable(
        spark,
        table_path,
        sketches.SUMMARY_SCHEMA,
        partition_by_year("year"),
        settings=settings,
    )
    for delivery, fills in pending_deliveries(table, inputs.opioid_fills):
        table.commit([delivery], sketches.summarize_population(fills), rebalance=False)
    return StageStore(spark, folder, output).checkpoint(
        "population_estimates",
        lambda: sketches.estimate_population(table.read()),
        tables=[],
        settings={"deliveries": files.digest(table.deliveries())},
    )


def backfill_added_codes(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
) -> DataFrame:
    """Store exposure flags for opioid list A, backfill list B's codes, and report the changes."""
    inputs = Inputs(spark, folder, config)
    calendar = config.calendar
    lookback_days = config.lookback_days
    claims = inputs.table("rx_claims")
    code_lists = inputs.table("opioid_code_lists")
    output = resolve_output_folder(spark, output)
    base_codes = get_code_list(code_lists, "A")
    table = incremental.open_exposure_table(
        spark, f"{output}/exposure_flags", calendar, lookback_days
    )
    source_signatures = [
        Catalog.of(folder).signature(spark, name) for name in ("rx_claims", "spells")
    ]
    base_delivery = (
        f"list A {files.digest([compute_code_digest(base_codes), *source_signatures])}"
    )
    if not table.deliveries():
        exposure_masks = own_exposure(
            filter_by_codes(claims, "ndcnum", base_codes), calendar, lookback_days
        )
        flags = {
            "own_months": mask(OWN_EXPOSURE).bitwiseAND(mask("enrolled")),
            "fam_months": mask(HOUSEHOLD_EXPOSURE).bitwiseAND(mask("enrolled")),
        }
        table.commit(
            [base_delivery],
            build_household_years([inputs.coverage(), exposure_masks]).withColumns(
                flags
            ),
        )
    elif base_delivery not in table.deliveries():
        raise ValueError(
            f"{output} was built with other claims, spells or codes in list A"
        )

    added_codes = subtract_codes(get_code_list(code_lists, "B"), base_codes)
    change_table = incremental.open_exposure_change_table(
        spark, f"{output}/exposure_changes"
    )
    delivery = f"list B {compute_code_digest(added_codes)}"
    fills = filter_by_codes(claims, "ndcnum", added_codes)
    return incremental.add_exposure(
        table, change_table, delivery, fills, calendar, lookback_days
    )

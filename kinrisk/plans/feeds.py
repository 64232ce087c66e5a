"""Incremental jobs that process files added since the last run on the same output, then stop.

Input is read from Parquet files in ``<landing>/<table>/``, by default with ``landing`` in the input
folder. Code lists and the crosswalk come from the input folder itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.operators.codes import filter_by_codes
from kinrisk.operators.enrollment import LOCATION_COLUMNS
from kinrisk.operators.events import filter_by_care_setting, unify_encounters
from kinrisk.plans.inputs import Inputs
from kinrisk.sources.catalog import Catalog, InputSource
from kinrisk.sources.scratch import resolve_output_folder
from kinrisk.sources.sqlite_shards import ingest_shards
from kinrisk.streaming import fills, overdoses
from kinrisk.streaming.arrivals import read_input_stream
from kinrisk.streaming.periods import stream_periods


def ingest_claim_shards(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    databases: str | None = None,
    table: str = "rx_claims",
) -> DataFrame:
    """Load new SQLite files, by default from ``<folder>/databases``, into ``<output>/<table>``."""
    databases_path = databases or f"{Catalog.of(folder).folder}/databases"
    return ingest_shards(
        spark, databases_path, f"{resolve_output_folder(spark, output)}/{table}", table
    )


def stream_extract_fills(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Append the opioid fills from new claim files to a store, with dose and payment lag."""
    inputs = Inputs(spark, folder)
    store_path = f"{resolve_output_folder(spark, output)}/live_fills"
    claims = _read_landing_stream(inputs, landing, "rx_claims")
    dictionary = inputs.table("drug_dictionary")
    return fills.stream_extract_fills(
        claims, inputs.opioid_codes, dictionary, store_path
    ).result()


def stream_household_exposure(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
    landing: str | None = None,
) -> DataFrame:
    """Update each household's monthly exposure from new claim files."""
    inputs = Inputs(spark, folder)
    store_path = f"{resolve_output_folder(spark, output)}/live_exposure"
    claims = _read_landing_stream(inputs, landing, "rx_claims")
    lookback_days = config.lookback_days
    return fills.stream_household_exposure(
        claims, inputs.opioid_codes, store_path, lookback_days
    ).result()


def stream_fill_episodes(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    landing: str | None = None,
    gap_days: int = 30,
) -> DataFrame:
    """Update prescription episodes from new claim files."""
    inputs = Inputs(spark, folder)
    store_path = f"{resolve_output_folder(spark, output)}/live_episodes"
    claims = _read_landing_stream(inputs, landing, "rx_claims")
    return fills.stream_fill_episodes(
        claims, inputs.opioid_codes, store_path, gap_days
    ).result()


def stream_enrollment_spells(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    landing: str | None = None,
    gap_days: int = 0,
) -> DataFrame:
    """Update enrollment spells from new files of monthly enrollment records."""
    records = _read_landing_stream(Inputs(spark, folder), landing, "enrollment_detail")
    store_path = f"{resolve_output_folder(spark, output)}/live_spells"
    return stream_periods(
        records, ["new_enrolid", *LOCATION_COLUMNS], store_path, gap_days
    ).result()


def stream_incident_events(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
    landing: str | None = None,
) -> DataFrame:
    """Update incident overdoses from new visit files."""
    inputs = Inputs(spark, folder)
    store_path = f"{resolve_output_folder(spark, output)}/live_events"
    visits = _read_overdose_stream(inputs, landing)
    crosswalk = inputs.table("crosswalk")
    return overdoses.stream_incident_events(
        visits, crosswalk, store_path, config
    ).result()


def stream_exposed_overdoses(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
    landing: str | None = None,
) -> DataFrame:
    """Join overdoses to housemates' fills, emitting each pair once both records have arrived."""
    inputs = Inputs(spark, folder)
    store_path = f"{resolve_output_folder(spark, output)}/live_pairs"
    claims = _read_landing_stream(inputs, landing, "rx_claims")
    crosswalk = inputs.table("crosswalk")
    opioid_fills = filter_by_codes(claims, "ndcnum", inputs.opioid_codes)
    visits = filter_by_care_setting(
        _read_overdose_stream(inputs, landing), config.care_settings
    )
    lookback_days = config.lookback_days
    return overdoses.stream_exposed_overdoses(
        opioid_fills, visits, crosswalk, store_path, lookback_days
    ).result()


def _read_landing_stream(inputs: Inputs, landing: str | None, table: str) -> DataFrame:
    folder = landing or f"{Catalog.of(inputs.folder).folder}/landing"
    return read_input_stream(inputs.spark, f"{folder}/{table}", table)


def _read_overdose_stream(inputs: Inputs, landing: str | None) -> DataFrame:
    visit_streams = (
        _read_landing_stream(inputs, landing, f"{visit_type}_visits")
        for visit_type in ("inpatient", "outpatient")
    )
    return filter_by_codes(
        unify_encounters(*visit_streams), "dx", inputs.overdose_codes().select("code")
    )

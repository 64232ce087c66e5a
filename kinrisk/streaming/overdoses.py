"""Tables maintained incrementally from streams of visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, sequence

from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.operators import events, incremental
from kinrisk.operators.exposure import join_fills_in_lookback
from kinrisk.operators.frames import union_by_name
from kinrisk.operators.households import restrict_to_households
from kinrisk.operators.people import remap_ids, restrict_to_cohort
from kinrisk.session import run_concurrently
from kinrisk.sources.delivery_table import (
    DeliveryTable,
    partition_by_bucket,
    partition_by_year,
)
from kinrisk.sources.scratch import cached, materialize
from kinrisk.streaming.arrivals import StreamingTable, for_each_delivery

_EVENTS_SCHEMA = "enrolid bigint, admdate date, disdate date, inpatient int, days_since int, incident boolean"
_DAYS_SCHEMA = "enrolid bigint, day date, delivery string"
_PAIRS_SCHEMA = "enrolid bigint, overdose_date date, filler_enrolid bigint, fill_date date, days_before int"


def stream_incident_events(
    encounters: DataFrame,
    crosswalk: DataFrame,
    folder: str,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
    every: str | None = None,
    n_buckets: int = 32,
) -> StreamingTable:
    """Maintain a table of incident events from a stream of outcome ``encounters``.

    A late visit can invalidate a stored case's washout or change its gap, so the table stores every
    event with an ``incident`` flag. It is partitioned into ``n_buckets`` by person. Each batch
    reads the affected buckets, recomputes its people's histories and upserts new or changed rows.
    """
    incidence_params = {
        "washout_days": config.washout_days,
        "zero_gap_is_incident": config.zero_gap_is_incident,
    }
    settings = {
        **incidence_params,
        "n_buckets": n_buckets,
        "care_settings": config.care_settings,
    }
    partition_spec = partition_by_bucket("enrolid", n_buckets)
    table = DeliveryTable(
        encounters.sparkSession,
        folder,
        _EVENTS_SCHEMA,
        partition_spec,
        settings=settings,
    )
    key_columns = ["enrolid", *events.STAY_COLUMNS]
    is_incident = events.is_incident(**incidence_params)

    def process_batch(delivery: str, batch: DataFrame) -> None:
        if delivery in table.deliveries():
            return
        incoming = materialize(events.deduplicate_events(batch, crosswalk))
        existing = restrict_to_cohort(table.read(table.parts_of(incoming)), incoming)
        histories = (
            union_by_name([existing, incoming])
            .groupBy(*key_columns)
            .agg(
                F.max("days_since").alias("stored_gap"),
                F.max("incident").alias("was_incident"),
            )
        )
        recomputed = events.event_gaps(histories).withColumn("incident", is_incident)
        updated = recomputed.filter(
            "NOT (days_since <=> stored_gap AND incident <=> was_incident)"
        )
        with cached(updated.select(*table.columns)) as changes:
            incremental.upsert(table, delivery, changes, key_columns)

    eligible_encounters = events.filter_by_care_setting(
        encounters, config.care_settings
    )
    query = for_each_delivery(eligible_encounters, folder, every, process_batch)
    return StreamingTable(
        query, lambda: table.read().filter("incident").drop("incident")
    )


def stream_exposed_overdoses(
    fills: DataFrame,
    encounters: DataFrame,
    crosswalk: DataFrame,
    folder: str,
    days: int = 30,
    every: str | None = None,
) -> StreamingTable:
    """Join overdoses to housemates' fills in the prior ``days``, appending each pair exactly once.

    New fill dates and overdose dates are first appended to two history tables, tagged with their
    batch. The join is incremental: within each household, new fills are joined to all overdoses,
    and new overdoses to fills from earlier batches.
    """
    spark = fills.sparkSession
    partition_spec = partition_by_year("year(day)")
    fill_days = DeliveryTable(
        spark, f"{folder}/fill_days", _DAYS_SCHEMA, partition_spec
    )
    overdose_days = DeliveryTable(
        spark, f"{folder}/overdose_days", _DAYS_SCHEMA, partition_spec
    )
    pairs = DeliveryTable(
        spark,
        f"{folder}/pairs",
        _PAIRS_SCHEMA,
        partition_by_year("year(fill_date)"),
        settings={"days": days},
    )

    def process_batch(delivery: str, batch: DataFrame) -> None:
        if delivery in pairs.deliveries():
            return
        batch_overdoses = remap_ids(
            batch.select("new_enrolid", "day").dropna().distinct(), crosswalk
        )
        batch_fills = batch.select("enrolid", "day").dropna().distinct()
        new_fills, new_overdoses = run_concurrently(
            batch.sparkSession,
            lambda: _store_new_days(fill_days, delivery, batch_fills),
            lambda: _store_new_days(overdose_days, delivery, batch_overdoses),
        )
        overdose_history = _read_history_window(overdose_days, new_fills, days)
        fill_history = _read_history_window(fill_days, new_overdoses, -days)
        new_pairs = [
            _pairs(overdose_history, new_fills, days),
            _pairs(
                new_overdoses, fill_history.filter(col("delivery") != delivery), days
            ),
        ]
        pairs.commit([delivery], union_by_name(new_pairs))

    claims = fills.selectExpr("enrolid", "svcdate AS day").dropna()
    combined = union_by_name(
        [claims, encounters.selectExpr("new_enrolid", "admdate AS day")]
    )
    return StreamingTable(
        for_each_delivery(combined, folder, every, process_batch), pairs.read
    )


def _store_new_days(
    history: DeliveryTable, delivery: str, days: DataFrame
) -> DataFrame:
    """Append and return the ``days`` not yet in ``history``. A replay returns the same rows."""
    incoming = materialize(days.select("enrolid", "day"))
    years = history.parts_of(incoming)
    if delivery not in history.deliveries():
        existing = restrict_to_cohort(history.read(years), incoming)
        new_days = incoming.join(existing, ["enrolid", "day"], "left_anti")
        history.commit([delivery], new_days.withColumn("delivery", lit(delivery)))
    return history.read(years).filter(col("delivery") == delivery)


def _read_history_window(
    history: DeliveryTable, incoming: DataFrame, days: int
) -> DataFrame:
    """Read the ``incoming`` households' history for the years within ``days`` of their dates."""
    window_years = explode(sequence(F.year("day"), F.year(date_add("day", days))))
    years = {year for (year,) in incoming.select(window_years).distinct().collect()}
    return restrict_to_households(history.read(years), incoming)


def _pairs(overdoses: DataFrame, fills: DataFrame, days: int) -> DataFrame:
    overdose_dates = overdoses.selectExpr("enrolid", "day AS overdose_date")
    fill_dates = fills.selectExpr("enrolid AS filler_enrolid", "day AS fill_date")
    pairs = join_fills_in_lookback(overdose_dates, "overdose_date", fill_dates, days)
    return pairs.filter("enrolid != filler_enrolid")

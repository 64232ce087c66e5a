"""Tables maintained incrementally from a stream of pharmacy claims."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    datediff,
    flatten,
    pmod,
    size,
    when,
)

from kinrisk.functions.scalars import IDS_PER_HOUSEHOLD, household_id
from kinrisk.operators import incremental, supply
from kinrisk.operators.codes import filter_by_codes
from kinrisk.operators.dose import with_unit_potency
from kinrisk.operators.exposure import explode_exposure_months
from kinrisk.sources.delivery_table import DeliveryTable, partition_by_year
from kinrisk.streaming.arrivals import (
    StreamingTable,
    for_each_delivery,
    resumable_writer,
)
from kinrisk.streaming.periods import stream_periods

_HOUSEHOLD_MONTHS_SCHEMA = "efamid bigint, first_date date, fill_days array<int>, fillers array<bigint>, last_svcdate date"


def stream_extract_fills(
    claims: DataFrame,
    codes: DataFrame,
    drug_dictionary: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingTable:
    """Append fills of listed drugs, with total MME and payment lag, to a year-partitioned table."""
    fills = with_unit_potency(
        filter_by_codes(claims, "ndcnum", codes), drug_dictionary
    ).select(
        *claims.columns, "total_mme", datediff("pddate", "svcdate").alias("lag_days")
    )
    data_path = f"{folder}/data"
    query = (
        resumable_writer(fills, folder, every)
        .partitionBy("year")
        .start(data_path, "parquet")
    )

    def read() -> DataFrame:
        return (
            claims.sparkSession.read.schema(fills.schema)
            .parquet(data_path)
            .select(*fills.columns)
        )

    return StreamingTable(query, read)


def stream_household_exposure(
    claims: DataFrame,
    codes: DataFrame,
    folder: str,
    days: int = 30,
    every: str | None = None,
) -> StreamingTable:
    """Track, per household and month, who filled a listed drug in the ``days`` before the month.

    Every member except the ``sole_filler`` is exposed through a housemate. Each month stores its
    distinct fill days, so duplicate and late claims merge correctly. This state is bounded by
    ``days + 1`` entries for each of the household's 100 IDs.
    """
    spark = claims.sparkSession
    partition_spec = partition_by_year("year(first_date)")
    table = DeliveryTable(
        spark, folder, _HOUSEHOLD_MONTHS_SCHEMA, partition_spec, settings={"days": days}
    )
    fills = (
        filter_by_codes(claims, "ndcnum", codes).select("enrolid", "svcdate").dropna()
    )

    def process_batch(delivery: str, batch: DataFrame) -> None:
        months = _explode_household_months(batch, days)
        incremental.merge_summaries(
            table, delivery, months, ["efamid", "first_date"], _combine
        )

    def read() -> DataFrame:
        return table.read().select(
            "efamid",
            "first_date",
            size("fill_days").cast("long").alias("n_fill_days"),
            size("fillers").alias("n_fillers"),
            when(size("fillers") == 1, col("fillers")[0]).alias("sole_filler"),
            "last_svcdate",
        )

    return StreamingTable(for_each_delivery(fills, folder, every, process_batch), read)


def stream_fill_episodes(
    claims: DataFrame,
    codes: DataFrame,
    folder: str,
    gap_days: int = 30,
    every: str | None = None,
) -> StreamingTable:
    """Maintain continuous prescription episodes. A late fill can merge existing episodes."""
    periods = supply.build_supply_periods(filter_by_codes(claims, "ndcnum", codes))
    episodes = stream_periods(periods, ["enrolid"], folder, gap_days, every)
    return replace(
        episodes, read=lambda: supply.describe_episodes(episodes.read()).drop("n_days")
    )


def _explode_household_months(fills: DataFrame, days: int) -> DataFrame:
    """Return a row per fill and exposure month. A fill day encodes the member and lookback day."""
    member_index = pmod("enrolid", IDS_PER_HOUSEHOLD).cast("int")
    fill_day = datediff("first_date", "svcdate") * IDS_PER_HOUSEHOLD + member_index
    return explode_exposure_months(fills, "svcdate", days).select(
        household_id().alias("efamid"),
        "first_date",
        array(fill_day).alias("fill_days"),
        array("enrolid").alias("fillers"),
        col("svcdate").alias("last_svcdate"),
    )


def _combine(months: DataFrame) -> DataFrame:
    def union_arrays(column: str) -> Column:
        return array_distinct(flatten(collect_set(column))).alias(column)

    return months.groupBy("efamid", "first_date").agg(
        union_arrays("fill_days"),
        union_arrays("fillers"),
        F.max("last_svcdate").alias("last_svcdate"),
    )

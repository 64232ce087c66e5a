"""Incremental table updates, applied one delivery at a time.

Each update reads the incoming rows and only the year partitions they can affect. The delivery is
committed together with its rows, which makes updates idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, date_sub, expr, lit, trunc

from kinrisk.config import Calendar
from kinrisk.functions.scalars import positive_or_null
from kinrisk.operators.codes import compute_code_digest
from kinrisk.operators.exposure import (
    HOUSEHOLD_EXPOSURE,
    OWN_EXPOSURE,
    attach_exposure,
    aggregate_fills_by_year,
)
from kinrisk.operators.frames import broadcast_if_small
from kinrisk.operators.intervals import merge_condensed
from kinrisk.operators.person_years import mask, explode_person_months
from kinrisk.sources.delivery_table import Delivery, DeliveryTable, partition_by_year
from kinrisk.sources.scratch import materialize


def merge_summaries(
    table: DeliveryTable,
    delivery: Delivery,
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``df`` into a summary table, using ``aggregate`` to combine rows with equal ``keys``.

    Only existing summaries whose keys appear in ``df`` are re-aggregated.
    """
    if delivery in table.deliveries():
        return
    if not table.parts():
        table.commit([delivery], aggregate(df))
        return
    incoming = materialize(aggregate(df))
    years = table.parts_of(incoming)
    existing = table.read(years).alias("stored")
    incoming_keys = broadcast_if_small(
        incoming.select(*keys).alias("arrived"), count_rows=True
    )
    matched, unchanged = (
        existing.join(incoming_keys, _build_join_conditions(keys), how)
        for how in ("semi", "anti")
    )
    merged = aggregate(matched.unionByName(incoming))
    table.commit([delivery], unchanged.unionByName(merged), replaces=years)


def upsert_periods(
    table: DeliveryTable,
    delivery: Delivery,
    periods: DataFrame,
    keys: Sequence[str],
    gap_days: int = 0,
) -> None:
    """Upsert condensed ``periods`` into a table from :func:`open_period_table`.

    Existing periods bridged by incoming ones are replaced by the merged period. Only periods within
    ``gap_days`` of their key's incoming date range are re-merged, and only the year partitions that
    contained them are rewritten.
    """
    if delivery in table.deliveries():
        return
    if not table.parts():
        table.commit([delivery], merge_condensed(periods, keys, gap_days))
        return
    incoming = materialize(periods)
    lower_bound = date_sub(F.min("dtstart"), gap_days + 1)
    upper_bound = date_add(F.max("dtend"), gap_days + 1)
    bounds = incoming.groupBy(*keys).agg(
        lower_bound.alias("since"), upper_bound.alias("until")
    )
    bounds = broadcast_if_small(bounds.alias("arrived"), count_rows=True)
    join_conditions = [
        *_build_join_conditions(keys),
        expr("dtend >= since AND dtstart <= until"),
    ]

    (first_year,) = incoming.agg(F.year(lower_bound)).first()
    candidates = table.read(
        {year for year in table.parts() if first_year and year >= first_year}
    )
    matched = candidates.alias("stored").join(bounds, join_conditions, "left_semi")
    years = table.parts_of(matched)
    unchanged = (
        table.read(years).alias("stored").join(bounds, join_conditions, "left_anti")
    )
    merged = merge_condensed(matched.unionByName(incoming), keys, gap_days)
    table.commit([delivery], unchanged.unionByName(merged), replaces=years)


def upsert(
    table: DeliveryTable, delivery: str, df: DataFrame, keys: Sequence[str]
) -> None:
    """Insert ``df``, replacing existing rows with matching keys. ``df`` is read multiple times."""
    partitions = table.parts_of(df)
    existing = table.read(partitions).alias("stored")
    unchanged = existing.join(
        df.alias("arrived"), _build_join_conditions(keys), "left_anti"
    )
    table.commit(
        [delivery],
        unchanged.unionByName(df.select(*table.columns)),
        replaces=partitions,
    )


def open_period_table(
    spark: SparkSession, path: str, keys: Sequence[str], gap_days: int = 0
) -> DeliveryTable:
    """Open a table of merged periods with ``bigint`` keys, partitioned by end year."""
    columns = [
        *(f"{key} bigint" for key in keys),
        "dtstart date",
        "dtend date",
        "n_records bigint",
    ]
    settings = {"gap_days": gap_days}
    return DeliveryTable(
        spark,
        path,
        ", ".join(columns),
        partition_by_year("year(dtend)"),
        settings=settings,
    )


def open_fill_month_table(
    spark: SparkSession, path: str, codes: DataFrame
) -> DeliveryTable:
    """Open a table of fills for the drugs in ``codes``, aggregated by person and service month."""
    schema = (
        "enrolid bigint, service_month date, n_fills bigint, days_supply bigint, "
        "last_svcdate date, first_year int, last_year int"
    )
    settings = {"codes": compute_code_digest(codes)}
    return DeliveryTable(
        spark, path, schema, partition_by_year("year(service_month)"), settings=settings
    )


def merge_fills(table: DeliveryTable, delivery: Delivery, fills: DataFrame) -> None:
    """Merge fills, including late-arriving ones, into an :func:`open_fill_month_table` table."""
    aggregations = {
        "n_fills": (F.sum, lit(1)),
        "days_supply": (F.sum, coalesce(positive_or_null("daysupp"), lit(0))),
        "last_svcdate": (F.max, col("svcdate")),
        "first_year": (F.min, col("year")),
        "last_year": (F.max, col("year")),
    }

    def aggregate(summaries: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, (agg_func, _) in aggregations.items()
        )
        return summaries.groupBy("enrolid", "service_month").agg(*agg_exprs)

    fill_metrics = fills.dropna(subset=["enrolid", "svcdate"]).select(
        "enrolid",
        trunc("svcdate", "month").alias("service_month"),
        *(value.alias(name) for name, (_, value) in aggregations.items()),
    )
    merge_summaries(
        table, delivery, fill_metrics, ["enrolid", "service_month"], aggregate
    )


def open_exposure_table(
    spark: SparkSession, path: str, calendar: Calendar, days: int
) -> DeliveryTable:
    """Open a table of monthly ``own`` and ``fam`` exposure flags, stored as person-year masks."""
    schema = (
        "enrolid bigint, year int, enrolled_months int, own_months int, fam_months int"
    )
    settings = {"days": days, **asdict(calendar)}
    return DeliveryTable(
        spark, path, schema, partition_by_year("year"), settings=settings
    )


def open_exposure_change_table(spark: SparkSession, path: str) -> DeliveryTable:
    """Open the per-delivery change log of person-months updated by :func:`add_exposure`."""
    schema = (
        "delivery string, enrolid bigint, first_date date, "
        "old_own int, old_fam int, new_own int, new_fam int"
    )
    return DeliveryTable(spark, path, schema, partition_by_year("year(first_date)"))


def add_exposure(
    table: DeliveryTable,
    change_log: DeliveryTable,
    delivery: str,
    fills: DataFrame,
    calendar: Calendar,
    days: int,
) -> DataFrame:
    """Apply new fills to a table from :func:`open_exposure_table` and return the changed months.

    Flags only change from 0 to 1, so enrollment data and earlier fills are not needed. Changes are
    committed to ``change_log`` before they are applied, so a rerun or restart returns them again.
    """

    def update_mask(flag: str, source_flag: str) -> Column:
        return mask(flag).bitwiseOR(mask(source_flag).bitwiseAND(mask("enrolled")))

    if delivery not in table.deliveries():
        existing = table.read().withColumnsRenamed(
            {"own_months": "old_own_months", "fam_months": "old_fam_months"}
        )
        own = update_mask("old_own", source_flag=OWN_EXPOSURE)
        fam = update_mask("old_fam", source_flag=HOUSEHOLD_EXPOSURE)
        changed_mask = own.bitwiseXOR(mask("old_own")).bitwiseOR(
            fam.bitwiseXOR(mask("old_fam"))
        )
        changes = materialize(
            attach_exposure(
                existing, aggregate_fills_by_year(fills, calendar, days), how="inner"
            )
            .withColumns(
                {"own_months": own, "fam_months": fam, "changed_months": changed_mask}
            )
            .select(*table.columns, *map(mask, ("old_own", "old_fam", "changed")))
            .filter(mask("changed") != 0)
        )
        if delivery not in change_log.deliveries():
            log_columns = {
                "delivery": lit(delivery),
                "new_own": col("own"),
                "new_fam": col("fam"),
            }
            change_log.commit(
                [delivery],
                explode_person_months(changes, within="changed").withColumns(
                    log_columns
                ),
            )
        upsert(table, delivery, changes, keys=["enrolid", "year"])
    return change_log.read().filter(col("delivery") == delivery).drop("delivery")


def _build_join_conditions(keys: Sequence[str]) -> list[Column]:
    return [col(f"stored.{key}").eqNullSafe(col(f"arrived.{key}")) for key in keys]

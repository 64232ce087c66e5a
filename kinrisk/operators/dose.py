"""Doses in morphine milligram equivalents (MME), per fill and per person-month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    explode,
    lit,
    lower,
    nullif,
    trim,
    when,
    zip_with,
)

from kinrisk.config import Calendar
from kinrisk.functions.scalars import positive_or_null
from kinrisk.operators.exposure import attach_exposure, aggregate_fills_by_year
from kinrisk.operators.frames import join_lookup
from kinrisk.operators.households import housemate_records, own_records

UNKNOWN = "unknown"

# Controlled substance classes I-V, other prescription, over the counter, other or unavailable.
DEA_CLASSES = range(1, 9)


def with_drug_attributes(
    fills: DataFrame, drugs: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Left-join drug attributes onto fills. They are null if the code is not in ``drugs``."""
    return join_lookup(fills, drugs.select("ndcnum", *attributes), ["ndcnum"], "left")


def with_opioid_type(fills: DataFrame, drugs: DataFrame) -> DataFrame:
    """Add ``opioid_type``: the trimmed, lowercase generic name, or 'unknown'."""
    generic_name = nullif(lower(trim("gennme")), lit("")).alias("opioid_type")
    return with_drug_attributes(fills, drugs, generic_name).fillna(
        {"opioid_type": UNKNOWN}
    )


def with_dea_class(fills: DataFrame, drugs: DataFrame) -> DataFrame:
    """Add ``dea_class``. A missing or invalid class defaults to 'other or unavailable'."""
    valid_class = when(col("dea_class").isin(*DEA_CLASSES), col("dea_class")).alias(
        "dea_class"
    )
    return with_drug_attributes(fills, drugs, valid_class).fillna(
        {"dea_class": DEA_CLASSES[-1]}
    )


def daily_dose(fills: DataFrame, drugs: DataFrame) -> DataFrame:
    """Add ``daily_dose`` and ``mme_per_day``; each is null unless all its inputs are positive."""
    factors = (
        positive_or_null(name).cast("double").alias(name)
        for name in ("strength", "mme_factor")
    )
    dose = col("strength") * positive_or_null("metqty") / positive_or_null("daysupp")
    return (
        with_drug_attributes(fills, drugs, *factors)
        .withColumn("daily_dose", dose)
        .withColumn("mme_per_day", positive_or_null("daily_dose") * col("mme_factor"))
        .drop("strength", "mme_factor")
    )


def with_unit_potency(fills: DataFrame, drugs: DataFrame) -> DataFrame:
    """Add ``dose_unit``, ``mme_per_unit``, ``units`` and ``total_mme``, ignoring days of supply."""
    potency = (
        (positive_or_null("strength") * positive_or_null("mme_factor"))
        .cast("double")
        .alias("mme_per_unit")
    )
    return (
        with_drug_attributes(fills, drugs, "dose_unit", potency)
        .withColumn("units", positive_or_null("metqty"))
        .withColumn("total_mme", col("mme_per_unit") * col("units"))
    )


def household_dose(
    person_years: DataFrame, fills: DataFrame, calendar: Calendar, days: int
) -> DataFrame:
    """Add both exposure masks and monthly ``own_mme``, ``own_units``, ``fam_mme``, ``fam_units``.

    ``fills`` comes from :func:`with_unit_potency`. Housemates' doses are summed directly, because
    subtracting the person's own dose from a household total would leave floating-point error where
    the result should be zero.
    """
    with_records = _with_dose_records(person_years, fills, calendar, days)
    totals = {
        f"{scope}_{measure}_by_month": _monthly_total(records, measure)
        for scope, records in (("own", own_records()), ("fam", housemate_records()))
        for measure in ("mme", "units")
    }
    return with_records.withColumns(totals).drop("records")


def compute_household_dose_by_unit(
    person_years: DataFrame, fills: DataFrame, calendar: Calendar, days: int
) -> DataFrame:
    """Compute monthly ``fam_mme`` and ``fam_units`` for each ``dose_unit`` housemates received.

    Every person-year also appears once with a null ``dose_unit`` and a zero dose.
    """
    labeled_fills = fills.fillna({"dose_unit": UNKNOWN})
    with_records = _with_dose_records(
        person_years, labeled_fills, calendar, days, by=["dose_unit"]
    )
    dose_units = array_distinct(coalesce(col("records.dose_unit"), array()))
    unit_records = F.filter(
        "records", lambda record: record.dose_unit == col("dose_unit")
    )
    return (
        with_records.withColumn("records", housemate_records())
        .withColumn(
            "dose_unit", explode(array_append(dose_units, lit(None).cast("string")))
        )
        .withColumn("fam_mme_by_month", _monthly_total(unit_records, "mme"))
        .withColumn("fam_units_by_month", _monthly_total(unit_records, "units"))
        .drop("records")
    )


def _with_dose_records(
    person_years: DataFrame,
    fills: DataFrame,
    calendar: Calendar,
    days: int,
    by: Sequence[str] = (),
) -> DataFrame:
    mme = col("total_mme")
    doses = fills.withColumns(
        {"mme": mme, "units": when(mme.isNotNull(), col("units"))}
    )
    return attach_exposure(
        person_years,
        aggregate_fills_by_year(doses, calendar, days, by, amounts=["mme", "units"]),
    )


def _monthly_total(records: Column, measure: str) -> Column:
    """Sum the monthly ``measure`` arrays of ``records`` element-wise.

    Most households have at most one record; starting from null skips the addition for them.
    """

    def add_record(acc: Column, record: Column) -> Column:
        amounts = record[measure]
        return coalesce(
            zip_with(acc, amounts, lambda left, right: left + right), amounts
        )

    total = aggregate(records, lit(None).cast("array<double>"), add_record)
    return coalesce(total, array_repeat(lit(0.0), 12))

"""Study calendar table for reports that must include months with no data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, trunc

from kinrisk.config import Calendar
from kinrisk.functions.months import first_day
from kinrisk.operators.frames import union_sources


def build_month_calendar(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Return one row per month with ``year``, ``month``, ``first_date`` and ``last_date``."""
    months = spark.range(calendar.first_month, calendar.last_month + 1, numPartitions=1)
    return months.select(first_day("int(id)").alias("first_date")).selectExpr(
        "year(first_date) AS year",
        "month(first_date) AS month",
        "first_date",
        "last_day(first_date) AS last_date",
    )


def count_by_month(months: DataFrame, series: Mapping[str, DataFrame]) -> DataFrame:
    """Add monthly counts of each one-column date series to :func:`build_month_calendar` output."""
    tagged_dates = union_sources(
        {name: dates.toDF("day") for name, dates in series.items()}, tag="series"
    )
    conditions = {name: col("series") == name for name in series}
    return with_monthly_counts(months, tagged_dates, "day", conditions)


def with_monthly_counts(
    months: DataFrame, df: DataFrame, date_column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Add to ``months`` the count of rows matching each condition, by month of ``date_column``."""
    counts = df.groupBy(trunc(date_column, "month").alias("first_date")).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    zero_filled_counts = months.join(counts, "first_date", "left").fillna(
        0, list(conditions)
    )
    return zero_filled_counts.select(*months.columns, *conditions)

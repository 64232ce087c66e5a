"""Interval merging for periods from ``dtstart`` to ``dtend``, inclusive.

Merging sorts each key's periods in a single task. To limit skew, periods are first *condensed*:
pre-aggregated to at most two rows per key and start date. Null keys are grouped like any other
value, and periods with a null date or an end before their start are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    lag,
    lead,
    lit,
    when,
    year,
)

from kinrisk.functions.months import aggregate_by_month, month_bit


def merge_periods(
    periods: DataFrame, keys: Sequence[str], gap_days: int = 0
) -> DataFrame:
    """Merge each key's periods that overlap or have at most ``gap_days`` days between them.

    Returns the keys, ``dtstart``, ``dtend`` and ``n_records``, the number of merged rows.
    """
    return merge_condensed(condense_by_start(periods, keys), keys, gap_days)


def condense_by_start(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate periods to one row per key and start date."""
    return (
        periods.filter("dtstart <= dtend")
        .groupBy(*keys, "dtstart")
        .agg(F.max("dtend").alias("dtend"), count("*").alias("n_records"))
    )


def condense_whole_months(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate like :func:`condense_by_start`, also merging consecutive whole months in a year.

    This reduces monthly records about tenfold before the shuffle.
    """
    is_whole_month = expr("day(dtstart) = 1 AND dtend = last_day(dtstart)")
    monthly_counts = (
        periods.filter("dtstart <= dtend")
        .withColumn("start_month", month_bit("dtstart"))
        .groupBy(
            *keys,
            year("dtstart").alias("start_year"),
            when(~is_whole_month, col("dtstart")).alias("irregular_start"),
        )
        .agg(
            F.max("dtend").alias("dtend"),
            aggregate_by_month("count", "1", "start_month").alias("records"),
        )
    )
    # A run starts at a non-empty month that follows an empty one and ends before the next empty
    # month. Irregular periods are grouped by start date, so each group forms a one-month run.
    run_length = "int(array_position(slice(records || array(0L), month, 13), 0L)) - 1"
    runs = (
        monthly_counts.selectExpr("*", "explode(sequence(1, 12)) AS month")
        .filter("records[month - 1] > 0 AND coalesce(get(records, month - 2), 0) = 0")
        .withColumn("length", expr(run_length))
    )
    last_month_end = "last_day(make_date(start_year, month + length - 1, 1))"
    return runs.selectExpr(
        *keys,
        "coalesce(irregular_start, make_date(start_year, month, 1)) AS dtstart",
        f"IF(irregular_start IS NULL, {last_month_end}, dtend) AS dtend",
        "aggregate(slice(records, month, length), 0L, (total, n) -> total + n) AS n_records",
    )


def merge_condensed(
    periods: DataFrame, keys: Sequence[str], gap_days: int = 0
) -> DataFrame:
    """Merge condensed or previously merged periods like :func:`merge_periods`.

    The ``n_records`` of the input periods are summed.
    """
    window = Window.partitionBy(*keys).orderBy("dtstart")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    window_columns = {
        "first_start": F.min("dtstart").over(cumulative_window),
        "covered_until": F.max("dtend").over(cumulative_window),
        "records_so_far": F.sum("n_records").over(cumulative_window),
        "next_start": lead("dtstart").over(window),
    }
    is_run_end = (
        f"next_start IS NULL OR datediff(next_start, covered_until) > {gap_days + 1}"
    )
    n_prior_records = lag("records_so_far", default=0).over(window)
    # Keep only the last period of each run, which has the run's end and the next run's start.
    return (
        periods.withColumns(window_columns)
        .filter(is_run_end)
        .select(
            *keys,
            coalesce(lag("next_start").over(window), "first_start").alias("dtstart"),
            col("covered_until").alias("dtend"),
            (col("records_so_far") - n_prior_records).alias("n_records"),
        )
    )


def with_run_start(
    periods: DataFrame, keys: Sequence[str], start: str, end: Column, gap_days: int
) -> DataFrame:
    """Add ``run_start``, the start date of the continuous run that contains each period.

    A gap of more than ``gap_days`` days starts a new run. A period with a null end neither starts
    nor extends a run. ``periods`` should have one row per key and start date, which bounds each
    window partition by the number of days in the calendar.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    max_prior_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    follows_gap = coalesce(datediff(start, max_prior_end) > gap_days + 1, lit(True))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = periods.withColumn(
        "run_start", when(end.isNotNull() & follows_gap, col(start))
    )
    return flagged.withColumn("run_start", F.max("run_start").over(cumulative_window))

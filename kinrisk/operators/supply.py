"""Per-person drug supply over time: episodes, leftover supply, stockpiling and indications.

These operators build on :func:`fill_days`, which pre-aggregates before the shuffle. Each person's
window partition therefore has at most one row per calendar day, however skewed the claims are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    date_add,
    datediff,
    element_at,
    greatest,
    lag,
    last,
    lead,
    lit,
    unix_date,
    when,
)

from kinrisk.functions.categories import duration_class
from kinrisk.functions.scalars import positive_or_null
from kinrisk.operators.frames import union_by_name
from kinrisk.operators.intervals import merge_periods, with_run_start
from kinrisk.operators.people import remap_ids


def fill_days(fills: DataFrame) -> DataFrame:
    """Aggregate total (``supply``) and maximum (``longest``) days' supply per person and date.

    Both are null if no fill on that date has a positive supply.
    """
    return (
        fills.dropna(subset=["enrolid", "svcdate"])
        .groupBy("enrolid", "svcdate")
        .agg(
            F.sum(positive_or_null("daysupp")).alias("supply"),
            F.max(positive_or_null("daysupp")).alias("longest"),
        )
    )


def build_supply_periods(fills: DataFrame) -> DataFrame:
    """Return the supply period of each valid fill, from ``dtstart`` to ``dtend`` inclusive."""
    valid_fills = fills.filter(col("enrolid").isNotNull() & (col("daysupp") > 0))
    return valid_fills.select(
        "enrolid",
        col("svcdate").alias("dtstart"),
        _last_supplied_day("daysupp").alias("dtend"),
    )


def describe_episodes(merged_periods: DataFrame, cutoff: int = 30) -> DataFrame:
    """Convert merged supply periods to episodes, chronic if longer than ``cutoff`` days."""
    n_days = datediff("dtend", "dtstart") + 1
    return merged_periods.select(
        "enrolid",
        col("dtstart").alias("episode_start"),
        col("dtend").alias("episode_end"),
        n_days.alias("n_days"),
        col("n_records").alias("n_fills"),
        duration_class(n_days, cutoff).alias("duration_class"),
    )


def fill_episodes(fills: DataFrame, gap_days: int = 30, cutoff: int = 30) -> DataFrame:
    """Merge fills of all products into supply episodes, allowing gaps of up to ``gap_days``."""
    return describe_episodes(
        merge_periods(build_supply_periods(fills), ["enrolid"], gap_days), cutoff
    )


def with_run_days(daily_fills: DataFrame, gap_days: int = 30) -> DataFrame:
    """Add ``run_days`` to :func:`fill_days`: days from episode start to this row's supply end."""
    supply_end = _last_supplied_day("longest")
    runs = with_run_start(daily_fills, ["enrolid"], "svcdate", supply_end, gap_days)
    return runs.withColumn("run_days", datediff(supply_end, "run_start") + 1).drop(
        "run_start"
    )


def with_leftover_supply(daily_fills: DataFrame) -> DataFrame:
    """Add ``leftover`` to :func:`fill_days`: the previous supply remaining at each refill."""
    run_out_day = unix_date("svcdate") + col("supply")
    preceding_window = _fill_history_window().rowsBetween(Window.unboundedPreceding, -1)
    remaining = last(run_out_day, ignorenulls=True).over(preceding_window) - unix_date(
        "svcdate"
    )
    return daily_fills.withColumn(
        "leftover", when(col("supply") > 0, greatest(remaining, lit(0)))
    )


def oversupply(fills: DataFrame) -> DataFrame:
    """Compute ``leftover`` and ``oversupply`` for each fill date with a positive supply.

    ``leftover`` is the supply remaining on the next fill date, and ``oversupply`` is ``leftover``
    minus the supply dispensed on that date.
    """
    next_fill_cols = {
        "next_svcdate": lead("svcdate").over(_fill_history_window()),
        "next_supply": lead("supply").over(_fill_history_window()),
    }
    remaining = col("supply") - datediff("next_svcdate", "svcdate")
    return (
        _get_fill_days_with_supply(fills)
        .withColumns(next_fill_cols)
        .withColumn("leftover", when(remaining < 0, 0).otherwise(remaining))
        .withColumn("oversupply", col("leftover") - col("next_supply"))
        .drop("next_supply")
    )


def compute_stockpile_balance(fills: DataFrame) -> DataFrame:
    """Compute the supply on hand before and after each fill date, carrying over unused supply.

    The run-out day is ``max(previous run-out, fill day) + supply``. This recurrence unrolls to the
    cumulative supply plus the running maximum of ``fill day - prior cumulative supply``, so two
    window aggregates compute it without iteration.
    """
    fill_day = unix_date("svcdate")
    supply = col("supply")
    zero = lit(0)
    cum_supply = col("total_supply")
    return (
        _get_fill_days_with_supply(fills)
        .withColumn("total_supply", F.sum(supply).over(_cumulative_window()))
        .withColumn(
            "runs_out",
            cum_supply
            + F.max(fill_day - (cum_supply - supply)).over(_cumulative_window()),
        )
        .withColumn("balance", lag("runs_out").over(_fill_history_window()) - fill_day)
        .select(
            "enrolid",
            "svcdate",
            "supply",
            greatest(col("balance"), zero).alias("carried"),
            (col("runs_out") - fill_day).alias("on_hand"),
            greatest(-col("balance"), zero).alias("uncovered_days"),
        )
    )


def classify_indication(
    daily_fills: DataFrame,
    diagnoses: DataFrame,
    crosswalk: DataFrame,
    indications: Mapping[str, str],
    lookback_days: int = 30,
) -> DataFrame:
    """Add the latest diagnosis within ``lookback_days`` to each row of :func:`fill_days`.

    Adds ``diagnosis_date``, ``condition_group`` and ``indication``. ``indications`` maps eligible
    condition groups to their indication; same-day ties resolve to the group listed first.
    This as-of join uses a union and a window to avoid joining each fill to many diagnoses.
    """
    groups = lit(list(indications))
    precedence = array_position(groups, col("condition_group")).cast("int")
    daily_diagnoses = (
        diagnoses.filter(precedence > 0)
        .groupBy("new_enrolid", "admdate")
        .agg(F.min(precedence).alias("precedence"))
    )
    diagnosis_events = remap_ids(daily_diagnoses, crosswalk).selectExpr(
        "enrolid", "admdate AS svcdate", "admdate AS diagnosis_date", "precedence"
    )
    # The default RANGE frame includes all rows with the same date, so same-day diagnoses count.
    latest_diagnosis = {
        name: last(name, ignorenulls=True).over(_fill_history_window())
        for name in ("diagnosis_date", "precedence")
    }
    in_lookback = datediff("svcdate", "diagnosis_date") <= lookback_days
    labels = lit(list(indications.values()))
    position = col("precedence")
    indication_cols = {
        "diagnosis_date": when(in_lookback, col("diagnosis_date")),
        "condition_group": when(in_lookback, element_at(groups, position)),
        "indication": when(in_lookback, element_at(labels, position)).otherwise(
            "unknown"
        ),
    }
    history = union_by_name(
        [daily_fills.withColumn("is_fill", lit(True)), diagnosis_events]
    ).withColumns(latest_diagnosis)
    return (
        history.filter("is_fill")
        .withColumns(indication_cols)
        .drop("is_fill", "precedence")
    )


def duration_levels() -> dict[str, Column]:
    """Return predicates on :func:`with_run_days`, longest first, ending in a default."""
    run_days = col("run_days")
    return {
        "chronic_over_60": run_days > 60,
        "chronic_31_60": run_days > 30,
        "acute": run_days > 0,
        "unknown": lit(True),
    }


def indication_levels() -> dict[str, Column]:
    """Return predicates on :func:`classify_indication`, chronic first, ending in a default."""
    indication = col("indication")
    return {
        "chronic": indication == "chronic",
        "acute": indication == "acute",
        "unknown": lit(True),
    }


def leftover_levels() -> dict[str, Column]:
    """Return predicates on :func:`with_leftover_supply`, largest first, ending in a default."""
    leftover = col("leftover")
    return {
        "leftover_over_7": leftover > 7,
        "leftover_1_7": leftover > 0,
        "no_leftover": lit(True),
    }


def _get_fill_days_with_supply(fills: DataFrame) -> DataFrame:
    return fill_days(fills.filter(col("daysupp") > 0)).drop("longest")


def _last_supplied_day(supply_col: str) -> Column:
    return date_add("svcdate", col(supply_col) - 1)


def _fill_history_window() -> WindowSpec:
    return Window.partitionBy("enrolid").orderBy("svcdate")


def _cumulative_window() -> WindowSpec:
    return _fill_history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

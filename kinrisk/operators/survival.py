"""Survival analysis of the time from cohort entry to first overdose."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    datediff,
    desc,
    least,
    lit,
    product,
    when,
)

from kinrisk.functions.scalars import household_id
from kinrisk.operators.frames import union_by_name
from kinrisk.operators.intervals import merge_periods


def build_follow_up_cohort(
    spells: DataFrame,
    fills: DataFrame,
    overdoses: DataFrame,
    study_end: date,
    baseline_days: int,
) -> DataFrame:
    """Build a cohort with one row per person, followed from their household's first fill date.

    A member is eligible if they have continuous coverage on that date and the preceding
    ``baseline_days``, and their ``index_date`` in ``overdoses``, if any, is later. ``role`` is
    'filler' for members with a fill on the entry date and 'housemate' otherwise. ``day`` is the
    zero-based last day of follow-up and ``by_overdose`` is the event indicator. Follow-up is
    censored at the end of coverage or on ``study_end``, whichever comes first.
    """
    events = union_by_name(
        [fills.selectExpr("enrolid", "svcdate AS first_fill").dropna(), overdoses]
    )
    first_events = events.groupBy("enrolid").agg(
        F.min("first_fill").alias("first_fill"), F.min("index_date").alias("index_date")
    )
    person_window = Window.partitionBy("efamid", "enrolid")
    members = (
        union_by_name([merge_periods(spells, ["enrolid"]), first_events])
        .withColumn("efamid", household_id())
        .withColumn("start", F.min("first_fill").over(Window.partitionBy("efamid")))
        .withColumns(
            {
                name: F.min(name).over(person_window)
                for name in ("first_fill", "index_date")
            }
        )
    )
    start = col("start")
    overdose_date = col("index_date")
    end = least(overdose_date, "dtend", lit(study_end))
    is_covered = (col("dtstart") <= date_sub(start, baseline_days)) & (
        col("dtend") >= start
    )
    is_eligible = (
        is_covered
        & (start <= study_end)
        & (overdose_date.isNull() | (overdose_date > start))
    )
    return members.filter(is_eligible).select(
        "enrolid",
        when(col("first_fill") == start, "filler").otherwise("housemate").alias("role"),
        datediff(end, start).alias("day"),
        end.eqNullSafe(overdose_date).alias("by_overdose"),
    )


def compute_cumulative_risk(cohort: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the Kaplan-Meier risk ``cum_risk`` per group on each event or censoring ``day``.

    Rows are aggregated by day first, so each window partition has at most one row per day.
    """
    window = Window.partitionBy(*by).orderBy("day")
    n_exits = col("n_overdose") + col("n_censored")
    conditional_survival = 1 - col("n_overdose") / col("n_at_risk")
    return (
        cohort.groupBy(*by, "day")
        .agg(
            count_if("by_overdose").alias("n_overdose"),
            count_if(~col("by_overdose")).alias("n_censored"),
        )
        .withColumn("n_at_risk", F.sum(n_exits).over(window.orderBy(desc("day"))))
        .withColumn("cum_risk", 1 - product(conditional_survival).over(window))
        .select(*by, "day", "n_at_risk", "n_overdose", "n_censored", "cum_risk")
    )

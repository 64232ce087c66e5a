"""Day-level timelines with one row per interval in which a person's state is constant.

Periods are never exploded into days. A sweep-line algorithm processes their boundaries, which are
aggregated by date first, so even a heavily skewed placeholder ID has at most one row per day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    col,
    collect_list,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lag,
    last_day,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    trunc,
    unix_date,
    when,
)

from kinrisk.functions.categories import exposure_group
from kinrisk.functions.scalars import flag, household_id
from kinrisk.operators.exposure import event_anchored_exposure
from kinrisk.operators.frames import explode_records, repartition_by_key, union_by_name
from kinrisk.operators.households import with_household_id
from kinrisk.operators.intervals import condense_by_start, merge_condensed
from kinrisk.operators.people import restrict_to_cohort

# Target number of spells and fills processed per task.
PERIODS_PER_TASK = 200_000

_STATE_COLUMNS = ("covered", "own_exposed", "fam_exposed")
_BLOCK_DAYS = 32


def exposure_intervals(
    spells: DataFrame,
    fills: DataFrame,
    overdoses: DataFrame,
    first: date,
    last: date,
    days: int,
) -> DataFrame:
    """Split coverage from ``first`` through ``last`` wherever own or household exposure changes.

    Exposure spans the fill date and the following ``days`` days. Each interval counts its distinct
    ``admdate`` values in ``overdoses``; an overdose does not split or end an interval. ``spells``
    and ``fills`` are counted eagerly to size the partitions, so they should be materialized.
    """
    n_tasks = (spells.count() + fills.count()) / PERIODS_PER_TASK
    coverage = spells.filter("dtstart <= dtend").select(
        "enrolid",
        greatest("dtstart", lit(first)).alias("dtstart"),
        least("dtend", lit(last)).alias("dtend"),
    )
    coverage = _merge_periods_by_household(coverage, n_tasks)
    exposure_periods = fills.select(
        "enrolid",
        col("svcdate").alias("dtstart"),
        date_add("svcdate", days).alias("dtend"),
    )
    own = _merge_periods_by_household(exposure_periods.dropna(), n_tasks)
    periods = dict(
        zip(
            _STATE_COLUMNS,
            (coverage, own, _get_housemate_exposure_periods(coverage, own)),
            strict=True,
        )
    )
    events = overdoses.selectExpr("enrolid", "admdate AS day", "1 AS n_overdose")
    deltas = union_by_name(
        [*(_to_boundary_deltas(df, name) for name, df in periods.items()), events]
    )
    daily_deltas = (
        repartition_by_key(deltas, "enrolid", n_tasks)
        .groupBy("enrolid", "day")
        .agg(
            *(F.sum(name).alias(name) for name in _STATE_COLUMNS),
            F.max("n_overdose").alias("n_overdose"),
        )
    )

    window = Window.partitionBy("enrolid").orderBy("day")
    state = struct(*_STATE_COLUMNS)
    state_changed = ~state.eqNullSafe(lag(state).over(window))
    return (
        daily_deltas.withColumns(
            {name: flag(F.sum(name).over(window) > 0) for name in _STATE_COLUMNS}
        )
        .withColumns(
            {"is_new": flag(state_changed), "next_day": lead("day").over(window)}
        )
        .withColumn("run", F.sum("is_new").over(window))
        .filter("covered = 1")
        .groupBy("enrolid", "run", "own_exposed", "fam_exposed")
        .agg(
            F.min("day").alias("start_date"),
            date_sub(F.max("next_day"), 1).alias("end_date"),
            datediff(F.max("next_day"), F.min("day")).alias("n_days"),
            count("n_overdose").cast("int").alias("n_overdose"),
        )
        .select(
            "enrolid",
            "start_date",
            "end_date",
            *_STATE_COLUMNS[1:],
            "n_days",
            "n_overdose",
        )
    )


def compute_exposure_by_anchor(
    overdoses: DataFrame, fills: DataFrame, spells: DataFrame, days: int
) -> DataFrame:
    """Classify exposure for each covered overdose date, anchored by ``day`` and by ``month``.

    ``month`` is null unless one spell covers the whole month. ``overdoses`` should be materialized.
    """
    day = col("overdose_date")
    covers_month = (col("dtstart") <= trunc(day, "month")) & (
        col("dtend") >= last_day(day)
    )
    return (
        event_anchored_exposure(overdoses, fills, days)
        .join(restrict_to_cohort(spells, overdoses), "enrolid")
        .filter(day.between(col("dtstart"), col("dtend")))
        .groupBy(
            "enrolid", day, exposure_group("own_at_event", "fam_at_event").alias("day")
        )
        .agg(F.max(when(covers_month, exposure_group())).alias("month"))
    )


def dose_timeline(doses: DataFrame) -> DataFrame:
    """Return intervals with the same active fills, with their count and total ``mme_per_day``.

    Adding and then subtracting a very large dose in a running sum would carry floating-point error
    into all later intervals. Instead, time is bucketed into short blocks, and each interval sums
    only the active fills in its block.
    """
    valid_doses = doses.dropna(subset=["enrolid", "svcdate", "mme_per_day"])
    start = unix_date("svcdate")
    block = col("block")
    stop = start + col("daysupp")
    block_start = block * _BLOCK_DAYS
    blocks = explode(sequence(floor(start / _BLOCK_DAYS), floor(stop / _BLOCK_DAYS)))
    # Endpoints outside a block are equivalent, so clamp them to bound the segments per block.
    start = greatest(start, block_start - 1)
    stop = least(stop, block_start + _BLOCK_DAYS)
    segments = (
        valid_doses.withColumn("block", blocks)
        .groupBy("enrolid", "block", start.alias("start"), stop.alias("stop"))
        .agg(count("*").alias("n"), F.sum("mme_per_day").alias("mme"))
        .groupBy("enrolid", "block")
        .agg(
            sort_array(collect_list(struct("start", "stop", "n", "mme"))).alias(
                "pieces"
            )
        )
    )
    endpoints = array_union("pieces.start", "pieces.stop")
    endpoints_in_block = F.filter(endpoints, lambda x: floor(x / _BLOCK_DAYS) == block)
    day = col("day")
    active_segments = F.filter(
        "pieces", lambda seg: (seg["start"] <= day) & (day < seg["stop"])
    )

    def sum_active(field: str, dtype: str) -> Column:
        return aggregate(
            active_segments[field], lit(0).cast(dtype), lambda acc, x: acc + x
        )

    next_day = lead(day).over(Window.partitionBy("enrolid").orderBy(day))
    totals = sum_active("n", "long").alias("n_active"), sum_active(
        "mme", "double"
    ).alias("mme_per_day")
    return (
        segments.withColumn("day", explode(endpoints_in_block))
        .select("enrolid", day.cast("int").alias("day"), *totals)
        .select(
            "enrolid",
            date_from_unix_date(day).alias("start_date"),
            date_from_unix_date(next_day - 1).alias("end_date"),
            "n_active",
            "mme_per_day",
        )
        .filter("n_active > 0")
    )


def _merge_periods_by_household(periods: DataFrame, n_tasks: float) -> DataFrame:
    """Merge each person's periods, partitioned by household so household joins need no shuffle."""
    condensed = with_household_id(condense_by_start(periods, ["enrolid"]))
    return merge_condensed(
        repartition_by_key(condensed, "efamid", n_tasks), ["efamid", "enrolid"]
    )


def _to_boundary_deltas(periods: DataFrame, name: str) -> DataFrame:
    """Emit +1 in column ``name`` on each period's start date and -1 on the day after it ends."""
    boundaries = {1: col("dtstart"), -1: date_add("dtend", 1)}
    return periods.select(
        "enrolid",
        explode_records(
            {"day": day, name: lit(delta)} for delta, day in boundaries.items()
        ),
    )


def _get_housemate_exposure_periods(coverage: DataFrame, own: DataFrame) -> DataFrame:
    """Return housemates' merged exposure periods that overlap each person's merged coverage."""
    members = coverage.selectExpr(
        "efamid AS home", "enrolid AS member", "dtstart AS since", "dtend AS until"
    )
    overlaps = expr("member != enrolid AND dtstart <= until AND dtend >= since")
    joined = members.join(own.hint("merge"), [col("home") == col("efamid"), overlaps])
    return joined.selectExpr("member AS enrolid", "dtstart", "dtend")

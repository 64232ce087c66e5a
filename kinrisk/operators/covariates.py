"""Covariates of person-months: diagnosis history, other prescriptions and area of residence."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    median,
    sqrt,
    try_divide,
    when,
)

from kinrisk.config import Calendar
from kinrisk.functions.months import months_following
from kinrisk.operators.exposure import build_fill_masks
from kinrisk.operators.frames import (
    broadcast_if_small,
    join_lookup,
    union_by_name,
    with_summary,
)
from kinrisk.operators.people import remap_ids
from kinrisk.operators.person_years import build_flag_masks, merge_masks
from kinrisk.sources.tables import literal_table


def filter_diagnoses_by_group(
    encounters: DataFrame, vocabulary: DataFrame, groups: Collection[str]
) -> DataFrame:
    """Keep encounters whose diagnosis code is in one of ``groups`` and add ``condition_group``.

    Encounters do not record their ICD version, so a code defined in both versions matches both.
    """
    codes = vocabulary.filter(col("condition_group").isin(list(groups)))
    return join_lookup(
        encounters, codes.selectExpr("code AS dx", "condition_group"), ["dx"]
    )


def build_history_masks(
    diagnoses: DataFrame,
    crosswalk: DataFrame,
    calendar: Calendar,
    groups: Collection[str],
    days: int = 365,
) -> DataFrame:
    """Build a mask per condition group of months starting 1 to ``days`` days after a diagnosis."""
    flags = {group: col("condition_group") == group for group in groups}
    span = months_following("admdate", days, min_days=1)
    masks = build_flag_masks(diagnoses, span, calendar, flags, person="new_enrolid")
    return remap_ids(merge_masks(masks, ["new_enrolid"]), crosswalk).drop("new_enrolid")


def weighted_index(weights: Mapping[str, int]) -> Column:
    """Return the weighted sum of 0/1 flag columns."""
    return sum(
        (col(name) * weight for name, weight in weights.items() if weight), lit(0)
    )


def build_drug_class_masks(
    claims: DataFrame,
    drugs: DataFrame,
    calendar: Calendar,
    classes: Collection[str],
    days: int,
) -> DataFrame:
    """Build a mask per drug class of months starting 0 to ``days`` days after a claim.

    ``drugs`` maps each ``ndcnum`` to its class, ``thercls``. A drug may be in several classes.
    """
    lookup = drugs.filter(col("thercls").isin(list(classes))).select(
        "ndcnum", "thercls"
    )
    flags = {name: col("thercls") == name for name in classes}
    return build_fill_masks(
        join_lookup(claims, lookup, ["ndcnum"]), calendar, days, flags
    )


def with_area(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``region_name``, ``urban`` and ``median_income``; null where ``msa`` has no match."""
    lookup = areas.select("msa", "region_name", "urban", "median_income")
    return df.join(broadcast_if_small(lookup), "msa", "left")


def compute_regional_prevalence(
    panel: DataFrame,
    areas: DataFrame,
    flag: str,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute each region's share of person-months with ``flag`` and compare it to the median.

    ``counts`` maps output columns to additional conditions to count in the same pass.
    """
    conditions = {"n_months": lit(True), "n_exposed": col(flag) == 1, **(counts or {})}
    area_counts = panel.groupBy("msa").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    regions = (
        with_area(area_counts, areas)
        .filter(col("region_name").isNotNull())
        .groupBy("region_name")
        .agg(*(F.sum(name).alias(name) for name in conditions))
        .withColumn("prevalence", col("n_exposed") / col("n_months"))
    )
    level = when(col("prevalence") > col("median"), "high").otherwise("low")
    with_median = with_summary(regions, {"median": median("prevalence")})
    return with_median.withColumn("prevalence_level", level).drop("median")


def build_balance_table(
    panel: DataFrame, exposure: str, measures: Sequence[str], flags: Sequence[str]
) -> DataFrame:
    """Compare covariates between the rows with and without the 0/1 flag ``exposure``, in one pass.

    Returns counts, means and the standardized difference for each of the numeric ``measures`` and
    the 0/1 ``flags``. A row is excluded only from the covariates for which it is null.
    """

    def build_stats_sql(name: str) -> str:
        variance = (
            f"var_pop({name})"
            if name in measures
            else f"avg({name}) * (1 - avg({name}))"
        )
        aggregates = f"count({name}) AS n, avg({name}) AS mean, {variance} AS variance"
        return f"struct('{name}' AS covariate, {aggregates})"

    def pivot_by_exposure(statistic: str) -> list[Column]:
        return [F.max(when(col(exposure) == value, col(statistic))) for value in (1, 0)]

    names = [*measures, *flags]
    stats = panel.groupBy(exposure).agg(
        expr(f"inline(array({', '.join(map(build_stats_sql, names))}))")
    )
    covariates = literal_table(panel.sparkSession, zip(names), "covariate string")
    counts, means, variances = map(pivot_by_exposure, ("n", "mean", "variance"))
    return (
        union_by_name([covariates, stats])
        .groupBy("covariate")
        .agg(
            coalesce(counts[0], lit(0)).alias("n_exposed"),
            coalesce(counts[1], lit(0)).alias("n_unexposed"),
            means[0].alias("mean_exposed"),
            means[1].alias("mean_unexposed"),
            try_divide(means[0] - means[1], sqrt(sum(variances) / 2)).alias(
                "std_difference"
            ),
        )
    )

"""Incidence rates and rate ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    sqrt,
    try_divide,
    when,
)

from kinrisk.operators.frames import with_summary

PER_PERSON_MONTHS = 100_000.0

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96

TWO_BY_TWO_COLUMNS = (
    "months_exposed",
    "cases_exposed",
    "months_unexposed",
    "cases_unexposed",
)


def count_person_time(panel: DataFrame, *by: Column | str) -> DataFrame:
    """Count person-months (``n_enroll``) and cases (``n_overdose``) per group."""
    return panel.groupBy(*by).agg(
        count("*").alias("n_enroll"), F.sum("overdose_case").alias("n_overdose")
    )


def pool_person_time(counts: DataFrame, *by: Column | str) -> DataFrame:
    """Aggregate ``n_enroll`` and ``n_overdose`` into coarser groups."""
    return counts.groupBy(*by).agg(
        F.sum("n_enroll").alias("n_enroll"), F.sum("n_overdose").alias("n_overdose")
    )


def rate(cases_col: str = "n_overdose", months_col: str = "n_enroll") -> Column:
    """Return the incidence rate per 100,000 person-months."""
    return try_divide(col(cases_col) * PER_PERSON_MONTHS, col(months_col))


def with_baseline(
    df: DataFrame, value_col: str, is_baseline: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``baseline``, the ``value_col`` of the baseline row in each ``within`` group."""
    return with_summary(
        df, {"baseline": F.max(when(is_baseline, col(value_col)))}, within
    )


def with_rate_ratios(
    counts: DataFrame,
    is_baseline: Column,
    within: Sequence[str] = (),
    differences: bool = False,
) -> DataFrame:
    """Add ``rate`` and the rate ratio ``irr`` (null if the baseline rate is zero or missing)."""
    rates = with_baseline(
        counts.withColumn("rate", rate()), "rate", is_baseline, within
    )
    comparisons = {"irr": try_divide("rate", "baseline")}
    if differences:
        comparisons["rate_difference"] = col("rate") - col("baseline")
    return rates.withColumns(comparisons).drop("baseline")


def with_confidence_interval(df: DataFrame, log_se: Column) -> DataFrame:
    """Add the 95% CI (``irr_low``, ``irr_high``) from the standard error of log ``irr``."""
    irr, margin = col("irr"), Z_95 * log_se
    return df.withColumns(
        {"irr_low": irr * exp(-margin), "irr_high": irr * exp(margin)}
    )


def with_wald_interval(
    rates: DataFrame, is_baseline: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add the 95% Wald CI, assuming independent Poisson counts; null on the baseline row."""
    variance = try_divide(lit(1.0), "n_overdose") + try_divide(lit(1.0), "baseline")
    rates_with_baseline = with_baseline(rates, "n_overdose", is_baseline, within)
    return with_confidence_interval(
        rates_with_baseline, when(~is_baseline, sqrt(variance))
    ).drop("baseline")


def two_by_two_conditions(exposure: str) -> dict[str, Column]:
    """Return predicates for the exposed and unexposed person-months and cases of a panel."""
    is_exposed = col(exposure) == 1
    is_case = col("overdose_case") == 1
    return {
        "months_exposed": is_exposed,
        "cases_exposed": is_exposed & is_case,
        "months_unexposed": ~is_exposed,
        "cases_unexposed": ~is_exposed & is_case,
    }


def count_two_by_two(panel: DataFrame, exposure: str, by: Sequence[str]) -> DataFrame:
    """Count the rows matching each of :func:`two_by_two_conditions` per group."""
    counts = (
        count_if(condition).alias(name)
        for name, condition in two_by_two_conditions(exposure).items()
    )
    return panel.groupBy(*by).agg(*counts)


def split_person_time(counts: DataFrame, exposure: str, *by: str) -> DataFrame:
    """Build the same table as :func:`count_two_by_two` from pre-aggregated counts."""
    sums = (
        F.sum(col(count_col) * (col(exposure) == value).cast("int")).alias(
            f"{metric}_{group}"
        )
        for group, value in (("exposed", 1), ("unexposed", 0))
        for metric, count_col in (("months", "n_enroll"), ("cases", "n_overdose"))
    )
    return counts.groupBy(*by).agg(*sums)


def crude_ratio() -> Column:
    """Return the crude rate ratio of a two-by-two table, or null if a denominator is zero."""
    return try_divide(
        try_divide("cases_exposed", "months_exposed"),
        try_divide("cases_unexposed", "months_unexposed"),
    )


def compute_mantel_haenszel(
    panel: DataFrame, exposure: str, strata: Sequence[str]
) -> DataFrame:
    """Return one row with the crude rate ratio and the Mantel-Haenszel ratio over ``strata``."""
    n_overdose = coalesce(col("cases_exposed") + col("cases_unexposed"), lit(0))
    pooled = pool_strata(count_two_by_two(panel, exposure, strata))
    return pooled.select(
        "n_strata", n_overdose.alias("n_overdose"), "crude_irr", "adjusted_irr"
    )


def pool_strata(stratum_counts: DataFrame, *by: str) -> DataFrame:
    """Pool per-stratum two-by-two tables and compute the crude and Mantel-Haenszel ratios."""
    months_exposed = col("months_exposed")
    months_unexposed = col("months_unexposed")
    total_months = months_exposed + months_unexposed
    adjusted_irr = try_divide(
        F.sum(col("cases_exposed") * (months_unexposed / total_months)),
        F.sum(col("cases_unexposed") * (months_exposed / total_months)),
    )
    totals = stratum_counts.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in TWO_BY_TWO_COLUMNS),
        count_if((months_exposed > 0) & (months_unexposed > 0)).alias("n_strata"),
        adjusted_irr.alias("adjusted_irr"),
    )
    return totals.withColumn("crude_irr", crude_ratio())


def with_crude_interval(totals: DataFrame) -> DataFrame:
    """Add the 95% CI (``crude_low``, ``crude_high``) of ``crude_irr``."""
    variance = sum(
        try_divide(lit(1.0), name) for name in ("cases_exposed", "cases_unexposed")
    )
    irr = col("crude_irr")
    error_factor = exp(Z_95 * sqrt(variance))
    return totals.withColumns(
        {"crude_low": irr / error_factor, "crude_high": irr * error_factor}
    )


def compute_standardized_rates(
    panel: DataFrame, by: Sequence[str], strata: Sequence[str]
) -> DataFrame:
    """Compute crude and directly standardized rates. The standard population is the full panel."""
    weight = F.sum("n_enroll").over(Window.partitionBy(*strata))
    return (
        count_person_time(panel, *by, *strata)
        .withColumn("weight", weight)
        .groupBy(*by)
        .agg(
            F.sum("n_enroll").alias("n_enroll"),
            F.sum("n_overdose").alias("n_overdose"),
            (F.sum(rate() * col("weight")) / F.sum("weight")).alias("std_rate"),
        )
        .select(*by, "n_enroll", "n_overdose", rate().alias("rate"), "std_rate")
    )


def compute_weighted_rates(counts: DataFrame, exposure: str) -> DataFrame:
    """Compute rates per ``exposure`` level, weighting each person-month by its row's ``weight``."""
    weight = col("weight")
    months = col("n_enroll")
    totals = counts.groupBy(exposure).agg(
        F.sum(months).alias("n_enroll"),
        F.sum("n_overdose").alias("n_overdose"),
        F.sum(weight * months).alias("weighted_months"),
        F.sum(weight * col("n_overdose")).alias("weighted_cases"),
        F.sum(weight * weight * months).alias("squared_weights"),
    )
    rates = totals.select(
        exposure,
        "n_enroll",
        "n_overdose",
        rate("weighted_cases", "weighted_months").alias("weighted_rate"),
        try_divide(F.pow("weighted_months", 2), "squared_weights").alias(
            "effective_months"
        ),
    )
    rates_with_baseline = with_baseline(rates, "weighted_rate", col(exposure) == 0)
    return rates_with_baseline.withColumn(
        "irr", try_divide("weighted_rate", "baseline")
    ).drop("baseline")

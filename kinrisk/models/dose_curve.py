"""A smooth, covariate-adjusted dose-response curve for the overdose rate."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log2, percentile, rint, when

from kinrisk.functions.scalars import flag
from kinrisk.models.newton import Fit
from kinrisk.models.regression import PoissonModels, Terms, linear_predictor, reported
from kinrisk.operators.rates import PER_PERSON_MONTHS, Z_95
from kinrisk.sources.tables import literal_table

# Percentiles at which 3, 4 or 5 knots are placed (Harrell, Regression Modeling Strategies, 2.4.6).
KNOT_PERCENTILES = ((10, 50, 90), (5, 35, 65, 95), (5, 27.5, 50, 72.5, 95))

CURVE_SCHEMA = (
    "{dose} double, rate_ratio double, rate_ratio_low double, rate_ratio_high double, "
    "rate double, rate_low double, rate_high double, n_knots int"
)


def fit_dose_response_curve(
    cells: DataFrame,
    dose_col: str,
    covariates: Terms,
    standard: Column,
    n_points: int = 40,
) -> DataFrame:
    """Fit a Poisson model with a restricted cubic spline in log dose, and tabulate the curve.

    AIC selects between a linear term and 3, 4 or 5 knots. The first row is dose zero, and the rest
    span the observed dose range. ``rate_ratio`` is relative to dose zero, and ``rate`` is the cases
    per 100,000 person-months, standardized to the cells matching ``standard``. Both have pointwise
    95% confidence bands. The result is empty if there are no overdoses at a positive dose or the
    model cannot be fitted. ``cells`` is read several times.
    """
    spark = cells.sparkSession
    schema = CURVE_SCHEMA.format(dose=dose_col)
    percentiles = _compute_log_dose_percentiles(cells, dose_col)
    if not percentiles:
        return literal_table(spark, [], schema)
    knot_sets = (
        sorted({percentiles[p] for p in levels}) for levels in KNOT_PERCENTILES
    )
    splines = {
        len(knots): _build_spline_basis(dose_col, knots)
        for knots in knot_sets
        if len(knots) >= 3
    }
    splines[0] = _build_spline_basis(dose_col, [])
    n_knots, fit = _fit_best_spline(cells, covariates, splines)
    if not fit.is_defined:
        return literal_table(spark, [], schema)

    dose_range = (
        cells.filter(col(dose_col) > 0).agg(F.min(dose_col), F.max(dose_col)).first()
    )
    doses = [
        0.0,
        *np.unique(np.geomspace(*dose_range, n_points).clip(*dose_range)).tolist(),
    ]
    grid = literal_table(spark, zip(doses), f"{dose_col} double")
    basis = np.array(
        sorted(grid.select(dose_col, *splines[n_knots].values()).collect())
    )[:, 1:]
    log_ratio = basis @ fit.coefficients[len(covariates) :]

    log_baseline_rate, rate_gradient = _estimate_zero_dose_log_rate(
        cells.filter(standard), covariates, fit
    )
    ratios = _compute_confidence_band(log_ratio, np.zeros(len(covariates)), basis, fit)
    rates = _compute_confidence_band(
        log_ratio + log_baseline_rate, rate_gradient, basis, fit
    )
    estimates = (map(reported, values) for values in (*ratios, *rates))
    return literal_table(spark, zip(doses, *estimates, [n_knots] * len(doses)), schema)


def _compute_log_dose_percentiles(
    cells: DataFrame, dose_col: str
) -> dict[float, float]:
    """Return log2 dose percentiles over exposed person-time, or an empty dict if it has no cases.

    Log2 doses are first rounded to multiples of 1/64 to bound the exact percentile's memory use.
    """
    all_levels = sorted({p for levels in KNOT_PERCENTILES for p in levels})
    binned = rint(log2(dose_col) * 64) / 64
    summary = cells.filter(col(dose_col) > 0).agg(
        F.sum("n_overdose"),
        percentile(binned, [p / 100 for p in all_levels], col("n_enroll")),
    )
    n_cases, values = summary.first()
    return dict(zip(all_levels, values, strict=True)) if n_cases else {}


def _build_spline_basis(dose_col: str, knots: Sequence[float]) -> dict[str, Column]:
    """Build a restricted cubic spline basis in log dose, with all terms zero at dose zero."""
    has_dose = col(dose_col) > 0
    log_dose = log2(dose_col)

    def truncated_cubic(knot: float) -> Column:
        return (
            F.pow(greatest(log_dose - knot, lit(0.0)), 3) / (knots[-1] - knots[0]) ** 2
        )

    basis = {"log_dose": log_dose}
    for i, knot in enumerate(knots[:-2]):
        tail_weight = (knots[-1] - knot) / (knots[-1] - knots[-2])
        spline_term = (
            truncated_cubic(knot)
            - tail_weight * truncated_cubic(knots[-2])
            + (tail_weight - 1) * truncated_cubic(knots[-1])
        )
        basis[f"bend_{i}_of_{len(knots)}"] = spline_term
    terms = {name: when(has_dose, term).otherwise(0.0) for name, term in basis.items()}
    return {"dosed": flag(has_dose), **terms}


def _fit_best_spline(
    cells: DataFrame, covariates: Terms, splines: dict[int, Terms]
) -> tuple[int, Fit]:
    all_terms = {
        name: term
        for terms in (covariates, *splines.values())
        for name, term in terms.items()
    }
    model = PoissonModels(cells, all_terms)
    fits = {0: model.fit([*covariates, *splines[0]])}
    for n_knots in sorted(splines.keys() - {0}) if fits[0].is_defined else ():
        spline_fit = model.fit([*covariates, *splines[n_knots]], fits[0].coefficients)
        if spline_fit.is_defined:
            fits[n_knots] = spline_fit
    return min(
        fits.items(),
        key=lambda item: len(item[1].coefficients) - item[1].log_likelihood,
    )


def _estimate_zero_dose_log_rate(
    cells: DataFrame, covariates: Terms, fit: Fit
) -> tuple[float, np.ndarray]:
    """Return the zero-dose log rate and its gradient with respect to the covariate coefficients."""
    log_rate = linear_predictor(covariates, fit.coefficients[: len(covariates)])
    expected = col("expected")
    sums = cells.withColumn("expected", col("n_enroll") * exp(log_rate)).agg(
        F.sum("n_enroll"),
        F.sum(expected),
        *(F.sum(expected * term) for term in covariates.values()),
    )
    months, cases, *weighted_terms = np.array(sums.first(), dtype=float)
    return np.log(PER_PERSON_MONTHS * cases / months), np.array(weighted_terms) / cases


def _compute_confidence_band(
    log_value: np.ndarray, covariate_gradient: np.ndarray, basis: np.ndarray, fit: Fit
) -> np.ndarray:
    """Return the estimate and its lower and upper 95% confidence limits, using the delta method."""
    gradient = np.hstack([np.tile(covariate_gradient, (len(basis), 1)), basis])
    variance = ((gradient @ fit.covariance) * gradient).sum(axis=1)
    margin = Z_95 * np.sqrt(np.clip(variance, 0, None))
    with np.errstate(over="ignore"):
        return np.exp([log_value, log_value - margin, log_value + margin])

"""Poisson regression with a shared frailty (random effect) per cluster, such as a household.

The frailty multiplies the rate of every person-month in the cluster. It is gamma distributed with
mean 1 and variance ``v``, so it integrates out. A cluster with ``Y`` observed and ``M`` expected
cases contributes

    sum(log rate of each case) + sum(log(1 + j v) for j < Y) - (Y + 1 / v) log(1 + v M)

to the log-likelihood. The data is grouped once and materialized as one row per cluster. Each Newton
step is then a shuffle-free scan that returns only a gradient and an information matrix.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.polynomial import Polynomial
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, exp, flatten, lit, sqrt

from kinrisk.models.newton import (
    Derivatives,
    Fit,
    invert_information,
    maximize_likelihood,
)
from kinrisk.models.regression import Terms, linear_predictor, reported
from kinrisk.models.sums import sum_over_batches
from kinrisk.sources.scratch import materialize

# Grid search for the initial variance. If no value fits better than 0, the estimate is 0.
_VARIANCE_GRID = np.logspace(-6, 3, 28)

# Taylor series of (log(1 + z) - z / (1 + z)) / z**2, to avoid catastrophic cancellation near 0.
_CURVATURE_SERIES = Polynomial([(-1) ** n * (n + 1) / (n + 2) for n in range(14)])
_SERIES_THRESHOLD = 0.05


@dataclass(frozen=True)
class FrailtyFit:
    """Maximum marginal likelihood estimates for a frailty model.

    Attributes:
        fit: The coefficients, with a covariance that accounts for estimating the variance.
        variance: The frailty variance; 0 if clusters vary no more than expected by chance.
    """

    fit: Fit
    variance: float
    n_clusters: int
    n_cases: int


class _ClusterBatch(NamedTuple):
    """A batch of clusters, where ``starts`` holds the offset of each cluster's first cell."""

    starts: np.ndarray
    cases: np.ndarray
    months: np.ndarray
    design: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


def fit_frailty(cells: DataFrame, cluster_col: str, terms: Terms) -> FrailtyFit:
    """Jointly estimate the coefficients and a non-negative frailty variance by maximum likelihood.

    ``cells`` must have ``n_enroll`` and ``n_overdose``. Each cluster's cells must fit in one row.
    This holds for households, which have at most 100 people across the study's years and exposures.
    """
    columns = (col("n_overdose"), col("n_enroll"), *terms.values())
    cell = array(*(column.cast("double") for column in columns))
    cells_by_cluster = cells.groupBy(cluster_col).agg(
        flatten(collect_list(cell)).alias("cells")
    )
    sum_statistic = partial(
        _sum_over_clusters, materialize(cells_by_cluster.select("cells")), len(columns)
    )
    n_terms = len(terms)

    counts = sum_statistic(_count)
    n_clusters, n_cases, n_months = (0, 0, 0) if counts is None else map(int, counts)
    if n_cases == 0:
        return FrailtyFit(Fit.undefined(n_terms), np.nan, n_clusters, 0)

    def evaluate(coefficients: np.ndarray, variance: float) -> Derivatives:
        return Derivatives.unpack(
            sum_statistic(partial(_compute_derivatives, coefficients, variance)),
            n_terms + 1,
        )

    def evaluate_without_frailty(coefficients: np.ndarray) -> Derivatives:
        log_likelihood, score, information = evaluate(coefficients, 0.0)
        return Derivatives(
            log_likelihood, score[:n_terms], information[:n_terms, :n_terms]
        )

    def evaluate_with_frailty(params: np.ndarray) -> Derivatives:
        variance = np.exp(params[n_terms])
        return _reparameterize_log_variance(
            evaluate(params[:n_terms], variance), variance
        )

    poisson_fit = maximize_likelihood(
        evaluate_without_frailty, np.pad([np.log(n_cases / n_months)], (0, n_terms - 1))
    )
    if not poisson_fit.is_defined:
        return FrailtyFit(poisson_fit, np.nan, n_clusters, n_cases)
    gains = sum_statistic(partial(_compute_likelihood_gains, poisson_fit.coefficients))
    if gains.max() <= 0:
        return FrailtyFit(poisson_fit, 0.0, n_clusters, n_cases)

    start = np.append(poisson_fit.coefficients, np.log(_VARIANCE_GRID[gains.argmax()]))
    joint_fit = maximize_likelihood(evaluate_with_frailty, start)
    coefficients = joint_fit.coefficients[:n_terms]
    covariance = joint_fit.covariance[:n_terms, :n_terms]
    fit = Fit(
        coefficients,
        covariance,
        joint_fit.log_likelihood,
        joint_fit.identified[:n_terms],
    )
    variance = np.exp(joint_fit.where_identified(joint_fit.coefficients)[n_terms])
    return FrailtyFit(fit, variance, n_clusters, n_cases)


def estimate_cluster_frailties(
    cells: DataFrame, cluster_col: str, terms: Terms, model: FrailtyFit
) -> DataFrame:
    """Return each cluster's observed and ``expected`` cases and its posterior frailty.

    The posterior is also gamma distributed, with mean ``frailty`` and standard deviation
    ``frailty_error``. The mean shrinks the observed-to-expected ratio toward 1, with less shrinkage
    as the expected count grows.
    """
    rate = exp(linear_predictor(terms, model.fit.coefficients))
    variance = lit(reported(model.variance)).cast("double")
    shape = 1 + variance * col("n_overdose")
    scale = 1 + variance * col("expected")
    totals = cells.groupBy(cluster_col).agg(
        F.sum("n_enroll").alias("n_enroll"),
        F.sum("n_overdose").alias("n_overdose"),
        F.sum(col("n_enroll") * rate).alias("expected"),
    )
    return totals.withColumns(
        {"frailty": shape / scale, "frailty_error": sqrt(variance * shape) / scale}
    )


def _sum_over_clusters(
    rows: DataFrame, width: int, statistic: Callable[[_ClusterBatch], np.ndarray]
) -> np.ndarray | None:
    def compute_batch_statistic(batch: pa.RecordBatch) -> np.ndarray:
        offsets = batch["cells"].offsets.to_numpy()
        cells = batch["cells"].flatten().to_numpy().reshape(-1, width)
        starts = (offsets[:-1] - offsets[0]) // width
        with np.errstate(all="ignore"):
            return statistic(
                _ClusterBatch(starts, cells[:, 0], cells[:, 1], cells[:, 2:])
            )

    return sum_over_batches(rows, compute_batch_statistic)


def _count(clusters: _ClusterBatch) -> np.ndarray:
    return np.array([len(clusters.starts), clusters.cases.sum(), clusters.months.sum()])


def _compute_likelihood_gains(
    coefficients: np.ndarray, clusters: _ClusterBatch
) -> np.ndarray:
    """Compute the log-likelihood gain over zero variance for each value in ``_VARIANCE_GRID``."""
    observed = clusters.sums(clusters.cases)
    expected = clusters.sums(clusters.months * np.exp(clusters.design @ coefficients))
    log_likelihoods = (
        _frailty_log_likelihood(observed, expected, variance)
        for variance in _VARIANCE_GRID
    )
    return np.fromiter(log_likelihoods, float) + expected.sum()


def _frailty_log_likelihood(
    observed: np.ndarray, expected: np.ndarray, variance: float
) -> float:
    """Compute the part of the log-likelihood that depends on the variance."""
    if variance == 0:
        return -expected.sum()
    repeat_case_term = np.log1p(variance * _count_prior_cases(observed)).sum()
    return repeat_case_term - (observed + 1 / variance) @ np.log1p(variance * expected)


def _compute_derivatives(
    coefficients: np.ndarray, variance: float, clusters: _ClusterBatch
) -> np.ndarray:
    """Return packed derivatives with respect to the coefficients, followed by the variance."""
    design = clusters.design
    log_rate = clusters.design @ coefficients
    means = clusters.months * np.exp(log_rate)
    observed = clusters.sums(clusters.cases)
    expected = clusters.sums(means)
    gradients = clusters.sums(design * means[:, None])
    scale = 1 + variance * expected
    frailty = (1 + variance * observed) / scale
    fitted = means * np.repeat(frailty, np.diff(clusters.starts, append=len(means)))

    prior_cases = _count_prior_cases(observed)
    repeat_case_scores = prior_cases / (1 + variance * prior_cases)
    scaled_expected = expected / scale
    curvature, slope = _compute_curvature(variance * expected)
    variance_score = (
        repeat_case_scores.sum() - observed @ scaled_expected + expected**2 @ curvature
    )
    variance_info = (
        repeat_case_scores @ repeat_case_scores
        - observed @ scaled_expected**2
        - expected**3 @ slope
    )
    cross_info = ((observed - expected) / scale**2) @ gradients
    coefficient_info = (design.T * fitted) @ design - (
        gradients.T * (variance * frailty / scale)
    ) @ gradients
    return Derivatives(
        clusters.cases @ log_rate
        + _frailty_log_likelihood(observed, expected, variance),
        np.append((clusters.cases - fitted) @ design, variance_score),
        np.block(
            [[coefficient_info, cross_info[:, None]], [cross_info, variance_info]]
        ),
    ).pack()


def _count_prior_cases(observed: np.ndarray) -> np.ndarray:
    """For each case, count the preceding cases in the same cluster."""
    counts = observed.astype(int)
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _compute_curvature(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Evaluate the function approximated by ``_CURVATURE_SERIES`` and its derivative."""
    value = (np.log1p(z) - z / (1 + z)) / z**2
    slope = ((1 + z) ** -2 - 2 * value) / z
    is_small = z < _SERIES_THRESHOLD
    return tuple(
        np.where(
            is_small,
            (_CURVATURE_SERIES(z), _CURVATURE_SERIES.deriv()(z)),
            (value, slope),
        )
    )


def _reparameterize_log_variance(
    derivatives: Derivatives, variance: float
) -> Derivatives:
    """Reparameterize the last parameter as log variance, which is unconstrained.

    Far from the maximum, the likelihood may not be concave in log variance. The curvature is then
    increased so that a step changes the variance by at most a factor of e. At the maximum, the
    observed curvature is unchanged.
    """
    log_likelihood, score, information = derivatives
    scale = np.append(np.ones(len(score) - 1), variance)
    score = score * scale
    information = information * np.outer(scale, scale)
    information[-1, -1] -= score[-1]
    if np.isfinite(information).all():
        projection = invert_information(information[:-1, :-1]) @ information[:-1, -1]
        curvature = information[-1, -1] - projection @ information[:-1, -1]
        information[-1, -1] += max(
            abs(score[-1] - projection @ score[:-1]) - curvature, 0
        )
    return Derivatives(log_likelihood, score, information)

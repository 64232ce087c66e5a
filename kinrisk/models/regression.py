"""Poisson, logistic and proportional hazards regression on aggregated person-time.

Person-months with identical covariates contribute equally to these likelihoods, so the models take
*cells*: aggregated rows with ``n_enroll`` person-months and ``n_overdose`` cases. The estimates
exactly match those from the full panel. Each Newton iteration is one distributed pass over the
cells, so :func:`count_cells` materializes them first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, lit, log, try_divide

from kinrisk.models.newton import Derivatives, Fit, maximize_likelihood
from kinrisk.models.sums import (
    select_numeric_columns,
    save_blocks,
    total,
    sum_over_blocks,
)
from kinrisk.operators.rates import count_person_time
from kinrisk.sources.scratch import materialize
from kinrisk.sources.tables import literal_table

# Non-null design matrix columns, keyed by term name. The intercept, if any, comes first.
Terms = Mapping[str, Column]


def count_cells(panel: DataFrame, *covariates: Column | str) -> DataFrame:
    """Aggregate a panel by ``covariates`` and materialize it to avoid rescanning the claims."""
    return materialize(count_person_time(panel, *covariates))


class PoissonModels:
    """Fits log-linear rate models to ``cells`` using subsets of ``terms``."""

    def __init__(self, cells: DataFrame, terms: Terms) -> None:
        self._rows = select_numeric_columns(
            cells, [col("n_overdose"), col("n_enroll"), *terms.values()]
        )
        self._counts = self._rows.columns[:2]
        self._terms = dict(zip(terms, self._rows.columns[2:], strict=True))
        totals = total(self._rows.select(self._counts), _count_events)
        self.n_cases, self.n_months = (0.0, 0.0) if totals is None else totals

    def derivatives(
        self, term_names: Sequence[str], coefficients: np.ndarray
    ) -> Derivatives:
        """Compute the log-likelihood and its derivatives for the named terms."""
        required_columns = [*self._counts, *(self._terms[name] for name in term_names)]
        sums = sum_over_blocks(
            self._blocks,
            required_columns,
            partial(_compute_poisson_derivatives, coefficients),
        )
        return Derivatives.unpack(sums, len(term_names))

    def fit(self, term_names: Sequence[str], start_values: Sequence[float] = ()) -> Fit:
        """Fit the named terms, optionally initializing the leading ones from ``start_values``."""
        if self.n_cases == 0:
            return Fit.undefined(len(term_names))
        leading_coefficients = (
            start_values
            if len(start_values)
            else [np.log(self.n_cases / self.n_months)]
        )
        coefficients = np.pad(
            leading_coefficients, (0, len(term_names) - len(leading_coefficients))
        )
        return maximize_likelihood(partial(self.derivatives, term_names), coefficients)

    @cached_property
    def _blocks(self) -> DataFrame:
        return save_blocks(self._rows)


def fit_poisson(cells: DataFrame, terms: Terms) -> Fit:
    """Fit a Poisson model of ``n_overdose`` with a log link and offset ``log(n_enroll)``."""
    return PoissonModels(cells, terms).fit(list(terms))


def fit_logistic(cells: DataFrame, outcome: str, terms: Terms) -> Fit:
    """Fit a logistic model of the 0/1 column ``outcome``, weighting each cell by ``n_enroll``."""
    person_months = col("n_enroll")
    numeric_df = select_numeric_columns(
        cells, [col(outcome) * person_months, person_months, *terms.values()]
    )
    totals = total(numeric_df, _count_events)
    if totals is None:
        return Fit.undefined(len(terms))
    events, trials = totals
    log_odds = np.log((events + 0.5) / (trials - events + 0.5))

    def compute_derivatives(coefficients: np.ndarray) -> Derivatives:
        sums = total(numeric_df, partial(_compute_logistic_derivatives, coefficients))
        return Derivatives.unpack(sums, len(terms))

    return maximize_likelihood(
        compute_derivatives, np.pad([log_odds], (0, len(terms) - 1))
    )


def fit_hazards(
    cells: DataFrame, risk_set: Column, n_risk_sets: int, terms: Terms
) -> Fit:
    """Fit a proportional hazards model with no intercept, using Breslow's method for ties.

    ``risk_set`` is the index of each cell's risk set, from 0 to ``n_risk_sets - 1``.
    """
    columns = [col("n_overdose"), col("n_enroll"), risk_set, lit(1), *terms.values()]
    matrix_size = len(terms) + 1
    numeric_df = select_numeric_columns(cells, columns)
    case_sums = total(numeric_df, partial(_compute_case_sums, n_risk_sets))
    if case_sums is None or not case_sums.any():
        return Fit.undefined(len(terms))
    case_counts = case_sums[:n_risk_sets]
    case_term_sums = case_sums[n_risk_sets:]
    has_cases = case_counts > 0
    tie_counts = case_counts[has_cases]

    def compute_derivatives(coefficients: np.ndarray) -> Derivatives:
        sums = total(
            numeric_df, partial(_compute_risk_set_moments, n_risk_sets, coefficients)
        )
        moments = sums.reshape(n_risk_sets, matrix_size, matrix_size)[has_cases]
        total_hazard = moments[:, 0, 0]
        moments = moments / total_hazard[:, None, None]
        mean = moments[:, 0, 1:]
        covariance = moments[:, 1:, 1:] - mean[:, :, None] * mean[:, None, :]
        return Derivatives(
            case_term_sums @ coefficients - tie_counts @ np.log(total_hazard),
            case_term_sums - tie_counts @ mean,
            np.tensordot(tie_counts, covariance, axes=1),
        )

    return maximize_likelihood(compute_derivatives, np.zeros(len(terms)))


def fit_conditional_poisson(cells: DataFrame, stratum: str, terms: Terms) -> Fit:
    """Fit a Poisson model conditional on case counts per ``stratum``, eliminating baseline rates.

    There can be one stratum per person, so each pass sums their moments with a Spark aggregation.
    """
    design = {f"x{i}": term for i, term in enumerate(terms.values())}
    design_df = cells.withColumns(design)
    design_columns = [col(name) for name in design]
    cases = col("n_overdose")
    weight = col("n_enroll") * exp("predictor")
    if design_df.filter(cases > 0).isEmpty():
        return Fit.undefined(len(terms))

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(weight * value), F.sum(weight))

    stratum_exprs = [
        F.sum(cases * col("predictor")) - F.sum(cases) * log(F.sum(weight)),
        *(
            F.sum(cases * term) - F.sum(cases) * weighted_mean(term)
            for term in design_columns
        ),
        *(
            F.sum(cases) * (weighted_mean(a * b) - weighted_mean(a) * weighted_mean(b))
            for a in design_columns
            for b in design_columns
        ),
    ]
    sum_exprs = [
        F.sum(coalesce(col("parts")[i], lit(np.nan))) for i in range(len(stratum_exprs))
    ]

    def compute_derivatives(coefficients: np.ndarray) -> Derivatives:
        predictor_df = design_df.withColumn(
            "predictor", linear_predictor(terms, coefficients)
        )
        strata = predictor_df.groupBy(stratum).agg(array(*stratum_exprs).alias("parts"))
        return Derivatives.unpack(np.array(strata.agg(*sum_exprs).first()), len(terms))

    return maximize_likelihood(compute_derivatives, np.zeros(len(terms)))


def linear_predictor(terms: Terms, coefficients: Sequence[float]) -> Column:
    """Return the sum of the terms multiplied by their coefficients."""
    pairs = zip(terms.values(), coefficients, strict=True)
    return sum(
        (term * lit(reported(coefficient)) for term, coefficient in pairs), lit(0.0)
    )


def compute_clustered_covariance(
    cells: DataFrame, cluster: str, terms: Terms, fit: Fit
) -> np.ndarray:
    """Compute the sandwich covariance of a Poisson fit, allowing correlation within ``cluster``."""
    if not fit.is_defined:
        return fit.covariance
    expected = col("n_enroll") * exp(linear_predictor(terms, fit.coefficients))
    scores = (
        cells.withColumn("residual", col("n_overdose") - expected)
        .groupBy(cluster)
        .agg(
            *(F.sum(term * col("residual")).alias(name) for name, term in terms.items())
        )
    )
    cross_products = scores.agg(
        *(F.sum(col(left) * col(right)) for left in terms for right in terms)
    )
    score_covariance = np.reshape(cross_products.first(), fit.covariance.shape)
    return fit.covariance @ score_covariance @ fit.covariance


def standard_errors(covariance: np.ndarray) -> np.ndarray:
    """Return the square roots of a covariance matrix's diagonal."""
    return np.sqrt(np.clip(np.diag(covariance), 0, None))


def reported(value: float) -> float | None:
    """Convert an estimate to a float for output, or ``None`` if it is not finite."""
    return float(value) if np.isfinite(value) else None


def build_coefficient_table(
    spark: SparkSession,
    terms: Terms,
    fit: Fit,
    ratio: str = "rate_ratio",
    **extra_columns: np.ndarray,
) -> DataFrame:
    """Return exp(coefficient), the coefficient's ``std_error`` and ``extra_columns`` per term."""
    with np.errstate(over="ignore"):
        ratios = np.exp(fit.coefficients)
    columns = {
        ratio: ratios,
        "std_error": standard_errors(fit.covariance),
        **extra_columns,
    }
    identified_values = map(fit.where_identified, columns.values())
    rows = zip(
        terms, *(map(reported, values) for values in identified_values), strict=True
    )
    return literal_table(
        spark, rows, ", ".join(["term string", *(f"{c} double" for c in columns)])
    )


def _count_events(cells: np.ndarray) -> np.ndarray:
    return cells[:, :2].sum(axis=0)


def _compute_poisson_derivatives(
    coefficients: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    cases = cells[:, 0]
    person_months = cells[:, 1]
    design = cells[:, 2:]
    log_rate = design @ coefficients
    with np.errstate(over="ignore", invalid="ignore"):
        expected = person_months * np.exp(log_rate)
        return Derivatives(
            cases @ log_rate - expected.sum(),
            (cases - expected) @ design,
            (design.T * expected) @ design,
        ).pack()


def _compute_logistic_derivatives(
    coefficients: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    events = cells[:, 0]
    trials = cells[:, 1]
    design = cells[:, 2:]
    log_odds = design @ coefficients
    log_normalizer = np.logaddexp(0, log_odds)
    probability = np.exp(log_odds - log_normalizer)
    return Derivatives(
        events @ log_odds - trials @ log_normalizer,
        (events - trials * probability) @ design,
        (design.T * (trials * probability * (1 - probability))) @ design,
    ).pack()


def _compute_case_sums(n_risk_sets: int, cells: np.ndarray) -> np.ndarray:
    """Return the case count per risk set, followed by the sum of each term over all cases."""
    cases = cells[:, 0]
    risk_set = cells[:, 2].astype(int)
    design = cells[:, 4:]
    return np.concatenate([np.bincount(risk_set, cases, n_risk_sets), cases @ design])


def _compute_risk_set_moments(
    n_risk_sets: int, coefficients: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Sum the hazard-weighted pairwise products of the constant 1 and the terms per risk set."""
    person_months = cells[:, 1]
    risk_set = cells[:, 2].astype(int)
    design = cells[:, 3:].T
    weighted_design = design * (person_months * np.exp(coefficients @ design[1:]))
    sums = [
        np.bincount(risk_set, left * right, n_risk_sets)
        for left in weighted_design
        for right in design
    ]
    return np.column_stack(sums).ravel()

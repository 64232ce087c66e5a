"""Newton's method for concave log-likelihoods."""

from __future__ import annotations

import warnings
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_PASSES = 100

# Stop when the next step is shorter than a millionth of a standard error.
TOLERANCE = 1e-12


class Derivatives(NamedTuple):
    """A log-likelihood with its gradient and information matrix."""

    log_likelihood: float
    score: np.ndarray
    information: np.ndarray

    def pack(self) -> np.ndarray:
        """Flatten into a single vector that can be summed across partitions."""
        return np.concatenate(
            [[self.log_likelihood], self.score, self.information.ravel()]
        )

    @classmethod
    def unpack(cls, values: np.ndarray, n_terms: int) -> Derivatives:
        """Rebuild the derivatives from a vector produced by :meth:`pack`."""
        score = values[1 : n_terms + 1]
        information = values[n_terms + 1 :]
        return cls(values[0], score, information.reshape(n_terms, n_terms))


@dataclass(frozen=True)
class Fit:
    """A maximum likelihood fit. Estimates are NaN if there were no events or it did not converge.

    The ``coefficients`` together always give the fitted values. An individual coefficient is
    meaningful only if it is ``identified``, which is false if its term has no data, its term is
    collinear with others, or its estimate diverges.
    """

    coefficients: np.ndarray
    covariance: np.ndarray
    log_likelihood: float
    identified: np.ndarray

    @classmethod
    def undefined(cls, n_terms: int) -> Fit:
        """Return a fit whose estimates are all NaN."""
        nan_matrix = np.full((n_terms, n_terms), np.nan)
        return cls(nan_matrix.diagonal(), nan_matrix, np.nan, np.zeros(n_terms, bool))

    def where_identified(self, values: np.ndarray) -> np.ndarray:
        """Return the per-term ``values`` with NaN for unidentified terms."""
        return np.where(self.identified, values, np.nan)

    @property
    def is_defined(self) -> bool:
        """Whether the fit produced estimates."""
        return not np.isnan(self.log_likelihood)


def invert_information(information: np.ndarray) -> np.ndarray:
    """Compute the pseudoinverse of an information matrix, dropping unidentifiable directions.

    Scaling to a unit diagonal first makes the rank cutoff independent of the units of the terms.
    """
    sqrt_diagonal = np.sqrt(np.clip(np.diag(information), 0, None))
    scale = np.divide(
        1, sqrt_diagonal, out=np.zeros_like(sqrt_diagonal), where=sqrt_diagonal > 0
    )
    scaling = np.outer(scale, scale)
    return np.linalg.pinv(information * scaling, rcond=1e-12, hermitian=True) * scaling


def maximize_likelihood(
    evaluate: Callable[[np.ndarray], Derivatives], start: np.ndarray
) -> Fit:
    """Run Newton's method from ``start``, halving any step that lowers the likelihood.

    Warns and returns an undefined fit if it does not converge within ``MAX_PASSES`` iterations.
    """
    params, current = start, evaluate(start)
    step_size = 1.0
    for _ in range(MAX_PASSES):
        covariance = invert_information(current.information)
        step = covariance @ current.score
        if step @ current.score < TOLERANCE:
            # A diverging coefficient still takes large steps after the likelihood has plateaued.
            estimable = np.isclose(
                np.diag(covariance @ current.information), 1, atol=1e-4
            )
            identified = estimable & (np.abs(step) < 0.01)
            return Fit(params + step, covariance, current.log_likelihood, identified)
        trial = evaluate(params + step_size * step)
        rounding_tolerance = 1e-11 * (1 + abs(current.log_likelihood))
        improves = trial.log_likelihood >= current.log_likelihood - rounding_tolerance
        if improves and np.isfinite(trial.pack()).all():
            params = params + step_size * step
            current = trial
            step_size = 1.0
        else:
            step_size /= 2
    warnings.warn(
        f"the fit did not converge in {MAX_PASSES} passes", RuntimeWarning, stacklevel=2
    )
    return Fit.undefined(len(start))

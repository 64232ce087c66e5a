"""Forward selection of term groups for a Poisson rate model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from kinrisk.models.newton import Fit, invert_information
from kinrisk.models.regression import PoissonModels, Terms, reported, standard_errors
from kinrisk.operators.rates import Z_95
from kinrisk.sources.tables import literal_table

BASE = "base"

SELECTION_SCHEMA = (
    "term string, term_group string, selected boolean, step int, bic_change double, "
    "rate_ratio double, rate_ratio_low double, rate_ratio_high double, std_error double"
)


class Candidate(NamedTuple):
    """A group of terms added to a model together, and the name of its prerequisite group."""

    terms: Terms
    requires: str = BASE


def select_model(
    cells: DataFrame, base_terms: Terms, candidates: Mapping[str, Candidate]
) -> DataFrame:
    """Greedily add candidate groups to ``base_terms`` until none lowers the BIC.

    Returns one row per term. Selected groups report the ``step`` at which they were added, the BIC
    change at that step, and their estimates in the final model. Unselected groups have no estimates;
    their ``bic_change`` is the effect of adding them to the final model, or null if they were never
    eligible. The BIC uses the number of cases as the sample size, which is appropriate for rare
    events (Volinsky and Raftery, 2000).
    """
    groups = {
        BASE: base_terms,
        **{name: candidate.terms for name, candidate in candidates.items()},
    }
    all_terms = {
        name: term for terms in groups.values() for name, term in terms.items()
    }
    selected_groups, bic_changes, fit = _run_forward_selection(
        PoissonModels(cells, all_terms), list(base_terms), candidates
    )

    term_names = [name for group in selected_groups for name in groups[group]]
    std_errors = standard_errors(fit.covariance)
    with np.errstate(over="ignore"):
        ratios = np.exp(fit.coefficients + np.outer([0, -Z_95, Z_95], std_errors))
    estimates = dict(
        zip(
            term_names,
            fit.where_identified(np.vstack([ratios, std_errors])).T,
            strict=True,
        )
    )
    steps = {group: step for step, group in enumerate(selected_groups)}
    rows = (
        (
            name,
            group,
            group in steps,
            steps.get(group),
            reported(bic_changes.get(group, np.nan)),
        )
        + tuple(map(reported, estimates.get(name, [np.nan] * 4)))
        for group, terms in groups.items()
        for name in terms
    )
    return literal_table(cells.sparkSession, rows, SELECTION_SCHEMA)


def _run_forward_selection(
    model: PoissonModels, term_names: list[str], candidates: Mapping[str, Candidate]
) -> tuple[list[str], dict[str, float], Fit]:
    """Return the selected groups in order, each evaluated group's BIC change, and the final fit."""
    selected_groups, bic_changes, fit = [BASE], {}, model.fit(term_names)
    if not fit.is_defined:
        return selected_groups, bic_changes, fit
    penalty = np.log(max(model.n_cases, 2))
    while True:
        eligible = {
            group: list(candidate.terms)
            for group, candidate in candidates.items()
            if group not in selected_groups
            and candidate.requires in selected_groups
            and candidate.terms
        }
        for group, statistic in _compute_score_statistics(
            model, term_names, fit, eligible
        ).items():
            bic_changes[group] = float(penalty * len(eligible[group]) - statistic)
        for group in sorted(
            (group for group in eligible if bic_changes[group] < 0), key=bic_changes.get
        ):
            candidate_fit = model.fit(term_names + eligible[group], fit.coefficients)
            statistic = 2 * (candidate_fit.log_likelihood - fit.log_likelihood)
            bic_changes[group] = float(penalty * len(eligible[group]) - statistic)
            if bic_changes[group] < 0:
                selected_groups, term_names, fit = (
                    [*selected_groups, group],
                    term_names + eligible[group],
                    candidate_fit,
                )
                break
        else:
            return selected_groups, bic_changes, fit


def _compute_score_statistics(
    model: PoissonModels,
    term_names: Sequence[str],
    fit: Fit,
    groups: Mapping[str, Sequence[str]],
) -> dict[str, float]:
    """Compute Rao's score statistic for adding each group, in one pass and without refitting."""
    all_names = [*term_names, *(name for terms in groups.values() for name in terms)]
    derivatives = model.derivatives(
        all_names, np.pad(fit.coefficients, (0, len(all_names) - len(term_names)))
    )

    def compute_statistic(terms: Sequence[str]) -> float:
        indices = [all_names.index(name) for name in (*term_names, *terms)]
        score = derivatives.score[indices]
        return (
            score
            @ invert_information(derivatives.information[np.ix_(indices, indices)])
            @ score
        )

    return {group: compute_statistic(terms) for group, terms in groups.items()}

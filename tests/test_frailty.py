"""Tests for the frailty model against simulated effects and log-likelihood finite differences."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from kinrisk.models.frailty import estimate_cluster_frailties, fit_frailty
from kinrisk.models.regression import fit_poisson
from kinrisk.plans import adjusted
from kinrisk.plans.sql import definition
from tests.comparison import run_sql
from tests.test_models import build_main_design_matrix


def terms():
    return {"intercept": lit(1), "exposed": col("exposed")}


def cells(spark, cases, person_months):
    """Build a counts DataFrame with one unexposed and one exposed row per household."""
    row_ids = np.arange(len(cases))
    columns = {
        "efamid": row_ids // 2,
        "exposed": row_ids % 2,
        "n_enroll": person_months,
        "n_overdose": cases,
    }
    return spark.createDataFrame(pd.DataFrame(columns))


def test_recovers_simulated_variance_rate_ratio_and_frailties(spark):
    rng = np.random.default_rng(0)
    n_households = 20_000
    true_frailties = rng.gamma(1 / 0.8, 0.8, n_households)
    person_months = rng.integers(10, 200, 2 * n_households)
    expected_cases = (
        0.005
        * person_months
        * np.tile([1, 2.5], n_households)
        * np.repeat(true_frailties, 2)
    )
    counts_df = cells(spark, rng.poisson(expected_cases), person_months)
    model = fit_frailty(counts_df, "efamid", terms())
    assert model.variance == pytest.approx(0.8, rel=0.05)
    assert np.exp(model.fit.coefficients) == pytest.approx([0.005, 2.5], rel=0.03)

    estimates = (
        estimate_cluster_frailties(counts_df, "efamid", terms(), model)
        .sort("efamid")
        .toPandas()
    )
    errors = estimates.frailty - true_frailties
    assert abs(errors.mean()) < 0.02 and errors.var() < true_frailties.var() / 2
    assert errors.var() == pytest.approx((estimates.frailty_error**2).mean(), rel=0.06)


def test_reduces_to_poisson_model_when_underdispersed(spark):
    counts_df = cells(spark, np.tile([1, 2, 2, 3], 50), 100)
    model = fit_frailty(counts_df, "efamid", terms())
    poisson_fit = fit_poisson(counts_df, terms())
    assert model.variance == 0
    np.testing.assert_allclose(model.fit.coefficients, poisson_fit.coefficients)
    np.testing.assert_allclose(model.fit.covariance, poisson_fit.covariance)


def test_job_converges_to_mle_with_observed_information_std_errors(
    spark, larger_sample
):
    panel = run_sql(larger_sample, definition("analysis_panel")).to_pandas()
    panel = panel.dropna(subset=["age", "sex"])
    design, (household_idx, household_ids) = build_main_design_matrix(
        panel
    ), pd.factorize(panel.efamid)
    x = design.to_numpy()
    cases = panel.overdose_case.to_numpy()
    observed = np.bincount(household_idx, cases)

    def log_likelihood(params):
        log_rate, shape = x @ params[:-1], 1 / params[-1]
        expected = np.bincount(household_idx, np.exp(log_rate))
        gamma_terms = sum(
            math.lgamma(shape + n) - math.lgamma(shape) for n in observed[observed > 0]
        )
        power_terms = shape * np.log(shape) - (shape + observed) * np.log(
            shape + expected
        )
        return cases @ log_rate + gamma_terms + power_terms.sum()

    estimates = (
        adjusted.household_frailty_model(spark, larger_sample)
        .toPandas()
        .set_index("term")
    )
    estimates = estimates.loc[design.columns]
    assert set(zip(estimates.n_households, estimates.n_overdose)) == {
        (len(household_ids), cases.sum())
    }
    mle = np.append(np.log(estimates.rate_ratio), estimates.household_variance.iloc[0])
    h = 1e-3

    def gradient(params):
        steps = h * np.eye(len(params))
        return np.array(
            [log_likelihood(params + s) - log_likelihood(params - s) for s in steps]
        ) / (2 * h)

    information = [
        (gradient(mle - s) - gradient(mle + s)) / (2 * h) for s in h * np.eye(len(mle))
    ]
    covariance = np.linalg.inv(information)
    assert np.abs(covariance @ gradient(mle)).max() < 1e-5
    np.testing.assert_allclose(
        estimates.std_error, np.sqrt(np.diag(covariance))[:-1], rtol=1e-4
    )


def test_empty_input_returns_zero_counts_and_null_estimates(spark, empty):
    rows = adjusted.household_frailty_model(spark, empty).collect()
    assert len(rows) == 6 and {row[1:] for row in rows} == {(None, None, None, 0, 0)}
    assert adjusted.household_frailties(spark, empty).isEmpty()

"""Compare models fitted on aggregated cells with reference fits on the row-level panel."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import col, lit, log

from kinrisk.models import newton
from kinrisk.models.regression import (
    build_coefficient_table,
    fit_poisson,
    standard_errors,
)
from kinrisk.plans import adjusted
from kinrisk.plans.sql import definition
from kinrisk.sources.tables import literal_table
from tests.comparison import run_sql

CELLS_SCHEMA = "x int, z double, n_enroll bigint, n_overdose bigint"


@pytest.fixture(scope="module")
def panel(larger_sample):
    covariate_tables = (
        "history_covariates",
        "comedication_covariates",
        "area_covariates",
        "household_dose",
    )
    joins = " ".join(
        f"JOIN ({definition(name)}) USING (enrolid, first_date)"
        for name in covariate_tables
    )
    rows = run_sql(
        larger_sample, f"FROM ({definition('analysis_panel')}) {joins}"
    ).to_pandas()
    return rows.dropna(subset=["age", "sex"]).sort_values(["enrolid", "first_date"])


def build_main_design_matrix(rows):
    return pd.DataFrame(
        {
            "intercept": 1,
            "own": rows.prior_opioid,
            "household": rows.prior_opioid_fam_expose,
            "age": (rows.age - 40) / 10,
            "female": rows.sex == 2,
            "year": (rows.year - 2010) / 10,
        }
    ).astype(float)


def fit_irls(design, outcome, person_months=1.0, logistic=False):
    """Fit a Poisson or logistic model and return coefficients, covariance and fitted values."""
    x = design.to_numpy(float)
    y = outcome.to_numpy(float)
    predictor = np.full(len(y), -3.0)
    for _ in range(30):
        mean = (
            1 / (1 + np.exp(-predictor))
            if logistic
            else person_months * np.exp(predictor)
        )
        weight = mean * (1 - mean) if logistic else mean
        covariance = np.linalg.inv((x.T * weight) @ x)
        coefficients = covariance @ (x.T @ (weight * predictor + y - mean))
        predictor = x @ coefficients
    return coefficients, covariance, mean


def assert_estimates(result, design, coefficients, covariance, ratio="rate_ratio"):
    actual = result.toPandas().set_index("term")
    assert sorted(actual.index) == sorted(design.columns)
    actual = actual.loc[design.columns]
    np.testing.assert_allclose(actual[ratio], np.exp(coefficients), rtol=1e-6)
    np.testing.assert_allclose(
        actual.std_error, np.sqrt(np.diag(covariance)), rtol=1e-5
    )
    return actual


def assert_poisson(result, design, outcome, person_months=1.0):
    assert_estimates(result, design, *fit_irls(design, outcome, person_months)[:2])


def test_adjusted_rate_ratios(spark, larger_sample):
    strata = run_sql(larger_sample, definition("pooled_counts")).to_pandas().dropna()
    design = build_main_design_matrix(strata).eval("both = own * household")
    design = design.assign(
        own=design.own - design.both, household=design.household - design.both
    )
    design = design.assign(
        **{f"month_{month}": strata.month == month for month in range(2, 13)}
    )
    result = adjusted.adjusted_rate_ratios(spark, larger_sample)
    assert_poisson(result, design, strata.n_overdose, strata.n_enroll.to_numpy())


def test_age_interaction_model(spark, larger_sample, panel):
    design = build_main_design_matrix(panel)
    for left, right in [("own", "household"), ("own", "age"), ("household", "age")]:
        design[f"{left}_x_{right}"] = design[left] * design[right]
    assert_poisson(
        adjusted.age_interaction_model(spark, larger_sample),
        design,
        panel.overdose_case,
    )


def test_potency_quantity_model(spark, larger_sample, panel):
    dosed = panel[panel.fam_mme > 0]
    design = (
        build_main_design_matrix(panel)
        .drop(columns="household")
        .assign(dosed=panel.fam_mme > 0)
    )
    design["potency"] = np.log2(dosed.fam_mme / dosed.fam_units / 5)
    design["quantity"] = np.log2(dosed.fam_units / 30)
    design = design.fillna(0).eval("potency_x_quantity = potency * quantity")
    assert_poisson(
        adjusted.potency_quantity_model(spark, larger_sample),
        design,
        panel.overdose_case,
    )


def test_risk_factor_model(spark, larger_sample, panel):
    rows = panel.dropna(subset="median_income")
    covariates = (
        "fam_size comorbidity_index tobacco drug_use alcohol benzodiazepine stimulant"
    )
    design = build_main_design_matrix(rows).join(
        rows[[*covariates.split(), "antidepressant", "urban"]]
    )
    design["mental"] = rows[["depression", "anxiety", "mood"]].max(axis=1)
    design["income"] = (rows.median_income - 50_000) / 10_000
    assert_poisson(
        adjusted.risk_factor_model(spark, larger_sample), design, rows.overdose_case
    )


def test_household_clustered_model(spark, larger_sample, panel):
    design = build_main_design_matrix(panel)
    coefficients, covariance, fitted = fit_irls(design, panel.overdose_case)
    result = adjusted.household_clustered_model(spark, larger_sample)
    actual = assert_estimates(result, design, coefficients, covariance)
    scores = (
        design.mul(panel.overdose_case - fitted, axis=0)
        .groupby(panel.efamid)
        .sum()
        .to_numpy()
    )
    sandwich = covariance @ scores.T @ scores @ covariance
    np.testing.assert_allclose(
        actual.robust_error, np.sqrt(np.diag(sandwich)), rtol=1e-5
    )


def test_hazard_model_matches_poisson_with_risk_set_fixed_effects(
    spark, larger_sample, panel
):
    events = run_sql(larger_sample, definition("overdose_events")).to_pandas()
    first_event = pd.to_datetime(
        panel.enrolid.map(events.groupby("enrolid").admdate.min())
    )
    rows = panel[~(pd.to_datetime(panel.first_date) > first_event)]
    rows = rows[rows.groupby("first_date").overdose_case.transform("sum") > 0]
    design = build_main_design_matrix(rows).drop(columns=["intercept", "year"])
    full_design = design.join(pd.get_dummies(rows.first_date))
    coefficients, covariance, _ = fit_irls(full_design, rows.overdose_case)
    result = adjusted.index_overdose_hazard_model(spark, larger_sample)
    assert_estimates(
        result, design, coefficients[:4], covariance[:4, :4], ratio="hazard_ratio"
    )


def test_propensities_weights_and_weighted_rates(spark, larger_sample, panel):
    exposed = panel.prior_opioid_fam_expose
    design = (
        build_main_design_matrix(panel)
        .drop(columns="household")
        .assign(size=np.log(panel.fam_size))
    )
    design = design.join(panel[["dependent", "comorbidity_index"]])
    *_, propensity = fit_irls(design, exposed, logistic=True)
    weight = np.where(
        exposed, exposed.mean() / propensity, (1 - exposed.mean()) / (1 - propensity)
    )

    weighted = adjusted.exposure_propensity(spark, larger_sample)
    actual = weighted.sort("enrolid", "first_date").toArrow()
    np.testing.assert_array_equal(actual["prior_opioid_fam_expose"], exposed)
    np.testing.assert_allclose(actual["propensity"], propensity, rtol=1e-8)
    np.testing.assert_allclose(actual["weight"], weight, rtol=1e-8)

    expected = []
    for value in (0, 1):
        w = weight[exposed == value]
        cases = panel.overdose_case[exposed == value]
        rate = 100_000 * (w @ cases) / w.sum()
        baseline = expected[0][3] if value else rate
        expected.append(
            [value, len(w), cases.sum(), rate, w.sum() ** 2 / (w @ w), rate / baseline]
        )
    rates = sorted(adjusted.weighted_rate_ratio(spark, larger_sample).collect())
    np.testing.assert_allclose(rates, expected, rtol=1e-8)


def test_poisson_fit_matches_mllib(spark):
    rows = [
        (0, -1.0, 900, 3),
        (0, 0.5, 700, 0),
        (1, 0.0, 200, 9),
        (1, 2.0, 50, 7),
        (0, 3.0, 80, 2),
    ]
    cells = literal_table(spark, rows, CELLS_SCHEMA)
    fit = fit_poisson(cells, {"intercept": lit(1), "x": col("x"), "z": col("z")})
    features = VectorAssembler(inputCols=["x", "z"], outputCol="features").transform(
        cells
    )
    model = GeneralizedLinearRegression(
        family="poisson", labelCol="n_overdose", offsetCol="offset", tol=1e-12
    ).fit(features.withColumn("offset", log("n_enroll")))
    np.testing.assert_allclose(
        fit.coefficients, [model.intercept, *model.coefficients], rtol=1e-8
    )
    expected_errors = np.roll(model.summary.coefficientStandardErrors, 1)
    np.testing.assert_allclose(
        standard_errors(fit.covariance), expected_errors, rtol=1e-5
    )


def test_single_binary_term_recovers_extreme_crude_rate_ratio(spark):
    cells = literal_table(
        spark, [(0, 0.0, 10**12, 1000), (1, 0.0, 100, 50)], CELLS_SCHEMA
    )
    fit = fit_poisson(cells, {"intercept": lit(1), "x": col("x")})
    assert np.exp(fit.coefficients[1]) == pytest.approx(0.5 / 1e-9)


def test_fit_handles_constant_term_and_group_without_cases(spark):
    cells = literal_table(spark, [(0, 0.0, 1000, 10), (1, 0.0, 100, 0)], CELLS_SCHEMA)
    fit = fit_poisson(cells, {"intercept": lit(1), "x": col("x"), "z": col("z")})
    assert np.exp(fit.coefficients[:2]) == pytest.approx([0.01, 0], abs=1e-9)
    assert fit.identified.tolist() == [True, False, False]


def test_unidentified_terms_and_unconverged_fits_are_undefined(spark, monkeypatch):
    cells = literal_table(spark, [(0, 0.0, 1000, 10), (1, 0.0, 100, 5)], CELLS_SCHEMA)
    terms = {"intercept": lit(1), "x": col("x"), "twin": 2 * col("x"), "z": col("z")}
    intercept, *other_terms = build_coefficient_table(
        spark, terms, fit_poisson(cells, terms)
    ).collect()
    assert intercept.rate_ratio == pytest.approx(0.01)
    assert [row[1:] for row in other_terms] == [(None, None)] * 3

    monkeypatch.setattr(newton, "MAX_PASSES", 1)
    with pytest.warns(RuntimeWarning, match="did not converge"):
        assert not fit_poisson(cells, terms).is_defined


def test_self_controlled_ratio_matches_person_fixed_effects_model(
    spark, larger_sample, empty
):
    rows = run_sql(larger_sample, definition("analysis_panel")).to_pandas()
    rows = rows[rows.groupby("enrolid").overdose_case.transform("sum") > 0]
    design = build_main_design_matrix(rows)[["own", "household", "year"]]
    full_design = design.join(pd.get_dummies(rows.enrolid))
    coefficients, covariance, _ = fit_irls(full_design, rows.overdose_case)
    result = adjusted.self_controlled_rate_ratio(spark, larger_sample)
    actual = assert_estimates(result, design, coefficients[:3], covariance[:3, :3])
    expected_counts = rows.enrolid.nunique(), rows.overdose_case.sum()
    assert set(zip(actual.n_people, actual.n_overdose)) == {expected_counts}
    assert adjusted.self_controlled_rate_ratio(spark, empty).first()[1:] == (
        None,
        None,
        0,
        0,
    )


@pytest.mark.parametrize(
    "job", [adjusted.household_clustered_model, adjusted.index_overdose_hazard_model]
)
def test_estimates_are_null_without_cases(spark, empty, job):
    rows = job(spark, empty).collect()
    assert rows and all(value is None for row in rows for value in row[1:])

"""Tests for clustering, dose-response fitting and model selection on known synthetic effects."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from kinrisk.models.clusters import cluster_usage_patterns
from kinrisk.models.dose_curve import fit_dose_response_curve
from kinrisk.models.selection import Candidate, select_model
from kinrisk.plans import adjusted, prescriptions
from kinrisk.plans.final_model import final_study_model
from kinrisk.plans.sql import definition
from kinrisk.sources.tables import literal_table
from tests.comparison import assert_matches_sql
from tests.made_up import day, make_fill, write_tables


def squared_distances(points, cluster_mask):
    return ((points - points[cluster_mask].mean(axis=0)) ** 2).sum(axis=1)


def within_cluster_sum_of_squares(points, cluster_mask):
    return sum(
        squared_distances(points, mask)[mask].sum()
        for mask in (cluster_mask, ~cluster_mask)
    )


def test_clusters_converge_and_fit_no_worse_than_any_duration_cutoff(spark, sample):
    result_df = prescriptions.usage_pattern_clusters(spark, sample)
    episodes_sql = (
        f"SELECT * EXCLUDE (episode_end) FROM ({definition('fill_episodes')})"
    )
    assert_matches_sql(result_df.drop("learned_class"), sample, episodes_sql)

    episodes = result_df.toPandas()
    points = np.log(episodes[["n_days", "n_fills"]].to_numpy())
    is_chronic = episodes.learned_class.eq("chronic").to_numpy()
    days = episodes.n_days.to_numpy()
    is_closer_to_chronic = squared_distances(points, is_chronic) < squared_distances(
        points, ~is_chronic
    )
    assert (is_closer_to_chronic == is_chronic).all()
    assert points[is_chronic].mean() > points[~is_chronic].mean()
    assert within_cluster_sum_of_squares(points, is_chronic) <= min(
        within_cluster_sum_of_squares(points, days > cutoff)
        for cutoff in np.unique(days)[:-1]
    )


@pytest.mark.parametrize(
    ("points", "classes"),
    [([], []), ([(5, 1)] * 2, ["acute"] * 2), ([(5, 1), (5, 3)], ["acute", "chronic"])],
)
def test_clustering_handles_few_distinct_episodes(spark, points, classes):
    result_df = cluster_usage_patterns(
        literal_table(spark, points, "n_days int, n_fills bigint")
    )
    assert [row.learned_class for row in sorted(result_df.collect())] == classes


@pytest.mark.parametrize(
    ("log_ratio", "is_straight"),
    [
        (lambda x: 0.2 * x - 0.5, True),
        (lambda x: 0.3 + 0.15 * np.logaddexp(0, 2 * (x - 8)), False),
    ],
    ids=["straight", "threshold"],
)
def test_dose_curve_recovers_true_shape_despite_confounding(
    spark, log_ratio, is_straight
):
    doses = [0.0, *np.logspace(3, 13, 60, base=2)]
    cells = pd.DataFrame(itertools.product(doses, [0, 1]), columns=["dose", "frail"])
    cells["n_enroll"] = np.where(cells.frail == (cells.dose > 300), 2_000_000, 400_000)
    cells.loc[cells.dose == 0, "n_enroll"] *= 30
    effect = np.where(cells.dose > 0, log_ratio(np.log2(cells.dose.clip(lower=1))), 0)
    expected_cases = cells.n_enroll * 1e-3 * np.exp(cells.frail + effect)
    cells["n_overdose"] = np.random.default_rng(0).poisson(expected_cases)

    covariates = {"intercept": lit(1), "frail": col("frail")}
    counts_df = spark.createDataFrame(cells)
    standard_population = lit(True)
    curve = fit_dose_response_curve(
        counts_df, "dose", covariates, standard=standard_population
    ).toPandas()
    unexposed, exposed = curve.iloc[0], curve.iloc[1:]
    assert (exposed.dose.min(), exposed.dose.max()) == (doses[1], doses[-1])
    np.testing.assert_allclose(
        exposed.rate_ratio, np.exp(log_ratio(np.log2(exposed.dose))), rtol=0.04
    )
    assert (
        (exposed.rate_ratio_low < exposed.rate_ratio)
        & (exposed.rate < exposed.rate_high)
    ).all()
    assert (unexposed.dose, unexposed.rate_ratio, unexposed.n_knots == 0) == (
        0,
        1,
        is_straight,
    )
    standardized_rate = 100 * np.average(np.exp(cells.frail), weights=cells.n_enroll)
    assert unexposed.rate == pytest.approx(standardized_rate, rel=0.02)


def test_model_selection_recovers_true_effects_and_predicts_holdout(spark):
    levels = itertools.product([0, 1], [0, 1], [0, 1], np.linspace(-2, 2, 9))
    cells = pd.DataFrame(levels, columns=["strong", "weak", "noise", "age"]).assign(
        n_enroll=10**6
    )
    true_effects = {"strong": 1.0, "weak": 0.2, "strong_x_age": -0.1}
    design = cells.assign(intercept=1, strong_x_age=cells.strong * cells.age)
    expected_cases = 500 * np.exp(
        0.3 * cells.age + design[list(true_effects)] @ pd.Series(true_effects)
    )
    cells["n_overdose"], holdout_cases = np.random.default_rng(0).poisson(
        expected_cases, (2, len(cells))
    )

    candidates = {}
    for name in ("strong", "weak", "noise"):
        candidates[name] = Candidate({name: col(name)})
        candidates[f"{name}_x_age"] = Candidate(
            {f"{name}_x_age": col(name) * col("age")}, name
        )
    base_terms = {"intercept": lit(1), "age": col("age")}
    selection_df = select_model(spark.createDataFrame(cells), base_terms, candidates)
    summary = selection_df.toPandas().set_index("term")

    selected = summary[summary.selected]
    assert set(selected.index) == {*base_terms, *true_effects}
    assert summary.step["strong"] == 1 and summary.bic_change["noise"] > 0
    assert np.isnan(summary.bic_change["noise_x_age"])
    np.testing.assert_allclose(
        np.log(summary.rate_ratio[list(true_effects)]),
        list(true_effects.values()),
        atol=0.03,
    )
    predicted_cases = cells.n_enroll * np.exp(
        design[selected.index] @ np.log(selected.rate_ratio)
    )
    assert ((holdout_cases - predicted_cases) ** 2 / predicted_cases).mean() < 1.5


def test_dose_curve_job_spans_observed_doses(spark, larger_sample):
    curve = adjusted.dose_response_curve(spark, larger_sample).toPandas()
    assert curve.fam_mme.is_monotonic_increasing and curve.notna().all(axis=None)
    assert curve.rate_ratio.between(curve.rate_ratio_low, curve.rate_ratio_high).all()
    assert curve.fam_mme[1] < 200 < 600 < curve.fam_mme.max()


def test_final_model_evaluates_every_term_group(spark, larger_sample):
    summary = final_study_model(spark, larger_sample).toPandas()
    term_groups = {"dose", "unknown_dose", "duration", "indication", "region"}
    term_groups |= {f"drug_class_{dea_class}" for dea_class in (2, 3, 4, 8)}
    assert term_groups <= set(summary.dropna(subset="bic_change").term_group)
    assert {f"{group}_x_age" for group in term_groups} <= set(summary.term_group)
    assert (
        summary.rate_ratio.notna() == summary.selected
    ).all() and summary.term.is_unique
    assert (summary.bic_change.lt(0) == summary.step.gt(0)).all()


def test_final_model_detects_simulated_effect_in_rare_drug_class(spark, tmp_path):
    rng, tables = random.Random(0), defaultdict(list)
    for dea_class in (2, 3, 4):
        tables["opioid_code_lists"].append({"ndcnum": str(dea_class), "list_name": "A"})
        tables["drug_dictionary"].append(
            {"ndcnum": str(dea_class), "dea_class": dea_class}
        )
    for household_id in range(1, 900):
        patient_id = 100 * household_id
        relative_id = 100 * household_id + 1
        dea_class = rng.choice("22334")
        period = {"dtstart": day("2010-01-01"), "dtend": day("2011-06-30")}
        for person_id in (patient_id, relative_id):
            demographics = {
                "dobyr": rng.randrange(1950, 2000, 10),
                "sex": rng.randint(1, 2),
            }
            tables["spells"].append({"enrolid": person_id, **period, **demographics})
            tables["crosswalk"].append({"new_enrolid": person_id, "enrolid": person_id})
            is_attributable_case = (
                person_id == patient_id and dea_class == "4" and rng.random() < 0.5
            )
            visit_date = day(
                f"2010-{6 if is_attributable_case else rng.randint(1, 12):02}-10"
            )
            visit = {"new_enrolid": person_id, "dx": "E8500", "svcdate": visit_date}
            tables["outpatient_visits"] += [visit] * (
                is_attributable_case or rng.random() < 0.3
            )
        tables["rx_claims"].append(
            make_fill(relative_id, "2010-05-20", ndcnum=dea_class)
        )
    summary = (
        final_study_model(spark, write_tables(tmp_path, tables))
        .toPandas()
        .set_index("term")
    )
    assert summary.step["class_4"] == 1 and summary.rate_ratio_low["class_4"] > 5


def test_empty_input_returns_no_estimates(spark, empty):
    assert adjusted.dose_response_curve(spark, empty).isEmpty()
    assert final_study_model(spark, empty).where("rate_ratio IS NOT NULL").isEmpty()

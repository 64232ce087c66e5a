"""Check sampling, bootstrap estimates and sketches against exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from kinrisk.operators import sampling, sketches
from kinrisk.operators.claims import limit_per_shard
from kinrisk.operators.quantiles import compute_exact_quantiles
from kinrisk.plans import deliveries, prescriptions, rates, updates
from kinrisk.plans.sql import definition
from kinrisk.sources.tables import literal_table
from tests.comparison import run_sql

PERSON_YEARS_SCHEMA = (
    "enrolid bigint, efamid bigint, year int, sex int, analysis_months int, "
    "overdose_case_months int, filled_months int"
)


def table(folder, name):
    return run_sql(folder, definition(name)).to_pandas()


def test_trial_extract_samples_up_to_25_source_fills_per_delivery(spark, awkward):
    all_fills = run_sql(awkward, definition("opioid_fills")).to_pylist()
    shard_counts = Counter((row["year"], row["source"]) for row in all_fills)
    sampled_fills = deliveries.trial_extract(spark, awkward).collect()
    assert min(shard_counts.values()) < 25 < max(shard_counts.values())
    expected = {shard: min(n, 25) for shard, n in shard_counts.items()}
    assert Counter((row.year, row.source) for row in sampled_fills) == expected
    assert Counter(sampled_fills) <= Counter(tuple(row.values()) for row in all_fills)


def test_large_shard_limit_is_independent_of_partitioning(spark):
    def sample_claims(n_partitions):
        claims = spark.range(0, 9000, numPartitions=n_partitions).selectExpr(
            "id", "id < 9 AS rare"
        )
        return sorted(limit_per_shard(claims, 1500, shard=["rare"]).collect())

    assert sample_claims(1) == sample_claims(4)
    assert Counter(row.rare for row in sample_claims(4)) == {False: 1500, True: 9}


@pytest.mark.parametrize("tables", ["awkward", "larger_sample"])
def test_each_case_is_matched_to_up_to_four_eligible_controls(spark, request, tables):
    folder = request.getfixturevalue(tables)
    risk_sets = defaultdict(list)
    controls_by_case = defaultdict(list)
    for row in (
        table(folder, "analysis_panel").dropna(subset=["age", "sex"]).itertuples()
    ):
        risk_sets[row.first_date, row.sex, row.age // 10].append(row)
    for row in rates.risk_set_sample(spark, folder).collect():
        controls_by_case[row.case_enrolid, row.first_date].append(row)

    assert controls_by_case
    for members in risk_sets.values():
        for case in (row for row in members if row.overdose_case):
            eligible = {
                row.enrolid: row.prior_opioid_fam_expose
                for row in members
                if not row.overdose_case and row.efamid != case.efamid
            }
            controls = controls_by_case.pop((case.enrolid, case.first_date), [])
            n_expected = min(4, len(eligible))
            assert sorted(row.control_no for row in controls) == list(
                range(1, n_expected + 1)
            )
            assert len({row.control_enrolid for row in controls}) == n_expected
            for row in controls:
                flags = (case.prior_opioid_fam_expose, eligible[row.control_enrolid])
                assert row[-3:] == (len(eligible), *flags)
    assert not controls_by_case


def test_control_sampling_is_uniform_and_independent_of_row_order(spark):
    # Each month, person 100 is a case with three other household members and 30 eligible controls.
    enrolids = [100, 101, 102, 103, *range(200, 210), *range(300, 2300, 100)]
    rows = [
        (enrolid, enrolid // 100, year, 1, 0xFFF, 0xFFF * (enrolid == 100), 0)
        for year in range(1900, 2000)
        for enrolid in enrolids
    ]
    reordered = literal_table(spark, rows[::-1], PERSON_YEARS_SCHEMA).repartition(5)
    input_dfs = literal_table(spark, rows, PERSON_YEARS_SCHEMA), reordered
    first, second = (
        sampling.sample_risk_sets(df, ["sex"], "filled").collect() for df in input_dfs
    )
    assert sorted(first) == sorted(second)

    selection_counts = Counter(row.control_enrolid for row in first)
    expected = 1200 * 4 / 30
    assert set(selection_counts) == set(enrolids[4:])
    # The 99.9th percentile of chi-squared with 29 degrees of freedom is 58.3.
    assert sum((n - expected) ** 2 / expected for n in selection_counts.values()) < 58.3


def test_bootstrap_standard_error_is_near_analytic_and_deterministic(
    spark, larger_sample
):
    panel = table(larger_sample, "analysis_panel").rename(
        columns={"prior_opioid_fam_expose": "s"}
    )
    counts = panel.eval("t = 1 - s\na = s * overdose_case\nb = t * overdose_case")
    households = counts.groupby("efamid")[["a", "s", "b", "t"]].sum()
    totals = households.sum()
    analytic_se = np.linalg.norm((households / totals).eval("a - s - b + t"))

    row = rates.bootstrap_rate_ratio(spark, larger_sample).first()
    assert row.n_households == len(households)
    assert row.irr == pytest.approx(totals.a / totals.s / (totals.b / totals.t))
    assert row.log_se == pytest.approx(analytic_se, rel=0.25)
    assert row.irr_high == pytest.approx(row.irr * np.exp(1.96 * row.log_se))
    assert rates.bootstrap_rate_ratio(spark, larger_sample).first() == row


def test_bootstrap_returns_null_estimates_for_empty_input(spark, empty):
    assert rates.bootstrap_rate_ratio(spark, empty).collect() == [
        (0, None, None, None, None)
    ]


def test_exact_quantiles_handle_ties_and_extreme_values(spark):
    rng = np.random.default_rng(0)
    values = np.unique([0, 1e-6, 1e300, *rng.lognormal(5, 0.01, 500)])
    counts = rng.integers(1, 50, len(values))
    rows = [("all", value, n) for value, n in zip(values.tolist(), counts.tolist())]
    frequencies = literal_table(spark, rows, "scope string, value double, n bigint")
    expected = np.quantile(
        values.repeat(counts), np.arange(1, 9) / 8, method="inverted_cdf"
    )
    assert (
        compute_exact_quantiles(frequencies, ["scope"], range(1, 9), 8).first().cuts
        == expected.tolist()
    )


@pytest.mark.parametrize("tables", ["awkward", "larger_sample"])
def test_approximate_quantiles_are_observed_doses_within_rank_tolerance(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    fills = table(folder, "opioid_fills").query("metqty > 0")
    potency_sql = (
        "SELECT ndcnum, (strength * mme_factor)::DOUBLE AS potency FROM drug_dictionary"
    )
    fills = fills.merge(run_sql(folder, potency_sql).to_pandas().query("potency > 0"))
    rows = prescriptions.approx_dose_quantiles(spark, folder).collect()
    assert len(rows) == 6 * (fills.year.nunique() + 1)
    for row in rows:
        group = fills if row.year is None else fills[fills.year == row.year]
        doses = group.metqty * group.potency
        assert row.n_fills == len(doses) and (doses == row.mme).any()
        assert 100 * (doses < row.mme).mean() <= row.percent + 0.5
        assert 100 * (doses <= row.mme).mean() >= row.percent - 0.5


def test_population_estimates_are_close_to_exact_counts(spark, larger_sample):
    fills = table(larger_sample, "opioid_fills").dropna(subset="enrolid")
    rows = updates.approx_exposed_population(spark, larger_sample).collect()
    assert {
        row.year: row.n_fills for row in rows
    } == fills.year.value_counts().to_dict()
    for row in rows:
        populations = (
            fills.enrolid[fills.year == row.year],
            fills.enrolid[fills.year <= row.year],
        )
        exact_counts = [
            (ids // divisor).nunique() for ids in populations for divisor in (1, 100)
        ]
        assert list(row[2:]) == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_new_delivery_merges_into_existing_sketches(spark):
    def build_summary(start, end, year):
        fills = spark.range(start, end).selectExpr(
            "id * 50 AS enrolid", f"{year} AS year"
        )
        return sketches.summarize_population(fills)

    stored = build_summary(0, 200_000, 2001).union(
        build_summary(100_000, 300_000, 2002)
    )
    combined = stored.union(build_summary(250_000, 400_000, 2002))
    latest = max(sketches.estimate_population(combined).collect())
    assert latest[1:] == pytest.approx(
        (350_000, 300_000, 150_000, 400_000, 200_000), rel=0.03
    )

"""Test jobs on small synthetic datasets against hand-calculated results at window boundaries."""

import math
from decimal import Decimal

import pytest

from kinrisk.config import StudyConfig
from kinrisk.plans import (
    deliveries,
    outcomes,
    panels,
    rates,
    repairs,
    responses,
    timelines,
)
from tests.made_up import OPIOID, day, make_fill, write_tables

OVERDOSE_CODE = "E8500"


def make_spell(enrolid, start="2010-01-01", end="2010-12-31", **fields):
    return {
        "enrolid": enrolid,
        "dtstart": day(start),
        "dtend": day(end),
        "dobyr": 1970,
        **fields,
    }


def make_visit(enrolid, date, dx=OVERDOSE_CODE, emergency=True):
    return {
        "new_enrolid": enrolid,
        "dx": dx,
        "svcdate": day(date),
        "emergency": emergency,
    }


def stay(enrolid, start, end):
    return {
        "new_enrolid": enrolid,
        "dx": OVERDOSE_CODE,
        "admdate": day(start),
        "disdate": day(end),
    }


def write_example_tables(folder, **tables):
    """Write input tables, defaulting to an identity crosswalk and an opioid of 10 MME per pill."""
    crosswalk = [
        {"new_enrolid": n, "enrolid": n, "in_cohort": False} for n in range(100, 1000)
    ]
    opioid = {
        "ndcnum": OPIOID,
        "dea_class": 2,
        "strength": Decimal(10),
        "mme_factor": Decimal(1),
    }
    drugs = [
        opioid,
        *({"ndcnum": name, "thercls": name} for name in ("antibiotic", "stimulant")),
    ]
    code_lists = [{"ndcnum": OPIOID, "list_name": "A"}]
    defaults = {
        "crosswalk": crosswalk,
        "drug_dictionary": drugs,
        "opioid_code_lists": code_lists,
    }
    return write_tables(folder, defaults | tables)


@pytest.fixture(scope="module")
def couple(tmp_path_factory):
    """Write inputs for a two-person and a single-person household, enrolled for all of 2010.

    101 has a fill on 2 March, 30 days before April, and overdoses on 5 October outside an emergency
    room, which excludes November from the time at risk. 102 is admitted on 10 April and discharged
    on 2 May, 30 days before June, which excludes May and June. That leaves 11 and 10 months at
    risk, respectively.
    """
    return write_example_tables(
        tmp_path_factory.mktemp("couple"),
        spells=[make_spell(101), make_spell(102, dobyr=1995), make_spell(201)],
        rx_claims=[
            make_fill(101, "2010-03-02"),
            make_fill(102, "2010-10-01", ndcnum="antibiotic"),
        ],
        inpatient_visits=[stay(102, "2010-04-10", "2010-05-02")],
        outpatient_visits=[
            make_visit(101, "2010-10-05", emergency=None),
            make_visit(201, "2010-06-01"),
        ],
    )


def test_analysis_panel(spark, couple):
    rows = panels.analysis_panel(spark, couple).collect()

    def filter_months(predicate):
        return sorted(
            (row.enrolid, row.first_date.month) for row in rows if predicate(row)
        )

    all_months = [(enrolid, month) for enrolid in (101, 102) for month in range(1, 13)]
    assert filter_months(bool) == [
        key for key in all_months if key not in [(101, 11), (102, 5), (102, 6)]
    ]
    assert filter_months(lambda row: row.prior_opioid) == [(101, 4)]
    assert filter_months(lambda row: row.prior_opioid_fam_expose) == [(102, 4)]
    cases = {row.enrolid: row.overdose_date for row in rows if row.overdose_case}
    assert cases == {101: day("2010-10-05"), 102: day("2010-04-10")}


def test_rate_tables(spark, couple):
    def collect_rates(job):
        rows = job(spark, couple).collect()
        return {
            row[:2]: (row.n_enroll, row.n_overdose, row.irr and round(row.irr, 9))
            for row in rows
        }

    assert collect_rates(rates.age_specific_rates) == {
        ("26_44", "none"): (10, 1, 1),
        ("26_44", "own"): (1, 0, 0),
        ("12_17", "none"): (9, 0, None),
        ("12_17", "household"): (1, 1, None),
    }
    # 20 pills total 200 MME, which is in the middle dose band of both scales.
    expected_by_dose = {(0, 0): (19, 1, 1), (2, 0): (1, 0, 0), (0, 2): (1, 1, 19)}
    assert collect_rates(responses.dose_response_rates) == expected_by_dose
    assert collect_rates(responses.dea_class_rates)["household", 2] == (1, 1, 20)


def test_emergency_and_inpatient_rates_exclude_office_visits(spark, couple):
    actual = {
        row.exposure: row[1:5]
        for row in rates.emergency_inpatient_rates(spark, couple).collect()
    }
    assert actual == {
        "none": (20, 0, 0, 0),
        "own": (1, 0, 0, 0),
        "household": (1, 1, 1, 0),
    }
    inpatient_config = StudyConfig(care_settings="inpatient")
    assert (
        rates.stratified_rate_ratio(spark, couple, inpatient_config).first().n_overdose
        == 1
    )


def test_negative_control(spark, couple):
    antibiotic, opioid = sorted(rates.negative_control_rates(spark, couple).collect())
    ci_factor = math.exp(1.96 * math.sqrt(2))
    assert (
        antibiotic[1:8]
        == opioid[1:8]
        == pytest.approx((1, 1, 20, 1, 20, 20 / ci_factor, 20 * ci_factor))
    )


def test_covariates_at_lookback_boundaries(spark, tmp_path):
    diagnosis_dates = {
        100: "2010-07-01",
        101: "2010-06-30",
        365: "2009-07-01",
        366: "2009-06-30",
    }
    fill_dates = {
        100: "2010-07-01",
        101: "2010-07-02",
        365: "2010-06-01",
        366: "2010-05-31",
    }
    input_dir = write_example_tables(
        tmp_path,
        spells=[
            make_spell(enrolid, "2010-07-01", "2010-07-31")
            for enrolid in diagnosis_dates
        ],
        outpatient_visits=[
            make_visit(enrolid, date, "V08")
            for enrolid, date in diagnosis_dates.items()
        ],
        rx_claims=[
            make_fill(enrolid, date, ndcnum="stimulant")
            for enrolid, date in fill_dates.items()
        ],
        dx_vocabulary=[{"code": "V08", "icd_version": 9, "condition_group": "hiv"}],
    )
    history_df = panels.history_covariates(spark, input_dir).select(
        "enrolid", "comorbidity_index"
    )
    assert dict(history_df.collect()) == {100: 0, 101: 6, 365: 6, 366: 0}
    comedication_df = panels.comedication_covariates(spark, input_dir).select(
        "enrolid", "stimulant"
    )
    assert dict(comedication_df.collect()) == {100: 1, 101: 0, 365: 1, 366: 0}


def test_overdose_is_fatal_when_death_occurs_within_30_days(spark, tmp_path):
    causes = {"underlying": "X42", "contributing": ["T402"]}
    death_dates = {130: day("2010-01-31"), 131: day("2010-02-01")}
    input_dir = write_example_tables(
        tmp_path,
        outpatient_visits=[
            make_visit(enrolid, "2010-01-01") for enrolid in death_dates
        ],
        deaths=[
            {"enrolid": enrolid, "death_date": date, **causes}
            for enrolid, date in death_dates.items()
        ],
    )
    assert sorted(outcomes.classify_fatality(spark, input_dir).collect()) == [
        (130, day("2010-01-01"), "claim", True, death_dates[130]),
        (131, day("2010-01-01"), "claim", False, None),
        (131, death_dates[131], "death", True, death_dates[131]),
    ]


def test_case_crossover_control_period_spans_days_90_through_120(spark, tmp_path):
    # 89, 90, 120, 121 and 30 days before 1 July.
    fill_dates = {101: "04-03", 201: "04-02", 301: "03-03", 401: "03-02", 501: "06-01"}
    input_dir = write_example_tables(
        tmp_path,
        spells=[make_spell(enrolid) for enrolid in fill_dates],
        outpatient_visits=[make_visit(enrolid, "2010-07-01") for enrolid in fill_dates],
        rx_claims=[
            make_fill(enrolid, f"2010-{date}")
            for enrolid, date in (fill_dates | {102: "07-01"}).items()
        ],
    )
    rows = sorted(outcomes.case_crossover(spark, input_dir).collect())
    assert rows == [("household", 0, 1, 0, 4, None), ("own", 0, 1, 2, 2, 0.5)]


def test_exposure_intervals(spark, couple):
    result_df = timelines.exposure_intervals(spark, couple).filter("enrolid = 102")
    assert sorted(row[1:] for row in result_df.collect()) == [
        (day("2010-01-01"), day("2010-03-01"), 0, 0, 60, 0),
        (day("2010-03-02"), day("2010-04-01"), 0, 1, 31, 0),
        (day("2010-04-02"), day("2010-12-31"), 0, 0, 274, 1),
    ]


def test_outlier_dose_does_not_affect_later_timeline_intervals(spark, tmp_path):
    outlier_fill = make_fill(101, "2010-01-04", daysupp=2, metqty=2e19)
    claims = [make_fill(101, "2010-01-01"), outlier_fill, make_fill(101, "2010-01-11")]
    rows = timelines.dose_timeline(
        spark, write_example_tables(tmp_path, rx_claims=claims)
    ).collect()
    intervals = [
        (row.start_date.day, row.end_date.day, *row[3:]) for row in sorted(rows)
    ]
    assert intervals == [
        (1, 3, 1, 20),
        (4, 5, 2, 1e20),
        (6, 10, 1, 20),
        (11, 20, 1, 20),
    ]


def test_reversal_cancels_one_matching_fill(spark, tmp_path):
    reversal = {"daysupp": -10, "metqty": -20.0}
    claims = [
        make_fill(101, "2010-03-10"),
        make_fill(101, "2010-03-10"),
        make_fill(101, "2010-03-10", **reversal),
    ]
    claims += [make_fill(101, "2010-06-10", metqty=None)]
    claims += [make_fill(101, "2010-06-10", daysupp=-10, metqty=None)] * 2
    input_dir = write_example_tables(
        tmp_path,
        rx_claims=claims,
        spells=[make_spell(101), make_spell(102), make_spell(103)],
    )
    rows = repairs.net_reversed_fills(spark, input_dir, str(tmp_path / "out")).collect()
    assert len(rows) == 240
    assert {row.first_date.month: row[1:] for row in rows if any(row[1:])} == {
        3: (1, 1, 0, 0, 0, 0, 0),
        4: (0, 0, 0, 1, 0, 2, 0),
        6: (0, 1, 1, 0, 0, 0, 0),
        7: (0, 0, 0, 1, 1, 2, 2),
    }
    stored_df = spark.read.parquet(
        *map(str, tmp_path.glob("out/standing_fills/*/year=2010"))
    )
    assert [row.svcdate for row in stored_df.collect()] == [day("2010-03-10")]


def test_drug_code_repair_identifies_missed_enrollees(spark, tmp_path):
    # The codes are intentionally malformed.
    codes = [
        (101, OPIOID),
        (101, " 1 "),
        (102, "0-0-1"),
        (103, "0-0-001"),
        (104, None),
        (105, "2"),
    ]
    claims = [make_fill(enrolid, "2010-01-01", ndcnum=code) for enrolid, code in codes]
    rows = repairs.repair_drug_codes(
        spark, write_example_tables(tmp_path, rx_claims=claims)
    ).collect()
    assert {row.year: row[1:] for row in rows} == dict.fromkeys(
        [2010, None], (6, 3, 2, 1, 2, 2, 1)
    )


def test_claims_audit(spark, tmp_path):
    claims = [make_fill(101, "2010-01-01", pddate=day("2010-04-01"))] * 2
    claims += [
        make_fill(101, "2010-01-01", pddate=day("2010-04-02"), ndcnum="1", daysupp=0)
    ]
    claims += [make_fill(101, "2009-12-31", year=2010), make_fill(None, "2010-01-01")]
    input_dir = write_example_tables(
        tmp_path, rx_claims=claims, spells=[make_spell(101)]
    )
    assert deliveries.claims_quality_audit(spark, input_dir).collect() == [
        (2010, "ccae", 5, *[1] * 8)
    ]

"""Test reports on one synthetic family against hand-calculated results.

101 (male, 40) and 102 (female, 15) are enrolled all of 2010 and on the cohort's roster. 201 and 202
(male, 40) live in another region, are not on the roster and have no claims.

101 has surgery on 25 February, and fills a ten-day supply on 2 March and again on 9 March, with
three days remaining. April therefore counts as own exposure for 101 and household exposure for 102.
102 is admitted on 10 April and discharged on 2 May, which excludes May and June from the time at
risk. 101 has a fatal overdose on 5 October outside an emergency room, which excludes November.

The analysis panel thus has 45 person-months: one 'own', one 'household' with a case, and 43
unexposed with one case.
"""

import math
from decimal import Decimal

import pytest

from kinrisk.config import StudyConfig
from kinrisk.plans import (
    code_sets,
    outcomes,
    panels,
    population,
    rates,
    responses,
    sensitivity,
    timelines,
)
from tests.made_up import OPIOID, day, make_fill
from tests.test_worked_examples import (
    make_spell,
    stay,
    make_visit,
    write_example_tables,
)

ENROLLMENT_2010 = {
    "dtstart": day("2010-01-01"),
    "dtend": day("2010-12-31"),
    "year": 2010,
}


def make_cohort_tables(*member_ids):
    """Build the tables that enroll the given members in the case cohort for all of 2010."""
    return {
        "crosswalk": [
            {"new_enrolid": n, "enrolid": n, "in_cohort": n in member_ids}
            for n in range(100, 400)
        ],
        "enrollment_detail": [
            {"new_enrolid": n, **ENROLLMENT_2010} for n in member_ids
        ],
        "enrollees": [
            {"new_enrolid": n, "sex": "1", "dobyr": "1970"} for n in member_ids
        ],
    }


@pytest.fixture(scope="module")
def family(tmp_path_factory):
    pill_fields = {
        "strength": Decimal(10),
        "mme_factor": Decimal(1),
        "dose_unit": "pill",
    }
    death_fields = {
        "death_date": day("2010-10-06"),
        "underlying": "X42",
        "contributing": ["T402"],
    }
    return write_example_tables(
        tmp_path_factory.mktemp("family"),
        **make_cohort_tables(101, 102),
        spells=[
            make_spell(101, sex=1, msa=1),
            make_spell(102, sex=2, msa=1, dobyr=1995, emprel=3),
            *(make_spell(enrolid, sex=1, msa=2) for enrolid in (201, 202)),
        ],
        areas=[
            {"msa": msa, "region_name": name}
            for msa, name in ((1, "North"), (2, "South"))
        ],
        rx_claims=[make_fill(101, "2010-03-02"), make_fill(101, "2010-03-09")],
        drug_dictionary=[
            {"ndcnum": OPIOID, "gennme": " Oxy ", **pill_fields},
            {"ndcnum": "2"},
        ],
        opioid_code_lists=[{"ndcnum": OPIOID, "list_name": name} for name in "AB"]
        + [{"ndcnum": code, "list_name": "B"} for code in ("2", "3")],
        dx_vocabulary=[{"code": "S1", "icd_version": 9, "condition_group": "surgery"}],
        inpatient_visits=[stay(102, "2010-04-10", "2010-05-02")],
        outpatient_visits=[
            make_visit(101, "2010-02-25", "S1"),
            make_visit(101, "2010-10-05", "E8501", emergency=False),
        ],
        deaths=[{"enrolid": 101, **death_fields}],
    )


def table(df, *columns):
    """Collect the given columns (default: all) as a set of tuples, rounding floats to 6 places."""
    rows = df.select(*columns or df.columns).collect()
    return {
        tuple(round(x, 6) if isinstance(x, float) else x for x in row) for row in rows
    }


def test_rate_table(spark, family):
    ci_factor = math.exp(1.96 * math.sqrt(1 / 1 + 1 / 1))
    assert table(rates.rate_table(spark, family)) == {
        ("none", 43, 1, round(100_000 / 43, 6), 1, None, None),
        ("own", 1, 0, 0, 0, None, None),
        (
            "household",
            1,
            1,
            100_000,
            43,
            round(43 / ci_factor, 6),
            round(43 * ci_factor, 6),
        ),
    }


def test_fatality_rates(spark, family):
    result_df = (
        rates.fatality_rates(spark, family).filter("exposure != 'own'").drop("rate")
    )
    assert table(result_df) == {
        ("fatal", "none", 43, 1, 1),
        ("fatal", "household", 1, 0, 0),
        ("nonfatal", "none", 43, 0, None),
        ("nonfatal", "household", 1, 1, None),
    }


def test_standardized_rates(spark, family):
    # The male stratum has 35 unexposed months and one case; 102's has a weight of 10 months.
    actual = table(rates.standardized_rates(spark, family).drop("year", "rate"))
    assert actual == {(0, 44, 1, round(100_000 / 35 * 35 / 45, 6)), (1, 1, 1, 100_000)}


def test_lookback_sensitivity(spark, family):
    # 9 March is 53 days before May and 84 before June, when 102 is not at risk.
    result_df = rates.lookback_sensitivity(spark, family).filter("exposure != 'none'")
    assert table(result_df, "lookback_days", "exposure", "n_enroll") == {
        *[(30, "own", 1), (60, "own", 2), (90, "own", 3)],
        *((days, "household", 1) for days in (30, 60, 90)),
    }


def test_outcome_definitions(spark, family):
    assert table(
        outcomes.outcomes_by_definition(spark, family), "definition", "enrolid"
    ) == {("overdose", 101), ("overdose", 102), ("pharmaceutical", 101)}
    result_df = rates.outcome_definition_rates(spark, family).filter(
        "exposure = 'none'"
    )
    assert table(result_df, "definition", "n_enroll", "n_cases") == {
        ("overdose", 43, 1),
        ("pharmaceutical", 45, 1),
        ("dependence", 46, 0),
    }


@pytest.mark.parametrize(
    ("job", "category"),
    [
        (responses.duration_response_rates, ("acute",)),
        (responses.indication_rates, ("acute",)),
        (responses.oversupply_rates, ("leftover_1_7",)),
        (responses.potency_quantity_rates, ("pill", "high", "some")),
    ],
)
def test_exposed_month_is_assigned_to_expected_category(spark, family, job, category):
    unexposed = ("none",) * len(category)
    assert table(job(spark, family).drop("rate")) == {
        (*unexposed, 44, 1, 1),
        (*category, 1, 1, 44),
    }


def test_baseline_characteristics(spark, family):
    female_share = 9 / 44
    std_diff = (1 - female_share) / math.sqrt(female_share * (1 - female_share) / 2)
    result_df = panels.baseline_characteristics(spark, family).filter(
        "covariate IN ('age', 'female')"
    )
    assert table(result_df) == {
        ("female", 1, 44, 1, round(female_share, 6), round(std_diff, 6)),
        ("age", 1, 44, 15, round(40 - 25 * female_share, 6), round(-std_diff, 6)),
    }


def test_event_exposure_index_events_and_household_cohort(spark, family):
    admission_date = day("2010-04-10")
    visit_date = day("2010-10-05")
    # The last fill is 32 days before the admission, but only 23 before the start of its month.
    assert table(outcomes.event_anchored_exposure(spark, family)) == {
        (102, admission_date, 0, 0, None, 0, 1),
        (101, visit_date, 0, 0, None, 0, 0),
    }
    longer_lookback_df = outcomes.event_anchored_exposure(
        spark, family, StudyConfig(lookback_days=32)
    )
    assert (102, admission_date, 0, 1, 32, 0, 1) in table(longer_lookback_df)
    assert table(outcomes.index_events(spark, family)) == {
        (102, 1, admission_date, "inpatient")
    }
    assert table(population.household_cohort(spark, family)) == {
        (enrolid, 1, 2, True, admission_date) for enrolid in (101, 102)
    }


def test_regions_opioid_types_and_code_lists(spark, family):
    assert table(panels.regional_prevalence(spark, family)) == {
        ("North", 24, 1, round(1 / 24, 6), "high"),
        ("South", 24, 0, 0, "low"),
    }
    assert table(panels.exposure_by_opioid_type(spark, family)) == {
        (101, day("2010-04-01"), "oxy", 1, 0),
        (102, day("2010-04-01"), "oxy", 0, 1),
    }
    assert table(code_sets.reconcile_code_lists(spark, family)) == {
        ("B", "2", None, None, None)
    }


def test_interval_rate_ratios(spark, family):
    # At daily granularity, exposure spans 2 March through 8 April and ends before the admission.
    result_df = sensitivity.interval_rate_ratios(spark, family)
    assert table(
        result_df, "anchor", "exposure", "n_days", "n_overdose", "n_reclassified", "irr"
    ) == {
        ("day", "none", 4 * 365 - 76, 2, 1, 1),
        ("day", "own", 38, 0, 0, 0),
        ("day", "household", 38, 0, 0, 0),
        ("month", "none", 1400, 1, 0, 1),
        ("month", "own", 30, 0, 0, 0),
        ("month", "household", 30, 1, 1, round(1400 / 30, 6)),
    }


def test_cleaned_claims_rates(spark, tmp_path):
    # Only the duplicate delivered in 2010 counts toward April's exposure, and the reversal
    # cancels the later one.
    reversal = {"daysupp": -10, "metqty": -20.0}
    claims = [make_fill(101, "2010-03-15", year=year) for year in (2010, 2011)]
    claims += [make_fill(101, "2010-03-15", ndcnum="0-0-1", **reversal)]
    claims += [
        make_fill(101, "2010-06-15", ndcnum="1 "),
        make_fill(101, "2010-09-15", **reversal),
    ]
    input_dir = write_example_tables(
        tmp_path, spells=[make_spell(101)], rx_claims=claims
    )
    result_df = sensitivity.cleaned_claims_rates(spark, input_dir).filter(
        "exposure = 'own'"
    )
    assert table(result_df, "stage", "n_enroll") == {
        ("delivered", 2),
        ("repaired", 3),
        ("cleaned", 2),
    }


def test_split_household_audit(spark, tmp_path):
    spells = [
        make_spell(101),
        make_spell(102, end="2010-06-30"),
        make_spell(103, end="2010-03-31"),
        make_spell(201),
    ]
    input_dir = write_example_tables(
        tmp_path,
        **make_cohort_tables(101),
        spells=spells,
        rx_claims=[make_fill(102, "2010-02-15")],
    )
    assert table(sensitivity.split_household_audit(spark, input_dir)) == {
        (2010, "case", 12, 6, 1, 6, 1, 1),
        (2010, "background", 21, 9, 1, 3, 1, 0),
    }


def test_overdose_risk_curves(spark, tmp_path):
    # 105 is one day short of a full year of enrollment before the first fill, and 106 overdoses
    # on the day of that fill.
    end_dates = {
        101: "2010-12-31",
        102: "2010-01-11",
        103: "2010-01-11",
        104: "2010-12-31",
    }
    spells = [
        make_spell(enrolid, "2009-01-01", end) for enrolid, end in end_dates.items()
    ]
    spells += [make_spell(105, "2009-01-02"), make_spell(106, "2009-01-01")]
    overdose_dates = {
        102: "2010-01-11",
        103: "2010-01-12",
        104: "2010-01-21",
        106: "2010-01-01",
    }
    input_dir = write_example_tables(
        tmp_path,
        spells=spells,
        rx_claims=[make_fill(101, "2010-01-01"), make_fill(104, "2010-01-02")],
        outpatient_visits=[
            make_visit(enrolid, date) for enrolid, date in overdose_dates.items()
        ],
    )
    assert table(timelines.overdose_risk_curves(spark, input_dir)) == {
        ("filler", 364, 1, 0, 1, 0),
        ("housemate", 10, 3, 1, 1, round(1 / 3, 6)),
        ("housemate", 20, 1, 1, 0, 1),
    }

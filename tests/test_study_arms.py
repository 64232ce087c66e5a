"""Tests for the counting rules of the case and background study arms."""

from collections import Counter
from dataclasses import replace

import pytest

from kinrisk import StudyConfig
from kinrisk.config import DEFAULT_STUDY_CONFIG
from kinrisk.plans import outcomes, study
from kinrisk.plans.sql import definition
from tests.comparison import assert_same_table, run_sql
from tests.made_up import OPIOID, make_edge_case_tables, day, make_fill, write_tables
from tests.month_loop import count_arms

TWO_YEAR_CONFIG = StudyConfig(first_year=2010, last_year=2011)

# Synthetic enrollees: ID, enrollment start and end dates, birth year, sex, cohort membership.
PEOPLE = [
    (101, "2010-01-01", "2011-12-31", 1970, 1, True),
    (102, "2010-01-01", "2011-12-31", 1995, 2, True),
    (201, "2010-01-01", "2011-12-31", 1960, 2, False),
    (202, "2010-01-15", "2010-03-30", 1962, 1, False),
    (301, "2010-01-01", "2011-12-31", 1980, 2, False),
    (301, "2010-01-01", "2011-12-31", 1981, 1, False),
    (401, "2010-01-01", "2011-12-31", 1975, 2, True),
    (501, "2010-01-01", "2010-06-20", 1985, 1, True),
]
FILLS = {
    101: ["2010-01-30", "2010-06-01"],
    201: ["2010-12-15"],
    202: ["2010-08-01"],
    401: ["2010-12-15"],
}

# Synthetic overdoses: ID, admission, discharge, inpatient, expected gap, expected incident flag.
EVENTS = [
    (102, "2010-03-10", "2010-03-12", 1, 0, True),
    (102, "2010-03-11", "2010-03-11", 0, -1, False),
    (102, "2011-03-11", "2011-03-11", 0, 365, False),
    (401, "2010-01-28", "2010-02-02", 1, 0, True),
    (401, "2010-02-02", "2010-02-02", 0, 0, True),
    (401, "2011-02-03", "2011-02-03", 1, 366, True),
    (401, "2011-02-03", "2011-02-03", 0, 0, True),
    (501, "2010-06-20", "2010-06-20", 0, 0, True),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    periods = [
        {
            "enrolid": enrolid,
            "new_enrolid": -enrolid,
            "dtstart": day(start),
            "dtend": day(end),
        }
        | {"dobyr": dobyr, "sex": sex, "in_cohort": in_cohort}
        for enrolid, start, end, dobyr, sex, in_cohort in PEOPLE
    ]
    visits = [
        {"new_enrolid": -enrolid, "dx": "E8500", "inpatient": inpatient}
        | {"svcdate": day(start), "admdate": day(start), "disdate": day(end)}
        for enrolid, start, end, inpatient, _, _ in EVENTS
    ]
    tables = {
        "spells": periods,
        "enrollment_detail": periods,
        "crosswalk": list({row["enrolid"]: row for row in periods}.values()),
        "enrollees": [
            row | {"dobyr": str(row["dobyr"]), "sex": str(row["sex"])}
            for row in periods
        ],
        "rx_claims": [
            make_fill(enrolid, date)
            for enrolid, dates in FILLS.items()
            for date in dates
        ],
        "opioid_code_lists": [{"ndcnum": OPIOID, "list_name": "A"}],
        "inpatient_visits": [visit for visit in visits if visit["inpatient"]],
        "outpatient_visits": [visit for visit in visits if not visit["inpatient"]],
    }
    return write_tables(tmp_path_factory.mktemp("by_hand"), tables)


@pytest.fixture(scope="module")
def panel(spark, folder):
    return study.case_panel(spark, folder, config=TWO_YEAR_CONFIG).collect()


@pytest.fixture(scope="module")
def background(spark, folder):
    return study.background_counts(spark, folder, config=TWO_YEAR_CONFIG).collect()


def months(rows, **filters):
    matches = (
        row
        for row in rows
        if all(row[name] == value for name, value in filters.items())
    )
    return sorted(f"{row.first_date:%Y-%m}" for row in matches)


def test_gaps_are_measured_from_previous_discharge(spark, folder):
    actual = (
        outcomes.overdose_events(spark, folder).drop("efamid", "is_first").collect()
    )
    assert set(actual) == {
        (enrolid, day(start), day(end), *rest) for enrolid, start, end, *rest in EVENTS
    }


def test_lookback_is_inclusive_and_household_exposure_excludes_own_fills(panel):
    exposed_months = ["2010-02", "2010-03", "2010-06", "2010-07"]
    assert months(panel, enrolid=101, prior_opioid=1) == exposed_months
    assert months(panel, enrolid=102, prior_opioid_fam_expose=1) == exposed_months
    assert months(panel, enrolid=101, prior_opioid_fam_expose=1) == []


def test_panel_excludes_post_event_months_and_final_month(panel):
    assert Counter(row.enrolid for row in panel) == {101: 23, 102: 20, 401: 22, 501: 5}
    excluded_months = set(months(panel, enrolid=101)) - set(months(panel, enrolid=102))
    assert excluded_months == {"2010-04", "2011-03", "2011-04"}


def test_zero_gap_is_incident_and_care_settings_count_separately(panel):
    assert (
        months(panel, enrolid=401, overdose_case=1)
        == ["2010-01", "2010-02"] + ["2011-02"] * 2
    )


def test_case_with_mid_month_disenrollment_is_excluded(panel):
    assert months(panel, enrolid=501, overdose_case=1) == []


def test_lookback_crosses_year_boundary_only_in_case_arm(panel, background):
    assert months(panel, enrolid=401, prior_opioid=1) == ["2011-01"]
    assert months(background, prior_opioid=1) == []


def test_unenrolled_housemate_fill_counts_as_exposure(background):
    assert months(background, dobyr=1962) == ["2010-02"]
    assert months(background, dobyr=1960, fam_size=1, prior_opioid_fam_expose=1) == [
        "2010-08"
    ]


def test_conflicting_demographics_count_as_two_members(background):
    assert len(months(background, dobyr=1980, fam_size=2)) == 23
    assert len(months(background, dobyr=1981, fam_size=2)) == 23


def test_corrected_rules_count_each_person_and_overdose_once(spark, folder):
    rows = study.corrected_study_counts(spark, folder, TWO_YEAR_CONFIG).collect()
    cases = {(row.year, row.month): row.n_overdose for row in rows if row.n_overdose}
    assert cases == {(2010, 1): 1, (2010, 3): 1, (2011, 2): 1}
    assert sum(row.n_enroll for row in rows if row.arm == "background") == 24 + 1 + 24


@pytest.mark.parametrize(
    "changes",
    [
        {"background_crosses_year": True, "lookback_days": 400},
        {"include_final_month": True, "first_year": 2010, "last_year": 2011},
        {"zero_gap_is_incident": False, "washout_days": 30, "lookback_days": 0},
        {"one_case_per_month": True, "exclusion_days": 365},
        {
            "resolve_demographics_first": True,
            "min_household_size": 2,
            "exclusion_days": 0,
        },
    ],
    ids=lambda changes: next(iter(changes)),
)
def test_config_overrides_match_month_loop_reference(spark, awkward, changes):
    config = replace(DEFAULT_STUDY_CONFIG, **changes)
    queries = map(definition, ("cohort_enrollment", "opioid_fills", "overdose_events"))
    tables = (run_sql(awkward, sql).to_pylist() for sql in ("FROM spells", *queries))
    rows = study.arm_strata(spark, awkward, config).collect()
    expected = count_arms(config, *tables)
    assert len(rows) == len(expected)
    assert {row[:-2]: row[-2:] for row in rows} == expected


def test_duplicate_rows_do_not_affect_case_counts(spark, awkward, tmp_path):
    lookups = ("crosswalk", "drug_dictionary", "dx_vocabulary", "areas")
    tables = {
        name: rows if name in lookups else rows * 2
        for name, rows in make_edge_case_tables().items()
    }
    actual_df = study.case_counts(spark, write_tables(tmp_path, tables))
    assert_same_table(actual_df.toArrow(), run_sql(awkward, definition("case_counts")))


@pytest.mark.parametrize("changes", [{"first_year": 2021}, {"lookback_days": -1}])
def test_invalid_config_raises(changes):
    with pytest.raises(ValueError, match=next(iter(changes))):
        StudyConfig(**changes)

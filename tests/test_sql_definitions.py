"""Tests that each job with a reference SQL definition returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from kinrisk.cli import jobs
from kinrisk.plans import sql
from tests.comparison import assert_matches_sql
from tests.made_up import make_edge_case_tables, day, write_tables

# Jobs whose SQL definition is named after its result rather than after the job.
SQL_NAME_BY_JOB = {
    "study_run": "pooled_counts",
    "extract_fills": "opioid_fills",
    "results_from_store": "reported_rates",
    "merge_late_claims": "fill_months",
    "collapse_enrollment": "enrollment_spells",
    "extend_enrollment_spells": "enrollment_spells",
}
JOBS = jobs()
JOBS_WITH_SQL = [
    name
    for name in JOBS
    if (files(sql) / f"{SQL_NAME_BY_JOB.get(name, name)}.sql").is_file()
]

# Jobs that write output, run in multiple steps or return a fixed set of rows.
SENSITIVE_TO_EMPTY_INPUT = [
    "study_run",
    "reconcile_code_lists",
    "diagnosis_hierarchy_rollup",
    "study_attrition",
    "baseline_characteristics",
    "stratified_rate_ratio",
    "case_crossover",
    "dose_terciles",
    "monthly_volume",
    "merge_late_claims",
    "backfill_added_codes",
    "negative_control_rates",
    "net_reversed_fills",
    "repair_drug_codes",
    "trace_drug_exposure",
]
CASES = [(name, tables) for name in JOBS_WITH_SQL for tables in ("sample", "awkward")]
CASES += [(name, "empty") for name in SENSITIVE_TO_EMPTY_INPUT]


def check(spark, name, folder):
    assert_matches_sql(
        JOBS[name](spark, folder),
        folder,
        sql.definition(SQL_NAME_BY_JOB.get(name, name)),
    )


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected cases concurrently, since each is too small to saturate the cores."""
    selected = (
        item
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, tables): pool.submit(check, spark, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_matches_its_sql(checks, name, tables):
    checks[name, tables].result()


def test_region_with_only_single_person_households_has_no_rate_ratio(spark, tmp_path):
    tables = make_edge_case_tables(n_households=10)
    tables["areas"].append(
        {"msa": 77, "egeoloc": 1, "region_name": "Remote", "urban": False}
    )
    period = {"dtstart": day("2010-01-01"), "dtend": day("2010-12-31")}
    tables["spells"].append({"enrolid": 777_701, "msa": 77, **period})
    check(spark, "regional_rate_ratios", write_tables(tmp_path, tables))

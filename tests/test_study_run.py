"""Tests for persisting, resuming and validating an end-to-end study run."""

import json
import os
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from kinrisk.config import DEFAULT_STUDY_CONFIG
from kinrisk.operators import people
from kinrisk.plans import publication, rates, responses, study
from kinrisk.plans.sql import definition
from kinrisk.plans.worksheets import case_attrition
from kinrisk.sources import files
from kinrisk.sources.catalog import Catalog
from kinrisk.sources.tables import InputError
from tests.comparison import assert_matches_sql, assert_same_table, run_sql
from tests.faults import Stop, stop_before_publishing
from tests.made_up import (
    OPIOID,
    make_edge_case_tables,
    make_fill,
    write_claim_databases,
    write_records,
    write_tables,
)


def count_stage_attempts(output):
    return {
        stage.name: sum(path.is_dir() for path in stage.iterdir())
        for stage in output.iterdir()
    }


def get_stage_data_path(stage):
    (marker,) = stage.glob("*.json")
    return stage / json.loads(marker.read_text())["data"]


def test_resumed_run_recomputes_only_incomplete_stages(spark, awkward, tmp_path):
    with stop_before_publishing("case_panel"), pytest.raises(Stop):
        study.study_run(spark, awkward, str(tmp_path))
    resumed_df = study.study_run(spark, awkward, str(tmp_path))
    assert_matches_sql(resumed_df, awkward, definition("pooled_counts"))
    attempts = count_stage_attempts(tmp_path)
    assert attempts.pop("case_panel") == 2
    assert set(attempts.values()) == {1} and len(attempts) == 10


def test_config_change_recomputes_only_dependent_stages(spark, awkward, tmp_path):
    long_lookback = replace(DEFAULT_STUDY_CONFIG, lookback_days=90)
    runs = [
        study.background_counts(spark, awkward, str(tmp_path), c)
        for c in (DEFAULT_STUDY_CONFIG, long_lookback)
    ]
    exposed_counts = [
        sum(row.n for row in run.filter("prior_opioid = 1").collect()) for run in runs
    ]
    assert exposed_counts[0] < exposed_counts[1]
    assert count_stage_attempts(tmp_path) == {
        "cohort_enrollment": 1,
        "background_spells": 1,
        "background_counts": 2,
    }


def test_extract_fills_is_idempotent_and_detects_new_claims(spark, tmp_path):
    claims = [
        make_fill(101, "2010-01-05"),
        make_fill(101, "2010-01-05"),
        make_fill(None, "2011-02-01"),
    ]
    code_lists = [{"ndcnum": OPIOID, "list_name": name} for name in "AAB"]
    folder = write_tables(
        tmp_path / "in", {"rx_claims": claims, "opioid_code_lists": code_lists}
    )
    output = tmp_path / "out"
    assert [
        study.extract_fills(spark, folder, str(output)).count() for _ in range(2)
    ] == [3, 3]
    assert count_stage_attempts(output) == {"fills": 1, "fill_dictionary": 1}

    write_records(
        tmp_path / "in/rx_claims.parquet",
        "rx_claims",
        [*claims, make_fill(102, "2012-01-01")],
    )
    assert study.extract_fills(spark, folder, str(output)).count() == 4


def test_extract_fills_writes_sorted_year_partitions_and_dictionary(
    spark, awkward, tmp_path
):
    study.extract_fills(spark, awkward, str(tmp_path))
    part_files = list(get_stage_data_path(tmp_path / "fills").glob("year=*/*.parquet"))
    assert len(part_files) > 1
    for part_file in part_files:
        keys = pq.ParquetFile(part_file).read(["enrolid", "ndcnum"]).drop_null()
        assert keys.equals(
            keys.sort_by([("ndcnum", "ascending"), ("enrolid", "ascending")])
        )
    expected_sql = (
        "FROM drug_dictionary WHERE ndcnum IN (SELECT ndcnum FROM opioid_code_lists)"
    )
    actual = pq.read_table(get_stage_data_path(tmp_path / "fill_dictionary"))
    assert_same_table(actual, run_sql(awkward, expected_sql))


def test_code_set_is_published_as_csv_with_header(spark, empty, tmp_path):
    study.outcome_code_set(spark, empty, str(tmp_path))
    (csv_path,) = get_stage_data_path(tmp_path / "outcome_code_set").glob("*.csv")
    header, *lines = csv_path.read_text().splitlines()
    assert header == "dx_name_long,icd_group,code,icd_version"
    assert sorted(lines) == [
        f"Opioid Overdose,opioid_overdose,E850{digit},9" for digit in "012"
    ]


def test_all_schema_errors_are_reported_before_any_stage_runs(spark, tmp_path):
    folder = write_tables(tmp_path / "in", {})
    spells = pq.read_table(f"{folder}/spells.parquet")
    invalid_spells = spells.drop_columns(["dtend", "sex"]).append_column(
        "sex", spells["sex"].cast("string")
    )
    pq.write_table(invalid_spells, f"{folder}/spells.parquet")
    with pytest.raises(
        InputError, match="spells lacks column dtend; spells.sex is string"
    ):
        study.study_run(spark, folder, str(tmp_path / "out"))
    assert not files.exists(spark, str(tmp_path / "out"))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="rx_claims cannot be read"):
        study.study_run(spark, str(tmp_path))


def test_pooling_rejects_saved_background_containing_cohort_members(
    spark, awkward, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(people, "exclude_cohort", lambda spells, cohort: spells)
        study.background_counts(spark, awkward, str(tmp_path))
    with pytest.raises(study.ArmsOverlapError):
        study.Study(spark, awkward, str(tmp_path)).pooled_counts()


def test_detects_replaced_partition_file_of_same_size(spark, tmp_path):
    write_records(
        tmp_path / "opioid_code_lists.parquet",
        "opioid_code_lists",
        [{"ndcnum": OPIOID}],
    )
    part_file = tmp_path / "rx_claims.parquet/year=2010/part.parquet"
    for enrolid in (101, 102):
        write_records(part_file, "rx_claims", [make_fill(enrolid, "2010-01-05")])
        os.utime(part_file, (enrolid, enrolid))
        fills_df = study.Study(spark, str(tmp_path), str(tmp_path / "out")).fills()
        assert [row.enrolid for row in fills_df.collect()] == [enrolid]


def test_downstream_jobs_read_from_store_after_claims_are_archived(
    spark, awkward, tmp_path
):
    folder = write_tables(tmp_path / "in", make_edge_case_tables())
    store = str(tmp_path / "store")
    study.extract_fills(spark, folder, store)
    (tmp_path / "in/rx_claims.parquet").unlink()

    results_df = publication.results_from_store(spark, folder, store)
    assert_matches_sql(results_df, awkward, definition("reported_rates"))
    assert_matches_sql(
        study.case_counts(spark, folder, store), awkward, definition("case_counts")
    )
    ratio_df = rates.stratified_rate_ratio(spark, Catalog(folder, store))
    assert_matches_sql(ratio_df, awkward, definition("stratified_rate_ratio"))
    assert all("store/analysis_years" in path for path in ratio_df.inputFiles())

    short_washout_df = rates.stratified_rate_ratio(
        spark, Catalog(folder, store), replace(DEFAULT_STUDY_CONFIG, washout_days=9)
    )
    assert not any("analysis_years" in path for path in short_washout_df.inputFiles())


def test_rate_tables_reuse_stored_overdoses_and_panel_counts(spark, tmp_path):
    # Duplicated synthetic claims and visits, including fills with a null ID, date or days' supply.
    tables = make_edge_case_tables(n_households=20)
    null_overrides = ({"enrolid": None}, {"svcdate": None}, {"daysupp": None})
    tables["rx_claims"] += [
        row | override
        for row in tables["rx_claims"][::7]
        for override in null_overrides
    ]
    for name in ("rx_claims", "inpatient_visits", "outpatient_visits"):
        tables[name] *= 2
    folder = write_tables(tmp_path / "in", tables)
    store = str(tmp_path / "store")
    results_df = publication.results_from_store(spark, folder, store)
    assert_matches_sql(results_df, folder, definition("reported_rates"))

    def get_input_files(job, config=DEFAULT_STUDY_CONFIG):
        return job(spark, Catalog(folder, store), config).inputFiles()

    for job in (rates.rate_table, rates.fatality_rates):
        assert not any("_visits" in path for path in get_input_files(job))
    exposure_level_jobs = (
        responses.duration_response_rates,
        responses.indication_rates,
        responses.oversupply_rates,
    )
    for job in exposure_level_jobs:
        assert all(
            "store/housemate_level_counts" in path for path in get_input_files(job)
        )

    inpatient_config = replace(DEFAULT_STUDY_CONFIG, care_settings="inpatient")
    for job in (rates.fatality_rates, responses.oversupply_rates):
        assert any("_visits" in path for path in get_input_files(job, inpatient_config))


def test_study_from_databases_resumes_after_failure(spark, awkward, tmp_path):
    tables = make_edge_case_tables()
    write_claim_databases(tmp_path / "databases", tables.pop("rx_claims"))
    folder = write_tables(tmp_path, tables)
    output = tmp_path / "out"

    with stop_before_publishing("pooled_counts"), pytest.raises(Stop):
        publication.study_from_databases(spark, folder, str(output))
    report_df = publication.study_from_databases(spark, folder, str(output))
    assert_matches_sql(report_df, awkward, definition("yearly_report"))
    strata = pq.read_table(get_stage_data_path(output / "pooled_counts"))
    assert_same_table(strata, run_sql(awkward, definition("pooled_counts")))
    assert [name for name, n in count_stage_attempts(output).items() if n > 1] == [
        "pooled_counts"
    ]


def test_attrition_reports_cases_below_min_household_size(spark, awkward):
    config = replace(DEFAULT_STUDY_CONFIG, min_household_size=2)
    attrition_counts = (
        case_attrition(spark, awkward, config)
        .groupBy("fate")
        .sum("n_case_months")
        .collect()
    )
    cases_df = study.case_panel(spark, awkward, config=config).filter(
        "overdose_case = 1"
    )
    assert (
        dict(attrition_counts)["counted"]
        == cases_df.select("enrolid", "first_date").distinct().count()
    )
    assert dict(attrition_counts)["household_too_small"] > 0

"""Tests for stored tables that are updated incrementally, one delivery at a time."""

import pytest

from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.operators import incremental
from kinrisk.operators.person_years import explode_person_months
from kinrisk.plans import updates
from kinrisk.plans.inputs import Inputs
from kinrisk.plans.sql import definition
from tests.comparison import assert_matches_sql, assert_same_table
from tests.faults import Stop, stop_before_publishing
from tests.made_up import OPIOID, make_edge_case_tables, day, make_fill, write_tables

JOBS = {
    "fill_months": updates.merge_late_claims,
    "enrollment_spells": updates.extend_enrollment_spells,
}


def delivered(base_dir, *years):
    """Write synthetic inputs for the given delivery years and return their directory.

    Claims and enrollment records delivered in 2011 are relabeled as 2021 before filtering.
    """
    tables = make_edge_case_tables(n_households=25)
    for name in ("rx_claims", "enrollment_detail"):
        rows = (
            row | {"year": 2021} if row["year"] == 2011 else row for row in tables[name]
        )
        tables[name] = [row for row in rows if row["year"] in years]
    return write_tables(base_dir / "-".join(map(str, years)), tables)


@pytest.mark.parametrize("table", JOBS)
def test_each_delivery_year_is_applied_exactly_once_across_restarts(
    spark, tmp_path, table
):
    def run_and_verify(*years):
        input_dir = delivered(tmp_path, *range(2001, 2010), *range(2012, 2019), *years)
        stored_df = JOBS[table](spark, input_dir, str(tmp_path / "out"))
        assert_matches_sql(stored_df, input_dir, definition(table))
        return set(stored_df.inputFiles())

    initial_files = run_and_verify()
    with stop_before_publishing("0000000002"), pytest.raises(Stop):
        run_and_verify(2019)
    assert run_and_verify() == initial_files
    run_and_verify(2019)
    run_and_verify(2019, 2020, 2021)
    assert run_and_verify(2019, 2020, 2021, 2010) == run_and_verify(
        2019, 2020, 2021, 2010
    )


def test_late_source_for_applied_year_is_merged_exactly_once(spark, tmp_path):
    tables = make_edge_case_tables(n_households=25)
    output_dir = str(tmp_path / "out")
    on_time_claims = [
        row
        for row in tables["rx_claims"]
        if (row["year"], row["source"]) != (2010, "mdcr")
    ]
    assert len(on_time_claims) < len(tables["rx_claims"])
    for claims in (on_time_claims, tables["rx_claims"], tables["rx_claims"]):
        input_dir = write_tables(tmp_path / "in", tables | {"rx_claims": claims})
        stored_df = updates.merge_late_claims(
            spark, input_dir, output_dir, history_through=2020
        )
        assert_matches_sql(stored_df, input_dir, definition("fill_months"))


def test_late_claim_rewrites_only_affected_year_partition(spark, tmp_path):
    claims = [
        make_fill(101, "2005-03-01"),
        make_fill(101, "2018-12-01"),
        make_fill(101, "2018-12-20", year=2019),
    ]
    code_lists = [{"ndcnum": OPIOID, "list_name": "A"}]
    output_dir = str(tmp_path / "out")
    input_dirs = [
        write_tables(
            tmp_path / str(n),
            {"rx_claims": claims[:n], "opioid_code_lists": code_lists},
        )
        for n in (2, 3)
    ]
    before_df, after_df = (
        updates.merge_late_claims(spark, input_dir, output_dir)
        for input_dir in input_dirs
    )
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    codes = Inputs(spark, input_dirs[0]).opioid_codes
    (unused_dir,) = incremental.open_fill_month_table(
        spark, f"{output_dir}/fill_months", codes
    ).unused_folders()
    assert "year=2005" in unchanged_file and unused_dir.endswith("year=2018")
    assert not any(unused_dir in path for path in after_df.inputFiles())
    assert max(after_df.collect()) == (
        101,
        day("2018-12-01"),
        2,
        20,
        day("2018-12-20"),
        2018,
        2019,
    )


def test_incremental_population_sketches_match_full_rebuild(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    prior_years = range(2001, 2020)
    updates.approx_exposed_population(
        spark, delivered(tmp_path, *prior_years), output_dir
    )
    incremental_df = updates.approx_exposed_population(
        spark, delivered(tmp_path, 2020), output_dir
    )
    rebuilt_df = updates.approx_exposed_population(
        spark, delivered(tmp_path, *prior_years, 2020)
    )
    assert_same_table(incremental_df.toArrow(), rebuilt_df.toArrow())
    assert all(output_dir in path for path in incremental_df.inputFiles())


def test_late_record_merges_spells_ending_in_different_years(spark, tmp_path):
    periods = [("2009-01-01", "2009-12-31", 2009), ("2010-02-01", "2012-05-31", 2010)]
    periods.append(("2010-01-01", "2010-01-31", 2020))
    enrollment_rows = [
        {"new_enrolid": 1, "dtstart": day(start), "dtend": day(end), "year": year}
        for start, end, year in periods
    ]
    spells_df = updates.extend_enrollment_spells(
        spark, write_tables(tmp_path, {"enrollment_detail": enrollment_rows})
    )
    assert spells_df.collect() == [
        (1, None, None, day("2009-01-01"), day("2012-05-31"), 3)
    ]


def test_resumed_backfill_matches_full_rebuild_and_is_idempotent(
    spark, awkward, tmp_path
):
    with stop_before_publishing("exposure_flags/log/0000000002"), pytest.raises(Stop):
        updates.backfill_added_codes(spark, awkward, str(tmp_path))
    report_df = updates.backfill_added_codes(spark, awkward, str(tmp_path))
    assert_matches_sql(report_df, awkward, definition("backfill_added_codes"))
    table = incremental.open_exposure_table(
        spark, f"{tmp_path}/exposure_flags", DEFAULT_STUDY_CONFIG.calendar, 30
    )
    stored_df = table.read()
    select_list = (
        "enrolid, first_date, prior_opioid AS own, prior_opioid_fam_expose AS fam"
    )
    expected_sql = f"SELECT {select_list} FROM ({definition('exposure_panel')})"
    assert_matches_sql(
        explode_person_months(stored_df).select("enrolid", "first_date", "own", "fam"),
        awkward,
        expected_sql,
    )

    rerun_df = updates.backfill_added_codes(spark, awkward, str(tmp_path))
    assert not rerun_df.isEmpty() and sorted(rerun_df.collect()) == sorted(
        report_df.collect()
    )
    assert set(table.read().inputFiles()) == set(stored_df.inputFiles())


def test_backfill_rejects_config_mismatch(spark, empty, tmp_path):
    updates.backfill_added_codes(spark, empty, str(tmp_path))
    with pytest.raises(ValueError, match="was built with"):
        updates.backfill_added_codes(
            spark, empty, str(tmp_path), StudyConfig(lookback_days=60)
        )

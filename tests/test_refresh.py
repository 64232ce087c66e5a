"""Strata that follow arriving claims equal those of a whole run."""

from dataclasses import replace

import pytest

from kinrisk.config import DEFAULT_STUDY_CONFIG
from kinrisk.operators import arms
from kinrisk.operators.rates import pool_person_time
from kinrisk.plans import study
from kinrisk.plans.refresh import (
    IncrementalStudy,
    refresh_study_counts,
    get_affected_years,
)
from kinrisk.plans.sql import definition
from kinrisk.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_same_table, run_sql
from tests.faults import Stop, stop_before_publishing
from tests.made_up import (
    make_edge_case_tables,
    day,
    make_fill,
    write_records,
    write_tables,
)
from tests.plans import sum_plan_metric


def test_refresh_handles_out_of_order_deliveries_and_interruptions(
    spark, awkward, tmp_path
):
    def refresh():
        return refresh_study_counts(spark, awkward, output, landing=str(tmp_path))

    def assert_matches_full_run(claims):
        folder = write_tables(
            tmp_path / str(len(claims)), tables | {"rx_claims": claims}
        )
        incremental = IncrementalStudy(spark, awkward, output)
        assert_matches_sql(incremental.strata(), folder, definition("pooled_counts"))
        n_fills = len(run_sql(folder, definition("opioid_fills")))
        assert incremental.monthly_counts().first().n_stored_fills == n_fills

    tables = make_edge_case_tables()
    output = str(tmp_path / "out")
    late_claims = [
        row
        for row in tables["rx_claims"]
        if (row["year"], row["source"]) == (2010, "mdcr")
    ]
    on_time_claims = [row for row in tables["rx_claims"] if row not in late_claims]
    write_records(tmp_path / "rx_claims/1.parquet", "rx_claims", on_time_claims)
    refresh()

    write_records(tmp_path / "rx_claims/again/1.parquet", "rx_claims", on_time_claims)
    write_records(tmp_path / "rx_claims/2.parquet", "rx_claims", late_claims)
    with stop_before_publishing("/strata/"), pytest.raises(Stop):
        refresh()
    assert_matches_full_run(on_time_claims)
    refresh()
    assert_matches_full_run(tables["rx_claims"])


def test_only_years_affected_by_new_fills_are_recomputed(spark, tmp_path):
    tables = make_edge_case_tables(n_households=20)
    config = replace(
        DEFAULT_STUDY_CONFIG, first_year=2008, last_year=2012, lookback_days=60
    ).corrected()
    enrolids = {spell["enrolid"] for spell in tables["spells"]}
    late_claims = [make_fill(enrolid, "2009-12-02", year=2021) for enrolid in enrolids]
    before = write_tables(tmp_path / "before", tables)
    after = write_tables(
        tmp_path / "after", tables | {"rx_claims": tables["rx_claims"] + late_claims}
    )

    incremental = IncrementalStudy(spark, before, str(tmp_path / "out"), config)
    recomputed_years = []
    for folder in (before, after, after):
        incremental.fills.add_files(read_table(spark, folder, "rx_claims"))
        recomputed_years.append(incremental.revise())
    assert recomputed_years == [[2008, 2009, 2010, 2011, 2012], [2010], []]
    expected = study.study_run(spark, after, config=config)
    assert_same_table(incremental.strata().toArrow(), expected.toArrow())


def test_monthly_counts_are_partitioned_by_year_and_recover_after_interruption(
    spark, tmp_path
):
    def ingest_claims(name, claims):
        folder = write_tables(tmp_path / name, {"rx_claims": claims})
        incremental.fills.add_files(read_table(spark, folder, "rx_claims"))
        return incremental.revise()

    def check_counts_and_get_files():
        counts = incremental.monthly_counts().drop("n_stored_fills")
        expected = pool_person_time(incremental.strata(), *counts.columns[:4]).select(
            *counts.columns
        )
        assert_same_table(counts.toArrow(), expected.toArrow())
        return set(counts.inputFiles())

    # Synthetic claims, including duplicates and rows with a null enrolid or svcdate.
    tables = make_edge_case_tables(n_households=20)
    overrides = ({}, {"enrolid": None}, {"svcdate": None})
    dirty_claims = [
        row | override for row in tables["rx_claims"][::7] for override in overrides
    ]
    enrolids = {spell["enrolid"] for spell in tables["spells"]}
    config = replace(DEFAULT_STUDY_CONFIG, first_year=2009, last_year=2011)
    incremental = IncrementalStudy(
        spark, write_tables(tmp_path / "in", tables), str(tmp_path / "out"), config
    )
    assert incremental.monthly_counts().isEmpty()
    ingest_claims("first", tables["rx_claims"] + dirty_claims)
    first_files = check_counts_and_get_files()
    assert first_files and first_files.isdisjoint(incremental.strata().inputFiles())

    assert ingest_claims(
        "second", [make_fill(enrolid, "2010-05-20") for enrolid in enrolids]
    ) == [2010]
    second_files = check_counts_and_get_files()
    assert first_files != second_files and all(
        "filed_year=2010" in path for path in first_files ^ second_files
    )
    assert (
        ingest_claims("undated", [make_fill(101, "2010-05-20") | {"svcdate": None}])
        == []
    )
    assert check_counts_and_get_files() == second_files

    with stop_before_publishing("/totals/"), pytest.raises(Stop):
        ingest_claims(
            "third", [make_fill(enrolid, "2009-05-20") for enrolid in enrolids]
        )
    assert check_counts_and_get_files() == set(incremental.strata().inputFiles())
    assert incremental.revise() == []
    assert check_counts_and_get_files().isdisjoint(incremental.strata().inputFiles())


def test_recompute_shuffles_spells_from_other_years_only_for_dependents(spark, empty):
    def make_spells(n_people, year, emprel):
        period = f"DATE '{year}-01-01' AS dtstart", f"DATE '{year}-12-31' AS dtend"
        demographics = "1990 AS dobyr", "1 AS sex", f"{emprel} AS emprel"
        return spark.range(n_people).selectExpr("id AS enrolid", *period, *demographics)

    spells = (
        make_spells(1000, 2002, 1)
        .union(make_spells(1, 2003, 3))
        .union(make_spells(2, 2019, 1))
    )
    empty_fills = read_table(spark, empty, "rx_claims")
    months = arms.background_panel(
        spells, empty_fills, DEFAULT_STUDY_CONFIG.for_years(2019, 2019)
    )
    counts = months.groupBy("enrolid", "dependent", "fam_size").count()
    assert sorted(counts.collect()) == [(0, 1, 2, 12), (1, 0, 2, 12)]
    assert sum_plan_metric(months, "Exchange", "shuffleRecordsWritten") == 2 * 3


@pytest.mark.parametrize(
    ("filled", "days", "years"),
    [
        ("2010-12-01", 30, {2010}),
        ("2010-12-01", 31, {2010, 2011}),
        ("2010-12-02", 30, {2011}),
        ("2010-12-02", 29, set()),
        ("9999-12-31", 30, set()),
    ],
)
def test_get_affected_years(filled, days, years):
    assert get_affected_years([(day(filled), day(filled))], days) == years

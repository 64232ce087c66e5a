"""Tests for shard corrections and withdrawals in the fill store and downstream strata."""

import shutil
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from kinrisk.config import DEFAULT_STUDY_CONFIG
from kinrisk.operators.fill_store import FillStore
from kinrisk.operators.frames import compute_net_changes
from kinrisk.plans import refresh, study
from kinrisk.plans.inputs import Inputs
from kinrisk.sources.catalog import Catalog
from kinrisk.sources.tables import SCHEMAS, InputError, literal_table
from tests.comparison import assert_same_table
from tests.faults import Stop, stop_before_publishing
from tests.made_up import (
    make_edge_case_tables,
    day,
    make_fill,
    write_claim_databases,
    write_database,
    write_records,
    write_tables,
)


def make_claims(*person_ids, **fields):
    """Build one claim per person ID, dated January `id % 100` of year `2000 + id // 100`."""
    return [
        make_fill(n, f"{2000 + n // 100}-01-{n % 100:02}", **fields) for n in person_ids
    ]


class CorrectionsHarness:
    """Load Parquet files into a fill store from landing and corrections directories."""

    def __init__(self, spark, store, folder):
        self.spark = spark
        self.store = store
        self.folder = folder

    def deliver(self, name, claims):
        self.store.add_files(self._after_writing("landing", name, claims))

    def correct(self, name, claims):
        self.store.correct_from_files(self._after_writing("corrections", name, claims))

    def _after_writing(self, subdir, name, claims):
        write_records(self.folder / subdir / f"{name}.parquet", "rx_claims", claims)
        return self.spark.read.schema(SCHEMAS["rx_claims"]).parquet(
            str(self.folder / subdir)
        )


@pytest.fixture
def store(spark, awkward, tmp_path):
    return FillStore(
        spark, str(tmp_path / "store"), Inputs(spark, awkward).opioid_codes
    )


@pytest.fixture
def supplier(spark, store, tmp_path):
    return CorrectionsHarness(spark, store, tmp_path)


def get_stored_people(store):
    person_ids = sorted(row.enrolid for row in store.read().collect())
    assert store.n_fills() == len(person_ids)
    return person_ids


def test_net_changes_count_duplicates_and_are_null_safe(spark):
    before_df = literal_table(
        spark, [(1, None), (2, "a"), (2, "a"), (3, "b")], "n int, s string"
    )
    after_df = literal_table(
        spark, [(1, None), (2, "a"), (4, None), (4, None)], "n int, s string"
    )
    changes = sorted(compute_net_changes(before_df, after_df).collect())
    assert changes == [(2, "a", -1), (3, "b", -1), (4, None, 2)]


def test_correction_updates_only_changed_fills_and_files(store, supplier):
    supplier.deliver(
        "a", make_claims(101, 102, 102, 201, 301) + make_claims(109, source="mdcr")
    )
    files_before = set(store.read().inputFiles())
    supplier.correct("a", make_claims(101, 102, 105, 201))
    assert get_stored_people(store) == [101, 102, 105, 109, 201, 301]
    assert store.periods_filled(since_delivery=1) == {
        (day("2001-01-02"), day("2001-01-05"))
    }
    assert all(
        "filed_year=2001" in path
        for path in files_before ^ set(store.read().inputFiles())
    )


def test_correction_without_listed_drugs_empties_shard(store, supplier):
    supplier.deliver("a", make_claims(101, 201))
    supplier.correct("a", make_claims(101, ndcnum="no opioid"))
    assert get_stored_people(store) == [201]


def test_correction_files_apply_once_and_preserve_later_fills(store, supplier):
    supplier.deliver("a", make_claims(101, 201))
    supplier.correct("first", make_claims(102))
    supplier.deliver("late", make_claims(103))
    supplier.correct("second", make_claims(202))
    assert get_stored_people(store) == [102, 103, 202]
    supplier.correct("first", make_claims(104, 105))
    assert get_stored_people(store) == [104, 105, 202]


def test_skips_redelivered_stale_and_corrected_rows(store, supplier):
    supplier.deliver("a", make_claims(101))
    supplier.deliver("b", make_claims(102))
    with pytest.raises(InputError, match="came again with changes"):
        supplier.deliver("a", make_claims(103, 104))
    supplier.correct("a", make_claims(103, 104))
    supplier.deliver("late", make_claims(105))
    supplier.deliver("all before", make_claims(101, 102))
    supplier.deliver("all since", make_claims(103, 104, 105))
    assert get_stored_people(store) == [103, 104, 105]


def test_only_correction_restores_withdrawn_fills(store, supplier):
    supplier.deliver("a", make_claims(101, 201) + make_claims(109, 209, source="mdcr"))
    store.withdraw({(2001, "ccae"), (2002, "mdcr"), (2015, "ccae")})
    supplier.deliver("again", make_claims(101))
    assert get_stored_people(store) == [109, 201]
    supplier.correct("a", make_claims(101))
    assert get_stored_people(store) == [101, 109, 201]


def test_interrupted_correction_preserves_existing_fills(store, supplier):
    supplier.deliver("a", make_claims(101))
    with stop_before_publishing("/store/"), pytest.raises(Stop):
        supplier.correct("a", make_claims(102))
    assert get_stored_people(store) == [101]
    supplier.correct("a", make_claims(102))
    assert get_stored_people(store) == [102]


def test_corrected_databases_apply_once_and_can_replace_originals(store, tmp_path):
    loaded_dir = tmp_path / "loaded"
    corrected_dir = tmp_path / "corrected"
    for folder, claims in (loaded_dir, make_claims(101, 201, 301)), (
        corrected_dir,
        make_claims(102, 103),
    ):
        folder.mkdir()
        write_claim_databases(folder, claims + make_claims(107, ndcnum="no opioid"))
    write_database(corrected_dir / "emptied.db", {"rx_core_ccae_02": []})
    store.add_databases(str(loaded_dir))
    for _ in range(2):
        store.correct_from_databases(str(corrected_dir))
    assert (get_stored_people(store), store.n_deliveries()) == ([102, 103, 301], 2)
    shutil.copytree(corrected_dir, loaded_dir, dirs_exist_ok=True)
    store.add_databases(str(loaded_dir))
    assert get_stored_people(store) == [102, 103, 301] and not store.periods_filled(
        since_delivery=2
    )


def test_corrected_strata_match_full_run_and_revisions_reconcile(
    spark, awkward, tmp_path
):
    tables = make_edge_case_tables()
    output_dir = str(tmp_path / "out")
    config = replace(DEFAULT_STUDY_CONFIG, first_year=2008, last_year=2012)
    person_ids = {spell["enrolid"] for spell in tables["spells"]}
    claims = tables["rx_claims"] + [
        make_fill(person_id, "2009-12-20") for person_id in person_ids
    ]
    write_records(tmp_path / "rx_claims/all.parquet", "rx_claims", claims)
    uncorrected_df = refresh.refresh_study_counts(
        spark, awkward, output_dir, config, landing=str(tmp_path)
    )

    incremental_study = refresh.IncrementalStudy(spark, awkward, output_dir, config)
    corrected_dir = write_tables(tmp_path / "sound", tables)
    incremental_study.fills.correct_from_files(
        Inputs(spark, corrected_dir).table("rx_claims")
    )
    assert incremental_study.revise() == [2010]
    full_run_df = study.study_run(spark, awkward, config=config)
    assert_same_table(incremental_study.strata().toArrow(), full_run_df.toArrow())

    revisions_df = refresh.study_revisions(
        spark, Catalog(awkward, store=output_dir), config
    )
    assert {row.year for row in revisions_df.filter("revision = 2").collect()} == {2010}
    for revision, counts_df in enumerate(
        [uncorrected_df, incremental_study.monthly_counts()], 1
    ):
        grouped_changes = revisions_df.filter(col("revision") <= revision).groupBy(
            *counts_df.columns[:4]
        )
        cumulative_counts = grouped_changes.sum(
            "overdose_change", "enroll_change"
        ).collect()
        expected = counts_df.drop("n_stored_fills").collect()
        assert sorted(row for row in cumulative_counts if any(row[4:])) == sorted(
            expected
        )


def test_correction_requires_prior_refresh(spark, awkward, tmp_path):
    with pytest.raises(InputError, match="no output of refresh_study_counts"):
        refresh.correct_study_counts(
            spark, awkward, str(tmp_path), withdraw=[[2010, "ccae"]]
        )

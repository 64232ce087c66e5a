"""Tests for the ledger shared by database and Parquet loads, and fill store audits against it."""

import os
import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from kinrisk.operators.fill_store import FillStore
from kinrisk.plans import extracts
from kinrisk.sources import ledger
from kinrisk.sources.catalog import Catalog
from kinrisk.sources.sqlite_files import find_databases
from kinrisk.sources.sqlite_shards import batch_unloaded_databases
from kinrisk.sources.tables import InputError, literal_table
from tests.made_up import OPIOID, write_claim_databases, write_records
from tests.test_corrections import CorrectionsHarness, make_claims, get_stored_people


@pytest.fixture
def store(spark, tmp_path):
    codes_df = literal_table(spark, [(OPIOID,)], "ndcnum string")
    return FillStore(spark, str(tmp_path / "store"), codes_df)


@pytest.fixture
def databases(tmp_path):
    return tmp_path / "yearly databases"


def collect_audit(store, *expected_shards):
    return {row[:2]: row[2:] for row in store.audit(expected_shards).collect()}


def test_reload_adds_only_new_source_and_skips_copies(store, databases):
    write_claim_databases(databases, make_claims(101, 102, 201, 202))
    store.add_databases(str(databases))
    shutil.copy(databases / "01.db", databases / "01.db.bak")
    write_claim_databases(databases, make_claims(109, source="mdcr"))
    os.utime(databases / "02.db", (0, 0))
    store.add_databases(str(databases))
    assert get_stored_people(store) == [101, 102, 109, 201, 202]


def test_skips_loaded_databases_even_without_listed_drugs(
    store, databases, monkeypatch
):
    write_claim_databases(
        databases, make_claims(101) + make_claims(201, ndcnum="no opioid")
    )
    store.add_databases(str(databases))
    monkeypatch.delattr(ledger, "read_shards")
    store.add_databases(str(databases))
    assert get_stored_people(store) == [101]


def test_rejects_backup_alongside_original_database(store, databases):
    write_claim_databases(databases, make_claims(101, 102))
    loaded = find_databases(str(databases))
    shutil.copy(databases / "01.db", databases / "01.db.bak")
    for load in (
        lambda: store.add_databases(str(databases)),
        lambda: list(batch_unloaded_databases(str(databases), loaded=())),
        lambda: list(batch_unloaded_databases(str(databases), loaded)),
    ):
        with pytest.raises(InputError, match="01.db.bak looks like a copy of 01.db"):
            load()


def test_allows_duplicate_claim_across_databases(databases):
    for suffix in (".db", ".db3"):
        write_claim_databases(databases, make_claims(101), suffix)
    (batch,) = batch_unloaded_databases(str(databases), loaded=())
    assert len(batch) == 2


def test_deduplicates_redelivered_claims_across_formats(
    spark, store, databases, tmp_path
):
    harness = CorrectionsHarness(spark, store, tmp_path)
    harness.deliver("a", make_claims(101, 102))
    write_claim_databases(databases, make_claims(102, 101, 201))
    store.add_databases(str(databases))
    harness.deliver("b", make_claims(201, 301))
    assert collect_audit(store) == {
        (2001, "ccae"): ("loaded", 2, 2, 2),
        (2002, "ccae"): ("loaded", 1, 1, 1),
        (2003, "ccae"): ("loaded", 1, 1, 0),
    }


def test_rejects_superset_redelivery_but_allows_partial_overlap(spark, store, tmp_path):
    harness = CorrectionsHarness(spark, store, tmp_path)
    harness.deliver("a", make_claims(101, 102))
    with pytest.raises(
        InputError, match="all fills of ccae 2001 came again with others"
    ):
        harness.deliver("b", make_claims(101, 102, 103))
    harness.deliver("b", make_claims(102, 103, 104))
    assert get_stored_people(store) == [101, 102, 102, 103, 104]


def test_audit_detects_missing_and_altered_fills_and_correction_repairs_them(
    spark, store, tmp_path
):
    harness = CorrectionsHarness(spark, store, tmp_path)
    harness.deliver("a", make_claims(101, 201, 301, 401))
    store.withdraw({(2004, "ccae")})
    # Simulate corruption: delete the 2001 fill and reassign the 2002 fill to another person.
    corrupted_claims = {2001: [], 2002: make_claims(202)}
    for path in (Path(urlparse(uri).path) for uri in store.read().inputFiles()):
        if (year := pq.ParquetFile(path).read()["year"][0].as_py()) in corrupted_claims:
            path.with_name(f".{path.name}.crc").unlink()
            write_records(path, "rx_claims", corrupted_claims[year])
    assert collect_audit(store, (2005, "mdcr")) == {
        (2001, "ccae"): ("damaged", 1, 0, 0),
        (2002, "ccae"): ("damaged", 1, 1, 0),
        (2003, "ccae"): ("loaded", 1, 1, 0),
        (2004, "ccae"): ("withdrawn", 0, 0, 0),
        (2005, "mdcr"): ("missing", 0, 0, 0),
    }
    harness.correct("a", make_claims(101, 201))
    audit_after = collect_audit(store)
    assert (
        audit_after[2001, "ccae"] == audit_after[2002, "ccae"] == ("corrected", 1, 1, 0)
    )
    assert get_stored_people(store) == [101, 201, 301]


def test_audit_rejects_uninitialized_store(spark, sample, tmp_path):
    with pytest.raises(InputError, match="no fills have been stored"):
        extracts.audit_fill_store(spark, Catalog(sample, store=str(tmp_path)))

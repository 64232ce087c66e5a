"""Tests for how the ledger classifies incoming rows as new, redelivered or conflicting."""

import os

import pytest

from kinrisk.sources.delivery_table import DeliveryTable, partition_by_year
from kinrisk.sources.ledger import list_parts, pending_deliveries
from kinrisk.sources.tables import SCHEMAS, InputError
from tests.made_up import make_fill, write_records


class LedgerHarness:
    """Manage a landing directory of claim files and a table that stores only their ledger."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder / "arriving claims"
        self.table = DeliveryTable(
            spark, str(folder / "table"), "year int", partition_by_year("year")
        )

    def deliver(self, name, *person_ids, **fields):
        claims = [
            make_fill(person_id, f"{2000 + person_id // 100}-01-05", **fields)
            for person_id in person_ids
        ]
        write_records(self.folder / name, "rx_claims", claims)

    def pending(self, together_through=None):
        reader = self.spark.read.schema(SCHEMAS["rx_claims"]).option(
            "recursiveFileLookup", True
        )
        return pending_deliveries(
            self.table, reader.parquet(str(self.folder)), together_through
        )

    def apply(self):
        """Record all pending deliveries and return their sorted person IDs."""
        person_ids = []
        for delivery, claims_df in self.pending():
            person_ids += [row.enrolid for row in claims_df.collect()]
            self.table.record([delivery])
        return sorted(person_ids)


@pytest.fixture
def landing(spark, tmp_path):
    return LedgerHarness(spark, tmp_path)


def test_loads_late_arriving_files_without_rereading_applied_files(landing):
    landing.deliver("a.parquet", 101, 101, 201)
    assert landing.apply() == [101, 101, 201]
    applied_path = landing.folder / "a.parquet"
    file_stat = applied_path.stat()
    applied_path.write_bytes(bytes(file_stat.st_size))
    os.utime(applied_path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    landing.deliver("b.parquet", 101, source="mdcr")
    landing.deliver("c.parquet", 101, 102)
    assert (landing.apply(), landing.apply()) == ([101, 101, 102], [])
    parts = list_parts(landing.table.deliveries())
    ledger_entries = {
        (os.path.basename(part.path), part.year, part.source, part.n_rows)
        for part in parts
    }
    assert {
        ("a.parquet", 2001, "ccae", 2),
        ("b.parquet", 2001, "mdcr", 1),
    } < ledger_entries


def test_skips_redelivered_rows_regardless_of_file_or_order(landing):
    landing.deliver("a.parquet", 101, 102, 103)
    landing.apply()
    landing.deliver("again/renamed.parquet", 103, 102, 101, 201)
    landing.deliver("late.parquet", 104)
    assert landing.apply() == [104, 201]
    landing.deliver("split-1.parquet", 101)
    landing.deliver("split-2.parquet", 102, 103)
    assert landing.apply() == []
    landing.deliver("a.parquet", 101, 102, 103, 301)
    assert landing.apply() == [301]


def test_deduplicates_identical_files_in_batch_only_if_names_match(landing):
    for name in ("a.parquet", "b.parquet", "resent/b.parquet"):
        landing.deliver(name, 101, 102)
    assert (landing.apply(), landing.apply()) == ([101, 101, 102, 102], [])


def test_partially_applied_file_yields_only_remaining_years(landing):
    landing.deliver("a.parquet", 101, 201, 301, 401)
    delivery, claims_df = next(landing.pending(together_through=2002))
    assert claims_df.count() == 2
    landing.table.record([delivery])
    assert landing.apply() == [301, 401]


@pytest.mark.parametrize("name", ["a.parquet", "other.parquet"])
def test_rejects_redelivery_with_additional_rows(landing, name):
    landing.deliver("a.parquet", 101, 102)
    landing.apply()
    (landing.folder / "a.parquet").unlink()
    landing.deliver(name, 101, 102, 103)
    with pytest.raises(InputError, match="ccae 2001 in .*a.parquet"):
        landing.apply()


def test_accepts_new_delivery_after_applied_file_is_archived(landing):
    landing.deliver("a.parquet", 101, 102)
    landing.apply()
    (landing.folder / "a.parquet").unlink()
    landing.deliver("b.parquet", 102, 103)
    assert landing.apply() == [102, 103]


def test_rejects_rows_with_null_source(landing):
    landing.deliver("a.parquet", 101, source=None)
    with pytest.raises(InputError, match="which year and source"):
        landing.apply()

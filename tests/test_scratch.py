"""Tests for the lifecycle and cleanup of temporary tables."""

from pathlib import Path

import pytest

from kinrisk.session import run_concurrently
from kinrisk.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    get_shared_folder,
)
from kinrisk.streaming.arrivals import for_each_delivery, read_input_stream
from tests.faults import Stop
from tests.made_up import make_fill, write_records


@pytest.fixture
def n_tables(spark):
    """Return a function that counts existing temporary tables created during the test."""
    shared_folder = Path(get_shared_folder(spark))
    initial_tables = set(shared_folder.glob("kinrisk-*"))
    return lambda: len(set(shared_folder.glob("kinrisk-*")) - initial_tables)


def test_scope_deletes_intermediate_tables_and_retains_result(spark, n_tables):
    with scratch_scope():
        with scratch_scope() as retain:
            doubled = retain(materialize(spark.range(3)).selectExpr("2 * id AS id"))
            assert n_tables() == 2
        assert n_tables() == 1 and sorted(doubled.collect()) == [(0,), (2,), (4,)]
    assert n_tables() == 0


def test_scope_cleans_up_concurrently_created_tables_on_failure(spark, n_tables):
    with pytest.raises(Stop), scratch_scope():
        run_concurrently(spark, *[lambda: materialize(spark.range(1))] * 3)
        assert n_tables() == 3
        raise Stop
    assert n_tables() == 0


def test_only_temporary_tables_can_be_released(spark, tmp_path, n_tables):
    with scratch_scope():
        release(materialize(spark.range(1)))
        assert n_tables() == 0
    spark.range(1).write.parquet(str(tmp_path / "own"))
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(tmp_path / "own")))


def test_temporary_tables_are_deleted_after_each_micro_batch(spark, tmp_path, n_tables):
    for index in range(50):
        write_records(
            tmp_path / f"in/{index}.parquet",
            "rx_claims",
            [make_fill(101, "2010-01-05")],
        )
    table_counts = []

    def process_batch(delivery, batch):
        materialize(batch)
        table_counts.append(n_tables())

    claims = read_input_stream(
        spark, str(tmp_path / "in"), "rx_claims", files_per_batch=1
    )
    for_each_delivery(
        claims, str(tmp_path / "out"), None, process_batch
    ).awaitTermination()
    assert table_counts == [1] * 50 and n_tables() == 0

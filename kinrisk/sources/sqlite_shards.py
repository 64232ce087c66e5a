"""Exactly-once ingestion of the yearly SQLite databases of claims and enrollment."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinrisk.sources.delivery_table import DeliveryTable, partition_by_year
from kinrisk.sources.sqlite_files import (
    find_databases,
    recorded_name,
    reject_duplicate_databases,
)
from kinrisk.sources.sqlite_source import TABLE_PREFIXES, ROWS_PER_TASK, read_shards
from kinrisk.sources.tables import SCHEMAS, InputError

FILES_PER_COMMIT = 256


def ingest_shards(
    spark: SparkSession,
    input_folder: str,
    output: str,
    table: str = "rx_claims",
    rows_per_task: int = ROWS_PER_TASK,
    files_per_commit: int = FILES_PER_COMMIT,
) -> DataFrame:
    """Ingest ``table`` from the databases in ``input_folder``, partitioned by year and source.

    Each file's name, size and modification time are committed together with its rows, so a restart
    or later run loads only new files. Files modified since they were loaded, and copies of other
    files, are rejected. Returns the full stored table.
    """
    target = open_ingested_table(spark, output, table)
    for batch in batch_unloaded_databases(
        input_folder, target.deliveries(), files_per_commit, table
    ):
        df = read_shards(spark, list(batch.values()), table, rows_per_task)
        target.commit(batch, df, rebalance=False)
    if not target.deliveries():
        target.record([])
    return target.read()


def batch_unloaded_databases(
    input_folder: str,
    loaded: Collection[str],
    batch_size: int = FILES_PER_COMMIT,
    table: str = "rx_claims",
) -> Iterator[dict[str, Path]]:
    """Yield batches of the databases not in ``loaded``, as mappings from record to path.

    A file whose fingerprint and modification time match a loaded file that no longer exists is
    treated as a rename and skipped.
    """

    def get_version(record: str) -> str:
        return record.removeprefix(recorded_name(record))

    loaded, databases = set(loaded), find_databases(input_folder)
    missing_versions = set(map(get_version, loaded - databases.keys()))
    pending = [
        record
        for record in databases
        if record not in loaded and get_version(record) not in missing_versions
    ]
    if changed := set(map(recorded_name, loaded)).intersection(
        map(recorded_name, pending)
    ):
        raise InputError(
            f"changed since they were loaded from {input_folder}: {sorted(changed)}"
        )
    reject_duplicate_databases(
        {record: databases[record] for record in pending}, TABLE_PREFIXES[table], loaded
    )
    for start in range(0, len(pending), batch_size):
        yield {
            record: databases[record] for record in pending[start : start + batch_size]
        }


def mirror_shards(
    spark: SparkSession, input_folder: str, output: str, table: str = "rx_claims"
) -> str:
    """Ingest exactly the current input files into a table under ``output`` and return its folder.

    Resumes an earlier load if all of its files still exist unchanged; otherwise starts a new one.
    """
    current_records = find_databases(input_folder).keys()
    load_folders = (f"{output}/load-{load_id}" for load_id in count(1))
    folder = next(
        f
        for f in load_folders
        if current_records >= set(open_ingested_table(spark, f, table).deliveries())
    )
    ingest_shards(spark, input_folder, folder, table)
    return folder


def open_ingested_table(spark: SparkSession, output: str, table: str) -> DeliveryTable:
    """Open the table that :func:`ingest_shards` writes to ``output``."""
    subpartition_columns = [
        name for name in StructType.fromDDL(SCHEMAS[table]).names if name == "source"
    ]
    return DeliveryTable(
        spark,
        output,
        SCHEMAS[table],
        partition_by_year("year"),
        subpartition_columns,
        {"table": table},
    )

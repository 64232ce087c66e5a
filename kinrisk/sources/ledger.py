"""Incremental ingestion ledger that tracks which input rows a target table has already loaded.

Rows arrive in files, and each file contains a *part* of one or more shards, such as the ``mdcr``
claims for 2019. The target table records each delivery's parts in the same log entry that commits
its rows, so the ledger and the data stay consistent. Each incoming part is classified as:

*new*
    and is applied, even if other parts of its shard were applied long ago;
*duplicate* (``sent_again``)
    if, alone or combined with the shard's other incoming parts, it exactly matches the rows the
    shard received from one file, one delivery or all deliveries so far. It is recorded but not
    applied. Parts that arrive together duplicate each other only if their file names also match;
*rejected*
    if it replaces an applied part with different content, since rows cannot be retracted from
    stored aggregates.

A table that stores raw rows can retract them by recording a delivery that ``replaces`` whole
shards. The replaced parts stay in the ledger, so stale copies are never re-ingested.

Once all of a file's parts are recorded, the file is never reopened and may be archived. Parts are
identified by content, so it makes no difference whether a file is Parquet or a SQLite database.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    unix_millis,
    when,
    xxhash64,
)

from kinrisk.sources.delivery_table import Delivery, DeliveryTable
from kinrisk.sources.scratch import materialize
from kinrisk.sources.sqlite_files import (
    find_databases,
    reject_duplicate_databases,
    stamp,
)
from kinrisk.sources.sqlite_source import FILE_COLUMN, TABLE_PREFIXES, read_shards
from kinrisk.sources.tables import InputError, literal_table

# A shard key: (delivery year, source).
Shard = tuple[int, str]


class FilePart(NamedTuple):
    """Metadata for the rows of one year and source in one file.

    Attributes:
        file: The file's size, modification time and path.
        n_parts: The total number of parts in the file.
        checksum: The sum of the row hashes, independent of row order and file layout.
        witnesses: The minimum and maximum row hash, used to detect the same rows in other files.
    """

    file: str
    year: int
    source: str
    n_rows: int
    checksum: int
    witnesses: Sequence[int]
    n_parts: int

    @property
    def path(self) -> str:
        """The path component of the file's URI."""
        return urlparse(self.file.split(" ", 2)[2]).path


@dataclass
class ShardState:
    """The state of a shard after all deliveries.

    Attributes:
        status: ``missing`` until the shard receives rows, then ``loaded``; ``corrected`` or
            ``withdrawn`` if its latest change was a correction or a withdrawal.
        parts: The file parts currently loaded in the shard.
        n_sent_again: The number of rows skipped as duplicates.
    """

    status: str = "missing"
    parts: list[FilePart] = field(default_factory=list)
    n_sent_again: int = 0

    @property
    def n_rows(self) -> int:
        """The number of rows in the shard."""
        return sum(part.n_rows for part in self.parts)


def pending_deliveries(
    table: DeliveryTable,
    rows: DataFrame,
    together_through: int | None = None,
    save: bool = False,
) -> Iterator[tuple[Delivery, DataFrame]]:
    """Yield the record and rows of each unapplied delivery, for the caller to commit in order.

    Args:
        table: The target table. All of its delivery records must come from this function.
        rows: A scan of the incoming files, possibly filtered, with ``year`` and optionally ``source``.
        together_through: Batch new parts up to and including this year into one delivery, with a
            separate delivery for each later year. By default all parts form a single delivery.
        save: Materialize incoming rows so files are read only once. Useful with selective filters.
    """
    # Spark evaluates file metadata filters before opening a file, so processed files are skipped.
    incoming_df = _with_file_metadata(rows).filter(
        ~_is_in(col(FILE_COLUMN), _get_processed_files(table))
    )
    incoming_df = materialize(incoming_df) if save else incoming_df
    scanned_parts = _collect_parts(incoming_df)
    batches = defaultdict(list)
    for part in _select_new_parts(table, incoming_df, scanned_parts, rows.inputFiles()):
        batches[
            0 if together_through is None else max(part.year, together_through)
        ].append(part)
    for _, parts in sorted(batches.items()):
        has_all_parts = len(parts) == len(scanned_parts)
        yield _build_delivery_record(parts), (
            incoming_df.drop(FILE_COLUMN)
            if has_all_parts
            else _filter_to_parts(incoming_df, parts)
        )


def pending_databases(
    spark: SparkSession,
    table: DeliveryTable,
    folder: str,
    name: str = "rx_claims",
    where: Column | None = None,
) -> Iterator[tuple[Delivery, DataFrame]]:
    """Like :func:`pending_deliveries`, for the input table ``name`` in a folder of databases.

    Each new or modified database is read once, and only rows matching ``where`` are extracted. If
    a yearly database gains a table from a late-arriving source, only that table is ingested.
    """
    databases = find_databases(folder)
    processed_files = _get_processed_files(table)
    pending = {
        record: path
        for record, path in databases.items()
        if stamp(path) not in processed_files
    }
    if not pending:
        return
    reject_duplicate_databases(pending, TABLE_PREFIXES[name])
    scanned_files = list(map(stamp, pending.values()))
    incoming_df = materialize(
        read_shards(spark, list(pending.values()), name, where=where, with_file=True)
    )
    paths = [path.as_uri() for path in databases.values()]
    if parts := _select_new_parts(
        table, incoming_df, _collect_parts(incoming_df), paths, scanned_files
    ):
        yield _build_delivery_record(parts), _filter_to_parts(incoming_df, parts)


def get_shard_states(deliveries: Iterable[Delivery]) -> dict[Shard, ShardState]:
    """Replay ``deliveries`` to get each shard's state. Unknown shards default to ``missing``."""
    states = defaultdict(ShardState)
    for delivery in deliveries:
        status = "corrected" if "corrections" in delivery else None
        for shard in map(tuple, delivery.get("replaces", ())):
            states[shard].status, states[shard].parts = status or "withdrawn", []
        for shard, parts in _group_by_shard(list_parts([delivery])).items():
            states[shard].status = status or "loaded"
            states[shard].parts += parts
        for part in list_parts([delivery], "sent_again"):
            states[part.year, part.source].n_sent_again += part.n_rows
    return states


def reconcile(table: DeliveryTable, expected_shards: Iterable[Shard]) -> DataFrame:
    """Reconcile a table of raw delivered rows against its ledger, per shard.

    Return one row for each expected, recorded or stored shard. Its ``status`` comes from its
    :class:`ShardState`, or is ``damaged`` if the stored row count or checksum does not match the
    ledger. The table is scanned once, and only per-shard aggregates are shuffled.
    """
    states = get_shard_states(table.deliveries())
    df = table.read()
    entries = []
    for shard in {*expected_shards, *states}:
        state = states[shard]
        n_rows, checksum = _content(*state.parts)
        entries.append(
            (*shard, state.status, n_rows, str(checksum), state.n_sent_again)
        )
    schema = "year int, source string, status string, n_listed long, due string, n_sent_again long"
    hashes_by_shard = df.select("year", _source_column(df), _row_hash(df)).groupBy(
        "year", "source"
    )
    matches_ledger = expr(
        "n_stored = n_listed AND coalesce(checksum, 0) = CAST(due AS decimal(38))"
    )
    return (
        hashes_by_shard.agg(count("*").alias("n_stored"), _checksum())
        .join(
            literal_table(df.sparkSession, entries, schema), ["year", "source"], "full"
        )
        .fillna(0, ["n_listed", "n_stored", "n_sent_again"])
        .withColumn("status", when(matches_ledger, col("status")).otherwise("damaged"))
        .select("year", "source", "status", "n_listed", "n_stored", "n_sent_again")
    )


def list_parts(deliveries: Iterable[Delivery], kind: str = "parts") -> list[FilePart]:
    """List the applied parts in ``deliveries``, or the duplicates if ``kind`` is ``sent_again``."""
    records = (fields for delivery in deliveries for fields in delivery.get(kind, ()))
    return [
        FilePart(**fields | {"witnesses": tuple(fields["witnesses"])})
        for fields in records
    ]


def build_full_delivery(rows: DataFrame) -> tuple[Delivery, DataFrame]:
    """Return a delivery record and materialized rows for an entire scan, ignoring the ledger."""
    materialized_df = materialize(_with_file_metadata(rows))
    return _build_delivery_record(
        _collect_parts(materialized_df)
    ), materialized_df.drop(FILE_COLUMN)


def files_by_shard(rows: DataFrame) -> dict[Shard, list[str]]:
    """Map each shard in a scan to the size, modification time and path of each of its files."""
    records = (
        _with_file_metadata(rows)
        .select(FILE_COLUMN, "year", _source_column(rows))
        .distinct()
        .collect()
    )
    _validate_shard_keys(records)
    shard_files = defaultdict(list)
    for file, year, source in sorted(records):
        shard_files[year, source].append(file)
    return shard_files


def in_shards(shards: Collection[Shard]) -> Column:
    """Build a filter for ``shards``. Its separate year and source predicates allow pushdown."""
    shard_keys = {f"{year} {source}" for year, source in shards}
    return (
        col("year").isin(sorted({year for year, _ in shards}))
        & _is_in(col("source"), {source for _, source in shards})
        & _is_in(concat_ws(" ", "year", "source"), shard_keys)
    )


def _with_file_metadata(rows: DataFrame) -> DataFrame:
    """Add the file metadata column if it is missing. Database scans already include it."""
    if FILE_COLUMN in rows.columns:
        return rows
    modified_ms = unix_millis("_metadata.file_modification_time")
    file_metadata = concat_ws(
        " ", "_metadata.file_size", modified_ms, "_metadata.file_path"
    )
    return rows.withColumn(FILE_COLUMN, file_metadata)


def _validate_shard_keys(records: Iterable[Row]) -> None:
    if any(row.year is None or row.source is None for row in records):
        raise InputError(
            "some arriving rows do not say which year and source they belong to"
        )


def _list_recorded_parts(deliveries: Sequence[Delivery]) -> list[FilePart]:
    return [*list_parts(deliveries), *list_parts(deliveries, "sent_again")]


def _build_delivery_record(parts: Iterable[FilePart], kind: str = "parts") -> Delivery:
    return {kind: [part._asdict() for part in sorted(parts)]}


def _get_processed_files(table: DeliveryTable) -> set[str]:
    deliveries = table.deliveries()
    recorded_parts = _list_recorded_parts(deliveries)
    part_counts = Counter(part.file for part in recorded_parts)
    empty_files = {
        file for delivery in deliveries for file in delivery.get("without_rows", ())
    }
    return empty_files | {
        part.file for part in recorded_parts if part_counts[part.file] == part.n_parts
    }


def _select_new_parts(
    table: DeliveryTable,
    incoming_df: DataFrame,
    scanned_parts: Collection[FilePart],
    existing_paths: Iterable[str],
    scanned_files: Iterable[str] = (),
) -> list[FilePart]:
    """Return the parts to apply, recording duplicates and empty ``scanned_files`` in the ledger."""
    deliveries = table.deliveries()
    recorded_parts = _list_recorded_parts(deliveries)
    incoming_parts = sorted(set(scanned_parts) - set(recorded_parts))
    new_parts = _deduplicate_parts(incoming_parts, deliveries)
    _reject_replaced_parts(
        incoming_df,
        new_parts,
        recorded_parts,
        {urlparse(path).path for path in existing_paths},
    )
    duplicates = set(incoming_parts) - set(new_parts)
    empty_files = set(scanned_files) - {part.file for part in scanned_parts}
    if duplicates or empty_files:
        table.record(
            [
                _build_delivery_record(duplicates, "sent_again")
                | {"without_rows": sorted(empty_files)}
            ]
        )
    return new_parts


def _collect_parts(rows: DataFrame) -> list[FilePart]:
    part_stats = (
        rows.select(
            col(FILE_COLUMN).alias("file"),
            "year",
            _source_column(rows),
            _row_hash(rows),
        )
        .groupBy("file", "year", "source")
        .agg(count("*"), _checksum(), array(F.min("hash"), F.max("hash")))
        .collect()
    )
    _validate_shard_keys(part_stats)
    n_parts = Counter(row.file for row in part_stats)
    return [
        FilePart(*row[:4], int(row[4]), tuple(row[5]), n_parts[row.file])
        for row in part_stats
    ]


def _known_content_signatures(
    deliveries: Iterable[Delivery],
) -> dict[Shard, set[tuple[int, int]]]:
    """Return each shard's (row count, checksum) pairs per file, per delivery and cumulatively."""
    signatures = defaultdict(set)
    active_parts = defaultdict(list)
    for delivery in deliveries:
        for shard in delivery.get("replaces", ()):
            active_parts[tuple(shard)] = []
        for shard, parts in _group_by_shard(list_parts([delivery])).items():
            active_parts[shard] += parts
            signatures[shard].update(
                [
                    _content(*active_parts[shard]),
                    _content(*parts),
                    *map(_content, parts),
                ]
            )
    return signatures


def _deduplicate_parts(
    incoming_parts: Iterable[FilePart], deliveries: Sequence[Delivery]
) -> list[FilePart]:
    seen = _known_content_signatures(deliveries)
    new_parts = []
    for shard, parts in _group_by_shard(incoming_parts).items():
        unique_parts = {
            (part.path.rpartition("/")[2], _content(part)): part for part in parts
        }
        if _content(*unique_parts.values()) not in seen[shard]:
            new_parts += [
                part
                for part in unique_parts.values()
                if _content(part) not in seen[shard]
            ]
    return new_parts


def _reject_replaced_parts(
    rows: DataFrame,
    new_parts: Iterable[FilePart],
    recorded_parts: Iterable[FilePart],
    existing_paths: Collection[str],
) -> None:
    """Raise if new parts overwrite a recorded part, or contain the rows of one whose file is gone."""
    new_by_shard = _group_by_shard(new_parts)
    new_locations = {
        (part.path, *shard) for shard, parts in new_by_shard.items() for part in parts
    }
    same_shard_parts = [
        part for part in recorded_parts if (part.year, part.source) in new_by_shard
    ]
    replaced_parts = [
        part
        for part in same_shard_parts
        if (part.path, part.year, part.source) in new_locations
    ]
    if not replaced_parts and (
        missing_parts := [
            part for part in same_shard_parts if part.path not in existing_paths
        ]
    ):
        candidate_parts = {
            part for old in missing_parts for part in new_by_shard[old.year, old.source]
        }
        hashes_df = _filter_to_parts(rows, candidate_parts).select(_row_hash(rows))
        is_boundary_hash = col("hash").isin(
            [row_hash for part in missing_parts for row_hash in part.witnesses]
        )
        matched_hashes = {
            row.hash for row in hashes_df.filter(is_boundary_hash).distinct().collect()
        }
        replaced_parts = [
            part for part in missing_parts if matched_hashes.issuperset(part.witnesses)
        ]
    if replaced_parts:
        names = sorted(
            {
                f"{part.source} {part.year} in {part.path}".strip()
                for part in replaced_parts
            }
        )
        hint = "deliver further rows in a file of their own, or start a new output"
        raise InputError(
            f"applied rows came again with changes ({'; '.join(names)}): {hint}"
        )


def _filter_to_parts(rows: DataFrame, parts: Collection[FilePart]) -> DataFrame:
    """Filter to ``parts``. The first two predicates prune files and years; the last is exact."""
    part_key = concat_ws(" ", "year", _source_column(rows), FILE_COLUMN)
    return rows.filter(
        _is_in(col(FILE_COLUMN), {part.file for part in parts})
        & col("year").isin(sorted({part.year for part in parts}))
        & _is_in(part_key, {f"{part.year} {part.source} {part.file}" for part in parts})
    ).drop(FILE_COLUMN)


def _is_in(text: Column, values: Collection[str]) -> Column:
    return text.isin(sorted(values)) if values else lit(False)


def _source_column(rows: DataFrame) -> Column:
    return col("source") if "source" in rows.columns else lit("").alias("source")


def _row_hash(rows: DataFrame) -> Column:
    """Hash each row's data columns along with their null flags, since ``xxhash64`` skips nulls."""
    columns = [name for name in rows.columns if name != FILE_COLUMN]
    return xxhash64(*columns, *map(isnull, columns)).alias("hash")


def _checksum() -> Column:
    """Sum the hashes exactly. Summing three bit ranges as integers is far faster than decimals."""
    bit_ranges = {
        0: "hash & 4194303",
        22: "shiftright(hash, 22) & 4194303",
        44: "shiftright(hash, 44)",
    }
    sums = (
        f"CAST(sum({bits}) AS decimal(19)) * {1 << shift}BD"
        for shift, bits in bit_ranges.items()
    )
    return expr(" + ".join(sums)).alias("checksum")


def _group_by_shard(parts: Iterable[FilePart]) -> dict[Shard, list[FilePart]]:
    shards = defaultdict(list)
    for part in parts:
        shards[part.year, part.source].append(part)
    return shards


def _content(*parts: FilePart) -> tuple[int, int]:
    return sum(part.n_rows for part in parts), sum(part.checksum for part in parts)

"""Discover the yearly SQLite databases in a delivery and the shard tables they contain.

Each database has one table per source and year, e.g. ``rx_core_ccae_09``. Source and year are not
stored as columns, and dates are stored as integer days since 1970-01-01.
"""

from __future__ import annotations

import hashlib
import os
import re
import sqlite3
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from fnmatch import fnmatch
from itertools import islice
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlparse

from kinrisk.sources.tables import InputError

# Magic bytes at the start of every SQLite database.
SQLITE_HEADER = b"SQLite format 3\0"

# Files allowed alongside the databases: hidden files, docs, checksums and other data formats.
SIDECAR_PATTERNS = (
    ".*",
    "_*",
    "readme*",
    "*-shm",
    "*.txt",
    "*.md",
    "*.pdf",
    "*.md5",
    "*.sha256",
)
SIDECAR_PATTERNS += ("*.csv", "*.json", "*.parquet")

# Suffixes of SQLite's rollback journal and write-ahead log, which indicate pending changes.
_JOURNAL_SUFFIXES = ("-journal", "-wal")

# Bytes hashed at each end of a file, covering its catalog, change counter, oldest and newest rows.
_FINGERPRINT_BYTES = 1 << 16


class TableSlice(NamedTuple):
    """A rowid range in one table of one file. ``size`` is the file size at planning time."""

    path: str
    size: int
    delivered_in: str
    table: str
    source: str
    year: int
    first_row: int
    last_row: int


def to_local_path(folder: str) -> Path:
    """Resolve ``folder`` to a local filesystem path, which SQLite needs for random access."""
    uri = urlparse(folder)
    if uri.scheme not in ("", "file"):
        raise InputError(
            f"SQLite files must be on a volume mounted on all executors: {folder}"
        )
    return Path(uri.path if uri.scheme else folder).resolve()


def find_databases(folder: str) -> dict[str, Path]:
    """Recursively find the databases in ``folder``, keyed by ``name/fingerprint/mtime`` record.

    Databases are detected by header, regardless of file name. Any other file must be an empty
    journal or match ``SIDECAR_PATTERNS``, so a corrupt, compressed or partially written database is
    never silently skipped.
    """
    root = to_local_path(folder)
    if not root.is_dir():
        raise InputError(f"there is no folder of databases at {folder}")
    databases, errors = {}, []
    for path in sorted(_walk_files(root)):
        name = path.relative_to(root).as_posix()
        file_stat = path.stat()
        with path.open("rb") as file:
            header = file.read(len(SQLITE_HEADER))
        if header == SQLITE_HEADER:
            databases[f"{name}/{_fingerprint(path)}/{file_stat.st_mtime_ns}"] = path
        elif name.endswith(_JOURNAL_SUFFIXES):
            errors += [f"{name} holds unfinished changes"] if header else []
        elif not any(
            fnmatch(path.name.lower(), pattern) for pattern in SIDECAR_PATTERNS
        ):
            errors.append(f"{name} is no SQLite database")
    if errors:
        raise InputError(f"unusable files in {folder}: {'; '.join(errors)}")
    return databases


def recorded_name(record: str) -> str:
    """Extract the relative file name from a :func:`find_databases` record."""
    return record.rsplit("/", 2)[0]


def stamp(path: Path) -> str:
    """Return the size, modification time and URI that identify a file in a ledger."""
    file_stat = path.stat()
    return f"{file_stat.st_size} {file_stat.st_mtime_ns} {path.as_uri()}"


def reject_duplicate_databases(
    incoming: Mapping[str, Path], prefix: str, loaded: Iterable[str] = ()
) -> None:
    """Raise if a database shares its fingerprint with another incoming one or a ``loaded`` record.

    A backup copy passes the header check and would duplicate the original's rows. Databases with at
    most one row are exempt, since individual claims can legitimately repeat.
    """
    records_by_fingerprint = {record.split("/")[-2]: record for record in loaded}
    for record, path in incoming.items():
        original = records_by_fingerprint.setdefault(record.split("/")[-2], record)
        if original != record and any(
            islice(slices(path, prefix, (), max_rows=1), 1, 2)
        ):
            message = f"{recorded_name(record)} looks like a copy of {recorded_name(original)}"
            raise InputError(
                f"{message}; take it out of the folder, or its rows would count twice"
            )


@contextmanager
def opened(path: Path) -> Iterator[sqlite3.Connection]:
    """Open a read-only connection, re-raising database errors as ``InputError`` with the path."""
    try:
        with closing(sqlite3.connect(f"{path.as_uri()}?mode=ro", uri=True)) as conn:
            yield conn
    except sqlite3.DatabaseError as error:
        raise InputError(f"{path} cannot be loaded: {error}") from error


def slices(
    path: Path, prefix: str, columns: Sequence[str], max_rows: int
) -> Iterator[TableSlice]:
    """Validate a file's tables and split them into slices using only the catalog and rowids."""
    file_info = str(path), path.stat().st_size, stamp(path)
    with opened(path) as conn:
        for table, source, year in _iter_shard_tables(conn, path, prefix):
            actual_columns = {
                row[1].lower() for row in conn.execute(f"PRAGMA table_info({table})")
            }
            if missing := [name for name in columns if name not in actual_columns]:
                raise InputError(f"table {table} in {path} lacks {', '.join(missing)}")
            for rowid_range in _iter_rowid_ranges(conn, table, max_rows):
                yield TableSlice(*file_info, table, source, year, *rowid_range)


def databases_by_shard(
    databases: Mapping[str, Path], prefix: str
) -> dict[tuple[int, str], list[str]]:
    """Map each (year, source) to the records of the databases with that table, even if empty."""
    records_by_shard = defaultdict(list)
    for record, path in sorted(databases.items()):
        with opened(path) as conn:
            for _, source, year in _iter_shard_tables(conn, path, prefix):
                records_by_shard[year, source].append(record)
    return records_by_shard


def _iter_shard_tables(
    conn: sqlite3.Connection, path: Path, prefix: str
) -> Iterator[tuple[str, str, int]]:
    pattern = re.compile(prefix + r"_(?P<source>[a-z]+)_(?P<year>[0-9]{2})")
    query = "SELECT name, type FROM sqlite_master WHERE type IN ('table', 'view') AND name LIKE ?"
    for table, object_type in conn.execute(query, (f"%{prefix}%",)).fetchall():
        match = pattern.fullmatch(table.lower())
        if not match or object_type != "table":
            raise InputError(
                f"{object_type} {table} in {path} is no table {prefix}_SOURCE_YY"
            )
        yield table, match["source"], 2000 + int(match["year"])


def _fingerprint(path: Path) -> str:
    size = path.stat().st_size
    with path.open("rb") as file:
        hasher = hashlib.sha256(file.read(_FINGERPRINT_BYTES))
        file.seek(max(size - _FINGERPRINT_BYTES, 0))
        hasher.update(file.read(_FINGERPRINT_BYTES))
    return f"{size}-{hasher.hexdigest()[:16]}"


def _walk_files(folder: Path) -> Iterator[Path]:
    """Yield files recursively. Unlike glob, follow symlinks and raise on unreadable folders."""
    for name in os.listdir(folder):
        yield from (
            _walk_files(folder / name) if (folder / name).is_dir() else [folder / name]
        )


def _iter_rowid_ranges(
    conn: sqlite3.Connection, table: str, max_rows: int
) -> Iterator[tuple[int, int]]:
    (start,) = conn.execute(f"SELECT min(rowid) FROM {table}").fetchone()
    (max_rowid,) = conn.execute(f"SELECT max(rowid) FROM {table}").fetchone()
    while start is not None:
        end = min(start + max_rows - 1, max_rowid)
        yield start, end
        cursor = conn.execute(f"SELECT min(rowid) FROM {table} WHERE rowid > ?", (end,))
        (start,) = cursor.fetchone()

"""Temporary tables that survive executor loss and are cleaned up when no longer needed."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from kinrisk.sources.files import TemporaryFolder, generate_unique_name

# Track the folders created in the innermost scope and the folder backing each temporary table.
_CURRENT_SCOPE: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(TemporaryFolder(spark, f"file:{tempfile.gettempdir()}").path)
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    return str(
        output or f"{get_shared_folder(spark)}/output-{generate_unique_name()}"
    ).rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a temporary table on shared storage, truncating their lineage.

    The table is deleted when it is released, its :func:`scratch_scope` exits or the application ends.
    """
    return _save(_CURRENT_SCOPE.get(), rows)


def release(df: DataFrame) -> None:
    """Delete a table returned by :func:`materialize`. It must not be read afterwards."""
    _MATERIALIZED_FOLDERS.pop(df).remove()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all tables materialized inside the block when it exits, even on error.

    This stops tables from completed steps of a stream or loop from filling up the disk. Scopes can
    be nested and propagate to concurrent steps. The context manager yields a function that
    materializes a result in the parent scope instead::

        with scratch_scope() as materialize_in_parent:
            result = materialize_in_parent(step(materialize(df)))
    """
    parent_scope, folders = _CURRENT_SCOPE.get(), []
    token = _CURRENT_SCOPE.set(folders)
    try:
        yield partial(_save, parent_scope)
    finally:
        _CURRENT_SCOPE.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, then unpersist. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _save(scope: list[TemporaryFolder] | None, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if scope is not None:
        scope.append(folder)
    rows.write.parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df

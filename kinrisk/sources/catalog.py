"""Locations of a job's input tables and of the stages saved by earlier jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from kinrisk.sources import files
from kinrisk.sources.sqlite_shards import open_ingested_table
from kinrisk.sources.tables import InputError, validate_tables, read_table, table_path


@dataclass(frozen=True)
class Catalog:
    """Input locations, accepted by any job in place of a plain input folder path.

    Attributes:
        folder: The folder containing the input tables.
        store: The ``output`` of earlier jobs. Fills, panels and other stages saved there with the
            same inputs and settings are reused instead of recomputed. If fills are saved,
            ``rx_claims`` may be absent.
        loaded: Maps each separately ingested table to the ``output`` of its ``ingest_shards`` job.
        fills: A fill store to use instead of the opioid claims in ``rx_claims``.
    """

    folder: str
    store: str | None = None
    loaded: Mapping[str, str] = field(default_factory=dict)
    fills: str | None = None

    @classmethod
    def of(cls, source: InputSource) -> Catalog:
        """Return ``source`` if it is already a catalog, otherwise wrap the path in one."""
        return source if isinstance(source, cls) else cls(str(source))

    def check(self, spark: SparkSession, names: Iterable[str]) -> None:
        """Validate the named tables, reporting all problems in a single :class:`InputError`."""
        validate_tables(
            spark, self.folder, [name for name in names if name not in self.loaded]
        )

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read an input table after validating that it has the declared columns."""
        if name not in self.loaded:
            self.check(spark, [name])
            return read_table(spark, self.folder, name)
        if self.signature(spark, name) is None:
            raise InputError(f"no {name} have been loaded into {self.loaded[name]}")
        return open_ingested_table(spark, self.loaded[name], name).read()

    def signature(self, spark: SparkSession, name: str) -> str | None:
        """Return a digest that changes whenever the table does, or ``None`` if it is missing."""
        if name == "rx_claims" and self.fills:
            claims_signature = replace(self, fills=None).signature(spark, name)
            return files.digest(
                [claims_signature, files.signature(spark, f"{self.fills}/log")]
            )
        if name in self.loaded:
            return files.signature(spark, f"{self.loaded[name]}/log")
        return files.signature(spark, table_path(self.folder, name))


InputSource = str | Catalog

"""A streaming table stored as an append-only change log plus a compacted snapshot."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from kinrisk.sources import files
from kinrisk.sources.delivery_table import DeliveryTable, PartitionSpec


class ChangeLog:
    """A log of distinct rows, each inserted once (``change`` = 1) and deleted at most once (-1).

    A stream writes changes to the Parquet sink ``sink``. The snapshot commits the names of the
    compacted files together with its rows, so an interrupted compaction neither loses nor
    duplicates data. Readers and the stream may run concurrently with compaction, but only one job
    may compact at a time.

    Args:
        spark: The session used to read the table.
        folder: The root folder of the log and the snapshot.
        schema: The row schema, excluding ``change``.
        partition_spec: The snapshot's partitioning. Compaction rewrites only changed partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition_spec: PartitionSpec,
    ) -> None:
        self.sink = f"{folder}/changes"
        self._spark = spark
        self._columns = schema.names
        self._schema = schema.toNullable().toDDL()
        self._snapshot = DeliveryTable(
            spark, f"{folder}/snapshot", self._schema, partition_spec
        )

    def read(self) -> DataFrame:
        """Return the current rows. Compacted files are skipped; filters push down to all scans."""
        # Order matters: a compaction in between can then only make changes overlap the snapshot.
        compacted_files = self._snapshot.deliveries()
        snapshot = self._snapshot.read()
        _, changes = self._after(compacted_files)
        return (
            self._apply(snapshot, changes)
            if compacted_files
            else self._remaining(changes)
        )

    def fold(self, min_files: int = 1) -> None:
        """Compact committed changes into the snapshot if at least ``min_files`` files are new."""
        if not files.exists(self._spark, self.sink):
            return
        new_files, changes = self._after(self._snapshot.deliveries())
        if len(new_files) >= min_files:
            partitions = self._snapshot.parts_of(changes)
            self._snapshot.commit(
                new_files,
                self._apply(self._snapshot.read(partitions), changes),
                partitions,
            )

    def _after(self, compacted_files: Collection[str]) -> tuple[list[str], DataFrame]:
        """Return the names and rows of the committed log files that are not yet compacted."""
        log = self._spark.read.schema(f"{self._schema}, change int").parquet(self.sink)
        new_files = sorted(
            {path.rpartition("/")[2] for path in log.inputFiles()}
            - set(compacted_files)
        )
        return new_files, log.filter(col("_metadata.file_name").isin(new_files))

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        join_condition = [
            expr(f"stored.{name} <=> changed.{name}") for name in self._columns
        ]
        unchanged = snapshot.alias("stored").join(
            changes.alias("changed"), join_condition, "left_anti"
        )
        return unchanged.unionByName(self._remaining(changes))

    def _remaining(self, changes: DataFrame) -> DataFrame:
        net_changes = changes.groupBy(*self._columns).agg(
            F.sum("change").alias("change")
        )
        return net_changes.filter("change > 0").drop("change")

"""A partitioned Parquet table that ingests each delivery exactly once."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, format_string
from pyspark.sql.types import StructType

from kinrisk.sources import files
from kinrisk.sources.tables import literal_table

# A delivery as stored in the commit log: either its name or a JSON metadata record.
Delivery = str | dict[str, Any]


class PartitionSpec(NamedTuple):
    """A partition column name and the SQL expression for its value, a non-null integer."""

    name: str
    expression: str


def partition_by_year(year_expr: str) -> PartitionSpec:
    """Return a spec with one partition per value of the SQL expression ``year_expr``."""
    return PartitionSpec("filed_year", year_expr)


def partition_by_bucket(key: str, n_buckets: int) -> PartitionSpec:
    """Return a spec that hash-partitions by ``key``, for updates that need a key's full history."""
    return PartitionSpec("bucket", f"pmod(hash({key}), {n_buckets})")


class DeliveryTable:
    """A partitioned table with a versioned commit log of active partitions and applied deliveries.

    A commit writes new partitions alongside the old ones and then publishes one log entry, so a
    failure at any point leaves the previous version readable. Partitions that a delivery does not
    affect are neither read nor rewritten. Concurrent writers are not supported.

    Args:
        spark: The session used to read the table.
        folder: The table's root folder.
        schema: The schema, as a DDL string.
        partition_spec: How rows are assigned to top-level partitions.
        subpartition_cols: Additional partition columns within each top-level partition.
        settings: The parameters the data depends on. They must match those of an existing table.
        writer: Builds a ``DataFrameWriter`` from a DataFrame and the partition columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_spec: PartitionSpec,
        subpartition_cols: Sequence[str] = (),
        settings: Mapping[str, Any] | None = None,
        writer: Callable[..., DataFrameWriter] = lambda df, *cols: df.write.partitionBy(
            *cols
        ),
    ) -> None:
        self._spark = spark
        self._writer = writer
        self._folder = folder
        self._schema = schema
        self._filing = partition_spec
        self._partitions = [partition_spec.name, *subpartition_cols]
        self.columns = StructType.fromDDL(schema).names

        expected_settings = dict(settings or {})
        self._entry = {
            "version": 0,
            "deliveries": [],
            "partitions": [],
            "settings": expected_settings,
        }
        log_files = [
            name
            for name in files.list_names(spark, f"{folder}/log")
            if name.endswith(".json")
        ]
        if log_files:
            self._entry = files.read_json(spark, f"{folder}/log/{log_files[-1]}")
        if self._entry["settings"] != expected_settings:
            raise ValueError(
                f"{folder} was built with {self._entry['settings']}, not {expected_settings}"
            )

    def deliveries(self) -> list[Delivery]:
        """Return the deliveries applied so far, in commit order."""
        return self._current()["deliveries"]

    def parts(self) -> set[int]:
        """Return the partition values that currently have data."""
        return {_part(partition) for partition in self._current()["partitions"]}

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the values of the partitions that ``df`` would be written to."""
        return {
            value
            for (value,) in df.selectExpr(self._filing.expression).distinct().collect()
        }

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions. Later commits do not affect the result."""
        active = self._current()["partitions"]
        selected = [name for name in active if parts is None or _part(name) in parts]
        return self._scan(selected).select(*self.columns)

    def changes(self) -> DataFrame:
        """Return the change feed by ``version``: ``change`` is 1 for inserts and -1 for deletes.

        An unchanged row in a rewritten partition appears as both. Every partition is read once,
        including superseded ones, so this fails once the :meth:`unused_folders` are deleted.
        """
        events, previous = [], set()
        for version in range(1, self._current()["version"] + 1):
            current = set(
                files.read_json(self._spark, self._log_path(version))["partitions"]
            )
            events += [
                (name, version, 1 if name in current else -1)
                for name in previous ^ current
            ]
            previous = current
        log_df = literal_table(
            self._spark, events, "filed_in string, version int, change int"
        )
        partition_col = self._filing.name
        path_col = format_string(
            f"write_id=%s/{partition_col}=%d", "write_id", partition_col
        ).alias("filed_in")
        df = self._scan(sorted({event[0] for event in events})).select(
            path_col, *self.columns
        )
        return df.join(log_df, "filed_in").drop("filed_in")

    def commit(
        self,
        deliveries: Iterable[Delivery],
        df: DataFrame,
        replaces: Collection[int] = (),
        rebalance: bool = True,
    ) -> None:
        """Atomically drop the partitions in ``replaces``, append ``df`` and record ``deliveries``.

        ``rebalance`` shuffles the rows into evenly sized files. It is unnecessary if the rows are
        already grouped by partition.
        """
        current = self._current()
        write_dir = f"write_id={files.generate_unique_name()}"
        output_df = df.select(
            *self.columns, expr(self._filing.expression).alias(self._filing.name)
        )
        if rebalance:
            output_df = output_df.hint("rebalance", *self._partitions)
        self._writer(output_df, *self._partitions).parquet(
            f"{self._folder}/data/{write_dir}"
        )
        retained = [
            name for name in current["partitions"] if _part(name) not in replaces
        ]
        self._publish(current, deliveries, retained + self._partitions_of(write_dir))

    def record(self, deliveries: Iterable[Delivery]) -> None:
        """Record ``deliveries`` in a metadata-only commit."""
        current = self._current()
        self._publish(current, deliveries, current["partitions"])

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted partitions, safe to delete if no job is using the table."""
        active = set(self._current()["partitions"])
        data_dir = f"{self._folder}/data"
        writes = map(self._partitions_of, files.list_names(self._spark, data_dir))
        return [
            f"{data_dir}/{name}"
            for names in writes
            for name in names
            if name not in active
        ]

    def _scan(self, partitions: Sequence[str]) -> DataFrame:
        data_dir = f"{self._folder}/data"
        schema = f"{self._schema}, write_id string"
        reader = self._spark.read.schema(f"{schema}, {self._filing.name} int")
        if partitions:
            reader = reader.option("basePath", data_dir)
        return reader.parquet(*(f"{data_dir}/{name}" for name in partitions))

    def _publish(
        self, previous: dict, deliveries: Iterable[Delivery], partitions: list[str]
    ) -> None:
        entry = previous | {
            "version": previous["version"] + 1,
            "deliveries": [*previous["deliveries"], *deliveries],
            "partitions": partitions,
        }
        files.publish_json(self._spark, self._log_path(entry["version"]), entry)

    def _partitions_of(self, write_dir: str) -> list[str]:
        names = files.list_names(self._spark, f"{self._folder}/data/{write_dir}")
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{self._filing.name}=")
        ]

    def _log_path(self, version: int) -> str:
        return f"{self._folder}/log/{version:010}.json"

    def _current(self) -> dict[str, Any]:
        entry = self._entry
        while files.exists(
            self._spark, next_path := self._log_path(entry["version"] + 1)
        ):
            entry = self._entry = files.read_json(self._spark, next_path)
        return entry


def _part(partition: str) -> int:
    return int(partition.rpartition("=")[2])

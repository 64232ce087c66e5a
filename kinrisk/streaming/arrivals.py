"""Read file streams and apply each micro-batch to a stored table exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kinrisk.sources.scratch import scratch_scope
from kinrisk.sources.tables import SCHEMAS

UPKEEP_SECONDS = 300


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and a ``read`` function for the current state of its table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    upkeep: Callable[[], None] | None = None

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the table, or raise if the query failed.

        While waiting, runs the ``upkeep`` maintenance callback every ``UPKEEP_SECONDS``.
        """
        while not self.query.awaitTermination(UPKEEP_SECONDS):
            if self.upkeep:
                self.upkeep()
        return self.read()


def read_input_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def resumable_writer(
    stream: DataFrame, folder: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer that resumes from its checkpoint in ``folder``.

    It stops once it has caught up, unless ``every`` sets a trigger interval such as ``"1 hour"``.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def for_each_delivery(
    stream: DataFrame,
    folder: str,
    every: str | None,
    handler: Callable[[str, DataFrame], None],
) -> StreamingQuery:
    """Pass each micro-batch to ``handler`` with a delivery ID that is stable across replays.

    A batch's temporary tables are removed when it finishes.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(f"batch {batch_id}", batch)

    return resumable_writer(stream, folder, every).foreachBatch(process_batch).start()

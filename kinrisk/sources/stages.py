"""Stage checkpoints that let a long-running job resume after an interruption."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Mapping
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinrisk.sources import files
from kinrisk.sources.catalog import Catalog, InputSource
from kinrisk.sources.layouts import PARQUET, Layout
from kinrisk.sources.scratch import resolve_output_folder

LOG = logging.getLogger(__name__)

# Raw tables that may be archived, mapped to the stage that retains what downstream jobs need.
EXTRACTS = {"rx_claims": "fills"}


class StageStore:
    """Checkpoints derived from the tables in ``folder``, with one ``output`` subfolder per stage.

    Each attempt writes to a unique path. A commit marker, named by a hash of the stage parameters,
    is published last and points to the completed attempt. This ensures that partial writes are
    never read, results for different parameters stay separate, and nothing is overwritten.
    """

    def __init__(
        self, spark: SparkSession, folder: InputSource, output: str | None = None
    ) -> None:
        self._spark = spark
        self._catalog = Catalog.of(folder)
        self._output = resolve_output_folder(spark, output)
        self._places = [root for root in (self._output, self._catalog.store) if root]
        self._signature = cache(self._table_signature)

    def find(
        self,
        name: str,
        tables: Collection[str],
        settings: Mapping[str, Any] | None = None,
        layout: Layout = PARQUET,
    ) -> DataFrame | None:
        """Return the checkpoint for these tables and settings from the output or store, if any."""
        for folder in self._folders(name):
            marker_path = (
                f"{folder}/{files.digest(self._parameters(tables, settings))}.json"
            )
            if files.exists(self._spark, marker_path):
                marker = files.read_json(self._spark, marker_path)
                path = f"{folder}/{marker['data']}"
                LOG.info("reusing %s from %s", name, path)
                return layout.read(
                    self._spark, path, StructType.fromJson(marker["schema"])
                )
        return None

    def checkpoint(
        self,
        name: str,
        build: Callable[[], DataFrame],
        tables: Collection[str],
        settings: Mapping[str, Any] | None = None,
        layout: Layout = PARQUET,
    ) -> DataFrame:
        """Return the checkpoint for these ``tables`` and ``settings``, building it if missing."""
        existing = self.find(name, tables, settings, layout)
        if existing is not None:
            return existing
        folder = f"{self._output}/{name}"
        parameters = self._parameters(tables, settings)
        df, version = build(), files.digest(parameters)
        attempt_id = f"{version}-{files.generate_unique_name()}"
        layout.write(df, f"{folder}/{attempt_id}")
        marker = {
            "data": attempt_id,
            "schema": df.schema.jsonValue(),
            "saved_at": time.time(),
        }
        files.publish_json(self._spark, f"{folder}/{version}.json", marker | parameters)
        LOG.info("saved %s in %s/%s", name, folder, attempt_id)
        return layout.read(self._spark, f"{folder}/{attempt_id}", df.schema)

    def _parameters(
        self, tables: Collection[str], settings: Mapping[str, Any] | None
    ) -> dict:
        inputs = {table: self._signature(table) for table in tables}
        return {"inputs": inputs, "settings": settings or {}}

    def _folders(self, name: str) -> list[str]:
        folders = (f"{root}/{name}" for root in self._places)
        return [folder for folder in folders if files.exists(self._spark, folder)]

    def _table_signature(self, table: str) -> str | None:
        """An archived table counts as unchanged since its latest extract."""
        signature = self._catalog.signature(self._spark, table)
        if signature is not None or table not in EXTRACTS:
            return signature
        markers = [
            files.read_json(self._spark, f"{folder}/{name}")
            for folder in self._folders(EXTRACTS[table])
            for name in files.list_names(self._spark, folder)
            if name.endswith(".json")
        ]
        latest = max(
            markers, key=lambda marker: marker.get("saved_at", 0), default=None
        )
        return latest and latest["inputs"][table]

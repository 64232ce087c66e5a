"""Fault injection that fails a job after its data is written but before it is published."""

from __future__ import annotations

from contextlib import AbstractContextManager
from unittest import mock

from kinrisk.sources import files


class Stop(Exception):
    """Raised to simulate a killed job."""


def stop_before_publishing(path_fragment: str) -> AbstractContextManager:
    """Raise :class:`Stop` instead of publishing any marker whose path contains ``path_fragment``."""
    original_publish = files.publish_json

    def publish_or_raise(spark, path, value):
        if path_fragment in path:
            raise Stop(path)
        original_publish(spark, path, value)

    return mock.patch.object(files, "publish_json", publish_or_raise)

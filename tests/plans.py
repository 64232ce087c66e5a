"""Helpers for inspecting physical plans and overriding Spark settings to simulate large tables."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the plan that was executed."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_fixed_partition_counts(df: DataFrame, key: str) -> set[int]:
    """Return the partition counts of the shuffles on ``key`` that AQE does not coalesce."""
    shuffle_pattern = rf"hashpartitioning\({key}#\d+L?, (\d+)\), REPARTITION_BY_NUM"
    return set(map(int, re.findall(shuffle_pattern, get_physical_plan(df))))


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum a metric over plan nodes whose names start with ``node_prefix``."""

    def sum_subtree(plan: Any) -> int:
        value = (
            plan.metrics().apply(metric).value()
            if plan.nodeName().startswith(node_prefix)
            else 0
        )
        return value + sum(
            sum_subtree(plan.children().apply(n)) for n in range(plan.children().size())
        )

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        replanned_df = df.select("*")
        replanned_df.toArrow()
    return sum_subtree(replanned_df._jdf.queryExecution().executedPlan())


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)

"""Tests that day-level follow-up scales by partition count rather than partition size."""

from math import ceil
from pathlib import Path

import pytest

from kinrisk.operators import panel, timelines
from kinrisk.plans.inputs import Inputs
from kinrisk.plans.sensitivity import interval_rate_ratios
from kinrisk.plans.sql import definition
from kinrisk.plans.timelines import exposure_intervals
from tests.comparison import assert_matches_sql
from tests.plans import get_fixed_partition_counts


def count_periods(spark, folder):
    inputs = Inputs(spark, folder)
    fills_df = inputs.opioid_fills.dropna(subset=["enrolid", "svcdate"])
    return inputs.table("spells").count() + fills_df.count()


@pytest.mark.parametrize("n_tasks", [11, 22])
def test_sweep_partition_count_follows_periods_per_task(
    spark, awkward, monkeypatch, n_tasks
):
    monkeypatch.setattr(
        timelines, "PERIODS_PER_TASK", ceil(count_periods(spark, awkward) / n_tasks)
    )
    intervals_df = exposure_intervals(spark, awkward)
    assert (
        get_fixed_partition_counts(intervals_df, "efamid")
        == get_fixed_partition_counts(intervals_df, "enrolid")
        == {n_tasks}
    )
    assert_matches_sql(intervals_df, awkward, definition("exposure_intervals"))


def test_partition_counts_scale_with_input_size_for_both_anchors(
    spark, awkward, monkeypatch
):
    n_bytes = Path(awkward, "spells.parquet").stat().st_size
    monkeypatch.setattr(panel, "ENROLLMENT_BYTES_PER_TASK", ceil(n_bytes / 9))
    monkeypatch.setattr(
        timelines, "PERIODS_PER_TASK", ceil(count_periods(spark, awkward) / 11)
    )
    ratios_df = interval_rate_ratios(spark, awkward)
    assert get_fixed_partition_counts(ratios_df, "efamid") == {9, 11}
    assert_matches_sql(ratios_df, awkward, definition("interval_rate_ratios"))

"""Tests for the partitioning that limits per-task data size when building a panel."""

from math import ceil
from pathlib import Path

from kinrisk.operators import panel
from kinrisk.plans.inputs import Inputs
from tests.comparison import assert_same_table
from tests.plans import get_fixed_partition_counts, get_physical_plan


def test_large_enrollment_is_repartitioned_before_merging_many_masks(
    spark, awkward, monkeypatch
):
    def build_years_with_risk_factors():
        masks = inputs.comedication(with_opioids=True), inputs.history()
        return inputs.analysis_years(*masks, with_area=True)

    inputs = Inputs(spark, awkward)
    expected = build_years_with_risk_factors().toArrow()
    n_bytes = Path(awkward, "spells.parquet").stat().st_size
    monkeypatch.setattr(panel, "ENROLLMENT_BYTES_PER_TASK", ceil(n_bytes / 9))
    years = build_years_with_risk_factors()
    assert "RoundRobinPartitioning(9)" in get_physical_plan(
        years
    ) and get_fixed_partition_counts(years, "efamid") == {9}
    assert "RoundRobin" not in get_physical_plan(inputs.analysis_panel())
    assert_same_table(years.toArrow(), expected)

"""Tests that the rollup adds partitions as visit volume grows, keeping task size constant."""

import pytest

from kinrisk.operators import hierarchy
from kinrisk.sources.tables import literal_table
from tests.plans import get_fixed_partition_counts


@pytest.mark.parametrize("n_people", [300, 900])
def test_rollup_partition_count_scales_with_diagnosis_count(
    spark, monkeypatch, n_people
):
    monkeypatch.setattr(hierarchy, "DIAGNOSES_PER_TASK", 100)
    nodes = [("A", 10, None), ("A0", 10, "A"), ("A1", 10, "A")]
    vocabulary_df = literal_table(
        spark, nodes, "code string, icd_version int, parent_code string"
    )
    visits_df = spark.range(4 * n_people).selectExpr(
        "id div 4 AS new_enrolid", "'A' || id % 2 AS dx"
    )
    rollup_df = hierarchy.roll_up_hierarchy(visits_df, vocabulary_df)
    assert get_fixed_partition_counts(rollup_df, "new_enrolid") == {4 * n_people // 100}
    assert sorted(rollup_df.collect()) == [
        ("A", 10, 3, 4 * n_people, n_people),
        ("A0", 10, 1, 2 * n_people, n_people),
        ("A1", 10, 1, 2 * n_people, n_people),
    ]

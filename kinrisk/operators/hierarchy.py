"""Ancestor lookup and rollups for the diagnosis hierarchy defined by parent links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from kinrisk.operators.frames import join_lookup, repartition_by_key, union_by_name
from kinrisk.sources.scratch import materialize

# Target number of diagnoses per task for the fan-out join to ancestors.
DIAGNOSES_PER_TASK = 200_000


def find_ancestors(vocabulary: DataFrame) -> DataFrame:
    """Return one row per ``code`` and ``ancestor`` in its ICD version, including the code itself.

    Uses pointer doubling: each iteration appends the next ancestor's path to a node's own path, so
    the number of iterations is logarithmic in the hierarchy depth. A path ends at a missing parent
    or a cycle.
    """
    paths = vocabulary.selectExpr(
        "code", "icd_version", "array(code) AS path", "parent_code AS next"
    )
    while True:
        paths = materialize(_double_paths(_double_paths(_double_paths(paths))))
        if paths.filter(col("next").isNotNull()).isEmpty():
            return paths.select(
                "code", "icd_version", explode("path").alias("ancestor")
            )


def _double_paths(paths: DataFrame) -> DataFrame:
    next_paths = paths.selectExpr(
        "code AS next", "icd_version", "path AS more", "next AS beyond"
    )
    path = array_union("path", coalesce("more", array()))
    return paths.join(next_paths, ["next", "icd_version"], "left").select(
        "code",
        "icd_version",
        path.alias("path"),
        when(~array_contains(path, col("beyond")), col("beyond")).alias("next"),
    )


def roll_up_hierarchy(diagnoses: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count the codes, diagnoses and distinct people in each vocabulary node's subtree.

    Diagnoses are pre-aggregated by person and code and partitioned by person before the fan-out
    join to ancestors, so the exact distinct count of people does not shuffle the joined rows.
    ``diagnoses`` should be materialized, because it is counted first to size the partitions.
    """
    links = find_ancestors(vocabulary).selectExpr(
        "code AS dx", "ancestor AS code", "icd_version"
    )
    n_tasks = diagnoses.count() / DIAGNOSES_PER_TASK
    code_counts = repartition_by_key(
        diagnoses.groupBy("new_enrolid", "dx").count(), "new_enrolid", n_tasks
    )
    person_counts = (
        join_lookup(code_counts, links, ["dx"])
        .groupBy("new_enrolid", "code", "icd_version")
        .agg(F.sum("count").alias("n_diagnoses"))
    )
    return (
        union_by_name([links, person_counts])
        .groupBy("code", "icd_version")
        .agg(
            count("dx").alias("n_codes"),
            coalesce(F.sum("n_diagnoses"), lit(0)).alias("n_diagnoses"),
            count("new_enrolid").alias("n_people"),
        )
    )

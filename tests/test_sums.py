"""Tests that sums over materialized blocks match row-level sums without rereading the input."""

import numpy as np
from pyspark.sql.functions import col, lit

from kinrisk.models.regression import PoissonModels
from kinrisk.sources.scratch import materialize, release
from tests.plans import session_settings


def test_terms_are_computed_once_and_reused_across_models(spark):
    count_exprs = "id % 3 AS n_overdose", "id + 5 AS n_enroll"
    cells_df = materialize(
        spark.range(0, 100, numPartitions=2).selectExpr("id / 70 AS x", *count_exprs)
    )
    model = PoissonModels(
        cells_df, {"one": lit(1), "x": col("x"), "square": col("x") ** 2}
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        model.derivatives(["one"], np.zeros(1))
    release(cells_df)

    ids = np.arange(100)
    coefficients = np.array([0.3, -4.0])
    design = np.column_stack([(ids / 70) ** 2, np.ones(100)])
    expected_counts = (ids + 5) * np.exp(design @ coefficients)
    actual = model.derivatives(["square", "one"], coefficients)
    np.testing.assert_allclose(
        actual.score, (ids % 3 - expected_counts) @ design, rtol=1e-12
    )
    np.testing.assert_allclose(
        actual.information, (design.T * expected_counts) @ design, rtol=1e-12
    )

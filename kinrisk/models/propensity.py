"""Inverse probability weights that balance exposed and unexposed person-time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, try_divide, when

from kinrisk.models.regression import Terms, fit_logistic, linear_predictor


@dataclass(frozen=True)
class PropensityModel:
    """A logistic model of a 0/1 ``exposure``, with its prevalence across person-months."""

    exposure: str
    log_odds: Column
    prevalence: float | None

    def weigh(self, df: DataFrame) -> DataFrame:
        """Add ``propensity`` and the stabilized, untrimmed ``weight`` to person-months or cells."""
        odds = col("odds")
        prevalence = lit(self.prevalence).cast("double")
        exposed_weight = prevalence * (1 + try_divide(lit(1.0), odds))
        unexposed_weight = (1 - prevalence) * (1 + odds)
        weight = when(col(self.exposure) == 1, exposed_weight).otherwise(
            unexposed_weight
        )
        return (
            df.withColumn("odds", exp(self.log_odds))
            .withColumns({"propensity": odds / (1 + odds), "weight": weight})
            .drop("odds")
        )


def fit_propensity(
    cells: DataFrame, exposure_col: str, terms: Terms
) -> PropensityModel:
    """Fit a propensity model. The grouping keys of ``cells`` must include ``exposure_col``."""
    fit = fit_logistic(cells, exposure_col, terms)
    months = col("n_enroll")
    (prevalence,) = cells.agg(F.sum(col(exposure_col) * months) / F.sum(months)).first()
    return PropensityModel(
        exposure_col, linear_predictor(terms, fit.coefficients), prevalence
    )

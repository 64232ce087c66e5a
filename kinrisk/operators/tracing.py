"""Identify people exposed to a drug, for recalls and safety notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from kinrisk.functions.scalars import household_id
from kinrisk.operators.households import restrict_to_households
from kinrisk.operators.intervals import merge_periods
from kinrisk.sources.scratch import materialize


def find_exposed_people(fills: DataFrame, spells: DataFrame) -> DataFrame:
    """Count the household fills that occurred during each person's enrollment, per drug.

    Returns ``n_own_fills``, ``n_fam_fills``, and the first and last fill date across both. Fills
    are aggregated by day and spells are merged before the join, which prevents double counting and
    limits skew from placeholder IDs. Only the spells of households with a fill are shuffled.
    """
    daily_fills = materialize(
        fills.dropna(subset=["enrolid", "svcdate"])
        .groupBy("ndcnum", "enrolid", "svcdate")
        .agg(count("*").alias("n_fills"))
    )
    coverage = merge_periods(restrict_to_households(spells, daily_fills), ["enrolid"])
    same_household = household_id("filler") == household_id()
    return (
        daily_fills.withColumnRenamed("enrolid", "filler")
        .join(coverage, [same_household, expr("svcdate BETWEEN dtstart AND dtend")])
        .groupBy("ndcnum", "enrolid")
        .agg(
            expr("sum(IF(filler = enrolid, n_fills, 0)) AS n_own_fills"),
            expr("sum(IF(filler = enrolid, 0, n_fills)) AS n_fam_fills"),
            F.min("svcdate").alias("first_svcdate"),
            F.max("svcdate").alias("last_svcdate"),
        )
    )

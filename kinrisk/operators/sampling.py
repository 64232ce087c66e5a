"""Household-level bootstrap and risk-set sampling of controls.

All random values are derived from a hash of the row's keys and a seed, so results are
deterministic regardless of row order, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log,
    log2,
    nullif,
    pmod,
    row_number,
    sequence,
    stddev_samp,
    when,
    xxhash64,
)

from kinrisk.functions.categories import first_match
from kinrisk.functions.scalars import stable_uniform
from kinrisk.operators.frames import join_lookup
from kinrisk.operators.households import household_size
from kinrisk.operators.person_years import mask, explode_person_months
from kinrisk.operators.quantiles import with_running_total
from kinrisk.operators.rates import (
    count_two_by_two,
    crude_ratio,
    two_by_two_conditions,
    with_confidence_interval,
)
from kinrisk.sources.scratch import materialize

# Poisson(1) CDF, P(X <= k), truncated where it reaches 1 in double precision.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(18)))

_CASE_BLOCKS = 64
_TIERS_PER_DOUBLING = 4


def bootstrap_rate_ratio(
    panel: DataFrame, exposure: str, n_resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Compute the crude rate ratio with a 95% CI from a household-level cluster bootstrap.

    Uses the Poisson bootstrap: each household gets an independent Poisson(1) weight in each
    resample, so all resamples are aggregated in a single pass.
    """
    resample = col("resample")
    is_original = col("resample") == 0
    uniform = col("chance")
    weight = first_match(
        {k: uniform <= p for k, p in enumerate(_POISSON_CDF)}, len(_POISSON_CDF)
    )
    ratios = (
        count_two_by_two(panel, exposure, ["efamid"])
        .withColumn("resample", explode(sequence(lit(0), lit(n_resamples))))
        .withColumn("chance", stable_uniform(seed, "efamid", resample))
        .withColumn("times", when(is_original, 1).otherwise(weight))
        .groupBy(resample)
        .agg(
            count("*").alias("n_households"),
            *(
                F.sum(col(name) * col("times")).alias(name)
                for name in two_by_two_conditions(exposure)
            ),
        )
        .withColumn("irr", nullif(crude_ratio(), lit(0.0)))
    )
    estimate = ratios.agg(
        coalesce(F.max("n_households"), lit(0)).alias("n_households"),
        F.max(when(is_original, col("irr"))).alias("irr"),
        stddev_samp(when(~is_original, log("irr"))).alias("log_se"),
    )
    return with_confidence_interval(estimate, col("log_se"))


def sample_risk_sets(
    person_years: DataFrame,
    matched_on: Sequence[str],
    exposure: str,
    n_controls: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Sample ``n_controls`` controls per case from other households in the case's risk set.

    A risk set is keyed by month and ``matched_on``, which must be non-null columns of
    ``person_years``. Its non-cases form a randomly ordered control pool. Each case is assigned the
    next slice of the pool, wrapping around at the end. A slice has one extra candidate for each of
    the case's housemates in the pool, so enough remain after housemates are excluded. Every
    eligible control is equally likely to be sampled, no case is joined to its entire risk set, and
    only the required prefix of each pool is sorted.
    """
    risk_set_keys = ["first_date", *matched_on]
    flagged = materialize(_flag_cases_and_controls(person_years, matched_on, exposure))
    cases = explode_person_months(flagged, within="case").select(
        *risk_set_keys,
        col("enrolid").alias("case_enrolid"),
        col("efamid").alias("case_efamid"),
        col("exposed").alias("case_exposed"),
        "housemates",
        (col("housemates") + n_controls).alias("hand"),
        pmod(xxhash64("enrolid"), _CASE_BLOCKS).alias("block"),
    )
    controls = (
        explode_person_months(flagged, within="control")
        .select(*risk_set_keys, "enrolid", "efamid", "exposed")
        .withColumn("chance", stable_uniform(seed, "enrolid", "first_date"))
        .withColumn("tier", floor(log2("chance") * _TIERS_PER_DOUBLING))
    )
    tiers = materialize(_select_sampling_tiers(controls, cases, risk_set_keys))

    tier_window = Window.partitionBy(*risk_set_keys, "tier").orderBy(
        "chance", "enrolid"
    )
    control_pool = join_lookup(controls, tiers, [*risk_set_keys, "tier"]).select(
        *risk_set_keys,
        (col("offset") + row_number().over(tier_window) - 1).alias("position"),
        col("enrolid").alias("control_enrolid"),
        col("efamid").alias("control_efamid"),
        col("exposed").alias("control_exposed"),
    )
    candidate_positions = (
        with_running_total(cases, risk_set_keys, "block", ["case_enrolid"], "hand")
        .join(
            tiers.filter(col("offset") == 0).select(*risk_set_keys, "deck_size"),
            risk_set_keys,
        )
        .withColumn("card", explode(sequence(lit(0), least("hand", "deck_size") - 1)))
        .withColumn("position", (col("before") + col("card")) % col("deck_size"))
    )
    case_window = Window.partitionBy("case_enrolid", "first_date").orderBy("card")
    return (
        candidate_positions.join(control_pool, [*risk_set_keys, "position"])
        .filter(col("control_efamid") != col("case_efamid"))
        .select(
            "case_enrolid",
            "first_date",
            row_number().over(case_window).alias("control_no"),
            "control_enrolid",
            (col("deck_size") - col("housemates")).alias("n_eligible"),
            "case_exposed",
            "control_exposed",
        )
        .filter(col("control_no") <= n_controls)
    )


def _flag_cases_and_controls(
    person_years: DataFrame, matched_on: Sequence[str], exposure: str
) -> DataFrame:
    case_mask = mask("analysis").bitwiseAND(mask("overdose_case"))
    role_masks = {
        "case_months": case_mask,
        "control_months": mask("analysis").bitwiseXOR(case_mask),
    }
    housemate_counts = when(
        mask("case") != 0, household_size("control", alike=matched_on)
    )
    return person_years.withColumns(role_masks).select(
        *("enrolid", "efamid", "year", *matched_on, *role_masks),
        mask(exposure).alias("exposed_months"),
        housemate_counts.alias("housemates_counts"),
        lit(0).alias("first_bit"),
    )


def _select_sampling_tiers(
    controls: DataFrame, cases: DataFrame, risk_set_keys: Sequence[str]
) -> DataFrame:
    """Select enough leading tiers of each control pool to cover its cases, using exact counts."""
    window = Window.partitionBy(*risk_set_keys)
    required_counts = cases.groupBy(*risk_set_keys).agg(F.sum("hand").alias("needed"))
    return (
        controls.groupBy(*risk_set_keys, "tier")
        .count()
        .withColumn(
            "offset", F.sum("count").over(window.orderBy("tier")) - col("count")
        )
        .withColumn("deck_size", F.sum("count").over(window))
        .join(required_counts, list(risk_set_keys))
        .filter(col("offset") < col("needed"))
        .select(*risk_set_keys, "tier", "offset", "deck_size")
    )

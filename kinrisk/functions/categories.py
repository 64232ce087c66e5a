"""Column expressions for the categories used to stratify results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

# Inclusive lower bound of each age band.
AGE_BANDS = {
    "under_12": 0,
    "12_17": 12,
    "18_25": 18,
    "26_44": 26,
    "45_64": 45,
    "65_plus": 65,
}

# Compare doses to this many decimals so that floating-point summation order cannot change a band.
DOSE_DECIMALS = 6


def first_match(
    conditions: Mapping[str | int, Column], otherwise: Column | str | int | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the first label whose condition is true."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def exposure_group(
    own_col: str = "prior_opioid", household_col: str = "prior_opioid_fam_expose"
) -> Column:
    """Map two 0/1 exposure flags to 'none', 'own', 'household' or 'both'."""
    labels = lit(["none", "own", "household", "both"])
    return labels[col(own_col) + col(household_col) * 2]


def age_band(age_col: str = "age") -> Column:
    """Return the age band, or 'unknown' if the age is null or negative."""
    bands_desc = reversed(AGE_BANDS.items())
    return first_match(
        {band: col(age_col) >= min_age for band, min_age in bands_desc}, "unknown"
    )


def meets_dose_cutoff(dose: Column, cutoff: float) -> Column:
    """Check whether ``dose``, rounded to ``DOSE_DECIMALS`` decimals, is at least ``cutoff``."""
    return dose >= cutoff - 0.5 * 10**-DOSE_DECIMALS


def dose_band(dose_col: str, cutoffs: Sequence[float]) -> Column:
    """Bin a dose by ascending ``cutoffs``: 0 for no dose, otherwise 1 plus the cutoffs met."""
    bands_desc = reversed(list(enumerate([10**-DOSE_DECIMALS, *cutoffs], start=1)))
    return first_match(
        {band: meets_dose_cutoff(col(dose_col), cutoff) for band, cutoff in bands_desc},
        0,
    )


def duration_class(n_days: Column, cutoff: int = 30) -> Column:
    """Label a continuous prescription 'chronic' if it exceeds ``cutoff`` days, else 'acute'."""
    return when(n_days > cutoff, "chronic").otherwise("acute")

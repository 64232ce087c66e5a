"""Jobs that compare overdose rates by prescription dose, duration, indication and DEA class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode_outer,
    isnull,
    lit,
    try_divide,
    when,
)

from kinrisk.conditions import (
    HIGH_POTENCY_THRESHOLD,
    HOUSEHOLD_DOSE_CUTOFFS,
    OWN_DOSE_CUTOFFS,
    QUANTITY_CUTOFFS,
)
from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.functions.categories import dose_band, first_match, meets_dose_cutoff
from kinrisk.operators import dose, supply
from kinrisk.operators.exposure import HOUSEHOLD_EXPOSURE, build_fill_masks
from kinrisk.operators.frames import explode_records
from kinrisk.operators.rates import (
    count_person_time,
    pool_person_time,
    with_rate_ratios,
)
from kinrisk.plans.inputs import Inputs
from kinrisk.sources.catalog import InputSource

NO_EXPOSURE = "none"

_LEVEL_COUNTS_STAGE = "housemate_level_counts"


def dose_response_rates(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Compute rates by bands of MME dispensed to the person and to the rest of their household."""
    inputs = Inputs(spark, folder, config)
    counts = count_person_time(
        inputs.analysis_panel(inputs.with_doses(inputs.analysis_years())),
        dose_band("own_mme", OWN_DOSE_CUTOFFS).alias("own_band"),
        dose_band("fam_mme", HOUSEHOLD_DOSE_CUTOFFS).alias("fam_band"),
    )
    return with_rate_ratios(counts, (col("own_band") == 0) & (col("fam_band") == 0))


def potency_quantity_rates(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Compute rates by the potency and quantity (pills, patches or ml) of housemates' fills."""
    inputs = Inputs(spark, folder, config)
    units = col("fam_units")
    person_years = dose.compute_household_dose_by_unit(
        inputs.analysis_years(),
        inputs.dosed_fills(),
        config.calendar,
        config.lookback_days,
    )
    is_unexposed = isnull("dose_unit") & (col(HOUSEHOLD_EXPOSURE) == 0)
    is_high_potency = meets_dose_cutoff(
        try_divide("fam_mme", units), HIGH_POTENCY_THRESHOLD
    )
    potency = first_match({NO_EXPOSURE: is_unexposed, "high": is_high_potency}, "low")
    low_cutoff, high_cutoff = QUANTITY_CUTOFFS
    quantity = first_match(
        {
            NO_EXPOSURE: is_unexposed,
            "many": units >= high_cutoff,
            "some": units >= low_cutoff,
        },
        "few",
    )
    counts = count_person_time(
        inputs.analysis_panel(person_years).filter(is_unexposed | (units > 0)),
        coalesce("dose_unit", lit(NO_EXPOSURE)).alias("dose_unit"),
        potency.alias("potency"),
        quantity.alias("quantity"),
    )
    return with_rate_ratios(counts, col("potency") == NO_EXPOSURE)


def duration_response_rates(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Compute rates by the duration of a housemate's continuous prescription supply."""
    inputs = Inputs(spark, folder, config)
    fill_days = supply.with_run_days(supply.fill_days(inputs.opioid_fills))
    return _rates_by_housemate_level(
        inputs, fill_days, "duration", supply.duration_levels()
    )


def indication_rates(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Compute rates by the indication (acute or chronic) for housemates' opioid fills."""
    inputs = Inputs(spark, folder, config)
    fill_days = inputs.with_indication(supply.fill_days(inputs.opioid_fills))
    return _rates_by_housemate_level(
        inputs, fill_days, "indication", supply.indication_levels()
    )


def oversupply_rates(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Compute rates by a housemate's leftover supply at the time of a refill."""
    inputs = Inputs(spark, folder, config)
    fill_days = supply.with_leftover_supply(supply.fill_days(inputs.opioid_fills))
    return _rates_by_housemate_level(
        inputs, fill_days, "supply_state", supply.leftover_levels()
    )


def save_level_counts(inputs: Inputs, output: str | None) -> None:
    """Aggregate person-time by duration, indication and supply state together, and save the result.

    With ``output`` as their store, the three corresponding jobs only roll up this small table.
    """

    def build_counts() -> DataFrame:
        fill_days = inputs.with_indication(supply.fill_days(inputs.opioid_fills))
        dimensions = {
            "duration": supply.duration_levels(),
            "indication": supply.indication_levels(),
            "supply_state": supply.leftover_levels(),
        }
        return _count_by_levels(
            inputs,
            supply.with_leftover_supply(supply.with_run_days(fill_days)),
            dimensions,
        )

    inputs.save_counts(_LEVEL_COUNTS_STAGE, build_counts, output)


def dea_class_rates(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Compute rates by controlled substance class of own and housemates' opioids (0 means none)."""
    inputs = Inputs(spark, folder, config)
    fills = dose.with_dea_class(inputs.opioid_fills, inputs.table("drug_dictionary"))
    own_flags = {
        f"own_{dea_class}": col("dea_class") == dea_class
        for dea_class in dose.DEA_CLASSES
    }
    household_flags = {
        f"household_{dea_class}": f"own_{dea_class}" for dea_class in dose.DEA_CLASSES
    }
    exposure_masks = build_fill_masks(
        fills, config.calendar, config.lookback_days, own_flags
    )
    person_years = inputs.analysis_years(
        exposure_masks, housemate_flags=household_flags
    )

    def build_scope_record(scope: str) -> dict[str, Column]:
        filled_classes = (
            when(col(f"{scope}_{dea_class}") == 1, dea_class)
            for dea_class in dose.DEA_CLASSES
        )
        return {"scope": lit(scope), "classes": array_compact(array(*filled_classes))}

    exploded_counts = (
        count_person_time(
            inputs.analysis_panel(person_years), *own_flags, *household_flags
        )
        .select(
            "n_enroll",
            "n_overdose",
            explode_records(map(build_scope_record, ("own", "household"))),
        )
        .withColumn("dea_class", explode_outer("classes"))
        .fillna({"dea_class": 0})
    )
    counts = pool_person_time(exploded_counts, "scope", "dea_class")
    return with_rate_ratios(counts, col("dea_class") == 0, ["scope"])


def _rates_by_housemate_level(
    inputs: Inputs, fills: DataFrame, dimension: str, levels: dict[str, Column]
) -> DataFrame:
    """Compute rates by the first of ``levels`` matched by a housemate's recent fill, versus no fill."""
    if (saved_counts := inputs.saved_counts(_LEVEL_COUNTS_STAGE)) is not None:
        counts = pool_person_time(saved_counts, dimension)
    else:
        counts = _count_by_levels(inputs, fills, {dimension: levels})
    return with_rate_ratios(counts, col(dimension) == NO_EXPOSURE)


def _count_by_levels(
    inputs: Inputs, fills: DataFrame, dimensions: dict[str, dict[str, Column]]
) -> DataFrame:
    """Count person-time by the first level of each dimension matched by a housemate's recent fill."""
    config = inputs.config
    own_flags = {
        f"{name}_{level}": condition
        for name in dimensions
        for level, condition in dimensions[name].items()
    }
    person_years = inputs.analysis_years(
        build_fill_masks(fills, config.calendar, config.lookback_days, own_flags),
        housemate_flags={f"housemate_{flag}": flag for flag in own_flags},
    )

    def build_level_column(name: str) -> Column:
        level_conditions = {
            level: col(f"housemate_{name}_{level}") == 1 for level in dimensions[name]
        }
        return first_match(level_conditions, NO_EXPOSURE).alias(name)

    return count_person_time(
        inputs.analysis_panel(person_years), *map(build_level_column, dimensions)
    )

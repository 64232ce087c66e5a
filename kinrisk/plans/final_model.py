"""Job that selects and fits the study's final model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log

from kinrisk.conditions import HOUSEHOLD_DOSE_CUTOFFS
from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.functions.categories import dose_band
from kinrisk.functions.scalars import flag
from kinrisk.models.regression import count_cells
from kinrisk.models.selection import Candidate, select_model
from kinrisk.operators import dose, supply
from kinrisk.operators.covariates import with_area
from kinrisk.operators.exposure import (
    HOUSEHOLD_EXPOSURE,
    OWN_EXPOSURE,
    build_fill_masks,
)
from kinrisk.plans.adjusted import DEMOGRAPHIC_COLUMNS, main_terms
from kinrisk.plans.inputs import Inputs, filter_known_demographics
from kinrisk.sources.catalog import InputSource
from kinrisk.sources.scratch import materialize

_DEA_CLASS_FLAGS = {f"class_{dea_class}": dea_class for dea_class in dose.DEA_CLASSES}


def final_study_model(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Select terms by BIC from dose, duration, indication, drug class, region and age interactions.

    Own and household exposure, age, sex and year are always in the model. The dose, duration,
    indication and class terms describe housemates' fills, so each multiplies the household rate
    ratio. Each observed drug class is a separate candidate, as is the unknown-dose indicator.
    An interaction can enter only after its main effect.
    """
    cells = _count_model_cells(Inputs(spark, folder, config))
    base_terms = main_terms()
    age, band = base_terms["age"], col("dose_band")
    feature_groups = {
        "dose": {"dose_middle": flag(band == 2), "dose_high": flag(band == 3)},
        "unknown_dose": {"unknown_dose": base_terms["household"] * flag(band == 0)},
        "duration": {
            "run_31_60": col("housemate_over_30") - col("housemate_over_60"),
            "run_over_60": col("housemate_over_60"),
        },
        "indication": _housemate_terms("acute_indication", "chronic_indication"),
        **{
            f"drug_{name}": _housemate_terms(name)
            for name in _find_observed_classes(cells)
        },
        "region": _region_terms(cells),
    }
    candidates = {
        "age_squared": Candidate({"age_squared": age * age}),
        "household_size": Candidate({"log_fam_size": log("fam_size")}),
        "own_x_household": Candidate(
            {"own_x_household": base_terms["own"] * base_terms["household"]}
        ),
        "own_x_age": Candidate({"own_x_age": base_terms["own"] * age}),
        "household_x_age": Candidate(
            {"household_x_age": base_terms["household"] * age}
        ),
    }
    for group, terms in feature_groups.items():
        age_interactions = {f"{name}_x_age": term * age for name, term in terms.items()}
        candidates |= {
            group: Candidate(terms),
            f"{group}_x_age": Candidate(age_interactions, requires=group),
        }
    # In addition to its main effect, region may modify the effect of household exposure.
    region_interactions = {
        f"household_x_{name}": base_terms["household"] * term
        for name, term in feature_groups["region"].items()
    }
    candidates["household_x_region"] = Candidate(region_interactions, requires="region")
    return select_model(cells, base_terms, candidates)


def _count_model_cells(inputs: Inputs) -> DataFrame:
    """Aggregate the analysis panel by every column that the candidate terms use."""
    calendar = inputs.config.calendar
    lookback_days = inputs.config.lookback_days
    classified_fills = dose.with_dea_class(
        inputs.dosed_fills(), inputs.table("drug_dictionary")
    )
    fills = materialize(
        classified_fills.select(
            "enrolid", "svcdate", "daysupp", "dea_class", "units", "total_mme"
        )
    )
    fill_days = inputs.with_indication(supply.with_run_days(supply.fill_days(fills)))
    fill_flags = {
        name: col("dea_class") == dea_class
        for name, dea_class in _DEA_CLASS_FLAGS.items()
    }
    fill_day_flags = {
        **{f"over_{threshold}": col("run_days") > threshold for threshold in (30, 60)},
        **{
            f"{indication}_indication": col("indication") == indication
            for indication in ("acute", "chronic")
        },
    }
    housemate_flags = {
        f"housemate_{name}": name for name in (*fill_flags, *fill_day_flags)
    }
    person_years = inputs.analysis_years(
        build_fill_masks(fill_days, calendar, lookback_days, fill_day_flags),
        build_fill_masks(fills, calendar, lookback_days, fill_flags),
        housemate_flags=housemate_flags,
        with_area=True,
    )
    years_with_dose = dose.household_dose(
        filter_known_demographics(person_years), fills, calendar, lookback_days
    )
    return count_cells(
        inputs.analysis_panel(with_area(years_with_dose, inputs.table("areas"))),
        *(
            OWN_EXPOSURE,
            HOUSEHOLD_EXPOSURE,
            *DEMOGRAPHIC_COLUMNS,
            "fam_size",
            *housemate_flags,
        ),
        dose_band("fam_mme", HOUSEHOLD_DOSE_CUTOFFS).alias("dose_band"),
        coalesce("region_name", lit(dose.UNKNOWN)).alias("region"),
    )


def _housemate_terms(*names: str) -> dict[str, Column]:
    return {name: col(f"housemate_{name}") for name in names}


def _find_observed_classes(cells: DataFrame) -> list[str]:
    observed_flags = cells.agg(
        *(F.max(f"housemate_{name}") for name in _DEA_CLASS_FLAGS)
    ).first()
    return [
        name
        for name, is_observed in zip(_DEA_CLASS_FLAGS, observed_flags, strict=True)
        if is_observed
    ]


def _region_terms(cells: DataFrame) -> dict[str, Column]:
    """Return region indicators, using the region with the most person-time as the reference."""
    region_totals = (
        cells.groupBy("region").agg(F.sum("n_enroll").alias("n_enroll")).collect()
    )
    non_reference_regions = sorted(
        region_totals, key=lambda row: (-row.n_enroll, row.region)
    )[1:]
    return {
        f"region_{row.region}": flag(col("region") == row.region)
        for row in non_reference_regions
    }

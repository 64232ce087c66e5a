"""Jobs that estimate the effect of exposure with adjustment for covariates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count_distinct,
    greatest,
    lit,
    log,
    log2,
    when,
)

from kinrisk.conditions import COMEDICATIONS, RISK_FACTOR_WEIGHTS
from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.functions.months import month_index
from kinrisk.functions.scalars import flag
from kinrisk.models import dose_curve, frailty, regression
from kinrisk.models.propensity import PropensityModel, fit_propensity
from kinrisk.models.regression import (
    Terms,
    build_coefficient_table,
    count_cells,
    fit_poisson,
)
from kinrisk.operators import rates
from kinrisk.operators.covariates import weighted_index, with_area
from kinrisk.operators.events import build_first_event_masks
from kinrisk.operators.exposure import HOUSEHOLD_EXPOSURE, OWN_EXPOSURE
from kinrisk.operators.people import FEMALE
from kinrisk.operators.person_years import mask
from kinrisk.plans.inputs import Inputs, filter_known_demographics
from kinrisk.plans.study import arm_panels
from kinrisk.sources.catalog import InputSource
from kinrisk.sources.scratch import materialize

DEMOGRAPHIC_COLUMNS = ("age", "sex", "year")


def demographic_terms() -> dict[str, Column]:
    """Return terms for age (decades from 40), female sex and year (decades from 2010)."""
    return {
        "age": (col("age") - 40) / 10,
        "female": flag(col("sex") == FEMALE),
        "year": (col("year") - 2010) / 10,
    }


def main_terms() -> dict[str, Column]:
    """Return the intercept, own and household exposure, and demographic terms."""
    exposures = {"own": col(OWN_EXPOSURE), "household": col(HOUSEHOLD_EXPOSURE)}
    return {"intercept": lit(1), **exposures, **demographic_terms()}


def adjusted_rate_ratios(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Fit own, household and joint exposure to both arms, adjusted for age, sex, year and month."""
    own = col(OWN_EXPOSURE)
    household = col(HOUSEHOLD_EXPOSURE)
    terms = {
        "intercept": lit(1),
        "own": own * (1 - household),
        "household": household * (1 - own),
        "both": own * household,
        **demographic_terms(),
        **{f"month_{month}": flag(col("month") == month) for month in range(2, 13)},
    }
    panel = filter_known_demographics(arm_panels(spark, folder, config))
    return _build_poisson_table(
        count_cells(
            panel, OWN_EXPOSURE, HOUSEHOLD_EXPOSURE, *DEMOGRAPHIC_COLUMNS, "month"
        ),
        terms,
    )


def age_interaction_model(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Estimate how the effects of own and household exposure change with age."""
    terms = main_terms()
    for left, right in (("own", "household"), ("own", "age"), ("household", "age")):
        terms[f"{left}_x_{right}"] = terms[left] * terms[right]
    panel = filter_known_demographics(Inputs(spark, folder, config).analysis_panel())
    return _build_poisson_table(
        count_cells(panel, OWN_EXPOSURE, HOUSEHOLD_EXPOSURE, *DEMOGRAPHIC_COLUMNS),
        terms,
    )


def potency_quantity_model(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Estimate the effects of doubling the potency and the number of housemates' units."""
    mme, units = col("fam_mme"), col("fam_units")
    potency = when(mme > 0, log2(mme / units / 5)).otherwise(0.0)
    quantity = when(mme > 0, log2(units / 30)).otherwise(0.0)
    terms = {
        "intercept": lit(1),
        "own": col(OWN_EXPOSURE),
        "dosed": flag(mme > 0),
        "potency": potency,
        "quantity": quantity,
        "potency_x_quantity": potency * quantity,
        **demographic_terms(),
    }
    panel = _build_dose_panel(Inputs(spark, folder, config))
    return _build_poisson_table(
        count_cells(panel, OWN_EXPOSURE, mme, units, *DEMOGRAPHIC_COLUMNS), terms
    )


def dose_response_curve(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Estimate the adjusted overdose rate by MME dispensed to housemates, with 95% bands.

    The curve holds age, sex, year, household size and own use fixed. Household exposure has a
    smaller effect on people with their own fills, so the model includes that interaction and the
    curve applies to non-users.
    """
    panel = _build_dose_panel(Inputs(spark, folder, config))
    cells = count_cells(
        panel,
        OWN_EXPOSURE,
        HOUSEHOLD_EXPOSURE,
        "fam_mme",
        "fam_size",
        *DEMOGRAPHIC_COLUMNS,
    )
    covariates = {"intercept": lit(1), "own": col(OWN_EXPOSURE), **demographic_terms()}
    covariates |= {
        "age_squared": F.pow(covariates["age"], 2),
        "log_fam_size": log("fam_size"),
    }
    # Months with a housemate's fill of unknown dose must not bias the unexposed baseline.
    adjustment_terms = {
        "unknown_dose": col(HOUSEHOLD_EXPOSURE) * flag(col("fam_mme") == 0),
        "own_x_household": col(OWN_EXPOSURE) * col(HOUSEHOLD_EXPOSURE),
    }
    return dose_curve.fit_dose_response_curve(
        cells,
        "fam_mme",
        covariates | adjustment_terms,
        standard=(col(OWN_EXPOSURE) + col(HOUSEHOLD_EXPOSURE) == 0),
    )


def risk_factor_model(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Adjust rate ratios for comorbidity, mental health, substance use, comedication and area."""
    inputs = Inputs(spark, folder, config)
    comedications = inputs.comedication(with_opioids=True)
    person_years = inputs.analysis_years(
        comedications, inputs.history(), with_area=True
    )
    derived_columns = {
        "mental": greatest("depression", "anxiety", "mood"),
        "comorbidity_index": weighted_index(RISK_FACTOR_WEIGHTS),
    }
    years_with_area = with_area(person_years, inputs.table("areas")).dropna(
        subset="median_income"
    )
    panel = filter_known_demographics(
        inputs.analysis_panel(years_with_area)
    ).withColumns(derived_columns)
    passthrough_columns = (
        *derived_columns,
        "fam_size",
        "tobacco",
        "drug_use",
        "alcohol",
        *COMEDICATIONS,
    )
    area_columns = ("urban", "median_income")
    cells = count_cells(
        panel,
        OWN_EXPOSURE,
        HOUSEHOLD_EXPOSURE,
        *DEMOGRAPHIC_COLUMNS,
        *area_columns,
        *passthrough_columns,
    )
    terms = {
        **main_terms(),
        "urban": flag(col("urban")),
        "income": (col("median_income") - 50_000) / 10_000,
        **{name: col(name) for name in passthrough_columns},
    }
    return _build_poisson_table(cells, terms)


def household_clustered_model(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Estimate adjusted rate ratios with robust standard errors clustered by household."""
    inputs = Inputs(spark, folder, config)
    terms = main_terms()
    masks = map(mask, ("analysis", "overdose_case", OWN_EXPOSURE, HOUSEHOLD_EXPOSURE))
    person_years = filter_known_demographics(
        inputs.analysis_years(inputs.own_exposure())
    )
    at_risk_years = person_years.filter(mask("analysis") != 0).select(
        "efamid", *DEMOGRAPHIC_COLUMNS, *masks
    )
    panel = inputs.analysis_panel(materialize(at_risk_years))
    fit = fit_poisson(
        count_cells(panel, OWN_EXPOSURE, HOUSEHOLD_EXPOSURE, *DEMOGRAPHIC_COLUMNS),
        terms,
    )
    person_months = panel.withColumns(
        {"n_enroll": lit(1), "n_overdose": col("overdose_case")}
    )
    robust_covariance = regression.compute_clustered_covariance(
        person_months, "efamid", terms, fit
    )
    return build_coefficient_table(
        spark, terms, fit, robust_error=regression.standard_errors(robust_covariance)
    )


def household_frailty_model(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Estimate the household frailty variance and the rate ratios conditional on frailty."""
    terms = main_terms()
    model = frailty.fit_frailty(
        _count_household_cells(Inputs(spark, folder, config)), "efamid", terms
    )
    return build_coefficient_table(spark, terms, model.fit).withColumns(
        {
            "household_variance": lit(regression.reported(model.variance)).cast(
                "double"
            ),
            "n_households": lit(model.n_clusters).cast("long"),
            "n_overdose": lit(model.n_cases).cast("long"),
        }
    )


def household_frailties(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Estimate each household's frailty: the risk not explained by exposure, age, sex and year."""
    cells = materialize(_count_household_cells(Inputs(spark, folder, config)))
    terms = main_terms()
    model = frailty.fit_frailty(cells, "efamid", terms)
    return frailty.estimate_cluster_frailties(cells, "efamid", terms, model)


def index_overdose_hazard_model(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Estimate hazard ratios of a first overdose on calendar time, with monthly exposure."""
    inputs = Inputs(spark, folder, config)
    calendar = config.calendar
    outcomes = build_first_event_masks(inputs.first_overdoses(), calendar)
    person_years = inputs.analysis_years(inputs.own_exposure(), outcomes=outcomes)
    panel = filter_known_demographics(inputs.analysis_panel(person_years))
    cells = count_cells(
        panel, "first_date", OWN_EXPOSURE, HOUSEHOLD_EXPOSURE, "age", "sex"
    )
    terms = {
        name: term
        for name, term in main_terms().items()
        if name not in ("intercept", "year")
    }
    risk_set = month_index("first_date") - calendar.first_month
    n_months = calendar.last_month - calendar.first_month + 1
    fit = regression.fit_hazards(cells, risk_set, n_months, terms)
    return build_coefficient_table(spark, terms, fit, ratio="hazard_ratio")


def self_controlled_rate_ratio(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Estimate within-patient rate ratios, which control for all time-invariant confounders."""
    inputs = Inputs(spark, folder, config)
    case_mask = mask("overdose_case").bitwiseAND(mask("analysis"))
    is_patient = bit_or(case_mask).over(Window.partitionBy("efamid", "enrolid")) != 0
    person_years = inputs.patient_household_years().withColumn("is_patient", is_patient)
    panel = inputs.analysis_panel(person_years.filter("is_patient"))
    cells = count_cells(
        panel, "efamid", "enrolid", OWN_EXPOSURE, HOUSEHOLD_EXPOSURE, "year"
    )
    terms = {name: main_terms()[name] for name in ("own", "household", "year")}
    fit = regression.fit_conditional_poisson(cells, "enrolid", terms)
    sample_sizes = cells.agg(
        count_distinct("enrolid").alias("n_people"),
        F.sum("n_overdose").alias("n_overdose"),
    )
    count_columns = {
        name: lit(n or 0).cast("long")
        for name, n in sample_sizes.first().asDict().items()
    }
    return build_coefficient_table(spark, terms, fit).withColumns(count_columns)


def exposure_propensity(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Compute each person-month's household exposure propensity score and balancing weight."""
    inputs = Inputs(spark, folder, config)
    panel = inputs.analysis_panel(materialize(_build_propensity_years(inputs)))
    model, _ = _fit_propensity(panel)
    comorbidity_index = weighted_index(RISK_FACTOR_WEIGHTS)
    weighted_panel = model.weigh(
        panel.withColumn("comorbidity_index", comorbidity_index)
    )
    return weighted_panel.select(
        "enrolid", "first_date", HOUSEHOLD_EXPOSURE, "propensity", "weight"
    )


def weighted_rate_ratio(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Estimate the household exposure rate ratio with inverse propensity weighting."""
    inputs = Inputs(spark, folder, config)
    model, cells = _fit_propensity(
        inputs.analysis_panel(_build_propensity_years(inputs))
    )
    return rates.compute_weighted_rates(model.weigh(cells), HOUSEHOLD_EXPOSURE)


def _build_poisson_table(cells: DataFrame, terms: Terms) -> DataFrame:
    return build_coefficient_table(cells.sparkSession, terms, fit_poisson(cells, terms))


def _count_household_cells(inputs: Inputs) -> DataFrame:
    """Aggregate person-time by household, exposure and demographics.

    A newly built panel is already partitioned by household, so this needs no shuffle.
    """
    panel = filter_known_demographics(inputs.analysis_panel())
    return rates.count_person_time(
        panel, "efamid", OWN_EXPOSURE, HOUSEHOLD_EXPOSURE, *DEMOGRAPHIC_COLUMNS
    )


def _build_dose_panel(inputs: Inputs) -> DataFrame:
    person_years = filter_known_demographics(inputs.analysis_years())
    return inputs.analysis_panel(inputs.with_doses(person_years))


def _build_propensity_years(inputs: Inputs) -> DataFrame:
    weights = {name: weight for name, weight in RISK_FACTOR_WEIGHTS.items() if weight}
    masks = map(
        mask, ("analysis", "overdose_case", OWN_EXPOSURE, HOUSEHOLD_EXPOSURE, *weights)
    )
    person_years = inputs.analysis_years(inputs.own_exposure(), inputs.history(weights))
    return (
        filter_known_demographics(person_years)
        .filter(mask("analysis") != 0)
        .select(
            "enrolid",
            *DEMOGRAPHIC_COLUMNS,
            "dependent",
            "first_bit",
            "fam_size_counts",
            *masks,
        )
    )


def _fit_propensity(panel: DataFrame) -> tuple[PropensityModel, DataFrame]:
    """Fit the household exposure propensity model and return it with its input cells."""
    comorbidity_index = weighted_index(RISK_FACTOR_WEIGHTS).alias("comorbidity_index")
    cells = count_cells(
        panel,
        HOUSEHOLD_EXPOSURE,
        OWN_EXPOSURE,
        *DEMOGRAPHIC_COLUMNS,
        "fam_size",
        "dependent",
        comorbidity_index,
    )
    terms = {
        "intercept": lit(1),
        **demographic_terms(),
        "log_fam_size": log("fam_size"),
        **{
            name: col(name) for name in ("dependent", OWN_EXPOSURE, "comorbidity_index")
        },
    }
    return fit_propensity(cells, HOUSEHOLD_EXPOSURE, terms), cells

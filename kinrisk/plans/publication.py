"""Jobs that run the whole way from the deliveries to the tables that a study reports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.operators.exposure import HOUSEHOLD_EXPOSURE
from kinrisk.operators.frames import union_by_name, union_sources
from kinrisk.operators.rates import crude_ratio, split_person_time
from kinrisk.plans import rates, responses
from kinrisk.plans.inputs import Inputs
from kinrisk.plans.study import CASE_TABLES, Study
from kinrisk.session import run_concurrently
from kinrisk.sources.catalog import Catalog, InputSource
from kinrisk.sources.scratch import materialize, resolve_output_folder
from kinrisk.sources.sqlite_shards import mirror_shards
from kinrisk.sources.stages import StageStore

# The reported rate tables, each with the SQL for the stratum and the category of a row.
RATE_TABLES = {
    rates.rate_table: ("'all'", "exposure"),
    rates.age_specific_rates: ("age_band", "exposure"),
    rates.fatality_rates: ("outcome", "exposure"),
    responses.dose_response_rates: ("own_band", "fam_band"),
    responses.dea_class_rates: ("scope", "dea_class"),
    responses.duration_response_rates: ("'all'", "duration"),
    responses.indication_rates: ("'all'", "indication"),
    responses.oversupply_rates: ("'all'", "supply_state"),
}


def study_from_databases(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
    databases: str | None = None,
) -> DataFrame:
    """Load the pharmacy databases, run the study on them, and account for each year's claims.

    ``databases`` is the folder of the SQLite files, by default ``databases`` in the input folder.
    """
    catalog = Catalog.of(folder)
    output = resolve_output_folder(spark, output)
    loaded = mirror_shards(
        spark, databases or f"{catalog.folder}/databases", f"{output}/rx_claims"
    )
    catalog = replace(catalog, loaded={**catalog.loaded, "rx_claims": loaded})
    study = Study(spark, catalog, output, config)
    strata = split_person_time(study.run(), HOUSEHOLD_EXPOSURE, "year")
    claims = {
        "n_claims": catalog.table(spark, "rx_claims"),
        "n_fills": study.fills(),
        "n_cohort_fills": study.cohort_claims(),
    }
    counts = (
        rows.groupBy("year").agg(count("*").alias(name))
        for name, rows in claims.items()
    )
    years = spark.range(config.first_year, config.last_year + 1).selectExpr(
        "int(id) AS year"
    )
    parts = union_by_name([years, *counts, strata])
    report = (
        parts.filter(col("year").between(config.first_year, config.last_year))
        .groupBy("year")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in parts.columns[1:]))
        .withColumn("irr", crude_ratio())
    )
    stages = StageStore(spark, catalog, output)
    return stages.checkpoint(
        "yearly_report", lambda: report, CASE_TABLES, asdict(config)
    )


def results_from_store(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
) -> DataFrame:
    """Save the fills and the analysis panel once, and write all rate tables from those as one.

    Once the fills are saved, the raw claims are neither read nor needed. The overdoses and the
    counts by housemates' prescriptions each serve several tables, and so are saved first too.
    """
    store = resolve_output_folder(spark, Catalog.of(folder).store or output)
    catalog = replace(Catalog.of(folder), store=store)

    def table(job: Callable[..., DataFrame], stratum: str, category: str) -> DataFrame:
        key = f"string({stratum}) AS stratum", f"string({category}) AS category"
        rows = job(spark, catalog, config)
        return materialize(
            rows.selectExpr(*key, "n_enroll", "n_overdose", "rate", "irr")
        )

    def results() -> DataFrame:
        Study(spark, catalog, store).fills()
        Inputs(spark, catalog, config).save_overdoses(store)
        Inputs(spark, catalog, config).save_panel(store)
        responses.save_level_counts(Inputs(spark, catalog, config), store)
        tables = run_concurrently(
            spark, *(partial(table, job, *key) for job, key in RATE_TABLES.items())
        )
        names = (job.__name__ for job in RATE_TABLES)
        return union_sources(dict(zip(names, tables, strict=True)), tag="analysis")

    used = (*CASE_TABLES, "deaths", "drug_dictionary")
    stages = StageStore(spark, catalog, output or store)
    return stages.checkpoint("results", results, used, asdict(config))

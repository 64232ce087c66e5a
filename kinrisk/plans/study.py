"""The study pipeline: aggregate raw claims into overdose and person-month counts per stratum."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import fields
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.operators import arms, claims, codes, enrollment, people
from kinrisk.plans.inputs import FILL_TABLES, OUTCOME_TABLES, Inputs
from kinrisk.session import run_concurrently
from kinrisk.sources.catalog import Catalog, InputSource
from kinrisk.sources.layouts import CLAIMS_BY_YEAR, CSV, PARQUET, Layout
from kinrisk.sources.stages import StageStore

_COHORT_TABLES = ("crosswalk", "enrollment_detail", "enrollees")
_BACKGROUND_TABLES = (*FILL_TABLES, *_COHORT_TABLES, "spells")
CASE_TABLES = (*_BACKGROUND_TABLES, *OUTCOME_TABLES)
_ALL_SETTINGS = tuple(field.name for field in fields(StudyConfig))

StageBuilder = Callable[["Study"], DataFrame]


class ArmsOverlapError(RuntimeError):
    """Raised when an enrollee appears in both study arms."""


def _stage(
    tables: Collection[str], settings: Collection[str] = (), layout: Layout = PARQUET
) -> Callable[[StageBuilder], Callable[..., DataFrame]]:
    """Mark a :class:`Study` method as a stage that depends on the given input tables and settings.

    Callers can pass a cheaper fallback builder as ``unless_saved``. It is used when the stage has
    no checkpoint and is not configured to write one.
    """

    def decorator(builder: StageBuilder) -> Callable[..., DataFrame]:
        @wraps(builder)
        def wrapper(study: Study, unless_saved: StageBuilder = builder) -> DataFrame:
            checkpoint_df = study._saved(builder, tables, settings, layout)
            return unless_saved(study) if checkpoint_df is None else checkpoint_df

        return wrapper

    return decorator


class Study:
    """The study's pipeline stages, each built on first use from its upstream stages.

    An existing checkpoint is reused if it was written from the same input files and settings,
    so an interrupted run resumes where it left off.

    Args:
        spark: The Spark session.
        folder: The directory containing the input tables.
        output: The output directory, with one subdirectory per stage.
        config: The study configuration.
        save: The stages to checkpoint if missing; the others stay lazy. Defaults to all stages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: InputSource,
        output: str | None = None,
        config: StudyConfig = DEFAULT_STUDY_CONFIG,
        save: Collection[str] | None = None,
    ) -> None:
        self._inputs = Inputs(spark, folder, config)
        self._stages = StageStore(spark, folder, output)
        self._config = config
        self._save = save
        self._found: dict[str, DataFrame | None] = {}
        if Catalog.of(folder).fills:
            self._found["fills"] = self._inputs.opioid_fills

    @_stage(["dx_vocabulary"], layout=CSV)
    def outcome_code_set(self) -> DataFrame:
        """Return the overdose diagnosis codes, stored as CSV."""
        return self._inputs.overdose_codes()

    @_stage(FILL_TABLES, layout=CLAIMS_BY_YEAR)
    def fills(self) -> DataFrame:
        """Return all opioid fills, partitioned by year on write."""
        return self._inputs.opioid_fills

    @_stage(["drug_dictionary", "opioid_code_lists"])
    def fill_dictionary(self) -> DataFrame:
        """Return the drug dictionary filtered to the listed opioids."""
        dictionary_df = self._inputs.table("drug_dictionary")
        return codes.subset_dictionary(dictionary_df, self._inputs.opioid_codes)

    @_stage(_COHORT_TABLES, ["spell_gap_days"])
    def cohort_enrollment(self) -> DataFrame:
        """Return the case cohort's enrollment spells."""
        input_dfs = map(
            self._inputs.table, ("enrollment_detail", "enrollees", "crosswalk")
        )
        return enrollment.cohort_enrollment(
            *input_dfs, gap_days=self._config.spell_gap_days
        )

    @_stage([*FILL_TABLES, *_COHORT_TABLES])
    def cohort_claims(self) -> DataFrame:
        """Return the case cohort's opioid fills."""
        return claims.cohort_claims(self.fills(), self.cohort_enrollment())

    @_stage([*_COHORT_TABLES, "spells"])
    def background_spells(self) -> DataFrame:
        """Return the enrollment spells of enrollees outside the case cohort."""
        return people.exclude_cohort(
            self._inputs.table("spells"), self.cohort_enrollment()
        )

    @_stage([*_COHORT_TABLES, "spells"])
    def case_people(self) -> DataFrame:
        """Return cohort members with demographics, for jobs that aggregate them repeatedly."""
        return arms.case_people(self.cohort_enrollment(), self._inputs.table("spells"))

    def background_panel(self) -> DataFrame:
        """Return person-months outside the case cohort. Too large to be worth checkpointing."""
        return arms.background_panel(
            self.background_spells(), self.fills(), self._config
        )

    @_stage(_BACKGROUND_TABLES, _ALL_SETTINGS)
    def background_counts(self) -> DataFrame:
        """Count monthly enrollees outside the case cohort per stratum."""
        return arms.count_denominators(self.background_panel())

    @_stage(CASE_TABLES, _ALL_SETTINGS)
    def case_years(self) -> DataFrame:
        """Return the case arm's panel in compact form, before demographics are joined."""
        overdoses_df = self._inputs.stored_overdoses(self.outcome_code_set())
        fills_df = self.cohort_claims(unless_saved=Study.fills)
        return arms.case_years(
            self.cohort_enrollment(), fills_df, overdoses_df, self._config
        )

    @_stage(CASE_TABLES, _ALL_SETTINGS)
    def case_panel(self) -> DataFrame:
        """Return the case arm's person-months at risk."""
        spells_df = self._inputs.table("spells")
        return arms.case_panel(
            self.case_years(), self.cohort_enrollment(), spells_df, self._config
        )

    @_stage(CASE_TABLES, _ALL_SETTINGS)
    def case_counts(self) -> DataFrame:
        """Count the case arm's overdoses and person-months per stratum."""
        return arms.count_outcomes(self.case_panel())

    @_stage(CASE_TABLES, _ALL_SETTINGS)
    def pooled_counts(self) -> DataFrame:
        """Verify that the arms are disjoint, then pool their overdose and person-month counts."""
        self.verify_disjoint_arms()
        return arms.pool_arms(self.background_counts(), self.case_counts())

    def run(self) -> DataFrame:
        """Validate inputs and build :meth:`pooled_counts`, running independent stages concurrently."""
        spark = self._inputs.spark
        required_tables = {*CASE_TABLES, "drug_dictionary"}
        catalog = Catalog.of(self._inputs.folder)
        if catalog.fills or self._stages.find("fills", FILL_TABLES) is not None:
            required_tables.remove("rx_claims")
        catalog.check(spark, sorted(required_tables))
        initial_stages = (
            self.outcome_code_set,
            self.fill_dictionary,
            self.fills,
            self.cohort_enrollment,
        )
        run_concurrently(spark, *initial_stages)
        run_concurrently(spark, self.background_counts, self.case_counts)
        return self.pooled_counts()

    def verify_disjoint_arms(self) -> None:
        """Raise :class:`ArmsOverlapError` if an enrollee appears in the checkpoints of both arms.

        The checkpoints may come from different runs, so the stored data is compared rather than
        the logic that builds it.
        """
        background_df = people.get_cohort_members(self.background_spells())
        overlap_count = background_df.join(
            people.get_cohort_members(self.case_years()), "enrolid"
        ).count()
        if overlap_count:
            raise ArmsOverlapError(f"{overlap_count} people are in both study arms")

    def _saved(
        self,
        builder: StageBuilder,
        tables: Collection[str],
        settings: Collection[str],
        layout: Layout,
    ) -> DataFrame | None:
        stage_name = builder.__name__
        config_values = {key: getattr(self._config, key) for key in settings}
        if stage_name in self._found:
            return self._found[stage_name]
        if self._save is None or stage_name in self._save:
            stage_df = self._stages.checkpoint(
                stage_name, lambda: builder(self), tables, config_values, layout
            )
        else:
            stage_df = self._stages.find(stage_name, tables, config_values, layout)
        self._found[stage_name] = stage_df
        return stage_df


def study_run(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
) -> DataFrame:
    """Validate inputs, run or resume every stage, and pool the counts of both arms by stratum."""
    return Study(spark, folder, output, config).run()


def outcome_code_set(
    spark: SparkSession, folder: InputSource, output: str | None = None
) -> DataFrame:
    """Build the opioid overdose diagnosis codes for both ICD versions and write them as CSV."""
    return Study(spark, folder, output).outcome_code_set()


def extract_fills(
    spark: SparkSession, folder: InputSource, output: str | None = None
) -> DataFrame:
    """Write all claims for listed opioids, partitioned by year, and their drug dictionary rows."""
    study = Study(spark, folder, output)
    fills_df, _ = run_concurrently(spark, study.fills, study.fill_dictionary)
    return fills_df


def cohort_enrollment(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
) -> DataFrame:
    """Collapse the case cohort's monthly records into spells, with demographics and household."""
    return Study(spark, folder, output, config).cohort_enrollment()


def cohort_claims(
    spark: SparkSession, folder: InputSource, output: str | None = None
) -> DataFrame:
    """Write the opioid fills across all years for every enrollee with a cohort spell."""
    return Study(
        spark, folder, output, save=["cohort_enrollment", "cohort_claims"]
    ).cohort_claims()


def background_counts(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
) -> DataFrame:
    """Count monthly enrollees outside the cohort by household size, demographics and exposure."""
    # A later run on the same output needs background_spells to identify the enrollees counted.
    stages_to_save = [
        "cohort_enrollment",
        "background_counts",
        *(["background_spells"] if output else []),
    ]
    return Study(spark, folder, output, config, stages_to_save).background_counts()


def case_panel(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
) -> DataFrame:
    """Build the case cohort's person-months at risk, with incident overdoses and exposure."""
    stages_to_save = ["cohort_enrollment", "case_years", "case_panel"]
    return Study(spark, folder, output, config, stages_to_save).case_panel()


def case_counts(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
) -> DataFrame:
    """Count the case cohort's overdoses and person-months per month and stratum."""
    return Study(
        spark, folder, output, config, ["cohort_enrollment", "case_counts"]
    ).case_counts()


def arm_panels(
    spark: SparkSession, folder: InputSource, config: StudyConfig
) -> DataFrame:
    """Return both arms' person-months, for aggregating by any grouping without the full strata."""
    study = Study(spark, folder, config=config, save=["cohort_enrollment"])
    return arms.union_panels(study.background_panel(), study.case_panel())


def arm_strata(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Count overdoses and person-months per study arm and stratum."""
    return arms.count_outcomes(arm_panels(spark, folder, config), "arm")


def corrected_study_counts(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Recount both arms without the five counting rules that bias them, as a sensitivity analysis."""
    return arm_strata(spark, folder, config.corrected())

"""Access to a folder's input tables and the derived DataFrames shared by most jobs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinrisk import conditions
from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.operators import (
    covariates,
    dose,
    enrollment,
    events,
    exposure,
    panel,
    supply,
)
from kinrisk.operators.codes import Condition, build_code_set, filter_by_codes
from kinrisk.operators.fill_store import FillStore
from kinrisk.operators.frames import join_lookup, union_by_name, union_sources
from kinrisk.operators.households import HOUSEHOLD_YEAR_KEYS, restrict_to_households
from kinrisk.operators.person_years import mask, explode_person_months
from kinrisk.sources.catalog import Catalog, InputSource
from kinrisk.sources.layouts import PARQUET, Layout, bucketed_layout
from kinrisk.sources.scratch import materialize
from kinrisk.sources.stages import StageStore
from kinrisk.sources.tables import InputError

FILL_TABLES = ("rx_claims", "opioid_code_lists")
OUTCOME_TABLES = ("crosswalk", "inpatient_visits", "outpatient_visits", "dx_vocabulary")
PANEL_TABLES = (*FILL_TABLES, *OUTCOME_TABLES, "spells")

# Bucket the panel by household and year, the join keys for doses and additional flags.
PANEL_LAYOUT = bucketed_layout(*HOUSEHOLD_YEAR_KEYS)


@dataclass(frozen=True)
class Inputs:
    """Lazy DataFrames built from the tables in ``folder`` using ``config``.

    If ``folder`` is a catalog with a store, checkpoints such as the fills and the analysis panel
    are reused instead of being recomputed.
    """

    spark: SparkSession
    folder: InputSource
    config: StudyConfig = DEFAULT_STUDY_CONFIG

    def table(self, name: str) -> DataFrame:
        """Load an input table by name."""
        return Catalog.of(self.folder).table(self.spark, name)

    @cached_property
    def opioid_codes(self) -> DataFrame:
        """NDC codes from all opioid code lists, including duplicates."""
        return self.table("opioid_code_lists").select("ndcnum")

    @cached_property
    def opioid_fills(self) -> DataFrame:
        """Pharmacy claims whose NDC code appears in an opioid code list."""
        if fills_path := Catalog.of(self.folder).fills:
            store = FillStore(self.spark, fills_path, self.opioid_codes)
            if not store.n_deliveries():
                raise InputError(f"no fills have been stored in {fills_path}")
            return store.read()
        if (checkpoint_df := self._saved("fills", FILL_TABLES)) is not None:
            return checkpoint_df
        return filter_by_codes(self.table("rx_claims"), "ndcnum", self.opioid_codes)

    def dosed_fills(self) -> DataFrame:
        """Return opioid fills with unit potency, units dispensed and total MME."""
        return dose.with_unit_potency(self.opioid_fills, self.table("drug_dictionary"))

    def with_indication(self, fill_days: DataFrame) -> DataFrame:
        """Add the most likely indication to each fill day, based on prior diagnoses."""
        groups = conditions.INDICATIONS
        diagnoses = covariates.filter_diagnoses_by_group(
            self.encounters, self.vocabulary, groups
        )
        return supply.classify_indication(
            fill_days, diagnoses, self.table("crosswalk"), groups
        )

    @cached_property
    def vocabulary(self) -> DataFrame:
        """Diagnosis code vocabulary covering both ICD versions."""
        return self.table("dx_vocabulary")

    @cached_property
    def encounters(self) -> DataFrame:
        """Diagnoses and their dates from inpatient and outpatient visits."""
        return events.unify_encounters(
            *map(self.table, ("inpatient_visits", "outpatient_visits"))
        )

    @cached_property
    def outcome_encounters(self) -> DataFrame:
        """Encounters filtered to the care settings configured for outcomes."""
        return events.filter_by_care_setting(self.encounters, self.config.care_settings)

    def overdose_codes(self) -> DataFrame:
        """Return the diagnosis code set for opioid overdose."""
        return build_code_set(self.vocabulary, conditions.OPIOID_OVERDOSE)

    def overdose_encounters(self, codes: DataFrame | None = None) -> DataFrame:
        """Return encounters matching ``codes``, which defaults to the overdose code set."""
        codes = self.overdose_codes() if codes is None else codes
        return filter_by_codes(self.outcome_encounters, "dx", codes.select("code"))

    def overdoses(self, codes: DataFrame | None = None) -> DataFrame:
        """Deduplicate :meth:`overdose_encounters` into events and add the gaps between them."""
        deduplicated = events.deduplicate_events(
            self.overdose_encounters(codes), self.table("crosswalk")
        )
        return events.event_gaps(deduplicated)

    def save_overdoses(self, output: str | None) -> DataFrame:
        """Checkpoint :meth:`overdoses` for jobs that use ``output`` as their store."""
        stage_store = StageStore(self.spark, self.folder, output)
        settings = self._event_settings
        return stage_store.checkpoint(
            "overdose_events", self.overdoses, OUTCOME_TABLES, settings
        )

    def stored_overdoses(self, codes: DataFrame | None = None) -> DataFrame:
        """Load checkpointed overdose events, falling back to computing :meth:`overdoses`.

        If given, ``codes`` must be equivalent to :meth:`overdose_codes`, e.g. a published copy.
        """
        checkpoint_df = self._saved(
            "overdose_events", OUTCOME_TABLES, self._event_settings
        )
        return self.overdoses(codes) if checkpoint_df is None else checkpoint_df

    def first_overdoses(self) -> DataFrame:
        """Return the date of each person's first overdose."""
        return events.get_first_events(
            self.overdose_encounters(), self.table("crosswalk")
        )

    def events_by_definition(self, definitions: Mapping[str, Condition]) -> DataFrame:
        """Return events and their gaps for each ``definition``, scanning the visits once."""
        code_sets = {
            name: build_code_set(self.vocabulary, condition)
            for name, condition in definitions.items()
        }
        codes = union_sources(code_sets, "definition").selectExpr(
            "definition", "code AS dx"
        )
        matched = join_lookup(self.outcome_encounters, codes, ["dx"])
        deduplicated = events.deduplicate_events(
            matched, self.table("crosswalk"), by=["definition"]
        )
        return events.event_gaps(deduplicated, by=["definition"])

    def with_incident(self, events_df: DataFrame) -> DataFrame:
        """Add the ``incident`` flag using the same washout rule as the study arms."""
        is_incident = events.is_incident(
            self.config.washout_days, self.config.zero_gap_is_incident
        )
        return events_df.withColumn("incident", is_incident)

    def overdose_deaths(self) -> DataFrame:
        """Return each person's earliest death record for pharmaceutical opioid poisoning."""
        return events.get_qualifying_deaths(
            self.table("deaths"), conditions.POISONING_CAUSES, conditions.OPIOID_CAUSES
        )

    def coverage(self) -> DataFrame:
        """Build enrollment masks for the full population."""
        return enrollment.build_coverage_masks(
            self.table("spells"), self.config.calendar
        )

    def own_exposure(self) -> DataFrame:
        """Build masks of months with a person's own opioid fill in the lookback window."""
        return exposure.own_exposure(
            self.opioid_fills, self.config.calendar, self.config.lookback_days
        )

    def new_event_masks(
        self, events_df: DataFrame, by: tuple[str, ...] = (), keep: tuple[str, ...] = ()
    ) -> DataFrame:
        """Build outcome masks, counting only first or post-washout events as cases."""
        is_incident = events.is_incident(
            self.config.washout_days, zero_gap_is_incident=False
        )
        cases = events.with_monthly_cases(
            events_df.withColumn("incident", is_incident), by
        )
        return events.build_outcome_masks(
            cases, self.config.calendar, self.config.exclusion_days, by + keep
        )

    def history(
        self,
        weights: Mapping[str, int] = conditions.RISK_FACTOR_WEIGHTS,
        history_days: int = 365,
    ) -> DataFrame:
        """Build masks for risk factors diagnosed in the ``history_days`` before each month."""
        diagnoses = covariates.filter_diagnoses_by_group(
            self.encounters, self.vocabulary, weights
        )
        return covariates.build_history_masks(
            diagnoses,
            self.table("crosswalk"),
            self.config.calendar,
            weights,
            history_days,
        )

    def comedication(
        self,
        with_opioids: bool = False,
        classes: Collection[str] = conditions.COMEDICATIONS,
    ) -> DataFrame:
        """Build drug class masks, optionally including own opioid exposure in the same scan."""
        drugs = self.table("drug_dictionary")
        if with_opioids:
            opioids = self.opioid_codes.withColumn(
                "thercls", lit(exposure.OWN_EXPOSURE)
            )
            drugs = union_by_name([drugs, opioids])
            classes = (*classes, exposure.OWN_EXPOSURE)
        calendar = self.config.calendar
        lookback_days = self.config.lookback_days
        return covariates.build_drug_class_masks(
            self.table("rx_claims"), drugs, calendar, classes, lookback_days
        )

    def with_doses(self, person_years: DataFrame) -> DataFrame:
        """Add own and household exposure and monthly doses to each person-year."""
        calendar = self.config.calendar
        lookback_days = self.config.lookback_days
        return dose.household_dose(
            person_years, self.dosed_fills(), calendar, lookback_days
        )

    def analysis_years(
        self,
        *masks: DataFrame,
        outcomes: DataFrame | None = None,
        housemate_flags: Mapping[str, str] | None = None,
        with_area: bool = False,
    ) -> DataFrame:
        """Build the analysis panel's person-years, marking eligible months in ``analysis_months``.

        Args:
            masks: Exposure and covariate mask tables required by the analysis.
            outcomes: Outcome masks to use instead of the default incident overdose masks.
            housemate_flags: Additional flags to derive from housemates' flags.
            with_area: Whether to include the monthly ``msa``.
        """
        if outcomes is None:
            if not with_area and self._saved_panel is not None:
                return panel.extend_household_years(
                    self._saved_panel, masks, housemate_flags
                )
            outcomes = self.new_event_masks(self.overdoses())
        mask_tables = [self.coverage(), *masks, outcomes]
        person_years = panel.build_household_years(
            mask_tables, housemate_flags, with_area=with_area
        )
        return person_years.withColumn("analysis_months", panel.analysis_months())

    def patient_household_years(self) -> DataFrame:
        """Return :meth:`analysis_years` with opioid exposure for households with an overdose.

        Few households qualify, so spells and fills are filtered before the first shuffle.
        """
        if self._saved_panel is not None:
            cases = self._saved_panel.filter(mask("overdose_case") != 0).select(
                "enrolid"
            )
            return restrict_to_households(self._saved_panel, materialize(cases))
        overdoses = materialize(self.overdoses())
        masks = restrict_to_households(
            union_by_name([self.coverage(), self.own_exposure()]), overdoses
        )
        person_years = panel.build_household_years(
            [masks, self.new_event_masks(overdoses)]
        )
        return person_years.withColumn("analysis_months", panel.analysis_months())

    def dated_years(self) -> DataFrame:
        """Return :meth:`analysis_years` with opioid exposure and the day of each case."""
        if self._saved_panel is not None:
            return self._saved_panel
        case_masks = self.new_event_masks(self.stored_overdoses(), keep=("admdate",))
        return self.analysis_years(
            self.own_exposure(), outcomes=events.with_case_days(case_masks)
        )

    def save_panel(self, output: str | None) -> DataFrame:
        """Checkpoint :meth:`dated_years` for jobs that use ``output`` as their store."""
        stage_store = StageStore(self.spark, self.folder, output)
        settings = asdict(self.config)
        build = self.dated_years
        return stage_store.checkpoint(
            "analysis_years", build, PANEL_TABLES, settings, PANEL_LAYOUT
        )

    def save_counts(
        self, name: str, build: Callable[[], DataFrame], output: str | None
    ) -> None:
        """Checkpoint aggregated panel counts for jobs that use ``output`` as their store."""
        stage_store = StageStore(self.spark, self.folder, output)
        stage_store.checkpoint(name, build, PANEL_TABLES, asdict(self.config))

    def saved_counts(self, name: str) -> DataFrame | None:
        """Load a :meth:`save_counts` checkpoint if its inputs and settings match, else None."""
        return self._saved(name, PANEL_TABLES, asdict(self.config))

    def analysis_panel(self, person_years: DataFrame | None = None) -> DataFrame:
        """Return at-risk person-months in households of two or more.

        ``person_years`` defaults to :meth:`analysis_years` with opioid exposure.
        """
        if person_years is None:
            person_years = self.analysis_years(self.own_exposure())
        return explode_person_months(person_years, within="analysis")

    @property
    def _event_settings(self) -> dict[str, str]:
        return {"care_settings": self.config.care_settings}

    @cached_property
    def _saved_panel(self) -> DataFrame | None:
        return self._saved(
            "analysis_years", PANEL_TABLES, asdict(self.config), PANEL_LAYOUT
        )

    def _saved(
        self,
        stage: str,
        tables: Collection[str],
        settings: Mapping | None = None,
        layout: Layout = PARQUET,
    ) -> DataFrame | None:
        store_path = Catalog.of(self.folder).store
        if not store_path:
            return None
        return StageStore(self.spark, self.folder, store_path).find(
            stage, tables, settings, layout
        )


def filter_known_demographics(df: DataFrame) -> DataFrame:
    """Return rows with non-null age and sex."""
    return df.filter(col("age").isNotNull() & col("sex").isNotNull())

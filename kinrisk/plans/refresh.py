"""Incremental refresh of the study's strata as pharmacy claims arrive or are corrected."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict
from datetime import date, timedelta
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.operators import arms
from kinrisk.operators.exposure import HOUSEHOLD_EXPOSURE, OWN_EXPOSURE
from kinrisk.operators.fill_store import FillStore
from kinrisk.operators.frames import union_by_name
from kinrisk.operators.rates import pool_person_time
from kinrisk.plans.inputs import OUTCOME_TABLES, Inputs
from kinrisk.plans.study import CASE_TABLES, Study
from kinrisk.session import run_concurrently
from kinrisk.sources import files
from kinrisk.sources.catalog import Catalog, InputSource
from kinrisk.sources.delivery_table import DeliveryTable, partition_by_year
from kinrisk.sources.ledger import Shard
from kinrisk.sources.scratch import resolve_output_folder, scratch_scope
from kinrisk.sources.stages import StageStore
from kinrisk.sources.tables import SCHEMAS, InputError

_MONTH_EXPOSURE_COLUMNS = ("year", "month", OWN_EXPOSURE, HOUSEHOLD_EXPOSURE)
_COUNT_FIELDS = ("n_overdose long", "n_enroll long")
_STRATA_SCHEMA = ", ".join(
    [*(f"{name} int" for name in arms.STRATUM_COLUMNS), *_COUNT_FIELDS]
)
_TOTALS_SCHEMA = ", ".join(
    [*(f"{name} int" for name in _MONTH_EXPOSURE_COLUMNS), *_COUNT_FIELDS]
)


class IncrementalStudy:
    """Maintains a fill store and the pooled strata of both study arms derived from it.

    An update has two atomic steps. Fills are first added to or removed from ``fills``; then
    :meth:`revise` recomputes the years in which they can affect month-start exposure. The strata
    record how many of the store's deliveries they reflect, so an interruption during or between
    the steps leaves the previous strata readable, and the next revision catches up.

    Totals by month and exposure are written after the strata, for the recomputed years only,
    so updates never read the strata of other years.

    Spells, cohort members and overdose events do not depend on claims and are checkpointed once.
    If the settings or another input table change, new strata are computed from the fill store.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: InputSource,
        output: str,
        config: StudyConfig = DEFAULT_STUDY_CONFIG,
    ) -> None:
        self._inputs = Inputs(spark, folder, config)
        self._config = config
        self._study = Study(spark, folder, output, config)
        self._stages = StageStore(spark, folder, output)
        self.fills = FillStore(spark, f"{output}/fill_store", self._inputs.opioid_codes)

        static_tables = sorted(set(CASE_TABLES) - {"rx_claims"})
        fingerprint = [
            asdict(config),
            *(Catalog.of(folder).signature(spark, name) for name in static_tables),
        ]
        strata_path = f"{output}/strata/{files.digest(fingerprint)}"
        self._strata = DeliveryTable(
            spark, strata_path, _STRATA_SCHEMA, partition_by_year("year")
        )
        self._totals = DeliveryTable(
            spark, f"{strata_path}/totals", _TOTALS_SCHEMA, partition_by_year("year")
        )

    def prepare(self) -> list[DataFrame]:
        """Checkpoint the tables that do not depend on claims. Safe to run while ingesting fills."""
        spark, study = self._inputs.spark, self._study
        initial_dfs = run_concurrently(spark, study.cohort_enrollment, self._events)
        return [
            *initial_dfs,
            *run_concurrently(spark, study.background_spells, study.case_people),
        ]

    def revise(self) -> list[int]:
        """Sync the strata with the fill store and return the recomputed years."""
        totals_were_current = self._totals_are_current()
        years = self._revise_strata()
        if not self._totals_are_current():
            self._revise_totals(
                set(years) if totals_were_current else self._study_years()
            )
        return years

    def strata(self) -> DataFrame:
        """Return the latest revision's strata, which match ``study_run`` on the same claims."""
        return self._strata.read()

    def monthly_counts(self) -> DataFrame:
        """Return :meth:`strata` totals by month and exposure, with the underlying fill count."""
        revisions = self._strata.deliveries()
        group_cols = _MONTH_EXPOSURE_COLUMNS
        n_fills = lit(revisions[-1]["n_fills"] if revisions else 0).cast("long")
        totals_are_current = self._totals_are_current()
        counts = (
            self._totals.read()
            if totals_are_current
            else pool_person_time(self.strata(), *group_cols)
        )
        return counts.select(
            *group_cols, "n_overdose", "n_enroll", n_fills.alias("n_stored_fills")
        )

    def revisions(self) -> DataFrame:
        """Return the count deltas by ``revision`` (starting at 1), month and exposure.

        Unchanged counts are omitted. Summing the deltas up to a revision gives
        :meth:`monthly_counts` as of that revision.
        """
        changes = self._strata.changes().withColumnRenamed("version", "revision")
        deltas = changes.groupBy("revision", *_MONTH_EXPOSURE_COLUMNS).agg(
            F.sum(col("change") * col("n_overdose")).alias("overdose_change"),
            F.sum(col("change") * col("n_enroll")).alias("enroll_change"),
        )
        return deltas.filter("overdose_change != 0 OR enroll_change != 0")

    def _revise_strata(self) -> list[int]:
        revisions = self._strata.deliveries()
        years = self._study_years()
        store_state = {
            "n_deliveries": self.fills.n_deliveries(),
            "n_fills": self.fills.n_fills(),
        }
        if revisions and revisions[-1] == store_state:
            return []
        if revisions:
            periods = self.fills.periods_filled(
                since_delivery=revisions[-1]["n_deliveries"]
            )
            years &= get_affected_years(periods, self._config.lookback_days)
        if not years:
            self._strata.record([store_state])
            return []
        with scratch_scope():
            self._strata.commit([store_state], self._count(years), replaces=years)
        return sorted(years)

    def _revise_totals(self, years: set[int]) -> None:
        latest_revision = self._strata.deliveries()[-1:]
        if years:
            totals = pool_person_time(
                self._strata.read(years), *_MONTH_EXPOSURE_COLUMNS
            )
            self._totals.commit(
                latest_revision, totals, replaces=years, rebalance=False
            )
        else:
            self._totals.record(latest_revision)

    def _totals_are_current(self) -> bool:
        """Check that the totals match the strata; a failure between the writes leaves them stale."""
        return self._totals.deliveries()[-1:] == self._strata.deliveries()[-1:]

    def _study_years(self) -> set[int]:
        return set(range(self._config.first_year, self._config.last_year + 1))

    def _count(self, years: set[int]) -> DataFrame:
        (cohort, events, background_spells, case_people), panels = self.prepare(), []
        for first_year, last_year in _consecutive_year_ranges(years):
            config = self._config.for_years(first_year, last_year)
            lookback_start = date(first_year, 1, 1) - timedelta(config.lookback_days)
            fills = self.fills.read(
                filled_between=(lookback_start, date(last_year, 12, 1))
            )
            case_years = arms.case_years(cohort, fills, events, config)
            case_arm = arms.case_months(case_years, case_people, config)
            background_arm = arms.background_panel(background_spells, fills, config)
            panels.append(arms.union_panels(background_arm, case_arm))
        return arms.count_outcomes(union_by_name(panels))

    def _events(self) -> DataFrame:
        build = self._inputs.overdoses
        settings = {"care_settings": self._config.care_settings}
        return self._stages.checkpoint(
            "overdose_events", build, OUTCOME_TABLES, settings
        )


def refresh_study_counts(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
    landing: str | None = None,
    databases: str | None = None,
) -> DataFrame:
    """Ingest new claims into the fill store and recompute the affected years.

    Claims are read from the SQLite files in ``databases`` if given, otherwise recursively from the
    Parquet files under ``<landing>/rx_claims``, or from the input table if neither is set. Returns
    overdose and person-month counts by month and exposure.
    """
    study = IncrementalStudy(
        spark, folder, resolve_output_folder(spark, output), config
    )
    if databases:
        ingest_claims = partial(study.fills.add_databases, databases)
    elif landing:
        ingest_claims = partial(
            study.fills.add_files,
            _read_claims_recursively(spark, f"{landing}/rx_claims"),
        )
    else:
        ingest_claims = partial(
            study.fills.add_files, Inputs(spark, folder).table("rx_claims")
        )
    run_concurrently(spark, ingest_claims, study.prepare)
    study.revise()
    return study.monthly_counts()


def correct_study_counts(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
    corrections: str | None = None,
    databases: str | None = None,
    withdraw: Sequence[Shard] = (),
) -> DataFrame:
    """Replace or withdraw claims by year and source, and recompute the affected counts.

    ``output`` and the result schema are the same as for :func:`refresh_study_counts`. Each (year,
    source) shard in the Parquet files under ``corrections``, or the SQLite files in ``databases``,
    replaces the stored shard. Shards in ``withdraw``, such as ``[[2019, "mdcr"]]``, are removed.
    Only years that can be affected by fills that actually changed are recomputed.
    """
    withdrawn_shards = {(int(year), source) for year, source in withdraw}
    study = _open_refreshed_study(spark, folder, output, config)
    if corrections:
        study.fills.correct_from_files(_read_claims_recursively(spark, corrections))
    if databases:
        study.fills.correct_from_databases(databases)
    # Apply withdrawals last, because a restart reapplies them but skips the corrections.
    if withdrawn_shards:
        study.fills.withdraw(withdrawn_shards)
    study.revise()
    return study.monthly_counts()


def study_revisions(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Report how each refresh or correction reclassified overdoses and person-months by exposure.

    Use this to explain why a published figure has changed. It reads only the strata in the
    catalog's ``store``, which is the output of :func:`refresh_study_counts`.
    """
    return _open_refreshed_study(
        spark, folder, Catalog.of(folder).store, config
    ).revisions()


def get_affected_years(
    periods: Iterable[tuple[date, date]], lookback_days: int
) -> set[int]:
    """Return the years with a month starting 0 to ``lookback_days`` days after any day in a period."""
    years = set()
    for start_date, end_date in periods:
        first_year = (
            start_date.year
            if start_date <= date(start_date.year, 12, 1)
            else start_date.year + 1
        )
        exposure_end = date.fromordinal(
            min(end_date.toordinal() + lookback_days, date.max.toordinal())
        )
        years.update(range(first_year, exposure_end.year + 1))
    return years


def _open_refreshed_study(
    spark: SparkSession, folder: InputSource, output: str | None, config: StudyConfig
) -> IncrementalStudy:
    if not output or not files.exists(spark, f"{output}/strata"):
        raise InputError(f"there is no output of refresh_study_counts at {output}")
    return IncrementalStudy(spark, folder, output, config)


def _read_claims_recursively(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS["rx_claims"]).option("recursiveFileLookup", True)
    return reader.parquet(folder)


def _consecutive_year_ranges(years: Iterable[int]) -> Iterator[tuple[int, int]]:
    """Yield the first and last year of each range of consecutive years."""
    for _, group in groupby(enumerate(sorted(years)), lambda pair: pair[1] - pair[0]):
        consecutive_years = [year for _, year in group]
        yield consecutive_years[0], consecutive_years[-1]

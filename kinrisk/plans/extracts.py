"""Jobs that load the opioid fill store from the databases, audit it, and query it by drug."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.operators.codes import collect_codes
from kinrisk.operators.fill_store import FillStore, summarize_shards
from kinrisk.operators.frames import join_lookup
from kinrisk.operators.tracing import find_exposed_people
from kinrisk.plans.inputs import FILL_TABLES, Inputs
from kinrisk.plans.study import Study
from kinrisk.sources.catalog import Catalog, InputSource
from kinrisk.sources.layouts import look_up_drugs
from kinrisk.sources.scratch import resolve_output_folder
from kinrisk.sources.stages import StageStore
from kinrisk.sources.tables import InputError

# Claim sources: commercial plans (ccae) and retiree plans (mdcr).
SOURCES = ("ccae", "mdcr")


def extract_from_databases(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    config: StudyConfig = DEFAULT_STUDY_CONFIG,
    databases: str | None = None,
) -> DataFrame:
    """Pull only the listed drugs out of the yearly databases; account for each year and source.

    ``databases`` is the folder of the SQLite files, by default ``databases`` in the input folder.
    The fills go to ``<output>/fill_store``, beside the dictionary rows of their drugs. A later run
    adds only the fills that are new. Other jobs read the store as the ``fills`` of their catalog.
    """
    catalog = Catalog.of(folder)
    output = resolve_output_folder(spark, output)
    catalog = replace(catalog, fills=f"{output}/fill_store")
    store = FillStore(spark, catalog.fills, Inputs(spark, folder).opioid_codes)
    store.add_databases(databases or f"{catalog.folder}/databases")
    Study(spark, folder, output).fill_dictionary()

    def build_shard_summary() -> DataFrame:
        years = range(config.first_year, config.last_year + 1)
        return summarize_shards(store.read(), years, SOURCES)

    stages = StageStore(spark, catalog, output)
    settings = asdict(config.calendar)
    return stages.checkpoint(
        "shard_account", build_shard_summary, ["rx_claims"], settings
    )


def audit_fill_store(
    spark: SparkSession, folder: InputSource, config: StudyConfig = DEFAULT_STUDY_CONFIG
) -> DataFrame:
    """Report the shards missing from the fill store and reconcile the rest against its ledger.

    A missing shard misclassifies exposed people as unexposed, so run this before publishing results.
    The store is the catalog's ``fills``, falling back to the one in its ``store``. No claims are read.

    Per year and source, ``status`` is ``missing``, ``loaded``, ``corrected``, ``withdrawn`` or
    ``damaged``; a correction repairs a damaged shard. ``n_listed`` is the expected fill count,
    ``n_stored`` is the actual count, and ``n_sent_again`` counts the fills skipped as duplicates
    of earlier deliveries.
    """
    catalog = Catalog.of(folder)
    store_path = catalog.fills or f"{catalog.store or catalog.folder}/fill_store"
    store = FillStore(spark, store_path, Inputs(spark, folder).opioid_codes)
    if not store.n_deliveries():
        raise InputError(f"no fills have been stored in {store_path}")
    expected_shards = product(range(config.first_year, config.last_year + 1), SOURCES)
    return store.audit(expected_shards).sort("year", "source")


def trace_drug_exposure(
    spark: SparkSession,
    folder: InputSource,
    output: str | None = None,
    codes: Sequence[str] | None = None,
    dose_unit: str = "patch",
) -> DataFrame:
    """List everyone enrolled in a household when a selected drug was dispensed to any member.

    ``codes`` selects the drugs and defaults to all dictionary entries with the given ``dose_unit``.
    The first lookup saves the fills unless they are already stored. Later lookups do not need the
    claims and read only the parts of the store that contain the selected drugs.
    """
    inputs, output = Inputs(spark, folder), resolve_output_folder(spark, output)
    dictionary = inputs.table("drug_dictionary")
    if codes is None:
        codes = collect_codes(
            dictionary.filter(col("dose_unit") == dose_unit).select("ndcnum")
        )
    elif isinstance(codes, str) or not all(isinstance(code, str) for code in codes):
        raise ValueError("codes must be a list of texts, since leading zeros matter")

    def build_drug_traces() -> DataFrame:
        fills = look_up_drugs(Study(spark, folder, output).fills(), codes)
        exposed_people = find_exposed_people(fills, inputs.table("spells"))
        with_drug_names = join_lookup(
            exposed_people, dictionary.select("ndcnum", "gennme"), ["ndcnum"], "left"
        )
        return with_drug_names.select(
            "ndcnum", "enrolid", "gennme", *exposed_people.columns[2:]
        )

    input_tables = (*FILL_TABLES, "spells", "drug_dictionary")
    settings = {"codes": sorted(set(codes))}
    return StageStore(spark, folder, output).checkpoint(
        "drug_traces", build_drug_traces, input_tables, settings
    )

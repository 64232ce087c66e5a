"""Jobs that compare code lists and measure their coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinrisk.operators import audits, codes
from kinrisk.operators.frames import union_by_name, union_sources
from kinrisk.operators.hierarchy import roll_up_hierarchy
from kinrisk.plans.inputs import Inputs
from kinrisk.sources import files
from kinrisk.sources.catalog import InputSource
from kinrisk.sources.code_tables import read_code_table
from kinrisk.sources.layouts import CSV
from kinrisk.sources.stages import StageStore
from kinrisk.sources.tables import SCHEMAS


def reconcile_code_lists(
    spark: SparkSession, folder: InputSource, output: str | None = None
) -> DataFrame:
    """Report the drugs unique to each of the two opioid code lists, in one CSV file per list."""
    inputs = Inputs(spark, folder)
    stages = StageStore(spark, folder, output)
    code_lists = inputs.table("opioid_code_lists")
    dictionary = inputs.table("drug_dictionary")

    def report_difference(list_name: str, other_name: str) -> DataFrame:
        exclusive_codes = codes.subtract_codes(
            codes.get_code_list(code_lists, list_name),
            codes.get_code_list(code_lists, other_name),
        )
        drugs = codes.describe_codes(exclusive_codes, dictionary)
        input_tables = ["opioid_code_lists", "drug_dictionary"]
        stages.checkpoint(
            f"only_in_{list_name.lower()}", lambda: drugs, input_tables, layout=CSV
        )
        return drugs

    return union_sources(
        {"A": report_difference("A", "B"), "B": report_difference("B", "A")},
        tag="only_in",
    )


def load_opioid_dictionary(
    spark: SparkSession, folder: InputSource, vendor_csv: str, output: str | None = None
) -> DataFrame:
    """Read the vendor's drug dictionary from CSV and store the rows of the listed opioids."""

    def build_dictionary() -> DataFrame:
        dictionary = read_code_table(
            spark, vendor_csv, SCHEMAS["drug_dictionary"].upper()
        )
        return codes.subset_dictionary(dictionary, Inputs(spark, folder).opioid_codes)

    settings = {"vendor_csv": files.signature(spark, vendor_csv)}
    stages = StageStore(spark, folder, output)
    return stages.checkpoint(
        "opioid_dictionary", build_dictionary, ["opioid_code_lists"], settings
    )


def code_list_overlap(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Report each code's opioid list membership, with its claim and person counts."""
    tables = map(
        Inputs(spark, folder).table,
        ("opioid_code_lists", "rx_claims", "drug_dictionary"),
    )
    return audits.compute_code_list_overlap(*tables)


def unlisted_opioid_products(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Find equivalents of listed opioids that are on neither list, and the people affected."""
    inputs = Inputs(spark, folder)
    return audits.find_unlisted_equivalents(
        inputs.opioid_codes, inputs.table("rx_claims"), inputs.table("drug_dictionary")
    )


def diagnosis_hierarchy_rollup(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Count the codes, diagnoses and people that a code set rooted at each node would capture."""
    inputs = Inputs(spark, folder)
    visit_tables = map(inputs.table, ("inpatient_visits", "outpatient_visits"))
    diagnoses = union_by_name(
        table.select("new_enrolid", "dx") for table in visit_tables
    )
    return roll_up_hierarchy(diagnoses, inputs.vocabulary)

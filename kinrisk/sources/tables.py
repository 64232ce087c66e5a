"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, NumericType, StructField, StructType

from kinrisk.session import run_concurrently
from kinrisk.sources import files

SCHEMAS = {
    "rx_claims": (
        "enrolid bigint, ndcnum string, svcdate date, month int, daysupp int, qty double, "
        "metqty double, refill int, pddate date, source string, year int"
    ),
    "spells": (
        "enrolid bigint, dtstart date, dtend date, dobyr int, sex int, emprel int, rx int, "
        "msa bigint"
    ),
    "crosswalk": "new_enrolid bigint, enrolid bigint, in_cohort boolean",
    "enrollment_detail": (
        "new_enrolid bigint, dtstart date, dtend date, egeoloc bigint, msa bigint, year int"
    ),
    "enrollees": "new_enrolid bigint, year int, source string, sex string, dobyr string",
    "inpatient_visits": "new_enrolid bigint, dx string, admdate date, disdate date",
    "outpatient_visits": "new_enrolid bigint, dx string, svcdate date, emergency boolean",
    "deaths": "enrolid bigint, death_date date, underlying string, contributing array<string>",
    "drug_dictionary": (
        "ndcnum string, generid bigint, gennme string, prodnme string, thercls string, "
        "dea_class int, strength decimal(9,3), mme_factor decimal(9,3), dose_unit string"
    ),
    "opioid_code_lists": "ndcnum string, list_name string",
    "dx_vocabulary": (
        "code string, icd_version int, parent_code string, condition_group string, descr string"
    ),
    "areas": "msa bigint, egeoloc bigint, region_name string, urban boolean, median_income int",
}

# Per-process cache of tables that passed schema validation, keyed by their file info at the time.
_VALIDATED_FILES: set[files.FileInfo] = set()


class InputError(ValueError):
    """Raised when an input is missing or does not match its declared schema."""


def table_path(folder: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a single file or a folder of files."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def select_claims(
    claims: DataFrame,
    years: Sequence[int] | None = None,
    sources: Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Select pharmacy claims, optionally restricted to the given years, sources and columns.

    Filters are pushed down to the scan, so a table partitioned by year and source is pruned.
    """
    if years is not None:
        claims = claims.where(col("year").isin(list(years)))
    if sources is not None:
        claims = claims.where(col("source").isin(list(sources)))
    return claims.select(*(columns or StructType.fromDDL(SCHEMAS["rx_claims"]).names))


def read_claims(spark: SparkSession, path: str, **kwargs: Sequence | None) -> DataFrame:
    """Read the Parquet table at ``path`` and apply :func:`select_claims` with ``kwargs``."""
    return select_claims(
        spark.read.schema(SCHEMAS["rx_claims"]).parquet(path), **kwargs
    )


def normalize_claims(claims: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``schema``, reading numeric dates as days since 1970-01-01."""

    def cast_field(field: StructField) -> Column:
        source_type = claims.schema[field.name].dataType
        if isinstance(field.dataType, DateType) and isinstance(
            source_type, NumericType
        ):
            return date_from_unix_date(col(field.name).cast("int"))
        return col(field.name).cast(field.dataType)

    return claims.select(
        *(cast_field(field).alias(field.name) for field in StructType.fromDDL(schema))
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from ``rows`` that has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def validate_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Raise one :class:`InputError` listing all missing tables or columns and type mismatches.

    Reading with a declared schema would otherwise silently fill missing columns with nulls.
    """
    file_infos = {
        name: files.get_file_info(spark, table_path(folder, name)) for name in names
    }
    unvalidated = (
        name for name, info in file_infos.items() if info not in _VALIDATED_FILES
    )
    results = run_concurrently(
        spark,
        *(
            partial(_find_validation_errors, spark, folder, name)
            for name in unvalidated
        ),
    )
    errors = [error for table_errors in results for error in table_errors]
    if errors:
        raise InputError(f"unusable input in {folder}: " + "; ".join(errors))
    _VALIDATED_FILES.update(file_infos.values())


def _find_validation_errors(spark: SparkSession, folder: str, name: str) -> list[str]:
    try:
        actual_types = dict(spark.read.parquet(table_path(folder, name)).dtypes)
    except AnalysisException as error:
        return [f"{name} cannot be read ({error.getCondition()})"]
    errors = []
    for field in StructType.fromDDL(SCHEMAS[name]):
        expected = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{name} lacks column {field.name}")
        elif actual_types[field.name] != expected:
            errors.append(
                f"{name}.{field.name} is {actual_types[field.name]}, expected {expected}"
            )
    return errors

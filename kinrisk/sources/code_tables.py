"""Read and write code lists and dictionaries as CSV (RFC 4180), preserving codes and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_code_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV whose header matches the column names in ``schema``, ignoring case.

    The explicit schema preserves leading zeros. Empty strings become null. A header mismatch or a
    malformed record fails the job instead of producing nulls.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def write_code_table(table: DataFrame, path: str) -> None:
    """Write a table as CSV with a header to the new folder ``path``, as a single file if small."""
    table.hint("rebalance").write.options(**_CSV_OPTIONS).csv(path)

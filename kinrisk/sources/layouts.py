"""Storage layouts that let downstream jobs skip data or avoid a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from kinrisk.sources import files
from kinrisk.sources.code_tables import read_code_table, write_code_table
from kinrisk.sources.scratch import materialize, scratch_scope

ROW_GROUP_BYTES = 16 << 20

# For IN lists up to this length, Parquet checks a file's pages against each code. For longer lists
# it filters only on the minimum and maximum code.
_CODES_PER_LIST = 10
_MAX_LISTS = 50


class Layout(NamedTuple):
    """A matching pair of functions for writing and reading a table."""

    write: Callable[[DataFrame, str], None]
    read: Callable[[SparkSession, str, StructType], DataFrame]


def lookup_writer(claims: DataFrame, year: str = "year") -> DataFrameWriter:
    """Return a writer that partitions claims by ``year``, optimized for person and drug lookups.

    Files are range-partitioned by person, so a person lookup opens about one file per year. Each
    file is sorted by drug, so a drug lookup reads only the matching row groups and pages. Bloom
    filters prune additional row groups that are not fully dictionary-encoded.

    The range key also includes drug and date, which splits skewed person keys. Range boundaries
    are sampled, so ``claims`` is read twice and should be materialized.
    """
    partitioned_df = claims.repartitionByRange(year, "enrolid", "ndcnum", "svcdate")
    options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.bloom.filter.enabled#enrolid": True,
        "parquet.bloom.filter.enabled#ndcnum": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        # Candidate sizes range from 1 MB to 1 KB; each row group uses the smallest sufficient one.
        "parquet.bloom.filter.candidates.number#enrolid": 11,
    }
    sorted_df = partitioned_df.sortWithinPartitions(
        year, "ndcnum", "enrolid", "svcdate"
    )
    return sorted_df.write.partitionBy(year).options(**options)


def write_claims(claims: DataFrame, path: str) -> None:
    """Write claims with :func:`lookup_writer`, materializing them first to avoid recomputation."""
    with scratch_scope():
        lookup_writer(materialize(claims)).parquet(path)


def look_up_drugs(store: DataFrame, codes: Collection[str]) -> DataFrame:
    """Filter a table written by :func:`lookup_writer` by drug code, using predicate pushdown."""
    sorted_codes = sorted(set(codes))
    chunk_size = (
        _CODES_PER_LIST
        if len(sorted_codes) <= _CODES_PER_LIST * _MAX_LISTS
        else len(sorted_codes)
    )
    chunks = (
        sorted_codes[start : start + chunk_size]
        for start in range(0, len(sorted_codes), chunk_size)
    )
    return store.filter(reduce(or_, map(col("ndcnum").isin, chunks), lit(False)))


def bucketed_layout(*keys: str) -> Layout:
    """Return a Parquet layout bucketed by ``keys``, to join and group on them without a shuffle.

    The bucket count equals the writing session's number of shuffle partitions. Spark supports
    bucketing only for catalog tables, so the folder is temporarily registered under a unique name.
    """

    def write(rows: DataFrame, path: str) -> None:
        spark = rows.sparkSession
        n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = (
            rows.repartition(n_buckets, *keys)
            .write.bucketBy(n_buckets, *keys)
            .sortBy(*keys)
        )
        with _temporary_external_table(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=files.qualify_path(spark, path)
            )
        files.publish_json(spark, f"{path}/_buckets.json", n_buckets)

    def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        n_buckets = files.read_json(spark, f"{path}/_buckets.json")
        columns = ", ".join(keys)
        bucket_clause = (
            f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {n_buckets} BUCKETS"
        )
        with _temporary_external_table(spark) as table_name:
            ddl = f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_clause}"
            spark.sql(
                f"{ddl} LOCATION :path", {"path": files.qualify_path(spark, path)}
            )
            return spark.table(table_name)

    return Layout(write, read)


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. An external table's files are kept."""
    table_name = f"kinrisk_{files.generate_unique_name()}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


PARQUET = Layout(_write_parquet, _read_parquet)
CLAIMS_BY_YEAR = Layout(write_claims, _read_parquet)
CSV = Layout(write_code_table, read_code_table)

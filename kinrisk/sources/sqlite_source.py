"""A Spark data source for the yearly SQLite databases, with predicate pushdown."""

from __future__ import annotations

import json
import sqlite3
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from datetime import date
from pathlib import Path
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinrisk.sources.files import generate_unique_name
from kinrisk.sources.sqlite_files import TableSlice, opened, slices
from kinrisk.sources.tables import SCHEMAS, InputError

# Supported input tables, mapped to their table name prefixes in SQLite.
TABLE_PREFIXES = {
    "rx_claims": "rx_core",
    "enrollees": "enrollees",
    "enrollment_detail": "enrollment_detail",
}

ROWS_PER_TASK = 2_000_000

FILE_COLUMN = "delivered_in"

_SHARD_COLUMNS = ("source", "year", FILE_COLUMN)
_ROWS_PER_BATCH = 20_000
_EQUALITY_OPERATORS = {ds.EqualTo: "=", ds.EqualNullSafe: "IS"}
_RANGE_OPERATORS = {
    ds.LessThan: "<",
    ds.LessThanOrEqual: "<=",
    ds.GreaterThan: ">",
    ds.GreaterThanOrEqual: ">=",
}


class SqlPredicate(NamedTuple):
    """A single-column SQLite predicate and its bind parameters."""

    column: str
    sql: str
    values: tuple = ()


def read_shards(
    spark: SparkSession,
    paths: Sequence[Path],
    table: str = "rx_claims",
    rows_per_task: int = ROWS_PER_TASK,
    where: Column | str | None = None,
    with_file: bool = False,
) -> DataFrame:
    """Read ``table`` from the given databases, splitting large shards across tasks.

    Comparisons, IN lists and null checks in ``where`` are pushed down to SQLite, and those on
    ``year`` and ``source`` prune whole tables. Spark evaluates the remaining predicates.
    ``with_file`` adds ``delivered_in``: the size, modification time and URI of each row's database.
    """
    schema = StructType.fromDDL(SCHEMAS[table])
    if with_file:
        schema = schema.add(FILE_COLUMN, "string")
    slice_args = TABLE_PREFIXES[table], to_source_schema(schema).names, rows_per_task
    spark.dataSource.register(ShardDataSource)
    df = spark.read.schema(schema).load(
        format=ShardDataSource.name(),
        slices=json.dumps(
            [part for path in paths for part in slices(path, *slice_args)]
        ),
        rows_per_task=rows_per_task,
        min_tasks=spark.sparkContext.defaultParallelism,
        filtered=where is not None,
    )
    if where is None:
        return df
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark shares filters pushed into a Python source across all uses of a DataFrame. observe() is
    # a pushdown barrier, so filters a caller adds to one query cannot drop rows from another.
    return df.where(where).observe(f"shards_{generate_unique_name()}", count("*"))


def to_source_schema(schema: StructType) -> pa.Schema:
    """Return a table's schema as stored in SQLite, where both ID types are named ``enrolid``."""
    return pa.schema(
        (
            _to_source_column_name(field.name),
            pa.int32() if field.type == pa.date32() else field.type,
        )
        for field in to_arrow_schema(schema)
        if field.name not in _SHARD_COLUMNS
    )


class ShardDataSource(ds.DataSource):
    """The Python data source used by :func:`read_shards`."""

    @classmethod
    def name(cls) -> str:
        return "kinrisk_shards"

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        reader_cls = (
            PushdownShardReader if self.options["filtered"] == "true" else ShardReader
        )
        task_args = int(self.options["rows_per_task"]), int(self.options["min_tasks"])
        return reader_cls(
            [TableSlice(*part) for part in json.loads(self.options["slices"])],
            schema,
            *task_args,
        )


class ShardReader(ds.DataSourceReader):
    """Distributes rowid ranges across tasks and reads them as Arrow batches."""

    def __init__(
        self,
        parts: list[TableSlice],
        schema: StructType,
        rows_per_task: int,
        min_tasks: int,
    ) -> None:
        self._parts = parts
        self._result = to_arrow_schema(schema)
        self._delivered = to_source_schema(schema)
        self._rows_per_task = rows_per_task
        self._min_tasks = min_tasks
        self._on_shards: list[SqlPredicate] = []
        self._on_rows: list[SqlPredicate] = []

    def partitions(self) -> list[ds.InputPartition]:
        """Assign the unpruned slices to partitions round-robin, so small shards share a task."""
        selected = sorted(
            filter(self._is_wanted, self._parts), key=_slice_size, reverse=True
        )
        n_tasks = max(
            self._min_tasks, sum(map(_slice_size, selected)) // self._rows_per_task
        )
        n_tasks = max(1, min(n_tasks, len(selected)))
        return [ds.InputPartition(selected[task::n_tasks]) for task in range(n_tasks)]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        for part in partition.value:
            path = Path(part.path)
            if not path.is_file() or path.stat().st_size != part.size:
                hint = "mount its volume everywhere"
                raise InputError(f"this executor sees another or no {path}; {hint}")
            with opened(path) as conn:
                cursor = conn.execute(*self._statement(part))
                while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                    yield self._batch(part, rows)

    def _is_wanted(self, part: TableSlice) -> bool:
        select_list = ", ".join(f"? AS {name}" for name in _SHARD_COLUMNS)
        shard_values = [getattr(part, name) for name in _SHARD_COLUMNS]
        with closing(sqlite3.connect(":memory:")) as conn:
            cursors = (
                conn.execute(
                    f"SELECT {predicate.sql} FROM (SELECT {select_list})",
                    (*predicate.values, *shard_values),
                )
                for predicate in self._on_shards
            )
            return all(cursor.fetchone()[0] for cursor in cursors)

    def _statement(self, part: TableSlice) -> tuple[str, list]:
        """A value of the wrong type passes every test, so that it fails the load and is seen."""
        conditions = ["rowid BETWEEN ? AND ?"]
        params = [part.first_row, part.last_row]
        for predicate in self._on_rows:
            valid_types = _storage_classes(self._delivered.field(predicate.column).type)
            conditions.append(
                f"({predicate.sql} OR typeof({predicate.column}) NOT IN {valid_types})"
            )
            params += predicate.values
        select_list = ", ".join(self._delivered.names)
        return (
            f"SELECT {select_list} FROM {part.table} WHERE {' AND '.join(conditions)}",
            params,
        )

    def _batch(self, part: TableSlice, rows: list[tuple]) -> pa.RecordBatch:
        try:
            arrays = pa.array(rows, pa.struct(self._delivered)).flatten()
        except (pa.ArrowException, OverflowError) as error:
            message = (
                f"table {part.table} in {part.path} holds a value of the wrong type"
            )
            raise InputError(f"{message}: {error}") from error
        columns = dict(zip(self._delivered.names, arrays, strict=True))
        columns |= {
            name: pa.repeat(getattr(part, name), len(rows)) for name in _SHARD_COLUMNS
        }
        cast_columns = [
            columns[_to_source_column_name(field.name)].cast(field.type)
            for field in self._result
        ]
        return pa.record_batch(cast_columns, schema=self._result)


class PushdownShardReader(ShardReader):
    """A reader that pushes down filters with the same semantics in SQLite and Spark."""

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        for spark_filter in filters:
            if (predicate := translate(spark_filter)) is None:
                yield spark_filter
            elif predicate.column in _SHARD_COLUMNS:
                self._on_shards.append(predicate)
            else:
                self._on_rows.append(predicate)


def translate(spark_filter: ds.Filter) -> SqlPredicate | None:
    """Translate a Spark filter to a SQLite predicate, or return ``None`` if results could differ.

    Strings use binary collation, whatever the table declares. String ordering depends on the file's
    encoding and SQLite has no NaN, so string ranges and non-integer numbers are not pushed down.
    """
    if isinstance(spark_filter, ds.Not):
        child = translate(spark_filter.child)
        return child and child._replace(sql=f"NOT ({child.sql})")
    column = _to_source_column_name(spark_filter.attribute[0])
    if isinstance(spark_filter, (ds.IsNull, ds.IsNotNull)):
        negation = "NOT " if isinstance(spark_filter, ds.IsNotNull) else ""
        return SqlPredicate(column, f"{column} IS {negation}NULL")
    values = tuple(
        map(
            _to_sqlite_value,
            (
                spark_filter.value
                if isinstance(spark_filter, ds.In)
                else [spark_filter.value]
            ),
        )
    )
    if not all(value is None or isinstance(value, (int, str)) for value in values):
        return None
    if isinstance(spark_filter, ds.In):
        # Bind the values as a single JSON array to avoid SQLite's parameter limit.
        in_clause = f"{column} COLLATE BINARY IN (SELECT value FROM json_each(?))"
        return SqlPredicate(column, in_clause, (json.dumps(values),))
    operators = _EQUALITY_OPERATORS | (
        {} if isinstance(values[0], str) else _RANGE_OPERATORS
    )
    operator = operators.get(type(spark_filter))
    return operator and SqlPredicate(
        column, f"{column} COLLATE BINARY {operator} ?", values
    )


def _to_source_column_name(column: str) -> str:
    return column.removeprefix("new_")


def _to_sqlite_value(value: Any) -> Any:
    return (value - date(1970, 1, 1)).days if isinstance(value, date) else value


def _storage_classes(data_type: pa.DataType) -> str:
    if pa.types.is_floating(data_type):
        return "('null', 'integer', 'real')"
    return (
        "('null', 'integer')" if pa.types.is_integer(data_type) else "('null', 'text')"
    )


def _slice_size(part: TableSlice) -> int:
    return part.last_row - part.first_row + 1

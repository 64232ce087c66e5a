"""Small test corpora and reference implementations of shared steps. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinrisk.llm.sql import get_statement
from kinrisk.sources.tables import literal_table, table_path
from tests.comparison import assert_same_table

split_words = re.compile(r"[^\x20\x09-\x0D]+").findall

# Intermediate column names used by the operators, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "key key_ found record digest position range size group copies turn scores origin verdict host"
    " risks spans hash check n count first row words kept member_id filter_page filter_words a.b"
).split()


def generate_text(seed: int, n_words: int, letters: str = "aeioubdgklmnprst") -> str:
    """Generate ``n_words`` random words, grouped into eight-word sentences."""
    rng = random.Random(seed)
    words = ("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words))
    return " ".join(
        word + "." * (i % 8 == 7 or i == n_words - 1) for i, word in enumerate(words)
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame with ``doc_id``, ``text`` and ``extra_schema`` columns."""
    return literal_table(
        spark, rows, f"doc_id long, text string{extra_schema}"
    ).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``COLLIDING_COLUMNS``, each set to the sentinel value 'own'."""
    return df.withColumns(
        {name: lit("own") for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def assert_columns_preserved(rows: Sequence, *overwritten: str) -> None:
    """Assert that columns from :func:`with_colliding_columns` are intact, except ``overwritten``."""
    assert {
        row[name]
        for row in rows
        for name in COLLIDING_COLUMNS
        if name not in overwritten
    } == {"own"}


def assert_no_python_udfs(result: DataFrame) -> None:
    """Assert that the physical plan does not execute any Python code."""
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)


def assert_matches_named_query(
    result: DataFrame, folder: str, table_names: str, query_name: str
) -> None:
    """Assert that ``result`` matches the named DuckDB query over the given tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in table_names.split():
            path = Path(table_path(folder, table))
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        assert_same_table(
            result.toArrow(), connection.sql(get_statement(query_name)).to_arrow_table()
        )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

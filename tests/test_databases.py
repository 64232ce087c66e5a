"""Tests for database discovery, predicate pushdown and direct extraction into the fill store."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from kinrisk.plans import extracts, study
from kinrisk.plans.inputs import Inputs
from kinrisk.plans.sql import definition
from kinrisk.sources.catalog import Catalog
from kinrisk.sources.sqlite_files import find_databases
from kinrisk.sources.sqlite_shards import batch_unloaded_databases
from kinrisk.sources.sqlite_source import read_shards
from kinrisk.sources.tables import InputError, read_table
from tests.comparison import assert_matches_sql, run_sql
from tests.faults import Stop, stop_before_publishing
from tests.made_up import (
    CLAIM_COLUMNS,
    OPIOID,
    make_edge_case_tables,
    day,
    make_fill,
    write_claim_databases,
    write_database,
    write_tables,
)
from tests.plans import sum_plan_metric


@pytest.fixture(scope="module")
def databases(tmp_path_factory):
    folder = tmp_path_factory.mktemp("databases")
    write_claim_databases(folder, make_edge_case_tables()["rx_claims"])
    return list(find_databases(str(folder)).values())


def test_finds_databases_recursively_by_file_header(tmp_path):
    (tmp_path / "late").mkdir()
    names = ["a.db", "b.db3", "c", "d.csv", "late/e.bin"]
    for name in names:
        write_database(tmp_path / name, {"rx_core_ccae_01": []})
    for name in ("README", "sums.md5", ".hidden"):
        (tmp_path / name).write_text("no database")
    (tmp_path / "a.db-wal").touch()
    assert list(find_databases(str(tmp_path)).values()) == [
        tmp_path / name for name in names
    ]


@pytest.mark.parametrize(
    ("name", "content"),
    [("a.db", b""), ("a.db.gz", b"\x1f\x8b"), ("b", b"?"), ("a.db-wal", b"x")],
)
def test_rejects_unreadable_file_that_may_contain_claims(tmp_path, name, content):
    (tmp_path / name).write_bytes(content)
    with pytest.raises(InputError, match=name):
        find_databases(str(tmp_path))


def test_renamed_database_is_not_reloaded(tmp_path):
    write_database(tmp_path / "a.db", {"rx_core_ccae_01": []})
    loaded = find_databases(str(tmp_path))
    (tmp_path / "a.db").rename(tmp_path / "2001.sqlite")
    assert not list(batch_unloaded_databases(str(tmp_path), loaded))


@pytest.mark.parametrize(
    "condition",
    [
        f"ndcnum IN ('{OPIOID}', '1', NULL) AND year BETWEEN 2009 AND 2011 AND source != 'mdcr'",
        f"ndcnum NOT IN ('{OPIOID}', 'x') AND svcdate >= DATE '2010-03-01' AND daysupp < 30",
        "enrolid IS NULL AND NOT daysupp <=> 30",
    ],
)
def test_predicate_pushdown_returns_only_matching_rows(
    spark, awkward, databases, condition
):
    expected = read_table(spark, awkward, "rx_claims").filter(condition).collect()
    claims_df = read_shards(spark, databases, where=condition)
    assert expected and Counter(claims_df.collect()) == Counter(expected)
    assert sum_plan_metric(claims_df, "BatchScan", "numOutputRows") == len(expected)


def test_spark_applies_predicates_that_cannot_be_pushed_down(spark, awkward, databases):
    condition = "metqty > 20.5 AND ndcnum > '0' AND (month = 1 OR daysupp = 30)"
    expected = read_table(spark, awkward, "rx_claims").filter(condition).collect()
    assert Counter(read_shards(spark, databases, where=condition).collect()) == Counter(
        expected
    )


@pytest.mark.parametrize("condition", [None, "year > 2000"])
def test_dataframe_is_reusable_with_different_filters(
    spark, awkward, databases, condition
):
    claims_df = read_shards(spark, databases, where=condition)
    union_df = claims_df.filter("source = 'mdcr'").union(
        claims_df.filter("source = 'ccae'")
    )
    assert union_df.count() == read_table(spark, awkward, "rx_claims").count()


def test_large_in_filter_matches_codes_as_exact_strings(spark, tmp_path):
    columns = [
        f"{name} COLLATE RTRIM" if name == "ndcnum" else name for name in CLAIM_COLUMNS
    ]
    rows = [
        (n, code, *[None] * 7)
        for n, code in enumerate(["007", "007 ", "7", "o'é", None])
    ]
    write_database(tmp_path / "a.db", {"rx_core_ccae_01": rows}, columns)
    code_filter = col("ndcnum").isin("007", "o'é", *(f"x{n}" for n in range(1500)))
    matched_rows = read_shards(spark, [tmp_path / "a.db"], where=code_filter).collect()
    assert [row.enrolid for row in matched_rows] == [0, 3]


def test_numeric_code_raises_instead_of_being_filtered_out(spark, tmp_path):
    write_database(tmp_path / "a.db", {"rx_core_ccae_01": [(1, 1, *[None] * 7)]})
    with pytest.raises(
        Exception, match="rx_core_ccae_01 in .* holds a value of the wrong type"
    ):
        read_shards(spark, [tmp_path / "a.db"], where=f"ndcnum = '{OPIOID}'").collect()


def test_truncated_database_error_includes_filename(spark, tmp_path):
    write_database(
        tmp_path / "a.db", {"rx_core_ccae_01": [(1, OPIOID, *[None] * 7)] * 2000}
    )
    with (tmp_path / "a.db").open("r+b") as file:
        file.truncate(9000)
    with pytest.raises(InputError, match="a.db cannot be loaded"):
        read_shards(spark, [tmp_path / "a.db"])


def test_store_loads_listed_claims_exactly_once_and_feeds_study(
    spark, awkward, tmp_path
):
    tables = make_edge_case_tables()
    output_dir = str(tmp_path / "out")
    claims = tables.pop("rx_claims")
    input_dir = write_tables(tmp_path, tables)
    write_claim_databases(tmp_path / "databases", claims[::2])
    with stop_before_publishing("fill_store/log"), pytest.raises(Stop):
        extracts.extract_from_databases(spark, input_dir, output_dir)
    extracts.extract_from_databases(spark, input_dir, output_dir)
    write_claim_databases(tmp_path / "databases/late", claims[1::2], suffix=".db3")
    shard_summary = extracts.extract_from_databases(
        spark, input_dir, output_dir
    ).collect()

    catalog = Catalog(input_dir, fills=f"{output_dir}/fill_store")
    assert_matches_sql(
        Inputs(spark, catalog).opioid_fills, awkward, definition("opioid_fills")
    )
    assert sum(row.n_fills for row in shard_summary) == len(
        run_sql(awkward, definition("opioid_fills"))
    )
    assert_matches_sql(
        study.case_counts(spark, catalog), awkward, definition("case_counts")
    )
    assert list(tmp_path.glob("out/fill_dictionary/*/*.parquet"))


def test_extract_summary_includes_every_shard(spark, tmp_path):
    claims = [make_fill(101, "2010-05-01")] * 2 + [
        make_fill(None, "2009-12-30", year=2010)
    ]
    write_claim_databases(
        tmp_path / "databases", [*claims, make_fill(102, "2011-01-01", ndcnum="1")]
    )
    input_dir = write_tables(
        tmp_path, {"opioid_code_lists": [{"ndcnum": OPIOID}, {"ndcnum": None}]}
    )
    shard_summary = {
        row[:2]: row[2:]
        for row in extracts.extract_from_databases(spark, input_dir).collect()
    }
    assert shard_summary.pop((2010, "ccae")) == (
        3,
        1,
        1,
        day("2009-12-30"),
        day("2010-05-01"),
    )
    assert len(shard_summary) == 39 and set(shard_summary.values()) == {
        (0, 0, 0, None, None)
    }

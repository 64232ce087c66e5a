"""Tests for readers, writers and the shared scratch directory."""

import sqlite3
from collections import Counter
from contextlib import closing
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import input_file_name

from kinrisk.operators.claims import flatten_periods, nest_by_period, with_record_part
from kinrisk.plans import deliveries
from kinrisk.plans.code_sets import load_opioid_dictionary
from kinrisk.plans.inputs import Inputs
from kinrisk.sources import files
from kinrisk.sources.code_tables import read_code_table, write_code_table
from kinrisk.sources.layouts import write_claims
from kinrisk.sources.scratch import materialize, get_shared_folder
from kinrisk.sources.sqlite_shards import ingest_shards, mirror_shards
from kinrisk.sources.sqlite_source import read_shards
from kinrisk.sources.tables import (
    InputError,
    literal_table,
    normalize_claims,
    read_claims,
    read_table,
)
from tests.faults import Stop, stop_before_publishing
from tests.made_up import CLAIM_COLUMNS, OPIOID, write_database

# Synthetic claims in the raw format of the source databases.
FULL_CLAIM = (2**62 + 1, "00012 ", 11354, 2, 30, 1.5, -60.0, 0, -1)
NULL_CLAIM = (None,) * 9


def make_numbered_claims(count):
    return [(enrolid, *FULL_CLAIM[1:]) for enrolid in range(count)]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic names that cover CSV edge cases.
    names = [
        "007",
        " both ",
        "a,b",
        '"',
        '""',
        'say "x"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
    ]
    names += ["\n", " ", "\t", "#1", "徐放 µg", "null", "NA", "x" * 20_000, None]
    schema = "first string, number int, last string"
    rows = [(s, n, s) for n, s in enumerate(names)]
    write_code_table(
        literal_table(spark, [*rows, ("", -1, "")], schema), str(tmp_path / "csv")
    )
    actual = read_code_table(spark, str(tmp_path / "csv"), schema).collect()
    assert sorted(actual, key=lambda row: row.number) == [(None, -1, None), *rows]


@pytest.mark.parametrize("text", ["number,code\n1,2\n", "code,number\na,many\n"])
def test_invalid_csv_header_or_value_raises(spark, tmp_path, text):
    (tmp_path / "codes.csv").write_text(text)
    with pytest.raises(Exception, match="codes.csv"):
        read_code_table(spark, str(tmp_path), "code string, number int").collect()


def test_vendor_dictionary_is_filtered_to_listed_drugs(spark, awkward, tmp_path):
    header = (
        "NDCNUM,GENERID,GENNME,PRODNME,THERCLS,DEA_CLASS,STRENGTH,MME_FACTOR,DOSE_UNIT"
    )
    lines = [
        header,
        f'{OPIOID},7, Name ,"a, ""b""",,2,7.500,0.125,ml',
        "1,8,x,y,z,2,1,1,ml",
    ]
    (tmp_path / "vendor.csv").write_bytes("\r\n".join(lines).encode())
    (row,) = load_opioid_dictionary(
        spark, awkward, str(tmp_path / "vendor.csv")
    ).collect()
    assert (row.ndcnum, row.gennme, row.prodnme, row.thercls) == (
        OPIOID,
        " Name ",
        'a, "b"',
        None,
    )
    assert (str(row.strength), row.dose_unit) == ("7.500", "ml")


def test_ingest_casts_types_and_preserves_duplicates_and_nulls(spark, tmp_path):
    claims = [FULL_CLAIM, FULL_CLAIM, NULL_CLAIM]
    write_database(
        tmp_path / "a.db",
        {"rx_core_ccae_01": claims, "rx_core_mdcr_01": [], "x": claims},
    )
    typed_claim = (
        2**62 + 1,
        "00012 ",
        date(2001, 2, 1),
        2,
        30,
        1.5,
        -60.0,
        0,
        date(1969, 12, 31),
    )
    actual = ingest_shards(spark, str(tmp_path), str(tmp_path / "claims")).collect()
    assert Counter(actual) == {
        (*typed_claim, "ccae", 2001): 2,
        (*NULL_CLAIM, "ccae", 2001): 1,
    }
    assert list(tmp_path.glob("claims/data/*/*year=2001/source=ccae/*.parquet"))


def test_ingest_keys_enrollment_tables_by_study_id(spark, tmp_path):
    columns = ["ENROLID", "DTSTART", "DTEND", "EGEOLOC", "MSA", "PLANTYP"]
    write_database(
        tmp_path / "a.db",
        {"enrollment_detail_ccae_01": [(7, 11354, 11381, 4, None, 1)]},
        columns,
    )
    write_database(
        tmp_path / "a.db",
        {"enrollees_mdcr_02": [(7, " 2", "1930")]},
        ["enrolid", "sex", "dobyr"],
    )
    detail, enrollees = (
        ingest_shards(spark, str(tmp_path), str(tmp_path / table), table).collect()
        for table in ("enrollment_detail", "enrollees")
    )
    assert detail == [(7, date(2001, 2, 1), date(2001, 2, 28), 4, None, 2001)]
    assert (
        enrollees == [(7, 2002, "mdcr", " 2", "1930")] and enrollees[0].new_enrolid == 7
    )


def test_partitioned_read_handles_sparse_row_ids(spark, tmp_path):
    write_database(tmp_path / "a.db", {"rx_core_mdcr_20": make_numbered_claims(100)})
    with closing(sqlite3.connect(tmp_path / "a.db")) as connection, connection:
        connection.execute(
            "UPDATE rx_core_mdcr_20 SET rowid = rowid * 1000000000 WHERE rowid > 90"
        )
    loaded_df = ingest_shards(
        spark, tmp_path.as_uri(), str(tmp_path / "claims"), rows_per_task=7
    )
    assert sorted(row.enrolid for row in loaded_df.collect()) == list(range(100))


def test_incremental_ingest_loads_each_file_once_across_restarts(spark, tmp_path):
    def ingest():
        loaded_df = ingest_shards(
            spark, str(tmp_path), str(tmp_path / "claims"), files_per_commit=1
        )
        return dict(loaded_df.groupBy("year").count().collect())

    write_database(tmp_path / "a.db", {"rx_core_ccae_01": make_numbered_claims(3)})
    write_database(tmp_path / "b.db", {"rx_core_ccae_02": make_numbered_claims(4)})
    with stop_before_publishing("0000000002"), pytest.raises(Stop):
        ingest()
    assert ingest() == {2001: 3, 2002: 4}
    write_database(tmp_path / "c.db", {"rx_core_mdcr_02": make_numbered_claims(5)})
    assert ingest() == ingest() == {2001: 3, 2002: 9}


def test_ingest_rejects_table_missing_required_column(spark, tmp_path):
    write_database(
        tmp_path / "a.db", {"rx_core_ccae_01": []}, columns=CLAIM_COLUMNS[:-1]
    )
    with pytest.raises(InputError, match="rx_core_ccae_01 in .*a.db lacks pddate"):
        ingest_shards(spark, str(tmp_path), str(tmp_path / "claims"))


def test_table_names_are_case_insensitive(spark, tmp_path):
    write_database(tmp_path / "A.DB", {"RX_CORE_CCAE_09": [FULL_CLAIM]})
    (row,) = ingest_shards(spark, str(tmp_path), str(tmp_path / "claims")).collect()
    assert (row.source, row.year) == ("ccae", 2009)


@pytest.mark.parametrize(
    "name", ["rx_core_ccae_2009", "rx_core_09", "old_rx_core_ccae_09"]
)
def test_ingest_rejects_malformed_table_name(spark, tmp_path, name):
    write_database(tmp_path / "a.db", {name: [FULL_CLAIM]})
    with pytest.raises(InputError, match=f"{name} in .* is no table rx_core_SOURCE_YY"):
        ingest_shards(spark, str(tmp_path), str(tmp_path / "claims"))


def test_modified_database_fails_existing_load_and_creates_new_mirror(spark, tmp_path):
    write_database(tmp_path / "a.db", {"rx_core_ccae_01": [FULL_CLAIM]})
    first_mirror = mirror_shards(spark, str(tmp_path), str(tmp_path / "loads"))
    assert mirror_shards(spark, str(tmp_path), str(tmp_path / "loads")) == first_mirror
    write_database(tmp_path / "a.db", {"rx_core_mdcr_01": [FULL_CLAIM]})
    with pytest.raises(InputError, match="changed since"):
        ingest_shards(spark, str(tmp_path), first_mirror)
    second_mirror = mirror_shards(spark, str(tmp_path), str(tmp_path / "loads"))
    assert ingest_shards(spark, str(tmp_path), second_mirror).count() == 2


def test_file_mismatch_between_driver_and_executor_raises(spark, tmp_path):
    write_database(tmp_path / "a.db", {"rx_core_ccae_01": [FULL_CLAIM]})
    claims_df = read_shards(spark, [tmp_path / "a.db"], "rx_claims", rows_per_task=10)
    (tmp_path / "a.db").write_bytes(b"")
    with pytest.raises(Exception, match="mount its volume everywhere"):
        claims_df.collect()


def test_normalize_claims_casts_epoch_days_and_strings_to_schema(spark):
    raw_df = literal_table(
        spark, [("7", 11354, "x")], "enrolid string, svcdate long, x string"
    )
    typed_df = normalize_claims(raw_df, "enrolid bigint, svcdate date")
    assert typed_df.collect() == [(7, date(2001, 2, 1))]


def test_job_raises_on_missing_input_column(spark, tmp_path):
    spark.range(1).toDF("enrolid").write.parquet(str(tmp_path / "rx_claims.parquet"))
    with pytest.raises(InputError, match="rx_claims lacks column svcdate"):
        deliveries.misfiled_fills(spark, str(tmp_path))


def test_read_claims_prunes_year_partitions(spark, awkward, tmp_path):
    claims_df = read_table(spark, awkward, "rx_claims")
    store = str(tmp_path / "claims")
    write_claims(claims_df, store)
    actual_df = read_claims(
        spark, store, years=[2010], sources=["mdcr"], columns=["enrolid"]
    )
    expected_df = claims_df.filter("year = 2010 AND source = 'mdcr'").select("enrolid")
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())
    assert all(
        "year=2010" in row[0] for row in actual_df.select(input_file_name()).collect()
    )


def test_nested_fills_flatten_losslessly(spark, awkward):
    fills_df = (
        Inputs(spark, awkward).opioid_fills.dropna(subset="enrolid").drop("source")
    )
    flattened_df = flatten_periods(deliveries.nest_household_fills(spark, awkward))
    assert Counter(flattened_df.select(fills_df.columns).collect()) == Counter(
        fills_df.collect()
    )


@pytest.mark.parametrize("split", [False, True])
def test_nesting_skewed_key_is_independent_of_partitioning(spark, split):
    columns = (
        "IF(id % 3 = 0, 7, id % 500) AS efamid",
        "int(NULL) AS month",
        "id % 1000 AS daysupp",
    )
    fills_df, keys = spark.range(60_000).selectExpr(*columns), ["efamid", "month"]
    if split:
        fills_df, keys = with_record_part(fills_df, 4), [*keys, "part"]
    nested_df, other_df = (
        nest_by_period(fills_df.repartition(n), keys).sort(*keys) for n in (2, 7)
    )
    records = nested_df.collect()
    assert records == other_df.collect() and len(
        {row[: len(keys)] for row in records}
    ) == len(records)
    assert sum(row.efamid == 7 for row in records) == (4 if split else 1)
    flattened_df = flatten_periods(nested_df).select(fills_df.columns)
    assert Counter(flattened_df.collect()) == Counter(fills_df.collect())


def test_quarantined_enrollees_preserve_raw_values(spark, awkward, tmp_path):
    deliveries.normalize_enrollees(spark, awkward, str(tmp_path))
    quarantine_df = spark.read.parquet(
        *map(str, tmp_path.glob("enrollee_quarantine/*/*.parquet"))
    )
    assert quarantine_df.filter("problem IS NULL").isEmpty()
    assert not quarantine_df.filter("raw_dobyr = '19?4' AND dobyr IS NULL").isEmpty()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    part_file, *_ = materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in part_file


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_publish_json_does_not_overwrite_existing_marker(spark, tmp_path):
    marker = str(tmp_path / "marker.json")
    files.publish_json(spark, marker, {"é": 1})
    with pytest.raises(FileExistsError):
        files.publish_json(spark, marker, {"é": 2})
    assert files.read_json(spark, marker) == {"é": 1}

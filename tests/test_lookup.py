"""Tests for data skipping in fill store lookups."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from kinrisk.plans import extracts
from kinrisk.sources import layouts
from tests.made_up import OPIOID, day, make_fill
from tests.plans import sum_plan_metric
from tests.test_worked_examples import make_spell, write_example_tables

N_CLAIMS = 600_000


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Build skewed claims: a third for one drug and a few per rare drug, spread across people."""
    claims_df = spark.range(N_CLAIMS).selectExpr(
        "pmod(xxhash64(id), 400000) * 7 AS enrolid",
        "lpad(string(IF(id % 3 = 0, 5000, id % 10007)), 11, '0') AS ndcnum",
        "date_add(DATE '2010-01-01', int(id % 365)) AS svcdate",
        "2010 AS year",
    )
    path = str(tmp_path_factory.mktemp("store") / "claims")
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(layouts, "ROW_GROUP_BYTES", 32 << 10)
        layouts.write_claims(claims_df, path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("numbers", [[], [42], [*range(12), *range(9990, 10002)]])
def test_rare_drug_lookup_scans_small_fraction_of_rows(store, numbers):
    matched_df = layouts.look_up_drugs(store, [f"{number:011}" for number in numbers])
    assert (
        matched_df.count()
        == store.filter(col("ndcnum").cast("int").isin(numbers)).count()
    )
    fraction_scanned = sum_plan_metric(matched_df, "Scan", "numOutputRows") / N_CLAIMS
    assert fraction_scanned < (0.06 if len(numbers) < 2 else 0.12)


def test_person_lookup_prunes_row_groups(store):
    matched_df = store.filter(col("enrolid") == store.first().enrolid + 700)
    assert sum_plan_metric(matched_df, "Scan", "numOutputRows") < 0.02 * N_CLAIMS
    footer = pq.ParquetFile(store.inputFiles()[0].removeprefix("file://")).metadata
    assert footer.num_row_groups > 10


def test_traces_drug_exposure_to_enrolled_members_without_raw_claims(spark, tmp_path):
    claims = [
        *[make_fill(101, "2010-03-01")] * 2,
        make_fill(102, "2010-06-30"),
        make_fill(109, "2010-07-01"),
    ]
    spells = [
        make_spell(101),
        make_spell(101),
        make_spell(102, end="2010-06-30"),
        make_spell(103, "2010-07-02"),
    ]
    input_dir = write_example_tables(
        tmp_path / "in", rx_claims=claims, spells=[*spells, make_spell(201)]
    )
    assert extracts.trace_drug_exposure(
        spark, input_dir, str(tmp_path / "out")
    ).isEmpty()
    (tmp_path / "in/rx_claims.parquet").unlink()
    exposure_df = extracts.trace_drug_exposure(
        spark, input_dir, str(tmp_path / "out"), codes=[OPIOID, "1"]
    )
    assert sorted(exposure_df.collect()) == [
        (OPIOID, 101, None, 2, 2, day("2010-03-01"), day("2010-07-01")),
        (OPIOID, 102, None, 1, 2, day("2010-03-01"), day("2010-06-30")),
    ]

"""Tests that the claims audit processes a bounded amount of data per task."""

import re

from kinrisk.operators import audits
from kinrisk.plans.deliveries import claims_quality_audit
from kinrisk.plans.sql import definition
from tests.comparison import assert_matches_sql
from tests.made_up import make_edge_case_tables, write_tables
from tests.plans import get_physical_plan, session_settings


def test_partition_count_scales_with_claims_size(spark, tmp_path, monkeypatch):
    # Add synthetic claims with a field set to null, then duplicate every claim and spell.
    tables = make_edge_case_tables(n_households=20)
    null_cols = ("enrolid", "ndcnum", "svcdate", "daysupp", "pddate")
    tables["rx_claims"] += [
        row | {col: None} for row in tables["rx_claims"][::7] for col in null_cols
    ]
    data_dir = write_tables(
        tmp_path, tables | {n: tables[n] * 2 for n in ("rx_claims", "spells")}
    )
    file_size = (tmp_path / "rx_claims.parquet").stat().st_size
    monkeypatch.setattr(audits, "CLAIM_BYTES_PER_TASK", file_size / 19.5)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        report_df = claims_quality_audit(spark, data_dir)
        plan = get_physical_plan(report_df)
        assert_matches_sql(report_df, data_dir, definition("claims_quality_audit"))
    # Expect four shuffles: claims, claim dates, and both sides of the enrollment join.
    assert len(re.findall(r"Exchange hashpartitioning\(.*, 20\)", plan)) == 4
    # Each claims scan must feed a shuffle before any aggregation.
    nodes = re.findall(r"Aggregate|Exchange \w+|FileScan parquet \[[^]]*svcdate", plan)
    scan_consumers = [
        nodes[i - 1] for i, node in enumerate(nodes) if node.startswith("FileScan")
    ]
    assert scan_consumers == ["Exchange hashpartitioning"] * 2


def test_audit_is_empty_without_claims(spark, empty):
    assert claims_quality_audit(spark, empty).isEmpty()

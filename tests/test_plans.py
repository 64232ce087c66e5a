"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from kinrisk.cli import jobs
from kinrisk.config import DEFAULT_STUDY_CONFIG
from kinrisk.operators import frames, membership
from kinrisk.operators.exposure import own_exposure
from kinrisk.operators.people import exclude_cohort, restrict_to_cohort
from kinrisk.operators.person_years import merge_masks
from kinrisk.plans.inputs import Inputs
from kinrisk.plans.study import Study
from kinrisk.sources.catalog import Catalog
from kinrisk.sources.scratch import materialize
from tests.comparison import assert_same_table
from tests.plans import sum_plan_metric, get_physical_plan, session_settings

PANEL_JOBS = [
    "exposure_panel",
    "analysis_panel",
    "comedication_covariates",
    "exposure_by_opioid_type",
    "household_dose",
]
RATE_JOBS = [
    "monthly_exposure_counts",
    "lookback_sensitivity",
    "outcome_definition_rates",
    "regional_rate_ratios",
    "duration_response_rates",
    "indication_rates",
    "dea_class_rates",
    "event_anchored_exposure",
    "bootstrap_rate_ratio",
    "emergency_inpatient_rates",
    "negative_control_rates",
    "dose_timeline",
]


@pytest.fixture(autouse=True)
def as_if_tables_were_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 999,
    }
    with session_settings(spark, settings):
        yield


def assert_scalable(plan):
    assert not re.search("Cartesian|NestedLoop|Python|MapIn", plan)
    (scan,) = re.findall(r"FileScan parquet \[(.*?)\].*rx_claims", plan)
    assert "pddate" not in scan
    assert not re.search(r"hashpartitioning\((xxhash64\()?(ndcnum|dx)#", plan)


@pytest.mark.parametrize("name", PANEL_JOBS + RATE_JOBS)
def test_claims_are_scanned_once_with_column_pruning_and_not_shuffled_by_code(
    spark, sample, name
):
    assert_scalable(get_physical_plan(jobs()[name](spark, sample)))


@pytest.mark.parametrize("name", PANEL_JOBS)
def test_person_months_are_exploded_after_last_shuffle(spark, sample, name):
    plan = get_physical_plan(jobs()[name](spark, sample))
    explode_match = re.search(r"Generate posexplode.*\[bit#\d+, month#", plan)
    assert "Exchange" not in plan[: explode_match.start()]


def test_study_arms_avoid_single_partition_exchange(spark, sample):
    study = Study(spark, sample, save=["cohort_enrollment"])
    for counts in (study.background_counts(), study.case_counts()):
        assert_scalable(get_physical_plan(counts))
        assert "SinglePartition" not in get_physical_plan(counts)


@pytest.mark.parametrize("name", ["event_anchored_exposure", "case_crossover"])
def test_only_case_household_fills_are_shuffled(spark, sample, name):
    plan = get_physical_plan(jobs()[name](spark, sample))
    below_first_shuffle = plan[
        plan.rindex("Exchange hash", 0, plan.index("rx_claims")) :
    ]
    assert re.search(r"BroadcastHashJoin .*member_id.*LeftSemi", below_first_shuffle)


def test_self_controls_filter_to_case_households_before_first_shuffle(spark, sample):
    plan = get_physical_plan(Inputs(spark, sample).patient_household_years())
    first_shuffle = plan.rindex("Exchange hash", 0, plan.index("spells.parquet"))
    upstream_lines = plan[first_shuffle : plan.index("rx_claims.parquet")].splitlines()[
        1:
    ]
    assert not any("Exchange hash" in line for line in upstream_lines)
    assert (
        sum(bool(re.search("member_id.*LeftSemi", line)) for line in upstream_lines)
        == 2
    )


def test_jobs_join_saved_panel_without_shuffling_it(spark, sample, tmp_path):
    Inputs(spark, sample).save_panel(str(tmp_path))
    for name in (
        "dose_response_rates",
        "dea_class_rates",
        "fatality_rates",
        "oversupply_rates",
    ):
        plan = get_physical_plan(
            jobs()[name](spark, Catalog(sample, store=str(tmp_path)))
        )
        above_panel = plan[: plan.index("analysis_years")]
        assert "Exchange" not in above_panel[above_panel.rindex("Join") :]
    assert not spark.catalog.listTables()


@pytest.mark.parametrize(
    ("match", "how"), [(restrict_to_cohort, "semi"), (exclude_cohort, "anti")]
)
@pytest.mark.parametrize("max_bytes", [membership.MAX_FILTER_BYTES, 512])
def test_large_cohort_prefilter_limits_shuffled_rows(
    spark, monkeypatch, match, how, max_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(membership, "MAX_FILTER_BYTES", max_bytes)
    claims = spark.range(100_000).selectExpr(
        "nullif(id div 2 - 500, 0) AS enrolid", "id AS claim"
    )
    cohort = spark.range(2000).selectExpr("nullif(id % 1000 * 50 - 500, 0) AS enrolid")
    matched = match(claims, cohort)
    assert_same_table(matched.toArrow(), claims.join(cohort, "enrolid", how).toArrow())
    n_false_positives = (
        sum_plan_metric(matched, "Exchange", "shuffleRecordsWritten") - 3 * 999
    )
    assert 0 <= n_false_positives < (1000 if max_bytes > 512 else 20_000)


def test_only_tables_known_to_be_small_are_broadcast(spark):
    def get_join_plan(n_rows):
        return get_physical_plan(
            spark.range(10).join(frames.broadcast_if_small(spark.range(n_rows)), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(1000)
    assert "BroadcastHashJoin" not in get_join_plan(10**9)


def test_cohort_over_row_limit_is_not_broadcast_despite_small_files(spark):
    cohort = materialize(
        spark.range(frames.MAX_BROADCAST_ROWS + 1).selectExpr("7L AS enrolid")
    )
    plan = get_physical_plan(restrict_to_cohort(spark.range(9).toDF("enrolid"), cohort))
    (broadcast,) = re.findall("BroadcastHashJoin.*", plan)
    assert "filter_page" in broadcast and re.search("SortMergeJoin.*member_id", plan)


def test_hot_key_is_partially_aggregated_before_first_shuffle(spark):
    date_expr = "date_add(DATE '2001-01-01', int(id % 7000)) AS svcdate"
    fills = spark.range(0, 1_000_000, numPartitions=4).selectExpr(
        "101L AS enrolid", date_expr
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        packed = merge_masks(
            own_exposure(fills, DEFAULT_STUDY_CONFIG.calendar, days=30)
        )
        assert sorted(row.year for row in packed.collect()) == [
            2000,
            2005,
            2010,
            2015,
            2020,
        ]
    node = packed._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert node.metrics().apply("shuffleRecordsWritten").value() == 4 * 5


@pytest.mark.parametrize("match", [restrict_to_cohort, exclude_cohort])
def test_skew_join_splits_hot_key_when_cohort_is_too_large_to_broadcast(
    spark, monkeypatch, match
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    claims = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 7, id) AS enrolid", "xxhash64(id) AS x"
    )
    cohort = spark.range(1000).toDF("enrolid")
    skew_settings = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, skew_settings):
        matched = match(claims, cohort)
        matched.toArrow()
    assert "skew=true" in get_physical_plan(matched)

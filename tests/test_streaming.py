"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff

from kinrisk.operators import events
from kinrisk.operators.codes import filter_by_codes
from kinrisk.operators.events import unify_encounters
from kinrisk.operators.households import with_household_id
from kinrisk.operators.intervals import merge_periods
from kinrisk.operators.supply import build_supply_periods
from kinrisk.plans import feeds, outcomes, prescriptions, worksheets
from kinrisk.plans.inputs import Inputs
from kinrisk.streaming import arrivals, fills, overdoses, periods
from kinrisk.streaming.arrivals import read_input_stream
from tests.comparison import assert_same_table
from tests.faults import Stop, stop_before_publishing
from tests.made_up import (
    make_edge_case_tables,
    day,
    make_fill,
    write_records,
    write_tables,
)

STREAMED_TABLES = ("rx_claims", "inpatient_visits", "outpatient_visits")


class StreamingHarness:
    """Manage landing directories and start the streaming jobs that read from them."""

    def __init__(self, inputs, folder):
        self.inputs = inputs
        self.folder = folder
        self.n_files = 0
        self.output = str(folder / "output")
        for table in STREAMED_TABLES:
            (folder / table).mkdir()

    def deliver(self, **tables):
        for table, records in tables.items():
            self.n_files += 1
            write_records(
                self.folder / table / f"{self.n_files}.parquet", table, records
            )

    def stream(self, table):
        return read_input_stream(
            self.inputs.spark, str(self.folder / table), table, files_per_batch=1
        )

    def encounters(self):
        visits_df = unify_encounters(
            self.stream("inpatient_visits"), self.stream("outpatient_visits")
        )
        return filter_by_codes(
            visits_df, "dx", self.inputs.overdose_codes().select("code")
        )

    def extracted_fills(self):
        codes = self.inputs.opioid_codes
        dictionary_df = self.inputs.table("drug_dictionary")
        return fills.stream_extract_fills(
            self.stream("rx_claims"), codes, dictionary_df, self.output
        )

    def household_exposure(self, **options):
        claims_df = self.stream("rx_claims")
        codes = self.inputs.opioid_codes
        return fills.stream_household_exposure(claims_df, codes, self.output, **options)

    def episodes(self, **options):
        claims_df = self.stream("rx_claims")
        codes = self.inputs.opioid_codes
        return fills.stream_fill_episodes(claims_df, codes, self.output, **options)

    def incident_events(self):
        crosswalk_df = self.inputs.table("crosswalk")
        return overdoses.stream_incident_events(
            self.encounters(), crosswalk_df, self.output
        )

    def exposed_overdoses(self):
        opioid_fills_df = filter_by_codes(
            self.stream("rx_claims"), "ndcnum", self.inputs.opioid_codes
        )
        crosswalk_df = self.inputs.table("crosswalk")
        return overdoses.stream_exposed_overdoses(
            opioid_fills_df, self.encounters(), crosswalk_df, self.output
        )

    def replay_awkward_tables(self, start_stream, stop_at=None):
        """Stream the edge-case rows in three random splits, with a restart and a replayed batch."""
        tables = make_edge_case_tables()
        rng = random.Random(5)
        shuffled = {
            name: rng.sample(tables[name], len(tables[name]))
            for name in STREAMED_TABLES
        }
        splits = [
            {name: rows[i::3] for name, rows in shuffled.items()} for i in range(3)
        ]
        self.deliver(**splits[0])
        start_stream().result()
        # Delete the commit log entries so that Spark replays the completed batch.
        for entry in (self.folder / "output/checkpoint/commits").iterdir():
            entry.unlink()
        self.deliver(**splits[1])
        self.deliver(**splits[2])
        if stop_at:
            expected_failure = pytest.raises(StreamingQueryException, match="Stop")
            with stop_before_publishing(stop_at), expected_failure:
                start_stream().result()
        return start_stream().result()


@pytest.fixture
def feed(spark, awkward, tmp_path):
    return StreamingHarness(Inputs(spark, awkward), tmp_path)


def fill_days(inputs):
    return set(inputs.opioid_fills.select("enrolid", "svcdate").dropna().collect())


def test_fills_are_appended_exactly_once(feed):
    actual_df = feed.replay_awkward_tables(feed.extracted_fills)
    expected_df = feed.inputs.dosed_fills().withColumn(
        "lag_days", datediff("pddate", "svcdate")
    )
    assert_same_table(
        actual_df.toArrow(), expected_df.select(actual_df.columns).toArrow()
    )


def test_household_exposure_matches_day_by_day_reference(feed):
    fills_by_household_month = defaultdict(set)
    for enrolid, fill_date in fill_days(feed.inputs):
        for exposure_date in (fill_date + timedelta(days) for days in range(31)):
            if exposure_date.day == 1:
                fills_by_household_month[enrolid // 100, exposure_date].add(
                    (enrolid, fill_date)
                )
    expected = []
    for key, pairs in sorted(fills_by_household_month.items()):
        fillers = {enrolid for enrolid, _ in pairs}
        sole_filler = min(fillers) if len(fillers) == 1 else None
        expected.append(
            (
                *key,
                len(pairs),
                len(fillers),
                sole_filler,
                max(date for _, date in pairs),
            )
        )
    actual_df = feed.replay_awkward_tables(
        feed.household_exposure, stop_at="0000000002"
    )
    assert sorted(actual_df.collect()) == expected


def test_episodes_match_batch_job(spark, awkward, feed):
    actual_df = feed.replay_awkward_tables(feed.episodes)
    expected_df = prescriptions.fill_episodes(spark, awkward).drop("n_days")
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def test_episodes_match_batch_job_across_snapshots(spark, awkward, feed, monkeypatch):
    monkeypatch.setattr(periods, "FILES_PER_SNAPSHOT", 1)
    expected = prescriptions.fill_episodes(spark, awkward).drop("n_days").toArrow()
    assert_same_table(feed.replay_awkward_tables(feed.episodes).toArrow(), expected)
    with stop_before_publishing("/snapshot/"), pytest.raises(Stop):
        feed.episodes()
    compacted_df = feed.episodes().result()
    # Zero out the compacted change files so that the read fails if it still opens any of them.
    for path in (feed.folder / "output/changes").glob("*.parquet"):
        path.write_bytes(bytes(path.stat().st_size))
    assert_same_table(compacted_df.toArrow(), expected)


def test_long_running_stream_writes_snapshots_while_awaiting_termination(
    feed, monkeypatch
):
    monkeypatch.setattr(periods, "FILES_PER_SNAPSHOT", 1)
    monkeypatch.setattr(arrivals, "UPKEEP_SECONDS", 1)
    stream = feed.episodes(every="100 milliseconds")
    dates = ["2010-01-01", "2010-01-20"]

    def deliver_and_compact():
        feed.deliver(rx_claims=[make_fill(101, dates.pop())])
        stream.query.processAllAvailable()
        stream.upkeep()
        if not dates:
            stream.query.stop()

    try:
        actual_df = replace(stream, upkeep=deliver_and_compact).result()
    finally:
        stream.query.stop()
    assert [row.n_fills for row in actual_df.collect()] == [2]
    assert len(list(feed.folder.glob("output/snapshot/log/*.json"))) == 2


def test_uncommitted_changes_from_failed_batch_are_ignored(feed):
    for fill_date in ("2010-01-01", "2010-01-20"):
        feed.deliver(rx_claims=[make_fill(101, fill_date)])
    feed.episodes().result()
    # Simulate a crash after the second batch wrote its files and state but before any log entry.
    for log_dir in ("checkpoint/commits", "changes/_spark_metadata"):
        for entry in ("1", ".1.crc"):
            (feed.folder / "output" / log_dir / entry).unlink()
    assert [row.n_fills for row in feed.episodes().result().collect()] == [2]


@pytest.mark.parametrize("files_per_snapshot", [1, periods.FILES_PER_SNAPSHOT])
def test_streamed_spells_match_batch_job_with_null_keys_and_large_ids(
    spark, tmp_path, monkeypatch, files_per_snapshot
):
    monkeypatch.setattr(periods, "FILES_PER_SNAPSHOT", files_per_snapshot)
    records = make_edge_case_tables()["enrollment_detail"]
    records += [records[0] | {"new_enrolid": 2**62 + n, "msa": None} for n in range(2)]
    random.Random(2).shuffle(records)
    folder = write_tables(tmp_path, {"enrollment_detail": records})
    for part in range(2):
        landing_path = tmp_path / f"landing/enrollment_detail/{part}.parquet"
        write_records(landing_path, "enrollment_detail", records[part::2])
        actual_df = feeds.stream_enrollment_spells(spark, folder, str(tmp_path / "out"))
    assert_same_table(
        actual_df.toArrow(), worksheets.collapse_enrollment(spark, folder).toArrow()
    )


def test_late_fill_updates_one_key_and_appends_three_rows(spark, feed):
    dates = "2009-12-01", "2010-02-19"
    feed.deliver(
        rx_claims=[
            make_fill(enrolid, date) for enrolid in range(100, 150) for date in dates
        ]
    )
    files_before = set(feed.episodes().result().inputFiles())
    feed.deliver(rx_claims=[make_fill(101, "2010-01-10")] * 30_000)
    stream = feed.episodes()
    files_after = set(stream.result().inputFiles())
    (state,) = stream.query.lastProgress.stateOperators
    assert (state.numRowsUpdated, state.numRowsTotal) == (
        1,
        50,
    ) and files_before < files_after
    appended = (
        spark.read.parquet(*files_after - files_before)
        .select("change", "n_records")
        .collect()
    )
    assert sorted(appended) == [(-1, 1), (-1, 1), (1, 30_002)]
    with pytest.raises(ValueError, match="was built with"):
        feed.episodes(gap_days=7)


def test_keys_sharing_state_row_keep_separate_periods(spark, feed):
    def start_stream(n_groups=3):
        supply_df = build_supply_periods(feed.stream("rx_claims"))
        return periods.stream_periods(
            supply_df, ["enrolid"], feed.output, 30, n_groups=n_groups
        )

    actual_df = feed.replay_awkward_tables(start_stream)
    expected_df = merge_periods(
        build_supply_periods(feed.inputs.table("rx_claims")), ["enrolid"], 30
    )
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())

    feed.deliver(rx_claims=[make_fill(-7, "1969-12-25")])
    stream = start_stream()
    appended_df = spark.read.parquet(
        *set(stream.result().inputFiles()) - set(actual_df.inputFiles())
    )
    assert appended_df.select("enrolid", "dtstart", "change").collect() == [
        (-7, day("1969-12-25"), 1)
    ]
    assert stream.query.lastProgress.stateOperators[0].numRowsTotal == 3
    with pytest.raises(ValueError, match="was built with"):
        start_stream(n_groups=4)


def test_pre_shuffle_merge_processes_one_batch_at_a_time():
    records = {
        "key": ["a", "b", "a", "a"],
        "first": [0, 31, 31, 60],
        "last": [30, 58, 58, 89],
    }
    batches = iter([pa.record_batch(records)] * 3)
    merged = next(periods._premerge_batches(0, batches))
    assert len(list(batches)) == 2
    assert [tuple(row.values()) for row in merged.to_pylist()] == [
        ("a", 0, 58, 2),
        ("a", 60, 89, 1),
        ("b", 31, 58, 1),
    ]


def test_incident_events_match_batch_job(spark, awkward, feed):
    actual_df = feed.replay_awkward_tables(feed.incident_events, stop_at="0000000002")
    expected_df = (
        outcomes.overdose_events(spark, awkward)
        .filter("incident")
        .select(actual_df.columns)
    )
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def test_pairs_are_emitted_exactly_once_after_failure_between_writes(feed):
    enrollee_fill_dates = fill_days(feed.inputs)
    expected = {
        (
            event.enrolid,
            event.admdate,
            filler,
            fill_date,
            (event.admdate - fill_date).days,
        )
        for event in feed.inputs.overdoses().collect()
        for filler, fill_date in enrollee_fill_dates
        if filler != event.enrolid and filler // 100 == event.enrolid // 100
        if 0 <= (event.admdate - fill_date).days <= 30
    }
    actual_df = feed.replay_awkward_tables(
        feed.exposed_overdoses, stop_at="pairs/log/0000000002"
    )
    assert sorted(actual_df.collect()) == sorted(expected)


def test_late_fill_merges_two_episodes(feed):
    feed.deliver(rx_claims=[make_fill(101, "2009-12-01"), make_fill(101, "2010-02-19")])
    assert feed.episodes().result().count() == 2
    feed.deliver(rx_claims=[make_fill(101, "2010-01-10")])
    merged_episode = (101, day("2009-12-01"), day("2010-02-28"), 3, "chronic")
    assert feed.episodes().result().collect() == [merged_episode]


def test_late_visit_in_washout_period_retracts_incident_case(feed):
    visit = {
        "new_enrolid": feed.inputs.table("crosswalk").first().new_enrolid,
        "dx": "E8500",
    }
    for visit_date in (day("2011-03-01"), day("2010-06-01")):
        feed.deliver(outpatient_visits=[visit | {"svcdate": visit_date}])
        assert [row.admdate for row in feed.incident_events().result().collect()] == [
            visit_date
        ]


@pytest.mark.parametrize(
    ("job", "module", "step", "table"),
    [
        (StreamingHarness.household_exposure, fills, "_combine", "rx_claims"),
        (StreamingHarness.incident_events, events, "event_gaps", "outpatient_visits"),
        (StreamingHarness.exposed_overdoses, overdoses, "_pairs", "rx_claims"),
    ],
)
def test_late_row_reprocesses_only_its_household(
    feed, monkeypatch, job, module, step, table
):
    def make_records(enrollees, date):
        visit = {"dx": "E8500", "svcdate": day(date)}
        return {
            "rx_claims": [make_fill(row.enrolid, date) for row in enrollees],
            "outpatient_visits": [
                visit | {"new_enrolid": row.new_enrolid} for row in enrollees
            ],
        }

    all_enrollees = feed.inputs.table("crosswalk").collect()
    feed.deliver(**make_records(all_enrollees, "2010-03-20"))
    job(feed).result()

    processed_households = set()
    original_step = getattr(module, step)

    def spy_on_step(*args):
        for df in filter(lambda arg: isinstance(arg, DataFrame), args):
            keyed_df = df if "efamid" in df.columns else with_household_id(df)
            processed_households.update(row.efamid for row in keyed_df.collect())
        return original_step(*args)

    monkeypatch.setattr(module, step, spy_on_step)
    feed.deliver(**{table: make_records(all_enrollees[:1], "2010-03-01")[table]})
    job(feed).result()
    assert processed_households == {all_enrollees[0].enrolid // 100}


def test_stream_with_trigger_interval_is_readable_while_running(feed):
    stream = feed.household_exposure(every="100 milliseconds")
    try:
        for filler, sole_filler in ((101, 101), (102, None)):
            feed.deliver(rx_claims=[make_fill(filler, "2010-03-15")])
            stream.query.processAllAvailable()
            assert [row.sole_filler for row in stream.read().collect()] == [sole_filler]
    finally:
        stream.query.stop()

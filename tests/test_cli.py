"""Tests for the command-line interface."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kinrisk.cli import jobs, main
from tests.made_up import OPIOID, make_fill, write_database, write_records


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "study_run" in jobs() and all(f"  {name}\n" in help_text for name in jobs())


def test_prints_result_without_output_dir(sample, capsys):
    main(["study_attrition", sample])
    assert "two_members" in capsys.readouterr().out


def test_passes_config_to_job_and_writes_result(spark, sample, tmp_path):
    year_args = ["--first-year", "2010", "--last-year", "2010"]
    main(["monthly_volume", sample, "--output", str(tmp_path), *year_args])
    assert spark.read.parquet(str(tmp_path / "monthly_volume")).count() == 12


def test_staged_job_writes_stages_to_output_dir(sample, tmp_path):
    main(["outcome_code_set", sample, "--output", str(tmp_path)])
    assert list(tmp_path.glob("outcome_code_set/*/*.csv"))


def test_accepts_job_params_and_lists_valid_names_on_typo(
    spark, sample, tmp_path, capsys
):
    main(
        [
            "washout_sensitivity",
            sample,
            "--output",
            str(tmp_path),
            "--set",
            "washouts=[10, 20]",
        ]
    )
    output_rows = spark.read.parquet(str(tmp_path / "washout_sensitivity")).collect()
    assert {row.washout_days for row in output_rows} == {10, 20}
    with pytest.raises(SystemExit):
        main(["washout_sensitivity", sample, "--set", "washout=10"])
    assert "are: washouts" in capsys.readouterr().err


def test_rejects_study_settings_unused_by_job(sample, capsys):
    with pytest.raises(SystemExit):
        main(["daily_dose", sample, "--corrected"])
    assert "does not depend on the study settings" in capsys.readouterr().err


def test_invalid_schema_exits_with_error_message(tmp_path, capsys):
    pq.write_table(pa.table({"enrolid": [1]}), tmp_path / "spells.parquet")
    with pytest.raises(SystemExit):
        main(["study_attrition", str(tmp_path)])
    assert "spells lacks column dtstart" in capsys.readouterr().err


def test_streaming_job_processes_new_files_on_each_run(awkward, tmp_path, capsys):
    for i, (date, expected_class) in enumerate(
        [("2010-01-01", "acute"), ("2010-02-01", "chronic")]
    ):
        write_records(
            tmp_path / f"rx_claims/{i}.parquet", "rx_claims", [make_fill(101, date)]
        )
        options = ["--output", str(tmp_path / "out"), "--set", f"landing={tmp_path}"]
        main(["stream_fill_episodes", awkward, *options])
        assert expected_class in capsys.readouterr().out


def test_loaded_option_reads_ingested_claims(awkward, tmp_path, capsys):
    claim = (424242, OPIOID, 14610, 1, 10, 1.0, 20.0, 0, 14610)
    write_database(tmp_path / "a.db", {"rx_core_ccae_10": [claim]})
    options = ["--output", str(tmp_path), "--set", f"databases={tmp_path}"]
    main(["ingest_claim_shards", awkward, *options])
    capsys.readouterr()
    main(["fill_episodes", awkward, "--loaded", f"rx_claims={tmp_path}/rx_claims"])
    assert "424242" in capsys.readouterr().out

"""Tests for the command-line interface."""

import inspect

import pytest
from pyspark.sql import DataFrame

from fleetgauge import cli
from fleetgauge.commands import JOBS, REPORTS
from fleetgauge.sources.store import read_analytics
from tests.comparing import assert_rows_equal
from tests.making import make_datapoint, write_files, write_rows


@pytest.fixture
def run(spark):
    return lambda command: cli.main(command.split())


@pytest.fixture
def store(tmp_path):
    return write_rows(
        tmp_path / "store.parquet",
        [make_datapoint(1, 1, "-80"), make_datapoint(2, 2, "-90")],
    )


@pytest.mark.parametrize("name", [*JOBS, *REPORTS])
def test_every_command_has_help_and_a_reader_for_each_input(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert f"fleetgauge {name}" in capsys.readouterr().out
    parameters = inspect.signature((JOBS | REPORTS)[name]).parameters.values()
    assert {
        param.name for param in parameters if param.annotation is DataFrame
    } <= cli.READERS.keys()


def test_logs_are_loaded_and_analyzed(spark, run, tmp_path):
    landing_dir = write_files(
        tmp_path / "drop",
        {"status.csv": ["ch;a;x;x;9|5", "ch;a;x;x;10|6", "ch;a;x;x;99|0"]},
    )
    assert (
        run(
            f"load --source {landing_dir} --target {tmp_path}/store --quarantine {tmp_path}/bad"
        )
        == 0
    )
    run(
        f"analyze --source {tmp_path}/store --target {tmp_path}/out --as-of 1800000 --hours 0.5 --text-extremes"
    )
    assert_rows_equal(
        read_analytics(spark, f"{tmp_path}/out").select("stats.count", "stats.max"),
        [(2, 9.0)],
    )


def test_report_is_written_to_parquet_or_stdout(spark, run, store, tmp_path, capsys):
    run(f"percentiles --datapoints {store} --shares low=0.1 --output {tmp_path}/out")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out").select("low"), [(-89.0,)])
    run(f"gaps --datapoints {store} --period 0 12345 --longer-than 100")
    assert "12343" in capsys.readouterr().out


def test_streaming_job_processes_available_data_and_exits(spark, run, store, tmp_path):
    run(
        f"live-export --feed {store} --target {tmp_path}/out --checkpoint {tmp_path}/progress"
    )
    assert spark.read.text(f"{tmp_path}/out").count() == 2


def test_builtin_query_runs_by_name(run, hostile_folder, capsys):
    run(f"query --name stream_catalog --data-dir {hostile_folder}")
    assert "continuous" in capsys.readouterr().out


def test_exit_codes_distinguish_missing_snapshot_from_invalid_arguments(
    run, store, tmp_path, capsys
):
    assert run("liveness --table never_published") == 1
    with pytest.raises(SystemExit, match="2"):
        run(f"clone --source {store} --target {tmp_path}/out --as-of 0 --hours -1")
    assert "hours must be a positive" in capsys.readouterr().err

"""Tests for the command-line interface."""

import pytest

from riskframe import cli
from riskframe.catalog import jobs
from riskframe.statements import statement
from tests.awkward import generate_edge_case_tables, write_rows
from tests.comparing import assert_matches_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_spark", lambda master: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == jobs().keys() and all(
        description.endswith(".") for description in listed_jobs.values()
    )


def test_run_prints_and_saves_result(spark, awkward, tmp_path, capsys):
    cli.main(
        [
            "run",
            "event_days",
            "--input",
            awkward,
            "--output",
            str(tmp_path),
            "--save-to",
            f"{tmp_path}/days",
        ]
    )
    assert "event_date" in capsys.readouterr().out
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/days"), statement("event_days"), awkward
    )


def test_run_passes_settings_to_job(spark, awkward, tmp_path):
    cli.main(
        [
            "run",
            "prepare_sets",
            "--input",
            awkward,
            "--output",
            str(tmp_path),
            "--test-year",
            "2019",
        ]
    )
    assert {row.year for row in spark.read.parquet(f"{tmp_path}/train").collect()} == {
        2018
    }


def test_invalid_arguments_exit_with_error_message(awkward, tmp_path):
    with pytest.raises(SystemExit, match="holds none of the tables"):
        cli.main(
            ["run", "event_days", "--input", str(tmp_path), "--output", str(tmp_path)]
        )
    with pytest.raises(SystemExit, match="folds must be at least 1"):
        cli.main(
            [
                "run",
                "event_days",
                "--input",
                awkward,
                "--output",
                str(tmp_path),
                "--folds",
                "0",
            ]
        )


def test_stream_processes_available_data_and_stops(spark, awkward, tmp_path):
    write_rows(
        tmp_path / "inbox/flights.parquet/0.parquet",
        "flights",
        generate_edge_case_tables()["flights"],
    )
    path_args = [
        "--input",
        awkward,
        "--output",
        str(tmp_path),
        "--inbox",
        f"{tmp_path}/inbox",
    ]
    cli.main(
        [
            "stream",
            "stream_clean_flights",
            *path_args,
            "--save-to",
            f"{tmp_path}/flights",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/flights"),
        statement("stream_clean_flights"),
        awkward,
    )


def test_sql_queries_pipeline_stages(awkward, awkward_output, capsys):
    path_args = ["--input", awkward, "--output", awkward_output]
    cli.main(
        [
            "sql",
            "SELECT tz_timezone FROM airport_stations WHERE iata = 'SJU';",
            *path_args,
        ]
    )
    assert "America/Puerto_Rico" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no_such_stage"):
        cli.main(["sql", "SELECT * FROM no_such_stage", *path_args])

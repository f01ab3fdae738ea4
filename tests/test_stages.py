"""Tests for persisted stages: reuse, recovery after interruption, schema validation and the shared directory."""

import json
import os
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from riskframe.plans.cleaning import merge
from riskframe.plans.cleaning.airports import airport_stations, load_airports
from riskframe.plans.cleaning.flights import clean_flights
from riskframe.plans.cleaning.split import prepare_sets
from riskframe.plans.run import Run
from riskframe.session import run_concurrently
from riskframe.sources import files
from riskframe.sources.parquet import (
    keep,
    materialize_all,
    read_validated,
    scratch_tables,
)
from riskframe.sources.schemas import LONG, STRING, SchemaError, build_schema
from riskframe.statements import statement
from tests.awkward import (
    generate_edge_case_tables,
    make_flight,
    write_rows,
    write_tables,
)
from tests.comparing import assert_matches_sql, run_reference_sql

ID_SCHEMA = build_schema(id=LONG)


def test_interrupted_run_resumes_without_losing_or_duplicating_rows(
    spark, awkward, tmp_path
):
    # Interrupt after the merged rows are written, but before the stage is marked complete.
    with mock.patch.object(
        merge, "row_counts", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        prepare_sets(spark, awkward, output_dir=tmp_path)
    assert list((tmp_path / "flight_weather_merge").glob("*.parquet"))

    counts = run_reference_sql("cleaning_funnel", awkward).set_index("step").row_count
    assert prepare_sets(spark, awkward, output_dir=tmp_path).collect() == [
        ("clean_flights", counts["flights_clean"], True),
        ("hourly_weather", counts["weather_hourly"], True),
        ("flight_weather_merge", counts["merged"], False),
        ("train", counts["train"], False),
        ("test", counts["test"], False),
    ]
    stored_df = spark.read.parquet(f"{tmp_path}/flight_weather_merge").drop(
        "reported_arr_delay"
    )
    assert_matches_sql(stored_df, statement("flight_weather_merge"), awkward)
    assert all(
        row.reused
        for row in prepare_sets(spark, awkward, output_dir=tmp_path).collect()
    )
    assert json.loads((tmp_path / "reports/clean_flights.json").read_text()) == {
        "raw": counts["flights_raw"],
        "labelled": counts["flights_labelled"],
        "without_repeats": counts["flights_clean"],
    }


def test_train_set_is_stored_in_arrival_order(spark, awkward, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert not any(
        row.reused
        for row in prepare_sets(spark, awkward, output_dir=tmp_path).collect()
    )
    part_files = sorted((tmp_path / "train").glob("*.parquet"))
    arrivals = [
        time
        for path in part_files
        for time in pq.read_table(path)["sched_arr_utc"].to_pylist()
    ]
    assert len(part_files) > 1 and arrivals == sorted(arrivals)


def test_merge_that_duplicates_flights_fails_reconciliation(spark, awkward, tmp_path):
    def duplicate_weather(weather_df, original_typed_weather=merge.typed_weather):
        return original_typed_weather(weather_df.union(weather_df))

    with mock.patch.object(merge, "typed_weather", duplicate_weather), pytest.raises(
        merge.ReconciliationError
    ):
        merge.flight_weather_merge(spark, awkward, output_dir=tmp_path)
    assert not (tmp_path / "flight_weather_merge" / files.COMPLETE_MARKER).exists()


def test_stage_is_rebuilt_when_corrupted_or_dependencies_change(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", {"flights": [make_flight("2019-01-01", 1, "A", "B")]}
    )

    def triggers_build(**options):
        run = Run(spark, input_dir, tmp_path / "out", **options)
        run.stage("ids", ID_SCHEMA, lambda: spark.range(3), settings=["test_year"])
        return not run.reused

    assert [
        triggers_build(),
        triggers_build(),
        triggers_build(lag_days=5),
        triggers_build(rebuild={"ids"}),
    ] == [True, False, False, True]
    assert [triggers_build(test_year=2020), triggers_build(test_year=2020)] == [
        True,
        False,
    ]
    write_tables(tmp_path / "in", {"flights": []})
    assert [triggers_build(test_year=2020), triggers_build(test_year=2020)] == [
        True,
        False,
    ]
    next((tmp_path / "out/ids").glob("*.parquet")).write_bytes(b"")
    assert triggers_build(test_year=2020)


def test_stage_is_rebuilt_when_raw_file_is_rewritten_with_same_size(spark, tmp_path):
    table_dir = tmp_path / "in/flights.parquet"
    file_sizes = set()
    for dest in ("CHI", "SJU"):
        write_rows(
            table_dir / "part.parquet",
            "flights",
            [make_flight("2019-01-01", 1, "NYC", dest)],
        )
        file_sizes.add((table_dir / "part.parquet").stat().st_size)
        os.utime(table_dir, (0, 0))
        run = Run(spark, tmp_path / "in", tmp_path / "out")
        assert (
            run.stage(
                "dests", build_schema(dest=STRING), lambda run=run: run.raw("flights")
            )
            .first()
            .dest
            == dest
        )
    assert len(file_sizes) == 1


def test_missing_raw_column_raises_instead_of_writing_empty_stage(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        {
            **generate_edge_case_tables(),
            "flights": [make_flight("2019-01-01", 1, "NYC", "CHI")],
        },
    )
    pq.write_table(
        pq.read_table(tmp_path / "flights.parquet").drop_columns("cancelled"),
        tmp_path / "flights.parquet",
    )
    with pytest.raises(SchemaError, match="cancelled should be double but is missing"):
        clean_flights(spark, input_dir, output_dir=tmp_path / "out")
    assert not (tmp_path / "out/clean_flights").exists()


def test_stage_removes_only_its_own_intermediate_tables(spark, tmp_path):
    def build():
        return keep(materialize_all(ids=upstream_df)[0], "ids")

    scratch_dir = Path(files.get_shared_dir(spark).removeprefix("file:"), "riskframe")
    existing_paths = set(scratch_dir.glob("*"))
    with scratch_tables(spark) as persist_result:
        upstream_df = keep(spark.range(3), "earlier")
        stored_df = Run(spark, tmp_path, tmp_path / "out").stage(
            "ids", ID_SCHEMA, build
        )
        assert [
            path.name.partition("-")[0]
            for path in set(scratch_dir.glob("*")) - existing_paths
        ] == ["earlier"]
        result_df = persist_result(upstream_df, "result")
    assert (
        len(set(scratch_dir.glob("*")) - existing_paths) == 1
        and stored_df.count() == result_df.count() == 3
    )


def test_rerun_removes_stale_year_partitions(spark, configure, tmp_path):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for day in ("2018-05-05", "2019-05-05"):
        input_dir = write_tables(
            tmp_path / day,
            {
                **generate_edge_case_tables(),
                "flights": [make_flight(day, 1, "NYC", "CHI")] * 2,
            },
        )
        year_counts_df = merge.year_folder_counts(
            spark, input_dir, output_dir=tmp_path / "out"
        )
    assert year_counts_df.collect() == [(2019, 1, 0, 1, 1)]


def test_stage_is_built_once_across_threads(spark, tmp_path):
    run = Run(spark, tmp_path)
    build = mock.Mock(return_value=spark.range(3))
    assert (
        run_concurrently(
            spark, [lambda: run.stage("ids", ID_SCHEMA, build).count()] * 4
        )
        == [3] * 4
    )
    build.assert_called_once()


def test_schema_validation_reports_all_errors_and_is_case_insensitive(spark, tmp_path):
    spark.range(1).selectExpr("id AS ID", "1 AS code", "2 AS extra").write.parquet(
        f"{tmp_path}/flights.parquet"
    )
    assert read_validated(spark, f"{tmp_path}/fli*", ID_SCHEMA).columns == ["id"]
    with pytest.raises(
        SchemaError,
        match="code should be string but is int; name should be string but is missing",
    ):
        read_validated(
            spark,
            f"{tmp_path}/flights.parquet",
            build_schema(id=LONG, code=STRING, name=STRING),
        )
    with pytest.raises(SchemaError, match="fl_date"):
        prepare_sets(spark, tmp_path, output_dir=tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_reads_raw_flights_partitioned_by_year(spark, awkward, tmp_path):
    lookups = {
        name: generate_edge_case_tables()[name]
        for name in ("airports", "station_neighbors")
    }
    spark.read.parquet(f"{awkward}/flights.parquet").write.partitionBy("year").parquet(
        f"{tmp_path}/flights.parquet"
    )
    assert_matches_sql(
        clean_flights(spark, write_tables(tmp_path, lookups)),
        statement("clean_flights"),
        awkward,
    )


def test_reads_airports_in_published_csv_format(spark, tmp_path):
    # Synthetic airport record.
    (tmp_path / "airports.csv").write_text(
        '1,"The ""Big"", Field",\\N,"United States","BIH","KBIH",37.5,-118.25,4124,-8,"A",\\N,"airport","User"\n'
    )
    input_dir = write_tables(
        tmp_path,
        {"station_neighbors": generate_edge_case_tables()["station_neighbors"]},
    )
    assert load_airports(spark, input_dir).select(
        "name", "city", "timezone"
    ).first() == ('The "Big", Field', None, "-8")
    assert airport_stations(spark, input_dir).select(
        "station_id", "tz_timezone"
    ).first() == ("010", "America/Los_Angeles")


def test_invalid_settings_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="lag_days"):
        Run(spark, tmp_path, lag_days=0)
    with pytest.raises(TypeError, match="lag"):
        Run(spark, tmp_path, lag=1)


def make_mock_session(master, conf):
    spark_context = mock.Mock(master=master)
    spark_context.getCheckpointDir.return_value = None
    spark_context.setCheckpointDir = (
        lambda path: spark_context.getCheckpointDir.configure_mock(return_value=path)
    )
    return mock.Mock(conf=conf, sparkContext=spark_context)


def test_shared_dir_uses_configured_checkpoint_dir():
    cluster_session = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert files.new_shared_path(cluster_session, "run").startswith(
        "hdfs:///shared/riskframe/run-"
    )


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(files.get_shared_dir(make_mock_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_dir(make_mock_session("yarn", {}))

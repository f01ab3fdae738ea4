"""Tests for streaming jobs: late and duplicate rows, mid-batch failures, and StreamTable upserts."""

from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from riskframe.plans.run import Run
from riskframe.sources import files
from riskframe.sources.schemas import DATE, INT, STRING, build_schema
from riskframe.statements import statement
from riskframe.streaming import table as stream_table
from riskframe.streaming.flights import (
    AircraftStatus,
    CarrierTrailingDelay,
    CleanFlights,
    DailyAirportDelays,
)
from riskframe.streaming.job import replay
from riskframe.streaming.table import StreamTable
from riskframe.streaming.weather import FlightWeatherMerge
from tests.awkward import (
    generate_edge_case_tables,
    make_flight,
    report,
    write_rows,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_rows,
    run_reference_sql,
)


def write_and_process_batch(job, inbox, batch_id, **rows_by_table):
    """Write one file per source table to the inbox and run the job until all available input is processed."""
    for table in job.reads:
        write_rows(
            inbox / f"{table}.parquet" / f"{batch_id}.parquet",
            table,
            rows_by_table.get(table, []),
        )
    job.start(str(inbox)).awaitTermination()


def test_table_reads_latest_committed_version_and_prunes_partitions(spark, tmp_path):
    table = StreamTable(
        spark,
        str(tmp_path),
        build_schema(key=STRING, day=DATE, value=INT),
        ["key"],
        date="day",
    )
    old_date = date(1969, 12, 31)
    new_date = date(2021, 1, 1)

    def make_batch(*rows):
        return create_df(spark, "key string, day date, value int", rows)

    assert table.read().isEmpty()
    table.upsert(make_batch(("a", old_date, 1), ("b", new_date, 1), ("c", None, 1)), 0)
    table.upsert(make_batch(("a", old_date, 2)), 1)
    assert collect_rows(table.upsert(make_batch(("a", old_date, 99)), 1)) == [
        ("a", old_date, 2)
    ]
    with mock.patch.object(files, "write_text"):
        table.upsert(make_batch(("b", new_date, 99)), 2)

    assert_same_rows(
        collect_rows(table.read()),
        [("a", old_date, 2), ("b", new_date, 1), ("c", None, 1)],
    )
    assert collect_rows(table.read(before=1, days={-1})) == [("a", old_date, 1)]
    assert len(table.versions(before=1, days={-1}).inputFiles()) == 1


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_table, "FOLDERS_PER_MERGE", 2)
    table = StreamTable(
        spark,
        str(tmp_path),
        build_schema(key=STRING, day=DATE, value=INT),
        ["key"],
        date="day",
    )
    day, expected = date(2021, 1, 1), {}
    for batch_id in range(5):
        rows = [
            ("revised", day, batch_id),
            (f"new {batch_id}", day if batch_id % 3 else None, batch_id),
        ]
        batch_df = create_df(spark, "key string, day date, value int", rows).coalesce(1)
        if batch_id == 3:
            with mock.patch.object(
                files, "write_text", side_effect=OSError
            ), pytest.raises(OSError):
                table.upsert(batch_df, batch_id)
            (tmp_path / "batch=3" / files.COMPLETE_MARKER).write_text(
                '{"period=145": [["merge=3"'
            )
            assert (tmp_path / "merge=3").exists()
            assert_same_rows(collect_rows(table.read()), expected.values())
        table.upsert(batch_df, batch_id)
        expected |= {row[0]: row for row in rows}
    assert_same_rows(collect_rows(table.read()), expected.values())
    input_files = table.versions(days={(day - date(1970, 1, 1)).days}).inputFiles()
    assert {path.split("/")[-3] for path in input_files} == {"merge=3", "batch=4"}


def test_folder_listings_and_reads_stay_low_as_batches_accumulate(
    spark, tmp_path, monkeypatch
):
    folder_counts = []
    matching_spy = mock.Mock(wraps=files.matching)
    read_json_spy = mock.Mock(wraps=files.read_json)

    def fake_read(_, folders):
        folder_counts.append(len(folders))
        return mock.Mock()

    def fake_write(_, df, folder):
        (tmp_path / folder / "period=0").mkdir(parents=True)

    # Stub out data I/O and exercise only the metadata logic, as hundreds of real batches would take minutes.
    monkeypatch.setattr(StreamTable, "_write", fake_write)
    monkeypatch.setattr(StreamTable, "_read", fake_read)
    monkeypatch.setattr(files, "matching", matching_spy)
    table = StreamTable(spark, str(tmp_path), build_schema(key=STRING), ["key"])
    for batch_id in range(256):
        table.insert_new(mock.Mock(), batch_id, {0})
    assert max(folder_counts) <= 3 * 7 and not any(
        "batch=*" in call.args[1] for call in matching_spy.call_args_list
    )

    monkeypatch.setattr(files, "read_json", read_json_spy)
    table.versions()
    assert folder_counts[-1] == 4 and read_json_spy.call_count < 20


@pytest.mark.parametrize(
    ("job_type", "last_table"),
    [
        (DailyAirportDelays, "counts"),
        (CarrierTrailingDelay, "hours"),
        (AircraftStatus, "aircraft"),
        (FlightWeatherMerge, "merged"),
    ],
)
def test_batch_retry_is_idempotent_after_commit_failure(
    spark, awkward, tmp_path, job_type, last_table
):
    def create_job():
        return job_type(Run(spark, awkward, tmp_path / "out"))

    def fail_before_last_marker(session, path, text, original_write=files.write_text):
        if f"/{last_table}/batch=1/" in path:
            raise OSError("the file system went away")
        original_write(session, path, text)

    tables = generate_edge_case_tables()
    inbox = tmp_path / "inbox"
    write_and_process_batch(
        create_job(), inbox, 0, **{name: rows[::2] for name, rows in tables.items()}
    )
    rows_before_failure = collect_rows(create_job().result())
    with mock.patch.object(files, "write_text", fail_before_last_marker), pytest.raises(
        StreamingQueryException
    ):
        write_and_process_batch(
            create_job(),
            inbox,
            1,
            **{name: rows[1::2] for name, rows in tables.items()},
        )
    assert_same_rows(collect_rows(create_job().result()), rows_before_failure)

    restarted_job = create_job()
    restarted_job.start(str(inbox)).awaitTermination()
    assert_matches_sql(restarted_job.result(), statement(job_type.name), awkward)


def test_late_weather_reports_update_stored_flight(spark, awkward, tmp_path):
    job = FlightWeatherMerge(Run(spark, awkward, tmp_path / "out"))
    night_flight = make_flight("2019-06-02", 1, "NYC", "CHI", crs_dep_time=100)

    def process_and_get_wind_speeds(batch_id, **rows_by_table):
        write_and_process_batch(job, tmp_path / "inbox", batch_id, **rows_by_table)
        return [row.hourly_wind_speed for row in job.result().collect()]

    def make_wind_reports(time, speed):
        return [report("007", f"2019-06-01T{time}", hourly_wind_speed=speed)]

    assert process_and_get_wind_speeds(0, flights=[night_flight]) == [None]
    assert process_and_get_wind_speeds(
        1, weather_reports=make_wind_reports("22:30:00", "5")
    ) == [5]
    assert process_and_get_wind_speeds(
        2, weather_reports=make_wind_reports("22:51:00", "6")
    ) == [6]
    assert process_and_get_wind_speeds(
        3, weather_reports=make_wind_reports("22:10:00", "7"), flights=[night_flight]
    ) == [6]


def test_late_flight_updates_affected_windows(spark, awkward, tmp_path):
    job = CarrierTrailingDelay(Run(spark, awkward, tmp_path / "out"))
    write_and_process_batch(
        job,
        tmp_path / "inbox",
        0,
        flights=[make_flight(f"2019-06-0{day}", 1, "NYC", "CHI") for day in (1, 3, 4)],
    )
    write_and_process_batch(
        job,
        tmp_path / "inbox",
        1,
        flights=[make_flight("2019-06-02", 1, "NYC", "CHI", dep_del15=1.0)],
    )
    window_stats = [(0, None), (1, 0.0), (1, 1.0), (1, 0.0)]
    expected = [
        ("AA", datetime(2019, 6, day, 12), 1, *stats)
        for day, stats in enumerate(window_stats, 1)
    ]
    assert_same_rows(collect_rows(job.result()), expected)
    assert job.hours.versions().filter("batch = 1").count() == 2


def test_year_partitioned_source_preserves_partition_column(spark, awkward, tmp_path):
    class YearFilteredFlights(CleanFlights):
        def source(self, **streams):
            return super().source(**streams).filter("year = 2021")

    spark.read.parquet(f"{awkward}/flights.parquet").write.partitionBy("year").parquet(
        f"{tmp_path}/flights.parquet"
    )
    job = YearFilteredFlights(Run(spark, awkward, tmp_path / "out"))
    job.start(str(tmp_path)).awaitTermination()
    expected = (
        run_reference_sql("clean_flights", awkward).query("year == 2021").flight_key
    )
    assert sorted(row.flight_key for row in job.result().collect()) == sorted(expected)


def test_replay_reads_multi_file_table_in_place_and_is_idempotent(
    spark, awkward, tmp_path
):
    tables = generate_edge_case_tables()
    flights = tables.pop("flights")
    for part in range(4):
        write_rows(
            tmp_path / f"in/flights.parquet/{part}.parquet", "flights", flights[part::4]
        )
    input_dir = write_tables(tmp_path / "in", tables)
    mtimes_by_run = []
    for _ in range(2):
        result_df = replay(
            CleanFlights(Run(spark, input_dir, tmp_path / "out")), batch_bytes=1
        )
        assert_matches_sql(result_df, statement("stream_clean_flights"), awkward)
        mtimes_by_run.append(
            {
                path: path.stat().st_mtime_ns
                for path in (tmp_path / "out").rglob("*.parquet")
            }
        )
    assert mtimes_by_run[0] == mtimes_by_run[1]
    assert {path.parts[-4:-2] for path in mtimes_by_run[0]} == {
        ("flights", f"batch={batch_id}") for batch_id in range(4)
    }

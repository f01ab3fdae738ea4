"""Tests for the query plan properties that let jobs scale to large, skewed data."""

import itertools
import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from riskframe.catalog import jobs
from riskframe.functions.packed import pack, unpack
from riskframe.operators.blocks import DATE_BLOCK, DateBlocks
from riskframe.operators.joins import join_lookup
from riskframe.operators.ordering import with_previous
from riskframe.plans.cleaning.flights import training_flights
from riskframe.plans.cleaning.weather import build_hourly_weather
from riskframe.plans.features.assembly import training_features
from riskframe.plans.run import Run
from riskframe.session import small_tasks
from riskframe.sources.parquet import BROADCAST_LIMIT_SETTING
from riskframe.statements import statement
from tests.comparing import assert_matches_sql, create_df, get_physical_plan


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        captured_plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured_plans


def test_flight_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward):
    plan = get_physical_plan(training_flights(Run(spark, awkward)).select("flight_key"))
    assert re.search(r"PushedFilters: .*In\(dep_del15.*LessThan\(year,2021\)", plan)
    assert "tail_num" not in plan and "arr_delay" not in plan


def test_aqe_splits_skewed_join_partition(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 60_000, 1, 8).selectExpr("id", "IF(id % 10 = 0, id, 7) AS key")
    joined_df = join_lookup(
        df,
        spark.range(100).selectExpr("id AS code", "-id AS value"),
        {"key": "code"},
        "id",
    )
    assert sum(row.value == -7 for row in joined_df.collect()) == 54_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_weather_is_partially_deduplicated_before_shuffle_and_remarks_are_pruned(
    spark, awkward
):
    plan = get_physical_plan(build_hourly_weather(Run(spark, awkward)))
    assert "EqualTo(report_type,FM-15)" in plan and "rem#" not in plan
    assert re.search(r"Arguments: \[hour_utc.*row_number\(\), 1, Partial", plan)


@pytest.mark.parametrize(
    "name", ["rolling_delay_rates", "latest_weather_both_ends", "overnight_turnarounds"]
)
def test_per_flight_jobs_avoid_cross_joins_global_windows_and_row_wise_udfs(
    spark, awkward, plans, name
):
    plans.append(get_physical_plan(jobs()[name](spark, awkward)))
    for plan in plans:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython",
            plan,
        )


@pytest.mark.parametrize(
    "name", ["flight_weather_merge", "lagged_airport_rates", "holiday_delay_effect"]
)
def test_jobs_match_reference_sql_with_broadcast_disabled(
    spark, awkward, configure, plans, name
):
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = jobs()[name](spark, awkward)
    assert not any(
        "Broadcast" in plan for plan in [*plans, get_physical_plan(result_df)]
    )
    assert_matches_sql(result_df, statement(name), awkward)


def test_features_join_one_table_per_endpoint_and_avoid_self_joins(
    spark, awkward, awkward_output, configure, plans
):
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    training_features(spark, awkward, output_dir=awkward_output)
    (plan,) = (plan for plan in plans if "prev_flight_delayed" in plan)
    join_keys = [
        re.findall(r"([a-z]\w*)#", keys.replace("_salt#", ""))
        for keys in re.findall("Left keys.*", plan)
    ]
    assert sorted(join_keys) == [
        ["flight_date"],
        ["flight_date", "dest"],
        ["flight_date", "origin"],
        ["origin"],
        ["predict_utc", "split", "op_carrier"],
    ]


def test_previous_row_lookup_and_date_joins_share_one_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    days = [
        None,
        *(date(1969, 11, 1) + timedelta(offset) for offset in (0, 1, 40, 70, 71, 500)),
    ]
    rows = [
        (row_id, [None, "", "a", "b", "c"][row_id % 5], days[row_id * row_id % 11 % 7])
        for row_id in range(40)
    ]
    df = create_df(spark, "id int, tail string, day date", rows)
    blocks = DateBlocks("day", 3)
    df = df.withColumns({"origin": F.col("id") % 2, "dest": F.col("id") % 3})
    lookup_df = create_df(
        spark,
        "day date, airport int, value int",
        [(day, 1, index) for index, day in enumerate(days)],
    )

    def enrich_flights(flights_df, blocks):
        flights_df = with_previous(
            flights_df, "tail", ["day", "id"], ["id"], False, blocks and DATE_BLOCK
        )
        for endpoint in ("origin", "dest"):
            values_df = lookup_df.withColumnRenamed("value", f"{endpoint}_value")
            flights_df = join_lookup(
                flights_df, values_df, {"day": "day", endpoint: "airport"}, "id", blocks
            )
        return flights_df.select("id", "previous", "origin_value", "dest_value")

    with small_tasks(spark, 0):
        partitioned_df = enrich_flights(blocks.assign(df, F.col("tail")), blocks)
        shuffle_keys = set(
            re.findall(r"hashpartitioning\((\w+)#", get_physical_plan(partitioned_df))
        )
        assert sorted(partitioned_df.collect()) == sorted(
            enrich_flights(df, None).collect()
        )
    assert shuffle_keys == {DATE_BLOCK, "tail", "_salt"}


def test_packed_strings_preserve_sort_order_and_round_trip(spark):
    # Synthetic strings containing the control characters used by the packed encoding.
    strings = [
        None,
        "",
        "\x00",
        "\x00a",
        "\x01",
        "\x02",
        "\x02a",
        "\x02c",
        "\x03",
        "a",
        "a\x00",
        "a\x02b",
        "ab",
        "é",
    ]
    pairs = list(itertools.product(strings, strings))
    packed_df = create_df(spark, "one string, two string", pairs[::-1]).select(
        pack(["one", "two"]).alias("both")
    )
    assert [
        tuple(row)
        for row in unpack(packed_df.orderBy("both"), "both", ["one", "two"]).collect()
    ] == pairs


def test_shuffle_partitions_scale_with_input_until_outermost_context_exits(
    spark, configure
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    original_conf = spark.conf.getAll
    with small_tasks(spark, 8 << 30):
        with small_tasks(spark, 8 << 30):
            assert spark.conf.get(
                "spark.sql.adaptive.advisoryPartitionSizeInBytes"
            ) == str(1 << 20)
        assert re.search(
            r"hashpartitioning\(id#\w+, 1024\)",
            get_physical_plan(spark.range(9).repartition("id")),
        )
    assert spark.conf.getAll == original_conf

"""Tests that large flight tables are joined and stored by date block, avoiding a second shuffle for features."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from riskframe.operators import blocks, ordering
from riskframe.operators.blocks import DATE_BLOCK, DateBlocks, date_blocks
from riskframe.plans.cleaning.merge import (
    flight_weather_merge,
    get_merged_flights_with_blocks,
)
from riskframe.plans.features.assembly import get_or_build_features
from riskframe.plans.run import Run
from riskframe.sources.parquet import BROADCAST_LIMIT_SETTING
from riskframe.statements import statement
from tests import test_scale
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_rows,
)

plans = test_scale.plans


def test_features_reuse_bucketing_of_merged_flights(
    spark, awkward, awkward_output, tmp_path, monkeypatch, configure, plans
):
    expected = collect_rows(get_or_build_features(Run(spark, awkward, awkward_output)))
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 20)
    monkeypatch.setattr(ordering, "HOT_KEY_SHARE", 1)
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans.clear()
    output_dir = tmp_path / "pilot's 100%"
    initial_tables = spark.catalog.listTables()
    merged_df = flight_weather_merge(spark, awkward, output_dir=output_dir)
    assert_matches_sql(merged_df, statement("flight_weather_merge"), awkward)

    second_run = Run(spark, awkward, output_dir)
    assert_same_rows(collect_rows(get_or_build_features(second_run)), expected)
    assert (
        "flight_weather_merge" in second_run.reused
        and spark.catalog.listTables() == initial_tables
    )
    (plan,) = (plan for plan in plans if "prev_flight_delayed" in plan)
    shuffles = re.findall(
        r"\) Exchange\nInput(.*)\nArguments: hashpartitioning\((\w+)", plan
    )
    # Only the rank, travel day and carrier rate joins still shuffle the flights, because broadcasting is disabled here.
    assert [key for columns, key in shuffles if "hourly_wind_speed" in columns] == [
        "origin",
        "flight_date",
        "predict_utc",
    ]


def test_hot_aircraft_key_is_spread_across_blocks_of_skewed_date(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 4)
    monkeypatch.setattr(ordering, "HOT_KEY_SHARE", 0)
    for _ in range(2):
        merged_df = flight_weather_merge(spark, awkward, output_dir=tmp_path)
    assert_matches_sql(merged_df, statement("flight_weather_merge"), awkward)
    flights_df = get_merged_flights_with_blocks(Run(spark, awkward, tmp_path))
    block_counts_df = (
        flights_df.dropna(subset="tail_num")
        .groupBy("tail_num", "flight_date")
        .agg(F.count_distinct(DATE_BLOCK))
    )
    assert (
        DateBlocks.of(flights_df).crowded
        and max(row[-1] for row in block_counts_df.collect()) > 1
    )


@pytest.mark.parametrize("rows_a_day", [10, 100])
def test_lookup_replication_does_not_grow_with_row_count(
    spark, monkeypatch, rows_a_day
):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 100)
    days = [date(1969, 12, 1) + timedelta(offset) for offset in range(64)]
    df = create_df(
        spark,
        "id int, day date",
        enumerate(days * rows_a_day + [None, date(2020, 1, 1)] * 1_000),
    )
    block_layout = date_blocks(df, "day")
    replication_factors = dict(
        df.select("day", F.size(block_layout.of_date())).distinct().collect()
    )
    assert replication_factors == {
        **dict.fromkeys(days, 1),
        None: 10,
        date(2020, 1, 1): 10,
    }
    assigned_df = block_layout.assign(df, F.col("id"))
    assert assigned_df.filter(
        ~F.array_contains(block_layout.of_date(), F.col(DATE_BLOCK))
    ).isEmpty()
    assert assigned_df.groupBy(DATE_BLOCK).count().agg(F.max("count")).first()[0] < 150

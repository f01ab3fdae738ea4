"""Build the chronological train and test sets from the raw tables in a resumable pipeline."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.profiling import count_rows_per_frame
from riskframe.plans.cleaning.flights import (
    filter_train_split,
    get_or_build_clean_flights,
)
from riskframe.plans.cleaning.merge import MERGED_SCHEMA, get_or_build_merged_flights
from riskframe.plans.cleaning.weather import get_or_build_hourly_weather
from riskframe.plans.run import Run
from riskframe.session import run_concurrently

_TIMESTAMP_COLUMNS = ("sched_dep_utc", "sched_arr_utc", "predict_utc")


def get_or_build_train_set(run: Run) -> DataFrame:
    """Return the ``train`` stage, sorted by scheduled arrival, building it if needed.

    The audit counts the null timestamps that exclude flights before ``test_year`` from the set.
    """
    test_year = run.settings.test_year

    def build() -> DataFrame:
        # The key breaks ties so that a busy hour can be spread over several range partitions.
        return filter_train_split(get_or_build_merged_flights(run), test_year).orderBy(
            "sched_arr_utc", "flight_key"
        )

    def audit(_: DataFrame) -> dict[str, int]:
        train_candidates = get_or_build_merged_flights(run).filter(
            F.col("year") < test_year
        )
        null_count_exprs = (
            f"count_if({column} IS NULL) AS null_{column}"
            for column in _TIMESTAMP_COLUMNS
        )
        return (
            train_candidates.selectExpr(
                "count(*) AS earlier_flights", *null_count_exprs
            )
            .first()
            .asDict()
        )

    return run.stage("train", MERGED_SCHEMA, build, settings=["test_year"], audit=audit)


def get_or_build_test_set(run: Run) -> DataFrame:
    """Return the ``test`` stage, building it if needed.

    Flights with null timestamps are retained because a deployed model would also encounter them.
    """
    is_test = F.col("year") >= run.settings.test_year
    return run.stage(
        "test",
        MERGED_SCHEMA,
        lambda: get_or_build_merged_flights(run).filter(is_test),
        settings=["test_year"],
    )


def train_test_split(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Write the train and test sets separately and return each flight's split assignment."""
    run = Run(spark, input_dir, rebuild={"train", "test"}, **options)
    train, test = run_concurrently(
        spark, [lambda: get_or_build_train_set(run), lambda: get_or_build_test_set(run)]
    )
    combined = train.withColumn("split", F.lit("train")).unionByName(
        test.withColumn("split", F.lit("test"))
    )
    return combined.select(
        "flight_key",
        "split",
        "year",
        "dep_del15",
        "op_carrier",
        "origin",
        "dest",
        *_TIMESTAMP_COLUMNS,
        "station_id",
    )


def prepare_sets(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Build and write the train and test sets from the raw tables, resuming any previous run in ``output_dir``.

    Returns one row per stage with its ``row_count`` and whether it was ``reused``.
    """
    run = Run(spark, input_dir, **options)
    run.check_inputs("flights", "weather_reports", "airports", "station_neighbors")
    stages = {
        "clean_flights": get_or_build_clean_flights(run),
        "hourly_weather": get_or_build_hourly_weather(run),
        "flight_weather_merge": get_or_build_merged_flights(run),
        "train": get_or_build_train_set(run),
        "test": get_or_build_test_set(run),
    }
    return count_rows_per_frame(stages, "stage").withColumn(
        "reused", F.col("stage").isin(*run.reused)
    )

"""Assemble all features into one row per flight, using the same code path for train and test."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.weather_codes import FLAG_NAMES
from riskframe.operators.blocks import DATE_BLOCK, DateBlocks
from riskframe.operators.joins import join_lookup
from riskframe.plans.cleaning.flights import (
    has_tail_num_skew,
    get_or_build_clean_flights,
    with_split,
)
from riskframe.plans.cleaning.merge import MERGED_SCHEMA, get_merged_flights_with_blocks
from riskframe.plans.features.calendar import get_travel_days, with_holiday_period
from riskframe.plans.features.conditions import route, with_condition_flags
from riskframe.plans.features.daily_rates import (
    LAGGED_RATES_SCHEMA,
    compute_lagged_metrics,
    get_or_build_daily_counts,
)
from riskframe.plans.features.forecasts import get_or_build_forecasts
from riskframe.plans.features.network import get_or_build_pagerank
from riskframe.plans.features.recent_delays import (
    get_or_build_carrier_rates,
    with_carrier_rates,
)
from riskframe.plans.features.rotations import with_previous_flight
from riskframe.plans.run import ALL_SETTINGS, Run
from riskframe.session import run_concurrently
from riskframe.sources.parquet import Lookup, materialize_sized_lookup
from riskframe.sources.schemas import (
    CODED_READINGS,
    DOUBLE,
    INT,
    STRING,
    build_schema,
    get_column_types,
)

FEATURE_SETTINGS = tuple(
    name for name in ALL_SETTINGS if name not in ("folds", "fit_partitions")
)

FORECAST_FEATURES = (
    "origin_forecast_trend",
    "origin_forecast_pred",
    "dest_forecast_trend",
    "dest_forecast_pred",
)

FEATURES_SCHEMA = build_schema(
    **get_column_types(
        MERGED_SCHEMA,
        *(
            name
            for name in MERGED_SCHEMA.names
            if name not in (*CODED_READINGS, "station_id")
        ),
    ),
    route=STRING,
    **dict.fromkeys(FLAG_NAMES, INT),
    holiday_period=INT,
    mean_carrier_delay=DOUBLE,
    pagerank_score=DOUBLE,
    prev_flight_delayed=INT,
    **get_column_types(LAGGED_RATES_SCHEMA),
    **dict.fromkeys(FORECAST_FEATURES, DOUBLE),
    split=STRING,
)


def _build_daily_airport_lookup(run: Run, end: str) -> Lookup:
    """Build a single lookup of lagged metrics and forecasts, keyed by flight date and ``end`` (origin or dest)."""
    flights = get_or_build_clean_flights(run)
    settings = run.settings
    lagged_metrics = compute_lagged_metrics(
        get_or_build_daily_counts(run, flights),
        end,
        settings.lag_days,
        settings.excluded_date,
    )
    forecasts = get_or_build_forecasts(run, flights).selectExpr(
        "ds AS flight_date",
        f"airport AS {end}",
        f"trend AS {end}_forecast_trend",
        f"yhat AS {end}_forecast_pred",
    )
    return materialize_sized_lookup(
        lagged_metrics.join(forecasts, ["flight_date", end], "full"), f"{end}_days"
    )


def _with_daily_airport_features(
    flights: DataFrame, days: Lookup, end: str, blocks: DateBlocks
) -> DataFrame:
    join_keys = {"flight_date": "flight_date", end: end}
    return join_lookup(
        flights, days.rows, join_keys, "flight_key", None if days.is_small else blocks
    )


def _assemble_features(run: Run) -> DataFrame:
    flights, is_skewed, carrier_rates, origin_lookup, dest_lookup, _ = run_concurrently(
        run.spark,
        [
            lambda: get_merged_flights_with_blocks(run),
            lambda: has_tail_num_skew(run),
            lambda: get_or_build_carrier_rates(run),
            lambda: _build_daily_airport_lookup(run, "origin"),
            lambda: _build_daily_airport_lookup(run, "dest"),
            lambda: get_or_build_pagerank(run, get_or_build_clean_flights(run)),
        ],
    )
    # Replace the coded weather strings with a bitmask of their flags to reduce sort and shuffle size.
    bitmask = sum(F.col(name) * (1 << bit) for bit, name in enumerate(FLAG_NAMES))
    packed_flights = (
        with_condition_flags(flights)
        .withColumn("conditions", bitmask)
        .drop("route", *FLAG_NAMES, *CODED_READINGS)
    )
    condition_flags = {
        name: F.getbit("conditions", F.lit(bit)).cast("int")
        for bit, name in enumerate(FLAG_NAMES)
    }
    blocks = DateBlocks.of(flights)
    # An aircraft's previous flight may be in neither split, so compute the flag before filtering.
    flagged_flights = with_previous_flight(
        packed_flights,
        hot=is_skewed,
        arrival_delay="reported_arr_delay",
        block=DATE_BLOCK,
    )
    return (
        with_split(flagged_flights, run.settings.test_year)
        .transform(_with_daily_airport_features, origin_lookup, "origin", blocks)
        .transform(_with_daily_airport_features, dest_lookup, "dest", blocks)
        .join(
            get_origin_pagerank_lookup(run),
            "origin",
            "left" if run.settings.keep_unranked_origins else "inner",
        )
        .transform(with_holiday_period, get_travel_days(run))
        .transform(with_carrier_rates, carrier_rates)
        .withColumns({"route": route(), **condition_flags})
        # Stations only report gusts when they occur, so treat null as zero.
        .fillna({"hourly_wind_gust_speed": 0})
        # Cluster rows with the same weather and forecasts so output files and downstream shuffles compress better.
        .sortWithinPartitions("flight_date", "origin", "sched_dep_utc", "flight_key")
    )


def get_origin_pagerank_lookup(run: Run) -> DataFrame:
    """Return a lookup of ``pagerank_score`` by ``origin``, computed on the train set."""
    get_or_build_pagerank(run, get_or_build_clean_flights(run))
    return run.lookup("airport_pagerank").withColumnRenamed("airport", "origin")


def get_or_build_features(run: Run) -> DataFrame:
    """Return the ``features`` stage for train and test flights, partitioned by ``split``, building it if needed.

    Test flights whose origin is absent from the train set are counted in the audit and written to a separate table.
    """

    def audit(_: DataFrame) -> dict[str, Any]:
        test_flights = (
            get_or_build_clean_flights(run)
            .filter(F.col("year") >= run.settings.test_year)
            .select("flight_key", "origin")
        )
        table_name = "flights_without_pagerank"
        unranked_count = run.write(
            table_name,
            test_flights.join(get_origin_pagerank_lookup(run), "origin", "left_anti"),
        ).count()
        dropped_count = 0 if run.settings.keep_unranked_origins else unranked_count
        return {
            "test_flights_without_pagerank": unranked_count,
            "dropped": dropped_count,
            "listed_in": run.path(table_name),
        }

    return run.stage(
        "features",
        FEATURES_SCHEMA,
        lambda: _assemble_features(run),
        settings=FEATURE_SETTINGS,
        partition_by=["split"],
        audit=audit,
    )


def get_features_for_split(run: Run, split: str) -> DataFrame:
    """Return the materialized features for the ``'train'`` or ``'test'`` split."""
    return get_or_build_features(run).filter(F.col("split") == split).drop("split")


def training_features(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Write all features and return the train split."""
    return get_features_for_split(
        Run(spark, input_dir, rebuild={"features"}, **options), "train"
    )


def held_out_features(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Write all features and return those for test flights whose origin has a PageRank score from training."""
    return get_features_for_split(
        Run(spark, input_dir, rebuild={"features"}, **options), "test"
    )

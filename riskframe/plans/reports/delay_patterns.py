"""Reports on flight delay patterns by time, location and carrier."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.clock import HOUR, MINUTE
from riskframe.operators.selection import leaders
from riskframe.operators.trailing import with_trailing_sums
from riskframe.plans.cleaning.flights import (
    build_clean_flights,
    deduplicate_flights,
    is_delayed,
    filter_flown,
    assign_split,
    training_flights,
)
from riskframe.plans.features.calendar import get_travel_days, with_holiday_period
from riskframe.plans.features.conditions import route
from riskframe.plans.features.daily_rates import compute_lagged_metrics
from riskframe.plans.features.recent_delays import LAST_DAY
from riskframe.plans.features.rotations import with_rolled_arrival
from riskframe.plans.run import Run
from riskframe.sources.parquet import keep

RANKING_LENGTH = 20

BREAKDOWN_DIMENSIONS = (
    "quarter",
    "month",
    "day_of_month",
    "day_of_week",
    "distance_group",
    "origin_tz",
)

# Round before ranking so that floating-point noise from summation order does not break ties.
_PRESSURE_DECIMALS = 6

# Exclude rates of 0% and 100%, which mostly come from very small samples.
_HAS_BOTH_CLASSES = "delayed > 0 AND delayed < flights"


def _get_distinct_flown_flights(run: Run, *columns: str) -> DataFrame:
    return deduplicate_flights(filter_flown(run.raw("flights")), "dep_del15", *columns)


def _build_delay_count_exprs() -> list[Column]:
    return [F.count("*").alias("flights"), F.count_if(is_delayed()).alias("delayed")]


def compute_delay_rates(flights: DataFrame, key: str) -> DataFrame:
    """Compute ``flights``, ``delayed`` and ``delay_percent`` per key."""
    return (
        flights.groupBy(key)
        .agg(*_build_delay_count_exprs())
        .withColumn("delay_percent", F.expr("100 * delayed / flights"))
    )


def compute_delay_rankings(flights: DataFrame, key: str) -> DataFrame:
    """Return the top keys by delay ``'rate'`` and by flight ``'volume'``, each ranked from 1."""
    rates = compute_delay_rates(flights, key)
    top_by_rate = leaders(
        rates.filter(_HAS_BOTH_CLASSES),
        [F.desc("delay_percent"), F.col(key)],
        RANKING_LENGTH,
    )
    top_by_volume = leaders(rates, [F.desc("flights"), F.col(key)], RANKING_LENGTH)
    rankings = top_by_rate.withColumn("ranking", F.lit("rate")).unionByName(
        top_by_volume.withColumn("ranking", F.lit("volume"))
    )
    return rankings.select("ranking", "place", *rates.columns)


def _compute_delay_pressure(
    delay_counts: DataFrame, key: str, rate: Column
) -> DataFrame:
    """Sum ``rate`` over each key's delayed flights and express it as a percentage of the key's flight count.

    Each input row counts the ``flights`` and ``delayed`` flights that share one rate. Keys without delays are dropped.
    """
    return (
        delay_counts.groupBy(key)
        .agg(
            F.sum("flights").alias("flights"),
            F.sum("delayed").alias("delayed"),
            F.sum(F.nullifzero("delayed") * rate).alias("delayed_rate_sum"),
        )
        .filter("delayed > 0")
        .selectExpr(
            key,
            "flights",
            "delayed_rate_sum",
            "100 * delayed_rate_sum / flights AS pressure_percent",
        )
    )


def delay_share_by_year(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Report the class imbalance of the delay label, overall and per year."""
    counts = (
        _get_distinct_flown_flights(Run(spark, input_dir, **options), "year")
        .groupBy("year", "dep_del15")
        .count()
    )
    # These windows are cheap: the input has only two rows per year.
    total = F.sum("count").over(Window.partitionBy())
    label_total = F.sum("count").over(Window.partitionBy("dep_del15"))
    return counts.select(
        "year",
        "dep_del15",
        F.col("count").alias("flights"),
        (100 * F.col("count") / total).alias("percent_of_all"),
        (100 * label_total / total).alias("label_percent"),
    )


def delay_breakdowns(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Count on-time and delayed flights by calendar field, by distance and by origin time zone."""
    flights = build_clean_flights(
        Run(spark, input_dir, **options),
        *(name for name in BREAKDOWN_DIMENSIONS if name != "origin_tz"),
    )
    string_exprs = (
        f"coalesce(string({name}), 'unknown') AS {name}"
        for name in BREAKDOWN_DIMENSIONS
    )
    return (
        flights.groupBy(*BREAKDOWN_DIMENSIONS)
        .agg(*_build_delay_count_exprs())
        .selectExpr("flights", "delayed", *string_exprs)
        .unpivot(["flights", "delayed"], None, "dimension", "dimension_value")
        .groupBy("dimension", "dimension_value")
        .agg(
            F.expr("sum(flights - delayed) AS on_time"),
            F.sum("delayed").alias("delayed"),
        )
    )


def _count_outcomes_by(run: Run, *keys: str) -> DataFrame:
    counts = (
        _get_distinct_flown_flights(run, *keys)
        .groupBy(*keys)
        .agg(*_build_delay_count_exprs())
    )
    outcome_exprs = (
        "flights - delayed AS on_time",
        "delayed",
        "100 * delayed / flights AS delay_percent",
    )
    return counts.selectExpr(*keys, *outcome_exprs)


def daily_network_delays(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Count network-wide on-time and delayed flights per calendar day."""
    return _count_outcomes_by(
        Run(spark, input_dir, **options),
        "year",
        "quarter",
        "month",
        "day_of_month",
        "day_of_week",
    )


def distance_delays(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Count on-time and delayed flights by distance group and exact distance."""
    return _count_outcomes_by(
        Run(spark, input_dir, **options), "distance_group", "distance"
    )


def hourly_arrivals(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Count scheduled arrivals per airport and UTC hour, and how many of them departed late.

    Overnight flights are counted on their arrival date. Flights without a UTC arrival time are grouped under a null
    hour for their airport, so that all flights are accounted for.
    """
    flights = with_rolled_arrival(build_clean_flights(Run(spark, input_dir, **options)))
    # Include the minutes because some time zones have a fractional-hour UTC offset.
    arrival_seconds = (
        F.unix_seconds("rolled_arr_utc") + F.col("crs_arr_time") % 100 * MINUTE
    )
    arrival_hour = F.timestamp_seconds(
        arrival_seconds - F.pmod(arrival_seconds, F.lit(HOUR))
    ).alias("hour_utc")
    return flights.groupBy("dest", "dest_tz", arrival_hour).agg(
        *_build_delay_count_exprs()
    )


def holiday_delay_effect(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Compare the delay rates of training flights on holiday travel days and on other days."""
    run = Run(spark, input_dir, **options)
    return compute_delay_rates(
        with_holiday_period(training_flights(run), get_travel_days(run)),
        "holiday_period",
    )


def carrier_delay_rates(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Rank the carriers that have both delayed and on-time flights by delay rate."""
    carrier_key = "op_carrier_airline_id"
    rates = compute_delay_rates(
        _get_distinct_flown_flights(Run(spark, input_dir, **options), carrier_key),
        carrier_key,
    ).filter(_HAS_BOTH_CLASSES)
    # The unpartitioned window is safe: the input has one row per carrier.
    return rates.withColumn(
        "place",
        F.row_number().over(Window.orderBy(F.desc("delay_percent"), carrier_key)),
    )


def airport_delay_rankings(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Return the top 20 origin airports by delay rate and by flight volume."""
    return compute_delay_rankings(
        _get_distinct_flown_flights(Run(spark, input_dir, **options)), "origin"
    )


def route_delay_rankings(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Return the top 20 routes in the training split by delay rate and by flight volume."""
    return compute_delay_rankings(
        training_flights(Run(spark, input_dir, **options)).withColumn("route", route()),
        "route",
    )


def carrier_delay_pressure(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Compute each carrier's share of delayed training flights, weighted by its trailing 24-hour delay rate."""
    flights = training_flights(Run(spark, input_dir, **options))
    hourly_counts = flights.groupBy(
        "op_carrier", F.unix_seconds("predict_utc").alias("second")
    ).agg(*_build_delay_count_exprs())
    hourly_counts = with_trailing_sums(
        hourly_counts, ["op_carrier"], ["flights", "delayed"], {"recent": LAST_DAY}
    )
    return _compute_delay_pressure(
        hourly_counts, "op_carrier", F.try_divide("recent_delayed", "recent_flights")
    )


def origin_delay_pressure(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Rank the top 20 origins by share of delayed training flights, weighted by the delay rate ``lag_days`` earlier."""
    run = Run(spark, input_dir, **options)
    is_train = assign_split(run.settings.test_year) == "train"
    daily_counts = (
        build_clean_flights(run)
        .groupBy(F.col("origin").alias("airport"), "flight_date")
        .agg(
            F.count("*").alias("departures"),
            F.count_if(is_delayed()).alias("delayed_departures"),
            F.count_if(is_train).alias("flights"),
            F.count_if(is_train & is_delayed()).alias("delayed"),
        )
    )
    daily_counts = keep(daily_counts, "origin_days")
    lagged_metrics = compute_lagged_metrics(
        daily_counts, "origin", run.settings.lag_days, run.settings.excluded_date
    )
    counts_with_rates = daily_counts.withColumnRenamed("airport", "origin").join(
        lagged_metrics, ["origin", "flight_date"], "left"
    )
    origin_pressure = _compute_delay_pressure(
        counts_with_rates, "origin", F.col("origin_percent_delayed")
    )
    order_by = [
        F.round("pressure_percent", _PRESSURE_DECIMALS).desc_nulls_last(),
        F.col("origin"),
    ]
    return leaders(origin_pressure, order_by, RANKING_LENGTH).select(
        "place", *origin_pressure.columns
    )

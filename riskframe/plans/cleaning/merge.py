"""Join flights with the weather available at prediction time."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.clock import DAY
from riskframe.functions.implied import (
    decode_derivable_columns,
    encode_derivable_columns,
)
from riskframe.functions.numbers import finite_or_null, parse_decimal, parse_int
from riskframe.operators.blocks import DATE_BLOCK, DateBlocks, date_blocks
from riskframe.operators.joins import join_lookup
from riskframe.operators.profiling import row_counts
from riskframe.plans.cleaning.flights import (
    CLEAN_FLIGHTS_SCHEMA,
    PREDICTION_LEAD,
    derive_calendar_columns,
    build_clean_flights,
    has_tail_num_skew,
    format_key_part,
    get_or_build_clean_flights,
)
from riskframe.plans.cleaning.weather import (
    REPORT_FIELDS,
    build_hourly_weather,
    get_or_build_hourly_weather,
)
from riskframe.plans.run import Run
from riskframe.session import run_concurrently
from riskframe.sources.buckets import get_bucket_spec, read_bucketed
from riskframe.sources.schemas import (
    CODED_READINGS,
    DOUBLE,
    INT,
    STRING,
    build_schema,
    get_column_types,
)

DECIMAL_READINGS = (
    "elevation",
    "hourly_altimeter_setting",
    "hourly_precipitation",
    "hourly_sea_level_pressure",
    "hourly_station_pressure",
    "hourly_visibility",
)
INTEGER_READINGS = (
    "hourly_dew_point_temperature",
    "hourly_dry_bulb_temperature",
    "hourly_wet_bulb_temperature",
    "hourly_relative_humidity",
    "hourly_wind_direction",
    "hourly_wind_speed",
    "hourly_wind_gust_speed",
)

MERGED_SCHEMA = build_schema(
    **get_column_types(
        CLEAN_FLIGHTS_SCHEMA,
        "flight_key",
        "dep_del15",
        "year",
        "quarter",
        "month",
        "day_of_month",
        "day_of_week",
    ),
    **get_column_types(
        CLEAN_FLIGHTS_SCHEMA,
        "flight_date",
        "predict_utc",
        "sched_dep_utc",
        "sched_arr_utc",
    ),
    **get_column_types(
        CLEAN_FLIGHTS_SCHEMA,
        "op_carrier",
        "tail_num",
        "origin",
        "dest",
        "crs_dep_time",
        "crs_arr_time",
    ),
    arr_delay=INT,
    **get_column_types(
        CLEAN_FLIGHTS_SCHEMA, "crs_elapsed_time", "distance", "distance_group"
    ),
    **dict.fromkeys(DECIMAL_READINGS, DOUBLE),
    **dict.fromkeys(INTEGER_READINGS, INT),
    **dict.fromkeys(CODED_READINGS, STRING),
    station_id=STRING,
)

# The stage also retains the uncast arrival delay, used for the delay flag on the aircraft's next flight.
_MERGE_STAGE_SCHEMA = build_schema(
    **get_column_types(MERGED_SCHEMA), reported_arr_delay=DOUBLE
)


class ReconciliationError(RuntimeError):
    """Raised when actual and expected row counts do not match."""


def typed_weather(weather: DataFrame) -> DataFrame:
    """Parse the numeric weather readings. Trace amounts, flagged values and other non-numeric strings become null."""
    decimal_columns = {
        name: finite_or_null(parse_decimal(F.col(name)))
        for name in weather.columns
        if name in DECIMAL_READINGS
    }
    integer_columns = {
        name: parse_int(F.col(name))
        for name in weather.columns
        if name in INTEGER_READINGS
    }
    return weather.withColumns({**decimal_columns, **integer_columns})


def with_origin_weather(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join the parsed origin weather on the exact prediction hour, with no fallback to other hours.

    Flights with a bucket spec are joined by bucket, so ``weather`` must already be replicated to their date blocks.
    """
    join_keys = {"predict_utc": "hour_utc", "origin": "iata"}
    if num_buckets := get_bucket_spec(flights).get(DATE_BLOCK):
        flights = flights.repartition(num_buckets, DATE_BLOCK)
        join_keys = {**join_keys, DATE_BLOCK: DATE_BLOCK}
    return join_lookup(flights, typed_weather(weather), join_keys, "flight_key")


def merge(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Build the merged table from clean flights, with all their columns, and hourly weather."""
    delay_columns = {
        "arr_delay": F.col("arr_delay").try_cast("int"),
        "reported_arr_delay": F.col("arr_delay"),
    }
    derivable_columns = {
        **derive_calendar_columns(F.col("flight_date")),
        "op_carrier": format_key_part("op_carrier"),
        "crs_dep_time": format_key_part("crs_dep_time").try_cast("int"),
        "sched_dep_utc": F.timestamp_seconds(
            F.unix_seconds("predict_utc") + PREDICTION_LEAD
        ),
    }
    joined = decode_derivable_columns(
        with_origin_weather(
            encode_derivable_columns(flights, derivable_columns), weather
        ),
        derivable_columns,
    )
    return joined.withColumns(delay_columns).selectExpr(
        *_MERGE_STAGE_SCHEMA.names, *get_bucket_spec(flights)
    )


def merged(
    run: Run, *columns: str, readings: Sequence[str] = REPORT_FIELDS
) -> DataFrame:
    """Return clean flights with the given raw columns and origin weather ``readings``, without materializing."""
    return with_origin_weather(
        build_clean_flights(run, *columns), build_hourly_weather(run, readings)
    )


def _get_or_build_merge_inputs(run: Run) -> list[DataFrame]:
    return run_concurrently(
        run.spark,
        [
            lambda: get_or_build_clean_flights(run),
            lambda: get_or_build_hourly_weather(run),
        ],
    )


def _get_flight_date_blocks(run: Run) -> DateBlocks:
    return run.once(
        "flight_blocks",
        lambda: date_blocks(get_or_build_clean_flights(run), "flight_date"),
    )


def _assign_flight_blocks(run: Run, flights: DataFrame) -> DataFrame:
    """Assign date blocks, co-locating each aircraft's flights within a period unless ``tail_num`` is skewed."""
    blocks = _get_flight_date_blocks(run)
    use_flight_key = blocks.lots > 1 and has_tail_num_skew(run)
    return blocks.assign(
        flights,
        F.col("flight_key") if use_flight_key else F.coalesce("tail_num", "flight_key"),
    )


def _replicate_weather_to_blocks(
    weather: DataFrame, flights: DataFrame, blocks: DateBlocks
) -> DataFrame:
    """Replicate each weather row to the blocks of every flight date whose prediction times could match its hour."""
    offset = (
        F.unix_seconds("predict_utc") - F.unix_date("flight_date").cast("long") * DAY
    )
    min_offset, max_offset = flights.agg(
        F.zeroifnull(F.min(offset)), F.zeroifnull(F.max(offset))
    ).first()
    hour_epoch = F.unix_seconds("hour_utc")
    return blocks.spread(
        weather,
        F.ceil((hour_epoch - max_offset) / DAY),
        F.floor((hour_epoch - min_offset) / DAY),
    )


def get_or_build_merged_flights(run: Run) -> DataFrame:
    """The stage ``flight_weather_merge``. It only counts as complete if it has as many rows as there are flights."""

    def build() -> DataFrame:
        flights, weather = _get_or_build_merge_inputs(run)
        if not _get_flight_date_blocks(run).buckets:
            return merge(flights, weather)
        return merge(
            _assign_flight_blocks(run, flights),
            _replicate_weather_to_blocks(
                weather, flights, _get_flight_date_blocks(run)
            ),
        )

    def audit(stage_df: DataFrame) -> dict[str, int]:
        counts = row_counts(flights=get_or_build_clean_flights(run), merged=stage_df)
        if counts["merged"] != counts["flights"]:
            raise ReconciliationError(
                f"merging weather changed the number of rows: {counts}"
            )
        return counts

    return run.stage(
        "flight_weather_merge", _MERGE_STAGE_SCHEMA, build, settings=(), audit=audit
    )


def get_merged_flights_with_blocks(run: Run) -> DataFrame:
    """Return the merge stage with each flight's date block. Large tables are already bucketed by block."""
    stage_df = get_or_build_merged_flights(run)
    bucketed_df = read_bucketed(run.spark, run.path("flight_weather_merge"))
    return (
        bucketed_df
        if get_bucket_spec(bucketed_df)
        else _assign_flight_blocks(run, stage_df)
    )


def flight_weather_merge(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Write each flight with the origin weather available at prediction time, parsing the numeric readings."""
    return get_or_build_merged_flights(
        Run(spark, input_dir, rebuild={"flight_weather_merge"}, **options)
    ).selectExpr(*MERGED_SCHEMA.names)


def year_folder_counts(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Write the merged flights partitioned by year and reconcile each partition's row count with the clean flights."""
    run = Run(spark, input_dir, **options)
    flights, weather = _get_or_build_merge_inputs(run)
    partitioned_df = run.write(
        "merged_by_year", merge(flights, weather), partition_by=["year"]
    )
    actual_counts = partitioned_df.groupBy("year").agg(
        F.count("*").alias("stored_rows"),
        F.count("station_id").alias("rows_with_weather"),
    )
    expected_counts = flights.groupBy("year").agg(F.count("*").alias("expected_rows"))
    yearly_counts = actual_counts.join(expected_counts, "year", "full").fillna(
        0, ["stored_rows", "rows_with_weather", "expected_rows"]
    )
    # There is only one row per year at this point, so an unpartitioned window is safe.
    yearly_counts = yearly_counts.withColumn(
        "total_rows", F.sum("stored_rows").over(Window.partitionBy())
    )
    yearly_counts = run.write("year_folder_counts", yearly_counts)
    if mismatch := yearly_counts.filter("stored_rows != expected_rows").first():
        raise ReconciliationError(
            f"a year folder does not match the clean flights: {mismatch}"
        )
    return yearly_counts

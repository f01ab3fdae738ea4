"""Raw table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType, *names: str) -> dict[str, DataType]:
    """Return the types of the named columns (all by default), for composing another schema."""
    return {name: schema[name].dataType for name in names or schema.names}


def validate_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise :class:`SchemaError` listing every expected column that is missing or has the wrong type.

    Extra columns, column order and the case of the actual column names are ignored.
    """
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


FLIGHTS_SCHEMA = build_schema(
    fl_date=STRING,
    year=INT,
    quarter=INT,
    month=INT,
    day_of_month=INT,
    day_of_week=INT,
    op_unique_carrier=STRING,
    op_carrier_airline_id=LONG,
    op_carrier=STRING,
    op_carrier_fl_num=LONG,
    tail_num=STRING,
    origin=STRING,
    origin_city_name=STRING,
    dest=STRING,
    dest_city_name=STRING,
    crs_dep_time=INT,
    dep_time=INT,
    dep_delay=DOUBLE,
    dep_delay_new=DOUBLE,
    dep_del15=DOUBLE,
    taxi_out=DOUBLE,
    crs_arr_time=INT,
    arr_delay=DOUBLE,
    cancelled=DOUBLE,
    cancellation_code=STRING,
    diverted=DOUBLE,
    crs_elapsed_time=DOUBLE,
    distance=DOUBLE,
    distance_group=INT,
)

HOURLY_READINGS = (
    "hourly_altimeter_setting",
    "hourly_dew_point_temperature",
    "hourly_dry_bulb_temperature",
    "hourly_precipitation",
    "hourly_present_weather_type",
    "hourly_pressure_change",
    "hourly_pressure_tendency",
    "hourly_relative_humidity",
    "hourly_sky_conditions",
    "hourly_sea_level_pressure",
    "hourly_station_pressure",
    "hourly_visibility",
    "hourly_wet_bulb_temperature",
    "hourly_wind_direction",
    "hourly_wind_gust_speed",
    "hourly_wind_speed",
)

# The readings that hold coded text rather than a number.
CODED_READINGS = ("hourly_present_weather_type", "hourly_sky_conditions")

WEATHER_REPORTS_SCHEMA = build_schema(
    **dict.fromkeys(
        (
            "station",
            "date",
            "report_type",
            "elevation",
            "name",
            *HOURLY_READINGS,
            "rem",
        ),
        STRING,
    )
)

STATION_NEIGHBORS_SCHEMA = build_schema(
    station_id=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    neighbor_name=STRING,
    neighbor_state=STRING,
    neighbor_call=STRING,
    neighbor_lat=DOUBLE,
    neighbor_lon=DOUBLE,
    distance_to_neighbor=DOUBLE,
)

AIRPORTS_SCHEMA = build_schema(
    airport_id=LONG,
    name=STRING,
    city=STRING,
    country=STRING,
    iata=STRING,
    icao=STRING,
    airport_latitude=DOUBLE,
    airport_longitude=DOUBLE,
    airport_elevation=INT,
    timezone=STRING,
    daylight_savings_time=STRING,
    tz_timezone=STRING,
    type=STRING,
    source=STRING,
)

CALENDAR_EVENTS_SCHEMA = build_schema(
    holiday=STRING, ds=DATE, ds_upper=DATE, lower_window=INT, upper_window=INT
)

MODEL_PREDICTIONS_SCHEMA = build_schema(
    row_index=LONG, model=STRING, label=DOUBLE, probability=DOUBLE, prediction=DOUBLE
)

RAW_TABLE_SCHEMAS = {
    "flights": FLIGHTS_SCHEMA,
    "weather_reports": WEATHER_REPORTS_SCHEMA,
    "station_neighbors": STATION_NEIGHBORS_SCHEMA,
    "airports": AIRPORTS_SCHEMA,
    "calendar_events": CALENDAR_EVENTS_SCHEMA,
    "model_predictions": MODEL_PREDICTIONS_SCHEMA,
}

"""Local time handling and conversion to UTC.

A *wall clock* value is a local datetime stored as seconds since 1970-01-01 00:00 local time. Because it is a plain
number, it can be shifted by hours independently of daylight saving time (DST) and the session time zone.
"""

from __future__ import annotations

import datetime
import functools
import re
import zoneinfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The end of the year 9999, in Unix epoch seconds.
MAX_EPOCH_SECONDS = 253_402_300_799

_DATE_PREFIX_PATTERN = r"^\d{4}-\d\d-\d\d"
_DATETIME_PATTERN = _DATE_PREFIX_PATTERN + r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

# IANA time zones missing from the JVM, mapped to supported equivalents.
_TIMEZONE_ALIASES = {
    "Factory": "UTC",
    "GMT+0": "UTC",
    "GMT-0": "UTC",
    "ROC": "Asia/Taipei",
}


def date_literal(day: datetime.date | None) -> Column:
    """Build a date literal from an ISO string so the Python and JVM time zones cannot shift it."""
    return F.lit(day and day.isoformat()).cast("date")


def leading_date(text: Column) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.when(
        text.rlike(_DATE_PREFIX_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def _wall_clock_seconds(day: Column, hour: Column) -> Column:
    return F.unix_date(day).cast("long") * DAY + hour * HOUR


def scheduled_hour(day: Column, hhmm: Column) -> Column:
    """Return the wall clock value of ``hhmm`` on ``day``, truncated to the hour; null outside 0 to 2359."""
    return F.when(hhmm.between(0, 2359), _wall_clock_seconds(day, F.floor(hhmm / 100)))


def following_hour(text: Column) -> Column:
    """Return the wall clock value of the next whole hour after a ``yyyy-MM-ddTHH:mm:ss`` time; null if invalid.

    Both 10:00 and 10:59 map to 11:00, the first hour at which such a report is guaranteed to be available.
    """
    day = F.substring(text, 1, 10).try_cast("date")
    hour = F.substring(text, 12, 2).try_cast("int")
    return F.when(text.rlike(_DATETIME_PATTERN), _wall_clock_seconds(day, hour + 1))


def format_hour(wall_clock: Column) -> Column:
    """Format an hour-aligned wall clock value as ``yyyy-MM-ddTHH:00:00``."""
    day = F.date_from_unix_date(F.floor(wall_clock / DAY).cast("int"))
    hour = F.floor(F.pmod(wall_clock, F.lit(DAY)) / HOUR)
    return F.concat(
        day.cast("string"),
        F.lit("T"),
        F.lpad(hour.cast("string"), 2, "0"),
        F.lit(":00:00"),
    )


def to_utc(wall_clock: Column, zone: Column) -> Column:
    """Convert a wall clock value in ``zone`` to a UTC timestamp.

    Nonexistent or ambiguous local times use the offset in effect before the transition. An IANA zone that is
    newer than the JVM's time zone database returns null, where Spark would otherwise raise an error.
    """
    alias_map = F.create_map(
        *(F.lit(name) for pair in _TIMEZONE_ALIASES.items() for name in pair)
    )
    jvm_zone = F.when(
        zone.isin(*_zones_unknown_to_java()), F.try_element_at(alias_map, zone)
    ).otherwise(zone)
    return F.to_utc_timestamp(F.timestamp_seconds(wall_clock), jvm_zone)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the whole minutes between two timestamps, negative if ``end`` precedes ``start``."""
    return ((F.unix_seconds(end) - F.unix_seconds(start)) / MINUTE).cast("long")


@functools.cache
def _iana_zones() -> list[str]:
    return sorted({*zoneinfo.available_timezones(), *_TIMEZONE_ALIASES} - {"localtime"})


@functools.cache
def _zones_unknown_to_java() -> list[str]:
    zone_id = SparkSession.active()._jvm.java.time.ZoneId
    jvm_zone_strings = (
        zone_id.getAvailableZoneIds().toString(),
        zone_id.SHORT_IDS.toString(),
    )
    return sorted(
        set(_iana_zones()).difference(
            re.findall(r"[\w/+-]+", " ".join(jvm_zone_strings))
        )
    )


def known_zone(name: Column) -> Column:
    """Return ``name`` if it exactly matches an IANA time zone name, otherwise null."""
    return F.when(
        F.array_contains(F.split(F.lit(" ".join(_iana_zones())), " "), name), name
    )

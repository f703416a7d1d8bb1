"""Timestamp parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of every date inside the raw records.
RECORD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_utc(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant; null when it does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.concat(c, F.lit("+0000")), F.lit(RECORD_TIME_FORMAT + "Z"))


def utc_hour(col: Column | str) -> Column:
    """The instant truncated to its UTC hour, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 3600) * 3600)


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def utc_hour_of_day(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(F.floor(F.unix_seconds(c) / 3600), F.lit(24)).cast("int")


def utc_iso_weekday(col: Column | str) -> Column:
    """1 = Monday .. 7 = Sunday, in UTC (1970-01-01 was a Thursday)."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.pmod(F.floor(F.unix_seconds(c) / 86400) + 3, F.lit(7)) + 1).cast("int")

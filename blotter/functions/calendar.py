"""Local timestamp parsing and date part extraction, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import convert_timezone, date_add, lit, unix_date

# Day 0 of ``date_number``.
DATE_ORIGIN = "2001-01-01"
# SQL expressions that derive the calendar columns from ``date_time``. ``week_day`` ranges from 1 (Sunday) to 7.
CALENDAR_PARTS = {
    "incident_date": "date(date_time)",
    "incident_year": "year(date_time)",
    "year_start": "trunc(date(date_time), 'year')",
    "year_label": "lpad(string(year(date_time)), 4, '0')",
    "hour": "hour(date_time)",
    "week_day": "dayofweek(date_time)",
    "month_of_year": "month(date_time)",
    "month_day": "day(date_time)",
    "date_number": f"datediff(date(date_time), DATE '{DATE_ORIGIN}')",
}
CALENDAR_FEATURES = ("hour", "week_day", "month_of_year", "month_day", "date_number")

# Matches MM/dd/yyyy hh:mm:ss AM or PM (case-insensitive), with no leading or trailing characters.
_TIME_PATTERN = (
    r"^\d\d/\d\d/(?!0000)\d{4} (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]\z"
)


def parse_timestamp(expr: str) -> str:
    """Build SQL that parses a 12-hour timestamp string as ``timestamp_ntz``, or null if it is invalid.

    Fields are extracted by position because Spark's format parser either fails on malformed input or converts
    through the session time zone, where daylight saving time shifts some hours.
    """

    def substring_sql(start: int, length: int = 2) -> str:
        return f"string(substring(binary({expr}), {start}, {length}))"

    month, day, minute, second = (
        f"int({substring_sql(start)})" for start in (1, 4, 15, 18)
    )
    year = f"int({substring_sql(7, 4)})"
    hour = f"int({substring_sql(12)}) % 12 + IF({substring_sql(21, 1)} IN ('P', 'p'), 12, 0)"
    timestamp = (
        f"try_make_timestamp_ntz({year}, {month}, {day}, {hour}, {minute}, {second})"
    )
    return f"IF({expr} RLIKE r'{_TIME_PATTERN}', {timestamp}, NULL)"


def date_from_number(date_number: Column) -> Column:
    """Convert a ``date_number`` (days since ``DATE_ORIGIN``) to a date."""
    return date_add(lit(DATE_ORIGIN).cast("date"), date_number)


def epoch_seconds(timestamp: Column, time_zone: str = "UTC") -> Column:
    """Convert a local timestamp in ``time_zone`` to Unix epoch seconds.

    Timestamps in a daylight saving gap or overlap use the UTC offset in effect before the transition.
    """
    utc = convert_timezone(lit(time_zone), lit("UTC"), timestamp)
    return (
        unix_date(utc.cast("date")) * 86400.0
        + F.hour(utc) * 3600
        + F.minute(utc) * 60
        + F.second(utc)
    )

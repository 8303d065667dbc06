"""Incident counts by offense type, location type, arrest and calendar period.

All reports count incidents with valid coordinates and a location description. Strings are compared exactly,
and missing values, including unparseable dates, form their own groups.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from blotter.operators.counting import count_by, largest_first
from blotter.operators.prepare import prepared, filter_reportable
from blotter.sources.tables import read_incidents

COMPARED_LOCATIONS = ("STREET", "RESIDENCE")


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per offense type, sorted by descending count."""
    return largest_first(
        count_by(filter_reportable(read_incidents(spark, data_dir)), "primary_type")
    )


def count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per location type, sorted by descending count."""
    return largest_first(
        count_by(
            filter_reportable(read_incidents(spark, data_dir)), "location_description"
        )
    )


def count_by_location_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per location type and hour of day, sorted by descending count."""
    return largest_first(
        _count_prepared(spark, data_dir, "location_description", "hour")
    )


def count_by_type_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per offense type and hour of day."""
    return _count_prepared(spark, data_dir, "primary_type", "hour")


def count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per hour of day, sorted by hour."""
    return _count_prepared(spark, data_dir, "hour").orderBy("hour")


def count_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per day of the week, from 1 (Sunday) to 7."""
    return _count_prepared(spark, data_dir, "week_day").orderBy("week_day")


def count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per month of the year, across all years."""
    return _count_prepared(spark, data_dir, "month_of_year").orderBy("month_of_year")


def count_by_month_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per day of the month, across all months. ``month_day_rates`` corrects for short months."""
    return _count_prepared(spark, data_dir, "month_day").orderBy("month_day")


def arrests_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents with and without an arrest per year, sorted by year and then descending count."""
    counts = _count_prepared(spark, data_dir, "year_start", "arrest", "year_label")
    return counts.orderBy("year_start", desc("n_incidents"), "arrest")


def compare_locations_by_hour(
    spark: SparkSession, data_dir: str, *, locations: Sequence[str] = COMPARED_LOCATIONS
) -> DataFrame:
    """Count incidents per hour of day for each of ``locations`` (street and residence by default)."""
    incidents = read_incidents(spark, data_dir).filter(
        col("location_description").isin(*locations)
    )
    counts = count_by(prepared(incidents), "location_description", "hour")
    return counts.orderBy("hour", "location_description")


def _count_prepared(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return count_by(prepared(read_incidents(spark, data_dir)), *keys)

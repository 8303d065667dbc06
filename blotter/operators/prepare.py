"""Prepare incident records for reporting, clustering and classification."""

from pyspark.sql import DataFrame

from blotter.functions.calendar import CALENDAR_PARTS, parse_timestamp
from blotter.functions.validity import has_valid_coordinates, is_reportable, is_usable
from blotter.operators.columns import evaluate_once, with_expressions


def with_timestamp(df: DataFrame) -> DataFrame:
    """Parse ``date_text`` into the wall-clock timestamp ``date_time``, which is null if parsing fails."""
    return evaluate_once(df, date_time=parse_timestamp("date_text"))


def with_calendar_columns(df: DataFrame) -> DataFrame:
    """Add ``date_time`` and its derived calendar columns. Columns a query does not use are pruned."""
    return with_expressions(with_timestamp(df), **CALENDAR_PARTS)


def filter_reportable(df: DataFrame) -> DataFrame:
    """Return the records eligible for reporting."""
    return df.filter(is_reportable())


def prepared(df: DataFrame) -> DataFrame:
    """Return reportable records with calendar columns, which are null for unparseable dates."""
    return with_calendar_columns(filter_reportable(df))


def dated(df: DataFrame) -> DataFrame:
    """Return the prepared records that have a parseable date."""
    return prepared(df).filter("date_time IS NOT NULL")


def usable(df: DataFrame) -> DataFrame:
    """Return the records valid for training or testing a classifier, with calendar columns."""
    return with_calendar_columns(df).filter(is_usable())


def points(df: DataFrame) -> DataFrame:
    """Return the records valid for clustering, with their planar coordinates renamed to ``x`` and ``y``."""
    return df.filter(has_valid_coordinates()).withColumnsRenamed(
        {"x_coordinate": "x", "y_coordinate": "y"}
    )

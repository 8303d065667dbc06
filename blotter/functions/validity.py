"""Record validation predicates. Coordinate checks evaluate to null, not false, when a planar coordinate is null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from blotter.schema import CIRCUMSTANCE_COLUMNS

_COORDINATES = ("x_coordinate", "y_coordinate")


def _all_satisfy(predicate_template: str, columns: Iterable[str]) -> Column:
    return expr(" AND ".join(predicate_template.format(name) for name in columns))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Empty strings and NaN count as non-null."""
    return _all_satisfy("{} IS NOT NULL", columns)


def all_nonzero(columns: Iterable[str]) -> Column:
    """Check that all columns are nonzero and non-null."""
    return _all_satisfy("{} != 0", columns)


def is_placed() -> Column:
    """Check that the record is geocoded. A planar coordinate of 0 is a sentinel for a missing location."""
    return all_not_null(("latitude", "longitude")) & all_nonzero(_COORDINATES)


def has_valid_coordinates() -> Column:
    """Check that the record is geocoded with finite coordinates, as required for clustering."""
    return is_placed() & _all_satisfy("abs({}) < double('inf')", _COORDINATES)


def is_reportable() -> Column:
    """Check that the record is geocoded and has a location description, as required for reports."""
    return is_placed() & col("location_description").isNotNull()


def has_features() -> Column:
    """Check that all classifier input columns are non-null. Requires the ``date_time`` column."""
    return all_not_null(("date_time", *CIRCUMSTANCE_COLUMNS))


def is_usable() -> Column:
    """Check that the record is geocoded and has all features and a label, as required to train or test a classifier."""
    return is_placed() & has_features() & col("primary_type").isNotNull()

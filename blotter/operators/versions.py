"""Deduplication and change detection by record version. Versions compare column by column, with nulls first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

# Stored rows have no delivery id, so a feed message with the same timestamp takes precedence.
FEED_VERSION_COLUMNS = ("updated_on", "delivery_id")


def get_latest_records(
    df: DataFrame, key: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the highest-version row for each key. Partial aggregation shuffles only one row per key per task."""
    values = struct(*(name for name in df.columns if name not in key))
    latest_df = df.groupBy(*key).agg(
        max_by(values, struct(*version_columns)).alias("_winner")
    )
    return latest_df.select(
        *(name if name in key else f"_winner.{name}" for name in df.columns)
    )


def get_new_or_updated_records(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    version_columns: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return source rows with a new key or a higher version than the target. Both sides must have one row per key.

    The ``replaced`` struct holds the target row's version and ``carry`` columns, and is null for a new key.
    """
    existing_df = target_df.select(
        *key, struct(*version_columns, *carry).alias("replaced")
    )
    target_version = struct(
        *(col("replaced")[name].alias(name) for name in version_columns)
    )
    is_new_or_updated = col("replaced").isNull() | (
        struct(*version_columns) > target_version
    )
    return source_df.join(existing_df, list(key), "left").filter(is_new_or_updated)

"""Data quality checks for issues that filtering, null filling and labeling would otherwise hide."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    expr,
    when,
)

from blotter.functions.csv_fields import is_blank
from blotter.functions.validity import is_placed, is_reportable, is_usable
from blotter.operators.columns import MISSING_TEXT
from blotter.operators.counting import totals_per_column, value_counts
from blotter.operators.joins import lookup_join
from blotter.operators.prepare import with_calendar_columns
from blotter.schema import ANALYSIS_COLUMNS, INCIDENT_TYPES
from blotter.sources.tables import read_incidents, read_table


def filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per year that pass the increasingly strict filters for clustering, reports and classifiers."""
    return (
        with_calendar_columns(read_incidents(spark, data_dir))
        .groupBy("incident_year")
        .agg(
            count("*").alias("n_all"),
            count_if(is_placed()).alias("n_placed"),
            count_if(is_reportable()).alias("n_reported"),
            count_if(is_usable()).alias("n_usable"),
        )
        .withColumn("usable_share", col("n_usable") / col("n_all"))
        .orderBy("incident_year")
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input column's missing, blank and distinct values, and those equal to its null fill value."""
    category = col("category")
    is_string = col("column_name").isin(
        [name for name in ANALYSIS_COLUMNS if INCIDENT_TYPES[name] == "string"]
    )
    is_missing = category.isNull() | (~is_string & (category == "NaN"))
    is_fill_value = when(is_string, category == MISSING_TEXT).otherwise(
        category.isin("0", "0.0", "false")
    )
    metrics_df = value_counts(read_incidents(spark, data_dir), ANALYSIS_COLUMNS).select(
        "column_name",
        "n_rows",
        when(is_missing, col("n_rows")).alias("n_missing"),
        when(expr(is_blank("category")), col("n_rows")).alias("n_blank"),
        when(is_fill_value, col("n_rows")).alias("n_zero"),
        when(~is_missing, 1).alias("n_distinct"),
    )
    return totals_per_column(metrics_df, ANALYSIS_COLUMNS)


def check_offense_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents whose offense code is missing, unknown or inconsistent with their type or FBI class."""
    offense_codes = read_table(spark, data_dir, "offense_codes").select(
        "iucr",
        col("primary_type").alias("listed_type"),
        col("fbi_code").alias("listed_fbi_code"),
    )
    incidents = read_incidents(spark, data_dir).select(
        "incident_id", "iucr", "primary_type", "fbi_code"
    )
    reason = (
        when(col("iucr").isNull(), "missing_code")
        .when(col("listed_type").isNull(), "unknown_code")
        .when(~equal_null("primary_type", "listed_type"), "type_mismatch")
        .when(~equal_null("fbi_code", "listed_fbi_code"), "class_mismatch")
    )
    return (
        lookup_join(incidents, offense_codes, ["iucr"])
        .select(
            "incident_id",
            reason.alias("reason"),
            *incidents.columns[1:],
            "listed_type",
            "listed_fbi_code",
        )
        .filter(col("reason").isNotNull())
    )


def repeated_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases duplicated under several ids, which reports overcount, and count each case's distinct variants."""
    content_columns = [
        name
        for name in INCIDENT_TYPES
        if name not in ("incident_id", "case_number", "updated_on")
    ]
    # Shuffle a 128-bit digest of each record instead of its full content. xxhash64 skips nulls, so
    # each column gets an explicit null flag.
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in content_columns)
    digest = (expr(f"xxhash64('{salt}', {hash_args})") for salt in ("high", "low"))
    return (
        read_incidents(spark, data_dir)
        .filter(col("case_number").isNotNull())
        .groupBy("case_number")
        .agg(
            count("*").alias("n_records"),
            count_distinct(*digest).alias("n_variants"),
            F.min("incident_id").alias("first_incident_id"),
        )
        .filter(col("n_records") > 1)
    )

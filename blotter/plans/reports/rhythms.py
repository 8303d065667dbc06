"""Temporal incident reports: yearly trends, daily time series, and weekly and monthly seasonality.

These reports exclude incidents with an unparseable date. Each first aggregates incidents to counts
per calendar unit, so window sizes are bounded by the date range rather than the data volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dayofmonth,
    explode,
    floor,
    lag,
    lead,
    lit,
    map_from_entries,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from blotter.functions.calendar import date_from_number
from blotter.operators.counting import count_by
from blotter.operators.prepare import dated
from blotter.sources.tables import read_incidents

TRAILING_DAYS = 28
_HOURS_PER_WEEK = 7 * 24


def type_trends_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly incident count, arrest rate and year-over-year growth for each offense type."""
    yearly = (
        dated(read_incidents(spark, data_dir))
        .groupBy("primary_type", "incident_year")
        .agg(
            count("*").alias("n_incidents"),
            count_if("arrest").alias("n_arrests"),
            try_divide(count_if("arrest"), count("arrest")).alias("arrest_rate"),
        )
    )
    prior_year_window = (
        Window.partitionBy("primary_type").orderBy("incident_year").rangeBetween(-1, -1)
    )
    with_prior_year = yearly.withColumn(
        "n_previous", coalesce(F.sum("n_incidents").over(prior_year_window), lit(0))
    )
    return with_prior_year.withColumn(
        "growth", try_divide(col("n_incidents") - col("n_previous"), "n_previous")
    )


def daily_counts_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily counts from each district's first to last incident, with a trailing 28-day mean."""
    incidents = dated(
        read_incidents(spark, data_dir).filter(col("district").isNotNull())
    )
    nonzero_counts = count_by(
        incidents, "district", col("date_number").alias("busy_day")
    )

    district_window = Window.partitionBy("district")
    fill_end_day = coalesce(
        lead("busy_day").over(district_window.orderBy("busy_day")) - 1, "busy_day"
    )
    day = col("date_number")
    daily_counts = (
        nonzero_counts.withColumn("days", sequence("busy_day", fill_end_day))
        .withColumn("date_number", explode("days"))
        .select(
            "district",
            date_from_number(day).alias("incident_date"),
            day,
            when(day == col("busy_day"), col("n_incidents"))
            .otherwise(0)
            .alias("n_incidents"),
        )
    )
    trailing_window = district_window.orderBy(day).rowsBetween(1 - TRAILING_DAYS, 0)
    return daily_counts.withColumn(
        "mean_28_days", avg("n_incidents").over(trailing_window)
    )


def unusual_days_by_district(
    spark: SparkSession, data_dir: str, *, min_score: float = 3.0
) -> DataFrame:
    """Return the days on which a district's incident count spiked above its mean for the previous 28 days.

    ``score`` is ``2 * (sqrt(n_incidents) - sqrt(expected))``. The square root transform stabilizes the
    variance of counts, so the score approximates a z-score in both low- and high-volume districts.
    """
    district_window = Window.partitionBy("district").orderBy("date_number")
    expected = when(
        row_number().over(district_window) > TRAILING_DAYS,
        lag("mean_28_days").over(district_window),
    )
    return (
        daily_counts_by_district(spark, data_dir)
        .select("district", "incident_date", "n_incidents", expected.alias("expected"))
        .withColumn("score", 2 * (sqrt("n_incidents") - sqrt("expected")))
        .filter(col("score") >= min_score)
    )


def repeat_rates_by_type(
    spark: SparkSession, data_dir: str, *, horizons: Sequence[int] = (0, 7, 30, 365)
) -> DataFrame:
    """Compute the share of incidents that follow one of the same type and block within each of ``horizons`` days.

    Among incidents with the same type, block and date, all but one count as repeats within 0 days.
    """
    incidents = dated(read_incidents(spark, data_dir).filter(col("block").isNotNull()))
    type_block_window = Window.partitionBy("primary_type", "block").orderBy(
        "date_number"
    )
    is_series_start = coalesce(col("gap") > col("within_days"), lit(True))
    return (
        count_by(incidents, "primary_type", "block", "date_number")
        .withColumn(
            "gap", col("date_number") - lag("date_number").over(type_block_window)
        )
        .withColumn("within_days", explode(lit(list(horizons))))
        .groupBy("primary_type", "within_days")
        .agg(
            F.sum("n_incidents").alias("n_incidents"),
            (F.sum("n_incidents") - count_if(is_series_start)).alias("n_repeats"),
        )
        .withColumn("repeat_rate", col("n_repeats") / col("n_incidents"))
    )


def weekday_hour_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per offense type for all 168 hours of the week, with each hour's share and a peak flag."""
    week_hour = ((col("week_day") - 1) * 24 + col("hour")).alias("week_hour")
    weekly_profiles = (
        count_by(dated(read_incidents(spark, data_dir)), "primary_type", week_hour)
        .groupBy("primary_type")
        .agg(
            map_from_entries(collect_list(struct("week_hour", "n_incidents"))).alias(
                "by_hour"
            ),
            F.sum("n_incidents").alias("total"),
            F.max("n_incidents").alias("peak"),
        )
    )
    n_incidents = coalesce(try_element_at("by_hour", "week_hour"), lit(0))
    return weekly_profiles.withColumn(
        "week_hour", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
    ).select(
        "primary_type",
        (floor(col("week_hour") / 24) + 1).cast("int").alias("week_day"),
        (col("week_hour") % 24).alias("hour"),
        n_incidents.alias("n_incidents"),
        (n_incidents / col("total")).alias("share"),
        (n_incidents == col("peak")).alias("is_peak"),
    )


def month_day_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily incidents by day of month, so that the 31st is comparable with the 1st."""
    period_summary = (
        dated(read_incidents(spark, data_dir))
        .groupBy("month_day")
        .agg(
            count("*").alias("total"),
            F.min("date_number").alias("first"),
            F.max("date_number").alias("last"),
        )
        .agg(
            map_from_entries(collect_list(struct("month_day", "total"))).alias(
                "totals"
            ),
            sequence(F.min("first"), F.max("last")).alias("days"),
        )
    )
    month_day = dayofmonth(date_from_number(col("date_number")))
    return (
        period_summary.select("totals", explode("days").alias("date_number"))
        .groupBy(month_day.alias("month_day"))
        .agg(
            count("*").alias("n_days"),
            coalesce(F.max(try_element_at("totals", month_day)), lit(0)).alias(
                "n_incidents"
            ),
        )
        .withColumn("per_day", col("n_incidents") / col("n_days"))
        .orderBy("month_day")
    )

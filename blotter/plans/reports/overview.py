"""Compute several count reports in a single scan, in long format: ``report``, ``series``, ``bucket`` and a count."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)

from blotter.operators.prepare import prepared
from blotter.plans.reports.counts import COMPARED_LOCATIONS
from blotter.schema import POSITION_COLUMNS
from blotter.sources.export import open_export
from blotter.sources.tables import write_table
from blotter.workspace import run_concurrently, materialize, scratch_folder


class Report(NamedTuple):
    """Definition of a count report grouped by the ``bucket`` column and, optionally, the ``series`` column."""

    name: str
    bucket: str
    series: str | None = None
    only_series: Sequence[str] = ()
    largest_first: bool = False


REPORTS = (
    Report("type", "primary_type", largest_first=True),
    Report("arrest_year", "incident_year", series="arrest"),
    Report("hour", "hour"),
    Report("location", "location_description", largest_first=True),
    Report(
        "location_hour",
        "hour",
        series="location_description",
        only_series=COMPARED_LOCATIONS,
    ),
    Report("week_day", "week_day"),
    Report("month", "month_of_year"),
    Report("month_day", "month_day"),
)


def compute_report_counts(
    records: DataFrame, reports: Sequence[Report], **metrics: Column
) -> DataFrame:
    """Count prepared records and aggregate any ``metrics`` for all ``reports``. Series and buckets become strings."""
    group_keys = []
    for report in reports:
        series = col(report.series) if report.series else lit(None)
        group_key = struct(
            lit(report.name).alias("report"),
            series.cast("string").alias("series"),
            col(report.bucket).cast("string").alias("bucket"),
        )
        group_keys.append(
            when(series.isin(*report.only_series), group_key)
            if report.only_series
            else group_key
        )
    exploded_df = records.select("*", inline(array(*group_keys))).filter(
        col("report").isNotNull()
    )
    aggregates = (
        value.alias(name)
        for name, value in ({"n_incidents": count("*")} | metrics).items()
    )
    return exploded_df.groupBy("report", "series", "bucket").agg(*aggregates)


def incident_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Produce the eight standard reports from a CSV export, each as a table in ``output/reports``."""
    output = output or scratch_folder(spark, "report")
    columns = (
        "date_text",
        "primary_type",
        "location_description",
        "arrest",
        *POSITION_COLUMNS,
    )
    records = prepared(open_export(spark, source).ingest(columns, f"{output}/rejects"))
    return write_reports(records, f"{output}/reports")


def write_reports(records: DataFrame, folder: str, **metrics: Column) -> DataFrame:
    """Write each standard report on prepared records as a sorted table in ``folder``; return all in long format."""
    counts = materialize(compute_report_counts(records, REPORTS, **metrics), "counts")
    column_types = dict(records.dtypes)

    def write_report(report: Report) -> None:
        column_mapping = {"bucket": report.bucket} | (
            {"series": report.series} if report.series else {}
        )
        keys = [
            col(source_column).try_cast(column_types[name]).alias(name)
            for source_column, name in column_mapping.items()
        ]
        report_df = counts.filter(col("report") == report.name).select(
            *keys, "n_incidents", *metrics
        )
        by_count = desc("n_incidents")
        by_bucket = asc(report.bucket)
        sort_order = (
            (by_count, by_bucket) if report.largest_first else (by_bucket, by_count)
        )
        write_table(report_df.orderBy(*sort_order), f"{folder}/{report.name}")

    run_concurrently(records.sparkSession, write_report, REPORTS)
    return counts

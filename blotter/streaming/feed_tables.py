"""Streaming jobs that maintain record-level tables from the incident feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct, when

from blotter.functions.calendar import CALENDAR_FEATURES
from blotter.functions.validity import is_placed, is_reportable
from blotter.operators.prepare import with_calendar_columns
from blotter.operators.versions import FEED_VERSION_COLUMNS
from blotter.schema import INCIDENT_KEY
from blotter.sources.stored_table import StoredTable
from blotter.streaming.running import (
    FILES_PER_BATCH,
    create_append_writer,
    read_feed_stream,
    deduplicate_messages,
    read_appended,
    run_streams,
    create_upsert_writer,
)
from blotter.workspace import scratch_folder


def stream_prepare_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append deduplicated messages, with all source columns plus calendar columns, to ``output/messages``.

    The partitions are ``table=prepared`` and ``table=quarantine``; read from the root path and filter on ``table``.
    ``status`` is ``ok`` or the quarantine reason: ``no_point`` or ``no_location``.
    """
    output = output or scratch_folder(spark, "stream")
    status = (
        when(is_reportable(), "ok")
        .when(is_placed(), "no_location")
        .otherwise("no_point")
    )
    target_table = when(is_reportable(), "prepared").otherwise("quarantine")
    messages = read_feed_stream(spark, data_dir, files_per_batch)
    calendar_columns = ("date_time", *CALENDAR_FEATURES)
    enriched_df = with_calendar_columns(deduplicate_messages(messages)).select(
        *messages.columns,
        *calendar_columns,
        status.alias("status"),
        target_table.alias("table"),
    )
    run_streams(
        spark,
        output,
        every,
        messages=create_append_writer(enriched_df, f"{output}/messages").partitionBy(
            "table"
        ),
    )
    committed_df = read_appended(enriched_df, f"{output}/messages")
    return committed_df.select(
        "delivery_id", "incident_id", "status", "primary_type", *calendar_columns
    )


def stream_latest_versions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest version of each incident in the feed into ``output/latest``, regardless of arrival order."""
    output = output or scratch_folder(spark, "stream")
    record_columns = (
        "delivery_id",
        "updated_on",
        "date_text",
        "primary_type",
        "location_description",
        "arrest",
    )
    messages = read_feed_stream(spark, data_dir, files_per_batch).select(
        "incident_id", "published_at", *record_columns
    )
    latest_df = (
        deduplicate_messages(messages)
        .groupBy("incident_id")
        .agg(
            max_by(struct(*record_columns), struct(*FEED_VERSION_COLUMNS)).alias(
                "version"
            ),
            count("*").alias("n_versions"),
            F.min("published_at").alias("first_published_at"),
        )
        .select("incident_id", "version.*", "n_versions", "first_published_at")
    )
    table = StoredTable(spark, f"{output}/latest", latest_df.schema, INCIDENT_KEY)
    run_streams(spark, output, every, latest=create_upsert_writer(latest_df, table))
    return table.read()

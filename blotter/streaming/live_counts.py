"""Count reports that are updated incrementally as messages and export files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, datediff, posexplode

from blotter.operators.counting import count_by, roll_up_counts
from blotter.operators.prepare import dated, prepared
from blotter.plans.register.running_report import IncrementalReport
from blotter.schema import POSITION_COLUMNS
from blotter.sources.export import Export
from blotter.sources.export_lines import assign_line_numbers, stream_lines
from blotter.sources.stored_table import StoredTable
from blotter.sources.tables import read_incidents
from blotter.streaming.running import (
    FILES_PER_BATCH,
    read_feed_stream,
    deduplicate_stream,
    for_each_batch,
    run_streams,
    create_upsert_writer,
)
from blotter.workspace import scratch_folder

LATE_AFTER_DAYS = 7


def stream_daily_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain message and distinct incident counts by incident date and district in ``output/daily_counts``.

    A message published over a week after the incident updates that earlier date and is counted in ``n_late``.
    """
    output = output or scratch_folder(spark, "stream")
    group_columns = ("incident_date", "district")
    is_late = (
        datediff(col("published_at").cast("date"), "incident_date") > LATE_AFTER_DAYS
    )
    # Structured Streaming does not support distinct counts. Explode each message into its delivery id and
    # incident id, then deduplicate the ids within each group before counting.
    exploded_df = dated(read_feed_stream(spark, data_dir, files_per_batch)).select(
        *group_columns,
        is_late.alias("is_late"),
        posexplode(array("delivery_id", "incident_id")).alias("kind", "id"),
    )
    is_message = col("kind") == 0
    counts = (
        deduplicate_stream(exploded_df, [*group_columns, "kind", "id"])
        .groupBy(*group_columns)
        .agg(
            count_if(is_message).alias("n_messages"),
            count_if(~is_message).alias("n_incidents"),
            count_if(is_message & col("is_late")).alias("n_late"),
        )
    )
    table = StoredTable(spark, f"{output}/daily_counts", counts.schema, group_columns)
    run_streams(spark, output, every, daily_counts=create_upsert_writer(counts, table))
    return table.read()


def stream_arrests_by_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the yearly arrest report in ``output/counts``, initialized from the incident table.

    Each incident is counted once, using its latest version, so a later arrest retracts the earlier count.
    """
    output = output or scratch_folder(spark, "stream")
    report = IncrementalReport(
        spark, output, {"incident_year": "int", "arrest": "boolean"}
    )
    report.start(read_incidents(spark, data_dir))
    messages = read_feed_stream(spark, data_dir, files_per_batch)
    run_streams(
        spark,
        output,
        every,
        arrests=for_each_batch(messages, lambda batch_df, _: report.apply(batch_df)),
    )
    return report.counts.read()


def stream_export_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Watch ``source`` for CSV export files and maintain incident counts by type and hour in ``output/counts``.

    Files must appear atomically, for example by a rename. Malformed lines go to ``output/rejects``. A batch reads
    up to ``files_per_batch`` CSV files (1,000 by default), or all available landed lines.
    """
    output = output or scratch_folder(spark, "stream")
    group_columns = ("primary_type", "hour")
    columns = ("date_text", "primary_type", "location_description", *POSITION_COLUMNS)
    table = StoredTable(
        spark,
        f"{output}/counts",
        "primary_type string, hour int, n_incidents bigint",
        group_columns,
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        if batch_id > table.version():
            records = Export(assign_line_numbers(lines)).ingest(
                columns, f"{output}/rejects/batch={batch_id}"
            )
            batch_counts = count_by(prepared(records), *group_columns)
            table.replace(
                roll_up_counts(batch_counts.unionByName(table.read()), *group_columns),
                batch_id,
            )

    run_streams(
        spark,
        output,
        every,
        counts=for_each_batch(
            stream_lines(spark, source, files_per_batch), process_batch
        ),
    )
    return table.read()

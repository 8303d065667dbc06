"""Helpers for running streaming queries with exactly-once sinks.

Every streaming job keeps its checkpoint and tables under ``output``, so running it again with the same
``output`` resumes it. By default a job processes all available files and returns. Given
``every``, such as ``"1 minute"``, it keeps polling at that interval until it is stopped.

No job sets a watermark: messages can arrive months late or be redelivered at any time, and none may be lost.
State therefore grows with the number of delivery ids seen. On a cluster it is stored off-heap in RocksDB,
unless the session already configures a state store.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from blotter.session import suitable_defaults
from blotter.sources.stored_table import StoredTable
from blotter.sources.tables import stream_table
from blotter.workspace import scratch_scope

FILES_PER_BATCH = 1000
_POLL_SECONDS = 1


def read_feed_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    """Read ``incident_feed.parquet`` in ``data_dir`` as a stream of messages."""
    return stream_table(spark, data_dir, "incident_feed", files_per_batch)


def deduplicate_stream(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key``, within and across micro-batches.

    On streams Spark drops duplicates only after the shuffle, which would send all rows of a hot key
    to one task. To limit this skew, each Arrow batch is deduplicated map-side first.
    """
    key_columns = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "at", [np.arange(batch.num_rows)]
            )
            yield batch.take(
                indexed_keys.group_by(key_columns)
                .aggregate([("at", "min")])["at_min"]
                .combine_chunks()
            )

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(key_columns)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``delivery_id``."""
    return deduplicate_stream(messages, ["delivery_id"])


def create_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Create a writer that appends to a Parquet table. The sink's metadata log hides the output of failed batches."""
    return df.writeStream.format("parquet").option("path", path)


def read_appended(df: DataFrame, path: str) -> DataFrame:
    """Read the rows committed so far by ``create_append_writer(df, path)``."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def for_each_batch(
    df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each micro-batch and its id to ``handler``, which must be idempotent as the last batch may be replayed."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    return df.writeStream.foreachBatch(process_with_cleanup)


def create_upsert_writer(aggregates: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Create a writer that upserts each micro-batch's updated aggregates, using the batch id as the table version."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version():
            table.upsert(batch_df, batch_id)
        else:
            compute_and_discard(batch_df)

    return for_each_batch(aggregates, upsert_batch).outputMode("update")


def compute_and_discard(batch_df: DataFrame) -> None:
    """Write a replayed batch to the no-op sink, because Spark commits streaming state only if the batch is computed."""
    batch_df.write.format("noop").mode("append").save()


def run_streams(
    spark: SparkSession,
    output: str,
    trigger_interval: str | None,
    **writers: DataStreamWriter,
) -> None:
    """Run the named streaming queries concurrently until all terminate. If one fails, the others are stopped."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    queries = []
    try:
        with suitable_defaults(spark):
            for name, writer in writers.items():
                checkpointed_writer = writer.option(
                    "checkpointLocation", f"{output}/checkpoints/{name}"
                )
                queries.append(checkpointed_writer.trigger(**trigger).start())
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()

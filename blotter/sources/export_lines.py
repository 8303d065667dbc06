"""Read a CSV export as numbered lines.

A source is a CSV file, a directory (read recursively) or a glob pattern. ``file_id`` is the file's path relative to
the source, and large files are read in parallel splits. A first pass finds the headers and counts the lines in each
split. Later scans can then assign line numbers on the fly, so the text is never copied or shuffled.

A source may also be a data directory in which ``land_export`` has stored the lines as ``export_lines.parquet``, with
a numeric ``file_id``.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from blotter import files
from blotter.operators.joins import can_broadcast, lookup_join, estimate_table_bytes
from blotter.sources.tables import (
    create_file_stream_reader,
    has_table,
    read_table,
    stream_table,
)
from blotter.workspace import create_local_dataframe, pin

FILES_PER_BATCH = 1000
MAX_LOCAL_FILES = 10_000
_LANDED_TABLE = "export_lines"
_SPLIT_KEY = ("file_id", "split_start")
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}


@dataclass(frozen=True)
class Lines:
    """A ``table`` of ``file_id``, ``line_no`` and ``line_text``, with its row count and each file's first line.

    Lines from raw files also have ``split_start``, as long as each split's lines remain contiguous and ordered.
    """

    table: DataFrame
    n_lines: int
    first_lines: DataFrame


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """List each ``file_id`` at ``source`` with a ``checksum`` for change detection and, for raw files, its ``path``."""
    if has_table(spark, source, _LANDED_TABLE):
        checksum = bit_xor(xxhash64("line_no", "line_text")).alias("checksum")
        return read_table(spark, source, _LANDED_TABLE).groupBy("file_id").agg(checksum)
    listing = (
        spark.read.format("binaryFile").options(**_RECURSIVE_READ_OPTIONS).load(source)
    )
    return listing.select(
        _file_id(spark, source),
        xxhash64("length", "modificationTime").alias("checksum"),
        "path",
    )


def read_lines(
    spark: SparkSession, source: str, file_subset: DataFrame | None = None
) -> Lines:
    """Read the lines at ``source``, optionally only for ``file_subset``: ``list_files`` rows few enough to collect."""
    if not has_table(spark, source, _LANDED_TABLE):
        paths = (
            source
            if file_subset is None
            else [
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path)
                for row in file_subset.collect()
            ]
        )
        return assign_line_numbers(_scan_in_fixed_splits(spark, source, paths))
    lines = read_table(spark, source, _LANDED_TABLE)
    if file_subset is not None:
        file_ids = [row.file_id for row in file_subset.collect()]
        lines = lines.filter(
            f"file_id BETWEEN {min(file_ids)} AND {max(file_ids)} AND file_id IN ({str(file_ids)[1:-1]})"
        )
    return assign_line_numbers(lines)


def stream_lines(
    spark: SparkSession, source: str, files_per_batch: int | None
) -> DataFrame:
    """Stream lines from new files, keeping each file in one micro-batch. Pass every batch to ``assign_line_numbers``."""
    if not has_table(spark, source, _LANDED_TABLE):
        reader = create_file_stream_reader(
            spark, files_per_batch or FILES_PER_BATCH
        ).options(**_RECURSIVE_READ_OPTIONS)
        return _with_file_metadata(reader.text(source), source)
    if files_per_batch:
        raise ValueError(
            "Landed lines take no files_per_batch: one export file may lie in many Parquet files."
        )
    return stream_table(spark, source, _LANDED_TABLE, files_per_batch=None)


def assign_line_numbers(lines: DataFrame) -> Lines:
    """Assign one-based line numbers per file and find each file's first line. Landed lines keep their numbers."""
    if "line_no" in lines.columns:
        return _build_landed_lines(lines)
    indexed = lines.withColumn("position", monotonically_increasing_id())
    header_text = min_by(
        when(col("split_start") == 0, col("line_text")), "position"
    ).alias("line_text")
    split_stats = indexed.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("size"), F.min("position").alias("start"), header_text
    )
    splits = pin(split_stats, MAX_LOCAL_FILES)

    end_line_no = F.sum("size").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offsets = splits.table.select(
        *_SPLIT_KEY, (end_line_no - col("size") - col("start") + 1).alias("offset")
    )
    n_bytes = splits.n_bytes or estimate_table_bytes(offsets)
    line_no = "position + coalesce(offset, raise_error(concat(file_id, ' was split anew while it was read.')))"
    joined = lookup_join(indexed, offsets, _SPLIT_KEY, n_bytes=n_bytes)
    return Lines(
        drop_split_start_if_shuffled(
            joined.selectExpr(
                "file_id", f"{line_no} AS line_no", "line_text", "split_start"
            ),
            n_bytes,
        ),
        splits.table.agg(F.sum("size")).first()[0] or 0,
        splits.table.filter("split_start = 0").selectExpr(
            "file_id", "1L AS line_no", "line_text"
        ),
    )


def drop_split_start_if_shuffled(lines: DataFrame, lookup_bytes: int) -> DataFrame:
    """Drop ``split_start`` if the lookup table is too large to broadcast, since a shuffle join reorders the lines."""
    return (
        lines
        if can_broadcast(lines.sparkSession, lookup_bytes)
        else lines.drop("split_start")
    )


def _build_landed_lines(lines: DataFrame) -> Lines:
    # Filtering on line number first lets the header scan skip nearly all text.
    file_stats = lines.groupBy("file_id").agg(
        F.min("line_no").alias("start"), count("*").alias("size")
    )
    max_header_line_no, n_lines = file_stats.agg(F.max("start"), F.sum("size")).first()
    header_candidates = lines.filter(col("line_no") <= lit(max_header_line_no)).groupBy(
        "file_id"
    )
    first_line_aggs = (
        F.min("line_no").alias("line_no"),
        min_by("line_text", "line_no").alias("line_text"),
    )
    return Lines(lines, n_lines or 0, header_candidates.agg(*first_line_aggs))


def _scan_in_fixed_splits(
    spark: SparkSession, source: str, paths: str | list[str]
) -> DataFrame:
    """Scan files with deterministic partitioning, so that positions from the first pass stay valid.

    Spark derives split sizes from the config and current core count of the session that opened the files, so
    they are opened in an isolated copy of the session in which both are fixed.
    """
    isolated_session = spark.newSession()
    partition_defaults = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    for name, value in (
        partition_defaults | spark.conf.getAll
    ).items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(name, value)
    lines = _with_file_metadata(
        isolated_session.read.options(**_RECURSIVE_READ_OPTIONS).text(paths), source
    )
    return create_local_dataframe(spark, [], lines.schema.toNullable().toDDL()).union(
        lines
    )


def _with_file_metadata(text_df: DataFrame, source: str) -> DataFrame:
    split_start = col("_metadata.file_block_start").alias("split_start")
    return text_df.select(
        _file_id(text_df.sparkSession, source),
        split_start,
        col("value").alias("line_text"),
    )


def _file_id(spark: SparkSession, source: str) -> Column:
    root = files.get_qualified_uri(spark, source)
    path = col("_metadata.file_path")
    encoded_name = (
        when(path.startswith(f"{root}/"), substr(path, lit(len(root) + 2)))
        .when(path == root, substring_index(path, "/", -1))
        .otherwise(path)
    )
    return url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_id")

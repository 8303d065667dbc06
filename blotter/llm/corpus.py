"""Corpus table helpers and the document key that identifies a document across shuffles."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
)
from pyspark.sql.types import StructType

from blotter.operators.joins import can_broadcast, lookup_join, estimate_table_bytes

DOC_KEY = ["doc", "variant"]
_MAX_ID = 2**63 - 1
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split, which must not be trained on. Null if its id is null."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def key_columns() -> list[Column]:
    """Build the non-null ``DOC_KEY`` columns, which distinguish different texts even if they share an id.

    Keys sort in id order, with null ids last. Duplicate rows have the same key.
    """
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(_MAX_ID)).alias("doc"),
        F.hash("text", doc_id.isNull()).alias("variant"),
    ]


def ascii_lower(word: Column) -> Column:
    """Lowercase only the ASCII letters A-Z. Null becomes an empty string."""
    is_ascii = octet_length(word) == length(word)
    lowercased = when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )
    return coalesce(lowercased, lit(""))


def clean_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``(doc_id, label)`` per id, dropping values other than 0 and 1 and ids with conflicting labels."""
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col(column).cast("double").isin(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(
        avg(col(column).cast("double")).alias("label")
    )
    return mean_labels.filter(col("label").isin(0, 1)).withColumn(
        "label", col("label").cast("int")
    )


def map_texts(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` to wide rows, setting the session's Arrow batch size to 8 MiB if it is unset.

    The JVM and Python hold several copies of each batch, all in off-heap memory.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, "8m")
    return df.mapInArrow(func, schema)


def skew_aware_join(df: DataFrame, lookup_df: DataFrame, on: list[str]) -> DataFrame:
    """Inner join, broadcasting ``lookup_df`` if it is small enough and otherwise salting the hot keys of ``df``."""
    return (
        lookup_join(df, lookup_df.withColumn("_found", lit(True)), on)
        .filter(col("_found"))
        .drop("_found")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its estimated size is small enough. Intended for joins without key skew."""
    return (
        broadcast(df)
        if can_broadcast(df.sparkSession, estimate_table_bytes(df))
        else df
    )


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOC_KEY`` is not in ``keys``, preserving all columns."""
    keyed_docs = docs.select(*key_columns(), struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(keys.select(*DOC_KEY)), DOC_KEY, "left_anti"
    ).select("row.*")

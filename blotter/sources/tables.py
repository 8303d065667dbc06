"""Readers for the Parquet tables in a data directory, and writers for plain result tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from blotter import files
from blotter.schema import INCIDENT_KEY, INCIDENT_TYPES, TABLE_TYPES, to_ddl
from blotter.sources.stored_table import StoredTable
from blotter.workspace import create_local_dataframe


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``name.parquet`` exists in ``data_dir``, as a file or a directory."""
    return files.exists(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name.parquet`` with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_TYPES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a reader that processes each new file once, regardless of age. With no limit, all go in one batch."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None
) -> DataFrame:
    """Read ``name.parquet`` as a file stream, with its declared schema."""
    if not has_table(spark, data_dir, name):
        raise FileNotFoundError(f"There is no {name}.parquet in {data_dir}.")
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        to_ddl(TABLE_TYPES[name])
    )
    # Spark streams from a single file only if the path is a glob pattern, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incident table maintained by load and merge jobs, falling back to ``incidents.parquet``."""
    table = StoredTable(
        spark, f"{data_dir}/incidents", to_ddl(INCIDENT_TYPES), INCIDENT_KEY
    )
    return table.read() if table.exists() else read_table(spark, data_dir, "incidents")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting existing output, and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_metric(spark: SparkSession, value: float | None, path: str) -> None:
    """Write a number, or ``null``, to a single one-line text file in the directory ``path``."""
    metric_df = create_local_dataframe(
        spark, [("null" if value is None else repr(value),)], "value string"
    )
    metric_df.write.mode("overwrite").text(path)

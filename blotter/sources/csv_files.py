"""Read and write well-formed CSV directories in this library's output format: one shared header and LF line endings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from blotter.operators.columns import normalize_names
from blotter.schema import get_export_column_name

# Quotes are escaped by doubling and backslashes are literal. Spaces and line breaks inside values are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Multiline CSV files are not splittable, so this also limits the work of each read task.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting any existing output."""
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the columns in ``column_types`` by header name; missing columns and empty fields are null.

    Without ``column_types``, all columns are read under their normalized names and the schema is inferred,
    which requires a second scan and strips leading zeros from codes.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, inferSchema=column_types is None
    )
    df = normalize_names(reader.csv(path))
    if column_types is None:
        return df
    names = df.columns
    positional_df = df.toDF(*(f"_c{index}" for index in range(len(names))))

    def get_raw_column(name: str) -> Column:
        return col(f"_c{names.index(name)}") if name in names else lit(None)

    casts = [
        get_raw_column(get_export_column_name(name)).try_cast(data_type).alias(name)
        for name, data_type in column_types.items()
    ]
    return positional_df.select(casts)

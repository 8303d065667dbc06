"""Dictionary encoding: map distinct column values to dense integer codes and back.

All dictionaries for a table are built in one scan and stored in a single DataFrame. They are never collected,
and are broadcast, smallest first, only while their combined size is within the broadcast threshold.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, map_from_arrays

from blotter.operators.counting import value_counts
from blotter.operators.joins import can_broadcast, lookup_join, estimate_row_bytes
from blotter.operators.numbering import with_row_index
from blotter.workspace import cached, materialize

DICTIONARY_SCHEMA = "column_name string, category string, n_rows bigint, code int"


class _DictionarySize(NamedTuple):
    n_values: int = 0
    n_bytes: int = 0


def _measure_dictionary_sizes(entries: DataFrame) -> dict[str, _DictionarySize]:
    sizes_df = entries.groupBy("column_name").agg(
        count("*"), F.sum(estimate_row_bytes(["category", "n_rows"]))
    )
    return {
        name: _DictionarySize(n_values, n_bytes)
        for name, n_values, n_bytes in sizes_df.collect()
    }


class Dictionaries:
    """Encoding dictionaries for multiple columns, stored in one DataFrame with ``DICTIONARY_SCHEMA``."""

    def __init__(
        self, entries: DataFrame, sizes: dict[str, _DictionarySize] | None = None
    ):
        self.entries = entries
        self._sizes = _measure_dictionary_sizes(entries) if sizes is None else sizes

    @classmethod
    def build(
        cls, df: DataFrame, columns: Sequence[str], *, by_frequency: bool = False
    ) -> Self:
        """Build dictionaries for ``columns``, which must not contain nulls."""
        return cls.from_counts(value_counts(df, columns), by_frequency=by_frequency)

    @classmethod
    def from_counts(cls, counts_df: DataFrame, *, by_frequency: bool = False) -> Self:
        """Assign zero-based codes per column in lexicographic order, or most frequent first with ``by_frequency``."""
        sort_order = (
            [desc("n_rows"), col("category")] if by_frequency else [col("category")]
        )
        with cached(counts_df):
            sizes = _measure_dictionary_sizes(counts_df)
            if all(
                can_broadcast(counts_df.sparkSession, size.n_bytes)
                for size in sizes.values()
            ):
                row_number = F.row_number().over(
                    Window.partitionBy("column_name").orderBy(*sort_order)
                )
                indexed_df = counts_df.withColumn("code", row_number - 1)
            else:
                indexed_df = with_row_index(
                    counts_df, sort_order, "code", within=["column_name"]
                )
            entries = indexed_df.select(
                "column_name", "category", "n_rows", col("code").cast("int")
            )
            return cls(materialize(entries, "dictionaries"), sizes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load dictionaries written by ``save``."""
        return cls(spark.read.schema(DICTIONARY_SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        """Overwrite ``path`` with the dictionaries as Parquet, partitioned by ``column_name``."""
        writer = self.entries.write.option("partitionOverwriteMode", "static")
        writer.parquet(path, mode="overwrite", partitionBy="column_name")

    def n_values(self, column: str) -> int:
        """Return the cardinality of the dictionary for ``column``."""
        return self._sizes.get(column, _DictionarySize()).n_values

    def encode(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the code for each value of ``column`` as ``output_col``. Unseen values map to null."""
        value_expr = (
            f"try_cast(category AS {df.schema[column].dataType.simpleString()})"
        )
        return self._join(
            df, column, key=(value_expr, column), found=("code", output_col)
        )

    def decode(
        self, df: DataFrame, column: str, code_col: str, output_col: str
    ) -> DataFrame:
        """Decode ``code_col`` into the string column ``output_col`` using the dictionary for ``column``."""
        return self._join(
            df, column, key=("code", code_col), found=("category", output_col)
        )

    def additions(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return new entries for unseen values in ``df``, with codes continuing after the last existing code."""
        unseen_df = value_counts(df, columns).join(
            self.entries, ["column_name", "category"], "left_anti"
        )
        code_offsets = map_from_arrays(
            lit(list(columns)), lit([self.n_values(name) for name in columns])
        )
        new_entries = Dictionaries.from_counts(unseen_df).entries
        return new_entries.withColumn(
            "code", col("code") + code_offsets[col("column_name")]
        )

    def of(self, column: str) -> DataFrame:
        """Return the dictionary entries for ``column``."""
        return self.entries.filter(f"column_name = '{column}'")

    def _join(
        self, df: DataFrame, column: str, key: tuple[str, str], found: tuple[str, str]
    ) -> DataFrame:
        """Join a dictionary to ``df``. ``key`` (join key) and ``found`` (output) are (entry expression, alias) pairs."""
        lookup_df = self.of(column).selectExpr(
            " AS ".join(key), " AS ".join(found), "n_rows"
        )
        # A query may join every dictionary, so count all those of equal or smaller size toward the broadcast threshold.
        dictionary_bytes = self._sizes.get(column, _DictionarySize()).n_bytes
        n_bytes = sum(
            size.n_bytes
            for size in self._sizes.values()
            if size.n_bytes <= dictionary_bytes
        )
        return lookup_join(
            df,
            lookup_df.drop("n_rows"),
            [key[1]],
            n_bytes=n_bytes,
            key_counts=lookup_df,
        )

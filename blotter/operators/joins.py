"""Skew-resistant joins: broadcast tables within a size threshold, and salt hot keys otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from blotter.functions.validity import all_not_null
from blotter.workspace import materialize

BROADCAST_SETTING = "spark.blotter.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
_ROW_OVERHEAD_BYTES = 32
_SALT_BUCKETS_PER_PARTITION = 8


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Return a conservative estimate of the bytes a row of these columns occupies in a hash table."""
    size_exprs = (f"8 + coalesce(octet_length(string({name})), 0)" for name in columns)
    return expr(" + ".join([str(_ROW_OVERHEAD_BYTES), *size_exprs]))


def estimate_table_bytes(df: DataFrame) -> int:
    """Scan ``df`` and sum ``estimate_row_bytes`` over its rows."""
    return df.agg(F.sum(estimate_row_bytes(df.columns))).first()[0] or 0


def can_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether a table of ``n_bytes`` is within the broadcast threshold."""
    return n_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the join key columns from the left side."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    n_bytes: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have one row per join key.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled, with hot keys
    salted across several tasks. To save a scan, pass the lookup table's size (``n_bytes``) or approximate
    row counts per key (``key_counts``: the join key and ``n_rows``).
    """
    if can_broadcast(
        df.sparkSession, estimate_table_bytes(lookup_df) if n_bytes is None else n_bytes
    ):
        return df.join(broadcast(lookup_df), list(on), "left")
    if key_counts is None:
        key_counts = df.groupBy(*on).agg(count("*").alias("n_rows"))
    return _salted_join(df, lookup_df, list(on), _find_hot_keys(key_counts, on))


def shuffle_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Sort-merge variant of ``lookup_join`` for tables that grow with ``df``. Only hot keys pass through the driver."""
    hot_keys = _find_hot_keys(df.groupBy(*on).agg(count("*").alias("n_rows")), on)
    return _salted_join(df, lookup_df, list(on), hot_keys, hint="merge")


def _get_salt_bucket_count(df: DataFrame) -> int:
    """Return the salt bucket count. Buckets are much smaller than a partition, as several may hash to the same one."""
    return _SALT_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _find_hot_keys(key_counts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys whose row count exceeds one salt bucket. There are always fewer hot keys than buckets."""
    rows_per_bucket = key_counts.agg(F.sum("n_rows")).scalar() / _get_salt_bucket_count(
        key_counts
    )
    salt_counts = key_counts.select(
        *on, ceil(col("n_rows") / rows_per_bucket).alias("_n_salts")
    )
    return broadcast(materialize(salt_counts.filter(col("_n_salts") > 1), "hot-keys"))


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    hot_keys: DataFrame,
    hint: str | None = None,
) -> DataFrame:
    n_salts = coalesce("_n_salts", lit(1))
    # Null join keys never match, so spread those rows across all salt buckets.
    n_row_salts = when(all_not_null(on), n_salts).otherwise(_get_salt_bucket_count(df))
    salted_df = df.join(hot_keys, on, "left").withColumn(
        "_salt", pmod(xxhash64(*df.columns), n_row_salts)
    )
    replicated_df = lookup_df.join(hot_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    replicated_df = replicated_df.hint(hint) if hint else replicated_df
    return (
        salted_df.drop("_n_salts")
        .join(replicated_df.drop("_n_salts"), [*on, "_salt"], "left")
        .drop("_salt")
    )

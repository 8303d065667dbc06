"""Exact-size uniform sampling and train/test splitting."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, shiftright, struct

from blotter.functions.draws import (
    SEED,
    TEST_FRACTION,
    RANDOM_BITS,
    is_held_out,
    ticket,
    uniform,
)

_BUCKET_BITS = 13
_SAMPLE_HASH_SALT = "exact sample"
MAX_RANKED_ROWS = 100_000


def exact_sample_filter(
    rows: DataFrame, key: Sequence[str], n: int, seed: int = SEED
) -> Column:
    """Return a predicate that matches exactly ``n`` rows, or all rows if there are fewer.

    The sample consists of the rows with the ``n`` lowest key hashes. The cutoff is found by iteratively
    narrowing a histogram of hashes, which scans only the unique ``key`` and shuffles only bucket counts.
    """
    if n <= 0:
        return lit(False)
    key_hash = ticket(key, _SAMPLE_HASH_SALT, seed)
    sort_key = struct(key_hash.alias("ticket"), *key)
    candidates, n_remaining = rows.select(*key), n
    for shift in range(RANDOM_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucket = shiftright(key_hash, shift)
        for bucket_id, bucket_size in sorted(
            candidates.groupBy(bucket).count().collect()
        ):
            if n_remaining <= bucket_size:
                break
            n_remaining -= bucket_size
        else:
            return lit(True)
        candidates = candidates.filter(bucket == bucket_id)
        if bucket_size <= MAX_RANKED_ROWS:
            break
    cutoff = (
        candidates.select(sort_key.alias("rank"))
        .orderBy("rank")
        .limit(n_remaining)
        .agg(F.max("rank"))
        .first()[0]
    )
    return sort_key <= struct(
        *(lit(value).alias(name) for name, value in cutoff.asDict().items())
    )


def exact_sample(
    rows: DataFrame, key: Sequence[str], n: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement. Deterministic per seed, regardless of partitioning."""
    return rows.filter(exact_sample_filter(rows, key, n, seed))


def is_sample_candidate(
    key: Sequence[str], n: int, n_rows: int, seed: int = SEED
) -> Column:
    """Return a key-only prefilter matching slightly more than ``n`` of ``n_rows``, a superset of ``exact_sample``.

    The probability that fewer than ``n`` rows match is below 1e-30.
    """
    return uniform(key, _SAMPLE_HASH_SALT, seed) < (n + 12 * math.sqrt(n) + 150) / max(
        n_rows, 1
    )


def with_train_test_split(
    rows: DataFrame,
    key: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add an ``is_test`` flag that depends only on the row's key and the seed."""
    return rows.withColumn("is_test", is_held_out(key, test_fraction, seed))


def sample_per_group(
    rows: DataFrame,
    group_columns: Sequence[str],
    key: Sequence[str],
    n: int,
    seed: int = SEED,
) -> DataFrame:
    """Deterministically sample up to ``n`` rows from each group.

    Spark limits each group to ``n`` rows per task before the shuffle, as long as ``n`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    window = Window.partitionBy(*group_columns).orderBy(
        ticket(key, "examples", seed), *key
    )
    return (
        rows.withColumn("_place", row_number().over(window))
        .filter(col("_place") <= n)
        .drop("_place")
    )

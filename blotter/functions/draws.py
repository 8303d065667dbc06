"""Deterministic random values, hashed from each row's key so partitioning and task retries cannot change them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 216
TEST_FRACTION = 0.2
RANDOM_BITS = 52


def ticket(key_columns: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Hash the key to a uniform integer in ``[0, 2 ** RANDOM_BITS)``. Different salts give independent values."""
    return shiftrightunsigned(
        xxhash64(lit(f"{salt}:{seed}"), *key_columns), 64 - RANDOM_BITS
    )


def uniform(key_columns: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Hash the key to a uniform value in the open interval (0, 1)."""
    return (ticket(key_columns, salt, seed) + 0.5) / float(2**RANDOM_BITS)


def sampling_threshold(key_columns: Sequence[str], seed: int = SEED) -> Column:
    """Return the sampling fraction above which the row is included in a sample."""
    return uniform(key_columns, "sample", seed)


def is_drawn(key_columns: Sequence[str], fraction: float, seed: int = SEED) -> Column:
    """Check whether the row is in a Bernoulli sample with inclusion probability ``fraction``."""
    return sampling_threshold(key_columns, seed) < fraction


def is_held_out(
    key_columns: Sequence[str], test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Check whether the row is in the test set of an unstratified train/test split."""
    return uniform(key_columns, "split", seed) < test_fraction

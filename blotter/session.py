"""Helpers for creating a Spark session or configuring one supplied by the caller."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Jobs run many small queries. These settings reduce planning and compilation time without affecting results.
LATENCY_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Streaming state holds every delivery ID, so at cluster scale it outgrows the default on-heap state store.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def open_session(app_name: str) -> SparkSession:
    """Get or create a session with the Spark UI disabled."""
    builder = SparkSession.builder.appName(app_name).config(map=LATENCY_SETTINGS)
    return builder.config("spark.ui.enabled", "false").getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return an isolated copy of the session, so that ``settings`` do not affect the caller's other queries."""
    isolated_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(name, value)
    return isolated_session


@contextmanager
def suitable_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for config keys that the session has not set.

    Local mode uses one shuffle partition per core, and a cluster uses the RocksDB state store for streaming.
    """
    local_defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    defaults = local_defaults if is_local(spark) else _ROCKSDB_STATE_SETTINGS
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)

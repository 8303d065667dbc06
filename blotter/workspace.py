"""Intermediate results: scratch tables on shared storage, scoped caches and small in-memory tables.

Lineage of distributed data is only truncated by writing to ``spark.checkpoint.dir``, so losing an executor
causes recomputation but never data loss.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.files import ManagedDirectory
from blotter.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_ACTIONS = 8

_scoped_folders: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. It may be unset only in local mode, which uses the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return f"file://{Path(tempfile.gettempdir()).resolve()}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new shared directory that is deleted when the application or the enclosing ``scratch_scope`` ends."""
    directory = ManagedDirectory(
        spark, get_checkpoint_dir(spark), f"blotter-{purpose}", temporary=True
    )
    scoped_dirs = _scoped_folders.get()
    if scoped_dirs is not None:
        scoped_dirs.append(directory)
    return directory.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. Long-running streams need this cleanup."""
    scoped_dirs: list[ManagedDirectory] = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for directory in scoped_dirs:
            directory.remove()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block, without truncating lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class Pinned:
    """A materialized table with truncated lineage. If it is small, ``local`` holds its rows on the driver."""

    table: DataFrame
    local: pa.Table | None

    @property
    def n_bytes(self) -> int | None:
        """The table's size in bytes, if known without a scan."""
        return None if self.local is None else self.local.nbytes

    def count(self) -> int:
        """Return the number of rows."""
        return self.table.count() if self.local is None else self.local.num_rows

    def followed_by(self, rows: DataFrame) -> "Pinned":
        """Materialize the next iteration's state, which must not have more rows than the current one."""
        return (
            _pin_to_storage(rows)
            if self.local is None
            else _pin_in_memory(rows, rows.toArrow())
        )


def pin(rows: DataFrame, max_local_rows: int) -> Pinned:
    """Materialize ``rows`` in driver memory, or in a scratch table if the row count exceeds ``max_local_rows``."""
    with cached(rows):
        head = rows.limit(max_local_rows + 1).toArrow()
        return (
            _pin_to_storage(rows)
            if head.num_rows > max_local_rows
            else _pin_in_memory(rows, head)
        )


def _pin_to_storage(rows: DataFrame) -> Pinned:
    return Pinned(materialize(rows, "state"), None)


def _pin_in_memory(rows: DataFrame, arrow_table: pa.Table) -> Pinned:
    return Pinned(
        rows.sparkSession.createDataFrame(arrow_table, rows.schema), arrow_table
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, such as model parameters, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply ``action`` to each item in a thread pool, so that independent Spark jobs share the cluster."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]

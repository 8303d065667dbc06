"""A keyed Parquet table that supports upserts and stays readable during writes.

Rows are sorted into files that each cover a key range. A manifest per version lists the current files and
their ranges, so a read is a plain scan, and a lookup or an upsert touches only the files that may contain its keys.
Only keys and row positions are joined to locate rows. An upsert sorts incoming rows into new files, whose ranges may
overlap older ones, and copies the remaining rows of each affected file in their existing order.
Files are immutable, and a version is committed by writing its manifest. Only one job may write at a time.
"""

import json
import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    substring_index,
)
from pyspark.sql.types import StructType

from blotter import files
from blotter.operators.joins import (
    can_broadcast,
    join_null_safe,
    lookup_join,
    estimate_row_bytes,
)
from blotter.schema import to_ddl
from blotter.session import with_settings
from blotter.workspace import create_local_dataframe, materialize

# Each write task sorts about one file's rows in memory.
ROWS_PER_FILE = 500_000
# Files under an eighth of ROWS_PER_FILE are compacted once there are more than this many.
MAX_SMALL_FILES = 256
# A long-running writer deletes its own files once they have been unreferenced for this many versions.
KEPT_VERSIONS = 100
_MAX_LISTED_KEYS = 100_000
_SMALL_WRITE_TASKS = 8
_MIN_ROWS_PER_TASK = 10_000
_WORDS_PER_BLOCK = 16
_ROW_POSITION_TYPES = {"_number": "int", "_block": "bigint", "_bit": "int"}


class _DataFile(NamedTuple):
    """A data file under ``data``, with the min/max range of its first key column."""

    name: str
    low: int | str
    high: int | str
    n_rows: int


class _KeyLocations(NamedTuple):
    """Matched row counts per file, plus the row bitmaps (``marks``) and their estimated size (``n_bytes``)."""

    counts: dict[_DataFile, int]
    marks: DataFrame | None = None
    n_bytes: int = 0


class Places(NamedTuple):
    """The row positions found by looking up ``n_keys`` keys in one ``version`` of a table.

    ``rows`` holds each matched row's key, the index of its file in ``listed`` (``_number``), ``_block`` and ``_bit``.
    """

    version: int
    n_keys: int
    listed: list[_DataFile]
    rows: DataFrame

    def of(self, keys: DataFrame) -> "Places":
        """Return the positions of the rows that match ``keys`` on the key columns it contains."""
        return self._replace(rows=join_null_safe(self.rows, keys, keys.columns))


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at ``path``, with one row per ``key``. It is empty until the first write.

    Readers may specify a subset of the stored columns in ``schema``; writers must specify all of them.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    _last_used: dict[files.ManagedDirectory, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        manifests = files.glob_paths(self.spark, self._manifest("*"))
        return max(
            (int(re.search(r"(\d+)\.json$", path)[1]) for path in manifests), default=-1
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() >= 0

    def locate(self, keys: DataFrame) -> Places:
        """Look up the row positions of ``keys`` once, for reuse by a ``read`` and a subsequent ``upsert``.

        ``keys`` may contain only the leading key columns, in which case it matches every row with that key prefix.
        """
        positions = self._search(self.version(), keys)
        return (
            positions._replace(rows=materialize(positions.rows, "places"))
            if positions.listed
            else positions
        )

    def read(
        self, *, as_of: int | None = None, keys: DataFrame | Places | None = None
    ) -> DataFrame:
        """Read the latest version or version ``as_of``, optionally filtered to the keys or positions in ``keys``."""
        version = self.version() if as_of is None else as_of
        if keys is None:
            return self._scan(self._files(version))
        matches = self._find(
            keys if isinstance(keys, Places) else self._search(version, keys)
        )
        return self._sift(list(matches.counts), matches, is_marked=True)

    def rewritten_in(self, version: int) -> DataFrame:
        """Read the files added in ``version``, including any unchanged rows that were rewritten into them."""
        return self._scan(
            sorted(set(self._files(version)) - set(self._files(version - 1)))
        )

    def replace(
        self, rows: DataFrame, version: int | None = None, *, n_rows: int | None = None
    ) -> None:
        """Overwrite the table with ``rows``. Passing ``n_rows`` limits each task's sort to about one file's rows."""
        self._files(self.version(), to_write=True)
        n_tasks = None if n_rows is None else _get_write_task_count(n_rows)
        self._commit(self._write(rows, n_tasks), version)

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        *,
        among: Places | None = None,
        n_rows: int | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique by key, rewriting the files that contain replaced rows.

        If all keys have already been located, pass their positions as ``among`` to avoid searching the table again.
        If ``rows`` is cheap to read twice, pass ``n_rows`` to skip materializing and counting it.
        """
        current_version = self.version()
        if among is not None and among.version != current_version:
            raise ValueError(
                f"{self.path} has been written since these keys were located."
            )
        data_files = self._files(current_version, to_write=True)
        rows = rows.select(*self._types)
        if n_rows is None:
            rows = materialize(rows, "upserted")
        positions = (
            self._search(current_version, rows)
            if among is None
            else among.of(rows.select(*self.key))
        )
        if n_rows is None:
            n_rows = positions.n_keys if among is None else rows.count()

        replaced = self._find(positions)
        affected = set(replaced.counts)
        to_merge = self._to_merge(data_files, replaced)
        n_rows += sum(file.n_rows - replaced.counts.get(file, 0) for file in to_merge)
        if to_merge:
            rows = self._sift(sorted(to_merge), replaced, is_marked=False).unionByName(
                rows
            )
        copied_df = (
            self._file_by_file(sorted(affected - to_merge), replaced)
            if affected - to_merge
            else None
        )
        new_files = self._write(
            rows, _get_write_task_count(n_rows, len(affected & to_merge)), copied_df
        )
        self._commit(
            [
                file
                for file in data_files
                if file not in affected and file not in to_merge
            ]
            + new_files,
            version,
        )

    @cached_property
    def _types(self) -> dict[str, str]:
        fields = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        return {column.name: column.dataType.simpleString() for column in fields}

    def _manifest(self, version: int | str) -> str:
        return f"{self.path}/versions/{version}.json"

    def _files(self, version: int, *, to_write: bool = False) -> list[_DataFile]:
        if version < 0:
            return []
        manifest = json.loads(files.read_text(self.spark, self._manifest(version)))
        stored_types = manifest["columns"]
        if not (
            self._types == stored_types
            if to_write
            else self._types.items() <= stored_types.items()
        ):
            raise ValueError(
                f"{self.path} holds another table, with the columns {to_ddl(stored_types)}."
            )
        return [_DataFile(*entry) for entry in manifest["files"]]

    def _commit(self, data_files: list[_DataFile], version: int | None) -> None:
        version = self.version() + 1 if version is None else version
        files.write_text_atomic(
            self.spark,
            self._manifest(version),
            json.dumps({"columns": self._types, "files": data_files}),
        )
        self._tidy(version, {file.name.partition("/")[0] for file in data_files})

    def _tidy(self, version: int, referenced_dirs: set[str]) -> None:
        """Delete directories written by this instance that no recent version references. Version 0 is always kept."""
        if version == 0:
            self._last_used.clear()
        for directory, last_used in list(self._last_used.items()):
            if directory.name in referenced_dirs:
                self._last_used[directory] = version
            elif last_used <= version - KEPT_VERSIONS:
                directory.remove()
                del self._last_used[directory]

    def _scan(
        self, data_files: Sequence[_DataFile], *extra_columns: Column
    ) -> DataFrame:
        if not data_files:
            return create_local_dataframe(self.spark, [], to_ddl(self._types))
        return self._open(*(file.name for file in data_files)).select(
            *self._types, *extra_columns
        )

    def _open(self, *names: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self._types)).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*(f"{self.path}/data/{name}" for name in names))

    def _ordinal(self) -> Column:
        """Return the first key column as a non-null value that sorts the same way in Spark and Python."""
        first_key = col(self.key[0]) if self.key else lit(None)
        if self.key and self._types[self.key[0]] in ("int", "bigint"):
            return coalesce(first_key, lit(0))
        return coalesce(first_key.cast("string"), lit(""))

    def _file_name(self) -> Column:
        return substring_index(
            "_metadata.file_path", "/", -2 - len(self.partition_by)
        ).alias("_file")

    def _in_range(
        self, data_files: list[_DataFile], keys: DataFrame
    ) -> tuple[list[_DataFile], int]:
        """Prune files by key range and return them with the key count. Large key sets use only their min and max."""
        ordinals = keys.select(self._ordinal().alias("ordinal"))
        n_keys, low, high = ordinals.agg(
            count("*"), F.min("ordinal"), F.max("ordinal")
        ).first()
        data_files = [
            file
            for file in data_files
            if n_keys and file.low <= high and low <= file.high
        ]
        if data_files and n_keys <= _MAX_LISTED_KEYS:
            sorted_keys = sorted(ordinals.toArrow()["ordinal"].to_pylist())
            data_files = [
                file
                for file in data_files
                if bisect_left(sorted_keys, file.low)
                < bisect_right(sorted_keys, file.high)
            ]
        return data_files, n_keys

    def _placed(self, data_files: Sequence[_DataFile]) -> DataFrame:
        """Scan the files, adding each row's position: ``_file``, ``_block`` in the file and ``_bit`` in the block."""
        block_size = 64 * _WORDS_PER_BLOCK
        position_exprs = (
            f"_metadata.row_index div {block_size} AS _block",
            f"int(_metadata.row_index % {block_size}) AS _bit",
        )
        return self._scan(data_files, self._file_name(), *map(expr, position_exprs))

    def _names(self, data_files: list[_DataFile]) -> DataFrame:
        indexed_names = enumerate(file.name for file in data_files)
        return broadcast(
            create_local_dataframe(
                self.spark, indexed_names, "_number int, _file string"
            )
        )

    def _search(self, version: int, keys: DataFrame) -> Places:
        """Find the positions of the rows that match ``keys``, scanning only the key columns."""
        data_files, n_keys = self._in_range(self._files(version), keys)
        if not data_files:
            column_types = {
                name: self._types[name] for name in self.key
            } | _ROW_POSITION_TYPES
            return Places(
                version,
                n_keys,
                data_files,
                create_local_dataframe(self.spark, [], to_ddl(column_types)),
            )
        rows = (
            self._placed(data_files)
            .join(self._names(data_files), "_file")
            .select(*self.key, *_ROW_POSITION_TYPES)
        )
        join_keys = (name for name in self.key if name in keys.columns)
        return Places(version, n_keys, data_files, rows).of(keys.select(*join_keys))

    def _find(self, positions: Places) -> _KeyLocations:
        """Build bitmaps of the rows at ``positions`` and count the matches per file."""
        if not positions.listed:
            return _KeyLocations({})
        file_names = self._names(positions.listed)
        word_exprs = (
            f"bit_or(IF(_bit div 64 = {word}, shiftleft(1L, _bit % 64), 0))"
            for word in range(_WORDS_PER_BLOCK)
        )
        blocks = positions.rows.groupBy("_number", "_block")
        bitmaps = (
            blocks.agg(expr(f"array({', '.join(word_exprs)}) AS _words"))
            .join(file_names, "_number")
            .drop("_number")
        )
        bitmaps = materialize(bitmaps, "marks")

        n_set_bits = expr(
            "aggregate(_words, 0, (total, word) -> total + bit_count(word))"
        )
        totals = (
            bitmaps.groupBy("_file")
            .agg(F.sum(n_set_bits), F.sum(estimate_row_bytes(bitmaps.columns)))
            .collect()
        )
        files_by_name = {file.name: file for file in positions.listed}
        counts = {files_by_name[name]: n_rows for name, n_rows, _ in sorted(totals)}
        return _KeyLocations(counts, bitmaps, sum(n_bytes for _, _, n_bytes in totals))

    def _sift(
        self, data_files: list[_DataFile], found: _KeyLocations, *, is_marked: bool
    ) -> DataFrame:
        """Return the rows whose bitmap bit equals ``is_marked``. Avoids a shuffle if the bitmaps can be broadcast."""
        if not found.counts:
            return self._scan([] if is_marked else data_files)
        rows = lookup_join(
            self._placed(data_files),
            found.marks,
            ["_file", "_block"],
            n_bytes=found.n_bytes,
        )
        match_bit = expr("coalesce(getbit(_words[int(_bit div 64)], _bit % 64), 0)")
        return rows.filter(match_bit == int(is_marked)).select(*self._types)

    def _to_merge(
        self, data_files: list[_DataFile], replaced: _KeyLocations
    ) -> set[_DataFile]:
        """Select the files whose remaining rows are sorted together with the incoming rows instead of copied.

        These are the affected files with too few rows left to justify their own task, or all affected files if the
        bitmap join needs a shuffle, which loses their sort order. Small files are added once there are too many.
        """
        to_merge = set(replaced.counts)
        if can_broadcast(self.spark, replaced.n_bytes):
            to_merge = {
                file
                for file in to_merge
                if file.n_rows - replaced.counts[file] < _MIN_ROWS_PER_TASK
            }
        small_files = {file for file in data_files if 8 * file.n_rows < ROWS_PER_FILE}
        return (
            to_merge | small_files
            if len(small_files - to_merge) > MAX_SMALL_FILES
            else to_merge
        )

    def _file_by_file(
        self, data_files: list[_DataFile], replaced: _KeyLocations
    ) -> DataFrame:
        """Read the rows that are not replaced, one task per file, so each copy keeps its sort order and key range."""
        settings = {
            "spark.sql.files.openCostInBytes": self.spark.conf.get(
                "spark.sql.files.maxPartitionBytes"
            ),
            # Without concurrent writers, a task sorts by the partition columns even if all rows share one partition.
            "spark.sql.maxConcurrentOutputFileWriters": "2",
        }
        table = StoredTable(
            with_settings(self.spark, settings),
            self.path,
            self.schema,
            self.key,
            self.partition_by,
        )
        return table._sift(data_files, replaced, is_marked=False)

    def _write(
        self,
        rows: DataFrame,
        n_tasks: int | None = None,
        copied_df: DataFrame | None = None,
    ) -> list[_DataFile]:
        """Write ``rows`` to new sorted files, using ``n_tasks`` range partitions or letting Spark choose the number.

        ``copied_df`` is already sorted and is written to separate files as is.
        """
        directory = files.ManagedDirectory(self.spark, f"{self.path}/data", "write=w")
        sort_columns = [*self.partition_by, *self.key]
        self._last_used[directory] = 0
        typed_df = rows.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self._types.items()
            )
        )
        if n_tasks:
            typed_df = typed_df.repartitionByRange(
                n_tasks, *sort_columns
            ).sortWithinPartitions(*sort_columns)
        elif sort_columns:
            typed_df = typed_df.orderBy(*sort_columns)
        for df in [typed_df] if copied_df is None else [typed_df, copied_df]:
            writer = df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
            writer.partitionBy(*self.partition_by).parquet(
                directory.path, mode="append"
            )
        per_file = self._open(directory.name).groupBy(self._file_name())
        file_stats = per_file.agg(
            F.min(self._ordinal()), F.max(self._ordinal()), count("*")
        )
        return sorted(_DataFile(*row) for row in file_stats.collect())


def _get_write_task_count(n_rows: int, n_files: int = 0) -> int:
    """Return the task count: one per full file, or a few for small writes as ``n_rows`` or ``n_files`` allows."""
    n_partitions = max(n_files, n_rows // _MIN_ROWS_PER_TASK, 1)
    return max(math.ceil(n_rows / ROWS_PER_FILE), min(n_partitions, _SMALL_WRITE_TASKS))

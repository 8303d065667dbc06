"""Test helpers for building small input tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from blotter import workspace
from blotter.catalog import load_sql_statements
from blotter.schema import TABLE_TYPES

STATEMENTS = load_sql_statements()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_incident(incident_id, **overrides):
    """Build a complete, valid synthetic incident with optional field overrides."""
    return {
        "incident_id": incident_id,
        "case_number": f"C{incident_id}",
        "date_text": "06/15/2010 09:00:00 AM",
        "block": "001XX N TEST ST",
        "iucr": "0820",
        "primary_type": "THEFT",
        "description": "MINOR",
        "location_description": "STREET",
        "arrest": False,
        "domestic": False,
        "beat": 111,
        "district": 1,
        "ward": 2,
        "community_area": 32,
        "fbi_code": "06",
        "x_coordinate": 1000.0,
        "y_coordinate": 2000.0,
        "latitude": 44.3,
        "longitude": -102.5,
        "updated_on": datetime(2019, 1, 1),
    } | overrides


def make_message(delivery_id, incident_id, **overrides):
    """Build a feed message containing a complete incident."""
    return {
        "delivery_id": delivery_id,
        "published_at": datetime(2020, 3, 1),
    } | make_incident(incident_id, **overrides)


def make_export_lines(lines_by_file):
    """Build ``export_lines`` rows from a mapping of file ID to lines."""
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def make_arrow_table(table_name, rows):
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in TABLE_TYPES[table_name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def add_parquet_file(data_dir, table_name, rows):
    """Append one Parquet file to the table ``table_name`` in ``data_dir``."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir``, using an empty file for each table not provided."""
    for table_name in TABLE_TYPES:
        add_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_csv_files(output_dir, lines):
    """Write ``export_lines`` rows to CSV files whose names sort in file ID order."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    lines_by_file = {}
    for line in sorted(lines, key=lambda line: line["line_no"]):
        lines_by_file.setdefault(line["file_id"], []).append(line["line_text"] + "\n")
    for file_id, file_lines in lines_by_file.items():
        (Path(output_dir) / f"{file_id:05}.csv").write_text(
            "".join(file_lines), encoding="utf-8", newline=""
        )
    return str(output_dir)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in TABLE_TYPES:
            connection.from_arrow(
                pq.read_table(f"{data_dir}/{table_name}.parquet")
            ).create(table_name)
        return pa.table(connection.sql(statement))


def collect_dicts(rows):
    """Collect a DataFrame as dictionaries."""
    return rows.toArrow().to_pylist()


def tuples(rows):
    """Collect a DataFrame as tuples."""
    return [tuple(row.values()) for row in collect_dicts(rows)]


def _sort_key(row):
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two lists of dictionaries contain the same rows in any order, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(left) == list(right)
        assert all(
            map(_is_close, left.values(), right.values())
        ), f"{left} instead of {right}"


def assert_matches_sql(result_df, job_name, data_dir):
    """Assert that a job's result matches the columns, types and rows of its reference SQL query."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, STATEMENTS[job_name])
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} instead of {expected.schema}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(rows):
    """Run a query and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("== Initial Plan ==", 1)[0]
    )


@contextmanager
def executed_plans(spark):
    """Capture the physical plans of DataFrames collected or written within the context."""
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(rows):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
            return action(rows)

        return wrapper

    patched_actions = {
        "collect": capture_plan(dataframe_cls.collect),
        "toArrow": capture_plan(dataframe_cls.toArrow),
    }
    with patch.multiple(
        dataframe_cls,
        write=property(capture_plan(dataframe_cls.write.fget)),
        **patched_actions,
    ):
        yield plans


@contextmanager
def scratch_tables():
    """Capture scratch tables written within the context as Arrow tables. The yielded list is populated on exit."""
    tables = []
    scratch_dirs = []
    original_scratch_folder = workspace.scratch_folder

    def track_scratch_folder(spark, purpose):
        scratch_dirs.append(original_scratch_folder(spark, purpose))
        return scratch_dirs[-1]

    with patch.object(workspace, "scratch_folder", track_scratch_folder):
        yield tables
    tables.extend(pq.read_table(f"{scratch_dir}/rows") for scratch_dir in scratch_dirs)


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does when their executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


class Stopped(Exception):
    """Raised to simulate an application crash during a job."""


@contextmanager
def stop_at(owner, method, *, call=1, after=False):
    """Patch a method to raise ``Stopped`` before invocation number ``call``, or after it if ``after`` is set."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    with patch.object(owner, method, inject_failure):
        yield

"""Tests for report sort order and physical query plans."""

import re

import pytest

from blotter.catalog import jobs
from tests.support import (
    assert_matches_sql,
    collect_dicts,
    get_executed_plan,
    make_incident,
    write_tables,
)

JOBS = jobs()
SINGLE_SCAN_JOBS = sorted(
    name
    for name, job in JOBS.items()
    if re.search(r"\.(reports|estimates)\.|quality", job.__module__)
)
# These jobs materialize a table of counts first, so their result plans must not rescan the incidents.
STORED_COUNT_JOBS = ("incident_report", "top_locations_per_type")


def nulls_first_key(value):
    return value is not None, value


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("count_by_type", lambda row: -row["n_incidents"]),
        ("count_by_location", lambda row: -row["n_incidents"]),
        ("count_by_location_hour", lambda row: -row["n_incidents"]),
        (
            "arrests_by_year",
            lambda row: (nulls_first_key(row["year_start"]), -row["n_incidents"]),
        ),
        ("count_by_hour", lambda row: nulls_first_key(row["hour"])),
        ("compare_locations_by_hour", lambda row: nulls_first_key(row["hour"])),
        ("count_by_weekday", lambda row: nulls_first_key(row["week_day"])),
        ("count_by_month", lambda row: nulls_first_key(row["month_of_year"])),
        ("count_by_month_day", lambda row: nulls_first_key(row["month_day"])),
    ],
)
def test_report_order(spark, small_dir, name, order):
    rows = collect_dicts(JOBS[name](spark, small_dir))
    assert len(rows) > 1
    assert rows == sorted(rows, key=order)


@pytest.mark.parametrize("name", SINGLE_SCAN_JOBS)
def test_report_scans_incidents_once_without_python_udfs_or_cross_joins(
    spark, small_dir, name
):
    plan = get_executed_plan(JOBS[name](spark, small_dir))
    scans = set(
        re.findall(r"FileScan parquet .*(?:incidents|export_lines)\.parquet", plan)
    )
    assert len(scans) == (0 if name in STORED_COUNT_JOBS else 1)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_executed_plan(JOBS["compare_locations_by_hour"](spark, small_dir))
    assert "In(location_description" in plan
    assert "Not(EqualTo(x_coordinate,0.0))" in plan
    assert "primary_type" not in plan


@pytest.mark.parametrize(
    "name", [name for name in SINGLE_SCAN_JOBS if name not in STORED_COUNT_JOBS]
)
def test_reports_prune_unused_columns(spark, small_dir, name):
    plan = JOBS[name](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan
    assert "updated_on" not in plan


def test_density_grid_handles_cell_indices_at_int32_bounds(spark, tmp_path):
    bound = 500.0 * 2**31
    x_coords = [bound - 1, bound - 501, bound, -bound, -bound - 1, 1e300, -0.001]
    data_dir = write_tables(
        tmp_path,
        incidents=[make_incident(n, x_coordinate=x) for n, x in enumerate(x_coords)],
    )
    grid_df = JOBS["point_density_grid"](spark, data_dir)
    assert {row["cell_x"]: row["n_around"] for row in collect_dicts(grid_df)} == {
        2**31 - 1: 2,
        2**31 - 2: 2,
        -(2**31): 1,
        -1: 1,
    }
    assert_matches_sql(grid_df, "point_density_grid", data_dir)

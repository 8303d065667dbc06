"""Test that estimates match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from blotter.plans.estimates import sketches
from blotter.plans.estimates.preview import report_from_sample
from tests.brute_force import view
from tests.support import (
    add_parquet_file,
    collect_dicts,
    make_incident,
    read_table_rows,
    tuples,
    write_tables,
)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact + 2


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Create a multi-file dataset with a few heavy hitters and more distinct blocks than the sketches can hold."""
    data_dir = tmp_path_factory.mktemp("wide")
    blocks = [f"quiet {n}" for n in range(60_000)] + ["hot"] * 30_000
    blocks += [
        f"busy {frequency}"
        for frequency in (30, 44, 60, 91, 92, 200)
        for _ in range(frequency)
    ]
    for file_index in range(3):
        add_parquet_file(
            data_dir,
            "incidents",
            [
                make_incident(n, block=blocks[n])
                for n in range(file_index, len(blocks), 3)
            ],
        )
    return write_tables(data_dir)


@pytest.fixture(params=["medium_dir", "odd_dir", "wide_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts(spark, folder):
    incidents = read_table_rows(folder, "incidents")
    estimates = tuples(sketches.approx_level_counts(spark, folder))
    assert sorted(column for column, _, _ in estimates) == sorted(
        sketches.CATEGORY_COLUMNS
    )
    for column, n_non_null, estimate in estimates:
        values = [row[column] for row in incidents if row[column] is not None]
        assert n_non_null == len(values)
        assert (
            is_within_tolerance(estimate, len(set(values))) if values else estimate == 0
        )


def test_duplicates_do_not_change_approx_distinct_count(spark, wide_dir, tmp_path):
    blocks = sorted({row["block"] for row in read_table_rows(wide_dir, "incidents")})
    deduplicated_dir = write_tables(
        tmp_path,
        incidents=[
            {"incident_id": n, "block": block} for n, block in enumerate(blocks)
        ],
    )
    with_duplicates, without_duplicates = (
        collect_dicts(sketches.approx_level_counts(spark, path, columns=["block"]))
        for path in (wide_dir, deduplicated_dir)
    )
    assert with_duplicates[0]["approx_levels"] == without_duplicates[0]["approx_levels"]


def test_blocks_by_type_and_year(spark, folder):
    blocks_by_type_year = defaultdict(list)
    for row in view(folder, "dated WHERE block IS NOT NULL"):
        blocks_by_type_year[row["primary_type"], row["incident_year"]].append(
            row["block"]
        )
    estimates = tuples(sketches.approx_blocks_by_type_year(spark, folder))
    assert Counter(row[:2] for row in estimates) == Counter(list(blocks_by_type_year))
    for (
        primary_type,
        year,
        n_incidents,
        yearly_estimate,
        cumulative_estimate,
    ) in estimates:
        cumulative_blocks = {
            block
            for key, blocks in blocks_by_type_year.items()
            if key[0] == primary_type and key[1] <= year
            for block in blocks
        }
        assert n_incidents == len(blocks_by_type_year[primary_type, year])
        assert is_within_tolerance(
            yearly_estimate, len(set(blocks_by_type_year[primary_type, year]))
        )
        assert is_within_tolerance(cumulative_estimate, len(cumulative_blocks))


def test_coordinate_quantiles(spark, folder):
    points = view(folder, "points")
    estimates = collect_dicts(sketches.approx_coordinate_quantiles(spark, folder))
    assert len(estimates) == 5 * len({point["district"] for point in points})
    for row in estimates:
        for axis in "xy":
            values = sorted(
                point[axis] for point in points if point["district"] == row["district"]
            )
            min_rank = bisect_left(values, row[axis]) + 1
            max_rank = bisect_right(values, row[axis])
            rank_tolerance = 0.002 * len(values) + 1
            assert row["n_points"] == len(values)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= row["pct"] * len(values) / 100
                <= max_rank + rank_tolerance
            )


def test_busiest_blocks(spark, folder):
    counts = Counter(
        row["block"] for row in view(folder, "prepared WHERE block IS NOT NULL")
    )
    total = counts.total()
    heavy_hitters = tuples(sketches.approx_busiest_blocks(spark, folder))
    assert {block for block, n in counts.items() if n >= total / 1000} <= {
        block for block, _, _ in heavy_hitters
    }
    for block, estimate, n_total in heavy_hitters:
        assert n_total == total
        assert counts[block] >= total / 2000
        assert abs(estimate - counts[block]) <= total / 2000


def test_report_from_sample(spark, folder):
    report_columns = {
        "type": "primary_type",
        "location": "location_description",
        "hour": "hour",
        "week_day": "week_day",
        "month": "month_of_year",
    }
    incidents = view(folder, "prepared")
    estimates = collect_dicts(report_from_sample(spark, folder))
    totals = set()
    for report, column in report_columns.items():
        exact_counts = Counter(
            None if row[column] is None else str(row[column]) for row in incidents
        )
        approx_counts = {
            row["bucket"]: row["approx_incidents"]
            for row in estimates
            if row["report"] == report
        }
        assert set(approx_counts) <= set(exact_counts)
        assert all(
            abs(approx_counts.get(bucket, 0) - n) <= 5 * math.sqrt(20 * n) + 100
            for bucket, n in exact_counts.items()
        )
        totals.add(sum(approx_counts.values()))
    assert len(totals) == 1

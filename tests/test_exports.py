"""Tests for export jobs and their output files, using real CSV input."""

import csv
import gzip
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter.operators import numbering
from blotter.plans.exports.writing import (
    clean_export,
    sample_export,
    write_incidents_csv,
)
from blotter.plans.reports.overview import REPORTS, incident_report
from blotter.schema import CSV_HEADERS, normalize_name
from blotter.sources import export, export_lines
from blotter.sources.csv_files import read_csv
from blotter.sources.export_lines import read_lines
from tests.brute_force import read_export_records
from tests.odd_rows import HEADER, make_export_files, record_line
from tests.support import (
    assert_matches_sql,
    collect_dicts,
    executed_plans,
    make_export_lines,
    scratch_tables,
    settings,
    read_table_rows,
    tuples,
    write_csv_files,
    write_tables,
)

SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "1",
}


def read_csv_rows(directory):
    rows = []
    for part_file in sorted(Path(directory).glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@pytest.fixture(scope="module")
def odd_files(tmp_path_factory):
    return write_csv_files(
        tmp_path_factory.mktemp("csv") / "an export",
        make_export_lines(make_export_files()),
    )


@pytest.fixture(scope="module")
def odd_lines(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("lines"),
        export_lines=make_export_lines(make_export_files()),
    )


def test_line_numbers_are_stable_across_file_splits_and_config_changes(
    spark, odd_files
):
    with settings(spark, SMALL_SPLIT_SETTINGS):
        lines_df = read_lines(spark, odd_files).table
    assert lines_df.select("split_start").distinct().count() > 2
    expected = [
        (f"{line['file_id']:05}.csv", line["line_no"], line["line_text"])
        for line in make_export_lines(make_export_files())
    ]
    assert sorted(tuples(lines_df.drop("split_start"))) == expected


def test_sample_preserves_all_named_columns_and_values(
    spark, odd_files, odd_lines, tmp_path
):
    actual = sorted(tuples(sample_export(spark, odd_files, str(tmp_path))))
    records = read_export_records(odd_lines)
    assert actual == [
        (
            index,
            f"{row['file_id']:05}.csv",
            row["line_no"],
            row["incident_id"],
            row["date_text"],
            row["primary_type"],
        )
        for index, row in enumerate(records)
    ]

    output_rows = {
        int(row["row_index"]): row for row in read_csv_rows(tmp_path / "sample")
    }
    assert list(output_rows[0]) == [
        "row_index",
        *HEADER.split(","),
        'Note, "B"',
        "code",
        "size",
        "flag",
        "mixed",
    ]
    assert len(output_rows) == len(records)
    files = make_export_files()
    for index, record in enumerate(records):
        lines = files[record["file_id"]]
        headers, values = csv.reader([lines[0], lines[record["line_no"] - 1]])
        source_row = dict(reversed(list(zip(map(normalize_name, headers), values)))) | {
            "row_index": str(index)
        }
        assert all(
            value == source_row.get(normalize_name(header), "")
            for header, value in output_rows[index].items()
        )


def test_sample_has_requested_size_and_overwrites_previous_output(
    spark, small_dir, tmp_path
):
    sample_export(spark, small_dir, str(tmp_path), n=300)
    sample = sorted(tuples(sample_export(spark, small_dir, str(tmp_path), n=100)))
    assert [row[0] for row in sample] == list(range(100))
    assert sample == sorted(sample, key=lambda row: row[1:3])
    assert len(read_csv_rows(tmp_path / "sample")) == 100

    sample_export(spark, f"{tmp_path}/sample", f"{tmp_path}/again", n=10)
    resampled_rows = read_csv_rows(tmp_path / "again" / "sample")
    assert len(resampled_rows) == 10
    assert list(resampled_rows[0])[:2] == ["row_index", "source_row_index"]


def test_clean_export_with_too_many_files_to_broadcast(
    spark, odd_files, odd_lines, monkeypatch, no_broadcast
):
    monkeypatch.setattr(numbering, "MAX_LOCAL_RUNS", 1)
    with settings(
        spark,
        SMALL_SPLIT_SETTINGS
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        assert_matches_sql(clean_export(spark, odd_files), "clean_export", odd_lines)


def test_clean_export_materializes_once_and_writes_result_without_shuffle(
    spark, odd_files, odd_lines, tmp_path
):
    with settings(
        spark, SMALL_SPLIT_SETTINGS
    ), scratch_tables() as materialized_tables, executed_plans(spark) as plans:
        clean_df = clean_export(spark, odd_files, str(tmp_path))
    assert sum("iucr" in table.column_names for table in materialized_tables) == 1
    assert not re.search(r"Exchange (range|hash)partitioning", plans[-1])
    assert_matches_sql(
        read_csv(spark, f"{tmp_path}/clean", dict(clean_df.dtypes)),
        "clean_export",
        odd_lines,
    )
    assert list(read_csv_rows(tmp_path / "clean")[0]) == clean_df.columns


def test_incident_report_writes_eight_sorted_tables(spark, small_dir, tmp_path):
    source = write_csv_files(
        tmp_path / "in", read_table_rows(small_dir, "export_lines")
    )
    assert_matches_sql(
        incident_report(spark, source, str(tmp_path)), "incident_report", small_dir
    )

    n_records = len(read_export_records(small_dir, "is_reportable"))
    assert len(REPORTS) == 8
    for report in REPORTS:
        table = pq.read_table(tmp_path / "reports" / report.name).to_pydict()
        assert report.only_series or sum(table["n_incidents"]) == n_records
        sort_keys = (
            [-n for n in table["n_incidents"]]
            if report.largest_first
            else table[report.bucket]
        )
        assert sort_keys == sorted(
            sort_keys, key=lambda value: (value is not None, value)
        )


def test_write_incidents_csv_is_idempotent(spark, odd_dir, tmp_path):
    write_incidents_csv(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        write_incidents_csv(spark, odd_dir, str(tmp_path)),
        "write_incidents_csv",
        odd_dir,
    )
    assert list(read_csv_rows(tmp_path / "incidents_csv")[0]) == list(
        CSV_HEADERS.values()
    )


def test_explicit_schema_preserves_leading_zeros_lost_by_inference(spark, tmp_path):
    source = write_csv_files(
        tmp_path, make_export_lines({1: [",FBI Code,Arrest", "0,06,true"]})
    )
    assert collect_dicts(read_csv(spark, source)) == [
        {"_c0": 0, "fbi_code": 6, "arrest": True}
    ]
    assert collect_dicts(
        read_csv(spark, source, {"fbi_code": "string", "ward": "int"})
    ) == [{"fbi_code": "06", "ward": None}]

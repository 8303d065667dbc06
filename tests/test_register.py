"""Tests for stored tables under reruns, partial deliveries and interrupted writes."""

from datetime import datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from blotter.plans.register.history import incident_history
from blotter.plans.register.loading import load_export_table, load_merge_report
from blotter.plans.register.running_report import (
    IncrementalReport,
    refresh_report_counts,
)
from blotter.plans.register.tables import extend_dictionaries, merge_feed
from blotter.plans.reports.counts import count_by_type
from blotter.sources import stored_table
from blotter.sources.export import Export
from blotter.sources.stored_table import StoredTable
from blotter.workspace import create_local_dataframe
from tests import odd_rows
from tests.support import (
    Stopped,
    assert_matches_sql,
    collect_dicts,
    executed_plans,
    get_executed_plan,
    make_incident,
    make_export_lines,
    make_message,
    scratch_tables,
    settings,
    stop_at,
    tuples,
    write_csv_files,
    write_tables,
)

SCHEMA = "id int, year int, note string"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), SCHEMA, ["id"], ["year"])


def upsert(table, *rows):
    table.upsert(create_local_dataframe(table.spark, rows, SCHEMA))


def test_upsert_replaces_rows_by_key_across_partitions(spark, table):
    assert tuples(table.read()) == []
    upsert(table, (1, 2001, "first"), (2, 2002, "first"), (None, None, "first"))
    upsert(table, (1, 2005, "second"), (3, 2001, "second"), (None, 2001, "second"))
    upsert(table, (3, None, None))
    expected = [
        (None, 2001, "second"),
        (1, 2005, "second"),
        (2, 2002, "first"),
        (3, None, None),
    ]
    assert tuples(table.read().orderBy("id")) == expected
    assert {note for _, _, note in tuples(table.read(as_of=0))} == {"first"}
    assert tuples(
        table.read(keys=create_local_dataframe(spark, [(3,), (9,)], "id int"))
    ) == [(3, None, None)]


def test_uncommitted_write_is_not_visible(table):
    upsert(table, (1, 2001, "stored"))
    with stop_at(StoredTable, "_commit"), pytest.raises(Stopped):
        upsert(table, (1, 2002, "unfinished"), (2, 2002, "unfinished"))
    assert tuples(table.read()) == [(1, 2001, "stored")]
    upsert(table, (1, 2003, "retried"))
    assert tuples(table.read()) == [(1, 2003, "retried")]


@pytest.mark.parametrize("max_listed_keys", [1, 100])
def test_upsert_rewrites_only_files_with_matching_keys(
    spark, table, monkeypatch, max_listed_keys
):
    monkeypatch.setattr(stored_table, "ROWS_PER_FILE", 10)
    monkeypatch.setattr(stored_table, "_MAX_LISTED_KEYS", max_listed_keys)
    upsert(table, *((n, 2001 + n % 2, "old") for n in range(200)))
    files_before = set(table.read().inputFiles())
    upsert(table, (0, 2001, "new"), (77, 2001, "new"), (500, 2001, "new"))
    assert (len(files_before), len(files_before - set(table.read().inputFiles()))) == (
        20,
        2,
    )
    assert dict(tuples(table.read().groupBy("note").count())) == {"old": 198, "new": 3}


def test_small_files_are_compacted(table, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_SMALL_FILES", 2)
    for n in range(4):
        upsert(table, (n, 2001, "once"))
    assert len(table.read().inputFiles()) == 1
    assert sorted(tuples(table.read())) == [(n, 2001, "once") for n in range(4)]


def test_writer_vacuums_only_its_own_expired_files(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "KEPT_VERSIONS", 2)
    second_writer = StoredTable(spark, table.path, SCHEMA, ["id"], ["year"])
    for version, writer in enumerate(
        [table, table, second_writer, second_writer, second_writer]
    ):
        writer.replace(create_local_dataframe(spark, [(version, 2001, None)], SCHEMA))
    assert len(list(tmp_path.glob("data/*"))) == 4
    assert [tuples(table.read(as_of=version))[0][0] for version in (0, 1, 3, 4)] == [
        0,
        1,
        3,
        4,
    ]


def test_rejects_path_containing_a_different_table(spark, table):
    upsert(table, (1, 2001, "stored"))
    with pytest.raises(ValueError, match="another table"):
        StoredTable(spark, table.path, "id string", ["id"]).read()
    with pytest.raises(ValueError, match="another table"):
        StoredTable(spark, table.path, "id int", ["id"]).replace(table.read())


def test_load_is_idempotent_and_independent_of_file_order(spark, odd_dir, tmp_path):
    later_lines = [line for line in odd_rows.export_lines() if line["file_id"] > 3]
    output_dir = f"{tmp_path}/out"
    load_export_table(
        spark, write_tables(tmp_path / "later", export_lines=later_lines), output_dir
    )
    with stop_at(StoredTable, "upsert", call=2), pytest.raises(Stopped):
        load_export_table(spark, odd_dir, output_dir)
    assert_matches_sql(
        load_export_table(spark, odd_dir, output_dir), "load_export_table", odd_dir
    )

    assert list(tmp_path.glob("out/incidents/data/*/incident_year=2010"))
    key = ["file_id", "line_no"]
    quarantine = StoredTable(
        spark,
        f"{output_dir}/quarantine",
        "file_id string, line_no bigint, reason string",
        key,
    )
    rejects = tuples(quarantine.read())
    assert len(rejects) == len(set(rejects))
    assert {"missing_incident_id", "bad_quotes", "bad_header"} <= {
        reason for _, _, reason in rejects
    }


def test_interrupted_load_resumes_with_remaining_files(spark, odd_dir, tmp_path):
    with stop_at(Export, "parse", call=2), pytest.raises(Stopped):
        load_export_table(spark, odd_dir, str(tmp_path), files_per_step=5)
    with stop_at(Export, "parse", call=2):
        load_export_table(spark, odd_dir, str(tmp_path), files_per_step=5)
    with stop_at(StoredTable, "upsert"):
        assert_matches_sql(
            load_export_table(spark, odd_dir, str(tmp_path)),
            "load_export_table",
            odd_dir,
        )


def test_modified_file_is_reloaded(spark, tmp_path):
    for n_records in (1, 2):
        lines = make_export_lines(
            {1: [odd_rows.HEADER, *map(odd_rows.record_line, range(n_records))]}
        )
        source = write_csv_files(tmp_path / "in", lines)
        assert load_export_table(spark, source, f"{tmp_path}/out").count() == n_records


@pytest.fixture
def half_feed_dir(tmp_path):
    return write_tables(
        tmp_path / "half",
        incidents=odd_rows.incidents(),
        incident_feed=odd_rows.make_feed()[::2],
    )


def test_incremental_merge_is_idempotent_and_matches_full_merge(
    spark, odd_dir, half_feed_dir, tmp_path
):
    merge_feed(spark, half_feed_dir, f"{tmp_path}/out")
    for _ in range(2):
        assert_matches_sql(
            merge_feed(spark, odd_dir, f"{tmp_path}/out"), "merge_feed", odd_dir
        )


def test_reports_read_the_merged_table(spark, tmp_path):
    feed = [
        make_message(1, 1, primary_type="FRAUD"),
        make_message(2, 3, primary_type="FRAUD"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        incidents=[make_incident(1), make_incident(2)],
        incident_feed=feed,
    )
    merge_feed(spark, data_dir, f"{tmp_path}/out")
    assert tuples(count_by_type(spark, f"{tmp_path}/out")) == [
        ("FRAUD", 2, 1),
        ("THEFT", 1, 2),
    ]


def test_loads_merges_and_reports_share_one_directory(spark, tmp_path, no_broadcast):
    def load_file(file_id, *records):
        header = "ID,Primary Type,Updated On,Location Description,X Coordinate,Y Coordinate,Latitude,Longitude"
        lines = [
            f"{key},{primary_type},01/01/{year} 12:00:00 AM,STREET,1,1,1,1"
            for key, primary_type, year in records
        ]
        load_export_table(
            spark,
            write_csv_files(
                tmp_path / "in", make_export_lines({file_id: [header, *lines]})
            ),
            data_dir,
        )

    feed = [make_message(key, key, primary_type="FRAUD") for key in (1, 3, 5, 6)]
    data_dir = write_tables(
        tmp_path / "city",
        incidents=[make_incident(1), make_incident(2)],
        incident_feed=feed,
    )
    load_file(1, (3, "ARSON", 2019), (4, "ARSON", 2019), (5, "ARSON", 2020))
    outcomes = dict(
        tuples(merge_feed(spark, data_dir, data_dir).select("incident_id", "outcome"))
    )
    assert outcomes == {
        1: "updated",
        2: "kept",
        3: "updated",
        4: "kept",
        5: "kept",
        6: "inserted",
    }
    load_file(2, (1, "ARSON", 2018), (6, "ARSON", 2021), (7, "ARSON", 2018))

    report_df = count_by_type(spark, data_dir)
    assert tuples(report_df) == [("ARSON", 4, 1), ("FRAUD", 2, 2), ("THEFT", 1, 3)]
    assert "incident_id" not in get_executed_plan(report_df)
    assert not list(tmp_path.glob("city/steps/*/*/rows-*"))


def test_multi_step_load_looks_up_existing_keys_once(spark, odd_dir, tmp_path):
    merge_feed(spark, odd_dir, str(tmp_path))
    with patch.object(
        StoredTable, "read", autospec=True, side_effect=StoredTable.read
    ) as read_spy:
        load_export_table(spark, odd_dir, str(tmp_path), files_per_step=4)
    assert sum("keys" in call.kwargs for call in read_spy.call_args_list) == 1

    assert_matches_sql(
        load_merge_report(spark, odd_dir, str(tmp_path)), "load_merge_report", odd_dir
    )
    assert pq.read_table(tmp_path / "reports/type").column_names[1:] == [
        "n_incidents",
        "n_from_export",
        "n_from_feed",
    ]


def find_file_scans(path, plans):
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and str(path) in line
    ]


def test_merge_scans_existing_keys_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        incidents=[make_incident(1), make_incident(2)],
        incident_feed=[make_message(1, 2), make_message(2, 3)],
    )
    with executed_plans(spark) as plans:
        load_merge_report(spark, data_dir, data_dir)
    scans = find_file_scans(tmp_path / "incidents/data", plans)
    assert sum("row_index" in scan and "updated_on" not in scan for scan in scans) == 1


def test_insert_only_batch_is_materialized_once_before_write(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        incidents=[make_incident(1), make_incident(3)],
        incident_feed=[make_message(1, 2), make_message(2, 4)],
    )
    with scratch_tables() as tables:
        merged_df = merge_feed(spark, data_dir, data_dir).select(
            "incident_id", "outcome"
        )
    assert sorted(tuples(merged_df)) == [
        (1, "kept"),
        (2, "inserted"),
        (3, "kept"),
        (4, "inserted"),
    ]
    assert sum("description" in table.column_names for table in tables) == 1


def test_latest_version_replaces_all_rows_with_same_duplicate_or_null_id(
    spark, tmp_path
):
    later_ts = datetime(2030, 1, 1)
    existing = [
        make_incident(1),
        make_incident(1, updated_on=later_ts),
        make_incident(2),
        make_incident(2),
        make_incident(None),
        make_incident(None),
    ]
    feed = [
        make_message(1, 1),
        make_message(2, 2, date_text=None),
        make_message(3, None),
        make_message(4, 3),
    ]
    data_dir = write_tables(
        tmp_path,
        incidents=[*existing, make_incident(3, updated_on=later_ts)],
        incident_feed=feed * 2,
    )
    merged_df = (
        merge_feed(spark, data_dir)
        .select("incident_id", "delivery_id", "outcome")
        .orderBy("incident_id")
    )
    assert tuples(merged_df) == [
        (None, 3, "inserted"),
        (1, 1, "updated"),
        *[(2, 2, "updated")] * 2,
        (3, None, "kept"),
    ]


def test_upsert_rejects_stale_row_locations(spark, table):
    updates_df = create_local_dataframe(spark, [(1, 2001, "late")], SCHEMA)
    row_locations = table.locate(updates_df)
    upsert(table, (1, 2001, "stored"))
    with pytest.raises(ValueError, match="written since"):
        table.upsert(updates_df, among=row_locations)


def test_small_batch_prunes_ledger_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "ROWS_PER_FILE", 10)
    feed = [make_message(1, 55, primary_type="FRAUD")]
    data_dir = write_tables(
        tmp_path, incidents=[make_incident(n) for n in range(100)], incident_feed=feed
    )
    with patch.object(
        StoredTable, "_scan", autospec=True, side_effect=StoredTable._scan
    ) as scan_spy:
        counts_df = refresh_report_counts(spark, data_dir)
    assert sorted(tuples(counts_df)) == [
        ("FRAUD", 9, 0, 1, 1),
        ("THEFT", 9, 100, 99, -1),
    ]
    first_file_count, *later_file_counts = (
        len(call.args[1])
        for call in scan_spy.call_args_list
        if call.args[0].path.endswith("ledger")
    )
    assert (first_file_count, set(later_file_counts)) == (10, {1})


def test_history_inserts_late_arriving_version_in_order(spark, tmp_path):
    def update_history(dir_name, *feed):
        data_dir = write_tables(
            tmp_path / dir_name,
            incidents=[make_incident(1, latitude=0.0)],
            incident_feed=feed,
        )
        history_df = incident_history(spark, data_dir, f"{tmp_path}/out")
        return sorted(
            tuples(
                history_df.selectExpr(
                    "version_no", "delivery_id", "year(valid_to)", "is_current"
                )
            )
        )

    unchanged_message = make_message(
        8, 1, latitude=-0.0, updated_on=datetime(2021, 1, 1)
    )
    late_message = make_message(9, 1, arrest=True, updated_on=datetime(2020, 1, 1))
    assert update_history("first", unchanged_message, unchanged_message) == [
        (1, None, None, True)
    ]
    with stop_at(StoredTable, "_commit"), pytest.raises(Stopped):
        update_history("stopped", late_message)
    expected = [(1, None, 2020, False), (2, 9, 2021, False), (3, 8, None, True)]
    assert update_history("second", late_message) == expected
    with stop_at(StoredTable, "upsert"):
        assert update_history("again", late_message, unchanged_message) == expected


def test_history_scans_keys_once_and_fetches_prior_versions_once(spark, tmp_path):
    feed = [make_message(1, 1, arrest=True), make_message(2, 3)]
    data_dir = write_tables(
        tmp_path, incidents=[make_incident(1), make_incident(2)], incident_feed=feed
    )
    with executed_plans(spark) as plans:
        history_df = incident_history(spark, data_dir, data_dir)
    assert_matches_sql(history_df, "incident_history", data_dir)
    scans = [
        scan
        for scan in find_file_scans(tmp_path / "history/data", plans)
        if "row_index" in scan
    ]
    # The lookup reads only key columns. The fetch and the rewrite read full records.
    assert ["description" in scan for scan in scans] == [False, True, True]


def test_partially_processed_feed_adds_missing_history_versions(
    spark, odd_dir, half_feed_dir, tmp_path
):
    incident_history(spark, half_feed_dir, f"{tmp_path}/out")
    assert_matches_sql(
        incident_history(spark, odd_dir, f"{tmp_path}/out"), "incident_history", odd_dir
    )


def test_history_keeps_versions_with_duplicate_or_null_id(spark, tmp_path):
    existing = [
        make_incident(1),
        make_incident(1),
        make_incident(2),
        make_incident(2),
        make_incident(None),
    ]
    feed = [
        make_message(1, 1, arrest=True),
        make_message(2, None, arrest=True),
        make_message(None, 3),
    ]
    history_df = incident_history(
        spark, write_tables(tmp_path, incidents=existing, incident_feed=feed * 2)
    )
    versions_df = history_df.select("incident_id", "version_no", "delivery_id").orderBy(
        "incident_id", "version_no"
    )
    expected = [
        (None, 1, None),
        (None, 2, 2),
        (1, 1, None),
        (1, 2, 1),
        (2, 1, None),
        (2, 1, None),
        (3, 1, None),
    ]
    assert tuples(versions_df) == expected


def test_key_lookup_does_not_shuffle_stored_rows(spark, table):
    upsert(table, *((n, 2001 + n % 2, "old") for n in range(5000)))
    lookup_rows = [(n, 2001 + n % 2, "old") for n in range(0, 5000, 7)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = table.read(
            keys=create_local_dataframe(spark, lookup_rows * 2, SCHEMA)
        )
        assert "Exchange hashpartitioning" not in get_executed_plan(matched_df)
        assert sorted(tuples(matched_df)) == lookup_rows
        table.upsert(matched_df.withColumn("note", lit("new")))
    assert sorted(tuples(table.read())) == [
        (n, 2001 + n % 2, "old" if n % 7 else "new") for n in range(5000)
    ]


@pytest.mark.parametrize("max_versions", [0, 2])
def test_history_matches_sql_when_versions_exceed_task_limit(
    spark, odd_dir, monkeypatch, max_versions
):
    monkeypatch.setattr(
        "blotter.plans.register.history.MAX_VERSIONS_PER_TASK", max_versions
    )
    assert_matches_sql(incident_history(spark, odd_dir), "incident_history", odd_dir)


def write_large_files(table):
    """Write four files of 12,000 rows each, the first two with a null year."""
    df = table.spark.range(48_000).selectExpr(
        "id", "IF(id < 24000, NULL, 2001) AS year", "'old' AS note"
    )
    for start in range(0, 48_000, 12_000):
        table.upsert(df.filter(col("id").between(start, start + 11_999)), n_rows=12_000)


def read_ids_per_file(table):
    return sorted(
        pq.ParquetFile(path).read()["id"].to_pylist()
        for path in table.read().inputFiles()
    )


def test_unchanged_rows_are_copied_per_file_without_shuffle(spark, table):
    write_large_files(table)
    updated_ids = [*range(0, 36_000, 6000), *range(36_000, 47_999)]
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}), executed_plans(
        spark
    ) as plans:
        upsert(table, *((n, 2002, "new") for n in updated_ids))
    assert any(
        "Exchange rangepartitioning" not in plan and "getbit" in plan for plan in plans
    )

    copied_ids = [
        [n for n in range(start, start + 12_000) if n % 6000]
        for start in (0, 12_000, 24_000)
    ]
    assert read_ids_per_file(table) == [updated_ids, *copied_ids, [47_999]]
    counts_df = table.read().groupBy("year", "note").count().orderBy("year")
    assert tuples(counts_df) == [
        (None, "old", 23_996),
        (2001, "old", 11_999),
        (2002, "new", 12_005),
    ]


def test_unchanged_rows_are_sorted_again_when_deletion_bitmaps_cannot_be_broadcast(
    table, no_broadcast
):
    write_large_files(table)
    upsert(table, (5, None, "new"), (30_000, 2001, "new"))
    assert [n for ids in read_ids_per_file(table) for n in ids] == list(range(48_000))
    assert sorted(tuples(table.read().filter("note = 'new'").select("id"))) == [
        (5,),
        (30_000,),
    ]


def get_writer_task_ids(df):
    return {path.rpartition("/")[2].split("-")[1] for path in df.inputFiles()}


def test_initial_write_uses_one_task_per_output_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "ROWS_PER_FILE", 10)
    data_dir = write_tables(tmp_path, incidents=[make_incident(n) for n in range(120)])
    assert len(get_writer_task_ids(merge_feed(spark, data_dir))) == 12


def test_insert_only_upsert_is_distributed_across_tasks(spark, table):
    table.upsert(
        spark.range(40_000).selectExpr("int(id) AS id", "2001 AS year", "'new' AS note")
    )
    assert (table.read().count(), len(get_writer_task_ids(table.read()))) == (40_000, 4)


def test_counts_recover_from_failure_between_ledger_and_count_writes(
    spark, odd_dir, half_feed_dir, tmp_path
):
    with stop_at(IncrementalReport, "_add_moves"), pytest.raises(Stopped):
        refresh_report_counts(spark, half_feed_dir, f"{tmp_path}/out")
    for _ in range(2):
        counts_df = refresh_report_counts(spark, odd_dir, f"{tmp_path}/out")
        assert_matches_sql(counts_df, "refresh_report_counts", odd_dir)


def test_dictionary_codes_are_stable_across_feeds(spark, tmp_path):
    def extend_with_types(dir_name, *primary_types):
        feed = [
            make_message(n, n, primary_type=name)
            for n, name in enumerate(primary_types)
        ]
        data_dir = write_tables(
            tmp_path / dir_name, incidents=[make_incident(1)], incident_feed=feed
        )
        entries_df = extend_dictionaries(spark, data_dir, f"{tmp_path}/out").filter(
            col("column_name") == "primary_type"
        )
        return sorted(
            (row["code"], row["category"]) for row in collect_dicts(entries_df)
        )

    assert extend_with_types("first", "FRAUD", "THEFT") == [(0, "THEFT"), (1, "FRAUD")]
    assert extend_with_types("second", "FRAUD", "ARSON", None) == [
        (0, "THEFT"),
        (1, "FRAUD"),
        (2, "0"),
        (3, "ARSON"),
    ]

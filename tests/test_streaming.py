"""Tests that streams are independent of micro-batch boundaries and resume without data loss or duplicates."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from blotter import session
from blotter.sources.stored_table import StoredTable
from blotter.streaming import feed_tables, live_counts, live_models
from tests import odd_rows
from tests.brute_force import (
    extract_centers,
    nearest,
    compute_recentering_gain,
    squared_distances,
    view,
    xy,
)
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    collect_dicts,
    make_incident,
    make_message,
    stop_at,
    read_table_rows,
    write_tables,
)


def delete_last_commit(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash after the last batch was written."""
    for commits_dir in Path(output_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_replay(job, spark, tmp_path, incidents, feed, **options):
    """Run the job on half of the feed, then replay that batch and ingest the other half."""
    data_dir = write_tables(
        tmp_path / "in", incidents=incidents, incident_feed=feed[::2]
    )
    output_dir = str(tmp_path / "out")
    job(spark, data_dir, output_dir, **options)
    delete_last_commit(output_dir)
    add_parquet_file(data_dir, "incident_feed", feed[1::2])
    return job(spark, data_dir, output_dir, **options), data_dir


@pytest.mark.parametrize(
    "job",
    [
        feed_tables.stream_prepare_feed,
        feed_tables.stream_latest_versions,
        live_counts.stream_daily_counts,
        live_counts.stream_arrests_by_year,
        live_models.stream_classify_feed,
    ],
)
def test_batch_replay_is_idempotent(spark, tmp_path, job):
    result_df, data_dir = run_with_replay(
        job, spark, tmp_path, odd_rows.incidents(), odd_rows.make_feed()
    )
    assert_matches_sql(result_df, job.__name__, data_dir)


def test_cluster_stream_resumes_from_rocksdb_after_failed_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "is_local", lambda spark: False)
    data_dir = write_tables(tmp_path / "in", incident_feed=odd_rows.make_feed()[:90])
    output_dir = str(tmp_path / "out")
    add_parquet_file(data_dir, "incident_feed", odd_rows.make_feed()[90:])
    with stop_at(StoredTable, "upsert", call=2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        feed_tables.stream_latest_versions(
            spark, data_dir, output_dir, files_per_batch=1
        )
    result_df = feed_tables.stream_latest_versions(
        spark, data_dir, output_dir, files_per_batch=1
    )
    assert_matches_sql(result_df, "stream_latest_versions", data_dir)
    assert list(Path(output_dir).glob("checkpoints/latest/state/**/*.changelog"))


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="incident_feed"):
        feed_tables.stream_prepare_feed(spark, str(tmp_path))


def test_single_stream_routes_full_messages_to_tables_by_status(
    spark, odd_dir, tmp_path
):
    feed_tables.stream_prepare_feed(spark, odd_dir, str(tmp_path))
    assert len(list(tmp_path.glob("checkpoints/*"))) == 1
    for name, statuses in (
        ("prepared", {"ok"}),
        ("quarantine", {"no_point", "no_location"}),
    ):
        table = pq.read_table(tmp_path / "messages" / f"table={name}")
        assert set(table["status"].to_pylist()) == statuses
        assert set(table.column_names) > set(make_message(1, 1))


def test_export_lines_source_rejects_files_per_batch(spark, odd_dir):
    with pytest.raises(ValueError, match="files_per_batch"):
        live_counts.stream_export_files(spark, odd_dir, files_per_batch=1)


def test_messages_with_coordinates_are_assigned_to_nearest_stored_center(
    spark, small_dir, tmp_path
):
    feed = read_table_rows(small_dir, "incident_feed")
    incidents = read_table_rows(small_dir, "incidents")
    result_df, _ = run_with_replay(
        live_models.stream_assign_hotspots, spark, tmp_path, incidents, feed
    )
    rows = collect_dicts(result_df)
    centers = extract_centers(rows)
    coordinate_cols = ("x_coordinate", "y_coordinate", "latitude", "longitude")
    geocoded_ids = {
        message["delivery_id"]
        for message in feed
        if all(message[name] for name in coordinate_cols)
    }

    assert sorted(row["delivery_id"] for row in rows) == sorted(geocoded_ids)
    assert len(centers) == 6
    assert compute_recentering_gain(xy(view(small_dir, "points")), centers) < 0.03
    assert [row["cluster"] for row in rows] == nearest(xy(rows), centers).tolist()
    assert np.allclose(
        [row["distance"] ** 2 for row in rows],
        squared_distances(xy(rows), centers).min(axis=1),
    )


def test_centers_move_toward_new_points_as_older_weights_decay(spark, tmp_path):
    incidents = [
        make_incident(n, x_coordinate=x)
        for n, x in enumerate([1000.0] * 4 + [90_000.0] * 8)
    ]
    first_message = make_message(1, 1, x_coordinate=2000.0) | {
        "published_at": datetime(2020, 1, 1)
    }
    second_message = make_message(2, 2, x_coordinate=4000.0) | {
        "published_at": datetime(2020, 1, 21)
    }
    job = live_models.stream_update_hotspots
    feed = [first_message, second_message, first_message, first_message]
    result_df, _ = run_with_replay(
        job, spark, tmp_path, incidents, feed, k=2, half_life_days=10
    )
    moved_center, unmoved_center = collect_dicts(result_df.orderBy("cluster"))

    # After two half-lives, the stored points and the first message each have a weight of 0.25.
    assert moved_center["center_x"] == pytest.approx(
        (4 * 1000 / 4 + 2000 / 4 + 4000) / 2.25
    )
    assert (
        moved_center["weight"],
        moved_center["n_arrived"],
        moved_center["as_of"],
    ) == (2.25, 2, datetime(2020, 1, 21))
    assert (
        unmoved_center["center_x"],
        unmoved_center["weight"],
        unmoved_center["n_arrived"],
    ) == (90_000, 2, 0)


def test_center_keeps_position_when_weight_decays_to_zero(spark, tmp_path):
    incidents = [make_incident(1), make_incident(2, x_coordinate=90_000.0)]
    feed = [
        make_message(1, 1),
        make_message(2, 2, x_coordinate=4000.0)
        | {"published_at": datetime(2030, 1, 1)},
    ]
    data_dir = write_tables(tmp_path, incidents=incidents, incident_feed=feed)
    centers = collect_dicts(
        live_models.stream_update_hotspots(
            spark, data_dir, k=2, half_life_days=1
        ).orderBy("cluster")
    )
    assert [(row["center_x"], row["weight"]) for row in centers] == [
        (4000, 1),
        (90_000, 0),
    ]

"""Tests for the CLI and the storage of intermediate results."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from blotter import cli
from blotter.plans.hotspots.fitted import kmeans_clusters
from blotter.workspace import (
    CHECKPOINT_SETTING,
    run_concurrently,
    materialize,
    scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_writes_report_under_job_name(run, small_dir, tmp_path, capsys):
    run("compare_locations_by_hour", small_dir, tmp_path, "--set", "locations=STREET")
    report_table = pq.read_table(tmp_path / "compare_locations_by_hour")
    assert set(report_table["location_description"].to_pylist()) == {"STREET"}
    assert "n_incidents" in capsys.readouterr().out


def test_cli_prints_job_help_when_input_is_omitted(run, capsys):
    run("sample_exact")
    assert "--set one_in=20" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["count_everything", "in"], "there is no job"),
        (["sample_exact", "in", "--set", "n=5"], "one_in, seed"),
        (["count_by_type", "no-such-folder"], "no-such-folder/incidents.parquet"),
    ],
)
def test_cli_exits_with_error_message_on_invalid_arguments(
    run, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        run(*arguments)
    assert complaint in capsys.readouterr().err


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3), "numbers").inputFiles()
    assert paths
    assert all(spark.conf.get(CHECKPOINT_SETTING) in path for path in paths)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(cluster_session)


def test_scratch_scope_removes_only_directories_created_inside_it(spark):
    unscoped_dir = scratch_folder(spark, "outside")
    with scratch_scope():
        scoped_dirs = [
            scratch_folder(spark, "inside"),
            *run_concurrently(spark, partial(scratch_folder, spark), ["thread"]),
        ]
        assert all(Path(path).is_dir() for path in scoped_dirs)
    assert Path(unscoped_dir).is_dir()
    assert not any(Path(path).exists() for path in scoped_dirs)


def test_kmeans_fit_leaves_no_cached_dataframes(spark, small_dir):
    kmeans_clusters(spark, small_dir)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()

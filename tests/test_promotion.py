"""Tests that a retrained model is promoted only if it outperforms the current model on incidents held out from both."""

import pyarrow.parquet as pq
import pytest

from blotter.learning.type_model import TypeModel
from blotter.plans.classification.promotion import retrain_and_promote
from blotter.plans.register.tables import merge_feed
from tests.brute_force import is_about_one_fifth
from tests.support import (
    Stopped,
    collect_dicts,
    executed_plans,
    make_incident,
    make_message,
    stop_at,
    tuples,
    write_tables,
)

STORED_INCIDENTS = [
    make_incident(
        n, primary_type=("THEFT", "ARSON")[n % 2], fbi_code=("06", "09")[n % 2]
    )
    for n in range(40)
]


def load_known_types(spark, path):
    return {
        name
        for (name,) in tuples(
            TypeModel.load(spark, str(path)).ranks.of("primary_type").select("category")
        )
    }


def test_model_trained_on_new_type_is_promoted_after_interrupted_run(spark, tmp_path):
    feed = [
        make_message(n, n, primary_type="FRAUD", fbi_code="11") for n in range(30, 130)
    ]
    input_dir = write_tables(
        tmp_path / "in", incidents=STORED_INCIDENTS, incident_feed=feed
    )
    with stop_at(TypeModel, "save", call=3), pytest.raises(Stopped):
        retrain_and_promote(spark, input_dir, str(tmp_path))
    assert load_known_types(spark, tmp_path / "model") == {"THEFT", "ARSON"}

    rows = collect_dicts(retrain_and_promote(spark, input_dir, str(tmp_path)))
    test_rows = [row for row in rows if row["is_test"]]
    assert sorted(row["incident_id"] for row in rows) == list(range(130))
    assert is_about_one_fifth(len(test_rows), 90)
    assert all(
        row["incident_id"] >= 40 and row["by_new"] == "FRAUD" != row["by_old"]
        for row in test_rows
    )
    assert all(
        row["by_old"] is row["by_new"] is None for row in rows if not row["is_test"]
    )
    assert {
        (row["old_accuracy"], row["new_accuracy"], row["is_promoted"]) for row in rows
    } == {(0, 1, True)}
    ranks_df = TypeModel.load(spark, str(tmp_path / "model")).ranks.of("primary_type")
    assert ("FRAUD", 100 - len(test_rows)) in tuples(
        ranks_df.select("category", "n_rows")
    )


def test_accuracy_tie_keeps_current_model(spark, tmp_path):
    feed = [
        make_message(1, 1, primary_type="FRAUD", fbi_code="11"),
        *(make_message(n, n) for n in range(40, 90)),
    ]
    retrain_and_promote(
        spark,
        write_tables(tmp_path / "in", incidents=STORED_INCIDENTS, incident_feed=feed),
        str(tmp_path),
    )
    (decision,) = pq.read_table(tmp_path / "decision").to_pylist()
    assert decision == {"old_accuracy": 1, "new_accuracy": 1, "is_promoted": False}
    assert load_known_types(spark, tmp_path / "candidate") - load_known_types(
        spark, tmp_path / "model"
    ) == {"FRAUD"}


def test_model_is_not_promoted_without_test_rows(spark, tmp_path, empty_dir):
    result_df = retrain_and_promote(
        spark, write_tables(tmp_path, incidents=[make_incident(1)])
    )
    assert tuples(result_df) == [(1, "THEFT", False, None, None, None, None, False)]
    assert tuples(retrain_and_promote(spark, empty_dir)) == []


@pytest.mark.parametrize("is_merged", [False, True])
def test_anti_join_runs_only_when_stored_incidents_overlap_test_rows(
    spark, tmp_path, is_merged
):
    feed = [make_message(n, n) for n in range(10, 60)]
    data_dir = write_tables(
        tmp_path, incidents=[make_incident(n) for n in range(10)], incident_feed=feed
    )
    if is_merged:
        merge_feed(spark, data_dir, data_dir)
    with executed_plans(spark) as plans:
        n_test = sum(
            row["is_test"]
            for row in collect_dicts(retrain_and_promote(spark, data_dir, data_dir))
        )
    train_counts = tuples(
        TypeModel.load(spark, f"{data_dir}/model")
        .ranks.of("primary_type")
        .select("n_rows")
    )
    assert n_test and train_counts == [(60 - n_test if is_merged else 10,)]
    assert any("LeftAnti" in plan for plan in plans) == is_merged

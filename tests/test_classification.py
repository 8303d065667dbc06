"""Test classifiers against brute-force references where results are deterministic, and by held-out accuracy otherwise."""

import math
from collections import Counter
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from blotter.learning.classifiers import (
    Shape,
    fit_logistic_regression,
    fit_naive_bayes,
    fit_perceptron,
)
from blotter.learning.features import FORECAST_FEATURES
from blotter.learning.type_model import TypeModel
from blotter.operators.prepare import usable
from blotter.plans.classification import final_models, held_out, inputs, over_time
from blotter.sources.tables import read_incidents
from blotter.workspace import create_local_dataframe
from tests.brute_force import (
    read_export_records,
    frequency_ranks,
    is_about_one_fifth,
    predict_naive_bayes,
    rank_vectors,
    view,
)
from tests.support import (
    assert_matches_sql,
    collect_dicts,
    make_incident,
    make_message,
    read_table_rows,
    tuples,
    write_csv_files,
    write_tables,
)

IS_USABLE = "is_placed AND has_features AND primary_type IS NOT NULL"
FIT_FUNCTIONS = [
    fit_logistic_regression,
    fit_naive_bayes,
    partial(fit_perceptron, hidden_layers=[4]),
]


def collect_sorted_by_id(df):
    return sorted(collect_dicts(df), key=lambda row: row["incident_id"])


def read_usable_incidents(data_dir):
    return view(data_dir, "usable ORDER BY incident_id")


def check_margin_over_baseline(rows, prediction_col="predicted_type"):
    """Validate the train/test split and any reported accuracy, and return the margin over the majority-class baseline."""
    test_rows = [row for row in rows if row["is_test"]]
    accuracy = sum(
        row[prediction_col] == row["primary_type"] for row in test_rows
    ) / len(test_rows)
    assert is_about_one_fifth(len(test_rows), len(rows))
    assert all((row[prediction_col] is not None) == row["is_test"] for row in rows)
    assert all(row.get("accuracy", accuracy) == pytest.approx(accuracy) for row in rows)
    return accuracy - max(
        Counter(row["primary_type"] for row in test_rows).values()
    ) / len(test_rows)


def assert_naive_bayes(rows, records, prediction_col="predicted_type"):
    assert [row["primary_type"] for row in rows] == [
        record["primary_type"] for record in records
    ]
    assert [row[prediction_col] for row in rows] == predict_naive_bayes(
        records, [row["is_test"] for row in rows]
    )


def softmax(logits):
    exponentials = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exponentials / exponentials.sum(axis=1, keepdims=True)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_training_table_and_class_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_sorted_by_id(inputs.build_training_table(spark, data_dir))
    records = read_usable_incidents(data_dir)
    labels = frequency_ranks(records, "primary_type")
    assert [row["features"] for row in rows] == rank_vectors(records).tolist()
    assert [row["label"] for row in rows] == [
        labels[record["primary_type"]] for record in records
    ]

    train_counts, test_counts = (
        Counter(row["label"] for row in rows if row["is_test"] == is_test)
        for is_test in (False, True)
    )
    class_totals = (
        len(train_counts),
        len(test_counts),
        max(len(train_counts), len(test_counts)),
        len(labels),
    )
    assert is_about_one_fifth(test_counts.total(), len(rows))
    assert sorted(tuples(inputs.split_class_counts(spark, data_dir))) == sorted(
        (
            primary_type,
            train_counts[label] + test_counts[label],
            train_counts[label],
            test_counts[label],
            *class_totals,
        )
        for primary_type, label in labels.items()
    )


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_missing_training_label_does_not_shift_other_labels(spark, fit):
    train_df = create_local_dataframe(
        spark,
        [([9.0, 0.0], 0), ([0.0, 9.0], 2)] * 5,
        "features array<double>, label int",
    )
    assert all(
        row["predicted_label"] == row["label"]
        for row in collect_dicts(fit(train_df, Shape(2, 4)).predict(train_df))
    )


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_single_class_and_empty_training_sets(spark, fit):
    df = create_local_dataframe(
        spark, [([1.0, 2.0], 1)], "features array<double>, label int"
    )
    assert tuples(
        fit(df, Shape(2, 2)).predict(df).select("predicted_label", "probability")
    ) == [(1, 1.0)]
    assert tuples(
        fit(df.limit(0), Shape(2, 2)).predict(df).select("predicted_label")
    ) == [(None,)]


def test_naive_bayes_breaks_ties_by_lowest_label(spark):
    tied_df = create_local_dataframe(
        spark,
        [([3.0, 1.0, 979.0] * 4, n) for n in range(1, 8)],
        "features array<double>, label int",
    )
    assert {
        row["predicted_label"]
        for row in collect_dicts(
            fit_naive_bayes(tied_df, Shape(12, 8)).predict(tied_df)
        )
    } == {1}


def test_naive_bayes_on_csv_files(spark, small_dir, tmp_path):
    csv_dir = write_csv_files(
        tmp_path / "in", read_table_rows(small_dir, "export_lines")
    )
    rows = collect_dicts(
        held_out.classify_naive_bayes(spark, csv_dir, str(tmp_path)).orderBy(
            "file_id", "line_no"
        )
    )
    assert_naive_bayes(rows, read_export_records(small_dir, IS_USABLE))
    check_margin_over_baseline(rows)
    assert [
        float(part_file.read_text())
        for part_file in (tmp_path / "accuracy").glob("*.txt")
    ] == [rows[0]["accuracy"]]


def test_classify_from_sample_reads_written_sample(spark, odd_dir, tmp_path):
    rows = collect_dicts(
        held_out.classify_from_sample(spark, odd_dir, str(tmp_path)).orderBy(
            "row_index"
        )
    )
    records = read_export_records(odd_dir)
    usable_records = read_export_records(odd_dir, IS_USABLE)
    assert [records[row["row_index"]] for row in rows] == usable_records
    assert [row["incident_id"] for row in rows] == [
        record["incident_id"] for record in usable_records
    ]
    assert_naive_bayes(rows, usable_records)


@pytest.mark.parametrize(
    ("job", "tables", "margin"),
    [
        (held_out.classify_logistic_regression, "small_dir", 0.15),
        (held_out.classify_perceptron, "medium_dir", -0.03),
        (held_out.classify_perceptron_standardized, "small_dir", 0.2),
        (held_out.classify_without_fbi_code, "medium_dir", 0.05),
    ],
)
def test_held_out_accuracy(spark, request, job, tables, margin):
    assert (
        check_margin_over_baseline(
            collect_dicts(job(spark, request.getfixturevalue(tables)))
        )
        >= margin
    )


def test_comparison_and_precision_recall_use_same_split(spark, small_dir, tmp_path):
    rows = collect_sorted_by_id(
        held_out.compare_classifiers(spark, small_dir, str(tmp_path), hidden_layers=[8])
    )
    methods = ["by_logistic", "by_naive_bayes", "by_perceptron"]
    accuracies = {
        row["method"]: row["accuracy"]
        for row in pq.read_table(tmp_path / "accuracies").to_pylist()
    }
    assert_naive_bayes(rows, read_usable_incidents(small_dir), "by_naive_bayes")
    assert accuracies["by_logistic"] >= accuracies["by_commonest_type"] + 0.15
    for method in methods:
        assert check_margin_over_baseline(rows, method) == pytest.approx(
            accuracies[method] - accuracies["by_commonest_type"]
        )
    for row in rows:
        n_correct_methods = sum(
            row[method] == row["primary_type"] for method in methods
        )
        assert row["n_right"] == (n_correct_methods if row["is_test"] else None)

    class_metrics = tuples(held_out.class_precision_recall(spark, small_dir))
    assert {
        primary_type: n_rows for primary_type, n_rows, *_ in class_metrics
    } == Counter(row["primary_type"] for row in rows)
    for (
        primary_type,
        _,
        n_test,
        n_predicted,
        n_correct,
        *precision_recall_f1,
    ) in class_metrics:
        assert n_test == sum(
            row["is_test"] and row["primary_type"] == primary_type for row in rows
        )
        assert n_predicted == sum(row["by_logistic"] == primary_type for row in rows)
        assert n_correct == sum(
            row["by_logistic"] == row["primary_type"] == primary_type for row in rows
        )
        denominators = (n_predicted, n_test, (n_test + n_predicted) / 2)
        assert precision_recall_f1 == [
            n_correct / denominator if denominator else None
            for denominator in denominators
        ]


def test_logistic_regression_coefficients_reproduce_reported_loss(spark, small_dir):
    rows = collect_dicts(
        final_models.logistic_regression_model(spark, small_dir).orderBy("label")
    )
    records = read_usable_incidents(small_dir)
    labels = frequency_ranks(records, "primary_type")
    weights, intercepts = (
        np.array([row[name] for row in rows]) for name in ("coefficients", "intercept")
    )
    probabilities = softmax(rank_vectors(records) @ weights.T + intercepts)
    loss = -np.mean(
        [
            math.log(row[labels[record["primary_type"]]])
            for row, record in zip(probabilities, records)
        ]
    )
    class_priors = np.array([row["n_rows"] for row in rows]) / len(records)

    assert [row["primary_type"] for row in rows] == list(labels)
    assert rows[0]["log_loss"] == pytest.approx(loss, rel=1e-9)
    assert loss < 0.7 * -(class_priors * np.log(class_priors)).sum()


def test_perceptron_weights_reproduce_saved_model_predictions(spark, odd_dir, tmp_path):
    units = collect_dicts(
        final_models.perceptron_model(
            spark, odd_dir, str(tmp_path), hidden_layers=[6]
        ).orderBy("unit")
    )
    hidden_layer, output_layer = (
        [unit for unit in units if unit["layer"] == layer] for layer in (1, 2)
    )

    def apply_layer(layer, layer_inputs):
        return layer_inputs @ np.array([unit["weights"] for unit in layer]).T + [
            unit["bias"] for unit in layer
        ]

    activations = (
        1
        + np.tanh(
            apply_layer(hidden_layer, rank_vectors(read_usable_incidents(odd_dir))) / 2
        )
    ) / 2
    probabilities = softmax(apply_layer(output_layer, activations))
    predictions = collect_sorted_by_id(
        TypeModel.load(spark, f"{tmp_path}/model").predict(
            usable(read_incidents(spark, odd_dir))
        )
    )
    assert [row["predicted_type"] for row in predictions] == [
        output_layer[n]["primary_type"] for n in probabilities.argmax(axis=1)
    ]
    assert np.allclose(
        [row["probability"] for row in predictions], probabilities.max(axis=1)
    )


def test_feed_is_scored_once_per_delivery_with_saved_model(spark, small_dir, tmp_path):
    training_records = read_usable_incidents(small_dir)
    base_fields = {
        name: training_records[0][name]
        for name in make_incident(0)
        if name != "incident_id"
    }
    edge_case_messages = [
        make_message(
            1, 1, **base_fields | {"x_coordinate": None, "primary_type": None}
        ),
        make_message(2, 1, **base_fields | {"beat": -1, "location_description": "NEW"}),
        make_message(3, 1, **base_fields | {"ward": None}),
        make_message(4, 1, **base_fields | {"date_text": "pending"}),
    ]
    feed = edge_case_messages * 2 + read_table_rows(small_dir, "incident_feed")
    data_dir = write_tables(
        tmp_path / "in",
        incidents=read_table_rows(small_dir, "incidents"),
        incident_feed=feed,
    )
    rows = collect_dicts(
        final_models.score_feed_with_saved_model(
            spark, data_dir, str(tmp_path)
        ).orderBy("delivery_id")
    )

    assert [row["delivery_id"] for row in rows] == sorted(
        {message["delivery_id"] for message in feed}
    )
    assert [row["n_unseen"] for row in rows[:4]] == [0, 2, None, None]
    assert all(
        row["is_scored"]
        == (row["predicted_type"] is not None)
        == bool(row["probability"])
        for row in rows
    )
    assert list(TypeModel.load(spark, f"{tmp_path}/model").features) == list(
        FORECAST_FEATURES
    )
    scored_rows = [row for row in rows if row["is_scored"]]
    n_majority_class = max(Counter(row["primary_type"] for row in scored_rows).values())
    assert sum(
        row["predicted_type"] == row["primary_type"] for row in scored_rows
    ) >= n_majority_class + 0.15 * len(scored_rows)


@pytest.mark.parametrize(
    "job", [over_time.naive_bayes_backtest, over_time.tune_naive_bayes]
)
def test_years_without_training_rows(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path,
        incidents=[
            make_incident(n, date_text="01/01/2018 01:00:00 AM") for n in range(3)
        ],
    )
    assert_matches_sql(job(spark, data_dir), job.__name__, data_dir)


@pytest.mark.parametrize(
    "job",
    [
        held_out.classify_from_sample,
        held_out.compare_classifiers,
        inputs.split_class_counts,
        final_models.logistic_regression_model,
        final_models.perceptron_model,
        final_models.score_feed_with_saved_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert tuples(job(spark, empty_dir)) == []

"""Tests that training on packed blocks uses every row and matches MLlib's solvers."""

from itertools import pairwise
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector

from blotter.functions.draws import SEED
from blotter.learning import network
from blotter.learning.classifiers import Shape, fit_logistic_regression, fit_perceptron
from blotter.workspace import create_local_dataframe
from tests.support import executed_plans, settings

RNG = np.random.default_rng(0)
LABELS = RNG.integers(0, 3, 256)
FEATURES = np.column_stack(
    [LABELS + RNG.normal(size=256), RNG.integers(0, 9, 256), np.full(256, 0.1)]
)
SHAPE = Shape(3, 3)


@pytest.fixture
def train(spark):
    return create_local_dataframe(
        spark,
        zip(FEATURES.tolist(), LABELS.tolist()),
        "features array<double>, label int",
    )


def fit_with_mllib(estimator, train_df):
    return estimator.fit(
        train_df.withColumn("features", array_to_vector(train_df.features)).coalesce(1)
    )


def get_weight_matrices(classifier):
    (model,) = classifier.fitted.stages
    return network.unpack_weights(model.getLayers(), model.weights.toArray())


def test_perceptron_weights_match_mllib(train):
    layers = [3, 5, 4, 3]
    expected = fit_with_mllib(
        MultilayerPerceptronClassifier(layers=layers, maxIter=5, seed=SEED), train
    ).weights.toArray()
    actual = get_weight_matrices(
        fit_perceptron(train, SHAPE, hidden_layers=[5, 4], max_iterations=5)
    )
    for actual_matrix, expected_matrix in zip(
        actual, network.unpack_weights(layers, expected), strict=True
    ):
        assert actual_matrix == pytest.approx(expected_matrix, abs=1e-3)


def test_reported_loss_matches_final_weights_on_all_rows(train):
    classifier = fit_perceptron(
        train.union(train).union(train), SHAPE, hidden_layers=[4], max_iterations=3
    )
    hidden_weights, output_weights = get_weight_matrices(classifier)
    activations = 1 / (
        1 + np.exp(-FEATURES @ hidden_weights[:, :-1].T - hidden_weights[:, -1])
    )
    exp_logits = np.exp(activations @ output_weights[:, :-1].T + output_weights[:, -1])
    loss = -np.log(
        exp_logits[np.arange(len(LABELS)), LABELS] / exp_logits.sum(axis=1)
    ).mean()
    assert classifier.log_loss == pytest.approx(loss, rel=1e-6)


def test_standardization_is_scale_invariant_and_zeroes_constant_feature_weights(train):
    rescaled_df = train.selectExpr(
        "transform(features, value -> 1000 * value + 1e9) AS features", "label"
    )
    models = [
        fit_perceptron(df, SHAPE, hidden_layers=[4], max_iterations=3, standardize=True)
        for df in (train, rescaled_df)
    ]
    assert models[0].log_loss == pytest.approx(models[1].log_loss, rel=1e-5)
    assert not any(get_weight_matrices(model)[0][:, 2].any() for model in models)


def test_aggregation_across_tasks_preserves_rows_and_precision(spark, monkeypatch):
    monkeypatch.setattr(network, "_MAX_SUMS_AT_ONCE", 4)
    values = [1.0, 65_535.0, 65_536.0, -1.0, 0.5, 2.0**24 + 1, 2.0**40 + 1, 7.0]
    df = create_local_dataframe(
        spark, [([value], 1) for value in values], "features array<double>, label int"
    )
    with network.packed(df.repartition(12, "features"), len(values), 1) as examples:
        assert examples.mean(lambda block: block.sum(axis=1, dtype=float)).tolist() == [
            sum(values) / 8,
            1,
        ]


def test_logistic_regression_coefficients_match_mllib(train):
    train = train.selectExpr("slice(features, 1, 2) AS features", "label")
    expected = fit_with_mllib(
        LogisticRegression(family="multinomial", maxIter=6), train
    )
    classifier = fit_logistic_regression(train, Shape(2, 3), max_iterations=6)
    (weights,) = get_weight_matrices(classifier)
    assert weights[:, :-1] == pytest.approx(
        expected.coefficientMatrix.toArray(), abs=1e-9
    )
    assert weights[:, -1] == pytest.approx(expected.interceptVector.toArray(), abs=1e-9)
    assert classifier.log_loss == pytest.approx(
        expected.summary.objectiveHistory[-1], rel=1e-12
    )


def reference_loss_and_gradient(layers, weights, features, labels):
    """Compute the loss and gradient in double precision using standard backpropagation through every unit."""
    matrices = network.unpack_weights(layers, weights)
    inputs = []
    activations = features
    for matrix in matrices:
        inputs.append(np.column_stack([activations, np.ones(len(labels))]))
        logits = inputs[-1] @ matrix.T
        activations = (1 + np.tanh(logits / 2)) / 2
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    one_hot_labels = np.eye(layers[-1])[labels]
    errors = (np.exp(log_probs) - one_hot_labels) / len(labels)
    gradients = []
    for matrix, layer_input in zip(matrices[::-1], inputs[::-1]):
        gradients.insert(0, (layer_input.T @ errors).ravel())
        errors = (errors @ matrix * layer_input * (1 - layer_input))[:, :-1]
    return -(log_probs * one_hot_labels).sum() / len(labels), np.concatenate(gradients)


def make_ranked_rows(spark, n_rows):
    rng = np.random.default_rng(1)
    features = rng.integers(0, [9, 3000, 2], (n_rows, 3)).astype(float)
    labels = rng.integers(0, 3, n_rows)
    df = create_local_dataframe(
        spark,
        zip(features.tolist(), labels.tolist()),
        "features array<double>, label int",
    )
    return features, labels, df.coalesce(1)


@pytest.mark.parametrize("layers", [[3, 16, 5, 3], [3, 16, 3]])
def test_saturated_units_are_skipped_without_changing_gradient(
    spark, monkeypatch, layers
):
    features, labels, df = make_ranked_rows(spark, 6000)
    weights = np.random.default_rng(2).uniform(
        -0.6, 0.6, sum((n_in + 1) * n_out for n_in, n_out in pairwise(layers))
    )
    with network.packed(df, len(labels), 3) as examples:
        scaling = examples.scaling(False)
        blocks = examples.blocks.collect()
    local_examples = SimpleNamespace(
        mean=lambda sum_block: sum(map(sum_block, blocks)) / len(labels)
    )
    expected_loss, expected_gradient = reference_loss_and_gradient(
        layers, weights, features, labels
    )

    monkeypatch.setattr(np, "tanh", Mock(wraps=np.tanh))
    loss, gradient = network.loss_and_gradient(
        local_examples, layers, scaling, np.float64, weights
    )
    assert loss == pytest.approx(expected_loss, rel=1e-12)
    assert gradient == pytest.approx(expected_gradient, abs=1e-12)
    n_computed = sum(call.args[0].size for call in np.tanh.call_args_list)
    assert n_computed < len(labels) * (sum(layers[1:-1]) - layers[1] / 2)

    loss, gradient = network.loss_and_gradient(
        local_examples, layers, scaling, np.float32, weights
    )
    assert [loss, *gradient] == pytest.approx(
        [expected_loss, *expected_gradient], abs=1e-5
    )


def test_packing_limits_partitions_per_core_and_preserves_rows(spark, monkeypatch):
    monkeypatch.setattr(network, "_MAX_SUMS_AT_ONCE", 4)
    monkeypatch.setattr(network, "_ROWS_PER_BLOCK", 20)
    n_cores = spark.sparkContext.defaultParallelism
    n_rows = 150 * n_cores
    df = spark.range(n_rows, numPartitions=3 * n_cores).selectExpr(
        "array(double(id)) AS features", "1 AS label"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        with network.packed(df, n_rows, 1, rows_per_task=100) as examples:
            assert examples.blocks.getNumPartitions() == 2 * n_cores
            assert examples.mean(
                lambda block: block.sum(axis=1, dtype=float)
            ).tolist() == [(n_rows - 1) / 2, 1]


def test_perceptron_batch_predictions_match_mllib(spark, train):
    classifier = fit_perceptron(
        train, SHAPE, hidden_layers=[5, 4], max_iterations=8, standardize=True
    )
    df = spark.range(1300, numPartitions=1).selectExpr(
        "array(id / 200 - 2, id % 9, 0.1D) AS features"
    )
    expected = classifier.fitted.transform(
        df.withColumn("vector", array_to_vector(df.features))
    ).collect()
    with executed_plans(spark) as plans:
        actual = classifier.predict(df).collect()
    assert "ArrowEvalPython" in plans[-1]
    assert len({row.prediction for row in expected}) > 1
    assert [row.predicted_label for row in actual] == [
        row.prediction for row in expected
    ]
    assert [row.probability for row in actual] == pytest.approx(
        [max(row.probability) for row in expected], rel=1e-12
    )


@pytest.mark.parametrize("size", [1, 40, 1000])
def test_regression_objective_is_numerically_stable(spark, size):
    features, labels, df = make_ranked_rows(spark, 2500)
    weights = np.random.default_rng(3).uniform(-size, size, 16)
    with network.packed(df, len(labels), 3) as examples:
        center, scale = scaling = examples.scaling(True)
        loss, gradient = network.regression_objective(examples, [3, 4], scaling)(
            weights
        )
    expected_loss, expected_gradient = reference_loss_and_gradient(
        [3, 4], weights, (features - center) * scale, labels
    )
    assert loss == pytest.approx(expected_loss, rel=1e-12)
    assert gradient == pytest.approx(expected_gradient, abs=1e-12)

"""Three classifiers with a common interface: ``fit(train, shape) -> Classifier``.

Training rows have an array of doubles, ``features``, and an integer ``label``. All three are stored as MLlib models,
but only naive Bayes is trained by MLlib. The other two compute gradients with ``network``, which is several times
faster per row. That module also runs multilayer perceptron inference, which MLlib would do one row at a time.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    NaiveBayes,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_sort,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    lit,
    transform,
    xxhash64,
)

from blotter.functions.draws import SEED
from blotter.functions.geometry import array_literal
from blotter.learning.lbfgs import minimize
from blotter.learning.network import (
    NETWORK_ROWS_PER_TASK,
    REGRESSION_ROWS_PER_TASK,
    fold_scaling_into_weights,
    loss_and_gradient,
    predict_top_class,
    packed,
    regression_objective,
)
from blotter.workspace import create_local_dataframe, materialize

MAX_ITERATIONS = 50
SMOOTHING = 1.0
HIDDEN_LAYERS = (128, 96, 64)

# Below these row counts, scheduling overhead exceeds a task's run time.
_MIN_REGRESSION_ROWS_PER_TASK = 12_000
_MIN_NETWORK_ROWS_PER_TASK = 1_000
_MAX_ROWS_PER_TASK = 250_000
_SMALL_FIT_TASKS = 8
_ROWS_PER_CHUNK = 1_000


class Shape(NamedTuple):
    """The feature vector length and the number of labels, including labels absent from the training set."""

    n_features: int
    n_labels: int


@dataclass(frozen=True)
class Classifier:
    """A ``fitted`` MLlib model and the mapping from its output indices to labels.

    With fewer than two labels, training is skipped and ``fitted`` is None. Iteratively trained models also
    record the mean ``log_loss`` on the training set.
    """

    fitted: PipelineModel | None
    labels: Sequence[int]
    log_loss: float | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely label as ``predicted_label``, with its ``probability``; null if there are no labels."""
        if self.fitted is None:
            scored_df = df
            class_index = lit(0)
            probability = lit(1.0 if self.labels else None)
        elif _has_hidden_layers(model := self.fitted.stages[-1]):
            prediction = predict_top_class(
                model.getLayers(), model.weights.toArray(), col("features")
            )
            scored_df = df.withColumn("_choice", prediction)
            class_index = col("_choice.output")
            probability = col("_choice.probability")
        else:
            scored_df = self.fitted.transform(
                df.withColumn("vector", array_to_vector(col("features")))
            )
            class_index = col("prediction").cast("int")
            probability = array_max(vector_to_array(col("probability")))
        labels = expr(array_literal(self.labels, "int"))
        return scored_df.select(
            *df.columns,
            get(labels, class_index).alias("predicted_label"),
            probability.cast("double").alias("probability"),
        )


Fit = Callable[[DataFrame, Shape], Classifier]


def fit_logistic_regression(
    train: DataFrame, shape: Shape, *, max_iterations: int = MAX_ITERATIONS
) -> Classifier:
    """Fit unregularized multinomial logistic regression with intercepts, stored as a network with no hidden layers."""
    counts = _count_labels(train)
    if len(counts) < 2:
        return Classifier(None, list(counts))
    log_priors = np.log1p([counts.get(label, 0) for label in range(max(counts) + 1)])
    initial_weights = np.append(
        np.zeros(shape.n_features * len(log_priors)), log_priors - log_priors.mean()
    )
    layers = [shape.n_features, len(log_priors)]
    return _fit_iteratively(
        train, shape, counts, layers, initial_weights, max_iterations, standardize=True
    )


def fit_perceptron(
    train: DataFrame,
    shape: Shape,
    *,
    hidden_layers: Sequence[int] = HIDDEN_LAYERS,
    max_iterations: int = MAX_ITERATIONS,
    standardize: bool = False,
    seed: int = SEED,
) -> Classifier:
    """Fit a multilayer perceptron with sigmoid hidden layers and one output per label.

    Unscaled ranks saturate the first layer. If ``standardize`` is set, each feature is first scaled to zero mean
    and unit standard deviation over the training set.
    """
    counts = _count_labels(train)
    if len(counts) < 2:
        return Classifier(None, list(counts))
    layers = [shape.n_features, *hidden_layers, shape.n_labels]
    initial_weights = _init_mlp_model(
        train.sparkSession, layers, seed=seed
    ).weights.toArray()
    return _fit_iteratively(
        train,
        shape,
        counts,
        layers,
        initial_weights,
        max_iterations,
        standardize=standardize,
    )


def _has_hidden_layers(model: Transformer) -> bool:
    return (
        isinstance(model, MultilayerPerceptronClassificationModel)
        and len(model.getLayers()) > 2
    )


def _count_labels(train: DataFrame) -> dict[int, int]:
    return dict(train.groupBy("label").count().collect())


def _fit_iteratively(
    train: DataFrame,
    shape: Shape,
    counts: Mapping[int, int],
    layers: list[int],
    initial_weights: np.ndarray,
    max_iterations: int,
    *,
    standardize: bool,
) -> Classifier:
    """Run full-batch L-BFGS from ``initial_weights``. Networks with hidden layers use single precision."""
    n_rows = sum(counts.values())
    is_deep = len(layers) > 2
    min_rows_per_task = (
        _MIN_NETWORK_ROWS_PER_TASK if is_deep else _MIN_REGRESSION_ROWS_PER_TASK
    )
    n_tasks = max(
        min(_SMALL_FIT_TASKS, math.ceil(n_rows / min_rows_per_task)),
        math.ceil(n_rows / _MAX_ROWS_PER_TASK),
    )
    rows_per_task = NETWORK_ROWS_PER_TASK if is_deep else REGRESSION_ROWS_PER_TASK
    with packed(
        repartition_by_content(train, n_tasks), n_rows, shape.n_features, rows_per_task
    ) as examples:
        scaling = examples.scaling(standardize)
        if is_deep:
            objective = partial(
                loss_and_gradient, examples, layers, scaling, np.float32
            )
        else:
            objective = regression_objective(examples, layers, scaling)
        weights, log_loss = minimize(objective, initial_weights, max_iterations)
    trained_weights = Vectors.dense(fold_scaling_into_weights(layers, weights, scaling))
    model = _init_mlp_model(train.sparkSession, layers, initialWeights=trained_weights)
    return Classifier(PipelineModel([model]), list(range(shape.n_labels)), log_loss)


def _init_mlp_model(
    spark: SparkSession, layers: list[int], **init_params
) -> MultilayerPerceptronClassificationModel:
    """Create an MLlib MLP model without training, using ``initialWeights`` or random weights from ``seed``."""
    dummy_df = create_local_dataframe(
        spark, [([0.0] * layers[0], 0)], "features array<double>, label int"
    )
    estimator = MultilayerPerceptronClassifier(
        featuresCol="vector", layers=layers, maxIter=0, **init_params
    )
    model = estimator.fit(
        dummy_df.withColumn("vector", array_to_vector(col("features")))
    )
    model.clear(model.initialWeights)
    return model


def repartition_by_content(train: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition ``features`` and ``label`` evenly, with partitioning and row order determined only by content.

    Duplicate rows are shuffled as counts, split into chunks so that a hot key does not cause skew.
    """
    chunks_df = (
        train.groupBy("features", "label")
        .count()
        .selectExpr(
            "features",
            "label",
            f"explode(sequence(count, 1, -{_ROWS_PER_CHUNK})) AS n_left",
        )
    )
    hashed_df = chunks_df.withColumn("ticket", xxhash64(*chunks_df.columns))
    partitioned_df = hashed_df.repartition(n_partitions, "ticket").sortWithinPartitions(
        "ticket"
    )
    copy_index = explode(expr(f"sequence(1, least(n_left, {_ROWS_PER_CHUNK}))"))
    return partitioned_df.withColumn("copy", copy_index).select("features", "label")


def compute_label_totals(
    train: DataFrame, n_features: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the sufficient statistics for naive Bayes: ``n_rows`` and the ``rank_sums`` array per label."""
    rank_sums = expr(
        f"array({', '.join(f'sum(bigint(features[{index}]))' for index in range(n_features))})"
    )
    totals_df = train.groupBy(*by, "label").agg(
        count("*").alias("n_rows"), rank_sums.alias("rank_sums")
    )
    return materialize(totals_df, "totals")


def fit_naive_bayes(
    train: DataFrame, shape: Shape, *, smoothing: float = SMOOTHING
) -> Classifier:
    """Fit multinomial naive Bayes, treating the ranks as counts. Ties go to the lowest label."""
    return fit_naive_bayes_from_totals(
        compute_label_totals(train, shape.n_features), smoothing
    )


def fit_naive_bayes_from_totals(
    totals_df: DataFrame, smoothing: float = SMOOTHING
) -> Classifier:
    """Fit naive Bayes on ``compute_label_totals`` output, using each label's mean vector weighted by its row count."""
    # MLlib only indexes labels that are present in the training data.
    labels = totals_df.agg(array_sort(collect_set("label"))).first()[0]
    if len(labels) < 2:
        return Classifier(None, labels)
    mean_vector = array_to_vector(
        transform("rank_sums", lambda total: total / col("n_rows"))
    )
    estimator = NaiveBayes(
        featuresCol="vector",
        weightCol="n_rows",
        modelType="multinomial",
        smoothing=smoothing,
    )
    return Classifier(
        Pipeline(stages=[estimator]).fit(totals_df.withColumn("vector", mean_vector)),
        labels,
    )

"""Train and evaluate classifiers on an 80/20 train/test split of the usable records.

Each job writes its predictions to ``output/predictions``. Single-classifier jobs also write the
held-out accuracy to ``output/accuracy`` as one line of text.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, lit, when

from blotter.functions.csv_fields import parse_value
from blotter.functions.draws import SEED
from blotter.learning.classifiers import (
    HIDDEN_LAYERS,
    Fit,
    fit_logistic_regression,
    fit_naive_bayes,
    fit_perceptron,
)
from blotter.learning.evaluation import (
    accuracies,
    majority_class_accuracy,
    predict_held_out,
    precision_recall,
)
from blotter.learning.features import FEATURES, LABEL
from blotter.operators.prepare import usable
from blotter.plans.exports.writing import SAMPLE_SIZE, sample_export
from blotter.schema import (
    CIRCUMSTANCE_COLUMNS,
    INCIDENT_KEY,
    INCIDENT_TYPES,
    LINE_KEY,
    POSITION_COLUMNS,
)
from blotter.sources.csv_files import read_csv
from blotter.sources.export import open_export
from blotter.sources.tables import read_incidents, write_metric, write_table
from blotter.workspace import create_local_dataframe, materialize, scratch_folder

_MODEL_COLUMNS = ("date_text", LABEL, *CIRCUMSTANCE_COLUMNS, *POSITION_COLUMNS)
_PREDICTION_COLUMN = "predicted_type"


def classify_logistic_regression(
    spark: SparkSession, source: str, output: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Predict the offense type of each record in a CSV export using multinomial logistic regression."""
    return _classify_export(spark, source, output, fit_logistic_regression, seed)


def classify_naive_bayes(
    spark: SparkSession, source: str, output: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Predict the offense type of each record in a CSV export using multinomial naive Bayes."""
    return _classify_export(spark, source, output, fit_naive_bayes, seed)


def classify_perceptron(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    hidden_layers: Sequence[int] = HIDDEN_LAYERS,
    seed: int = SEED,
) -> DataFrame:
    """Predict the offense type of each record in a CSV export using a multilayer perceptron on unscaled ranks."""
    fit_fn = partial(fit_perceptron, hidden_layers=hidden_layers, seed=seed)
    return _classify_export(spark, source, output, fit_fn, seed)


def classify_from_sample(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    n: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Write a sample of the export to ``output/sample``, then train and evaluate naive Bayes on it as a trial run."""
    output = output or scratch_folder(spark, "classify")
    sample_export(spark, source, output, n=n, seed=seed)

    column_types = {"row_index": "bigint"} | {
        name: INCIDENT_TYPES[name] for name in ("incident_id", *_MODEL_COLUMNS)
    }
    raw_df = read_csv(spark, f"{output}/sample", dict.fromkeys(column_types, "string"))
    typed_df = raw_df.selectExpr(
        *(
            f"{parse_value(name, dtype)} AS {name}"
            for name, dtype in column_types.items()
        )
    )
    sample = materialize(typed_df, "sample")
    predictions = predict_held_out(
        usable(sample),
        ["row_index"],
        {_PREDICTION_COLUMN: fit_naive_bayes},
        carry=["incident_id"],
        seed=seed,
    )
    return _write_predictions(predictions, output)


def classify_without_fbi_code(
    spark: SparkSession, data_dir: str, output: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Evaluate logistic regression without ``fbi_code``, which leaks the label and inflates accuracy."""
    features = [name for name in FEATURES if name != "fbi_code"]
    predictions = _predict_held_out_incidents(
        spark, data_dir, {_PREDICTION_COLUMN: fit_logistic_regression}, seed, features
    )
    return _write_predictions(predictions, output or scratch_folder(spark, "classify"))


def classify_perceptron_standardized(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    hidden_layers: Sequence[int] = HIDDEN_LAYERS,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate the perceptron on standardized features, which keep it from predicting only the majority class."""
    fit_fn = partial(
        fit_perceptron, hidden_layers=hidden_layers, standardize=True, seed=seed
    )
    predictions = _predict_held_out_incidents(
        spark, data_dir, {_PREDICTION_COLUMN: fit_fn}, seed
    )
    return _write_predictions(predictions, output or scratch_folder(spark, "classify"))


def compare_classifiers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    hidden_layers: Sequence[int] = HIDDEN_LAYERS,
    seed: int = SEED,
) -> DataFrame:
    """Return predictions from all three classifiers on the same split, with the number correct per test row.

    Their accuracies and the majority-class baseline are written to ``output/accuracies``.
    """
    output = output or scratch_folder(spark, "compare")
    fit_fns = {
        "by_logistic": fit_logistic_regression,
        "by_naive_bayes": fit_naive_bayes,
        "by_perceptron": partial(
            fit_perceptron, hidden_layers=hidden_layers, seed=seed
        ),
    }
    n_correct = when(
        col("is_test"), sum(equal_null(LABEL, name).cast("int") for name in fit_fns)
    )
    predictions = _predict_held_out_incidents(
        spark, data_dir, fit_fns, seed
    ).withColumn("n_right", n_correct)
    predictions = write_table(predictions, f"{output}/predictions")

    scores = accuracies(predictions, list(fit_fns)) | {
        "by_commonest_type": majority_class_accuracy(predictions)
    }
    write_table(
        create_local_dataframe(spark, scores.items(), "method string, accuracy double"),
        f"{output}/accuracies",
    )
    return predictions


def class_precision_recall(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Compute held-out precision, recall and F1 per offense type, to show where logistic regression underperforms."""
    return precision_recall(
        _predict_held_out_incidents(
            spark, data_dir, {_PREDICTION_COLUMN: fit_logistic_regression}, seed
        )
    )


def _predict_held_out_incidents(
    spark: SparkSession,
    data_dir: str,
    fit_fns: dict[str, Fit],
    seed: int,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    incidents = usable(read_incidents(spark, data_dir))
    return predict_held_out(
        incidents, INCIDENT_KEY, fit_fns, features=features, seed=seed
    )


def _classify_export(
    spark: SparkSession, source: str, output: str | None, fit_fn: Fit, seed: int
) -> DataFrame:
    output = output or scratch_folder(spark, "classify")
    records = open_export(spark, source).ingest(_MODEL_COLUMNS, f"{output}/rejects")
    return _write_predictions(
        predict_held_out(
            usable(records), LINE_KEY, {_PREDICTION_COLUMN: fit_fn}, seed=seed
        ),
        output,
    )


def _write_predictions(predictions: DataFrame, output: str) -> DataFrame:
    saved_df = write_table(predictions, f"{output}/predictions")
    accuracy = accuracies(saved_df, [_PREDICTION_COLUMN])[_PREDICTION_COLUMN]
    write_metric(saved_df.sparkSession, accuracy, f"{output}/accuracy")
    return saved_df.withColumn("accuracy", lit(accuracy).cast("double"))

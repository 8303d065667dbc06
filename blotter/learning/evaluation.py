"""Holdout evaluation: compare the predictions of multiple classifiers on the same train/test split."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    equal_null,
    posexplode,
    try_divide,
    when,
)

from blotter.functions.draws import SEED
from blotter.learning.classifiers import Fit
from blotter.learning.features import FEATURES, LABEL
from blotter.learning.type_model import TrainingTable
from blotter.operators.sampling import with_train_test_split
from blotter.workspace import run_concurrently


def predict_held_out(
    valid_df: DataFrame,
    key_columns: Sequence[str],
    trainers: Mapping[str, Fit],
    *,
    features: Sequence[str] = FEATURES,
    carry: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Split ``valid_df`` by ``key_columns``, fit each classifier on the training set and predict on the test set.

    Returns ``key_columns``, the ``carry`` passthrough columns, the true label, ``is_test``, and one prediction column
    per name in ``trainers`` (null for training rows). Frequency ranks are computed over all rows, before the split.
    """
    output_columns = [*key_columns, *carry, LABEL, "is_test"]
    table = TrainingTable.build(
        with_train_test_split(valid_df, key_columns, seed=seed),
        features,
        output_columns,
    ).stored()
    train = table.rows.filter(~col("is_test"))
    test = table.rows.filter("is_test")
    models = run_concurrently(
        valid_df.sparkSession,
        lambda trainer: table.fit(trainer, train),
        trainers.values(),
    )
    for name, model in zip(trainers, models):
        test = model.predict_coded(test, name)
    return train.select(output_columns).unionByName(
        test.select(*output_columns, *trainers), allowMissingColumns=True
    )


def accuracies(
    predictions_df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the test accuracy of each prediction column; values are None if the test set is empty."""
    accuracy_exprs = (
        avg(equal_null(LABEL, name).cast("double")).alias(name) for name in columns
    )
    return predictions_df.filter("is_test").agg(*accuracy_exprs).first().asDict()


def majority_class_accuracy(predictions_df: DataFrame) -> float | None:
    """Return the baseline accuracy of always predicting the most frequent class in the test set."""
    counts_df = predictions_df.filter("is_test").groupBy(LABEL).count()
    return counts_df.agg(F.max("count") / F.sum("count")).first()[0]


def precision_recall(
    predictions_df: DataFrame, prediction_column: str = "predicted_type"
) -> DataFrame:
    """Compute per-class row, test, predicted and correct counts, plus precision, recall and F1 (null for 0 / 0)."""
    confusion_df = predictions_df.groupBy(LABEL, prediction_column).agg(
        count("*").alias("n"), count_if("is_test").alias("tested")
    )
    # Count each confusion matrix cell once for its true class and once for its predicted class.
    exploded_df = confusion_df.select(
        posexplode(array(LABEL, prediction_column)).alias("side", "type"),
        "n",
        "tested",
        (col(LABEL) == col(prediction_column)).alias("is_hit"),
    )
    is_true_label = col("side") == 0
    n_test = col("n_test")
    n_predicted = col("n_predicted")
    n_correct = col("n_correct")
    return (
        exploded_df.filter(col("type").isNotNull())
        .groupBy(col("type").alias(LABEL))
        .agg(
            F.sum(when(is_true_label, col("n"))).alias("n_rows"),
            F.sum(when(is_true_label, col("tested"))).alias("n_test"),
            F.sum(when(~is_true_label, col("tested"))).alias("n_predicted"),
            F.sum(when(is_true_label & col("is_hit"), col("tested"))).alias(
                "n_correct"
            ),
        )
        .fillna(0)
        .withColumns(
            {
                "type_precision": try_divide(n_correct, n_predicted),
                "type_recall": try_divide(n_correct, n_test),
                "f1": try_divide(2 * n_correct, n_test + n_predicted),
            }
        )
    )

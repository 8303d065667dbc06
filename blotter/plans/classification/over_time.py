"""Backtest and cross-validate naive Bayes on held-out years."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_set,
    count,
    count_if,
    equal_null,
    inline,
    lit,
    struct,
)

from blotter.learning.classifiers import (
    Classifier,
    fit_naive_bayes,
    compute_label_totals,
    fit_naive_bayes_from_totals,
)
from blotter.learning.features import FEATURES, FORECAST_FEATURES, LABEL
from blotter.learning.type_model import TrainingTable
from blotter.operators.columns import union_all
from blotter.operators.counting import count_by
from blotter.operators.prepare import usable
from blotter.sources.tables import read_incidents
from blotter.workspace import run_concurrently, create_local_dataframe

SMOOTHINGS = (0.1, 1.0, 10.0)


def naive_bayes_backtest(
    spark: SparkSession, data_dir: str, *, first_test_year: int = 2016
) -> DataFrame:
    """Train on the years before ``first_test_year``, test on the rest and return the confusion matrix.

    Frequency ranks are fitted on the training years only, to avoid leakage from the test years.
    """
    incidents = usable(read_incidents(spark, data_dir))
    is_train = col("incident_year") < first_test_year
    model = TrainingTable.build(incidents.filter(is_train), FORECAST_FEATURES).fit(
        fit_naive_bayes
    )
    return count_by(model.predict(incidents.filter(~is_train)), LABEL, "predicted_type")


def tune_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    *,
    smoothings: Sequence[float] = SMOOTHINGS,
    n_folds: int = 5,
) -> DataFrame:
    """Cross-validate each value in ``smoothings`` using folds grouped by year.

    Rows are aggregated once by fold and label. Each model is then fitted from the totals of its
    training folds, and each held-out fold is scored by all of its models in one pass.
    """
    incidents = usable(read_incidents(spark, data_dir)).withColumn(
        "fold", col("incident_year") % n_folds
    )
    vectors = TrainingTable.build(incidents, carry=["fold"]).stored().rows
    totals = compute_label_totals(vectors, len(FEATURES), by=["fold"])
    folds = totals.agg(array_sort(collect_set("fold"))).first()[0]

    def fit_trial(trial: tuple[int, float]) -> Classifier:
        fold, smoothing = trial
        return fit_naive_bayes_from_totals(
            totals.filter(col("fold") != fold), smoothing
        )

    trials = list(product(folds, smoothings))
    models = dict(zip(trials, run_concurrently(spark, fit_trial, trials)))

    def evaluate_fold(fold: int) -> DataFrame:
        test_df = vectors.filter(col("fold") == fold)
        results = []
        for index, smoothing in enumerate(smoothings):
            predictions = models[fold, smoothing].predict(test_df)
            test_df = predictions.withColumnRenamed(
                "predicted_label", f"choice_{index}"
            ).drop("probability")
            is_correct = equal_null("label", f"choice_{index}").alias("is_right")
            results.append(struct(lit(float(smoothing)).alias("smoothing"), is_correct))
        return test_df.select("fold", inline(array(*results)))

    empty_df = create_local_dataframe(
        spark, [], "fold int, smoothing double, is_right boolean"
    )
    return (
        union_all([empty_df, *map(evaluate_fold, folds)])
        .groupBy("smoothing", "fold")
        .agg(count("*").alias("n_test"), count_if("is_right").alias("n_correct"))
        .withColumn("accuracy", col("n_correct") / col("n_test"))
    )

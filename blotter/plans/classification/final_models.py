"""Fit models on all usable incidents, save them to ``output/model`` and run batch inference."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, ln, posexplode, when

from blotter.functions.draws import SEED
from blotter.learning.classifiers import (
    HIDDEN_LAYERS,
    SMOOTHING,
    fit_logistic_regression,
    fit_perceptron,
    compute_label_totals,
    fit_naive_bayes_from_totals,
)
from blotter.learning.features import FEATURES, FORECAST_FEATURES, LABEL
from blotter.learning.network import unpack_weights
from blotter.learning.type_model import TrainingTable, TypeModel
from blotter.operators.prepare import usable, with_calendar_columns
from blotter.schema import CIRCUMSTANCE_COLUMNS
from blotter.sources.tables import read_incidents, read_table, write_table
from blotter.workspace import create_local_dataframe, scratch_folder


def naive_bayes_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Fit and save a naive Bayes model. Return each class's log prior and per-feature log weights."""
    table = TrainingTable.build(usable(read_incidents(spark, data_dir)), carry=[LABEL])
    totals = compute_label_totals(table.rows, len(FEATURES), by=[LABEL])
    TypeModel(
        fit_naive_bayes_from_totals(totals, smoothing), table.ranks, FEATURES
    ).save(_resolve_model_path(spark, output))

    smoothed_count = col("n_rows") + smoothing
    smoothed_rank_total = aggregate(
        "rank_sums",
        lit(smoothing * len(FEATURES)).cast("double"),
        lambda acc, x: acc + x,
    )
    return totals.select(
        "*", posexplode("rank_sums").alias("feature_index", "rank_sum")
    ).select(
        LABEL,
        "feature_index",
        "label",
        "n_rows",
        "rank_sum",
        ln(smoothed_count / totals.agg(F.sum(smoothed_count)).scalar()).alias(
            "log_prior"
        ),
        ln((col("rank_sum") + smoothing) / smoothed_rank_total).alias("log_weight"),
    )


def logistic_regression_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a logistic regression model. Return each class's intercept and coefficients, and the log loss."""
    table = TrainingTable.build(usable(read_incidents(spark, data_dir))).stored()
    model = table.fit(fit_logistic_regression)
    model.save(_resolve_model_path(spark, output))

    labels = model.classifier.labels
    pipeline_model = model.classifier.fitted
    if pipeline_model is None:
        parameters = [(label, 0.0, [0.0] * len(FEATURES), 0.0) for label in labels]
    else:
        parameters = [
            (labels[unit], *unit_params, model.classifier.log_loss)
            for _, unit, *unit_params in _extract_unit_weights(pipeline_model)
        ]
    schema = "label int, intercept double, coefficients array<double>, log_loss double"
    class_counts = table.ranks.of(LABEL).select("category", "code", "n_rows")
    return (
        class_counts.toDF(LABEL, "label", "n_rows")
        .join(create_local_dataframe(spark, parameters, schema), "label")
        .select(LABEL, "label", "n_rows", "intercept", "coefficients", "log_loss")
    )


def perceptron_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    hidden_layers: Sequence[int] = HIDDEN_LAYERS,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save a multilayer perceptron on unscaled frequency ranks. Return each unit's bias and input weights.

    Layers are numbered from 1. Output-layer units are labelled with the offense type they represent.
    """
    table = TrainingTable.build(usable(read_incidents(spark, data_dir))).stored()
    model = table.fit(partial(fit_perceptron, hidden_layers=hidden_layers, seed=seed))
    model.save(_resolve_model_path(spark, output))

    pipeline_model = model.classifier.fitted
    unit_weights = (
        [] if pipeline_model is None else _extract_unit_weights(pipeline_model)
    )
    weights_df = create_local_dataframe(
        spark, unit_weights, "layer int, unit int, bias double, weights array<double>"
    )
    labelled_df = weights_df.withColumn(
        "label", when(col("layer") > len(hidden_layers), col("unit"))
    )
    return table.ranks.decode(labelled_df, LABEL, "label", LABEL).select(
        "layer", "unit", LABEL, "bias", "weights"
    )


def _extract_unit_weights(pipeline_model: PipelineModel) -> list[tuple]:
    """Return a (layer, unit index, bias, input weights) tuple for each unit in the network."""
    network = pipeline_model.stages[-1]
    return [
        (layer, unit, values[-1], values[:-1])
        for layer, matrix in enumerate(
            unpack_weights(network.getLayers(), network.weights.toArray()), start=1
        )
        for unit, values in enumerate(matrix.tolist())
    ]


def score_feed_with_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and reload a logistic regression model, then predict the offense type of each feed record.

    Predictions are written to ``output/scored``. ``n_unseen`` counts a record's values not seen in training.
    """
    output = output or scratch_folder(spark, "model")
    table = TrainingTable.build(
        usable(read_incidents(spark, data_dir)), FORECAST_FEATURES
    ).stored()
    table.fit(fit_logistic_regression).save(_resolve_model_path(spark, output))

    passthrough_columns = ("delivery_id", "incident_id", LABEL)
    feed_df = read_table(spark, data_dir, "incident_feed").select(
        *passthrough_columns, "date_text", *CIRCUMSTANCE_COLUMNS
    )
    scored_df = TypeModel.load(spark, _resolve_model_path(spark, output)).predict(
        with_calendar_columns(feed_df.distinct())
    )
    prediction_columns = ("is_scored", "n_unseen", "predicted_type", "probability")
    return write_table(
        scored_df.select(*passthrough_columns, *prediction_columns), f"{output}/scored"
    )


def _resolve_model_path(spark: SparkSession, output: str | None) -> str:
    return f"{output or scratch_folder(spark, 'model')}/model"

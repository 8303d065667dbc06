"""Retrain the offense type classifier as new incidents arrive, and promote the new model only if it is better."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.functions.draws import SEED, is_held_out
from blotter.learning.classifiers import fit_logistic_regression
from blotter.learning.evaluation import accuracies
from blotter.learning.features import FORECAST_FEATURES, LABEL
from blotter.learning.type_model import TrainingTable, TypeModel
from blotter.operators.prepare import usable
from blotter.plans.register.tables import merge_feed
from blotter.schema import INCIDENT_KEY
from blotter.sources.tables import read_incidents, write_table
from blotter.workspace import (
    run_concurrently,
    create_local_dataframe,
    materialize,
    scratch_folder,
)

_DECISION_SCHEMA = "old_accuracy double, new_accuracy double, is_promoted boolean"


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Retrain logistic regression on the merged incidents, replacing ``output/model`` only if accuracy improves.

    The first run fits the current model on the incident table. The candidate is saved to ``output/candidate``.
    Both are reloaded and evaluated on 20% of the incidents inserted by the feed, which neither was trained
    on. Predictions are written to ``output/predictions`` and the promotion decision to ``output/decision``.
    """
    output = output or scratch_folder(spark, "retrain")
    current_path = f"{output}/model"
    candidate_path = f"{output}/candidate"
    existing_df = read_incidents(spark, data_dir)
    is_test = (col("outcome") == "inserted") & is_held_out(INCIDENT_KEY, seed=seed)
    merged_df = usable(merge_feed(spark, data_dir, output)).withColumn(
        "is_test", is_test
    )
    train_df = merged_df.filter("NOT is_test")
    test_df = merged_df.filter("is_test")

    training_sets = {candidate_path: train_df}
    if not TypeModel.is_saved(spark, current_path):
        training_sets[current_path] = usable(_exclude_incidents(existing_df, test_df))
    run_concurrently(
        spark, lambda path: _fit_model(training_sets[path]).save(path), training_sets
    )

    models = {
        "by_old": TypeModel.load(spark, current_path),
        "by_new": TypeModel.load(spark, candidate_path),
    }
    for name, model in models.items():
        test_df = model.predict(test_df).select(
            *test_df.columns, col("predicted_type").alias(name)
        )
    passthrough_columns = ["incident_id", LABEL, "is_test"]
    combined_df = train_df.select(passthrough_columns).unionByName(
        test_df.select(*passthrough_columns, *models), allowMissingColumns=True
    )
    predictions = write_table(combined_df, f"{output}/predictions")

    old_accuracy, new_accuracy = accuracies(predictions, list(models)).values()
    is_promoted = new_accuracy is not None and new_accuracy > old_accuracy
    decision = create_local_dataframe(
        spark, [(old_accuracy, new_accuracy, is_promoted)], _DECISION_SCHEMA
    )
    write_table(decision, f"{output}/decision")
    if is_promoted:
        models["by_new"].save(current_path)
    return predictions.withColumns(
        {name: decision.select(name).scalar() for name in decision.columns}
    )


def _exclude_incidents(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop incidents that appear in ``excluded_df``. Overlap is rare, so check the keys before anti-joining."""
    join_key = list(INCIDENT_KEY)
    shared_keys = materialize(
        excluded_df.select(join_key).join(df.select(join_key), join_key, "left_semi"),
        "shared-keys",
    )
    return df if shared_keys.isEmpty() else df.join(shared_keys, join_key, "left_anti")


def _fit_model(train_df: DataFrame) -> TypeModel:
    return (
        TrainingTable.build(train_df, FORECAST_FEATURES)
        .stored()
        .fit(fit_logistic_regression)
    )

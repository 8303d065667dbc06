"""A classifier bundled with the rank dictionaries needed to predict the offense type of a raw record."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from blotter.functions.validity import has_features
from blotter.learning.classifiers import Classifier, Fit, Shape
from blotter.learning.features import (
    FEATURES,
    LABEL,
    fit_ranks,
    build_labelled_vectors,
    with_features,
)
from blotter.operators.dictionaries import Dictionaries
from blotter.sources.stored_table import StoredTable
from blotter.workspace import create_local_dataframe, materialize

_MANIFEST_SCHEMA = "features array<string>, labels array<int>"


@dataclass(frozen=True)
class TrainingTable:
    """Valid records as ``rows`` of ``features`` and ``label``, with the ``ranks`` used to encode them."""

    rows: DataFrame
    ranks: Dictionaries
    features: Sequence[str]

    @classmethod
    def build(
        cls,
        valid_df: DataFrame,
        features: Sequence[str] = FEATURES,
        carry: Sequence[str] = (),
    ) -> Self:
        """Fit rank dictionaries on ``valid_df`` and encode it, passing the ``carry`` columns through."""
        ranks = fit_ranks(valid_df, features)
        encoded_df = build_labelled_vectors(valid_df, ranks, features).select(
            *carry, "features", "label"
        )
        return cls(encoded_df, ranks, features)

    def stored(self) -> Self:
        """Return a materialized copy of the table, to avoid recomputing it on repeated reads."""
        return replace(self, rows=materialize(self.rows, "training"))

    def fit(self, fit_fn: Fit, train_df: DataFrame | None = None) -> "TypeModel":
        """Fit a classifier on all rows, or on the subset ``train_df`` if given."""
        dimensions = Shape(len(self.features), self.ranks.n_values(LABEL))
        return TypeModel(
            fit_fn(self.rows if train_df is None else train_df, dimensions),
            self.ranks,
            self.features,
        )


@dataclass(frozen=True)
class TypeModel:
    """Predicts the offense type from ``features`` encoded with ``ranks``."""

    classifier: Classifier
    ranks: Dictionaries
    features: Sequence[str]

    def predict_coded(
        self, encoded_df: DataFrame, output_col: str = "predicted_type"
    ) -> DataFrame:
        """Add the predicted type to rows that already have an encoded ``features`` column."""
        predictions_df = self.ranks.decode(
            self.classifier.predict(encoded_df), LABEL, "predicted_label", output_col
        )
        return predictions_df.select(*encoded_df.columns, output_col)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``is_scored``, ``n_unseen``, ``predicted_type`` and ``probability`` to records with calendar columns.

        The last three are null for records with a missing feature. Also supports streaming DataFrames.
        """
        predictions_df = self.classifier.predict(
            with_features(df, self.ranks, self.features)
        )
        decoded_df = self.ranks.decode(
            predictions_df, LABEL, "predicted_label", "predicted_type"
        )
        is_scored = has_features()
        output_cols = ("n_unseen", "predicted_type", "probability")
        masked_cols = (when(is_scored, col(name)).alias(name) for name in output_cols)
        return decoded_df.select(
            *df.columns, is_scored.alias("is_scored"), *masked_cols
        )

    def save(self, path: str) -> None:
        """Save the model as a new version at ``path``. ``load`` returns the previous version until this completes."""
        manifest = _manifest(self.ranks.entries.sparkSession, path)
        version = manifest.version() + 1
        self.ranks.save(f"{path}/{version}/ranks")
        if self.classifier.fitted is not None:
            self.classifier.fitted.write().overwrite().save(
                f"{path}/{version}/classifier"
            )
        manifest_rows = [(list(self.features), list(self.classifier.labels))]
        manifest.replace(
            create_local_dataframe(manifest.spark, manifest_rows, _MANIFEST_SCHEMA),
            version,
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a ``save`` to ``path`` has completed."""
        return _manifest(spark, path).exists()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version saved at ``path``."""
        manifest = _manifest(spark, path)
        if (version := manifest.version()) < 0:
            raise FileNotFoundError(f"No model has been saved at {path}.")
        features, labels = manifest.read(as_of=version).first()
        pipeline_model = (
            PipelineModel.load(f"{path}/{version}/classifier")
            if len(labels) > 1
            else None
        )
        return cls(
            Classifier(pipeline_model, labels),
            Dictionaries.load(spark, f"{path}/{version}/ranks"),
            features,
        )


def _manifest(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, f"{path}/manifest", _MANIFEST_SCHEMA, key=())

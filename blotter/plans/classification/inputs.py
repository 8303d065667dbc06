"""Build classifier features from the incident table and profile them before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, ln, try_divide

from blotter.functions.draws import SEED
from blotter.learning.features import (
    FEATURES,
    FORECAST_FEATURES,
    LABEL,
    fit_ranks,
    build_labelled_vectors,
)
from blotter.operators.columns import union_all
from blotter.operators.counting import totals_per_column, value_counts
from blotter.operators.prepare import prepared, usable
from blotter.operators.sampling import with_train_test_split
from blotter.schema import INCIDENT_KEY
from blotter.sources.tables import read_incidents, read_table
from blotter.workspace import materialize


def feature_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact cardinality of each feature in the prepared incidents, counting null as a value."""
    levels = value_counts(prepared(read_incidents(spark, data_dir)), FEATURES)
    cardinalities = totals_per_column(
        levels.select("column_name", lit(1).alias("level_count")), FEATURES
    )
    return cardinalities.withColumnRenamed("column_name", "feature")


def feature_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoding dictionaries for the features and label, with each value's count and frequency rank."""
    ranks = fit_ranks(usable(read_incidents(spark, data_dir)))
    return ranks.entries.withColumnsRenamed(
        {"column_name": "feature", "code": "frequency_rank"}
    )


def build_training_table(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Encode each usable incident as a labelled vector of 13 frequency ranks, with a train/test flag."""
    incidents = with_train_test_split(
        usable(read_incidents(spark, data_dir)), INCIDENT_KEY, seed=seed
    )
    return build_labelled_vectors(incidents, fit_ranks(incidents)).select(
        "incident_id", "features", "label", "is_test"
    )


def split_class_counts(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Count the training and test rows per offense type, and the distinct classes in each split."""
    class_counts = materialize(
        with_train_test_split(
            usable(read_incidents(spark, data_dir)), INCIDENT_KEY, seed=seed
        )
        .groupBy(LABEL)
        .agg(
            F.count("*").alias("n_rows"),
            count_if(~col("is_test")).alias("n_train"),
            count_if("is_test").alias("n_test"),
        ),
        "types",
    )
    cardinality_exprs = (
        count_if(col(name) > 0) for name in ("n_train", "n_test", "n_rows")
    )
    n_train_classes, n_test_classes, n_classes = class_counts.agg(
        *cardinality_exprs
    ).first()
    cardinalities = {
        "train_classes": n_train_classes,
        "test_classes": n_test_classes,
        "larger_classes": max(n_train_classes, n_test_classes),
        "all_classes": n_classes,
    }
    return class_counts.withColumns(
        {name: lit(count) for name, count in cardinalities.items()}
    )


def feature_label_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label leakage as how well each feature alone predicts the offense type.

    ``lookup_accuracy`` is the accuracy of predicting the majority class for each feature value, and
    ``mutual_information`` is in nats.
    """
    # Count the label alongside the features to get its entropy in the same scan.
    joint_counts = value_counts(
        usable(read_incidents(spark, data_dir)), [*FEATURES, LABEL], by=[LABEL]
    )
    n = col("n_rows")
    entropy_terms = materialize(
        joint_counts.groupBy("column_name", "category")
        .agg(
            F.sum(n).alias("n_rows"),
            F.max(n).alias("n_correct"),
            F.sum(n * ln(n)).alias("of_pairs"),
        )
        .groupBy(col("column_name").alias("feature"))
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum("n_correct").alias("n_correct"),
            F.sum("of_pairs").alias("of_pairs"),
            F.sum(n * ln(n)).alias("of_values"),
        ),
        "entropies",
    )
    # I(value; type) = H(value) + H(type) - H(value, type), where each H is ln N - sum(n ln n) / N.
    label_term = (
        entropy_terms.filter(col("feature") == LABEL).select("of_values").scalar()
    )
    mutual_information = ln(n) + (col("of_pairs") - col("of_values") - label_term) / n
    return entropy_terms.filter(col("feature") != LABEL).select(
        "feature",
        "n_correct",
        (col("n_correct") / n).alias("lookup_accuracy"),
        greatest(mutual_information, lit(0.0)).alias("mutual_information"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and label drift between the stored incidents and the feed, to decide when to retrain.

    ``distance`` is the total variation distance between the two distributions, from 0 (identical) to 1
    (disjoint). ``unseen_share`` is the fraction of usable messages with a value absent from the stored incidents.
    """
    baseline_df = usable(read_incidents(spark, data_dir))
    columns = [*FORECAST_FEATURES, LABEL]
    feed_df = (
        usable(read_table(spark, data_dir, "incident_feed"))
        .select("delivery_id", *columns)
        .distinct()
    )
    count_dfs = [
        value_counts(baseline_df, columns).withColumns(
            {"n_stored": col("n_rows"), "n_delivered": lit(0)}
        ),
        value_counts(feed_df, columns).withColumns(
            {"n_stored": lit(0), "n_delivered": col("n_rows")}
        ),
    ]
    sum_exprs = [F.sum(name).alias(name) for name in ("n_stored", "n_delivered")]
    counts = materialize(
        union_all(count_dfs).groupBy("column_name", "category").agg(*sum_exprs),
        "counts",
    )

    n_stored, n_delivered = (
        counts.filter(col("column_name") == LABEL).agg(*sum_exprs).first()
    )
    baseline_fraction = try_divide("n_stored", lit(n_stored or 0))
    feed_fraction = try_divide("n_delivered", lit(n_delivered or 0))
    is_unseen = col("n_stored") == 0
    return counts.groupBy(col("column_name").alias("feature")).agg(
        (F.sum(F.abs(feed_fraction - baseline_fraction)) / 2).alias("distance"),
        count_if(is_unseen).alias("n_unseen_values"),
        F.sum(feed_fraction * is_unseen.cast("int")).alias("unseen_share"),
    )

"""Models fitted on the stored incidents and applied to the feed.

A model is fitted on the first run and saved under ``output``. A restarted job loads the saved model, so that
records are labelled consistently across restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, greatest, lit, sqrt

from blotter.functions.calendar import epoch_seconds
from blotter.learning.classifiers import fit_naive_bayes
from blotter.learning.clustering import CENTER_SCHEMA, HOTSPOT_COUNT, Clustering
from blotter.learning.features import FORECAST_FEATURES, LABEL
from blotter.learning.selection import fit_clustering
from blotter.learning.type_model import TrainingTable, TypeModel
from blotter.operators.prepare import points, usable, with_calendar_columns
from blotter.schema import CIRCUMSTANCE_COLUMNS
from blotter.sources.stored_table import StoredTable
from blotter.sources.tables import read_incidents
from blotter.streaming.running import (
    FILES_PER_BATCH,
    create_append_writer,
    compute_and_discard,
    read_feed_stream,
    deduplicate_messages,
    for_each_batch,
    read_appended,
    run_streams,
)
from blotter.workspace import materialize, scratch_folder

HALF_LIFE_DAYS = 90.0


def stream_classify_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append deduplicated messages to ``output/predictions``, with the offense type predicted by naive Bayes."""
    output = output or scratch_folder(spark, "stream")
    if not TypeModel.is_saved(spark, f"{output}/model"):
        training_table = TrainingTable.build(
            usable(read_incidents(spark, data_dir)), FORECAST_FEATURES
        )
        training_table.fit(fit_naive_bayes).save(f"{output}/model")

    output_columns = ("delivery_id", "incident_id", LABEL)
    messages = read_feed_stream(spark, data_dir, files_per_batch).select(
        *output_columns, "date_text", *CIRCUMSTANCE_COLUMNS
    )
    scored_df = TypeModel.load(spark, f"{output}/model").predict(
        with_calendar_columns(deduplicate_messages(messages))
    )
    predictions = scored_df.select(*output_columns, "predicted_type")
    run_streams(
        spark,
        output,
        every,
        predictions=create_append_writer(predictions, f"{output}/predictions"),
    )
    return read_appended(predictions, f"{output}/predictions")


def stream_assign_hotspots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    k: int = HOTSPOT_COUNT,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append deduplicated, geolocated messages to ``output/assigned``, with the nearest hotspot and its distance."""
    output = output or scratch_folder(spark, "stream")
    centers = StoredTable(spark, f"{output}/centers", CENTER_SCHEMA, ["cluster"])
    if not centers.exists():
        centers.replace(
            fit_clustering(points(read_incidents(spark, data_dir)), k).table(spark)
        )

    new_points = points(read_feed_stream(spark, data_dir, files_per_batch)).select(
        "delivery_id", "incident_id", "x", "y"
    )
    assignments = Clustering.from_table(centers.read()).assign(
        deduplicate_messages(new_points)
    )
    assignments = assignments.withColumn("distance", sqrt("squared_distance")).drop(
        "squared_distance"
    )
    run_streams(
        spark,
        output,
        every,
        assigned=create_append_writer(assignments, f"{output}/assigned"),
    )
    return read_appended(assignments, f"{output}/assigned")


def stream_update_hotspots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    k: int = HOTSPOT_COUNT,
    half_life_days: float = HALF_LIFE_DAYS,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the hotspot centers in ``output/centers`` from incoming points, with exponential time decay.

    Each center is the weighted mean of its assigned points. A point's weight halves every
    ``half_life_days`` after publication, so decay depends on the feed's event time (``as_of``) rather than the
    number of batches. Stored incidents are given the earliest publication time in the first batch.
    """
    output = output or scratch_folder(spark, "stream")
    schema = f"{CENTER_SCHEMA}, weight double, n_arrived bigint, as_of timestamp_ntz"
    centers = StoredTable(spark, f"{output}/centers", schema, ["cluster"])
    if not centers.exists():
        historical_points = points(read_incidents(spark, data_dir))
        initial_centers = fit_clustering(historical_points, k).measure(
            historical_points, weight=count("*").cast("double")
        )
        initial_state = {
            "n_arrived": lit(0).cast("bigint"),
            "as_of": lit(None).cast("timestamp_ntz"),
        }
        centers.replace(initial_centers.withColumns(initial_state))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Version 0 holds the fitted centers, so batch n writes version n + 1.
        if batch_id < centers.version():
            compute_and_discard(batch_df)
        else:
            centers.replace(
                _update_centers(
                    centers.read(), materialize(batch_df, "arrivals"), half_life_days
                ),
                batch_id + 1,
            )

    new_points = points(read_feed_stream(spark, data_dir, files_per_batch)).select(
        "delivery_id", "published_at", "x", "y"
    )
    run_streams(
        spark,
        output,
        every,
        centers=for_each_batch(deduplicate_messages(new_points), process_batch),
    )
    return centers.read()


def _update_centers(
    centers: DataFrame, new_points: DataFrame, half_life_days: float
) -> DataFrame:
    """Recompute each center as the time-decayed weighted mean of the previous center and its newly assigned points."""
    first_published_at = new_points.agg(F.min("published_at")).scalar()
    previous_centers = centers.select(
        "cluster",
        "center_x",
        "center_y",
        col("center_x").alias("x"),
        col("center_y").alias("y"),
        "weight",
        "n_arrived",
        coalesce("as_of", first_published_at).alias("published_at"),
    )
    assignments = (
        Clustering.from_table(centers)
        .assign(new_points)
        .filter(col("cluster").isNotNull())
    )
    members = previous_centers.unionByName(
        assignments.withColumns({"weight": lit(1.0), "n_arrived": lit(1)}).select(
            previous_centers.columns
        )
    )

    as_of = greatest(
        centers.agg(F.max("as_of")).scalar(),
        new_points.agg(F.max("published_at")).scalar(),
    )
    age_days = coalesce(
        (epoch_seconds(col("as_of")) - epoch_seconds(col("published_at"))) / 86400,
        lit(0.0),
    )
    decayed_weight = col("weight") * F.pow(0.5, age_days / half_life_days)
    # Leave a center unchanged if its cluster's total weight has decayed to zero.
    shifts = (
        f"coalesce(try_divide(sum(weight * ({axis} - center_{axis})), sum(weight)), 0)"
        for axis in "xy"
    )
    return (
        members.withColumn("as_of", as_of)
        .withColumn("weight", decayed_weight)
        .groupBy("cluster", "center_x", "center_y", "as_of")
        .agg(
            array(*map(expr, shifts)).alias("shift"),
            F.sum("weight").alias("weight"),
            F.sum("n_arrived").alias("n_arrived"),
        )
        .withColumns(
            {
                "center_x": expr("center_x + shift[0]"),
                "center_y": expr("center_y + shift[1]"),
            }
        )
    )

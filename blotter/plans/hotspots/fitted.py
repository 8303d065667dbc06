"""Fit a given number of hotspots to the incident points, then label, sample or profile them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if

from blotter.functions.draws import SEED, sampling_threshold
from blotter.learning.clustering import HOTSPOT_COUNT, weighted_points
from blotter.learning.grouped_kmeans import GroupedKMeans
from blotter.learning.selection import fit_clustering
from blotter.operators.counting import weighted_mode
from blotter.operators.joins import join_null_safe
from blotter.operators.prepare import points, with_calendar_columns
from blotter.operators.sampling import sample_per_group, with_train_test_split
from blotter.schema import INCIDENT_KEY
from blotter.sources.tables import read_incidents
from blotter.workspace import materialize

EXAMPLES_PER_CLUSTER = 200

_CENTER_COLUMNS = ("center_x", "center_y")


def kmeans_clusters(
    spark: SparkSession, data_dir: str, *, k: int = HOTSPOT_COUNT, seed: int = SEED
) -> DataFrame:
    """Fit ``k`` k-means hotspots on the training points, and label every point with its hotspot."""
    return _assign_clusters(spark, data_dir, "kmeans", k, seed)


def bisecting_clusters(
    spark: SparkSession, data_dir: str, *, k: int = HOTSPOT_COUNT, seed: int = SEED
) -> DataFrame:
    """Fit ``k`` hotspots by bisecting k-means on the training points, and label every point with its hotspot."""
    return _assign_clusters(spark, data_dir, "bisecting", k, seed)


def _assign_clusters(
    spark: SparkSession, data_dir: str, algorithm: str, k: int, seed: int
) -> DataFrame:
    split_df = with_train_test_split(
        points(read_incidents(spark, data_dir)).select("incident_id", "x", "y"),
        INCIDENT_KEY,
        seed=seed,
    )
    model = fit_clustering(split_df.filter(~col("is_test")), k, algorithm, seed)
    return model.assign(split_df).drop("squared_distance")


def cluster_example_points(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = HOTSPOT_COUNT,
    n: int = EXAMPLES_PER_CLUSTER,
    seed: int = SEED
) -> DataFrame:
    """Sample up to ``n`` test points per k-means hotspot for plotting, with its center and test point count."""
    test_df = (
        kmeans_clusters(spark, data_dir, k=k, seed=seed)
        .filter("is_test")
        .drop("is_test")
    )
    # Small enough to broadcast: one row per cluster.
    cluster_sizes = broadcast(
        test_df.groupBy("cluster").agg(count("*").alias("n_test"))
    )
    return join_null_safe(
        sample_per_group(test_df, ["cluster"], INCIDENT_KEY, n, seed),
        cluster_sizes,
        ["cluster"],
    )


def hotspot_profiles(
    spark: SparkSession, data_dir: str, *, k: int = HOTSPOT_COUNT, seed: int = SEED
) -> DataFrame:
    """Fit k-means on all points and profile each hotspot by offense type: volume, arrests and peak hour."""
    points_df = points(read_incidents(spark, data_dir))
    hourly_counts = (
        fit_clustering(points_df, k, seed=seed)
        .assign(with_calendar_columns(points_df))
        .groupBy("cluster", "primary_type", *_CENTER_COLUMNS, "hour")
        .agg(count("*").alias("n_incidents"), count_if("arrest").alias("n_arrests"))
    )
    profiles = hourly_counts.groupBy("cluster", "primary_type", *_CENTER_COLUMNS).agg(
        F.sum("n_incidents").alias("n_incidents"),
        F.sum("n_arrests").alias("n_arrests"),
        weighted_mode("hour").alias("peak_hour"),
    )
    profiles = materialize(profiles, "profiles")
    # Small enough to broadcast: one row per cluster.
    cluster_sizes = broadcast(
        profiles.groupBy("cluster").agg(F.sum("n_incidents").alias("size"))
    )
    share = (col("n_incidents") / col("size")).alias("share")
    return profiles.join(cluster_sizes, "cluster").select(
        *profiles.columns[:-1], share, "peak_hour"
    )


def hotspots_from_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = HOTSPOT_COUNT,
    one_in: int = 10,
    seed: int = SEED
) -> DataFrame:
    """Fit k-means on about one in ``one_in`` points (at least one), then evaluate each hotspot on all points."""
    points_df = points(read_incidents(spark, data_dir))
    threshold = sampling_threshold(INCIDENT_KEY, seed)
    min_threshold = points_df.agg(F.min(threshold)).first()[0] or 0.0
    points_df = points_df.withColumn(
        "is_drawn", threshold <= max(1 / one_in, min_threshold)
    )
    model = fit_clustering(points_df.filter("is_drawn"), k, seed=seed)
    cluster_metrics = model.measure(
        points_df,
        n_drawn=count_if("is_drawn"),
        n_points=count("*"),
        squared_error=F.sum("squared_distance"),
    )
    n_sampled = cluster_metrics.agg(F.sum("n_drawn")).scalar().alias("n_sampled")
    return cluster_metrics.select(
        "cluster", *_CENTER_COLUMNS, n_sampled, "n_points", "squared_error"
    )


def hotspots_per_type(
    spark: SparkSession, data_dir: str, *, k: int = 4, seed: int = SEED
) -> DataFrame:
    """Fit ``k`` k-means hotspots for every offense type, however rare, sharing each data pass across types."""
    points_df = points(read_incidents(spark, data_dir)).filter(
        col("primary_type").isNotNull()
    )
    with weighted_points(points_df, by=["primary_type"]) as weighted:
        return weighted.in_feet(
            GroupedKMeans(weighted.rows, "primary_type", k, seed).fit()
        )

"""Treat existing police districts as spatial clusters, to benchmark and initialize hotspot clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt

from blotter.learning.centers import Centers, compute_group_centers
from blotter.learning.clustering import MAX_ITERATIONS, weighted_mean, weighted_points
from blotter.learning.silhouette import silhouettes
from blotter.operators.prepare import points
from blotter.sources.tables import read_incidents
from blotter.workspace import materialize


def district_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette score for each district and across all districts."""
    district_scores = materialize(
        silhouettes(points(read_incidents(spark, data_dir)), "district")
        .groupBy(col("cluster").alias("district"))
        .agg(count("*").alias("n_points"), avg("silhouette").alias("silhouette")),
        "districts",
    )
    overall_score = district_scores.agg(
        F.sum(col("n_points") * col("silhouette")) / F.sum("n_points")
    )
    return district_scores.withColumn("overall_silhouette", overall_score.scalar())


def nearest_district_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each point's nearest district center and the distance in feet, to impute or validate its district."""
    points_df = points(read_incidents(spark, data_dir)).select(
        "incident_id", "district", "x", "y"
    )
    return (
        Centers.of(compute_group_centers(points_df, "district"))
        .nearest(points_df)
        .select(
            "incident_id",
            "district",
            col("nearest").alias("nearest_district"),
            sqrt("cost").alias("distance"),
        )
    )


def kmeans_from_district_centers(
    spark: SparkSession, data_dir: str, *, iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Run k-means initialized from the district centers, to see where patrol centers would converge."""
    with weighted_points(
        points(read_incidents(spark, data_dir)), by=["district"]
    ) as weighted:
        districts = weighted.rows.filter("district IS NOT NULL").groupBy(
            col("district").alias("cluster")
        )
        initial_centers = Centers.of(
            districts.agg(
                *(weighted_mean(axis).alias(f"center_{axis}") for axis in "xy")
            )
        )
        centers = initial_centers.refined(weighted.rows, iterations)
        cluster_stats = (
            centers.nearest(weighted.rows)
            .groupBy(col("nearest").alias("cluster"))
            .agg(
                F.sum("weight").alias("n_points"),
                F.sum(col("weight") * col("cost")).alias("squared_error"),
            )
        )
        centers_df = weighted.in_feet(
            centers.table().join(cluster_stats, "cluster", "left").fillna(0)
        )
        return materialize(
            centers_df.withColumnRenamed("cluster", "start_district"), "centers"
        )

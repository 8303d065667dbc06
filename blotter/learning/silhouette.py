"""Compute exact silhouette scores for squared Euclidean distance in two scans, without pairwise comparisons.

A point's mean squared distance to the points of a cluster is its squared distance to the cluster's
mean plus the cluster's variance.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from blotter.functions.geometry import squared_distance
from blotter.learning.centers import Centers, compute_group_centers
from blotter.learning.clustering import (
    Clustering,
    assign_clusters_per_model,
    weighted_mean,
    with_costs,
)
from blotter.operators.columns import with_expressions
from blotter.workspace import create_local_dataframe

# The mean squared distance to the other points in the same cluster.
_INTRA_CLUSTER_DISTANCE_SQL = "try_divide((pow(x - center_x, 2) + pow(y - center_y, 2) + spread) * n_points, n_points - 1)"
# ``cost`` is the minimum mean squared distance to the points of any other cluster.
_SILHOUETTE_SQL = """
    CASE WHEN cost IS NULL THEN NULL
         WHEN n_points = 1 OR own = cost THEN 0
         ELSE try_divide(cost - own, greatest(own, cost))
    END"""


def silhouettes(points_df: DataFrame, group_col: str) -> DataFrame:
    """Return the ``cluster`` and ``silhouette`` of each point with a non-null ``group_col``.

    The score is null if there is only one cluster. It is 0 for a point in a singleton cluster, or one that is
    equidistant from its own cluster and the nearest other cluster.
    """
    centers = Centers.of(compute_group_centers(points_df, group_col))
    assigned_df = points_df.selectExpr(f"{group_col} AS cluster", "x", "y").filter(
        "cluster IS NOT NULL"
    )
    costs_df = centers.nearest(assigned_df, plus="spread", other_than="cluster")
    return _with_silhouette(centers.joined_to(costs_df)).select("cluster", "silhouette")


def mean_silhouettes(
    weighted_df: DataFrame, models: Sequence[Clustering]
) -> list[float | None]:
    """Return each model's weighted mean silhouette, or None if it has fewer than two non-empty clusters."""
    assigned_df = assign_clusters_per_model(weighted_df, models)
    k = max(len(model.centers) for model in models)
    # Collect one row per (model, cluster), then pivot to one row per model with arrays indexed by cluster.
    cluster_stats = {
        (row.model, row.cluster): row
        for row in _compute_cluster_stats(assigned_df).collect()
    }
    array_cols = {
        "centers_x": "center_x",
        "centers_y": "center_y",
        "spreads": "spread",
        "sizes": "n_points",
    }

    def get_stat_array(model: int, stat: str) -> list[float | None]:
        return [
            cluster_stats[model, i][stat] if (model, i) in cluster_stats else None
            for i in range(k)
        ]

    stats_df = create_local_dataframe(
        weighted_df.sparkSession,
        [
            (model, *(get_stat_array(model, stat) for stat in array_cols.values()))
            for model in range(len(models))
        ],
        "model int, " + ", ".join(f"{name} array<double>" for name in array_cols),
    )
    other_cluster_costs = [
        f"IF(cluster = {i}, NULL, {squared_distance(i)} + get(spreads, {i}))"
        for i in range(k)
    ]
    costs_df = with_expressions(
        with_costs(
            assigned_df.drop("center_x", "center_y").join(broadcast(stats_df), "model"),
            other_cluster_costs,
        ),
        cost="array_min(costs)",
        **{stat: f"get({name}, cluster)" for name, stat in array_cols.items()},
    )
    means = dict(
        _with_silhouette(costs_df)
        .groupBy("model")
        .agg(expr("sum(weight * silhouette) / sum(weight)"))
        .collect()
    )
    return [means.get(model) for model in range(len(models))]


def _compute_cluster_stats(assigned_df: DataFrame) -> DataFrame:
    """Compute each cluster's size, mean and variance, shifting by the fitted center for numerical stability."""
    agg_df = assigned_df.groupBy("model", "cluster", "center_x", "center_y").agg(
        F.sum("weight").alias("n_points"),
        *(weighted_mean(axis).alias(f"mean_{axis}") for axis in "xy"),
        expr(
            "sum(weight * (pow(x - center_x, 2) + pow(y - center_y, 2))) / sum(weight) AS error"
        ),
        expr("min(x) = max(x) AND min(y) = max(y) AS is_one_point"),
    )
    variance_sql = "IF(is_one_point, 0, greatest(error - pow(mean_x - center_x, 2) - pow(mean_y - center_y, 2), 0))"
    mean_exprs = (f"mean_{axis} AS center_{axis}" for axis in "xy")
    return agg_df.selectExpr(
        "model", "cluster", "n_points", f"{variance_sql} AS spread", *mean_exprs
    )


def _with_silhouette(costs_df: DataFrame) -> DataFrame:
    return with_expressions(
        with_expressions(costs_df, own=_INTRA_CLUSTER_DISTANCE_SQL),
        silhouette=_SILHOUETTE_SQL,
    )

"""Euclidean k-means on unscaled planar points, fitted by MLlib."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from blotter.functions.draws import SEED
from blotter.learning.clustering import MAX_ITERATIONS, Clustering
from blotter.workspace import run_concurrently


def fit_kmeans(
    weighted: DataFrame, ks: Sequence[int], seed: int = SEED
) -> list[Clustering]:
    """Fit one model to ``weighted_points`` for each k in ``ks``, with centers sorted by x (west to east).

    A model has fewer than k centers only if there are fewer than k distinct points.
    """
    first_points = [(x, y) for x, y in weighted.select("x", "y").take(max(ks) + 1)]
    features_df = weighted.select(
        array_to_vector(array("x", "y")).alias("features"), "weight"
    )

    def fit(k: int) -> Clustering:
        if len(first_points) <= k:
            return Clustering(sorted(first_points))
        model = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, weightCol="weight").fit(
            features_df
        )
        return Clustering(
            sorted({(float(x), float(y)) for x, y in model.clusterCenters()})
        )

    return run_concurrently(weighted.sparkSession, fit, ks)

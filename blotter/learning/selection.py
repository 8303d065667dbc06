"""Fit clustering models by algorithm name and select the number of clusters by held-out silhouette score."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blotter.functions.draws import SEED
from blotter.learning.bisecting import fit_bisecting
from blotter.learning.clustering import Clustering, WeightedPoints, weighted_points
from blotter.learning.kmeans import fit_kmeans
from blotter.learning.silhouette import mean_silhouettes
from blotter.workspace import run_concurrently

ALGORITHMS = {"kmeans": fit_kmeans, "bisecting": fit_bisecting}
CLUSTER_COUNTS = (4, 5, 6, 7)


class Candidate(NamedTuple):
    """A fitted clustering model and its score. ``silhouette`` is None with fewer than two non-empty clusters."""

    algorithm: str
    k: int
    model: Clustering
    silhouette: float | None


def fit_clustering(
    points_df: DataFrame, k: int, algorithm: str = "kmeans", seed: int = SEED
) -> Clustering:
    """Fit ``k`` clusters to the ``x`` and ``y`` columns of ``points_df``."""
    with weighted_points(points_df) as weighted:
        return ALGORITHMS[algorithm](weighted.rows, [k], seed)[0].scaled(weighted.unit)


def run_grid_search(
    weighted: WeightedPoints, ks: Sequence[int] = CLUSTER_COUNTS, seed: int = SEED
) -> list[Candidate]:
    """Fit both algorithms for all ``ks`` on the training points, and score them on those marked ``is_test``."""
    train_df = weighted.rows.filter(~col("is_test"))
    results = run_concurrently(
        train_df.sparkSession, lambda fit: fit(train_df, ks, seed), ALGORITHMS.values()
    )
    fitted = [
        (name, k, model)
        for name, models in zip(ALGORITHMS, results)
        for k, model in zip(ks, models)
    ]
    scores = mean_silhouettes(
        weighted.rows.filter("is_test"), [model for _, _, model in fitted]
    )
    return [
        Candidate(name, k, model.scaled(weighted.unit), score)
        for (name, k, model), score in zip(fitted, scores)
    ]


def select_best_per_algorithm(candidates: Sequence[Candidate]) -> list[Candidate]:
    """Return each algorithm's candidate with the highest silhouette. None ranks last; ties go to the smaller k."""

    def sort_key(candidate: Candidate) -> tuple[float, int]:
        return (
            -math.inf if candidate.silhouette is None else candidate.silhouette
        ), -candidate.k

    algorithms = dict.fromkeys(candidate.algorithm for candidate in candidates)
    return [
        max((c for c in candidates if c.algorithm == name), key=sort_key)
        for name in algorithms
    ]

"""Pure Python and NumPy reference implementations of the jobs, for inputs small enough to fit in memory."""

import math
from collections import Counter

import numpy as np

from blotter.catalog import expand_sql
from blotter.learning.features import FEATURES
from tests.support import run_sql


def view(data_dir, name):
    """Return the rows of a SQL view over the incident table, such as ``points`` or ``usable``."""
    return run_sql(
        data_dir, expand_sql(f"WITH $incident_views SELECT * FROM {name}")
    ).to_pylist()


def read_export_records(data_dir, condition="true"):
    query = f"WITH $export_views SELECT * FROM record_calendar WHERE {condition} ORDER BY file_id, line_no"
    return run_sql(data_dir, expand_sql(query)).to_pylist()


def xy(rows, x="x", y="y"):
    return np.array([(row[x], row[y]) for row in rows], dtype=float).reshape(-1, 2)


def extract_centers(rows):
    """Return the distinct cluster centers in the rows, ordered by cluster ID."""
    distinct = sorted(
        {(row["cluster"], row["center_x"], row["center_y"]) for row in rows}
    )
    assert [cluster for cluster, _, _ in distinct] == list(range(len(distinct)))
    return np.array([center for _, *center in distinct])


def squared_distances(points, centers):
    return ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)


def nearest(points, centers):
    return squared_distances(points, centers).argmin(axis=1)


def compute_cluster_means(points, centers, clusters):
    """Return the mean of each cluster, or its previous center if the cluster is empty."""
    return np.array(
        [
            points[clusters == i].mean(axis=0) if i in clusters else prev
            for i, prev in enumerate(centers)
        ]
    )


def compute_recentering_gain(points, centers, clusters=None):
    """Return the cost reduction from moving each center to its cluster mean, as a fraction of total variance."""
    clusters = nearest(points, centers) if clusters is None else np.array(clusters)
    squared_shifts = (
        (compute_cluster_means(points, centers, clusters) - centers) ** 2
    ).sum(axis=1)
    return squared_shifts[clusters].mean() / (points.var(axis=0).sum() or 1.0)


def bisect_twice(points, rng):
    """Return the four centers from two levels of bisecting k-means, initializing each split at a random angle."""
    clusters = [points]
    for _ in range(2):
        splits = [
            _bisect_cluster(cluster, rng.uniform(0, math.pi)) for cluster in clusters
        ]
        children = sorted(
            (child for split in splits for child in split), key=lambda child: -child[0]
        )
        clusters = [members for _, _, members in children]
    return sorted(center.tolist() for _, center, _ in children)


def _bisect_cluster(points, angle):
    """Split a cluster in two and return each child's size in the last of 20 iterations, its center and its points."""
    offset = (
        np.ptp(points, axis=0).max() / 4 * np.array([math.cos(angle), math.sin(angle)])
    )
    centers = points.mean(axis=0) + np.array([-offset, offset])
    for _ in range(20):
        labels = nearest(points, centers)
        centers = compute_cluster_means(points, centers, labels)
    return [
        (
            (labels == label).sum(),
            centers[label],
            points[nearest(points, centers) == label],
        )
        for label in (0, 1)
    ]


def silhouettes(points, clusters):
    """Return the silhouette coefficient of each point, computed from all pairwise squared distances."""
    clusters, distances, scores = (
        np.array(clusters),
        squared_distances(points, points),
        [],
    )
    for row, cluster in zip(distances, clusters):
        intra_distances = row[clusters == cluster]
        a = intra_distances.sum() / max(len(intra_distances) - 1, 1)
        b = min(row[clusters == other].mean() for other in set(clusters) - {cluster})
        scores.append(
            0.0 if len(intra_distances) == 1 or a == b else (b - a) / max(a, b)
        )
    return np.array(scores)


def frequency_ranks(rows, column):
    counts = Counter(row[column] for row in rows)
    return {
        value: rank
        for rank, value in enumerate(sorted(counts, key=lambda v: (-counts[v], str(v))))
    }


def rank_vectors(rows, features=FEATURES):
    ranks = {name: frequency_ranks(rows, name) for name in features}
    return np.array(
        [[ranks[name][row[name]] for name in features] for row in rows], dtype=float
    )


def predict_naive_bayes(rows, is_test):
    """Predict each test row's primary type with multinomial naive Bayes (smoothing 1). Training rows get None."""
    vectors, is_test = rank_vectors(rows), np.array(is_test)
    labels = np.array([row["primary_type"] for row in rows], dtype=object)
    train_classes = [
        name
        for name in frequency_ranks(rows, "primary_type")
        if name in set(labels[~is_test])
    ]
    scores = []
    for name in train_classes:
        class_vectors = vectors[
            ~is_test & np.array([label == name for label in labels])
        ]
        weights = np.log(
            (class_vectors.sum(axis=0) + 1) / (class_vectors.sum() + len(FEATURES))
        )
        scores.append(math.log(len(class_vectors) + 1) + vectors @ weights)
    return [
        train_classes[best] if in_test else None
        for best, in_test in zip(np.argmax(scores, axis=0), is_test)
    ]


def is_about_one_fifth(n_test, n_rows):
    return abs(n_test - n_rows / 5) <= 2 * math.sqrt(n_rows) + 2

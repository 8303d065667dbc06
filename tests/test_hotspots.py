"""Tests for clustering, validated against brute force, MLlib and synthetic clusters with known centers."""

import math
import random
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, xxhash64

from blotter.learning import centers as center_tables
from blotter.learning import grouped_kmeans
from blotter.learning.clustering import Clustering, weighted_points
from blotter.learning.selection import (
    Candidate,
    select_best_per_algorithm,
    fit_clustering,
    run_grid_search,
)
from blotter.plans.hotspots import districts, fitted, search, stability
from blotter.workspace import create_local_dataframe
from tests import brute_force
from tests.brute_force import (
    extract_centers,
    is_about_one_fifth,
    nearest,
    compute_recentering_gain,
    squared_distances,
    view,
    xy,
)
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    collect_dicts,
    executed_plans,
    make_incident,
    scratch_tables,
    read_table_rows,
    tuples,
    write_csv_files,
    write_tables,
)

TRUE_CENTERS = [
    (0, 0),
    (18_000, 50_000),
    (36_000, 100_000),
    (54_000, 25_000),
    (72_000, 75_000),
]


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def make_points_df(spark, points):
    return create_local_dataframe(
        spark, [(float(x), float(y)) for x, y in points], "x double, y double"
    )


def assert_sizes_and_errors(rows, points, centers):
    clusters = nearest(points, centers)
    costs = squared_distances(points, centers).min(axis=1)
    for cluster, row in enumerate(rows):
        assert row["n_points"] == (clusters == cluster).sum()
        assert row["squared_error"] == pytest.approx(
            costs[clusters == cluster].sum(), rel=1e-12, abs=1e-6
        )


def test_both_algorithms_recover_synthetic_clusters(spark):
    rng = random.Random(3)
    noisy_points = [
        (x + rng.uniform(-3000, 3000), y + rng.uniform(-3000, 3000))
        for x, y in TRUE_CENTERS * 100
    ]
    points_df = make_points_df(spark, noisy_points).withColumn(
        "is_test", xxhash64("x") % 4 == 0
    )
    with weighted_points(points_df, by=["is_test"]) as weighted_df:
        candidates = run_grid_search(weighted_df)
    for best in select_best_per_algorithm(candidates):
        assert best.k == 5
        assert np.allclose(best.model.centers, TRUE_CENTERS, atol=800)

    for candidate in (candidates[0], candidates[-1]):
        test_df = candidate.model.assign(points_df.filter("is_test"))
        features_df = test_df.withColumn("features", array_to_vector(array("x", "y")))
        assert candidate.silhouette == pytest.approx(
            ClusteringEvaluator(predictionCol="cluster").evaluate(features_df)
        )


def test_model_selection_breaks_ties_by_smallest_k():
    def select_best_k(*scores):
        candidates = [
            Candidate("kmeans", k, Clustering([]), score)
            for k, score in enumerate(scores, 4)
        ]
        return select_best_per_algorithm(candidates)[0].k

    assert (
        select_best_k(0.5, 0.7, 0.7),
        select_best_k(None, -0.9),
        select_best_k(None, None),
    ) == (5, 5, 4)


def test_bisecting_splits_the_cluster_with_more_points_first(spark):
    duplicate_points = [(0, 0), (10, 5)] * 50
    distinct_points = [(1000 + n, 1000 + n) for n in range(21)]
    model = fit_clustering(
        make_points_df(spark, duplicate_points + distinct_points), 3, "bisecting"
    )
    assert list(model.centers) == [(0, 0), (10, 5), (1010, 1010)]


@pytest.mark.parametrize("algorithm", ["kmeans", "bisecting"])
@pytest.mark.parametrize("distinct", [[], [(0.5, 0.25)], [(1, 1), (2, 5), (9, 9)]])
def test_fewer_distinct_points_than_clusters(spark, algorithm, distinct):
    assert (
        list(fit_clustering(make_points_df(spark, distinct * 3), 6, algorithm).centers)
        == distinct
    )


@pytest.mark.parametrize("algorithm", ["kmeans", "bisecting"])
def test_fit_handles_coordinates_near_max_double(spark, algorithm):
    points_df = make_points_df(
        spark, [(1.7e308, 1), (1.7e308, 2), (-1.7e308, 1), (10, 10), (20, 20)] * 2
    )
    model = fit_clustering(points_df, 3, algorithm)
    assert list(model.centers) == [(-1.7e308, 1), (15, 15), (1.7e308, 1.5)]
    assert [
        row["cluster"]
        for row in collect_dicts(
            model.assign(make_points_df(spark, [(1e308, 0), (-1e308, 0)]))
        )
    ] == [2, 0]


def test_large_coordinates_are_fitted_without_clipping(spark, tmp_path):
    xs = [10.0, 1e120, 3e120]
    input_dir = write_tables(
        tmp_path,
        incidents=[
            make_incident(n, district=n, x_coordinate=x) for n, x in enumerate(xs)
        ],
    )
    for job in (districts.kmeans_from_district_centers, fitted.hotspots_per_type):
        actual = tuples(
            job(spark, input_dir).select("center_x", "n_points", "squared_error")
        )
        assert sorted(actual) == [(x, 1, 0) for x in xs]
    assert (
        sorted(
            row["center_x"]
            for row in collect_dicts(fitted.hotspot_profiles(spark, input_dir))
        )
        == xs
    )


def test_bisecting_matches_reference_with_twenty_iterations_per_split(spark):
    # The data is nearly isotropic, so the cluster boundary takes many iterations to converge.
    points = np.random.default_rng(1).normal(0, [1000, 1030], (20_000, 2))
    model = fit_clustering(make_points_df(spark, points), 4, "bisecting", seed=5)
    assert np.allclose(
        model.centers, brute_force.bisect_twice(points, random.Random(5)), rtol=1e-9
    )


def test_kmeans_labels_every_point_with_its_nearest_center(spark, folder):
    rows = collect_dicts(fitted.kmeans_clusters(spark, folder))
    centers = extract_centers(rows)
    assert sorted(row["incident_id"] for row in rows) == sorted(
        row["incident_id"] for row in view(folder, "points")
    )
    assert is_about_one_fifth(sum(row["is_test"] for row in rows), len(rows))
    assert len(centers) == 6
    assert [row["cluster"] for row in rows] == nearest(xy(rows), centers).tolist()
    assert compute_recentering_gain(xy(rows), centers) < 0.03


def test_bisecting_labels_every_point(spark, small_dir):
    rows = collect_dicts(fitted.bisecting_clusters(spark, small_dir))
    centers = extract_centers(rows)
    clusters = [row["cluster"] for row in rows]
    assert (len(rows), len(centers)) == (len(view(small_dir, "points")), 6)
    assert compute_recentering_gain(xy(rows), centers, clusters) < 0.03
    assert (nearest(xy(rows), centers) == clusters).mean() >= 0.8


def test_example_points_are_independent_of_row_order_and_file_layout(
    spark, medium_dir, tmp_path
):
    examples_df = fitted.cluster_example_points(spark, medium_dir)
    rows = collect_dicts(examples_df)
    cluster_sizes = Counter(
        nearest(xy(view(medium_dir, "points")), extract_centers(rows))
    )
    for (cluster, n_test), n_examples in Counter(
        (row["cluster"], row["n_test"]) for row in rows
    ).items():
        assert n_examples == min(200, n_test)
        assert is_about_one_fifth(n_test, cluster_sizes[cluster])

    reversed_rows = read_table_rows(medium_dir, "incidents")[::-1]
    for file_index in range(3):
        add_parquet_file(tmp_path, "incidents", reversed_rows[file_index::3])
    assert sorted(
        tuples(fitted.cluster_example_points(spark, str(tmp_path)))
    ) == sorted(tuples(examples_df))


def test_sweep_scores_eight_models(spark, small_dir):
    points = xy(view(small_dir, "points"))
    rows = collect_dicts(search.sweep_cluster_counts(spark, small_dir))
    for algorithm, max_gain, tolerance in [
        ("kmeans", 0.03, 0),
        ("bisecting", 0.08, 0.2),
    ]:
        algorithm_rows = [row for row in rows if row["algorithm"] == algorithm]
        assert (
            [row["k"] for row in algorithm_rows]
            == [len(row["centers_x"]) for row in algorithm_rows]
            == [4, 5, 6, 7]
        )
        assert [row for row in algorithm_rows if row["is_best"]] == [
            max(algorithm_rows, key=lambda row: row["silhouette"])
        ]
        for row in algorithm_rows:
            centers = np.column_stack([row["centers_x"], row["centers_y"]])
            full_silhouette = brute_force.silhouettes(
                points, nearest(points, centers)
            ).mean()
            assert row["n_points"] == len(points)
            assert (
                abs(row["silhouette"] - full_silhouette)
                <= 2 / math.sqrt(row["n_test"]) + tolerance
            )
            assert compute_recentering_gain(points, centers) < max_gain


def test_find_hotspots_in_csv_files(spark, medium_dir, tmp_path):
    source = write_csv_files(
        tmp_path / "in", read_table_rows(medium_dir, "export_lines")
    )
    rows = sorted(
        collect_dicts(search.find_hotspots(spark, source, str(tmp_path))),
        key=lambda row: row["cluster"],
    )
    points = xy(
        brute_force.read_export_records(medium_dir, "is_placed"),
        "x_coordinate",
        "y_coordinate",
    )
    example_counts = Counter(
        (row["algorithm"], row["cluster"])
        for row in pq.read_table(tmp_path / "examples").to_pylist()
    )

    assert pq.read_table(tmp_path / "silhouettes").num_rows == 8
    for algorithm, max_gain in [("kmeans", 0.03), ("bisecting", 0.08)]:
        algorithm_rows = [row for row in rows if row["algorithm"] == algorithm]
        cluster_sizes = [row["n_train"] + row["n_test"] for row in algorithm_rows]
        assert (
            len(algorithm_rows)
            == algorithm_rows[0]["k"]
            == 4 + np.argmax(algorithm_rows[0]["silhouettes"])
        )
        assert sum(cluster_sizes) == algorithm_rows[0]["n_points"] == len(points)
        assert (
            algorithm == "bisecting"
            or cluster_sizes
            == np.bincount(nearest(points, extract_centers(algorithm_rows))).tolist()
        )
        assert (
            compute_recentering_gain(points, extract_centers(algorithm_rows)) < max_gain
        )
        assert all(
            example_counts[algorithm, row["cluster"]] == min(200, row["n_test"])
            for row in algorithm_rows
        )


def test_find_hotspots_scans_the_parsed_records_three_times(spark, small_dir):
    with executed_plans(spark) as plans:
        search.find_hotspots(spark, small_dir, ks=[2])
    uncached_plans = [
        plan
        for plan in plans
        if "blotter-parsed" in plan and "InMemoryRelation" not in plan
    ]
    # One scan for rejected records and one for examples; all other queries read the cached distinct points.
    assert len(uncached_plans) == 2


def test_silhouette_is_null_for_single_nonempty_cluster(spark, tmp_path):
    input_dir = write_tables(tmp_path, incidents=[make_incident(n) for n in range(30)])
    rows = collect_dicts(search.sweep_cluster_counts(spark, input_dir))
    assert [(row["silhouette"], row["is_best"]) for row in rows] == [
        (None, True),
        *[(None, False)] * 3,
    ] * 2
    assert tuples(districts.district_silhouettes(spark, input_dir)) == [
        (1, 30, None, None)
    ]


def test_hotspot_profiles(spark, folder):
    rows = collect_dicts(fitted.hotspot_profiles(spark, folder))
    points = view(folder, "points")
    clusters = nearest(xy(points), extract_centers(rows))
    assert sum(row["n_incidents"] for row in rows) == len(points)
    for row in rows:
        cluster_points = [
            point
            for point, cluster in zip(points, clusters)
            if cluster == row["cluster"]
        ]
        type_points = [
            point
            for point in cluster_points
            if point["primary_type"] == row["primary_type"]
        ]
        hour_counts = Counter(
            point["hour"] for point in type_points if point["hour"] is not None
        )
        assert (row["n_incidents"], row["share"]) == (
            len(type_points),
            len(type_points) / len(cluster_points),
        )
        assert row["n_arrests"] == sum(point["arrest"] is True for point in type_points)
        assert row["peak_hour"] == min(
            hour_counts, key=lambda hour: (-hour_counts[hour], hour), default=None
        )


def test_hotspot_trends(spark, odd_dir):
    rows = collect_dicts(stability.hotspot_trends_by_year(spark, odd_dir))
    points = view(odd_dir, "points WHERE hour >= 0")
    clusters = nearest(xy(points), extract_centers(rows))
    years = np.array([point["incident_year"] for point in points])
    assert sum(row["n_incidents"] for row in rows) == len(points)
    for row in rows:
        group_points = xy(points)[
            (clusters == row["cluster"]) & (years == row["incident_year"])
        ]
        assert (row["n_incidents"], row["share"]) == (
            len(group_points),
            len(group_points) / (years == row["incident_year"]).sum(),
        )
        assert row["drift_feet"] == pytest.approx(
            math.dist(group_points.mean(axis=0), (row["center_x"], row["center_y"]))
        )


def test_hotspots_from_sample_are_evaluated_on_all_points(spark, small_dir):
    rows = sorted(
        collect_dicts(fitted.hotspots_from_sample(spark, small_dir)),
        key=lambda row: row["cluster"],
    )
    points = xy(view(small_dir, "points"))
    assert len(rows) == 6
    assert abs(rows[0]["n_sampled"] - len(points) / 10) <= 2 * math.sqrt(len(points))
    assert_sizes_and_errors(rows, points, extract_centers(rows))
    assert compute_recentering_gain(points, extract_centers(rows)) < 0.03


def test_sample_of_small_input_is_not_empty(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        incidents=[make_incident(n, x_coordinate=float(n)) for n in range(1, 6)],
    )
    assert tuples(
        fitted.hotspots_from_sample(spark, input_dir).select("n_sampled", "n_points")
    ) == [(1, 5)]


def assert_hotspots_per_type(spark, input_dir):
    rows = sorted(
        collect_dicts(fitted.hotspots_per_type(spark, input_dir)),
        key=lambda row: row["cluster"],
    )
    point_rows = view(input_dir, "points WHERE primary_type IS NOT NULL")
    assert {row["primary_type"] for row in rows} == {
        point["primary_type"] for point in point_rows
    }
    for primary_type in {row["primary_type"] for row in rows}:
        type_rows = [row for row in rows if row["primary_type"] == primary_type]
        points = xy(
            [point for point in point_rows if point["primary_type"] == primary_type]
        )
        assert len(type_rows) == min(4, len(np.unique(points, axis=0)))
        assert_sizes_and_errors(type_rows, points, extract_centers(type_rows))
        assert compute_recentering_gain(points, extract_centers(type_rows)) < 0.03


def test_hotspots_per_type(spark, folder):
    assert_hotspots_per_type(spark, folder)


def test_grouped_kmeans_reinitializes_empty_clusters(spark):
    # Some groups will be initialized with centers 5, 11 and 46, which causes the middle cluster to become empty.
    weights = {5.0: 6, 11.0: 5, 28.0: 3, 29.0: 3, 46.0: 3}
    rows = [
        (group_id, x, 0.0, weight)
        for group_id in range(200)
        for x, weight in weights.items()
    ]
    weighted_df = create_local_dataframe(
        spark, rows, "part int, x double, y double, weight int"
    )
    estimator = grouped_kmeans.GroupedKMeans(weighted_df, "part", 3)
    with patch.object(
        estimator, "_add_center", wraps=estimator._add_center
    ) as add_center:
        cluster_counts = Counter(
            row["part"] for row in collect_dicts(estimator.fit().filter("n_points > 0"))
        )
    assert add_center.call_count > 3
    assert cluster_counts == dict.fromkeys(range(200), 3)


def test_hotspots_for_more_types_than_fit_in_memory(
    spark, tmp_path, monkeypatch, no_broadcast
):
    monkeypatch.setattr(grouped_kmeans, "MAX_LOCAL_GROUPS", 1)
    overrides = [
        {"primary_type": "ABC"[n % 3], "x_coordinate": 1000.0 * (n % 4) + n + 1}
        for n in range(24)
    ]
    assert_hotspots_per_type(
        spark,
        write_tables(
            tmp_path,
            incidents=[
                make_incident(n, **fields) for n, fields in enumerate(overrides)
            ],
        ),
    )


def test_district_silhouettes_match_pairwise_reference(spark, odd_dir):
    points = view(odd_dir, "points WHERE district IS NOT NULL")
    district_labels = np.array([point["district"] for point in points])
    expected = brute_force.silhouettes(xy(points), district_labels)
    for row in collect_dicts(districts.district_silhouettes(spark, odd_dir)):
        assert row["silhouette"] == pytest.approx(
            expected[district_labels == row["district"]].mean()
        )
        assert row["overall_silhouette"] == pytest.approx(expected.mean())


def test_districts_with_identical_coordinates_tie(spark, tmp_path):
    rows = [
        make_incident(n, district=7 if n < 3 else 9, x_coordinate=0.1, y_coordinate=0.7)
        for n in range(10)
    ]
    input_dir = write_tables(tmp_path, incidents=rows)
    assert sorted(tuples(districts.district_silhouettes(spark, input_dir))) == [
        (7, 3, 0, 0),
        (9, 7, 0, 0),
    ]
    assert {
        row[2:] for row in tuples(districts.nearest_district_center(spark, input_dir))
    } == {(7, 0)}


def test_points_without_any_district(spark, tmp_path):
    input_dir = write_tables(tmp_path, incidents=[make_incident(1, district=None)])
    assert tuples(districts.nearest_district_center(spark, input_dir)) == [
        (1, None, None, None)
    ]
    assert tuples(districts.kmeans_from_district_centers(spark, input_dir)) == []


def assert_kmeans_from_districts(spark, input_dir, iterations):
    point_rows = view(input_dir, "points")
    points = xy(point_rows)
    district_labels = np.array([point["district"] for point in point_rows])
    district_ids = sorted(set(district_labels) - {None})
    centers = np.array(
        [points[district_labels == district].mean(axis=0) for district in district_ids]
    )
    for _ in range(iterations):
        centers = brute_force.compute_cluster_means(
            points, centers, nearest(points, centers)
        )

    result_df = districts.kmeans_from_district_centers(
        spark, input_dir, iterations=iterations
    )
    rows = collect_dicts(result_df.orderBy("start_district"))
    assert [row["start_district"] for row in rows] == district_ids
    assert np.allclose(xy(rows, "center_x", "center_y"), centers, rtol=1e-10)
    assert_sizes_and_errors(rows, points, centers)


def test_kmeans_from_district_centers(spark, folder):
    assert_kmeans_from_districts(spark, folder, iterations=20)


@pytest.mark.parametrize("n_districts", [19, 49, 5000])
def test_nearest_district_center_runs_in_jvm_without_shuffling_points(
    spark, tmp_path, n_districts
):
    points = (
        np.random.default_rng(n_districts)
        .integers(1, 10_000, (n_districts + 20, 2))
        .astype(float)
    )
    district_labels = np.arange(len(points)) % n_districts
    rows = [
        make_incident(n, district=district_labels[n], x_coordinate=x, y_coordinate=y)
        for n, (x, y) in enumerate(points)
    ]
    with scratch_tables() as materialized_tables, executed_plans(spark) as plans:
        actual = sorted(
            tuples(
                districts.nearest_district_center(
                    spark, write_tables(tmp_path, incidents=rows)
                )
            )
        )
    centers = np.array(
        [
            points[district_labels == district].mean(axis=0)
            for district in range(n_districts)
        ]
    )
    assert [row[2] for row in actual] == [
        nearest(point[None], centers)[0] for point in points
    ]
    assert not materialized_tables
    assert not re.search(
        r"Python|NestedLoop|hashpartitioning\((?!pmod|_grouping|page)", plans[-1]
    )


def test_district_centers_exceeding_page_size_and_broadcast_limit(
    spark, odd_dir, monkeypatch, no_broadcast
):
    monkeypatch.setattr(center_tables, "CENTERS_PER_PAGE", 3)
    assert_matches_sql(
        districts.nearest_district_center(spark, odd_dir),
        "nearest_district_center",
        odd_dir,
    )
    assert_matches_sql(
        districts.district_silhouettes(spark, odd_dir), "district_silhouettes", odd_dir
    )
    assert_kmeans_from_districts(spark, odd_dir, iterations=2)


@pytest.mark.parametrize(
    "job",
    [
        fitted.bisecting_clusters,
        fitted.cluster_example_points,
        fitted.hotspot_profiles,
        fitted.hotspots_from_sample,
        fitted.hotspots_per_type,
        search.find_hotspots,
    ],
)
def test_empty_input_returns_no_hotspots(spark, empty_dir, job):
    assert tuples(job(spark, empty_dir)) == []

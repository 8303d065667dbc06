"""Grid search for the number of hotspots with the best silhouette score on the test set."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit

from blotter.functions.draws import SEED
from blotter.learning.clustering import assign_clusters_per_model, weighted_points
from blotter.learning.selection import (
    CLUSTER_COUNTS,
    Candidate,
    select_best_per_algorithm,
    run_grid_search,
)
from blotter.operators.columns import union_all
from blotter.operators.prepare import points
from blotter.operators.sampling import sample_per_group, with_train_test_split
from blotter.plans.hotspots.fitted import EXAMPLES_PER_CLUSTER
from blotter.schema import INCIDENT_KEY, LINE_KEY, POSITION_COLUMNS
from blotter.sources.export import open_export
from blotter.sources.tables import read_incidents, write_table
from blotter.workspace import run_concurrently, create_local_dataframe, scratch_folder


def sweep_cluster_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    ks: Sequence[int] = CLUSTER_COUNTS,
    seed: int = SEED,
) -> DataFrame:
    """Score k-means and bisecting k-means for each of ``ks`` on one split, and flag the best k per algorithm."""
    split_df = with_train_test_split(
        points(read_incidents(spark, data_dir)), INCIDENT_KEY, seed=seed
    )
    with weighted_points(split_df, by=["is_test"]) as weighted:
        totals = weighted.rows.selectExpr(
            "sum(weight) AS n_points", "sum(weight * int(is_test)) AS n_test"
        ).first()
        scores = _build_score_table(spark, run_grid_search(weighted, ks, seed))
    count_columns = (
        lit(total or 0).cast("bigint").alias(name)
        for name, total in totals.asDict().items()
    )
    return scores.select(
        "algorithm",
        "k",
        *count_columns,
        "centers_x",
        "centers_y",
        "silhouette",
        "is_best",
    )


def find_hotspots(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    ks: Sequence[int] = CLUSTER_COUNTS,
    seed: int = SEED,
) -> DataFrame:
    """Find the hotspots in a CSV export with both algorithms, using the best k in ``ks`` for each.

    Writes every score to ``output/silhouettes``, the best models' centers and cluster sizes to ``output/hotspots``,
    and up to 200 test points per hotspot to ``output/examples`` for plotting.
    """
    output = output or scratch_folder(spark, "hotspots")
    records = open_export(spark, source).ingest(POSITION_COLUMNS, f"{output}/rejects")
    split_df = with_train_test_split(
        points(records).select(*LINE_KEY, "x", "y"), LINE_KEY, seed=seed
    )
    with weighted_points(split_df, by=["is_test"]) as weighted:
        candidates = run_grid_search(weighted, ks, seed)
        best_candidates = select_best_per_algorithm(candidates)
        hotspots = run_concurrently(
            spark,
            partial(_summarize_hotspots, weighted.in_feet(weighted.rows), candidates),
            best_candidates,
        )

    test_df = assign_clusters_per_model(
        split_df.filter("is_test"), [best.model for best in best_candidates]
    )
    sample_df = sample_per_group(
        test_df, ["model", "cluster"], LINE_KEY, EXAMPLES_PER_CLUSTER, seed
    )
    algorithm = get(lit([best.algorithm for best in best_candidates]), "model").alias(
        "algorithm"
    )
    tables = {
        "hotspots": union_all(hotspots),
        "silhouettes": _build_score_table(spark, candidates),
        "examples": sample_df.select(algorithm, "cluster", *LINE_KEY, "x", "y"),
    }
    return run_concurrently(
        spark, lambda name: write_table(tables[name], f"{output}/{name}"), tables
    )[0]


def _summarize_hotspots(
    weighted: DataFrame, candidates: Sequence[Candidate], best: Candidate
) -> DataFrame:
    n_train, n_test = (
        expr(f"sum(weight * int({predicate}))")
        for predicate in ("NOT is_test", "is_test")
    )
    cluster_sizes = best.model.measure(weighted, n_train=n_train, n_test=n_test)
    scores = [
        candidate.silhouette
        for candidate in candidates
        if candidate.algorithm == best.algorithm
    ]
    return cluster_sizes.select(
        lit(best.algorithm).alias("algorithm"),
        "cluster",
        lit(best.k).alias("k"),
        lit(scores).cast("array<double>").alias("silhouettes"),
        *cluster_sizes.columns[1:],
        cluster_sizes.agg(F.sum("n_train") + F.sum("n_test"))
        .scalar()
        .alias("n_points"),
    )


def _build_score_table(
    spark: SparkSession, candidates: Sequence[Candidate]
) -> DataFrame:
    best_candidates = select_best_per_algorithm(candidates)
    rows = [
        (
            candidate.algorithm,
            candidate.k,
            [x for x, _ in candidate.model.centers],
            [y for _, y in candidate.model.centers],
            candidate.silhouette,
            candidate in best_candidates,
        )
        for candidate in candidates
    ]
    centers_ddl = "centers_x array<double>, centers_y array<double>"
    return create_local_dataframe(
        spark,
        rows,
        f"algorithm string, k int, {centers_ddl}, silhouette double, is_best boolean",
    )

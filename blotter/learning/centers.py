"""Cluster centers derived from the data, such as one per district, whose count is not known in advance."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from blotter.functions.geometry import array_argmin
from blotter.learning.clustering import MAX_ITERATIONS, weighted_mean
from blotter.operators.columns import evaluate_once
from blotter.operators.joins import lookup_join
from blotter.workspace import Pinned, pin

CENTERS_PER_PAGE = 50_000
_BYTES_PER_CENTER = 128


def compute_group_centers(points: DataFrame, group_column: str) -> DataFrame:
    """Compute ``cluster``, ``n_points``, the centroid and ``spread`` (total variance) for each non-null group."""
    # Clamp the mean so rounding error cannot shift the centroid of identical points.
    mean_exprs = (
        f"least(greatest(avg({axis}), min({axis})), max({axis})) AS center_{axis}"
        for axis in "xy"
    )
    agg_exprs = (
        "count(*) AS n_points",
        *mean_exprs,
        "var_pop(x) + var_pop(y) AS spread",
    )
    grouped = points.filter(f"{group_column} IS NOT NULL").groupBy(
        col(group_column).alias("cluster")
    )
    return grouped.agg(*map(expr, agg_exprs))


@dataclass(frozen=True)
class Centers:
    """Materialized centers, each with an integer ``cluster``, ``center_x``, ``center_y`` and optional metrics.

    Centers are joined as arrays of up to roughly ``CENTERS_PER_PAGE`` elements to avoid shuffling the points.
    """

    state: Pinned
    count: int

    @classmethod
    def of(cls, centers_df: DataFrame) -> Self:
        """Create an instance by materializing ``centers_df`` once."""
        state = pin(centers_df, CENTERS_PER_PAGE)
        return cls(state, state.count())

    def table(self) -> DataFrame:
        """Return a DataFrame with one row per center."""
        return self.state.table.drop("has_moved")

    def joined_to(self, points: DataFrame) -> DataFrame:
        """Join the center columns to ``points`` on ``cluster``."""
        return lookup_join(
            points, self.table(), ["cluster"], n_bytes=self.count * _BYTES_PER_CENTER
        )

    def nearest(
        self, points: DataFrame, *, plus: str = "0D", other_than: str | None = None
    ) -> DataFrame:
        """Add ``nearest``, the cluster with the minimum ``cost``, or null if there is none. Ties go to the lowest ID.

        The cost is the squared distance plus the center's ``plus`` column, if given. The cluster
        in each point's ``other_than`` column is excluded from the candidates.
        """
        cost_expr = "pow(x - one.center_x, 2) + pow(y - one.center_y, 2) + one.extra"
        if other_than:
            cost_expr = f"IF(one.cluster = {other_than}, NULL, {cost_expr})"
        centers = expr(
            f"sort_array(collect_list(struct(cluster, center_x, center_y, {plus} AS extra))) AS centers"
        )
        candidate_expr = f"struct(array_min(costs) AS cost, get(centers, {array_argmin('costs')}).cluster AS nearest)"
        best_expr = (
            f"least(best, IF(array_min(costs) IS NULL, NULL, {candidate_expr})) AS best"
        )

        n_pages = max(math.ceil(self.count / CENTERS_PER_PAGE), 1)
        pages_df = (
            self.table()
            .groupBy(expr(f"pmod(hash(cluster), {n_pages}) AS page"))
            .agg(centers)
        )
        best_df = points.withColumn("best", lit(None))
        for page_id in map(str, range(n_pages)):
            page_df = pages_df.filter(f"page = {page_id}")
            n_bytes = self.count * _BYTES_PER_CENTER
            joined_df = lookup_join(
                evaluate_once(best_df, page=page_id), page_df, ["page"], n_bytes=n_bytes
            )
            costs_df = joined_df.withColumn(
                "costs", expr(f"transform(centers, one -> {cost_expr})")
            )
            best_df = costs_df.selectExpr(*points.columns, best_expr)
        return best_df.select(*points.columns, "best.nearest", "best.cost")

    def refined(
        self, weighted: DataFrame, iterations: int = MAX_ITERATIONS
    ) -> "Centers":
        """Run k-means from these initial centers, which MLlib does not support. Empty clusters keep their centers."""
        centers = self
        for _ in range(iterations):
            by_cluster = centers.nearest(weighted).groupBy(
                col("nearest").alias("cluster")
            )
            means_df = by_cluster.agg(
                *(weighted_mean(axis).alias(f"mean_{axis}") for axis in "xy")
            )
            updated_df = (
                centers.table()
                .join(means_df, "cluster", "left")
                .selectExpr(
                    "cluster",
                    *(
                        f"coalesce(mean_{axis}, center_{axis}) AS center_{axis}"
                        for axis in "xy"
                    ),
                    "mean_x != center_x OR mean_y != center_y AS has_moved",
                )
            )
            centers = Centers(centers.state.followed_by(updated_df), self.count)
            if centers.state.table.filter("has_moved").isEmpty():
                break
        return centers

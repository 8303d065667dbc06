"""Fit a separate k-means model per group, with all groups sharing each pass over the points.

The models are stored as a table with one row per group, holding the arrays ``centers_x`` and ``centers_y``.
Each iteration joins this table to the points and aggregates, so no single task has to process a very large
group or a very large number of groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ln, posexplode, try_divide

from blotter.functions.draws import SEED, uniform
from blotter.functions.geometry import array_argmin, squared_distance
from blotter.learning.clustering import MAX_ITERATIONS, with_costs
from blotter.operators.columns import with_expressions
from blotter.operators.joins import lookup_join
from blotter.workspace import Pinned, pin

MAX_LOCAL_GROUPS = 10_000

_NOT_CONVERGED_SQL = (
    "exists(clusters, one -> one.mean_x != one.center_x OR one.mean_y != one.center_y)"
)


class GroupedKMeans:
    """Fits up to ``k`` centers per group to ``weighted_points``. ``group_col`` must not contain nulls."""

    def __init__(
        self, weighted_df: DataFrame, group_col: str, k: int, seed: int = SEED
    ):
        self._points = weighted_df
        self._group = group_col
        self._k = k
        self._seed = seed
        self._last: Pinned | None = None

    def fit(self) -> DataFrame:
        """Return ``center_x``, ``center_y``, ``n_points`` and ``squared_error`` for each group and ``cluster``.

        A group has fewer than ``k`` clusters only if it has fewer than ``k`` distinct points.
        """
        empty_array = "CAST(array() AS array<double>)"
        assigned = with_expressions(
            self._points, centers_x=empty_array, centers_y=empty_array, cost="1"
        )
        for step in range(self._k):
            assigned = self._add_center(assigned, step)

        summary = self._summarize(assigned)
        for _ in range(MAX_ITERATIONS):
            if summary.table.filter(_NOT_CONVERGED_SQL).isEmpty():
                break
            summary = self._summarize(self._assign(summary, "clusters.mean"))

        # Reinitialize each empty cluster at a data point, which guarantees that it stays non-empty.
        for step in range(self._k, 2 * self._k):
            if summary.table.filter(
                f"size(clusters) < least(n_distinct, {self._k})"
            ).isEmpty():
                break
            summary = self._summarize(
                self._add_center(self._assign(summary, "clusters.center"), step)
            )

        clusters_df = summary.table.select(
            self._group, posexplode("clusters").alias("cluster", "figures")
        )
        return clusters_df.select(self._group, "cluster", "figures.*").drop(
            "mean_x", "mean_y"
        )

    def _assign(self, models: Pinned, centers: str) -> DataFrame:
        """Add each point's nearest ``cluster`` and ``cost``, using the models' ``<centers>_x`` and ``_y`` arrays."""
        centers_df = models.table.selectExpr(
            self._group, *(f"{centers}_{axis} AS centers_{axis}" for axis in "xy")
        )
        joined_df = lookup_join(
            self._points, centers_df, [self._group], n_bytes=models.n_bytes
        )
        costs_df = with_costs(joined_df, [squared_distance(i) for i in range(self._k)])
        return with_expressions(
            costs_df, cost="array_min(costs)", cluster=array_argmin("costs")
        )

    def _add_center(self, assigned: DataFrame, step: int) -> DataFrame:
        """Run one k-means++ step for groups with fewer than ``k`` centers and remaining candidate points.

        Taking the point with the smallest exponential variate samples in proportion to weight times cost.
        """
        random_value = uniform([self._group, "x", "y"], f"center {step}", self._seed)
        candidates_df = assigned.withColumn(
            "wait", try_divide(-ln(random_value), F.expr("weight * cost"))
        )

        def append_center_sql(axis: str) -> str:
            existing = ", ".join(_center_sql(axis, i) for i in range(self._k))
            return f"slice(array_compact(array({existing}, min_by({axis}, wait))), 1, {self._k}) AS grown_{axis}"

        return self._assign(
            self._per_group(
                candidates_df, append_center_sql("x"), append_center_sql("y")
            ),
            "grown",
        )

    def _summarize(self, assigned: DataFrame) -> Pinned:
        """Compute each group's distinct point count and the statistics of its non-empty ``clusters``."""
        stats_sql = ", ".join(map(_cluster_stats_sql, range(self._k)))
        non_empty_sql = f"filter(array({stats_sql}), one -> one.n_points > 0)"
        return self._per_group(
            assigned, "count(*) AS n_distinct", f"{non_empty_sql} AS clusters"
        )

    def _per_group(self, rows: DataFrame, *agg_exprs: str) -> Pinned:
        state_df = rows.groupBy(self._group).agg(*map(F.expr, agg_exprs))
        self._last = (
            self._last.followed_by(state_df)
            if self._last
            else pin(state_df, MAX_LOCAL_GROUPS)
        )
        return self._last


def _center_sql(axis: str, at: int) -> str:
    return f"first(get(centers_{axis}, {at}))"


def _cluster_stats_sql(at: int) -> str:
    def sum_sql(expr: str) -> str:
        return f"sum({expr}) FILTER (WHERE cluster = {at})"

    return f"""struct(
        {_center_sql("x", at)} AS center_x, {_center_sql("y", at)} AS center_y,
        {sum_sql("weight")} AS n_points, {sum_sql("weight * cost")} AS squared_error,
        {sum_sql("weight * x")} / {sum_sql("weight")} AS mean_x, {sum_sql("weight * y")} / {sum_sql("weight")} AS mean_y)"""

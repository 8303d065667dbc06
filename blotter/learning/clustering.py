"""Shared spatial clustering components: input preparation, the fitted model and per-cluster metrics."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import batched, chain
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline

from blotter.functions.geometry import (
    array_literal,
    array_argmin,
    compute_safe_scale,
    squared_distance,
)
from blotter.operators.columns import evaluate_once, with_expressions
from blotter.schema import to_ddl
from blotter.workspace import cached, create_local_dataframe

MAX_ITERATIONS = 20
HOTSPOT_COUNT = 6
CENTER_SCHEMA = "cluster int, center_x double, center_y double"

_MIN_PARTITIONS = 8
_POINTS_PER_PARTITION = 250_000
_COSTS_PER_METHOD = 12

Point = tuple[float, float]


@dataclass(frozen=True)
class WeightedPoints:
    """Distinct points with their row count as ``weight``. ``x`` and ``y`` are in units of ``unit`` feet."""

    rows: DataFrame
    unit: float

    def in_feet(self, df: DataFrame) -> DataFrame:
        """Rescale any point and center columns in ``df`` to feet, and any squared error to square feet."""
        coordinates = {
            name: col(name) * self.unit for name in ("x", "y", "center_x", "center_y")
        }
        converted = coordinates | {
            "squared_error": col("squared_error") * self.unit * self.unit
        }
        return df.withColumns(
            {name: value for name, value in converted.items() if name in df.columns}
        )


@contextmanager
def weighted_points(
    points: DataFrame, by: Sequence[str] = ()
) -> Iterator[WeightedPoints]:
    """Yield deduplicated points, weighted by row count and cached for iterative fitting.

    Many incidents share an address, so the result is far smaller than ``points``, and a hot key with
    a third of all rows collapses to one row. Partitioning and row order depend only on content, which makes
    seeded fits reproducible regardless of how the input is partitioned.
    """
    key_columns = [*by, "x", "y"]
    with cached(
        points.groupBy(*key_columns).agg(count("*").alias("weight"))
    ) as distinct_df:
        n_points, max_abs = distinct_df.selectExpr(
            "count(*)", "coalesce(max(greatest(abs(x), abs(y))), 0)"
        ).first()
        n_partitions = max(_MIN_PARTITIONS, math.ceil(n_points / _POINTS_PER_PARTITION))
        scale = compute_safe_scale([max_abs])
        scaled_df = distinct_df.withColumns({axis: col(axis) / scale for axis in "xy"})
        with cached(
            scaled_df.repartition(n_partitions, *key_columns).sortWithinPartitions(
                *key_columns
            )
        ) as sorted_df:
            yield WeightedPoints(sorted_df, scale)


def weighted_mean(axis: str) -> Column:
    """Compute the weighted mean of a coordinate, clamped to its range to guard against rounding error."""
    return F.expr(
        f"least(greatest(sum(weight * {axis}) / sum(weight), min({axis})), max({axis}))"
    )


def with_center_arrays(points: DataFrame, centers: Sequence[Point]) -> DataFrame:
    """Add ``centers_x`` and ``centers_y`` as values that Catalyst will not constant-fold into the generated code."""
    xs, ys = (array_literal(center[axis] for center in centers) for axis in (0, 1))
    return evaluate_once(points, centers_x=xs, centers_y=ys)


def with_costs(points: DataFrame, cost_exprs: Sequence[str]) -> DataFrame:
    """Add the ``costs`` array from one SQL expression per center, in chunks small enough for the JVM to compile."""
    chunks = ["CAST(array() AS array<double>)"] if not cost_exprs else []
    for chunk in batched(cost_exprs, _COSTS_PER_METHOD):
        chunks.append(f"_costs_{len(chunks)}")
        points = evaluate_once(points, **{chunks[-1]: f"array({', '.join(chunk)})"})
    return with_expressions(points, costs=f"concat({', '.join(chunks)})")


@dataclass(frozen=True)
class Clustering:
    """A fitted model that assigns each point to the nearest of its ``centers``. Ties go to the lowest index."""

    centers: Sequence[Point]

    @classmethod
    def from_table(cls, centers_df: DataFrame) -> Self:
        """Rebuild a model from a DataFrame of k centers, as returned by ``table``."""
        rows = centers_df.select("cluster", "center_x", "center_y").collect()
        return cls([(x, y) for _, x, y in sorted(rows)])

    def scaled(self, factor: float) -> Self:
        """Return a copy of the model with its coordinates multiplied by ``factor``."""
        return replace(
            self, centers=[(x * factor, y * factor) for x, y in self.centers]
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``cluster``, ``center_x``, ``center_y`` and ``squared_distance``, without a shuffle."""
        return self._with_cluster(points).selectExpr(
            *points.columns,
            "cluster",
            "get(centers_x, cluster) AS center_x",
            "get(centers_y, cluster) AS center_y",
            f"{squared_distance('cluster')} AS squared_distance",
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per center with ``cluster``, ``center_x`` and ``center_y``."""
        return create_local_dataframe(
            spark,
            [(cluster, *center) for cluster, center in enumerate(self.centers)],
            CENTER_SCHEMA,
        )

    def measure(self, points: DataFrame, **metrics: Column) -> DataFrame:
        """Assign ``points`` to clusters and aggregate ``metrics`` per cluster, using 0 for empty clusters."""
        metrics_df = (
            self.assign(points)
            .groupBy("cluster")
            .agg(*(expr.alias(name) for name, expr in metrics.items()))
        )
        by_cluster = {cluster: values for cluster, *values in metrics_df.collect()}
        zeros = [0] * len(metrics)
        rows = [
            (cluster, *center, *by_cluster.get(cluster, zeros))
            for cluster, center in enumerate(self.centers)
        ]
        return create_local_dataframe(
            points.sparkSession,
            rows,
            f"{CENTER_SCHEMA}, {to_ddl(dict(metrics_df.dtypes[1:]))}",
        )

    def _with_cluster(self, points: DataFrame) -> DataFrame:
        scale = compute_safe_scale(chain(*self.centers))
        distances = [
            squared_distance(index, scale) for index in range(len(self.centers))
        ]
        costs_df = with_costs(with_center_arrays(points, self.centers), distances)
        return with_expressions(costs_df, cluster=array_argmin("costs"))


def assign_clusters_per_model(
    points: DataFrame, models: Sequence[Clustering]
) -> DataFrame:
    """Return a row per point and ``model`` index with ``cluster``, ``center_x`` and ``center_y``, in a single scan."""
    assigned_df = points
    for index, model in enumerate(models):
        assignment_expr = (
            f"struct({index} AS model, cluster, center_x, center_y) AS _choice_{index}"
        )
        assigned_df = model.assign(assigned_df).selectExpr(
            *assigned_df.columns, assignment_expr
        )
    return assigned_df.select(
        *points.columns, inline(array(*assigned_df.columns[len(points.columns) :]))
    )

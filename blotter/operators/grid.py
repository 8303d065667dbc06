"""Spatial binning into square grid cells, and neighborhood aggregation."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from blotter.functions.validity import all_not_null

CELL_SIZE_FEET = 500.0
CELL_KEY = ("cell_x", "cell_y")


def with_cells(
    points_df: DataFrame, cell_size_feet: float = CELL_SIZE_FEET
) -> DataFrame:
    """Add each point's ``cell_x``, ``cell_y`` and ``is_on_grid``, which is false if a cell index overflows an int."""
    cell_exprs = {
        name: floor(col(axis) / cell_size_feet).try_cast("int")
        for axis, name in zip("xy", CELL_KEY)
    }
    return points_df.withColumns(cell_exprs).withColumn(
        "is_on_grid", all_not_null(CELL_KEY)
    )


def with_neighborhood_sum(
    cells_df: DataFrame, column: str, output_col: str
) -> DataFrame:
    """Add the sum of ``column`` over each cell and its eight neighbors. ``cells_df`` must have one row per cell."""
    neighbor_offsets = ", ".join(
        f"{dx}L, {dy}L" for dx, dy in product((-1, 0, 1), repeat=2)
    )
    metric_cols = [name for name in cells_df.columns if name not in CELL_KEY]
    center_metrics = (
        expr(f"max({name}) FILTER (WHERE dx = 0 AND dy = 0) AS {name}")
        for name in metric_cols
    )
    # Replicate each cell's metrics across its 3x3 neighborhood to avoid a self-join.
    return (
        cells_df.selectExpr("*", f"stack(9, {neighbor_offsets}) AS (dx, dy)")
        .groupBy(expr("cell_x + dx AS cell_x"), expr("cell_y + dy AS cell_y"))
        .agg(*center_metrics, F.sum(column).alias(output_col))
        .filter(col(column).isNotNull())
        .withColumns({name: col(name).cast("int") for name in CELL_KEY})
    )

"""Measure year-over-year hotspot stability, which determines whether hotspots are useful for planning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    hypot,
    lit,
    when,
)

from blotter.functions.draws import SEED
from blotter.learning.clustering import HOTSPOT_COUNT
from blotter.learning.selection import fit_clustering
from blotter.operators.counting import count_by
from blotter.operators.grid import CELL_SIZE_FEET, CELL_KEY, with_cells
from blotter.operators.prepare import points, with_calendar_columns
from blotter.sources.tables import read_incidents


def hotspot_trends_by_year(
    spark: SparkSession, data_dir: str, *, k: int = HOTSPOT_COUNT, seed: int = SEED
) -> DataFrame:
    """Compute each k-means hotspot's yearly incident count, share of the year's total and centroid drift."""
    points_df = points(read_incidents(spark, data_dir))
    drift = hypot(avg("x") - col("center_x"), avg("y") - col("center_y"))
    yearly_stats = (
        fit_clustering(points_df, k, seed=seed)
        .assign(with_calendar_columns(points_df).filter("date_time IS NOT NULL"))
        .groupBy("cluster", "incident_year", "center_x", "center_y")
        .agg(count("*").alias("n_incidents"), drift.alias("drift_feet"))
    )
    year_total = F.sum("n_incidents").over(Window.partitionBy("incident_year"))
    return yearly_stats.withColumn("share", col("n_incidents") / year_total)


def hotspot_hit_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    top_percents: Sequence[int] = (1, 5, 10),
    cell_feet: float = CELL_SIZE_FEET,
) -> DataFrame:
    """Compute the share of each year's points that fall in the previous year's top grid cells by count.

    The top ``top_percent`` percent of the previous year's non-empty cells are selected, including ties.
    A point outside the grid counts as a miss.
    """
    points_df = with_calendar_columns(points(read_incidents(spark, data_dir))).filter(
        "date_time IS NOT NULL"
    )
    # Emit each cell's count twice: as the current count for its own year, and as the prior count for the next.
    stack_expr = "stack(2, incident_year, 0L, n_incidents, incident_year + 1, IF(is_on_grid, n_incidents, 0L), 0L)"
    count_histogram = (
        count_by(
            with_cells(points_df, cell_feet), *CELL_KEY, "is_on_grid", "incident_year"
        )
        .selectExpr(*CELL_KEY, f"{stack_expr} AS (incident_year, n_before, n_now)")
        .groupBy(*CELL_KEY, "incident_year")
        .agg(F.sum("n_before").alias("n_before"), F.sum("n_now").alias("n_now"))
        .groupBy("incident_year", "n_before")
        .agg(
            count_if(col("n_before") > 0).alias("n_tied"), F.sum("n_now").alias("n_now")
        )
    )

    # Rank the distinct counts instead of the cells, so the window stays small however many cells there are.
    year_window = Window.partitionBy("incident_year")
    n_higher_ranked = F.sum("n_tied").over(year_window.orderBy(desc("n_before"))) - col(
        "n_tied"
    )
    ranked_df = count_histogram.withColumns(
        {"n_busier": n_higher_ranked, "n_occupied": F.sum("n_tied").over(year_window)}
    )
    is_top_cell = col("n_busier") * 100 < col("n_occupied") * col("top_percent")
    return (
        ranked_df.withColumn("top_percent", explode(lit(list(top_percents))))
        .groupBy("incident_year", "top_percent")
        .agg(
            F.sum(when(is_top_cell, col("n_tied"))).alias("n_cells"),
            F.sum(when(is_top_cell, col("n_now"))).alias("n_hits"),
            F.sum("n_now").alias("n_points"),
        )
        .filter("n_cells > 0 AND n_points > 0")
        .withColumn("hit_rate", col("n_hits") / col("n_points"))
    )

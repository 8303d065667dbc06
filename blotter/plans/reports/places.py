"""Spatial incident reports: top locations and blocks, a drill-down cube and a density grid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, grouping

from blotter.functions.validity import all_not_null
from blotter.operators.counting import (
    weighted_mode,
    count_by,
    roll_up_counts,
    get_top_n_counts,
)
from blotter.operators.grid import (
    CELL_SIZE_FEET,
    CELL_KEY,
    with_cells,
    with_neighborhood_sum,
)
from blotter.operators.joins import join_null_safe
from blotter.operators.prepare import points, prepared, filter_reportable
from blotter.sources.tables import read_incidents
from blotter.workspace import materialize


def type_location_hour_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents and arrests by offense type, location and hour, including all subtotals.

    The ``all_*`` flags distinguish a rolled-up dimension from a null value in the data.
    """
    grouping_flags = {
        "primary_type": "all_types",
        "location_description": "all_locations",
        "hour": "all_hours",
    }
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    base_counts = (
        prepared(read_incidents(spark, data_dir))
        .groupBy(*grouping_flags)
        .agg(count("*").alias("n_incidents"), count_if("arrest").alias("n_arrests"))
    )
    cube = base_counts.cube(*grouping_flags).agg(
        *(
            (grouping(column) == 1).alias(flag)
            for column, flag in grouping_flags.items()
        ),
        F.sum("n_incidents").alias("n_incidents"),
        F.sum("n_arrests").alias("n_arrests"),
    )
    return cube.select(
        *grouping_flags.values(), *grouping_flags, "n_incidents", "n_arrests"
    )


def top_locations_per_type(
    spark: SparkSession, data_dir: str, *, n: int = 5
) -> DataFrame:
    """Return the ``n`` most frequent location types for each offense type, including ties.

    ``lift`` is the location's share within the offense type divided by its share of all incidents.
    """
    incidents = filter_reportable(read_incidents(spark, data_dir))
    counts = materialize(
        count_by(incidents, "primary_type", "location_description"), "counts"
    )
    overall_share = col("n_incidents") / roll_up_counts(counts).scalar()
    baseline = roll_up_counts(counts, "location_description").select(
        "location_description", overall_share.alias("overall")
    )
    top_locations = join_null_safe(
        get_top_n_counts(counts, ["primary_type"], n),
        baseline,
        ["location_description"],
    )
    return top_locations.withColumn("lift", col("share") / col("overall")).drop(
        "overall"
    )


def top_blocks_per_beat(spark: SparkSession, data_dir: str, *, n: int = 3) -> DataFrame:
    """Return each beat's top ``n`` blocks by count, including ties, with their share and most frequent offense type."""
    incidents = filter_reportable(read_incidents(spark, data_dir)).filter(
        all_not_null(("beat", "block"))
    )
    block_counts = (
        count_by(incidents, "beat", "block", "primary_type")
        .groupBy("beat", "block")
        .agg(
            F.sum("n_incidents").alias("n_incidents"),
            weighted_mode("primary_type").alias("top_type"),
        )
    )
    return get_top_n_counts(block_counts, ["beat"], n).select(
        "beat", "block", "n_incidents", "count_rank", "share", "top_type"
    )


def point_density_grid(
    spark: SparkSession, data_dir: str, *, cell_feet: float = CELL_SIZE_FEET
) -> DataFrame:
    """Bin points into a square grid and return each cell's count, centroid and count including its neighbors."""
    cells = (
        with_cells(points(read_incidents(spark, data_dir)), cell_feet)
        .filter("is_on_grid")
        .groupBy(*CELL_KEY)
        .agg(
            count("*").alias("n_points"),
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
        )
    )
    return with_neighborhood_sum(cells, "n_points", "n_around")

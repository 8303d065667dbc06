"""Preview the count reports from a sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.functions.draws import SEED, is_drawn
from blotter.operators.prepare import prepared
from blotter.plans.reports.overview import REPORTS, compute_report_counts
from blotter.schema import INCIDENT_KEY
from blotter.sources.tables import read_incidents

PREVIEWED_REPORTS = ("type", "location", "hour", "week_day", "month")


def report_from_sample(
    spark: SparkSession, data_dir: str, *, one_in: int = 20, seed: int = SEED
) -> DataFrame:
    """Estimate five count reports by scaling up a deterministic sample of about ``1 / one_in`` of the incidents."""
    sample = read_incidents(spark, data_dir).filter(
        is_drawn(INCIDENT_KEY, 1 / one_in, seed)
    )
    counts = compute_report_counts(
        prepared(sample),
        [report for report in REPORTS if report.name in PREVIEWED_REPORTS],
    )
    estimated_count = (col("n_incidents") * one_in).alias("approx_incidents")
    return counts.select(
        "report", "bucket", col("n_incidents").alias("n_sampled"), estimated_count
    )

"""Incrementally update a stored count report from new and updated incidents, without a full recount."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from blotter.functions.validity import is_reportable
from blotter.operators.counting import count_by, roll_up_counts
from blotter.operators.prepare import with_calendar_columns
from blotter.operators.versions import (
    FEED_VERSION_COLUMNS,
    get_latest_records,
    get_new_or_updated_records,
)
from blotter.schema import INCIDENT_KEY, to_ddl
from blotter.sources.stored_table import StoredTable
from blotter.sources.tables import read_incidents, read_table
from blotter.workspace import materialize, scratch_folder


class IncrementalReport:
    """Counts of the current version of every incident, grouped by ``group_types`` (column name to type).

    ``folder/ledger`` records each incident's current group, if any (``cell``), its previous group (``left``) and
    the ledger version that last changed it (``moved_in``). Version N of ``folder/counts`` is version N - 1 plus
    the changes in version N of the ledger. The ledger is written first, so the counts can be recovered after a
    failure between the two writes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, group_types: Mapping[str, str]
    ):
        self._groups = list(group_types)
        cell_type = f"struct<{to_ddl(group_types)}>"
        entry_ddl = f"incident_id bigint, updated_on timestamp_ntz, delivery_id bigint, cell {cell_type}, left {cell_type}"
        self._ledger = StoredTable(
            spark, f"{folder}/ledger", f"{entry_ddl}, moved_in bigint", INCIDENT_KEY
        )
        self.counts = StoredTable(
            spark,
            f"{folder}/counts",
            f"{to_ddl(group_types)}, n_incidents bigint",
            self._groups,
        )

    def start(self, incidents: DataFrame) -> None:
        """Initialize version 0 of the ledger and counts from ``incidents``, unless they already exist."""
        if not self._ledger.exists():
            entries = self._entries(
                incidents.withColumn("delivery_id", lit(None).cast("bigint"))
            )
            self._ledger.replace(
                entries.withColumns({"left": lit(None), "moved_in": lit(0)})
            )
        if not self.counts.exists():
            self.counts.replace(self._count(self._ledger.read(as_of=0), "cell"))

    def apply(self, messages: DataFrame) -> None:
        """Apply newer incident versions from ``messages``. Stale and duplicate messages are ignored."""
        latest_entries = materialize(
            get_latest_records(
                self._entries(messages), INCIDENT_KEY, FEED_VERSION_COLUMNS
            ),
            "delivered",
        )
        changes = get_new_or_updated_records(
            latest_entries,
            self._ledger.read(keys=latest_entries),
            INCIDENT_KEY,
            FEED_VERSION_COLUMNS,
            carry=["cell"],
        )
        tracking_columns = {
            "left": col("replaced.cell"),
            "moved_in": lit(self._ledger.version() + 1),
        }
        self._ledger.upsert(changes.withColumns(tracking_columns))
        for version in range(self.counts.version() + 1, self._ledger.version() + 1):
            self._add_moves(version)

    def _add_moves(self, version: int) -> None:
        changes = self._ledger.rewritten_in(version).filter(col("moved_in") == version)
        decrements = self._count(changes, "left").withColumn(
            "n_incidents", -col("n_incidents")
        )
        partial_counts = (
            self.counts.read()
            .unionByName(self._count(changes, "cell"))
            .unionByName(decrements)
        )
        self.counts.replace(
            roll_up_counts(partial_counts, *self._groups).filter(
                col("n_incidents") > 0
            ),
            version,
        )

    def _entries(self, records: DataFrame) -> DataFrame:
        group_key = when(is_reportable(), struct(*self._groups))
        return with_calendar_columns(records).select(
            *INCIDENT_KEY, *FEED_VERSION_COLUMNS, group_key.alias("cell")
        )

    def _count(self, entries: DataFrame, group_column: str) -> DataFrame:
        return count_by(
            entries.filter(col(group_column).isNotNull()).select(f"{group_column}.*"),
            *self._groups,
        )


def refresh_report_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the counts by type and hour in ``output/counts`` from the feed.

    Returns the incident table's baseline counts, the current counts and their difference.
    """
    group_types = {"primary_type": "string", "hour": "int"}
    report = IncrementalReport(
        spark, output or scratch_folder(spark, "refresh"), group_types
    )
    report.start(read_incidents(spark, data_dir))
    report.apply(read_table(spark, data_dir, "incident_feed"))

    baseline_counts = report.counts.read(as_of=0).withColumnRenamed(
        "n_incidents", "n_before"
    )
    current_counts = report.counts.read().withColumnRenamed("n_incidents", "n_after")
    return (
        baseline_counts.unionByName(current_counts, allowMissingColumns=True)
        .groupBy(*group_types)
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("n_before", "n_after")
            )
        )
        .withColumn("n_change", col("n_after") - col("n_before"))
    )

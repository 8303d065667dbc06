"""Apply the feed to the stored incident table and to its dictionaries.

Each job updates ``output`` incrementally. Writes are atomic and contain only rows that are new or supersede
the stored ones, so jobs are idempotent: they can be interrupted, rerun or given the same input twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blotter.operators.columns import fill_nulls
from blotter.operators.dictionaries import DICTIONARY_SCHEMA, Dictionaries
from blotter.operators.versions import (
    FEED_VERSION_COLUMNS,
    get_latest_records,
    get_new_or_updated_records,
)
from blotter.schema import INCIDENT_KEY, INCIDENT_TYPES
from blotter.sources.register import VersionSource, Register
from blotter.sources.stored_table import StoredTable
from blotter.sources.tables import read_incidents, read_table
from blotter.workspace import materialize, scratch_folder

DICTIONARY_COLUMNS = ("primary_type", "location_description")


def merge_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into ``output/incidents``, after first loading the incidents in ``data_dir``.

    ``load_export_table`` writes to the same table, so both jobs can share a directory, including ``data_dir``.
    The most recently updated version of an incident is kept, with ties going to the later delivery. ``outcome``
    records whether the feed ``inserted`` a row, ``updated`` it or ``kept`` it unchanged.
    """
    register = Register(spark, output or scratch_folder(spark, "merge"))
    register.start_from(data_dir)
    register.apply(read_table(spark, data_dir, "incident_feed"), VersionSource.FEED)
    return register.read().select(*INCIDENT_TYPES, "delivery_id", "outcome")


def amendment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ``merge_feed``, counting per column the stored values it would fill, set to null or change."""
    updatable_columns = [
        name for name in INCIDENT_TYPES if name not in ("incident_id", "updated_on")
    ]
    existing_df = read_incidents(spark, data_dir).withColumn(
        "delivery_id", lit(None).cast("bigint")
    )
    incoming_df = _get_latest_deliveries(read_table(spark, data_dir, "incident_feed"))
    updates_df = get_new_or_updated_records(
        incoming_df,
        existing_df,
        INCIDENT_KEY,
        FEED_VERSION_COLUMNS,
        carry=updatable_columns,
    ).filter("replaced IS NOT NULL")

    def build_metrics_expr(name: str) -> str:
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS n_amended,
            count_if(replaced.{name} IS NULL AND {name} IS NOT NULL) AS n_filled,
            count_if(replaced.{name} IS NOT NULL AND {name} IS NULL) AS n_cleared,
            count_if(replaced.{name} != {name}) AS n_changed)"""

    return updates_df.selectExpr(
        f"inline(array({', '.join(map(build_metrics_expr, updatable_columns))}))"
    )


def extend_dictionaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign codes to the feed's new types and locations in ``output/dictionaries``, preserving existing codes.

    The first run initializes the dictionaries from the incident table.
    """
    output = output or scratch_folder(spark, "dictionaries")
    schema = f"{DICTIONARY_SCHEMA}, is_new boolean"
    table = StoredTable(
        spark, f"{output}/dictionaries", schema, ["column_name", "category"]
    )
    if not table.exists():
        incidents = fill_nulls(read_incidents(spark, data_dir), DICTIONARY_COLUMNS)
        table.replace(
            Dictionaries.build(incidents, DICTIONARY_COLUMNS).entries.withColumn(
                "is_new", lit(False)
            )
        )

    feed = fill_nulls(read_table(spark, data_dir, "incident_feed"), DICTIONARY_COLUMNS)
    new_entries = Dictionaries(table.read()).additions(feed, DICTIONARY_COLUMNS)
    table.upsert(new_entries.withColumn("is_new", lit(True)))
    return table.read().select("column_name", "category", "code", "is_new")


def _get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest row per incident, materialized so Spark knows its size when choosing a join strategy."""
    return materialize(
        get_latest_records(
            feed.drop("published_at"), INCIDENT_KEY, FEED_VERSION_COLUMNS
        ),
        "delivered",
    )

"""Track every incident version with its validity period (SCD Type 2), so earlier states can be reproduced."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from blotter.operators.joins import lookup_join
from blotter.operators.numbering import with_row_index
from blotter.operators.versions import FEED_VERSION_COLUMNS, get_latest_records
from blotter.schema import INCIDENT_KEY, INCIDENT_TYPES, to_ddl
from blotter.sources.stored_table import StoredTable
from blotter.sources.tables import read_incidents, read_table
from blotter.workspace import materialize, scratch_folder

# An incident with more versions than this is treated as a skewed key and spread over several tasks.
MAX_VERSIONS_PER_TASK = 10_000
_VERSION_TYPES = INCIDENT_TYPES | {"delivery_id": "bigint"}
_SCHEMA = to_ddl(
    _VERSION_TYPES
    | {"version_no": "int", "valid_to": "timestamp_ntz", "is_current": "boolean"}
)
_KEY = [*INCIDENT_KEY, "delivery_id"]
_CONTENT_COLUMNS = [
    name for name in INCIDENT_TYPES if name not in ("incident_id", "updated_on")
]


def incident_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain all versions of each incident in ``output/history``, with version numbers and validity periods.

    Versions are ordered by ``updated_on`` and delivery, with the incident table's row first on a tie. A version
    with the same content as its predecessor is left out of the result. It is still stored, with a null
    ``version_no``, because a late-arriving message may fall between the two. Only incidents with new messages
    are reprocessed.
    """
    path = f"{output or scratch_folder(spark, 'history')}/history"
    history = StoredTable(spark, path, _SCHEMA, _KEY)
    if not history.exists():
        initial_columns = {
            "delivery_id": lit(None),
            "version_no": lit(1),
            "valid_to": lit(None),
            "is_current": lit(True),
        }
        incidents = read_incidents(spark, data_dir)
        history.replace(
            incidents.withColumns(initial_columns), n_rows=incidents.count()
        )

    messages = read_table(spark, data_dir, "incident_feed").select(*_VERSION_TYPES)
    deliveries = materialize(
        get_latest_records(messages, ["delivery_id"], ["updated_on"]), "delivered"
    )
    row_locations = history.locate(deliveries.select(*INCIDENT_KEY).distinct())
    existing_keys = materialize(
        row_locations.rows.select(_KEY).join(deliveries, _KEY, "left_semi"),
        "known-versions",
    )
    new_versions = (
        deliveries
        if existing_keys.isEmpty()
        else materialize(
            deliveries.join(existing_keys, _KEY, "left_anti"), "new-versions"
        )
    )
    if not new_versions.isEmpty():
        affected_locations = (
            row_locations
            if new_versions is deliveries
            else row_locations.of(new_versions.select(*INCIDENT_KEY).distinct())
        )
        existing_versions = materialize(
            history.read(keys=affected_locations).select(*_VERSION_TYPES),
            "earlier-versions",
        )
        history.upsert(
            _with_validity_periods(existing_versions.unionByName(new_versions)),
            among=row_locations,
        )

    period_columns = (
        "version_no",
        "delivery_id",
        col("updated_on").alias("valid_from"),
        "valid_to",
        "is_current",
    )
    output_columns = ("date_text", "primary_type", "location_description", "arrest")
    return (
        history.read()
        .filter("version_no IS NOT NULL")
        .select("incident_id", *period_columns, *output_columns)
    )


def _with_validity_periods(versions: DataFrame) -> DataFrame:
    """Add ``version_no``, ``valid_to`` and ``is_current``, which are null for a duplicate of the previous version."""
    version_counts = versions.groupBy(*INCIDENT_KEY).agg(count("*").alias("n_versions"))
    skewed_keys = materialize(
        version_counts.filter(col("n_versions") > MAX_VERSIONS_PER_TASK),
        "crowded-incidents",
    )
    joined_df = lookup_join(versions, skewed_keys, INCIDENT_KEY)
    regular_df, skewed_df = (
        joined_df.filter(f"n_versions IS {null_check}").drop("n_versions")
        for null_check in ("NULL", "NOT NULL")
    )
    return _compute_periods_by_window(regular_df).unionByName(
        _compute_periods_by_row_index(skewed_df).drop("place")
    )


def _compute_periods_by_window(versions: DataFrame) -> DataFrame:
    """Compute validity periods with window functions. A single shuffle puts each incident's versions in one task."""
    content = struct(*_CONTENT_COLUMNS)
    version_window = Window.partitionBy(*INCIDENT_KEY).orderBy(*FEED_VERSION_COLUMNS)
    flagged_df = versions.withColumn(
        "is_change", ~equal_null(content, lag(content).over(version_window))
    )
    change_window = Window.partitionBy(*INCIDENT_KEY, "is_change").orderBy(
        *FEED_VERSION_COLUMNS
    )
    period_exprs = {
        "version_no": row_number().over(change_window),
        "valid_to": lead("updated_on").over(change_window),
        "is_current": lead("is_change").over(change_window).isNull(),
    }
    period_columns = (
        when(col("is_change"), value).alias(name)
        for name, value in period_exprs.items()
    )
    return flagged_df.select(*versions.columns, *period_columns)


def _compute_periods_by_row_index(versions: DataFrame) -> DataFrame:
    """Compute validity periods with self-joins on row index, since a window would put a skewed key in one task."""
    indexed_df = with_row_index(
        versions, FEED_VERSION_COLUMNS, "place", within=INCIDENT_KEY
    )
    previous_df = indexed_df.select(
        "incident_id",
        expr("place + 1 AS place"),
        struct(*_CONTENT_COLUMNS).alias("previous"),
    )
    joined_df = indexed_df.join(previous_df, ["incident_id", "place"], "left")
    changes = joined_df.filter(~equal_null(struct(*_CONTENT_COLUMNS), "previous"))
    changes = materialize(
        changes.select("incident_id", "place", "updated_on"), "changes"
    )

    ranked_changes = with_row_index(changes, ["place"], "rank", within=INCIDENT_KEY)
    next_changes = ranked_changes.selectExpr(
        "incident_id",
        "rank - 1 AS rank",
        "updated_on AS valid_to",
        "true AS is_replaced",
    )
    periods = ranked_changes.join(
        next_changes, ["incident_id", "rank"], "left"
    ).selectExpr(
        "incident_id",
        "place",
        "int(rank + 1) AS version_no",
        "valid_to",
        "is_replaced IS NULL AS is_current",
    )
    return indexed_df.join(periods, ["incident_id", "place"], "left")

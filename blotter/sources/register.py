"""The persisted incident table, kept up to date by upserts from exports and the feed."""

from enum import IntEnum
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, year

from blotter import files
from blotter.operators.prepare import with_timestamp
from blotter.operators.versions import get_latest_records, get_new_or_updated_records
from blotter.schema import INCIDENT_KEY, INCIDENT_TYPES, to_ddl
from blotter.sources.stored_table import StoredTable
from blotter.sources.tables import has_table, read_incidents, read_table
from blotter.workspace import materialize


class VersionSource(IntEnum):
    """The source of a record version. When ``updated_on`` is tied, the higher value takes precedence."""

    TABLE = 0
    EXPORT = 1
    FEED = 2


# Landed export files are identified by number, and raw files by name.
_EXPORT_POSITION_TYPES = {
    "file_no": "bigint",
    "file_name": "string",
    "line_no": "bigint",
}
_PROVENANCE_TYPES = {"origin": "int", "delivery_id": "bigint", **_EXPORT_POSITION_TYPES}
_VERSION_COLUMNS = ("updated_on", *_PROVENANCE_TYPES)
_SCHEMA = to_ddl(
    INCIDENT_TYPES | _PROVENANCE_TYPES | {"outcome": "string", "incident_year": "int"}
)


def get_file_id_column(df: DataFrame) -> str:
    """Return the name of the register column that stores the ``file_id`` of ``df``, based on its data type."""
    return "file_name" if dict(df.dtypes)["file_id"] == "string" else "file_no"


class Register:
    """The latest version of every incident, stored as full records in ``folder/incidents`` and partitioned by year.

    Versions share one ordering across all sources, so upserts are idempotent and sources can be applied in any
    order. ``outcome`` records whether the feed ``inserted`` a row, ``updated`` a row from another source, or
    ``kept`` that row unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._table = StoredTable(
            spark, f"{folder}/incidents", _SCHEMA, INCIDENT_KEY, ["incident_year"]
        )

    def read(self) -> DataFrame:
        """Read the current version of each incident with its provenance columns."""
        return self._table.read()

    def start_from(self, data_dir: str) -> None:
        """Seed the register from its folder's ``incidents.parquet`` and the incidents in ``data_dir``, once each."""
        register_uri, data_uri = (
            files.get_qualified_uri(self._spark, folder)
            for folder in (self._folder, data_dir)
        )
        if has_table(self._spark, self._folder, "incidents"):
            self._apply_once(
                register_uri, read_table(self._spark, self._folder, "incidents")
            )
        if data_uri != register_uri and files.glob_paths(
            self._spark, f"{data_dir}/incidents{{,.parquet}}"
        ):
            self._apply_once(data_uri, read_incidents(self._spark, data_dir))

    def apply(self, records: DataFrame, origin: VersionSource) -> None:
        """Upsert the ``records`` that are new or supersede the stored version of their incident."""
        if origin is VersionSource.EXPORT:
            records = records.withColumnRenamed("file_id", get_file_id_column(records))
        null_columns = {
            name: lit(None).cast(data_type)
            for name, data_type in _PROVENANCE_TYPES.items()
            if name not in records.columns
        }
        versions = records.withColumns(
            null_columns | {"origin": lit(origin.value)}
        ).select(*INCIDENT_TYPES, *_PROVENANCE_TYPES)
        if origin is VersionSource.TABLE:
            incoming = _with_year(versions)
        else:
            incoming = versions = materialize(
                _with_year(
                    get_latest_records(versions, INCIDENT_KEY, _VERSION_COLUMNS)
                ),
                "versions",
            )
        if not self._table.exists():
            self._table.replace(
                _with_outcome(incoming, origin, lit(False)), n_rows=versions.count()
            )
            return

        key_locations = self._table.locate(versions)
        changes = get_new_or_updated_records(
            incoming,
            self._table.read(keys=key_locations),
            INCIDENT_KEY,
            _VERSION_COLUMNS,
            carry=["outcome"],
        )
        changes = _with_outcome(changes, origin, col("replaced.outcome") != "inserted")
        # If no stored rows match, all versions are inserts and no join runs, so they need not be materialized again.
        self._table.upsert(
            changes,
            among=key_locations,
            n_rows=key_locations.n_keys if key_locations.rows.isEmpty() else None,
        )

    def _apply_once(self, folder_uri: str, incidents: DataFrame) -> None:
        marker_path = (
            f"{self._table.path}/started_from/{sha256(folder_uri.encode()).hexdigest()}"
        )
        if not files.exists(self._spark, marker_path):
            self.apply(incidents, VersionSource.TABLE)
            files.write_text_atomic(self._spark, marker_path, folder_uri)


def _with_year(versions: DataFrame) -> DataFrame:
    return (
        with_timestamp(versions)
        .withColumn("incident_year", year("date_time"))
        .drop("date_time")
    )


def _with_outcome(df: DataFrame, origin: VersionSource, is_update: Column) -> DataFrame:
    outcome = (
        when(is_update, "updated").otherwise("inserted")
        if origin is VersionSource.FEED
        else lit("kept")
    )
    return df.withColumn("outcome", outcome)

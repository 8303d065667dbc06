"""Input table schemas and the mapping from column names to CSV export headers."""

from collections.abc import Mapping

# Name, type and CSV header of each column of an incident record.
_RECORD_FIELDS = (
    ("incident_id", "bigint", "ID"),
    ("case_number", "string", "Case Number"),
    ("date_text", "string", "Date"),
    ("block", "string", "Block"),
    ("iucr", "string", "IUCR"),
    ("primary_type", "string", "Primary Type"),
    ("description", "string", "Description"),
    ("location_description", "string", "Location Description"),
    ("arrest", "boolean", "Arrest"),
    ("domestic", "boolean", "Domestic"),
    ("beat", "int", "Beat"),
    ("district", "int", "District"),
    ("ward", "int", "Ward"),
    ("community_area", "int", "Community Area"),
    ("fbi_code", "string", "FBI Code"),
    ("x_coordinate", "double", "X Coordinate"),
    ("y_coordinate", "double", "Y Coordinate"),
    ("latitude", "double", "Latitude"),
    ("longitude", "double", "Longitude"),
    ("updated_on", "timestamp_ntz", "Updated On"),
)

INCIDENT_TYPES = {name: data_type for name, data_type, _ in _RECORD_FIELDS}
CSV_HEADERS = {name: header for name, _, header in _RECORD_FIELDS}

TABLE_TYPES = {
    "incidents": INCIDENT_TYPES,
    "incident_feed": {
        "delivery_id": "bigint",
        "published_at": "timestamp_ntz",
        **INCIDENT_TYPES,
    },
    "export_lines": {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    "offense_codes": dict.fromkeys(
        ("iucr", "primary_type", "description", "fbi_code"), "string"
    ),
}

INCIDENT_KEY = ("incident_id",)
LINE_KEY = ("file_id", "line_no")

POSITION_COLUMNS = ("x_coordinate", "y_coordinate", "latitude", "longitude")
CIRCUMSTANCE_COLUMNS = (
    "location_description",
    "arrest",
    "domestic",
    "beat",
    "district",
    "ward",
    "community_area",
    "fbi_code",
)
# All columns used by reports and models.
ANALYSIS_COLUMNS = (
    "date_text",
    "iucr",
    "primary_type",
    *CIRCUMSTANCE_COLUMNS,
    *POSITION_COLUMNS,
)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def normalize_name(header: str) -> str:
    """Lowercase a CSV header and replace its spaces with underscores."""
    return header.lower().replace(" ", "_")


def get_export_column_name(column: str) -> str:
    """Return the normalized CSV export header for ``column``."""
    return normalize_name(CSV_HEADERS.get(column, column))

"""Jobs that write CSV: a sampled export, a numerically encoded export, and the incident table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode, struct

from blotter.functions.calendar import epoch_seconds
from blotter.functions.csv_fields import unquote_field, normalize_header
from blotter.functions.draws import SEED
from blotter.operators.columns import fill_nulls, cast_booleans_to_double
from blotter.operators.dictionaries import Dictionaries
from blotter.operators.numbering import with_row_index
from blotter.operators.prepare import with_timestamp
from blotter.operators.sampling import exact_sample, is_sample_candidate
from blotter.schema import CSV_HEADERS, INCIDENT_TYPES, LINE_KEY, POSITION_COLUMNS
from blotter.sources.csv_files import read_csv, write_csv
from blotter.sources.export import (
    Export,
    with_record_index,
    open_export,
    get_rejected_lines,
)
from blotter.sources.tables import read_incidents, write_table
from blotter.workspace import cached, run_concurrently, scratch_folder

SAMPLE_SIZE = 300_000
# Spark's CSV reader rejects wider files.
MAX_CSV_COLUMNS = 20_000

_CODE_COLUMNS = {"primary_type": "type_code", "location_description": "location_code"}
_NUMERIC_COLUMNS = ("arrest", "domestic", "beat", "district", "ward", *POSITION_COLUMNS)


def sample_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    n: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Write a uniform sample of ``n`` records, or all if there are fewer, as CSV to ``output/sample``.

    The sample has a leading ``row_index`` followed by every named column across the source files, with
    raw values preserved. Return the sampled records and their source line keys.
    """
    output = output or scratch_folder(spark, "sample")
    export = open_export(spark, source)
    steps = [
        partial(_quarantine_and_count_records, quarantine=f"{output}/rejects"),
        _get_header_mapping,
    ]
    n_records, header_mapping = run_concurrently(
        spark, lambda step: step(export), steps
    )

    result_columns = ("incident_id", "date_text", "primary_type")
    # Column names come from the input data, so escape them as hex literals in the SQL.
    name_literals = ", ".join(
        f"string(X'{name.encode().hex()}')" for name in header_mapping
    )
    positions_sql = f"transform(array({name_literals}), name -> int(array_position(names, string(name))) - 1)"
    values_sql = f"transform(positions, at -> {unquote_field('get(fields, at)')})"
    # Prefilter by key so that only candidate lines are reparsed. Only the sampled lines are materialized.
    records = export.body(
        result_columns,
        only=is_sample_candidate(LINE_KEY, n, n_records, seed),
        positions=positions_sql,
    )
    with cached(
        records.filter("reason IS NULL").selectExpr(
            *LINE_KEY, *result_columns, f"{values_sql} AS texts"
        )
    ) as candidates:
        sample = with_row_index(exact_sample(candidates, LINE_KEY, n, seed), LINE_KEY)

    source_columns = [
        expr(f"nullif(texts[{index}], '')").alias(header)
        for index, header in enumerate(header_mapping.values())
    ]
    write_csv(sample.select("row_index", *source_columns), f"{output}/sample")
    return sample.drop("texts")


def _quarantine_and_count_records(export: Export, quarantine: str) -> int:
    """Write rejected lines to ``quarantine`` and count the valid records without materializing them."""
    return (
        export.n_body_lines()
        - write_table(get_rejected_lines(export.body()), quarantine).count()
    )


def _get_header_mapping(export: Export) -> dict[str, str]:
    """Map each normalized column name in the export to its first raw header, in order of first occurrence."""
    first_occurrences = (
        export.headers.select(
            "file_id", posexplode("titles").alias("position", "title")
        )
        .filter(col("title") != "")
        .groupBy(expr(normalize_header("title")).alias("name"))
        .agg(F.min(struct("file_id", "position", "title")).alias("first_use"))
        .orderBy("first_use")
        .take(MAX_CSV_COLUMNS + 1)
    )
    if len(first_occurrences) > MAX_CSV_COLUMNS:
        raise ValueError(
            f"The export's headers name more than {MAX_CSV_COLUMNS} columns."
        )
    header_mapping = {row.name: row.first_use.title for row in first_occurrences}
    # If the source is itself a sample, rename its row_index column to avoid a collision.
    unique_name = "row_index"
    while unique_name in header_mapping:
        unique_name = f"source_{unique_name}"
        header_mapping["row_index"] = unique_name
    return header_mapping


def clean_export(
    spark: SparkSession, source: str, output: str | None = None, *, zone: str = "UTC"
) -> DataFrame:
    """Write 13 numerically encoded columns of every record, with a leading ``row_index``, to ``output/clean``.

    Dates become Unix seconds and booleans become 1.0 or 0.0. Type and location are dictionary-encoded, with
    the dictionaries saved to ``output/dictionaries``. Nulls are filled with 0, except for unparseable dates.
    """
    output = output or scratch_folder(spark, "clean")
    fill_columns = ("iucr", *_CODE_COLUMNS, *_NUMERIC_COLUMNS)
    export = open_export(spark, source, skip_spaces=True)
    records = fill_nulls(
        export.ingest(
            ["date_text", *fill_columns], f"{output}/rejects", to_number=True
        ),
        fill_columns,
    )

    dictionaries = Dictionaries.build(records, list(_CODE_COLUMNS))
    dictionaries.save(f"{output}/dictionaries")
    records = with_record_index(records)
    for column, code_column in _CODE_COLUMNS.items():
        records = dictionaries.encode(records, column, code_column)

    unix_seconds = epoch_seconds(col("date_time"), zone).alias("epoch_seconds")
    clean_df = cast_booleans_to_double(
        with_timestamp(records).select(
            "row_index",
            unix_seconds,
            "iucr",
            *_CODE_COLUMNS.values(),
            *_NUMERIC_COLUMNS,
        )
    )
    write_csv(clean_df, f"{output}/clean")
    return clean_df


def write_incidents_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the incident table as CSV to ``output/incidents_csv``, then read it back and return it.

    The round trip is lossless except that empty strings and nulls become indistinguishable.
    """
    path = f"{output or scratch_folder(spark, 'publish')}/incidents_csv"
    write_csv(read_incidents(spark, data_dir).withColumnsRenamed(CSV_HEADERS), path)
    return read_csv(spark, path, INCIDENT_TYPES)

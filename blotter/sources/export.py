"""Parse CSV files with differing headers into typed records and rejected lines.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. Exports need
per-file headers and strict quote validation, so they are parsed here. Each file's first line is its header,
and every subsequent line is a record unless ``_REJECT_REASON_EXPR`` returns a reason to reject it.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from blotter.functions import csv_fields
from blotter.operators.columns import evaluate_once, with_expressions
from blotter.operators.joins import lookup_join, estimate_table_bytes
from blotter.operators.numbering import with_row_index_by_bucket, with_row_index_by_run
from blotter.schema import INCIDENT_TYPES, LINE_KEY, get_export_column_name
from blotter.sources.export_lines import (
    MAX_LOCAL_FILES,
    Lines,
    drop_split_start_if_shuffled,
    read_lines,
)
from blotter.sources.tables import write_table
from blotter.workspace import materialize, pin

REJECT_COLUMNS = (*LINE_KEY, "reason", "line_text")

# Matches the next field and its trailing comma: either fully quoted with inner quotes doubled, or without quotes.
_NEXT_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
_REJECT_REASON_EXPR = f"""
    CASE WHEN n_fields IS NULL THEN 'bad_header'
         WHEN {csv_fields.is_blank("line_text")} THEN 'blank'
         WHEN line_text = header_text THEN 'repeated_header'
         WHEN fields IS NULL THEN 'bad_quotes'
         WHEN size(fields) != n_fields THEN 'field_count'
    END"""
_HEADER_HASH_EXPR = "xxhash64(header_text)"
_LINES_PER_BUCKET = 2**20


class Export:
    """The lines of a CSV export, together with the header of each file.

    ``headers`` has one row per ``file_id``, with the original column names in ``titles`` and the normalized ones
    in ``names``; both are null if the header is blank or has malformed quoting. Each line is joined to its file's
    header hash and then to the few distinct header layouts, so every file split can be parsed independently.

    With ``skip_spaces``, leading spaces are stripped from unquoted fields.
    """

    def __init__(self, lines: Lines, *, skip_spaces: bool = False):
        self._n_lines = lines.n_lines
        self._skip_spaces = skip_spaces
        self._first_lines = pin(
            lines.first_lines.toDF("file_id", "header_line_no", "header_text"),
            MAX_LOCAL_FILES,
        )
        self._files = self._first_lines.table.selectExpr(
            "file_id", "header_line_no", f"{_HEADER_HASH_EXPR} AS layout"
        )
        self._layouts = self._first_lines.table.select("header_text").distinct()
        self._files_bytes = self._first_lines.n_bytes or estimate_table_bytes(
            self._files
        )
        self._layouts_bytes = self._first_lines.n_bytes or estimate_table_bytes(
            self._layouts
        )
        self._lines = drop_split_start_if_shuffled(
            lines.table, max(self._files_bytes, self._layouts_bytes)
        )

    @cached_property
    def headers(self) -> DataFrame:
        """Each file's ``header_text``, ``titles`` and ``names``."""
        return self._with_titles(self._first_lines.table)

    def n_body_lines(self) -> int:
        """Return the number of lines, excluding each file's header line."""
        return self._n_lines - self._first_lines.count()

    def body(
        self,
        columns: Sequence[str] = (),
        *,
        only: Column | None = None,
        **layout_exprs: str,
    ) -> DataFrame:
        """Return data lines with either a reject ``reason`` or their ``fields``, typed ``columns`` and ``raw`` values.

        Columns are resolved by name, using the first match, and are null if missing, empty or unparseable.
        ``only`` filters lines before parsing. ``layout_exprs`` adds SQL expressions over ``titles`` and
        ``names``, which are evaluated once per distinct header.
        """
        positions = {
            f"_at_{name}": f"int(array_position(names, '{get_export_column_name(name)}')) - 1"
            for name in columns
        }
        layouts = self._with_titles(self._layouts)
        layouts = with_expressions(
            layouts,
            layout=_HEADER_HASH_EXPR,
            n_fields="array_size(titles)",
            **positions,
            **layout_exprs,
        )

        lines = self._lines if only is None else self._lines.filter(only)
        lines = lookup_join(lines, self._files, ["file_id"], n_bytes=self._files_bytes)
        lines = lookup_join(
            lines,
            layouts.drop("titles", "names"),
            ["layout"],
            n_bytes=self._layouts_bytes,
        )
        validated = with_expressions(
            split_fields(lines.filter("line_no > header_line_no"), "line_text"),
            reason=_REJECT_REASON_EXPR,
        )
        validated = validated.withColumn(
            "fields", expr("IF(reason IS NULL, fields, NULL)")
        )

        text_exprs = {
            f"_text_{name}": self._text(f"get(fields, _at_{name})") for name in columns
        }
        value_exprs = {
            name: csv_fields.parse_value(f"_text_{name}", INCIDENT_TYPES[name])
            for name in columns
        }
        typed = evaluate_once(evaluate_once(validated, **text_exprs), **value_exprs)
        raw_expr = (
            f"struct({', '.join(f'_text_{name} AS {name}' for name in columns)}) AS raw"
        )
        return typed.selectExpr(
            *self._lines.columns, "reason", "fields", raw_expr, *columns, *layout_exprs
        )

    def parse(
        self, columns: Sequence[str], *, required: str | None = None
    ) -> DataFrame:
        """Return ``body`` pruned for storage: no ``fields`` or ``raw``, and ``line_text`` only for rejected lines.

        Records with a null in the ``required`` column are also rejected, with reason ``missing_<column>``.
        """
        reason = (
            f"coalesce(reason, IF({required} IS NULL, 'missing_{required}', NULL))"
            if required
            else "reason"
        )
        metadata_columns = self._lines.drop("line_text").columns
        return self.body(columns).selectExpr(
            *metadata_columns,
            f"{reason} AS reason",
            f"IF({reason} IS NULL, NULL, line_text) AS line_text",
            *columns,
        )

    def ingest(
        self, columns: Sequence[str], quarantine: str, *, to_number: bool = False
    ) -> DataFrame:
        """Parse every line once, write rejected lines to ``quarantine`` and return the valid records.

        With ``to_number``, the records include the extra columns required by ``with_record_index``.
        """
        parsed = self.parse(columns)
        if to_number and "split_start" in parsed.columns:
            # The ID increments only when evaluated, so valid records within a split get consecutive positions.
            parsed = parsed.withColumn(
                "_position",
                expr("IF(reason IS NULL, monotonically_increasing_id(), NULL)"),
            )
        parsed = materialize(
            parsed if to_number else parsed.drop("split_start"), "parsed"
        )
        write_table(get_rejected_lines(parsed), quarantine)
        return get_valid_records(parsed)

    def _text(self, field_expr: str) -> str:
        return csv_fields.unquote_field(field_expr, self._skip_spaces)

    def _with_titles(self, headers: DataFrame) -> DataFrame:
        titles_expr = f"transform(fields, field -> {self._text('field')})"
        parsed_headers = split_fields(headers, "header_text").selectExpr(
            *headers.columns,
            f"IF({csv_fields.is_blank('header_text')}, NULL, {titles_expr}) AS titles",
        )
        return with_expressions(
            parsed_headers,
            names=f"transform(titles, title -> {csv_fields.normalize_header('title')})",
        )


def with_record_index(records: DataFrame) -> DataFrame:
    """Prepend a zero-based ``row_index`` to ingested records, in file and line order, without a global sort.

    Records from raw files are already ordered within each split. Landed records are sorted within line number buckets.
    """
    if "_position" in records.columns:
        return with_row_index_by_run(records, ["file_id", "split_start"]).drop(
            "split_start"
        )
    bucketed = records.withColumn("_bucket", expr(f"line_no div {_LINES_PER_BUCKET}"))
    return with_row_index_by_bucket(bucketed, ["file_id", "_bucket"], "line_no").drop(
        "_bucket"
    )


def split_fields(lines: DataFrame, text_column: str) -> DataFrame:
    """Split ``text_column`` into a ``fields`` array, preserving quotes; the array is null if quoting is malformed."""
    # Use a plain split up to the first quote, which is several times faster than the field regex.
    split_at_quote = evaluate_once(
        lines, _halves=f"""split(concat({text_column}, ','), '"', 2)"""
    )
    tokenized = evaluate_once(
        split_at_quote,
        _head="split(_halves[0], ',')",
        _tail=f"""coalesce(regexp_extract_all(concat('"', get(_halves, 1)), r'{_NEXT_FIELD_PATTERN}'), array())""",
    )
    combined = evaluate_once(
        tokenized, _found="concat(slice(_head, 1, size(_head) - 1), _tail)"
    )
    validated = evaluate_once(
        combined, fields=f"IF(concat_ws(',', _found) = {text_column}, _found, NULL)"
    )
    return validated.drop("_halves", "_head", "_tail", "_found")


def open_export(
    spark: SparkSession, source: str, *, skip_spaces: bool = False
) -> Export:
    """Open the export at ``source``: a CSV file, directory or glob pattern, or a data directory with landed lines."""
    return Export(read_lines(spark, source), skip_spaces=skip_spaces)


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the parsed records that have no reject reason."""
    return parsed.filter("reason IS NULL").drop("reason", "line_text")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their file ID, line number and reject reason."""
    return parsed.filter("reason IS NOT NULL").select(*REJECT_COLUMNS)

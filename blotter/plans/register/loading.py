"""Load overlapping CSV exports into the stored incident table in resumable steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from blotter import files
from blotter.operators.prepare import prepared, with_timestamp
from blotter.operators.versions import get_latest_records
from blotter.plans.reports.overview import write_reports
from blotter.schema import INCIDENT_TYPES, LINE_KEY
from blotter.sources.export import Export, get_valid_records, get_rejected_lines
from blotter.sources.export_lines import list_files, read_lines
from blotter.sources.register import VersionSource, Register, get_file_id_column
from blotter.sources.stored_table import StoredTable
from blotter.sources.tables import read_table
from blotter.workspace import materialize, scratch_folder, scratch_scope

FILES_PER_STEP = 10_000
_QUARANTINE_SCHEMA = "file_id string, line_no bigint, reason string, line_text string"


def load_export_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_step: int = FILES_PER_STEP,
) -> DataFrame:
    """Load an export into ``output/incidents``, partitioned by year, with one current row per incident.

    Records are deduplicated by id, keeping the latest update and breaking ties by the later file and line,
    so load order does not matter. Malformed lines and records without an id accumulate in
    ``output/quarantine``. Files are parsed in steps checkpointed in ``output/steps``, and later runs skip
    them unless they have changed. Deduplication runs across all steps together.
    """
    output = output or scratch_folder(spark, "load")
    register = Register(spark, output)
    register.start_from(output)
    file_id = col(
        _load_new_files(spark, source, output, register, files_per_step)
    ).alias("file_id")
    output_columns = (
        "line_no",
        "date_time",
        "incident_year",
        "primary_type",
        "location_description",
        "arrest",
    )
    return with_timestamp(register.read()).select(
        "incident_id", file_id, *output_columns
    )


def load_merge_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    exports: str | None = None,
    files_per_step: int = FILES_PER_STEP,
) -> DataFrame:
    """Merge the incident table, the exports and the feed into ``output/incidents``, then write the reports.

    ``exports`` is a source of CSV files and defaults to the raw lines landed in ``data_dir``. On equal update times
    the order of precedence is feed, export, incident table. The eight standard reports go to ``output/reports``, and
    each count includes how many of its incidents have their current version from an export and from the feed.
    """
    output = output or scratch_folder(spark, "register")
    register = Register(spark, output)
    register.start_from(data_dir)
    _load_new_files(spark, exports or data_dir, output, register, files_per_step)
    register.apply(read_table(spark, data_dir, "incident_feed"), VersionSource.FEED)
    return write_reports(
        prepared(register.read().drop("incident_year")),
        f"{output}/reports",
        n_from_export=count_if(col("origin") == VersionSource.EXPORT.value),
        n_from_feed=count_if(col("origin") == VersionSource.FEED.value),
    )


def _load_new_files(
    spark: SparkSession,
    source: str,
    output: str,
    register: Register,
    files_per_step: int,
) -> str:
    """Stage new files, apply all pending steps, and return the name of the register's id column for these files.

    Each step writes its parsed ``rows``, then its ``files`` manifest, and finally an ``applied`` marker.
    """
    source_files = list_files(spark, source)
    steps_dir = f"{output}/steps/by_{get_file_id_column(source_files)}"
    if staged_steps := _list_steps(spark, steps_dir, "files/_SUCCESS"):
        staged_files = spark.read.parquet(
            *(f"{step_dir}/files" for step_dir in staged_steps)
        )
        source_files = source_files.join(
            staged_files, ["file_id", "checksum"], "left_anti"
        )

    remaining_files = materialize(source_files, "files")
    staging_dirs = []
    while not remaining_files.isEmpty():
        step_dir, step_files = files.ManagedDirectory(
            spark, steps_dir, "step"
        ).path, remaining_files.orderBy("file_id").limit(files_per_step)
        staging_dirs.append(files.ManagedDirectory(spark, step_dir, "rows"))
        with scratch_scope():
            parsed_df = Export(read_lines(spark, source, step_files)).parse(
                list(INCIDENT_TYPES), required="incident_id"
            )
            parsed_df.write.parquet(staging_dirs[-1].path, mode="append")
        step_files.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(f"{step_dir}/files")
        remaining_files = remaining_files.filter(
            col("file_id") > step_files.agg(F.max("file_id")).first()[0]
        )

    if pending_steps := _list_steps(spark, steps_dir, "files/_SUCCESS") - _list_steps(
        spark, steps_dir, "applied"
    ):
        parsed_df = spark.read.parquet(
            *(f"{step_dir}/rows-*" for step_dir in pending_steps)
        )
        rejected_df = get_latest_records(
            get_rejected_lines(parsed_df), LINE_KEY, ["line_text"]
        ).withColumn("file_id", expr("string(file_id)"))
        with scratch_scope():
            StoredTable(
                spark, f"{output}/quarantine", _QUARANTINE_SCHEMA, LINE_KEY
            ).upsert(rejected_df)
            register.apply(get_valid_records(parsed_df), VersionSource.EXPORT)
        for step_dir in pending_steps:
            files.write_text_atomic(spark, f"{step_dir}/applied", "")
    for staging_dir in staging_dirs:
        staging_dir.remove()
    return get_file_id_column(source_files)


def _list_steps(spark: SparkSession, steps_dir: str, marker: str) -> set[str]:
    return {
        path.removesuffix(f"/{marker}")
        for path in files.glob_paths(spark, f"{steps_dir}/*/{marker}")
    }

"""Filter, encode, sample and split the incident table for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blotter.functions.calendar import CALENDAR_FEATURES, epoch_seconds
from blotter.functions.draws import SEED, TEST_FRACTION
from blotter.functions.validity import all_not_null
from blotter.operators.columns import fill_nulls
from blotter.operators.counting import weighted_mode, count_by
from blotter.operators.dictionaries import Dictionaries
from blotter.operators.joins import lookup_join
from blotter.operators.numbering import with_row_index
from blotter.operators.prepare import prepared, with_timestamp
from blotter.operators.sampling import exact_sample, with_train_test_split
from blotter.schema import INCIDENT_KEY
from blotter.sources.tables import read_incidents
from blotter.workspace import materialize, scratch_folder

CITY_TIME_ZONE = "America/Denver"
AREA_COLUMNS = ("district", "ward", "community_area")

_CODE_COLUMNS = {
    "primary_type": "type_code",
    "location_description": "location_code",
    "block": "block_code",
}


def prepare_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents with a valid location, adding the calendar columns that reports and models use."""
    source_columns = (
        "incident_id",
        "primary_type",
        "location_description",
        "arrest",
        "domestic",
    )
    derived_columns = ("date_time", "year_start", "year_label", *CALENDAR_FEATURES)
    return prepared(read_incidents(spark, data_dir)).select(
        *source_columns, *derived_columns
    )


def epoch_seconds_in_zone(
    spark: SparkSession, data_dir: str, *, zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """Return each incident's local timestamp and its Unix epoch seconds when interpreted in ``zone``."""
    seconds = epoch_seconds(col("date_time"), zone).alias("epoch_seconds")
    return with_timestamp(read_incidents(spark, data_dir)).select(
        "incident_id", "date_time", seconds
    )


def suggest_missing_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an imputed value for each missing district, ward and community area from incidents on the same block.

    Classifiers drop incidents with nulls in these columns, which biases the early years. The suggestion is the
    block's mode, with ties going to the lowest value. ``agreement`` is its share of the block's non-null values.
    """
    areas = read_incidents(spark, data_dir).unpivot(
        ["incident_id", "block"], AREA_COLUMNS, "column_name", "area"
    )
    join_keys = ["column_name", "block"]
    area_counts = count_by(
        areas.filter(all_not_null(("block", "area"))), *join_keys, "area"
    )
    suggestions = area_counts.groupBy(*join_keys).agg(
        weighted_mode("area").alias("suggested"),
        (F.max("n_incidents") / F.sum("n_incidents")).alias("agreement"),
    )
    imputed_df = lookup_join(
        areas.filter("area IS NULL"), materialize(suggestions, "suggestions"), join_keys
    )
    return imputed_df.select("incident_id", *join_keys, "suggested", "agreement")


def dictionary_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode type, location and block as dense codes, and save their dictionaries to ``output/dictionaries``.

    The result contains both the codes and the values decoded from the saved dictionaries.
    """
    path = f"{output or scratch_folder(spark, 'encode')}/dictionaries"
    df = fill_nulls(
        read_incidents(spark, data_dir).select("incident_id", *_CODE_COLUMNS),
        list(_CODE_COLUMNS),
    )
    Dictionaries.build(df, list(_CODE_COLUMNS)).save(path)

    dictionaries = Dictionaries.load(spark, path)
    for column, code_column in _CODE_COLUMNS.items():
        df = dictionaries.decode(
            dictionaries.encode(df, column, code_column).drop(column),
            column,
            code_column,
            column,
        )
    return df.select("incident_id", *_CODE_COLUMNS.values(), *_CODE_COLUMNS)


def sample_exact(
    spark: SparkSession, data_dir: str, *, one_in: int = 20, seed: int = SEED
) -> DataFrame:
    """Take a deterministic uniform sample of exactly one in ``one_in`` incidents (rounded up), indexed in id order."""
    incidents = read_incidents(spark, data_dir).select(
        "incident_id", "date_text", "primary_type", "beat"
    )
    sample_size = (incidents.count() + one_in - 1) // one_in
    sample_df = with_row_index(
        exact_sample(incidents, INCIDENT_KEY, sample_size, seed), INCIDENT_KEY
    )
    return sample_df.select(
        "incident_id", "row_index", "date_text", "primary_type", "beat"
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Flag about ``test_share`` of the incidents as test rows. Assignments stay stable as the table grows."""
    incidents = read_incidents(spark, data_dir).select("incident_id", "primary_type")
    return with_train_test_split(incidents, INCIDENT_KEY, test_share, seed)

"""Feature encoding: replace each feature value and the label with its frequency rank.

Rank 0 is a column's most frequent value. Ties are broken lexicographically, so ``10`` sorts before ``2``.
This matches MLlib's ``StringIndexer`` encoding, without collecting any dictionary to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from blotter.functions.calendar import CALENDAR_FEATURES
from blotter.operators.dictionaries import Dictionaries
from blotter.schema import CIRCUMSTANCE_COLUMNS

LABEL = "primary_type"
# The model features, in vector order.
FEATURES = (*CIRCUMSTANCE_COLUMNS, *CALENDAR_FEATURES)
# Forecasting models exclude ``date_number`` because its future values never appear in the training data.
FORECAST_FEATURES = tuple(name for name in FEATURES if name != "date_number")


def fit_ranks(df: DataFrame, features: Sequence[str] = FEATURES) -> Dictionaries:
    """Compute frequency ranks for the features and the label from a DataFrame of valid records."""
    return Dictionaries.build(df, [*features, LABEL], by_frequency=True)


def with_features(
    df: DataFrame, ranks: Dictionaries, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add the ``features`` array. Unseen values get the next unused rank and are counted in ``n_unseen``."""
    encoded_df = df
    for name in features:
        encoded_df = ranks.encode(encoded_df, name, f"{name}_rank")
    feature_exprs = (
        f"double(coalesce({name}_rank, {ranks.n_values(name)}))" for name in features
    )
    unseen_flags = (f"int({name}_rank IS NULL)" for name in features)
    return encoded_df.selectExpr(
        *df.columns,
        f"array({', '.join(feature_exprs)}) AS features",
        f"{' + '.join(unseen_flags)} AS n_unseen",
    )


def build_labelled_vectors(
    df: DataFrame, ranks: Dictionaries, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``features`` and ``label``, the frequency rank of the offense type."""
    return ranks.encode(with_features(df, ranks, features), LABEL, "label").drop(
        "n_unseen"
    )

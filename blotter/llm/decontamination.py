"""Detect benchmark passages in training documents using a positional inverted index. Runs no Python on executors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from blotter.llm.corpus import DOC_KEY, ascii_lower, skew_aware_join, anti_join_keys
from blotter.llm.positional_index import WORD_PATTERN, PositionalIndex
from blotter.workspace import materialize

WINDOW_WORDS = 10
SLOP = 2


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = SLOP
) -> DataFrame:
    """Report the overlap of each row of ``docs(doc_id, text)`` with ``benchmark(item_id, text)``.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. The output columns are
    ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact window matches), ``item_ids`` (items with an exact
    match) and ``near_item_ids`` (items that match only with up to ``slop`` words inserted).

    Null and empty texts in either input have no words, and long texts are never truncated. Duplicate rows and rows
    with a null or duplicate ``doc_id`` each get the result for their own text. Rows with the same ``item_id`` form
    one item; an item with a null id counts toward ``n_hit`` but is not listed. Other columns are ignored.
    """
    windows = _BenchmarkWindows(benchmark, window)
    index = PositionalIndex.build(docs, windows.vocabulary)
    matches = materialize(index.search(windows.phrases, slop), "benchmark-matches")

    hit_positions = matches.filter("n_gaps = 0").select(
        *DOC_KEY, explode(sequence("first", "last")).alias("position")
    )
    hit_counts = hit_positions.groupBy(*DOC_KEY).agg(
        count_distinct("position").alias("n_hit")
    )
    matched_items = (
        skew_aware_join(matches, windows.items, ["phrase"])
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_set(when(col("n_gaps") == 0, col("item_id")))).alias(
                "exact"
            ),
            sort_array(collect_set("item_id")).alias("close"),
        )
    )
    return (
        index.documents()
        .join(hit_counts, DOC_KEY, "left")
        .join(matched_items, DOC_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("exact", array()).alias("item_ids"),
            coalesce(array_except("close", "exact"), array()).alias("near_item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a benchmark window, as defined in ``detect_contamination``.

    By default only exact matches count. All columns are preserved, and rows with null or empty text are kept.
    """
    windows = _BenchmarkWindows(benchmark, window)
    matches = PositionalIndex.build(docs, windows.vocabulary).search(
        windows.phrases, slop
    )
    return anti_join_keys(
        docs, materialize(matches.select(*DOC_KEY).distinct(), "contaminated")
    )


class _BenchmarkWindows:
    """Distinct benchmark windows with ids (``phrases``), their source ``items``, and their ``vocabulary``."""

    def __init__(self, benchmark: DataFrame, window: int):
        if window < 1:
            raise ValueError("A window needs at least one word.")
        words = transform(regexp_extract_all("text", lit(WORD_PATTERN), 0), ascii_lower)
        starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
        window_terms = explode(
            transform(starts, lambda start: F.slice("words", start, window))
        )
        windows = benchmark.select("item_id", words.alias("words")).select(
            "item_id", window_terms.alias("terms")
        )
        distinct_windows = windows.filter(size("terms") > 0).select("terms").distinct()
        self.phrases = materialize(
            distinct_windows.withColumn("phrase", monotonically_increasing_id()),
            "windows",
        )
        self.items = skew_aware_join(windows.distinct(), self.phrases, ["terms"]).drop(
            "terms"
        )
        self.vocabulary = self.phrases.select(explode("terms").alias("term"))

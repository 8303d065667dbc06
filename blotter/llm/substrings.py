"""Exact substring deduplication using super-k-mer partitioning.

A window's minimiser is the word n-gram inside it with the lowest hash. Identical windows share a minimiser, as do
most adjacent windows. Adjacent windows that share one form a super-k-mer, here called a *run*, which is shuffled to
its minimiser's bucket as one packed string. Runs are then unpacked and their windows sorted to find exact
duplicates: hashes are used only for partitioning, never to test windows for equality.

Minimisers are counted before runs are shuffled, so a run whose minimiser occurs only once can be skipped. Skewed
buckets are salted: each sub-bucket is deduplicated locally and forwards only its first occurrences to a final pass.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    greatest,
    lit,
    pmod,
    rank,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from blotter.llm.arrays import (
    SLICE_BYTES,
    TokenizedTexts,
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
    slice_batches,
)
from blotter.llm.corpus import DOC_KEY, key_columns, map_texts
from blotter.operators.joins import lookup_join
from blotter.workspace import materialize

WINDOW_WORDS = 20
MINIMISER_WORDS = 8
BUCKET_RUNS = 512
_RUN_WINDOWS = 64
_MASK_BITS = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RUN_SCHEMA = "doc long, variant int, minimiser long"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, stop long>>"


def deduplicate_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_runs: int = BUCKET_RUNS
) -> DataFrame:
    """Remove from ``docs(doc_id, text)`` every sequence of ``window`` words that has an earlier occurrence.

    Occurrences are ordered by id, then by position in the text, and are matched against the original input. Each
    row is returned as ``doc_id``, ``text`` (the remaining text, with its original whitespace), ``n_words``,
    ``n_removed`` and ``removed`` (spans of zero-based word positions, ``stop`` exclusive).

    Null, empty and short texts are unchanged, and long texts are not truncated. Null ids sort last, and different
    texts with the same id are ordered by their hash. Identical rows do not count as earlier occurrences of each
    other, so they get the same result. Other columns are ignored. ``bucket_runs`` affects only load balancing.
    """
    return (
        _deduplicate_texts(docs.select("doc_id", "text"), window, bucket_runs)
        .select("row.doc_id", "*")
        .drop("row")
    )


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Apply ``deduplicate_passages`` to ``docs``, preserving all columns and dropping rows that lose every word."""
    deduplicated = _deduplicate_texts(docs, window, BUCKET_RUNS).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduplicated.select(
        *(
            name if name == "text" else col("row")[name].alias(name)
            for name in docs.columns
        )
    )


def _deduplicate_texts(docs: DataFrame, window: int, bucket_runs: int) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word.")
    # Both joins below use all of these columns, so Spark shuffles the texts once and reuses the exchange.
    texts = docs.select(
        *key_columns(), "text", struct("*").dropFields("text").alias("row")
    )
    singleton_masks, hot_keys = _count_minimisers(texts, window, bucket_runs)

    runs = map_texts(
        texts.join(singleton_masks, DOC_KEY, "left"),
        partial(_pack_runs, window),
        f"{_RUN_SCHEMA}, start long, packed binary",
    )
    n_salts = ceil(col("n_rows") / greatest(sqrt("n_rows"), lit(bucket_runs)))
    bucket_results = (
        lookup_join(runs, hot_keys, ["minimiser"], key_counts=hot_keys)
        .select(
            *runs.columns,
            coalesce(pmod(xxhash64(*DOC_KEY, "start"), n_salts), lit(-1)).alias("part"),
        )
        .repartition("minimiser", "part")
        # A total order makes retries deterministic: every attempt resolves and forwards the same windows.
        .sortWithinPartitions("minimiser", "part", *DOC_KEY, "start")
        .mapInArrow(
            partial(_find_duplicate_spans, window),
            "doc long, variant int, start long, stop long, open binary",
        )
    )
    null_salt = when(col("open").isNull(), xxhash64(*DOC_KEY, "start"))
    window_spec = Window.partitionBy(null_salt, "open").orderBy(*DOC_KEY, "start")
    duplicates = bucket_results.withColumn("place", rank().over(window_spec)).filter(
        "open IS NULL OR place > 1"
    )
    spans = duplicates.groupBy(*DOC_KEY).agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    schema = StructType([texts.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)])
    return map_texts(texts.join(spans, DOC_KEY, "left"), _remove_spans, schema)


def _count_minimisers(
    texts: DataFrame, window: int, bucket_runs: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-document bitmasks of singleton runs (``lone``), and minimisers with counts above ``bucket_runs``."""
    runs = map_texts(
        texts.drop("row"),
        partial(_list_runs, window),
        f"{_RUN_SCHEMA}, number long, n_places long",
    )
    # For a minimiser that occurs once, the min() aggregates identify its only run.
    counts = runs.groupBy("minimiser").agg(
        F.sum("n_places").alias("n_rows"),
        *(F.min(name).alias(name) for name in (*DOC_KEY, "number")),
    )
    is_singleton = col("n_rows") == 1
    summary = (
        counts.filter(is_singleton | (col("n_rows") > bucket_runs))
        .groupBy(
            *DOC_KEY,
            expr(f"number div {_MASK_BITS}").alias("block"),
            *(
                when(~is_singleton, col(name)).alias(name)
                for name in ("minimiser", "n_rows")
            ),
        )
        .agg(expr(f"bit_or(shiftleft(1L, int(number % {_MASK_BITS})))").alias("mask"))
    )
    with _eager_shuffle_cleanup(summary.sparkSession):
        summary = materialize(summary, "minimiser-counts")
    masks = collect_list(struct("block", "mask")).alias("lone")
    singleton_masks = summary.filter("n_rows IS NULL").groupBy(*DOC_KEY).agg(masks)
    return singleton_masks, summary.filter("n_rows IS NOT NULL").select(
        "minimiser", "n_rows"
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a query finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class _Runs:
    """The runs in a batch of texts, in order: ``text`` index, ``first`` word index, ``n_windows`` and ``minimiser``.

    ``n_places`` is the number of minimiser positions in a run, capped at 2. A run can contain duplicates of its own
    windows only if it has more than one such position.
    """

    def __init__(self, words: TokenizedTexts, window: int):
        ngram_size = min(MINIMISER_WORDS, window)
        hashes = words.hashes(ngram_size)
        # Store the position in the low 32 bits, so ties within a window resolve to the leftmost hash.
        rolling_min = (hashes >> 32 << 32) | np.arange(len(hashes))
        width = 1
        while step := min(width, window - ngram_size + 1 - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step

        n_windows = np.maximum(words.counts - window + 1, 0)
        starts = concat_ranges(words.firsts, n_windows)
        text_idx = parent_indices(n_windows)
        positions = rolling_min[starts] & 0xFFFFFFFF
        lengths = np.diff(
            find_run_starts(hashes[positions], text_idx), append=len(starts)
        )
        run_starts = np.flatnonzero(concat_ranges(0, lengths) % _RUN_WINDOWS == 0)
        self.text = text_idx[run_starts]
        self.first = starts[run_starts]
        self.minimiser = hashes[positions[run_starts]]
        self.n_windows = np.diff(run_starts, append=len(starts))
        self.n_places = 1 + (
            positions[run_starts] != positions[run_starts + self.n_windows - 1]
        )
        self.counts = np.bincount(self.text, minlength=len(words.counts))


def _with_keys(
    batch: pa.RecordBatch, row_idx: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(row_idx) for name in DOC_KEY} | columns
    )


def _list_runs(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        runs = _Runs(TokenizedTexts(batch["text"]), window)
        run_numbers = concat_ranges(0, runs.counts)
        yield _with_keys(
            batch,
            runs.text,
            minimiser=runs.minimiser,
            number=run_numbers,
            n_places=runs.n_places,
        )


def _pack_runs(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = TokenizedTexts(batch["text"])
        runs = _Runs(words, window)
        masks, n_masks = flatten_lists(batch["lone"])
        bits = np.unpackbits(
            masks.field("mask").to_numpy().view(np.uint8), bitorder="little"
        )
        mask_idx, bit_idx = np.divmod(np.flatnonzero(bits), _MASK_BITS)
        first_run = (
            counts_to_offsets(runs.counts)[parent_indices(n_masks)]
            + masks.field("block").to_numpy() * _MASK_BITS
        )
        candidate_idx = np.delete(
            np.arange(len(runs.text)), first_run[mask_idx] + bit_idx
        )
        text_idx = runs.text[candidate_idx]
        starts = runs.first[candidate_idx]
        packed = words.spans(starts, runs.n_windows[candidate_idx] + window - 1)
        yield _with_keys(
            batch,
            text_idx,
            minimiser=runs.minimiser[candidate_idx],
            start=starts - words.firsts[text_idx],
            packed=packed,
        )


def _slice_at_bucket_boundaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch a sorted stream of runs so that every batch ends on a bucket boundary."""
    pending = []
    for batch in slice_batches(batches, "packed", 2 * SLICE_BYTES):
        last_bucket_start = find_run_starts(
            batch["minimiser"].to_numpy(), batch["part"].to_numpy()
        )[-1]
        if last_bucket_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_bucket_start)])
            pending = []
        pending.append(batch.slice(last_bucket_start))
    if pending:
        yield pa.concat_batches(pending)


def _find_duplicate_spans(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate word spans, plus each salted sub-bucket's first occurrences with their text in ``open``."""
    for batch in _slice_at_bucket_boundaries(batches):
        words = TokenizedTexts(batch["packed"])
        n_windows = words.counts - window + 1
        run_idx = parent_indices(n_windows)
        start = concat_ranges(batch["start"].to_numpy(), n_windows)
        window_texts = words.spans(concat_ranges(words.firsts, n_windows), window)
        windows = _with_keys(
            batch, run_idx, start=start, stop=start + window, open=window_texts
        )
        is_duplicate = _mark_duplicate_windows(windows)
        yield windows.filter(~is_duplicate & (batch["part"].to_numpy() >= 0)[run_idx])

        span_starts = find_run_starts(run_idx, is_duplicate)
        lengths = np.diff(span_starts, append=len(run_idx))[is_duplicate[span_starts]]
        span_starts = span_starts[is_duplicate[span_starts]]
        stop = start[span_starts] + lengths + window - 1
        yield _with_keys(
            batch,
            run_idx[span_starts],
            start=start[span_starts],
            stop=stop,
            open=pa.nulls(len(span_starts), pa.binary()),
        )


def _mark_duplicate_windows(windows: pa.RecordBatch) -> np.ndarray:
    """Sort windows by text and position, and flag those whose text also occurs at an earlier position."""
    position_cols = [*DOC_KEY, "start"]
    order = pc.sort_indices(
        windows, [(name, "ascending") for name in ("open", *position_cols)]
    ).to_numpy()
    sorted_texts = windows["open"].take(order)
    is_first = np.concatenate(
        [
            [True],
            pc.not_equal(sorted_texts[1:], sorted_texts[:-1]).to_numpy(
                zero_copy_only=False
            ),
        ]
    )
    first_idx = np.empty_like(order)
    first_idx[order] = order[is_first][np.cumsum(is_first) - 1]
    columns = (windows[name].to_numpy() for name in position_cols)
    return np.logical_or.reduce([column != column[first_idx] for column in columns])


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = TokenizedTexts(batch["text"])
        spans, n_spans = flatten_lists(batch["spans"])
        offsets = np.repeat(words.firsts, n_spans)
        word_to_text = parent_indices(words.counts)
        is_removed = _coverage_mask(
            offsets + spans.field("start").to_numpy(),
            offsets + spans.field("stop").to_numpy(),
            len(words),
        )
        boundaries = find_run_starts(is_removed, word_to_text)
        starts = boundaries[is_removed[boundaries]]
        stops = np.append(boundaries, len(words))[1:][is_removed[boundaries]]
        text_idx = word_to_text[starts]
        merged_spans = pa.StructArray.from_arrays(
            np.stack([starts, stops]) - words.firsts[text_idx], ["start", "stop"]
        )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "text": _remove_words(batch["text"], words, text_idx, starts, stops),
                "n_words": words.counts,
                "n_removed": np.bincount(
                    word_to_text[is_removed], minlength=len(batch)
                ),
                "removed": list_array(
                    merged_spans, np.bincount(text_idx, minlength=len(batch))
                ),
            }
        )


def _remove_words(
    column: pa.Array,
    words: TokenizedTexts,
    text_idx: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> pa.Array:
    """Remove each word span with its trailing whitespace, or with its leading whitespace if it ends the text."""
    text_start = words.firsts[text_idx]
    text_stop = words.firsts[text_idx] + words.counts[text_idx]
    is_suffix = stops == text_stop
    span_start = words.locate(starts, text_idx)[0]
    span_stop = words.locate(stops - 1, text_idx)[1]
    previous_stop = words.locate(np.maximum(starts - 1, text_start), text_idx)[1]
    next_start = words.locate(np.minimum(stops, text_stop - 1), text_idx)[0]
    byte_start = np.where(is_suffix, np.minimum(previous_stop, span_start), span_start)
    byte_length = np.where(is_suffix, span_stop, next_start) - byte_start

    data, offsets = flatten_bytes(column)
    n_removed_bytes = np.bincount(text_idx, byte_length, len(column)).astype(np.int64)
    remaining = binary_array(
        np.delete(data, concat_ranges(offsets[text_idx] + byte_start, byte_length)),
        offsets - counts_to_offsets(n_removed_bytes),
    )
    return pc.if_else(column.is_valid(), remaining, None).view(pa.string())

"""Detect license texts with MinHash LSH over sliding windows and an exact containment check, without Python UDFs.

Templates are split into chunks of p word shingles, where the *scale* p is a power of two based on the template's
length. For each scale, documents are split into windows of 2p shingles with stride p, so any copy of a chunk fits
in one window. A template becomes a candidate when one of its chunks shares an LSH band with a window. Candidates
are verified by computing their exact containment in the text around that window.

Shingles that appear in no template cannot contribute to containment, so they are filtered out before any shuffle.
This can only increase the similarity between a window and a chunk, and leaves ordinary prose with empty windows.
"""

from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from blotter.llm.corpus import DOC_KEY, key_columns, skew_aware_join
from blotter.llm.license_texts import LICENSE_TEMPLATES
from blotter.workspace import create_local_dataframe, materialize

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
FALSE_NEGATIVE_RATE = 0.001
BAND_ROWS = 2
_LARGEST_SCALE = 16
_BLOCK_WORDS = 64
_ROUNDING_TOLERANCE = 1e-9


def load_default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in ``(license, text)`` templates."""
    return create_local_dataframe(
        spark, LICENSE_TEMPLATES, "license string, text string"
    )


def compute_band_count(min_containment: float, false_negative_rate: float) -> int:
    """Return the number of LSH bands needed to find a copy with ``min_containment`` of a template's shingles in place.

    The non-overlapping chunks cover more than half of the template, so at least one loses no more than twice the
    fraction that the template does. If it retains a fraction c of its p shingles, its Jaccard similarity with a
    window of 2p is at least c / (3 - c). A band collides with that probability raised to the rows per band.
    """
    chunk_containment = _piece_containment(min_containment)
    return ceil(
        log(false_negative_rate)
        / log(1 - (chunk_containment / (3 - chunk_containment)) ** BAND_ROWS)
    )


def _piece_containment(min_containment: float) -> float:
    if not 0.5 < min_containment <= 1:
        raise ValueError("min_containment must lie above 0.5 and not above 1.")
    return 2 * min_containment - 1


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Return the ``matches`` against ``templates(license, text)`` for each row of ``docs(doc_id, text)``, in text order.

    Each match has ``start`` and ``stop`` word offsets (zero-based, ``stop`` exclusive), the ``license`` and the
    ``containment``: the fraction of the template's distinct shingles found in that span, ignoring case and
    punctuation. Occurrences contained in a better match are discarded. The best remaining occurrence of each
    template is reported, with ties broken by earliest position.

    Null and empty texts, and texts or templates shorter than a shingle, produce no matches; long texts are not
    truncated. Templates with a null license are ignored. Duplicate rows and rows with a null or duplicate id each
    get the result for their own text. Other columns are ignored.
    """
    n_bands = compute_band_count(min_containment, false_negative_rate)
    template_shingles = materialize(_template_shingles(templates), "license-shingles")
    vocabulary = template_shingles.groupBy("shingle").agg(
        collect_set("scale").alias("scales")
    )
    keyed_docs = docs.select("doc_id", *key_columns(), "text")
    doc_shingles = materialize(
        skew_aware_join(
            _extract_shingles(keyed_docs, DOC_KEY), vocabulary, ["shingle"]
        ),
        "known-shingles",
    )

    windows = materialize(
        _find_candidate_windows(doc_shingles, _piece_containment(min_containment)),
        "license-windows",
    )
    # Repeated notices produce identical windows, so deduplicate before computing MinHash signatures.
    window_bands = _compute_lsh_bands(
        windows.dropDuplicates(["content"]), ["content"], n_bands
    )
    chunk_bands = materialize(
        _compute_lsh_bands(
            _pieces(template_shingles), ["template", "length", "offset"], n_bands
        ),
        "license-bands",
    )
    candidates = materialize(
        skew_aware_join(window_bands, chunk_bands, ["band"]).drop("band").distinct(),
        "retrieved-templates",
    )

    scored_spans = _compute_containment(
        skew_aware_join(windows, candidates, ["content"]),
        doc_shingles,
        template_shingles,
    )
    verified_spans = materialize(
        scored_spans.filter(col("containment") >= min_containment).distinct(),
        "license-places",
    )
    ranking_key = struct(
        "place.n_shared", (-col("place.start")).alias("earliness"), "place.stop"
    )
    occurrences = _drop_dominated_occurrences(
        materialize(_find_occurrences(verified_spans), "license-occurrences")
    )
    best_per_template = occurrences.groupBy(*DOC_KEY, "template").agg(
        max_by("place", ranking_key).alias("best")
    )
    match_struct = struct("best.start", "best.stop", "best.license", "best.containment")
    doc_matches = best_per_template.groupBy(*DOC_KEY).agg(
        sort_array(collect_set(match_struct)).alias("found")
    )
    return keyed_docs.join(doc_matches, DOC_KEY, "left").select(
        "doc_id", coalesce("found", array()).alias("matches")
    )


def _extract_shingles(texts: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    words = texts.select(
        *passthrough_cols,
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0).alias("words"),
    )
    n_shingles = greatest(size("words") - SHINGLE_WORDS + 1, lit(0))
    shifted_words = (
        F.slice("words", offset + 1, n_shingles).alias(f"word_{offset}")
        for offset in range(SHINGLE_WORDS)
    )
    ngrams = words.select(
        *passthrough_cols,
        posexplode(arrays_zip(*shifted_words)).alias("position", "part"),
    )
    return ngrams.select(
        *passthrough_cols, "position", expr("concat_ws(' ', part.*)").alias("shingle")
    )


def _template_shingles(templates: DataFrame) -> DataFrame:
    """Return one row per template shingle, with the template's ``length``, ``n_distinct`` shingles and ``scale``."""
    keyed_templates = templates.select(
        "license", "text", xxhash64("license", "text").alias("template")
    )
    shingles = _extract_shingles(
        keyed_templates.dropna().distinct(), ["template", "license"]
    )
    template_stats = shingles.groupBy("template").agg(
        count("*").cast("int").alias("length"),
        count_distinct("shingle").alias("n_distinct"),
    )
    scale = expr(f"least(shiftleft(1, length(bin(length)) - 1), {_LARGEST_SCALE})")
    return shingles.join(template_stats, "template").withColumn("scale", scale)


def _pieces(template_shingles: DataFrame) -> DataFrame:
    """Split each template into consecutive chunks of ``scale`` shingles, aligning the last with the template's end."""
    last_offset = "length - scale"
    offsets = expr(
        f"array(least(position - position % scale, {last_offset}), {last_offset})"
    )
    chunk_shingles = template_shingles.withColumn("offset", explode(offsets)).filter(
        "offset <= position"
    )
    return chunk_shingles.groupBy("template", "length", "scale", "offset").agg(
        collect_set("shingle").alias("shingles")
    )


def _find_candidate_windows(
    doc_shingles: DataFrame, chunk_containment: float
) -> DataFrame:
    """Return the windows with enough template shingles to match a chunk, each with a ``content`` hash."""
    starts = expr(
        "array(position - position % scale, position - position % scale - scale)"
    )
    window_shingles = doc_shingles.withColumn("scale", explode("scales")).withColumn(
        "start", explode(starts)
    )
    windows = window_shingles.groupBy(*DOC_KEY, "scale", "start").agg(
        sort_array(collect_set("shingle")).alias("shingles"),
        count("*").alias("n_known"),
    )
    candidates = windows.filter(
        col("n_known") >= col("scale") * chunk_containment - _ROUNDING_TOLERANCE
    )
    return candidates.withColumn("content", xxhash64("scale", "shingles"))


def _compute_lsh_bands(
    shingle_sets: DataFrame, passthrough_cols: list[str], n_bands: int
) -> DataFrame:
    """Return one row per shingle set and band, where ``band`` hashes the scale, band number and MinHash values."""

    def compute_minhash(band_row: int) -> Column:
        return array_min(
            transform(
                "shingles",
                lambda shingle: xxhash64(col("number"), lit(band_row), shingle),
            )
        )

    bands = shingle_sets.withColumn("number", explode(sequence(lit(1), lit(n_bands))))
    return bands.select(
        *passthrough_cols,
        xxhash64("scale", "number", *map(compute_minhash, range(BAND_ROWS))).alias(
            "band"
        ),
    )


def _compute_containment(
    candidates: DataFrame, doc_shingles: DataFrame, template_shingles: DataFrame
) -> DataFrame:
    """Compute a template's containment around each start position implied by a candidate chunk.

    Start positions are rounded down to a multiple of the template's length, so all chunks of one copy map to the
    same few regions. A region may contain several copies, so it is scored both as a whole and per run of shingles
    in template order (``in_order``). ``place`` is the span to report: the run itself, or the whole region if that
    contains more of the template.
    """
    region = (
        floor((col("start") - col("offset")) / col("length")) * col("length")
    ).cast("int")
    regions = candidates.select(
        *DOC_KEY, "template", "length", region.alias("region")
    ).distinct()
    positions = regions.withColumn(
        "position", explode(expr("sequence(region - length, region + 4 * length - 1)"))
    )
    shingle_offsets = template_shingles.groupBy(
        "template", "shingle", "license", "n_distinct"
    ).agg(
        F.min("position").alias("first_offset"), F.max("position").alias("last_offset")
    )
    shared_shingles = skew_aware_join(
        positions.join(doc_shingles, [*DOC_KEY, "position"]),
        shingle_offsets,
        ["template", "shingle"],
    )
    region_window = Window.partitionBy(*DOC_KEY, "template", "region")
    ordered_window = region_window.orderBy("position")
    with_run_breaks = shared_shingles.withColumn(
        "steps_back", col("last_offset") <= lag("first_offset").over(ordered_window)
    )
    runs = with_run_breaks.withColumn(
        "run", count_if("steps_back").over(ordered_window)
    )
    runs_and_regions = runs.withColumn("run", explode(array("run", lit(None))))
    span_stats = runs_and_regions.groupBy(
        *DOC_KEY, "template", "license", "n_distinct", "region", "run"
    ).agg(
        size(collect_set("shingle")).alias("n_shared"),
        F.min("position").alias("start"),
        (F.max("position") + SHINGLE_WORDS).alias("stop"),
    )
    span_cols = ["n_shared", "start", "stop", "license", "containment"]
    in_order = col("run").isNotNull()
    scored_spans = span_stats.withColumn(
        "containment", col("n_shared") / col("n_distinct")
    )
    with_region_stats = scored_spans.withColumn(
        "whole", F.max(when(~in_order, struct(*span_cols))).over(region_window)
    )
    best_span = when(col("whole.n_shared") > col("n_shared"), col("whole")).otherwise(
        struct(*span_cols)
    )
    return with_region_stats.select(
        *DOC_KEY,
        "template",
        *span_cols,
        in_order.alias("in_order"),
        best_span.alias("place"),
    )


def _find_occurrences(verified_spans: DataFrame) -> DataFrame:
    """Return all in-order runs, plus the whole regions that represent reordered copies.

    A region is dropped if it overlaps a run of the same template or is contained in a better match.
    """
    overlaps_run = expr(
        "rival.in_order AND rival.template = template AND rival.start < stop AND start < rival.stop"
    )
    return _anti_join_spans(
        verified_spans, ~col("in_order") & (overlaps_run | _is_dominated())
    )


def _drop_dominated_occurrences(occurrences: DataFrame) -> DataFrame:
    """Drop occurrences contained in a better match, such as BSD-2-Clause inside BSD-3-Clause."""
    return _anti_join_spans(occurrences, _is_dominated())


def _is_dominated() -> Column:
    is_contained = expr("rival.start <= start AND stop <= rival.stop")
    return is_contained & expr(
        "(rival.n_shared, rival.containment) > (n_shared, containment)"
    )


def _anti_join_spans(spans: DataFrame, condition: Column) -> DataFrame:
    """Self-join ``spans`` on word blocks and drop those for which any joined span (``rival``) meets ``condition``."""
    blocks = expr(f"sequence(start div {_BLOCK_WORDS}, (stop - 1) div {_BLOCK_WORDS})")
    span_blocks = spans.withColumn("block", explode(blocks))
    other_spans = span_blocks.select(
        *DOC_KEY, "block", struct(*spans.columns).alias("rival")
    )
    span_key = [*DOC_KEY, "template", "start", "stop", "in_order"]
    excluded_keys = (
        span_blocks.join(other_spans, [*DOC_KEY, "block"])
        .filter(condition)
        .select(*span_key)
    )
    return spans.join(excluded_keys, span_key, "left_anti")

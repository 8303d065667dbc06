"""Near-duplicate detection using SimHash with deletion-variant signatures.

Each fingerprint is split into ``k // 2 + 1`` segments. If two fingerprints are within Hamming distance ``k``, one
of their segments differs in at most one bit. Each segment is therefore indexed once unchanged and once per bit with
that bit as a wildcard, so an equi-join on these variants yields every matching pair as a candidate for verification.

Fingerprints are deduplicated before the search, and those that share a segment are grouped into tiles of bounded
size. Each task contracts its verified links into star graphs, so no group is ever expanded into all of its pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from blotter.llm.arrays import as_bytes, flatten_lists, counts_to_offsets, slice_batches
from blotter.llm.components import LINK_SCHEMA, connected_components, contract_links
from blotter.llm.corpus import DOC_KEY, key_columns, map_texts, anti_join_keys
from blotter.operators.joins import (
    lookup_join,
    estimate_table_bytes,
    shuffle_lookup_join,
)
from blotter.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE_SIZE = 8192
_BITS = 64
_COMPARISON_BATCH_ROWS = 32


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Compute the ``fingerprint`` (a signed long) and ``component_id`` of every row of ``docs(doc_id, text)``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in the
    connected component. Null, empty and blank texts have fingerprint 0 and are linked like any other. Long texts
    are not truncated. Duplicate rows are preserved, and other columns are ignored. Rows with a null id are linked
    too, but ``component_id`` is null only if every id in the component is null.
    """
    clustered = _with_components(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    return clustered.select(
        "doc_id",
        "fingerprint",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicates`` component, preserving all columns.

    Null ids sort last, and ties are broken by the hash of the text. Exact duplicates are reduced to one row.
    """
    clustered = _with_components(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    is_first = (col("doc") == col("first.doc")) & (
        col("variant") == col("first.variant")
    )
    key_counts = (
        clustered.filter("first IS NOT NULL")
        .groupBy(*DOC_KEY, is_first.alias("is_first"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~col("is_first") | (col("count") > 1)), "near-duplicates"
    )
    return anti_join_keys(docs, duplicate_keys).union(
        _deduplicate_by_key(docs, duplicate_keys.filter("is_first"))
    )


def _deduplicate_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    if keys.isEmpty():
        return docs.limit(0)
    duplicates = docs.select(*key_columns(), struct("*").alias("row")).join(
        keys, DOC_KEY, "left_semi"
    )
    return duplicates.dropDuplicates(DOC_KEY).select("row.*")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            packed = b"".join(
                _compute_simhash(text, shingle_words)
                for text in as_bytes(batch["text"]).to_pylist()
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(np.frombuffer(packed, "<i8"))
            )

    texts = docs.select(col("doc_id").cast("long"), *key_columns(), "text")
    schema = "doc_id long, doc long, variant int, fingerprint long"
    return materialize(map_texts(texts, fingerprint_batches, schema), "fingerprints")


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() affects only A-Z and split() splits only on ASCII whitespace.
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _with_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``first``: the key and id of the first document in the row's component, or null for singletons."""
    first_doc = F.min(struct(*DOC_KEY, "doc_id")).alias("first")
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        first_doc, count("*").alias("n_rows")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct-fingerprints")
    components = connected_components(
        fingerprint_links(distinct_fingerprints, max_distance)
    )

    # Avoid broadcasts: both component tables grow with the corpus, and the driver would hold several copies of each.
    with_parents = shuffle_lookup_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    root = coalesce("parent", "fingerprint").alias("root")
    by_root = distinct_fingerprints.join(
        components.hint("merge"), col("fingerprint") == col("node"), "left"
    ).groupBy(root)
    component_stats = by_root.agg(
        F.min("first").alias("first"), F.sum("n_rows").alias("n_rows")
    )
    representatives = materialize(
        component_stats.filter(col("n_rows") > 1).drop("n_rows"), "components"
    )
    return shuffle_lookup_join(
        with_parents.select("*", root), representatives, ["root"]
    )


def fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``(node, parent)`` links between the distinct values of ``fingerprint``.

    The links form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must lie between 0 and {_BITS - 1}.")
    variants = _expand_wildcard_variants(fingerprints, max_distance // 2 + 1, tile_size)
    wildcard = col("wildcard")
    masked_bit = expr("value & wildcard")

    def build_join_side(
        df: DataFrame, prefix: str, left_tile_col: str, right_tile_col: str
    ) -> DataFrame:
        return df.select(
            expr("value & ~wildcard").alias("signature"),
            "wildcard",
            "segment",
            col(left_tile_col).alias("left_tile"),
            col(right_tile_col).alias("right_tile"),
            *(
                col(column).alias(f"{prefix}_{column}")
                for column in ("ones", "mixed", "members")
            ),
        )

    # Join the tiles that have a 0 at the wildcard bit to those that have a 1.
    left = build_join_side(
        variants.filter(masked_bit == 0), "left", "tile", "other_tile"
    )
    right = build_join_side(
        variants.filter(masked_bit == wildcard), "right", "other_tile", "tile"
    )
    # Force a sort-merge join: Spark's size estimates ignore the exploded variants and would broadcast millions of rows.
    pairs = left.join(
        right.hint("merge"),
        ["signature", "wildcard", "segment", "left_tile", "right_tile"],
    )
    needs_comparison = expr(
        "wildcard != 0 OR left_tile < right_tile OR (left_tile = right_tile AND left_mixed != 0)"
    )
    min_distance = expr(
        "bit_count((left_ones ^ right_ones) & ~(left_mixed | right_mixed))"
    )
    candidates = pairs.filter(needs_comparison & (min_distance <= max_distance)).select(
        "left_members", "right_members"
    )
    # A retried task may emit different star graphs. Materialize so that a shuffle cannot mix links from two attempts.
    return materialize(
        candidates.mapInArrow(partial(_verify_candidates, max_distance), LINK_SCHEMA),
        "links",
    )


def _expand_wildcard_variants(
    fingerprints: DataFrame, n_segments: int, tile_size: int
) -> DataFrame:
    """Return one row per tile, wildcard (0 for none) and tile of the segment value with the wildcard bit flipped.

    ``ones`` holds the bits set in all members of the tile, and ``mixed`` holds the bits in which its members differ.
    """
    boundaries = [_BITS * i // n_segments for i in range(n_segments + 1)]
    segments = fingerprints.select(
        "fingerprint",
        inline(array(*(_extract_segment(*bounds) for bounds in pairwise(boundaries)))),
    )
    tile_counts = segments.groupBy("segment", "value").agg(
        ceil(count("*") / tile_size).cast("int").alias("n_tiles")
    )
    hot_keys = materialize(tile_counts.filter(col("n_tiles") > 1), "crowded-segments")
    n_bytes = estimate_table_bytes(hot_keys)
    n_tiles = coalesce("n_tiles", lit(1))

    tiles = (
        lookup_join(segments, hot_keys, ["segment", "value"], n_bytes=n_bytes)
        .groupBy(
            "value",
            "segment",
            "width",
            pmod(F.hash("fingerprint"), n_tiles).alias("tile"),
        )
        .agg(
            collect_list("fingerprint").alias("members"),
            bit_and("fingerprint").alias("ones"),
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("mixed"),
        )
    )
    variants = (
        tiles.withColumn("position", explode(sequence(lit(0), "width")))
        .withColumn(
            "wildcard", expr("if(position < width, shiftleft(1L, position), 0L)")
        )
        .withColumn("other", expr("value ^ wildcard"))
    )
    with_tile_counts = lookup_join(
        variants,
        hot_keys.withColumnRenamed("value", "other"),
        ["segment", "other"],
        n_bytes=n_bytes,
    )
    return with_tile_counts.withColumn(
        "other_tile", explode(sequence(lit(0), n_tiles - 1))
    )


def _extract_segment(low: int, high: int) -> Column:
    value = shiftrightunsigned(
        shiftleft("fingerprint", _BITS - high), _BITS - high + low
    )
    return struct(
        lit(low).alias("segment"), lit(high - low).alias("width"), value.alias("value")
    )


def _verify_candidates(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_matching_pairs() -> Iterator[np.ndarray]:
        for batch in batches:
            for left, right in zip(
                _iter_tiles(batch["left_members"]), _iter_tiles(batch["right_members"])
            ):
                for start in range(0, len(left), _COMPARISON_BATCH_ROWS):
                    chunk = left[start : start + _COMPARISON_BATCH_ROWS]
                    left_idx, right_idx = np.nonzero(
                        np.bitwise_count(chunk[:, None] ^ right) <= max_distance
                    )
                    if len(left_idx):
                        yield np.stack([chunk[left_idx], right[right_idx]]).view(
                            np.int64
                        )

    return contract_links(iter_matching_pairs())


def _iter_tiles(tiles: pa.Array) -> Iterator[np.ndarray]:
    values, counts = flatten_lists(tiles)
    members = values.to_numpy().view(np.uint64)
    return (
        members[start:stop]
        for start, stop in pairwise(counts_to_offsets(counts).tolist())
    )

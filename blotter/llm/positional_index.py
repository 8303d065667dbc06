"""A distributed positional inverted index with phrase and proximity search, using only DataFrame operations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from blotter.llm.corpus import DOC_KEY, ascii_lower, key_columns, skew_aware_join
from blotter.operators.joins import can_broadcast, estimate_table_bytes
from blotter.workspace import create_local_dataframe, materialize

# Words are delimited by non-alphanumeric ASCII characters. Java regexes match explicit lists faster than ranges.
WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# Sentinel term with one posting per document, positioned just after the last word.
_END_MARKER = ""


@dataclass(frozen=True)
class PositionalIndex:
    """Materialized postings ``(term, doc_id, DOC_KEY, position)``, where positions are zero-based word offsets."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        vocabulary: DataFrame | None = None,
        path: str | None = None,
    ) -> "PositionalIndex":
        """Index ``docs(doc_id, text)`` in one pass without a shuffle, writing to a new ``path`` or a scratch table.

        If ``vocabulary(term)`` is given, only those terms are indexed, which is enough for phrases made up of them.
        """
        words = regexp_extract_all(
            coalesce("text", lit("")), lit(rf"{WORD_PATTERN}|\z"), 0
        )
        postings = (
            docs.select("doc_id", *key_columns(), "text")
            .select("doc_id", *DOC_KEY, posexplode(words).alias("position", "word"))
            .select(
                ascii_lower(col("word")).alias("term"), "doc_id", *DOC_KEY, "position"
            )
        )
        if vocabulary is not None:
            indexed_terms = vocabulary.select("term").union(
                create_local_dataframe(
                    docs.sparkSession, [(_END_MARKER,)], "term string"
                )
            )
            postings = skew_aware_join(postings, indexed_terms.distinct(), ["term"])
        if path is None:
            return cls(materialize(postings, "postings"))
        postings.write.parquet(path)
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load the index that ``build`` wrote to ``path``."""
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return ``(doc_id, DOC_KEY, n_words)`` for every indexed row."""
        end_markers = self.postings.filter(col("term") == _END_MARKER)
        return end_markers.select(
            "doc_id", *DOC_KEY, col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Search for ``phrases(phrase, terms)``, matching terms in order with at most ``slop`` intervening words.

        Returns ``(phrase, DOC_KEY, first, last, n_gaps)``: the shortest match around each occurrence of the phrase's
        rarest term. Filtering on ``n_gaps = 0`` gives all exact occurrences.

        Subtracting a term's offset in the phrase from a posting's position gives a candidate start. The posting
        lists of the two rarest terms are intersected on that start, and only the remaining candidates are looked
        up in the longer lists.
        """
        if slop < 0:
            raise ValueError("slop must not be negative.")
        plans = materialize(self._rarest_first(phrases), "phrase-plans")
        candidates = materialize(self._candidates(plans, slop), "phrase-candidates")
        phrase_terms = plans.select(
            "phrase", "anchor", size("slots").alias("length"), inline("slots")
        )
        probes = skew_aware_join(
            candidates, phrase_terms.drop("n_postings"), ["phrase"]
        ).withColumn("shift", _explode_slop_offsets(slop))
        matched_probes = probes.withColumn(
            "position", expr("start + offset + shift")
        ).join(
            self._postings_in(candidates), [*DOC_KEY, "position", "term"], "left_semi"
        )
        hits = matched_probes.groupBy(
            *DOC_KEY, "phrase", "start", "anchor", "length"
        ).agg(sort_array(collect_list(struct("offset", "shift"))).alias("hits"))
        return (
            hits.withColumns(
                {"before": _chain_term_hits(-1), "after": _chain_term_hits(1)}
            )
            .filter("before.offset = 0 AND after.offset = length - 1")
            .selectExpr(
                "phrase",
                *DOC_KEY,
                "start + before.shift AS first",
                "start + after.offset + after.shift AS last",
                "after.shift - before.shift AS n_gaps",
            )
            .filter(col("n_gaps") <= slop)
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Build a search plan for each phrase whose terms all occur in the index.

        ``slots`` lists the terms by ascending frequency, and ``anchor`` is the rarest term's offset in the phrase.
        """
        term_counts = materialize(
            self.postings.groupBy("term").agg(count("*").alias("n_postings")),
            "list-sizes",
        )
        phrase_terms = phrases.select(
            "phrase",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        )
        plans = (
            skew_aware_join(phrase_terms, term_counts, ["term"])
            .groupBy("phrase", "length")
            .agg(
                sort_array(collect_list(struct("n_postings", "offset", "term"))).alias(
                    "slots"
                )
            )
        )
        return plans.filter("size(slots) = length").selectExpr(
            "phrase", "slots", "slots[0].offset AS anchor"
        )

    def _candidates(self, plans: DataFrame, slop: int) -> DataFrame:
        """Find candidate start positions by intersecting the posting lists of each phrase's two rarest terms."""
        second_slot = "slots[least(size(slots) - 1, 1)]"
        rarest_terms = plans.selectExpr(
            "phrase",
            "slots[0].term AS term",
            "anchor",
            f"{second_slot}.offset AS offset",
        )
        probes = (
            skew_aware_join(self.postings, rarest_terms, ["term"])
            .select(
                "phrase",
                *DOC_KEY,
                expr("position - anchor AS start"),
                "offset",
                _explode_slop_offsets(slop).alias("shift"),
            )
            .selectExpr(
                "phrase", *DOC_KEY, "start", "start + offset + shift AS position"
            )
        )
        second_term_postings = skew_aware_join(
            self.postings,
            plans.selectExpr("phrase", f"{second_slot}.term AS term"),
            ["term"],
        )
        matched_probes = probes.join(
            second_term_postings, [*DOC_KEY, "position", "phrase"], "left_semi"
        )
        return matched_probes.select("phrase", *DOC_KEY, "start").distinct()

    def _postings_in(self, candidates: DataFrame) -> DataFrame:
        """Return the postings, filtered to the candidate documents if their keys are small enough to broadcast."""
        candidate_docs = candidates.select("doc").distinct()
        if can_broadcast(
            candidate_docs.sparkSession, estimate_table_bytes(candidate_docs)
        ):
            return self.postings.join(broadcast(candidate_docs), "doc", "left_semi")
        return self.postings


def _explode_slop_offsets(slop: int) -> Column:
    """Generate one row for each shift of a term away from the anchor that ``slop`` allows."""
    return explode(sequence(lit(0), expr("int(sign(offset - anchor))") * slop))


def _chain_term_hits(direction: int) -> Column:
    """Greedily chain the nearest hit of each successive term from the anchor in ``direction``, and return the last."""

    def extend_chain(last_hit: Column, hit: Column) -> Column:
        is_in_order = (hit["shift"] - last_hit["shift"]) * direction >= 0
        return when(
            (hit["offset"] == last_hit["offset"] + direction) & is_in_order, hit
        ).otherwise(last_hit)

    anchor = struct(col("anchor").alias("offset"), lit(0).alias("shift"))
    return aggregate(
        col("hits") if direction > 0 else reverse("hits"), anchor, extend_chain
    )

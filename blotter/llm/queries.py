"""Queries that run each operator on the full tables of a corpus directory, reducing large outputs to digests.

The ``*_SQL`` constants are equivalent DuckDB queries, which expect views named after the tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from blotter.llm.corpus import is_held_out, read
from blotter.llm.decontamination import detect_contamination
from blotter.llm.language import identify_languages, train_language_model
from blotter.llm.licenses import scan_licenses, load_default_templates
from blotter.llm.pieces import get_default_model_path, tokenize
from blotter.llm.quality import score_quality
from blotter.llm.simhash import near_duplicates
from blotter.llm.substrings import deduplicate_passages
from blotter.llm.top_k import quantize, top_k
from blotter.llm.toxicity import score_toxicity, train_toxicity
from blotter.llm.urls import apply_url_rules
from blotter.workspace import create_local_dataframe

# Default URL rules, as (host, path prefix, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate component."""
    components = near_duplicates(read(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM split WHERE doc_id IS NULL AND len(words) > 0
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM split, (SELECT DISTINCT size FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM passages JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that overlap the benchmark and the matched benchmark items in each document.

    ``n_near_items`` counts the items that match only with a few words inserted. The SQL version omits it.
    """
    contamination = detect_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product neighbours of each embedding with an id divisible by 50, quantized to 1/256."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


REMOVED_REPEATS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
        unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS passage
    FROM split
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM split)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM repeats) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate passages and a digest of the remaining words."""
    normalized_text = trim(regexp_replace(coalesce("text", lit("")), r"\s+", " "))
    deduplicated = deduplicate_passages(read(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined quality scores, excluding held-out labels from training."""
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    scores = score_quality(read(spark, data_dir, "documents"), labels)
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "keep",
        "content_score",
        "metadata_score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, excluding held-out labels from training."""
    docs = read(spark, data_dir, "documents")
    scores = score_toxicity(
        docs,
        train_toxicity(docs, read(spark, data_dir, "labels").filter(~is_held_out())),
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    tokens = tokenize(
        read(spark, data_dir, "documents"),
        model_path or get_default_model_path(),
        packed=True,
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return tokens.select("doc_id", "n_tokens", *digests)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, comma-separated, and their highest containment score."""
    findings = scan_licenses(
        read(spark, data_dir, "documents"), load_default_templates(spark)
    )
    license_names = sort_array(array_distinct("matches.license"))
    return findings.select(
        "doc_id",
        size(license_names).alias("n_licenses"),
        array_join(license_names, ",").alias("licenses"),
        array_max("matches.containment").alias("containment"),
    )


URL_VERDICTS_SQL = f"""
WITH rules(domain, prefix, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching default rule and verdict. Unmatched pages are allowed."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read(spark, data_dir, "pages"), rules)

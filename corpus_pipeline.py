"""From raw documents to token ids: filter by quality, drop near duplicates, repeats and benchmark leaks, encode.

Each stage takes a session, the previous stage's output, and the corpus directory containing ``labels`` and
``benchmark``. All stages but the last preserve their input columns, regardless of name, and return an empty
DataFrame for empty input. Usage: ``python corpus_pipeline.py CORPUS OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from blotter.llm.corpus import read
from blotter.llm.decontamination import drop_contaminated
from blotter.llm.pieces import get_default_model_path, tokenize
from blotter.llm.quality import drop_low_quality
from blotter.llm.simhash import drop_near_duplicates
from blotter.llm.substrings import drop_repeated_passages
from blotter.session import open_session, suitable_defaults
from blotter.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained quality classifier, including all with null or blank text."""
    return drop_low_quality(docs, read(spark, sf_dir, "labels"))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash connected component. Texts without words form one component."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, drop documents this empties, and recompute ``n_chars``.

    Texts that were already null or empty are kept, and duplicate rows are not deduplicated against each other.
    """
    return drop_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a text window from a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and ``decoded`` text per row. Null text is treated as empty."""
    return tokenize(docs, get_default_model_path())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on a corpus and write the token ids as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    spark = open_session("corpus pipeline")
    with suitable_defaults(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables ``documents``,
``labels`` and ``benchmark``. All stages but the last preserve their input columns, including extra
ones, and every stage accepts empty input. Run the pipeline with::

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cardsieve.llm.decontamination import drop_contaminated
from cardsieve.llm.near_duplicates import drop_near_duplicates
from cardsieve.llm.pieces import load_piece_model
from cardsieve.llm.quality import QualityFilter
from cardsieve.llm.queries import read_table
from cardsieve.llm.repeated_lines import drop_repeated_lines
from cardsieve.session import build_session, materialize, temporary_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or a tree model trained on ``sf_dir``'s labels.

    Null and empty texts are dropped as too short. Duplicate rows are all kept or all dropped.
    """
    training_data = read_table(spark, sf_dir), read_table(spark, sf_dir, "labels")
    return QualityFilter.train(*training_data).keep(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each line, and drop documents that become empty.

    Duplicate rows and texts that were already null or empty are kept.
    """
    return drop_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id (nulls last).

    Clusters link texts with a five-word shingle Jaccard similarity >= 0.8. Texts without words are
    not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, SentencePiece ``ids``, ``n_tokens`` and decoded-text SHA-256.

    The digest lets consumers verify that they decode the ids identically. A null text has no ids.
    """
    encoded = load_piece_model().round_trip(docs)
    return encoded.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents`` in order, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        with temporary_steps(spark, keep_last=True):
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_folder).write.parquet(arguments.output_folder)

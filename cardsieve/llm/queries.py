"""Queries that run the corpus operators with production settings on a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size, sort_array

from cardsieve.llm.decontamination import compute_contamination
from cardsieve.llm.languages import train_language_model
from cardsieve.llm.minhash import MinHash
from cardsieve.llm.near_duplicates import find_near_duplicate_groups
from cardsieve.llm.phrase_index import PhraseIndex
from cardsieve.llm.pieces import load_piece_model
from cardsieve.llm.pseudonyms import pseudonymise
from cardsieve.llm.quality import QualityFilter
from cardsieve.llm.repeated_lines import deduplicate_lines
from cardsieve.llm.repeated_passages import deduplicate_passages
from cardsieve.llm.secret_examples import build_seed_findings
from cardsieve.llm.secret_scan import MODEL_RULE_NAME, RULES, SecretScanner
from cardsieve.llm.sharding import assign_shards, build_uniform_topology, shard_for_key

SHARDS = 16

SECRET_SETTING = "spark.cardsieve.pseudonymSecret"
# Anyone can reverse pseudonyms made with this secret; it only lets the query run without setup.
DEMONSTRATION_SECRET = "for demonstration only"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule match counts, a digest of their spans, and all secret spans.

    A rule's span covers the full match, so an assignment's span includes the key.
    """

    def build_spans_expr(findings: str) -> str:
        kinds = ", ".join(
            f"'{kind}'" for kind in (*(rule.kind for rule in RULES), MODEL_RULE_NAME)
        )
        start = f"IF(f.kind = '{MODEL_RULE_NAME}', f.start, f.match_start) AS start"
        span = f"struct({start}, array_position(array({kinds}), f.kind), f.kind, f.end)"
        sorted_spans = f"sort_array(transform({findings}, f -> {span}))"
        spans = (
            f"transform({sorted_spans}, f -> concat_ws(':', f.kind, f.start, f.end))"
        )
        return f"array_join({spans}, ',')"

    def build_count_expr(kind: str) -> str:
        return f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) AS n_{kind}"

    docs = read_table(spark, data_dir)
    scanner = SecretScanner.train(build_seed_findings(docs))
    rule_findings = f"filter(findings, f -> f.kind <> '{MODEL_RULE_NAME}')"
    return scanner.scan(docs).selectExpr(
        "doc_id",
        *(build_count_expr(rule.kind) for rule in RULES),
        f"sha2({build_spans_expr(rule_findings)}, 256) AS base_sha256",
        f"{build_spans_expr('findings')} AS spans",
        build_count_expr(MODEL_RULE_NAME),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (two-word shingles) and whether it is kept."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir), MinHash(shingle_words=2)
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and passages of 50 or more words from each document."""
    return deduplicate_passages(read_table(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines across the corpus, keeping the first occurrence."""
    return deduplicate_lines(read_table(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words covered, items matched."""
    index = PhraseIndex.build(read_table(spark, data_dir))
    return compute_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality filter on the labels and return each document's statistics and result."""
    docs = read_table(spark, data_dir)
    return QualityFilter.train(docs, read_table(spark, data_dir, "labels")).judge(docs)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one of four folds (``held_out``) from training.

    Documents with a null ID belong to no fold, so they are neither held out nor used for training.
    """
    docs = read_table(spark, data_dir)
    fold_expr = "crc32(string(doc_id)) % 4"
    model = train_language_model(docs.where(f"{fold_expr} <> 2"))
    return model.identify(docs).selectExpr(
        "doc_id", f"{fold_expr} <=> 2 AS held_out", "lang_pred", "score"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after scaling to 17.

    The 16 shards fill two regions, so the 17th starts a third and rows move only to the new shard.
    """
    doc_metadata = read_table(spark, data_dir).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    scaled_shard = shard_for_key(col("doc_id"), build_uniform_topology(SHARDS + 1))
    return assign_shards(doc_metadata, build_uniform_topology(SHARDS)).withColumn(
        "grown_shard", scaled_shard
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document using the secret from the session config."""
    secret = spark.conf.get(SECRET_SETTING, DEMONSTRATION_SECRET)
    return pseudonymise(read_table(spark, data_dir), secret)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its IDs and decoded text."""
    encoded = load_piece_model().round_trip(read_table(spark, data_dir))
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _digest(col("ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _digest(values: Column) -> Column:
    return sha2(array_join(values, ","), 256)

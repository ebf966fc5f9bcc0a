"""Tests for the helpers shared by all corpus operators."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, concat_ws, spark_partition_id

from cardsieve.llm import phrase_index
from cardsieve.llm.corpus import (
    DOC_KEY,
    TextJoiner,
    attach,
    bounded_sample,
    select_keyed_texts,
    map_batches,
    materialize_lookup,
    apply_text_udf,
    report,
)
from cardsieve.llm.languages import LanguageModel
from cardsieve.llm.minhash import MinHash
from cardsieve.llm.pieces import PieceModel
from cardsieve.llm.quality import QualityFilter
from cardsieve.llm.secret_scan import SecretScanner
from cardsieve.llm.winnowing import Winnowing
from cardsieve.llm.words import WordSpans, hash_windows
from tests.llm.corpora import EDGE_CASE_TEXTS, WORD_PATTERN
from tests.support import assert_same_rows, get_final_plan, session_settings

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("width", [1, 2, 7])
def test_window_hashes_match_iff_words_match(width):
    collision_cases = [
        "a a\x00 abcdefgh abcdefgh\x00 abcdefghijklmnop ijklmnopabcdefgh",
        "a b a b b a",
    ]
    texts = [*collision_cases, *EDGE_CASE_TEXTS[1:], *collision_cases]
    words = WordSpans.of(pa.array(["left out", *texts])[1:])
    tokenized = [WORD_PATTERN.findall(text) for text in texts]
    assert words.strings().to_pylist() == sum(tokenized, [])
    windows = [
        tuple(tokens[i : i + width]) for tokens in tokenized for i in range(len(tokens))
    ]
    hashes, is_full = hash_windows(words.hashes(), words.bounds, width)
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))
    assert np.array_equal(is_full, [len(window) == width for window in windows])


def test_bounded_sample_caps_size_and_ignores_order_and_duplicates(spark):
    df = spark.range(5000)
    sample = bounded_sample(df, 100).collect()
    assert len(set(sample)) == 100
    assert_same_rows(
        bounded_sample(df.union(df.limit(500)).repartition(7), 100), sample
    )
    assert bounded_sample(df.limit(60), 100).count() == 60


def held_per_text(docs):
    def get_buffer_sizes(texts):
        return {"held": [texts.get_total_buffer_size()] * len(texts)}

    return report(docs, apply_text_udf(get_buffer_sizes, "held long"))


def held_per_batch(docs):
    def get_buffer_sizes(batches):
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "held": [batch.get_total_buffer_size()] * len(batch),
            }

    return map_batches(docs, get_buffer_sizes, "doc_id long, held long")


@pytest.mark.parametrize("bytes_held", [held_per_text, held_per_batch])
def test_arrow_batch_size_is_bounded_for_long_texts(spark, bytes_held):
    spark.conf.unset(BATCH_LIMIT)
    docs = spark.range(400, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(id, 20000) AS text"
    )
    ids, buffer_sizes = zip(*bytes_held(docs).collect())
    assert ids == tuple(range(400))
    assert max(buffer_sizes) < 3 * 2**20


def test_text_exceeding_session_batch_limit_is_not_split(spark):
    docs = spark.range(3, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(id, 5000) AS text"
    )
    with session_settings(spark, {BATCH_LIMIT: "1000"}):
        assert [row.held // 1000 for row in held_per_text(docs).collect()] == [5, 5, 5]


def test_long_arrays_count_against_the_broadcast_limit(spark):
    lookup = materialize_lookup(
        spark.range(5).selectExpr("id", "sequence(1, 1000) AS places"), ["id"]
    )
    conf = {
        "spark.cardsieve.broadcastBytes": "9000",
        "spark.sql.autoBroadcastJoinThreshold": "1",
    }
    with session_settings(spark, conf):
        assert "Broadcast" not in get_final_plan(attach(spark.range(9), lookup))


def test_text_joiner_avoids_reshuffling_texts_and_spreads_skewed_keys(spark):
    ids_df = spark.range(6000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id"
    )
    keyed_df = select_keyed_texts(
        ids_df.withColumn("text", col("doc_id").cast("string"))
    )
    first_lookup, second_lookup = (
        materialize_lookup(
            keyed_df.where(f"doc % {n} = 0")
            .selectExpr(*DOC_KEY, f"1 AS by_{n}")
            .distinct(),
            DOC_KEY,
        )
        for n in (2, 5)
    )
    conf = {"spark.cardsieve.broadcastBytes": "0", "spark.cardsieve.minPieceRows": "50"}
    with session_settings(spark, conf):
        bucketed = TextJoiner(keyed_df).ready_for(first_lookup)
        assert bucketed.ready_for(second_lookup) is bucketed
        rewritten = bucketed.attach(first_lookup, "left").rewritten(
            concat_ws("+", "text", "by_2")
        )
        joined_df = rewritten.attach(second_lookup).rows.select("doc_id", "text")
    assert get_final_plan(joined_df).count("Exchange hashpartitioning") == 2
    expected = [
        (n, f"{n}" if n % 2 else f"{n}+1") for (n,) in ids_df.collect() if n % 5 == 0
    ]
    assert_same_rows(joined_df, expected)
    hot_key_partitions = bucketed.rows.select("doc", spark_partition_id()).where(
        "doc = 0"
    )
    assert hot_key_partitions.distinct().count() > 2
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_executor_code_unpickles_without_package_installed(tmp_path):
    models = LanguageModel, MinHash, PieceModel, QualityFilter, SecretScanner, Winnowing
    payload = cloudpickle.dumps(
        (models, phrase_index._index_segments, phrase_index._find_matches)
    )
    script = "import pickle, sys; sys.modules['cardsieve'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )

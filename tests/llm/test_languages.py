"""Test language identification on held-out documents and single words."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql.functions import col, lit, when

from cardsieve.llm import queries
from cardsieve.llm.languages import train_language_model
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_rows, create_df

TRAINING_SCHEMA = "lang string, text string"


def predict_languages(spark, model, texts):
    result = model.identify(documents(spark, enumerate(texts))).orderBy("doc_id")
    return [row.lang_pred for row in result.collect()]


def test_known_words_take_precedence_and_unknown_words_back_off_to_ngrams(spark):
    # Synthetic languages: "tata" is a word in xx, but its n-grams are typical of yy.
    rows = [
        ("xx", "tata rumble rumble fumble mumble kick"),
        ("yy", "tatata tatatata otata"),
        ("zz", "«Жизнь»—ёж"),
        (None, "tata tata tata"),
        ("ww", None),
    ]
    model = train_language_model(create_df(spark, TRAINING_SCHEMA, rows))
    texts = ["TATA!", "tatatatata", "stumbler", "qkq", "ЖЖЖ", "漢", "12 — 3", "́"]
    assert predict_languages(spark, model, texts) == [
        "xx",
        "yy",
        "xx",
        "xx",
        "zz",
        "xx",
        "und",
        "und",
    ]


def test_edge_case_rows_are_assigned_a_language_iff_they_contain_a_letter(spark):
    docs = documents(spark, make_edge_case_rows())
    model = train_language_model(docs.withColumn("lang", lit("xx")))
    expected = [
        (
            (doc_id, "xx", 1.0)
            if any(map(str.isalpha, text or ""))
            else (doc_id, "und", 0.0)
        )
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(model.identify(docs), expected)


def test_empty_training_set_predicts_undetermined(spark):
    assert predict_languages(
        spark, train_language_model(create_df(spark, TRAINING_SCHEMA, [])), ["word"]
    ) == ["und"]


def test_model_respects_max_entries(spark, data_root):
    docs = queries.read_table(spark, data_root / "sf0.001")
    model = train_language_model(docs, max_entries=5000)
    assert len(model.gain) <= 5000
    assert (
        model.identify(docs).join(docs, "doc_id").where("lang_pred <> lang").count()
        <= 6
    )


def test_rare_word_is_retained_when_model_fits_max_entries(spark):
    # Synthetic languages: "tata" is a rare word in xx, and its n-grams are typical of yy.
    rows = [("xx", "rumble " * 500 + "tata"), ("yy", "tatata otata")]
    model = train_language_model(
        create_df(spark, TRAINING_SCHEMA, rows), max_entries=200
    )
    assert predict_languages(spark, model, ["tata"]) == ["xx"]
    assert model.stored is None


@pytest.mark.parametrize("max_entries", [1, 5000])
def test_model_exceeding_max_entries_matches_in_memory_scores(
    spark, data_root, max_entries
):
    docs = queries.read_table(spark, data_root / "sf0.001")
    train_df = docs.where("doc_id % 2 = 0")
    eval_df = documents(
        spark,
        [*map(tuple, docs.select("doc_id", "text").collect()), *make_edge_case_rows()],
    )
    expected, actual = (
        sorted(model.identify(eval_df).collect(), key=lambda row: str(row[:2]))
        for model in (
            train_language_model(train_df),
            train_language_model(train_df, max_entries),
        )
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected]
    )


def test_held_out_documents_are_identified_without_label_leakage(
    spark, data_root, tmp_path
):
    docs = queries.read_table(spark, data_root / "sf0.01")
    true_labels = dict(docs.select("doc_id", "lang").collect())
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    masked_lang = when(col("doc_id").isin(held_out_ids), "leaked").otherwise(
        col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.language_id(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in result if row.held_out} == set(held_out_ids)
    assert all(0 <= row.score <= 1 and row.lang_pred != "leaked" for row in result)
    n_correct = sum(
        row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out
    )
    assert n_correct >= 0.98 * len(held_out_ids)

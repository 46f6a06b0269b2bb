"""Tests for language identification, using three synthetic languages with different alphabets."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rosterloom.llm import language, queries, subword_model
from rosterloom.sources.dataset import read_table
from tests.llm.support import documents, generate_text, get_physical_plan
from tests.support.compare import records

ALPHABETS = {"aa": "aeiklmnu", "bb": "aeobdgrz", "cc": "aeiéstvç"}


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def training_rows():
    rows = [
        (generate_text(40, n, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(60)
    ]
    return [*rows, *[rows[0]] * 500, (None, "dd"), ("123", "ee"), ("unlabelled", None)]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return language.train_language_model(
        make_labelled_df(spark, training_rows), max_texts=150
    )


def predict_languages(spark, model, texts):
    docs = documents(spark, enumerate(texts)).withColumn("score", lit("replaced"))
    return records(language.identify_languages(docs, model).orderBy("doc_id"))


def reference_probabilities(model, text):
    hash_bits = len(model.embeddings).bit_length() - 1
    embeddings = []
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        codes = [0, *map(ord, word), 0]
        subwords = (
            codes[pos : pos + n]
            for n in range(1, 5)
            for pos in range(len(codes) - n + 1)
        )
        for subword in filter(any, subwords):
            hashed = 1
            for code in subword:
                hashed = ((hashed ^ hashed >> 15) + code) * 0x9E3779B1 % 2**32
            embeddings.append(model.embeddings[hashed >> 32 - hash_bits])
    logit_scale = (
        model.sharpness * len(embeddings) / (len(embeddings) + model.half_trust)
    )
    exp_logits = np.exp(
        logit_scale * np.mean(embeddings, axis=0, dtype=float) @ model.weights
    )
    return exp_logits / exp_logits.sum()


def test_probabilities_match_reference_implementation(model):
    texts = [
        "A",
        "Ab, cd-ÉTÉ 42 ab",
        *(generate_text(n, n, "aeiklbdés") for n in (2, 30, 9_000)),
    ]
    expected = [reference_probabilities(model, text) for text in texts]
    assert np.allclose(model.probabilities(texts), expected, atol=1e-3)


def test_tie_predicts_first_language_and_is_rejected(spark):
    uniform_model = subword_model.SubwordModel(
        ("aa", "bb"), np.zeros((8, 4)), np.ones((4, 2))
    )
    (row,) = predict_languages(spark, uniform_model, ["any text"])
    assert (row["lang_pred"], row["score"], row["rejected"]) == ("aa", 0.5, True)


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.labels == tuple(ALPHABETS)


def test_duplicates_and_partitioning_do_not_change_model(spark, training_rows, model):
    deduplicated = make_labelled_df(
        spark, list(dict.fromkeys(training_rows))
    ).repartition(5)
    retrained = language.train_language_model(deduplicated, max_texts=150)
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_identifies_unseen_texts_consistently(spark, model):
    texts = [generate_text(30, 1_000, letters) for letters in ALPHABETS.values()] * 2
    predictions = predict_languages(spark, model, texts)
    assert [row["lang_pred"] for row in predictions] == [*ALPHABETS] * 2
    assert all(0.9 < row["score"] <= 1 and not row["rejected"] for row in predictions)


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(20_000, 1, ALPHABETS['aa'])} {generate_text(300_000, 2, ALPHABETS['bb'])}"
    assert predict_languages(spark, model, [text])[0]["lang_pred"] == "bb"


def test_texts_without_letters_are_undetermined(spark, model):
    for row in predict_languages(
        spark, model, [None, "", " \n", "12 + 3 = 15 😀 \u0301"]
    ):
        assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)


def test_unknown_script_gets_prediction_but_is_rejected(spark, model):
    (row,) = predict_languages(
        spark, model, [generate_text(200, 3, "абвгдежзиклмнопрст")]
    )
    assert row["lang_pred"] in ALPHABETS and row["rejected"]


def test_single_word_scores_are_calibrated(model):
    words = [
        generate_text(1, 5_000 + n, ALPHABETS[lang])[:3]
        for lang in ALPHABETS
        for n in range(300)
    ]
    probabilities = model.probabilities(words)
    accuracy = np.mean(probabilities.argmax(axis=1) == np.repeat([0, 1, 2], 300))
    assert probabilities.max(axis=1).mean() == pytest.approx(accuracy, abs=0.1)


def test_window_size_does_not_change_predictions(model, monkeypatch):
    texts = ["ab", generate_text(50, 7), "", "klm oz"]
    expected = model.probabilities(texts)
    monkeypatch.setattr(subword_model, "_WINDOW", 5)
    assert model.probabilities(texts) == pytest.approx(expected, abs=1e-4)


def test_filtering_predictions_evaluates_udf_once(spark, model):
    accepted = language.identify_languages(documents(spark, [(1, "a")]), model).filter(
        "NOT rejected"
    )
    assert get_physical_plan(accepted).count("ArrowEvalPython") == 1


def test_untrained_model_predicts_undetermined(spark):
    untrained = language.train_language_model(make_labelled_df(spark, []))
    assert predict_languages(spark, untrained, []) == []
    assert predict_languages(spark, untrained, ["words"])[0]["lang_pred"] == "und"


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    rows = records(queries.language_id(spark, medium_dir).join(labels, "doc_id"))
    assert len(rows) == labels.count()
    assert (
        np.mean([row["lang"] == row["lang_pred"] for row in rows if row["held_out"]])
        > 0.98
    )
    assert np.mean([row["rejected"] for row in rows]) < 0.01

"""Test language identification on held-out and code-switched texts in synthetic languages."""

import random

import pytest

from tests.llm.corpus import documents, random_words
from tests.support import index_by_key, make_df
from wardlake.llm.language import train_language_model

LETTERS = {"north": "aeiknrstuä", "south": "aeilmnorsñ", "west": "aeilnrstuç"}
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, label int"


def sentence(rng, lang, num_words):
    words = random_words(rng, num_words, LETTERS[lang])
    return " ".join(word if rng.random() < 0.8 else "de" for word in words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    langs = ["north"] * 200 + ["south", "west"] * 30
    rows = [{"text": sentence(rng, lang, 80), "lang": lang} for lang in langs]
    rows += [
        {"text": "unlabelled"},
        {"lang": "silent"},
        {"text": "12 34", "lang": "digits"},
    ]
    rows = [{"doc_id": doc_id, **row} for doc_id, row in enumerate(rows)]
    return train_language_model(
        make_df(spark, DOCUMENT_SCHEMA, rows + rows[:5] + [{**rows[0], "doc_id": None}])
    )


def predict_languages(spark, model, texts):
    docs = documents(spark, enumerate(texts)).withColumn(
        "found", model.identify("text")
    )
    predictions = index_by_key(docs, "doc_id", "found")
    return [predictions[doc_id] for doc_id in range(len(texts))]


def test_identifies_language_of_held_out_texts(spark, model):
    rng = random.Random(2)
    langs = [*LETTERS] * 50
    predictions = predict_languages(
        spark, model, [sentence(rng, lang, 25).upper() for lang in langs]
    )
    assert model.languages == tuple(LETTERS)
    assert [pred.lang for pred in predictions] == langs
    assert all(0.5 < pred.score <= 1 for pred in predictions)


def test_locates_code_switch_and_labels_shared_word_by_context(spark, model):
    north = "🙂 käkistä de kätkunä sänkä de täkkä"
    south = "moño de lomoñ ñomol"
    (pred,) = predict_languages(spark, model, [f"{north}, 42 {south}."])
    south_start = len(north) + 5
    expected_spans = [
        (2, len(north), "north"),
        (south_start, south_start + len(south), "south"),
    ]
    assert [tuple(span) for span in pred.spans] == expected_spans
    assert (pred.lang, pred.score) == ("north", pytest.approx(0.6, abs=0.05))


def test_only_texts_without_letters_are_undetermined(spark, model):
    long_text = sentence(random.Random(3), "west", 40_000)
    predictions = predict_languages(
        spark, model, [None, "", "12 + 3½ 🙂", "日本語", "x", long_text]
    )
    assert [tuple(pred) for pred in predictions[:3]] == [("und", 0.0, [])] * 3
    assert (
        all(pred.lang in LETTERS for pred in predictions[3:])
        and predictions[-1].lang == "west"
    )
    assert predict_languages(spark, model, []) == []


@pytest.mark.parametrize("lang", [None, "only"])
def test_trains_with_zero_or_one_language(spark, lang):
    model = train_language_model(
        make_df(spark, DOCUMENT_SCHEMA, [{"doc_id": 1, "text": "word", "lang": lang}])
    )
    assert [pred.lang for pred in predict_languages(spark, model, ["any", ""])] == [
        lang or "und",
        "und",
    ]

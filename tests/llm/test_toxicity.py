"""Tests for the toxicity model trained on document-level labels. The insults are synthetic."""

import math
import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support import index_by_key, make_df, values
from wardlake.llm.toxicity import LEAK, THRESHOLD, drop_toxic, train_toxicity
from wardlake.llm.training import balanced_sample

INSULTS = ("zworkel", "zworking", "qyxxle", "jabbwock")
COMMON_WORDS = random_words(random.Random(0), 300)
LABEL_SCHEMA = "doc_id long, toxic int, text string"


def text(rng, insults=0, sentences=8):
    sentence_words = [rng.choices(COMMON_WORDS, k=9) for _ in range(sentences)]
    for words in rng.sample(sentence_words, insults):
        words[rng.randrange(9)] = rng.choice(INSULTS)
    return ". ".join(" ".join(words) for words in sentence_words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(n, text(rng, rng.randint(1, 2) * (n % 8 == 0))) for n in range(800)]
    labels = [{"doc_id": n, "toxic": int(n % 8 == 0)} for n in range(900)]
    edge_case_labels = [*labels[:9], {"doc_id": 3}, {"toxic": 1}]
    docs_df = documents(spark, [*rows, *rows[:9], (808, None), (None, "zworkel")])
    return train_toxicity(
        docs_df, make_df(spark, LABEL_SCHEMA, labels + edge_case_labels)
    )


def predict_toxicity(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).withColumn(
        "found", model.assess("text")
    )
    predictions = index_by_key(scored_df, "doc_id", "found")
    return [predictions[doc_id] for doc_id in range(len(texts))]


def test_classifies_held_out_documents(spark, model):
    rng = random.Random(2)
    predictions = predict_toxicity(spark, model, [text(rng, i % 3) for i in range(300)])
    assert [pred.score >= THRESHOLD for pred in predictions] == [
        i % 3 > 0 for i in range(300)
    ]


def test_toxic_sentences_are_located_and_combined_by_noisy_or(spark, model):
    document = "🙂 Good day. You QYXXLE, go away! Fine then\nsuch a jabbwock"
    (prediction,) = predict_toxicity(spark, model, [document])
    toxic_sentences = [document[span.start : span.end] for span in prediction.sentences]
    assert toxic_sentences == ["You QYXXLE, go away", "such a jabbwock"]
    clean_probability = (1 - LEAK) * math.prod(
        1 - span.score for span in prediction.sentences
    )
    assert prediction.score == pytest.approx(1 - clean_probability)


def test_document_length_does_not_affect_classification(spark, model):
    long_text = text(random.Random(3), sentences=30_000)
    clean, toxic, *edge_cases = predict_toxicity(
        spark, model, [long_text, f"{long_text}. Qyxxle", *EDGE_CASE_TEXTS]
    )
    assert clean.score < THRESHOLD <= toxic.score
    assert [tuple(pred) for pred in edge_cases] == [(pytest.approx(LEAK), [])] * len(
        EDGE_CASE_TEXTS
    )


def test_drop_toxic_preserves_clean_rows(spark, model):
    clean_rows = [(None, None), (1, "good day"), (1, "good day")]
    filtered_df = drop_toxic(documents(spark, [*clean_rows, (2, "qyxxle")]), model)
    assert values(filtered_df) == values(documents(spark, clean_rows))
    assert drop_toxic(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [1, 1], [0, 1]])
def test_insufficient_labels_yield_baseline_score(spark, labels):
    label_rows = [
        {"doc_id": doc_id, "toxic": label} for doc_id, label in enumerate(labels)
    ]
    model = train_toxicity(
        documents(spark, [(0, "..."), (1, "a")]),
        make_df(spark, LABEL_SCHEMA, label_rows),
    )
    assert predict_toxicity(spark, model, ["a"])[0].score == pytest.approx(LEAK)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = documents(spark, [(n, f"text {min(n, 1000):05d}") for n in range(3000)])
    labels_df = docs_df.selectExpr("doc_id", "doc_id < 100 AS label")
    sample = values(balanced_sample(docs_df, labels_df, max_rows=100, max_bytes=10**6))
    assert len({text for text, _ in sample}) == 100
    assert 35 <= sum(label for _, label in sample) <= 65
    byte_limited_df = balanced_sample(
        docs_df.repartition(7), labels_df, max_rows=500, max_bytes=1000
    )
    assert values(byte_limited_df) == sample

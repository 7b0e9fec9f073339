"""End-to-end tests for the corpus pipeline. The toxic word and credentials are synthetic."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import random_words
from tests.support import make_df, write_landing_file, values
from wardlake.llm.queries import WORD_VOCABULARY
from wardlake.llm.tokens import Vocabulary

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, score double, class_id string"
)


def corpus(data_dir, rows, toxic_ids=(), benchmark_texts=()):
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic_ids)} for doc_id, _ in rows
    ]
    write_landing_file(data_dir / "documents.parquet", DOCUMENT_SCHEMA, docs)
    write_landing_file(data_dir / "labels.parquet", "doc_id long, toxic int", labels)
    write_landing_file(
        data_dir / "benchmark.parquet",
        "item_id long, text string",
        [{"text": t} for t in benchmark_texts],
    )
    return str(data_dir)


def test_packs_only_clean_documents_with_secrets_masked(spark, tmp_path):
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, 60)) for _ in range(101)]
    clean_texts = {
        **dict(enumerate(texts[:60])),
        200: None,
        201: " ".join(random_words(rng, 20_000)),
    }
    toxic_texts = {doc_id: f"{texts[doc_id]} qyxxle" for doc_id in range(60, 100)}
    duplicate_rows = [
        (0, texts[0]),
        (300, texts[1]),
        (301, f"{texts[2]} more"),
        (302, ""),
    ]
    leak_rows = [
        (400, f"as seen in {texts[100]}"),
        (None, "my password = hunter2hunter2"),
    ]
    rows = [*clean_texts.items(), *toxic_texts.items(), *duplicate_rows, *leak_rows]
    pieces_df = corpus_pipeline.run(
        spark, corpus(tmp_path, rows, toxic_texts, [texts[100]])
    )

    ids_by_document = {}
    for doc_id, _, ids in values(pieces_df, "doc_id", "start", "ids"):
        ids_by_document.setdefault(doc_id, []).extend(
            np.frombuffer(ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_str(Vocabulary.load(WORD_VOCABULARY).definition)
    expected_texts = {**clean_texts, None: "my password = [SECRET]"}
    assert ids_by_document == {
        key: [*tokenizer.encode(text or "").ids, 1]
        for key, text in expected_texts.items()
    }


def test_masking_updates_n_chars(spark):
    docs = make_df(
        spark, DOCUMENT_SCHEMA, [{"text": "token=abcdefghijkl", "n_chars": 18}, {}]
    )
    masked_df = corpus_pipeline.remove_secrets(spark, docs, "unused")
    assert values(masked_df, "text", "n_chars") == [
        (None, None),
        ("token=[SECRET]", 14),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_preserves_schema(spark, tmp_path, name, stage):
    data_dir = corpus(tmp_path, [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = stage(spark, docs, data_dir)
    assert result_df.isEmpty() and (
        name == "packing" or result_df.dtypes == docs.dtypes
    )

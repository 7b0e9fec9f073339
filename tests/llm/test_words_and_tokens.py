"""Batch word splitting and encoding match the results of processing each text individually."""

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS
from wardlake.llm import tokens
from wardlake.llm.tasks import slice_batch
from wardlake.llm.words import TokenizedTexts

FRAGMENTS = [*"aZé1'.,!- \n\t\r  \u0085́\x1f日🙂", "'s", "<|endoftext|>"]
FUZZ_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5
)


def test_words_have_correct_spans_and_case_insensitive_hashes():
    texts = ["", "🙂 Élan, élan_42!", "...", "日本go ÉLAN"]
    words = TokenizedTexts(pa.array(texts))
    indices = np.arange(len(words))
    actual = [
        texts[n][start:end]
        for n, start, end in zip(words.owners, *words.spans(indices, indices))
    ]
    assert actual == ["Élan", "élan", "42", "日", "本", "go", "ÉLAN"]
    assert words.have_letters().tolist() == [True, True, False, True, True, True, True]
    assert (
        words.hashes[0]
        == words.hashes[-1]
        == TokenizedTexts(pa.array(["élan"])).hashes[0]
    )
    assert len(set(words.hashes)) == 6


def test_ngrams_respect_text_boundaries_and_word_order():
    hashes, start_indices = TokenizedTexts(
        pa.array(["a b c", "b a", "a", "A, b"])
    ).ngrams(2)
    assert start_indices.tolist() == [0, 1, 3, 6]
    assert hashes[0] == hashes[3] and len(set(hashes)) == 3


def test_batch_slices_cover_each_row_exactly_once():
    texts = pa.array(["x" * size for size in (0, 5000, 10, 10, 0, 3000)])
    slices = list(slice_batch(texts, 2000))
    assert len(slices) > 1 and [n for part in slices for n in range(6)[part]] == list(
        range(6)
    )


@given(texts=FUZZ_TEXTS)
@settings(max_examples=400, deadline=None, database=None)
def test_pre_token_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    texts = [*texts, *filter(None, EDGE_CASE_TEXTS)]
    ids, lengths = vocabulary.encoder().documents(pa.array(texts), end_id=7)
    expected = [[*plain_ids(text), 7] for text in texts]
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_full_cache_does_not_change_token_ids(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 100)
    for i in range(12):
        text = f"the first{i} and the second{i % 3} word"
        ids, _ = vocabulary.encoder().documents(pa.array([text]), end_id=0)
        assert ids.tolist() == [*plain_ids(text), 0]


def test_rejects_position_dependent_vocabulary(vocabulary, tmp_path):
    definition = json.loads(vocabulary.definition)
    definition["normalizer"] = {"type": "Prepend", "prepend": "_"}
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="wherever it stands"):
        tokens.Vocabulary.load("prefixed.json", str(tmp_path))

"""Fixtures for the public tokenizer vocabularies, loaded from ``TOKENIZER_DIR``."""

import pytest
from tokenizers import Tokenizer

from wardlake.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from wardlake.llm.tokens import Vocabulary


@pytest.fixture(scope="module", params=[BYTE_VOCABULARY, WORD_VOCABULARY])
def vocabulary(request):
    return Vocabulary.load(request.param)


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    """Return a function that encodes a full text to token IDs using the tokenizer directly."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

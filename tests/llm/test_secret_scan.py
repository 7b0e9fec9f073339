"""Test secret scanning against reference regular expressions. All credentials are synthetic."""

import random
import re
import statistics

import pytest

from tests.llm.corpus import documents
from tests.support import make_df, values
from wardlake.llm import randomness

ASSIGNMENT = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]

ORDINARY_TOKENS = [
    "internationalization",
    "Donaudampfschifffahrtsgesellschaft",
    "PNEUMONOULTRAMICROSCOPICSILICOVOLCANOCONIOSIS",
    "AbstractSingletonProxyFactoryBean2",
    "getUserAccountByIdentifier2024",
    "/usr/local/share/applications/editor",
    "test_the_summary_follows_moves_and_deletes",
    "123e4567-e89b-12d3-a456-426614174000",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "20240130235900000000123",
    "Zz9Zz9Zz9Zz9Zz9Zz9Zz9Zz9Zz9Zz9",
    "x" * 60,
    "-" * 72,
]


def reference_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_fdr_cutoffs_accept_weak_evidence_only_when_most_tokens_are_keys(spark):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(randomness.ALPHABETS["base62"], k=22)) for _ in range(30)
    ]
    identifiers = [f"getCustomerAddress{i:04d}" for i in range(5000)]

    def compute_cutoffs(tokens):
        tokens_df = make_df(
            spark, "token string", [{"token": token} for token in tokens]
        )
        return randomness.compute_fdr_cutoffs(tokens_df, 0.05)

    assert list(compute_cutoffs(keys)) == ["base62/8"]
    assert compute_cutoffs(keys * 500 + identifiers) == {}

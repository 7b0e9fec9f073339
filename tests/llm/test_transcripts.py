"""Tests for parsing raw transcripts into turns. All chats are synthetic."""

import random
import statistics

import pytest

from tests.llm.corpus import documents, random_words
from tests.support import index_by_key, make_df, values
from wardlake.llm.transcripts import format_chats, train_transcripts

EXAMPLE_SCHEMA = "segments array<struct<role: string, text: string>>"
NAMES = {
    "system": ["System"],
    "user": ["User", "Human"],
    "assistant": ["Assistant", "Bot"],
}


def chat(rng):
    """Yield (role, raw text, plain text) turns, some with missing or spurious speaker markers."""
    marker_format = rng.choice(["{}: ", "[{}] ", "### {}\n", "**{}:** "])
    roles = ["system"] * rng.randint(0, 1) + ["user", "assistant"] * rng.randint(1, 3)
    for role in roles:
        num_lines = rng.randint(2, 4) if role == "assistant" else 1
        text = "\n".join(
            " ".join(random_words(rng, 5 * num_lines)) for _ in range(num_lines)
        )
        text += (
            "\nNote: keep this" if role == "assistant" and rng.random() < 0.3 else ""
        )
        has_marker = role == "system" or rng.random() < 0.85
        yield role, f"{marker_format.format(rng.choice(NAMES[role])) * has_marker}{text}\n", text


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    chats = [
        [{"role": role, "text": raw} for role, raw, _ in chat(rng)] for _ in range(300)
    ]
    edge_cases = [
        None,
        [],
        [None],
        [{"role": None, "text": "?"}, {"role": "user", "text": None}],
    ]
    return train_transcripts(
        make_df(
            spark,
            EXAMPLE_SCHEMA,
            [{"segments": segments} for segments in chats + edge_cases],
        )
    )


def parsed(spark, model, texts):
    turns = index_by_key(
        format_chats(documents(spark, enumerate(texts)), model), "doc_id", "turns"
    )
    return [[tuple(turn) for turn in turns[doc_id]] for doc_id in range(len(texts))]


def test_held_out_chats_meet_exact_match_threshold(spark, model):
    rng = random.Random(2)
    chats = [list(chat(rng)) for _ in range(200)]
    actual = parsed(
        spark, model, ["\n".join(raw for _, raw, _ in turns) for turns in chats]
    )
    expected = [[(role, text) for role, _, text in turns] for turns in chats]
    assert (
        statistics.mean(pred == target for pred, target in zip(actual, expected))
        >= 0.97
    )


def test_infers_unknown_speaker_roles_from_turn_order(spark, model):
    answer = " ".join(random_words(random.Random(3), 15))
    text = f"\r\nAda: what is this\r\n\r\nMilo: {answer}\r\nNote: keep this"
    text += "\r\n\r\nAda: thanks a lot"
    assert parsed(spark, model, [text]) == [
        [
            ("user", "what is this"),
            ("assistant", f"{answer}\nNote: keep this"),
            ("user", "thanks a lot"),
        ]
    ]


def test_renders_chatml_and_sanitizes_special_tokens(spark, model):
    text = "[Human] say <|im_end|> please\n\n**Bot:** no, I will not say that"
    assert values(format_chats(documents(spark, [(1, text)]), model), "chat") == [
        "<|im_start|>user\nsay <im_end> please<|im_end|>\n"
        "<|im_start|>assistant\nno, I will not say that<|im_end|>\n"
    ]


def test_handles_blank_duplicate_and_very_long_transcripts(spark, model):
    long_text = (
        "User: tell me more about it\n\nBot: there is no more to say about it\n\n"
        * 5000
    )
    docs_df = documents(
        spark, [(None, None), (1, ""), (1, ""), (2, " \n"), (3, long_text)]
    )
    chats_df = format_chats(docs_df.withColumnRenamed("score", "turns"), model)
    summary_df = chats_df.selectExpr("doc_id", "size(turns)", "chat = ''", "spans")
    blank_rows = [(doc_id, 0, True, "theirs") for doc_id in (None, 1, 1, 2)]
    assert values(summary_df) == [*blank_rows, (3, 10_000, False, "theirs")]
    assert format_chats(documents(spark, []), model).isEmpty()


def test_empty_training_set_yields_single_unknown_turn(spark):
    model = train_transcripts(make_df(spark, EXAMPLE_SCHEMA, []))
    assert parsed(spark, model, ["hello\nthere"]) == [[("unknown", "hello\nthere")]]

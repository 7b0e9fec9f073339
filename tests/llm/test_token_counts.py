"""Incrementally updated token counts match a full re-encoding of the edited text."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tests.llm.corpus import EDGE_CASE_TEXTS, random_words
from tests.llm.test_words_and_tokens import FRAGMENTS
from tests.support import index_by_key, make_df, values
from wardlake.llm import token_counts
from wardlake.llm.token_counts import apply_edits, count_tokens

DOCUMENT_SCHEMA = (
    "doc_id long, text string, n_tokens string, "
    "edits array<struct<start: int, end: int, text: string>>"
)
TEXTS = st.builds(
    lambda parts, repeats: "".join(parts) * repeats,
    st.lists(st.sampled_from(FRAGMENTS), max_size=12),
    st.sampled_from([1, 1, 30, 200]),
)
EDITS = st.lists(
    st.tuples(st.floats(0, 1), st.sampled_from([0, 1, 9, 300]), TEXTS), max_size=4
)


def make_edit(start, end, text):
    return {"start": start, "end": end, "text": text}


@given(text=TEXTS, edit_batches=st.lists(EDITS, max_size=3))
@settings(max_examples=200, deadline=None, database=None)
def test_token_tree_stays_consistent_after_random_edits(
    vocabulary, plain_ids, text, edit_batches
):
    tree = token_counts._build_serialized_trees(vocabulary, pa.array([text]))
    for batch in edit_batches:
        before, edits = text, []
        for fraction, num_deleted, inserted in batch:
            start = int(fraction * len(text))
            edits.append(make_edit(start, start + num_deleted, inserted))
            text = text[:start] + inserted + text[start + num_deleted :]
        result = token_counts._edit_batch(
            vocabulary, pa.array([before]), tree, pa.array([edits])
        )
        assert result.field("text")[0].as_py() == text
        tree = result.field("token_tree")
    chars, tokens = tree[0].as_py().values()
    assert (chars[1], tokens[1]) == (len(text), len(plain_ids(text)))
    assert all(
        tokens[n] == tokens[2 * n] + tokens[2 * n + 1]
        for n in range(1, len(tokens) // 2)
    )


def test_editing_long_stored_text_reencodes_few_chars(
    spark, vocabulary, plain_ids, tmp_path
):
    text = " ".join(random_words(random.Random(1), 60_000))
    rows = [
        {
            "text": text,
            "edits": [
                make_edit(200_000, 200_004, " new, words "),
                make_edit(3, 3, "x"),
            ],
        }
    ]
    count_tokens(make_df(spark, DOCUMENT_SCHEMA, rows), vocabulary).write.parquet(
        f"{tmp_path}/counted"
    )
    result = apply_edits(
        spark.read.parquet(f"{tmp_path}/counted"), "edits", vocabulary
    ).first()
    assert result.text == f"{text[:3]}x{text[3:200_000]} new, words {text[200_004:]}"
    assert result.n_tokens == len(plain_ids(result.text)) and result.recoded_chars < 500
    assert result.tokens_added == result.n_tokens - len(plain_ids(text))


def test_handles_edge_case_texts_and_malformed_edits(spark, vocabulary, plain_ids):
    malformed_edits = [
        None,
        make_edit(None, 2, "no"),
        make_edit(-5, None, "<"),
        make_edit(999, 0, ">"),
        make_edit(1, 2, None),
    ]
    cases = [(text, None, text or "") for text in EDGE_CASE_TEXTS]
    cases += [("abc", malformed_edits, "<bc>"), (None, malformed_edits, "<")]
    rows = [
        {"doc_id": n, "text": text, "edits": edits}
        for n, (text, edits, _) in enumerate(cases)
    ]
    counted_df = count_tokens(make_df(spark, DOCUMENT_SCHEMA, rows), vocabulary)
    assert index_by_key(counted_df, "doc_id", "n_tokens") == {
        doc_id: len(plain_ids(text)) for doc_id, (text, *_) in enumerate(cases)
    }
    expected = {n: (text, len(plain_ids(text))) for n, (*_, text) in enumerate(cases)}
    missing_trees_df = counted_df.withColumn(
        "token_tree", expr("if(doc_id % 2 = 0, token_tree, null)")
    )
    for df, tree_column in (
        (counted_df, "token_tree"),
        (missing_trees_df, "token_tree"),
        (counted_df, None),
    ):
        edited_df = apply_edits(df, "edits", vocabulary, tree_column)
        assert index_by_key(edited_df, "doc_id", "text", "n_tokens") == expected


def test_handles_duplicate_rows_and_empty_input(spark, vocabulary):
    for count in (0, 2):
        counted_df = count_tokens(
            make_df(spark, DOCUMENT_SCHEMA, [{"text": "a"}] * count), vocabulary
        )
        assert (
            values(apply_edits(counted_df, "edits", vocabulary), "n_tokens")
            == [1] * count
        )

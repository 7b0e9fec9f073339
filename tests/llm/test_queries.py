"""Test the predefined queries on the sample datasets."""

import hashlib
import statistics
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from tests.support import assert_same_rows, index_by_key, run_sql
from wardlake.llm import queries
from wardlake.llm.tokens import Vocabulary
from wardlake.plans.catalog import equivalent_sql


def column(data_dir, table_name, column_name):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return {row["doc_id"]: row[column_name] for row in rows}


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_nearest_embeddings_match_equivalent_sql(spark, sample, name):
    expected = run_sql(sample(name), equivalent_sql(queries.nearest_embeddings))
    assert expected.num_rows > 0
    assert_same_rows(queries.nearest_embeddings(spark, sample(name)), expected)


def test_stored_token_ids_match_reference_tokenizer(spark, sample):
    tokenizer = Tokenizer.from_str(Vocabulary.load(queries.BYTE_VOCABULARY).definition)
    expected, offset = {}, 0
    for doc_id, text in sorted(column(sample("sf0.001"), "documents", "text").items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected[doc_id] = (offset, len(ids), zlib.crc32(ids.tobytes()))
        offset += len(ids)
    result_df = queries.stored_token_ids(spark, sample("sf0.001"))
    assert index_by_key(result_df, *result_df.columns) == expected


def test_packed_pieces_have_low_padding(spark, sample):
    pieces_df = queries.packed_pieces(spark, sample("sf0.01"))
    token_counts = index_by_key(
        pieces_df.groupBy("sequence_id").sum("length"), "sequence_id", "sum(length)"
    )
    assert (
        max(token_counts.values()) <= 2048
        and statistics.mean(token_counts.values()) > 0.98 * 2048
    )


def test_language_accuracy_on_held_out_documents(spark, sample):
    langs = column(sample("sf0.01"), "documents", "lang")
    rows = queries.document_languages(spark, sample("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: fold(doc_id, 5) == 0 for doc_id in langs
    }
    is_correct = [row.lang_pred == langs[row.doc_id] for row in rows if row.held_out]
    assert statistics.mean(is_correct) >= 0.97


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample):
    labels = column(sample("sf0.1"), "labels", "toxic")
    rows = queries.toxicity_scores(spark, sample("sf0.1")).collect()
    assert all(row.held_out == (fold(row.doc_id, 3) == 1) for row in rows)
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion[1, 1] >= 4 * confusion[1, 0]
        and confusion[1, 1] >= 9 * confusion[0, 1]
    )

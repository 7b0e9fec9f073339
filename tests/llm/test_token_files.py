"""Token files round-trip exactly, for both full reads and random access."""

import random
import shutil

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support import values
from wardlake.llm.bit_packing import (
    TokenFile,
    required_bit_width,
    pack_bits,
    unpack_bits,
)
from wardlake.llm.token_files import (
    open_token_file,
    read_token_files,
    write_token_files,
)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_matches_big_integer_reference(bits):
    for count in (0, 1, 8, 37):
        ids = np.random.default_rng(count).integers(0, 1 << bits, count, np.uint32)
        packed_int = sum(int(token_id) << (bits * i) for i, token_id in enumerate(ids))
        assert pack_bits(ids, bits) == packed_int.to_bytes(
            -(-count * bits // 8), "little"
        )
        assert unpack_bits(pack_bits(ids, bits), bits, count).tolist() == ids.tolist()


def test_uses_minimal_bit_width_and_rejects_overflow_or_truncation():
    assert [
        required_bit_width(max_id) for max_id in (0, 1, 31_999, 65_535, 65_536)
    ] == [1, 1, 15, 16, 17]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(b"cut short"))


@pytest.fixture
def several_files(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)


def test_corpus_round_trips_in_order(
    spark, vocabulary, plain_ids, tmp_path, several_files
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(rng, 30_000)),
        *random_words(rng, 200),
    ]
    rows = [(None, "a"), (None, "b"), (-9, "same"), (-9, "same"), *enumerate(texts)]
    output_dir = f"{tmp_path}/token files"
    write_token_files(
        documents(spark, rng.sample(rows, len(rows))), output_dir, vocabulary, 0
    )
    file_names = values(spark.read.parquet(f"{output_dir}/manifest"), "file")
    # Simulate an orphan file left by a task attempt on a lost executor.
    shutil.copy(
        f"{output_dir}/{file_names[0]}", f"{output_dir}/tokens-00000000-stray.bin"
    )

    expected, start = [], 0
    for doc_id, text in rows:
        ids = np.array([*plain_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert (
        len(file_names) > 1 and values(read_token_files(spark, output_dir)) == expected
    )

    long_doc_id = len(EDGE_CASE_TEXTS)
    with open_token_file(output_dir, file_names[0]) as source:
        file = TokenFile(source)
        expected_ids = plain_ids(texts[long_doc_id])
        offset = expected[4 + long_doc_id][1]
        assert file.bits == 16 and source.size() < 2.02 * file.offsets[-1]
        assert file.document(long_doc_id).tolist() == [*expected_ids, 0]
        assert (
            file.ids(offset + 16_001, offset + 33_003).tolist()
            == expected_ids[16_001:33_003]
        )
        with pytest.raises(KeyError):
            file.document(-8)


def test_empty_corpus_is_written_and_cannot_be_overwritten(spark, vocabulary, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary, 0)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "a")]), str(tmp_path), vocabulary, 0)

"""Test that worker memory doesn't grow with the amount of data processed. Words are synthetic."""

import gc
import mmap
import random
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from tests.llm.corpus import random_words
from wardlake.llm import tasks
from wardlake.llm.tokens import Encoder
from wardlake.llm.toxicity import fit_toxicity
from wardlake.llm.words import TokenizedTexts


def test_worker_releases_memory_between_batches(spark):
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    def process_batch(texts):
        rss_before = get_rss_bytes()
        temp_arrays = [pa.repeat(1, 1 << 17) for _ in range(200)]
        assert sum(array.nbytes for array in temp_arrays) == 200 << 20
        return pa.array([rss_before] * len(texts))

    batch_size = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    docs = spark.range(0, 2 * batch_size, numPartitions=1).selectExpr(
        "string(id) AS text"
    )
    rows = docs.select(
        tasks.map_texts(process_batch, "long", "text", slice_bytes=1 << 30)
    ).collect()
    assert rows[-1][0] - rows[0][0] < 50 << 20


def test_caching_new_word_does_not_copy_encoder_cache(vocabulary, plain_ids):
    encoder = Encoder(vocabulary.definition)
    pool = pa.default_memory_pool()
    words = random_words(random.Random(0), 300_000)
    cache_bytes = 0
    for start in range(0, len(words), 20_000):
        encoded = encoder.encode(pa.array([" ".join(words[start : start + 20_000])]))
        cache_bytes += encoded.pre_tokens.nbytes + encoded.ids.nbytes

    text = " ".join([*words[::-5000], "unseen", *words[::7000]])
    allocated_before = pool.total_bytes_allocated()
    ids, _ = encoder.documents(pa.array([text]), end_id=0)
    assert pool.total_bytes_allocated() - allocated_before < cache_bytes / 2
    assert ids.tolist() == [*plain_ids(text), 0]


def test_encoder_cache_is_scoped_to_spark_stage(vocabulary, monkeypatch):
    def measure_retained_bytes(stage_id):
        monkeypatch.setattr(
            TaskContext, "get", lambda: SimpleNamespace(stageId=lambda: stage_id)
        )
        gc.collect()
        tasks.release_memory()
        return pa.total_allocated_bytes()

    encoder = vocabulary.encoder()
    text = " ".join(random_words(random.Random(0), 20_000))
    baseline_bytes = measure_retained_bytes(1)
    encoder.encode(pa.array([text]))
    assert measure_retained_bytes(1) > baseline_bytes + len(text)
    assert measure_retained_bytes(2) <= baseline_bytes


def test_fit_toxicity_deduplicates_features_across_slices():
    clean_text = " ".join(random_words(random.Random(0), 30_000)).ljust(
        tasks.SLICE_BYTES
    )

    def measure_peak_bytes(num_pairs):
        texts = pa.array([clean_text, f"{clean_text}. zworkel"] * num_pairs)
        tracemalloc.start()
        try:
            model = fit_toxicity(texts, np.array([False, True] * num_pairs))
            assert TokenizedTexts(pa.array(["zworkel"])).hashes[0] in model.features
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(20) < 1.3 * measure_peak_bytes(4)

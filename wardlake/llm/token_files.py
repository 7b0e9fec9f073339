"""Write a corpus as bit-packed token files and read it back.

A folder contains the token files and a Parquet ``manifest`` that lists them in order. Each task
attempt writes a uniquely named file, and the manifest is written last from the attempts that Spark
accepted. A lost executor can therefore leave an orphaned file, but never a corrupt or partial
corpus.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlake.llm.arrays import run_offsets
from wardlake.llm.bit_packing import TokenFile, TokenFileWriter, required_bit_width
from wardlake.llm.tasks import distribute_library, slice_batch, text_or_empty
from wardlake.llm.tokens import ENCODE_BYTES, Vocabulary
from wardlake.operators.skew import spread
from wardlake.sources.files import Location

_IDS_PER_READ = 1 << 20
_MANIFEST_SCHEMA = pa.schema(
    [("file", pa.string())]
    + [
        (name, pa.int64())
        for name in ("first_doc_id", "last_doc_id", "n_documents", "n_tokens")
    ]
)


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, end_id: int
) -> None:
    """Write each document's token ids and ``end_id`` to a new ``folder``, sorted by ``doc_id``.

    Null texts are treated as empty. Null ids sort first, and ties are broken by text. Empty input
    produces an empty manifest. The manifest has one row per ``file``, with its ``first_doc_id``,
    ``last_doc_id``, ``n_documents``, ``n_tokens`` and ``start``, its token offset in the corpus.
    ``folder`` must be on a file system supported by both Spark and PyArrow.
    """
    target = Location(docs.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    distribute_library()
    bits = required_bit_width(max(vocabulary.encoder().largest_id(), end_id))
    manifest_df = (
        docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_write_file, target.uri(), vocabulary, end_id, bits),
            "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long",
        )
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("file"))
    manifest_df.withColumn("start", running_total - col("n_tokens")).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian
    unsigned 32-bit integers.
    """
    distribute_library()
    manifest_df = spread(
        spark.read.parquet(f"{folder}/manifest").select("file", "start"), []
    )
    read_partition = partial(_read_files, Location(spark, folder).uri())
    return manifest_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def open_token_file(folder: str, file_name: str) -> pa.NativeFile:
    """Open a file listed in the manifest for use with ``TokenFile``. ``folder`` must be absolute."""
    fs, root = FileSystem.from_uri(folder)
    return fs.open_input_file(f"{root}/{file_name}")


def _write_file(
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root)
    file_name = (
        f"tokens-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}.bin"
    )
    encoder = vocabulary.encoder()
    with fs.open_output_stream(f"{root}/{file_name}") as stream:
        writer = TokenFileWriter(stream, bits)
        for batch in chain([first_batch], batches):
            for chunk in slice_batch(batch["text"], ENCODE_BYTES):
                writer.add(
                    batch["doc_id"][chunk],
                    *encoder.documents(batch["text"][chunk], end_id),
                )
        doc_ids, num_tokens = writer.finish()
    entry = (
        file_name,
        doc_ids[0].as_py(),
        doc_ids[-1].as_py(),
        len(doc_ids),
        num_tokens,
    )
    yield pa.record_batch([[value] for value in entry], _MANIFEST_SCHEMA)


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_token_file(folder, entry["file"]) as source:
            file = TokenFile(source)
            for start, end in pairwise(run_offsets(file.offsets[:-1] // _IDS_PER_READ)):
                offsets = file.offsets[start : end + 1]
                ids_per_doc = np.split(
                    file.ids(offsets[0], offsets[-1]), offsets[1:-1] - offsets[0]
                )
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids[start:end],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.array(
                            [ids.tobytes() for ids in ids_per_doc], pa.binary()
                        ),
                    }
                )

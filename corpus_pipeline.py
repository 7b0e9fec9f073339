"""Convert raw documents to packed training sequences: ``python corpus_pipeline.py DATA OUT``.

Each stage takes a Spark session, the output of the previous stage, and the data directory, which
contains the ``documents``, toxicity ``labels`` and ``benchmark`` tables.

All stages process texts of any length without truncation and treat null text as empty. Columns
other than ``doc_id`` and ``text`` are never read, so their names and nulls don't matter, and all
stages except the last pass them through. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wardlake.llm.decontamination import drop_contaminated
from wardlake.llm.near_duplicates import drop_near_duplicates
from wardlake.llm.queries import read, fit_toxicity_model, build_training_sequences
from wardlake.llm.secret_scan import mask_secrets
from wardlake.llm.toxicity import drop_toxic
from wardlake.session import build_session, new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop the documents it flags.

    Rows are scored on text alone, so empty texts are kept and duplicate rows get the same result.
    """
    return drop_toxic(docs, fit_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Empty texts form one cluster, duplicate rows are kept once, and all null-ID rows are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited.

    Rows with the same ID, including a null ID, are kept or dropped together.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` if present. No rows are dropped."""
    masked_df = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into 2048-token sequences.

    Every row is packed regardless of its ID. An empty text produces only the EOS token.
    """
    return build_training_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, writing each output to the shared work directory for the next to read."""
    docs = read(spark, sf_dir, "documents")
    work_dir = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline on a data folder and store the pieces."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("out", help="a new folder for the pieces of the sequences")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()

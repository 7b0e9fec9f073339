"""Queries that run the corpus operators on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wardlake.llm.decontamination import find_contamination
from wardlake.llm.language import train_language_model
from wardlake.llm.near_duplicates import cluster_near_duplicates
from wardlake.llm.packing import pack_documents
from wardlake.llm.search import quantize, top_k_search
from wardlake.llm.token_files import read_token_files, write_token_files
from wardlake.llm.tokens import Vocabulary
from wardlake.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from wardlake.llm.training import is_in_fold
from wardlake.session import new_work_dir

# The vocabulary files in $TOKENIZER_DIR.
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``class_id``, the minimum ``doc_id`` in its near-duplicate cluster."""
    return cluster_near_duplicates(read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding."""
    embeddings = read(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_k_search(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences, returning each chunk with its ids and checksum."""
    chunks = pack_documents(
        docs, Vocabulary.load(WORD_VOCABULARY), end_id=1, capacity=2048
    )
    placement_cols = ("doc_tokens", "sequence_id", "offset")
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, *placement_cols, "ids")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk in the training sequences."""
    return build_training_sequences(read(spark, data_dir, "documents")).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read(spark, data_dir, "documents")
    is_holdout = is_in_fold("doc_id", 5, 0)
    prediction = train_language_model(docs.filter(~is_holdout)).identify("text")
    return docs.select(
        "doc_id",
        is_holdout.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the ``labels`` table, holding out a third."""
    return train_toxicity(
        docs, read(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the rejection threshold."""
    docs = read(spark, data_dir, "documents")
    score = fit_toxicity_model(spark, docs, data_dir).assess("text")["score"]
    return docs.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        score.alias("score"),
        (score >= THRESHOLD).cast("int").alias("predicted"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's position and checksum."""
    output_dir = new_work_dir(spark, "token-files")
    vocabulary = Vocabulary.load(BYTE_VOCABULARY)
    write_token_files(
        read(spark, data_dir, "documents"), output_dir, vocabulary, end_id=0
    )
    stored = read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of a document and a benchmark item it contains, with their alignment."""
    docs, benchmark = (
        read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def _is_toxicity_holdout() -> Column:
    return is_in_fold("doc_id", 3, 1)

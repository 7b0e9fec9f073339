"""Near-duplicate document clustering using LSH banding of DartMinHash signatures.

Texts whose signatures match in a band hash to the same bucket. Heavily duplicated texts and shared
boilerplate can make a bucket huge, so all-pairs comparison within a bucket is avoided:

1. Texts with identical shingles are deduplicated to a single representative.
2. Each text is compared with the representative of each of its buckets, the member with the largest
   total bucket size. This links most of a large duplicate group with one comparison per text.
3. Texts in buckets that still span several clusters go through an exact prefix filter (Xiao et
   al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Two texts are compared
   only if they are in different clusters and share a shingle rare enough that the more frequent
   ones after it could still meet the threshold. This excludes boilerplate and the shingles common
   to a whole duplicate group.

No step drops a pair that could merge two clusters, and every edge is verified on the shingles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    struct,
)

from wardlake.llm.sketches import Similarity
from wardlake.operators.components import connected_components
from wardlake.operators.skew import (
    lookup_join,
    semi_join_keys,
    salted_join,
    anti_join_keys,
)
from wardlake.session import materialize

# Rows per task in the salted join that compares a shingle's documents with those outside its
# leading cluster.
SLICE_MEMBERS = 1_000


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the ``doc_id`` and cluster id (``class_id``) of every row in ``docs``.

    A cluster is a connected component of similar pairs, identified by its minimum ``doc_id``.
    Null and empty texts form one cluster. Rows that share an id are treated as one document, which
    can match on any of their texts. Rows with a null id are never matched and have no cluster.
    """
    clusters = lookup_join(
        docs.select("doc_id"), find_duplicates(docs, similarity), ["doc_id"], "left"
    )
    return clusters.withColumn("class_id", coalesce("class_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the minimum ``doc_id`` in each cluster.

    Ties on that id go to the text that sorts first. Rows with a null id are all kept.
    """
    deduplicated = anti_join_keys(
        docs, find_duplicates(docs, similarity).select("doc_id")
    )
    non_null_ids = docs.select("doc_id").dropna()
    repeated_ids = materialize(
        non_null_ids.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if repeated_ids.isEmpty():
        return deduplicated
    first_row = min_by(struct("*"), struct("text")).alias("first")
    first_per_id = (
        semi_join_keys(deduplicated, repeated_ids)
        .groupBy("doc_id")
        .agg(first_row)
        .select("first.*")
    )
    return anti_join_keys(deduplicated, repeated_ids).unionByName(first_per_id)


def find_duplicates(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return a materialized mapping of ``doc_id`` to ``class_id``, only where the two differ."""
    texts = docs.select("doc_id", "text").filter(col("doc_id").isNotNull())
    signature = similarity.signature("text").alias("signature")
    signatures = materialize(
        texts.select("doc_id", signature).select("doc_id", "signature.*")
    )

    canonical_ids = _find_shared_keys(signatures, "fingerprint").select(
        "fingerprint", col("least").alias("other_id")
    )
    with_canonical_id = materialize(
        lookup_join(signatures, canonical_ids, ["fingerprint"], "left")
    )
    is_exact_duplicate = coalesce(col("other_id") != col("doc_id"), lit(False))
    exact_duplicates = with_canonical_id.filter(is_exact_duplicate).select(
        "doc_id", "other_id"
    )

    members = _find_bucket_members(
        with_canonical_id.filter(~is_exact_duplicate).drop("other_id")
    )
    shingles = materialize(
        semi_join_keys(texts, members.select("doc_id"))
        .distinct()
        .select("doc_id", similarity.shingles("text").alias("shingles"))
    )
    bucket_entries = members.withColumn("bucket", explode("buckets")).drop("buckets")
    clusters = connected_components(
        _verified(
            _pair_with_representatives(bucket_entries, similarity), shingles, similarity
        )
    ).toDF("doc_id", "class_id")
    prefixes = _select_prefix_shingles(
        _find_unresolved_docs(bucket_entries, clusters), shingles, similarity
    )
    cross_cluster_edges = _verified(
        _pair_across_clusters(prefixes, similarity), shingles, similarity
    )

    # Linking exact duplicates directly to their cluster usually saves a pass over all edges.
    clustered = lookup_join(
        exact_duplicates, clusters.toDF("other_id", "class_id"), ["other_id"], "left"
    )
    exact_duplicates = clustered.select("doc_id", coalesce("class_id", "other_id"))
    return connected_components(
        clusters.union(cross_cluster_edges).union(exact_duplicates)
    ).toDF("doc_id", "class_id")


def _find_shared_keys(
    df: DataFrame, key: str, id_col: str = "doc_id", *extra_aggs: Column
) -> DataFrame:
    """Materialize keys shared by multiple ids, with the min id, row count and ``extra_aggs``."""
    id_bounds = F.min(id_col).alias("least"), F.max(id_col).alias("greatest")
    key_stats = df.groupBy(key).agg(*id_bounds, count("*").alias("rows"), *extra_aggs)
    return materialize(key_stats.filter("least < greatest").drop("greatest"))


def _find_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return texts with shared ``buckets``, and the total size of those buckets as ``company``."""
    bucket_entries = signatures.select("doc_id", explode("buckets").alias("bucket"))
    bucket_sizes = _find_shared_keys(bucket_entries, "bucket").select("bucket", "rows")
    members = (
        lookup_join(bucket_entries, bucket_sizes, ["bucket"])
        .groupBy("doc_id")
        .agg(collect_set("bucket").alias("buckets"), F.sum("rows").alias("company"))
    )
    with_sketches = signatures.select("doc_id", "weight", "sketch").join(
        members, "doc_id"
    )
    return materialize(with_sketches.distinct())


def _select_representative(*columns: str) -> Column:
    return F.max(struct("company", *columns))


def _pair_with_representatives(
    bucket_entries: DataFrame, similarity: Similarity
) -> DataFrame:
    representatives = bucket_entries.groupBy("bucket").agg(
        _select_representative("doc_id", "weight", "sketch").alias("leader")
    )
    return (
        salted_join(bucket_entries, representatives, ["bucket"])
        .filter(similarity.may_be_reached(struct("weight", "sketch"), col("leader")))
        .select("doc_id", col("leader.doc_id").alias("other_id"))
    )


def _find_unresolved_docs(bucket_entries: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return texts that share a bucket with another cluster, each with its own ``class_id``."""
    clustered = lookup_join(bucket_entries, clusters, ["doc_id"], "left")
    clustered = clustered.withColumn("class_id", coalesce("class_id", "doc_id"))
    mixed_buckets = _find_shared_keys(clustered, "bucket", "class_id").select("bucket")
    return materialize(
        semi_join_keys(clustered, mixed_buckets).drop("bucket").distinct()
    )


def _select_prefix_shingles(
    texts: DataFrame, shingles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each ``shingle`` that could be the rarest one shared by a similar cross-cluster pair.

    Only shingles found in multiple clusters are considered, in ascending order of frequency.
    ``remaining`` counts those in the text from this one on, an upper bound on the pair's overlap.
    """
    occurrences = lookup_join(shingles, texts.drop("sketch"), ["doc_id"]).select(
        "doc_id", "class_id", "weight", "company", explode("shingles").alias("shingle")
    )
    leading_cluster = max_by("class_id", "company").alias("leading_class")
    shared_shingles = _find_shared_keys(
        occurrences,
        "shingle",
        "class_id",
        F.min("weight").alias("lightest"),
        leading_cluster,
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("rows"), "shingle")
    remaining = col("remaining")
    prefixes = (
        lookup_join(
            occurrences.select("doc_id", "weight", "shingle"),
            shared_shingles,
            ["shingle"],
        )
        .withColumn("remaining", least(row_number().over(frequency_window), "weight"))
        .filter(
            similarity.is_reached(
                remaining, col("weight"), greatest(remaining, "lightest")
            )
        )
        .select("doc_id", "shingle", "remaining", "leading_class")
    )
    return materialize(prefixes.join(texts.drop("company"), "doc_id"))


def _pair_across_clusters(prefixes: DataFrame, similarity: Similarity) -> DataFrame:
    """Per shingle, pair texts outside its leading cluster with texts in every other cluster."""
    in_leading_cluster = col("class_id") == col("leading_class")
    doc_struct = struct("doc_id", "class_id", "weight", "remaining", "sketch")
    non_leading_docs = prefixes.filter(~in_leading_cluster).select(
        "shingle", doc_struct.alias("other")
    )
    candidates = semi_join_keys(prefixes, non_leading_docs.select("shingle"))
    max_overlap = least("remaining", "weight", "other.remaining", "other.weight")
    return (
        salted_join(
            candidates, non_leading_docs, ["shingle"], rows_per_task=SLICE_MEMBERS
        )
        .filter(in_leading_cluster | (col("class_id") < col("other.class_id")))
        .filter(similarity.is_reached(max_overlap, col("weight"), col("other.weight")))
        .filter(similarity.may_be_reached(doc_struct, col("other")))
        .select("doc_id", col("other.doc_id").alias("other_id"))
    )


def _verified(
    pairs: DataFrame, shingles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the (``doc_id``, ``other_id``) pairs whose exact similarity meets the threshold."""
    candidates = materialize(pairs.filter("doc_id != other_id").distinct())
    other_shingles = shingles.toDF("other_id", "other_shingles")
    joined = salted_join(candidates, other_shingles, ["other_id"]).join(
        shingles, "doc_id"
    )
    overlap = size(array_intersect("shingles", "other_shingles"))
    is_similar = similarity.is_reached(
        overlap, size("shingles"), size("other_shingles")
    )
    return joined.filter(is_similar).select("doc_id", "other_id")

"""Tests that skew helpers match standard Spark operations and distribute rows across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, spark_partition_id, timestamp_add

from tests.support import assert_same_rows, at, index_by_key, make_df, values
from wardlake.functions.clock import timestamp_lit
from wardlake.operators import skew
from wardlake.operators.components import connected_components
from wardlake.operators.episodes import readmission_episodes
from wardlake.operators.readmissions import readmissions
from wardlake.plans.layers import AS_OF
from wardlake.sources.schemas import PATIENTS


@pytest.fixture
def lopsided(spark):
    """A skewed 60-row DataFrame with two hot keys, a few rare keys and many null keys."""
    keys = (
        ["hot"] * 25 + ["warm"] * 12 + ["a", "b", "b", "c", "unmatched"] + [None] * 18
    )
    return make_df(
        spark, "key string, id long", [{"key": k, "id": n} for n, k in enumerate(keys)]
    )


def make_skewed_stays(spark, count, offset_seconds):
    """Build one-second stays for a single patient, starting ``offset_seconds`` into 2024."""
    admitted_at = timestamp_add(
        "SECOND", offset_seconds, timestamp_lit(at("2024-01-01"))
    )
    return spark.range(count).select(
        col("id").cast("string").alias("encounter_id"),
        lit("P").alias("patient_id"),
        lit("EMERGENCY").alias("encounter_type"),
        lit("DISCHARGED").alias("status"),
        lit("R51").alias("diagnosis_code"),
        admitted_at.alias("encounter_date"),
        timestamp_add("SECOND", lit(1), admitted_at).alias("discharge_date"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, lopsided, every_key_hot, how):
    keys = ["hot", "hot", "a", "b", "unused", None]
    right_df = make_df(
        spark,
        "key string, tag long",
        [{"key": k, "tag": n} for n, k in enumerate(keys)],
    )
    salted_df = skew.salted_join(lopsided, right_df, ["key"], how)
    assert_same_rows(salted_df, lopsided.join(right_df, "key", how))


def test_group_totals_keep_all_rows_when_hot_keys_exceed_limit(
    lopsided, every_key_hot, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert index_by_key(skew.find_hot_keys(lopsided, ["key"]), "key", "_slices") == {
        "hot": 5
    }
    actual_df = skew.with_group_totals(
        lopsided.dropna(), ["key"], F.count("*").alias("size")
    )
    expected_df = lopsided.dropna().withColumn(
        "size", F.count("*").over(Window.partitionBy("key"))
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("keys", [["hot"], ["hot", "hot", "a", "b", "unused"]])
def test_semi_join_keys_below_and_above_broadcast_limit(
    spark, lopsided, every_key_hot, keys
):
    keys_df = make_df(spark, "key string", [{"key": key} for key in keys])
    assert_same_rows(
        skew.semi_join_keys(lopsided, keys_df), lopsided.filter(col("key").isin(keys))
    )


def test_ordered_prefix_scan_matches_window_functions(lopsided, every_key_hot):
    df = lopsided.dropna()
    window = Window.partitionBy("key").orderBy("id")
    actual_df = skew.ordered_prefix_scan(
        df, ["key"], ["id"], {"sum": col("id") % 3}, {"next": col("id")}
    )
    window_columns = {
        "sum": F.sum(col("id") % 3).over(window),
        "next": lead("id").over(window),
    }
    assert_same_rows(actual_df, df.withColumns(window_columns))


def test_readmission_pairs_for_one_patient_are_distributed_across_partitions(spark):
    stays = make_skewed_stays(spark, 4000, col("id") * 60)
    pairs = readmissions(stays, make_df(spark, PATIENTS, [{"patient_id": "P"}]), AS_OF)
    partition_sizes = values(pairs.groupBy(spark_partition_id()).count(), "count")
    assert (
        sum(partition_sizes) == 4000 * 3999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_readmissions_avoid_pairwise_comparison_of_simultaneous_stays(spark):
    stays = make_skewed_stays(spark, 300_000, lit(0))
    assert readmissions(
        stays, make_df(spark, PATIENTS, [{"patient_id": "P"}]), AS_OF
    ).isEmpty()


def test_single_episode_scales_to_many_stays(spark):
    episodes = readmission_episodes(make_skewed_stays(spark, 300_000, col("id") * 60))
    assert values(episodes.groupBy("episode_id", "episode_stays").count()) == [
        ("0", 300_000, 300_000)
    ]


def test_connected_components_match_union_find(spark, every_key_hot):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((node, node + 1) for node in range(100, 130)),
        *((299, leaf) for leaf in range(200, 240)),
        *((rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)),
        (500, 500),
        (501, None),
    ]
    labels = {node: node for edge in edges for node in edge if node is not None}
    for src, dst in edges[:-1]:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }

    edges_df = make_df(spark, "a long, b long", [{"a": a, "b": b} for a, b in edges])
    components = index_by_key(connected_components(edges_df), "node", "component")
    assert components == {
        node: label for node, label in labels.items() if node != label
    }

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead, row_number, spark_partition_id

from packhouse import skew
from packhouse.runtime import session_settings
from tests.support import collect_rows

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 12,
}
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": 24,
}


@pytest.fixture(scope="module")
def lopsided(spark):
    rng = random.Random(1)
    keys = ["hot"] * 150 + [None] * 80 + [f"k{rng.randrange(30)}" for _ in range(70)]
    rng.shuffle(keys)
    rows = [
        (key, i, rng.randrange(-3, 4), rng.choice([None, "a", "b"]))
        for i, key in enumerate(keys)
    ]
    return spark.createDataFrame(rows, "key string, id int, weight int, value string")


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_window_matches_native_window_functions(spark, lopsided, keys):
    with session_settings(spark, MANY_PARTITIONS_CONF):
        actual_df = skew.apply_ordered_window(
            lopsided,
            keys,
            ["id"],
            position=skew.position(),
            so_far=skew.running_sum("weight"),
            in_all=skew.group_sum("weight"),
            before=skew.lag_measure("value"),
            after=skew.lead_measure("value"),
        )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("id")
    expected_df = lopsided.select(
        "*",
        row_number().over(ordered_window),
        F.sum("weight").over(ordered_window),
        F.sum("weight").over(group_window),
        lag("value").over(ordered_window),
        lead("value").over(ordered_window),
    )
    assert collect_rows(actual_df, "*") == collect_rows(expected_df, "*")


def test_ordered_window_spreads_hot_key_across_partitions(spark, lopsided):
    with session_settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = skew.apply_ordered_window(
            lopsided, ["key"], ["id"], n=skew.position()
        )
        rows = collect_rows(numbered_df.withColumn("task", spark_partition_id()))
    hot_rows_per_partition = Counter(row["task"] for row in rows if row["key"] == "hot")
    assert len(hot_rows_per_partition) >= 3


@pytest.mark.parametrize("join", [skew.lookup, skew.join_on_paths])
def test_skew_join_splits_hot_key_between_aggregations(spark, join):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, '/hot', string(id)) AS key", "sha2(string(id), 256) AS payload"
    )
    with session_settings(spark, SKEW_JOIN_CONF):
        joined_df = join(df, df.groupBy("key").count(), ["key"], "left")
        aggregated_df = joined_df.groupBy("key").agg(
            F.max("payload"), F.max("count").alias("n")
        )
        assert max(row["n"] for row in collect_rows(aggregated_df)) == 20_000
    assert "skew=true" in aggregated_df._jdf.queryExecution().executedPlan().toString()


def test_bloom_prefilter_keeps_matches_and_drops_most_other_rows(spark):
    files_df = spark.range(20_000).selectExpr("id", "string(id) AS name")
    filtered_ids = collect_rows(
        skew.bloom_prefilter(files_df, files_df.filter("id < 500"), ["name"]), "id"
    )
    assert filtered_ids[:500] == [(i,) for i in range(500)]
    assert len(filtered_ids) < 510


def test_first_and_last_row_per_key_prefer_non_null_values(spark):
    df = spark.createDataFrame(
        [(1, None, 0), (1, "b", 1), (1, "b", None)], "k int, a string, b int"
    )
    assert collect_rows(skew.first_row_per_key(df, ["k"], ["a", "b"]), "*") == [
        (1, "b", 1)
    ]
    assert collect_rows(skew.last_row_per_key(df, ["k"], ["a", "b"]), "*") == [
        (1, "b", 1)
    ]

"""Test that skew-aware plans return the same rows as standard plans and spread hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paysieve.plans.joins import fan_out_join, skew_join, clustered_join
from paysieve.plans.ordered import as_of_join, running_max, running_sum
from paysieve.plans.parallel import run_in_parallel
from paysieve.plans.scratch import Scratch, materialize, scratch_folder, scratch_scope
from paysieve.sources.filesystem import FileSystem
from tests.comparison import assert_same_rows

NUM_ROWS = 12_000


@pytest.fixture
def skewed(spark, large_plans, settings):
    """Return a DataFrame where key 0 has 1/3 of the rows, compared with 1/16 for a balanced partition."""
    settings({"spark.sql.shuffle.partitions": "16"})
    return spark.range(0, NUM_ROWS, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )


def max_partition_size(df):
    return max(
        Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("table_rows", [900, 10 * NUM_ROWS])
def test_skew_join_matches_standard_join(spark, skewed, how, table_rows):
    lookup = spark.range(table_rows).selectExpr("id - id % 2 AS key", "id AS value")
    joined = skew_join(skewed, lookup, ["key"], how)
    assert_same_rows(
        joined.collect(),
        skewed.join(lookup, "key", how).select(*joined.columns).collect(),
    )


def test_skew_join_spreads_hot_key(spark, skewed):
    assert (
        max_partition_size(
            skew_join(skewed, spark.range(1000).selectExpr("id AS key", "-id"), ["key"])
        )
        < NUM_ROWS / 6
    )


def test_skew_join_detects_hot_keys_from_aggregated_counts(spark, skewed):
    lookup = spark.range(1000).selectExpr("id AS key", "-id")
    counts = skewed.groupBy("key").count()
    assert (
        max_partition_size(
            skew_join(skewed, lookup, ["key"], keys_from=counts, weight=F.col("count"))
        )
        < NUM_ROWS / 6
    )


def test_fan_out_join_spreads_key_with_few_rows_and_many_matches(spark, skewed):
    left = spark.range(3000).selectExpr("id AS row", "if(id < 40, 0, id) AS key")
    joined = fan_out_join(left, skewed.filter("id < 3000"), ["key"])
    assert_same_rows(
        joined.collect(), left.join(skewed.filter("id < 3000"), "key").collect()
    )
    assert max_partition_size(joined) < joined.count() / 4


def test_clustered_join_colocates_rows_except_for_hot_keys(skewed):
    lookup = skewed.filter("id % 2 = 0").selectExpr("key", "id", "-id AS value")
    joined = clustered_join(
        skewed,
        lookup,
        "key",
        "id",
        skewed.groupBy("key").agg(F.count("*").alias("load")),
    )
    assert_same_rows(
        joined.collect(), skewed.join(lookup, ["key", "id"], "left").collect()
    )
    assert max_partition_size(joined) < NUM_ROWS / 6
    key_partitions = {
        (row.key, row.task)
        for row in joined.withColumn("task", F.spark_partition_id()).collect()
    }
    assert len(key_partitions) < 1.05 * len({key for key, _ in key_partitions})


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize(
    "running, aggregate", [(running_sum, F.sum), (running_max, F.max)]
)
def test_running_aggregates_match_window_function_and_spread_hot_key(
    skewed, running, aggregate
):
    value = F.hash("id") % 1000
    actual = running(skewed, ["key"], ["id"], value, "so_far")
    expected = skewed.withColumn(
        "so_far", aggregate(value).over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(actual.collect(), expected.collect())
    assert max_partition_size(actual) < NUM_ROWS / 4


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_join_finds_latest_event(spark, inclusive):
    rng = random.Random(2)
    rows, events = (
        [(rng.choice("aaab"), rng.randrange(30), index) for index in range(size)]
        for size in (200, 40)
    )
    expected = []
    for key, time, index in rows:
        candidates = [
            event[1:]
            for event in events
            if event[0] == key and event[1] < time + inclusive
        ]
        expected.append((index, max(candidates, default=None)))
    rows, events = (
        spark.createDataFrame(table, "key string, time int, index int")
        for table in (rows, events)
    )
    joined = as_of_join(
        rows, events, ["key"], F.col("time"), "event", inclusive=inclusive
    )
    assert sorted(joined.select("index", "event").collect()) == expected


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_folder(spark, "test").startswith(checkpoint_dir)
    fs = FileSystem(spark, checkpoint_dir)
    with Scratch(spark) as scratch:
        first, second = (
            scratch.advance(spark.range(1)).inputFiles()[0] for _ in range(2)
        )
        assert not fs.exists(first) and fs.exists(second)
    assert not fs.exists(second) and fs.exists(checkpoint_dir)


def test_scratch_scope_removes_only_tables_created_in_scope(spark):
    def create_scratch_file():
        return materialize(spark.range(1)).inputFiles()[0]

    existing_file = create_scratch_file()
    with scratch_scope():
        scoped_files = [
            create_scratch_file(),
            *run_in_parallel(spark, create_scratch_file),
        ]
    exists = map(
        FileSystem(spark, existing_file).exists,
        [existing_file, *scoped_files, create_scratch_file()],
    )
    assert list(exists) == [True, False, False, True]

"""Equi-joins that handle key skew on the large side."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.plans.sizing import (
    fits_broadcast,
    is_small,
    is_broadcast_allowed,
    shuffle_partitions,
)
from paysieve.plans.skew import SALT_COLUMN, HotKeys

JoinType = Literal["left", "inner", "left_semi", "left_anti"]


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: JoinType = "left",
    keys_from: DataFrame | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Join a skewed `left` to `right` without sending all rows of a hot key to one task.

    `right` is broadcast if it fits the broadcast threshold and isn't marked by `never_broadcast`. Otherwise, if `left`
    is large, its hot keys are salted.

    Detecting hot keys requires a scan of the join keys. `keys_from` can supply a cheaper DataFrame to scan: one
    upstream of `left`, or an aggregate in which each row represents `weight` rows of `left`.
    """
    _check_join_key_types(left, right, keys)
    keys_from = left if keys_from is None else keys_from
    left_is_small = is_small(keys_from if weight is None else left)
    if left_is_small and is_small(right):
        return left.join(right, keys, how)
    if fits_broadcast(right) and is_broadcast_allowed(right):
        return left.join(F.broadcast(right), keys, how)
    if left_is_small:
        return left.join(right, keys, how)
    hot_keys = HotKeys.find(keys_from, keys, weight)
    return (
        hot_keys.scatter(left, F.spark_partition_id())
        .join(hot_keys.replicate(right), hot_keys.salted(*keys), how)
        .drop(SALT_COLUMN)
    )


def skew_join_all(left: DataFrame, *lookups: tuple[DataFrame, list[str]]) -> DataFrame:
    """Left-join several lookup tables to `left`, each on its own join keys."""
    joined = left
    for right, keys in lookups:
        joined = skew_join(joined, right, keys, keys_from=left)
    return joined


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: list[str], sizes: DataFrame | None = None
) -> DataFrame:
    """Inner-join rows that may have many matches, salting each key according to its output row count.

    To skip counting `left`, pass `sizes`: the key columns followed by the approximate row count per key.
    """
    _check_join_key_types(left, right, keys)
    if is_small(left) and is_small(right):
        return left.join(right, keys)
    sizes = (left.groupBy(*keys).count() if sizes is None else sizes).toDF(
        *keys, "_rows"
    )
    match_counts = right.groupBy(*keys).agg(F.count("*").alias("_matches"))
    hot_keys = HotKeys.find(
        sizes.join(match_counts, keys, "left"),
        keys,
        F.col("_rows") * F.coalesce("_matches", F.lit(1)),
    )
    salted_keys = hot_keys.salted(*keys)
    # Repartition explicitly, or Spark would size the tasks by the join's input rather than its output.
    salted_left = hot_keys.scatter(left, F.xxhash64(*left.columns)).repartition(
        shuffle_partitions(left.sparkSession), *salted_keys
    )
    return salted_left.join(hot_keys.replicate(right), salted_keys).drop(SALT_COLUMN)


def clustered_join(
    left: DataFrame,
    right: DataFrame,
    cluster_key: str,
    secondary_key: str,
    key_counts: DataFrame,
) -> DataFrame:
    """Left-join on `cluster_key` and `secondary_key`, for data with runs of similar rows that share a cluster key.

    Each run stays in one partition, so the shuffle compresses much better than if its rows were spread out. Only hot
    keys are split, by `secondary_key`. The `load` column of `key_counts` gives the number of rows that each cluster
    key contributes to either side.
    """
    _check_join_key_types(left, right, [cluster_key, secondary_key])
    if is_small(left) and is_small(right):
        return left.join(F.broadcast(right), [cluster_key, secondary_key], "left")
    hot_keys = HotKeys.find(key_counts, [cluster_key], F.col("load"))
    num_partitions = shuffle_partitions(left.sparkSession)
    partition_id = F.pmod(
        F.xxhash64(*hot_keys.salted(cluster_key)), F.lit(num_partitions)
    ).cast("int")
    left, right = (
        hot_keys.scatter(side, F.xxhash64(secondary_key))
        .withColumn("_task", partition_id)
        .drop(SALT_COLUMN)
        .repartitionById(num_partitions, "_task")
        for side in (left, right)
    )
    return left.join(
        right.hint("merge"), [cluster_key, secondary_key, "_task"], "left"
    ).drop("_task")


def _check_join_key_types(left: DataFrame, right: DataFrame, keys: list[str]) -> None:
    if any(dict(left.dtypes)[key] != dict(right.dtypes)[key] for key in keys):
        raise TypeError(
            f"{keys} must have the same types on both sides, or their hashes would differ"
        )

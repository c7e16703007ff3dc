"""Exact histograms over a bounded value range, as a mergeable aggregate that can be kept as streaming state."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's limit on the number of items tracked by one frequent-items sketch.
SUMMARY_CAPACITY = 1_000_000


def histogram(value: Column, num_bins: int) -> Column:
    """Count occurrences of each integer in [0, `num_bins`), as an unordered array of (item, count).

    Spark's frequent-items sketch allocates memory only for observed values and is exact up to its capacity. The range
    is sharded across as many sketches as needed to stay exact. Each sketch counts values from other shards as null.
    """
    num_shards = math.ceil(num_bins / (SUMMARY_CAPACITY - 1))
    capacity = F.lit(math.ceil(num_bins / num_shards) + 1)
    shards = (
        F.when(value % num_shards == shard_id, value) for shard_id in range(num_shards)
    )
    counts = F.concat(
        *(
            F.call_function("approx_top_k", shard, capacity, capacity)
            for shard in shards
        )
    )
    return F.filter(counts, lambda entry: entry["item"].isNotNull())


def histogram_value_at_rank(bins: Column | str, rank: Column) -> Column:
    """Return the smallest value whose cumulative count exceeds `rank`, or null if there is none."""

    def accumulate(acc: Column, entry: Column) -> Column:
        cumulative_count = acc["seen"] + entry["count"]
        value_at_rank = F.coalesce(
            acc["found"], F.when(cumulative_count > rank, entry["item"])
        )
        return F.struct(cumulative_count.alias("seen"), value_at_rank.alias("found"))

    initial = F.struct(
        F.lit(0).cast("bigint").alias("seen"), F.lit(None).cast("bigint").alias("found")
    )
    return F.aggregate(F.sort_array(bins), initial, accumulate)["found"]

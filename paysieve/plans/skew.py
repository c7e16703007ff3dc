"""Detect and salt hot keys, which have too many rows for a single task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.plans.sizing import shuffle_partitions

SALT_COLUMN = "_salt"

# Keys are counted in hash buckets to bound the aggregation size. Each salt value covers a quarter of an average task.
BUCKETS_PER_TASK = 128
SALTS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """A salting plan in which `lanes` maps each hot hash bucket to its number of salt values.

    It affects only how data is distributed across tasks, never the query result.
    """

    bucket: Column
    lanes: dict[int, int]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], weight: Column | None = None
    ) -> Self:
        """Detect hot buckets in one pass over the key columns. Each row counts once, or `weight` times if given."""
        num_partitions = shuffle_partitions(df.sparkSession)
        total_salts = SALTS_PER_TASK * num_partitions
        bucket = F.pmod(
            F.xxhash64(*keys), F.lit(BUCKETS_PER_TASK * num_partitions)
        ).cast("int")
        bucket_counts = df.groupBy(bucket.alias("bucket")).agg(
            F.sum(F.lit(1) if weight is None else weight).alias("count")
        )
        # Fewer than `total_salts` buckets can each hold over 1 / `total_salts` of the rows, so no hot bucket is missed.
        top_buckets = F.slice(
            F.sort_array(F.collect_list(F.struct("count", "bucket")), asc=False),
            1,
            total_salts,
        )
        total_count, candidates = bucket_counts.agg(F.sum("count"), top_buckets).first()
        salt_counts = {
            bucket_id: math.ceil(total_salts * count / total_count)
            for count, bucket_id in candidates
        }
        return cls(
            bucket,
            {
                bucket_id: num_salts
                for bucket_id, num_salts in salt_counts.items()
                if num_salts > 1
            },
        )

    @property
    def fit_one_task(self) -> bool:
        """True if no key has more rows than an average task."""
        return all(num_salts <= SALTS_PER_TASK for num_salts in self.lanes.values())

    def scatter(self, df: DataFrame, salt_source: Column) -> DataFrame:
        """Assign each row one of its key's salts. `salt_source` must be numeric and deterministic across task retries."""
        return (
            df.withColumn(
                SALT_COLUMN, F.pmod(salt_source, self._lane_count()).cast("int")
            )
            if self.lanes
            else df
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return (
            df.withColumn(
                SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._lane_count() - 1))
            )
            if self.lanes
            else df
        )

    def salted(self, *keys: str) -> list[str]:
        """Return the join keys, plus the salt column if there are hot keys."""
        return [*keys, SALT_COLUMN] if self.lanes else list(keys)

    def _lane_count(self) -> Column:
        # Map lookup is a linear scan, so the largest buckets come first and `isin` skips it for rows in other buckets.
        entries = ", ".join(
            f"{bucket_id}, {num_salts}" for bucket_id, num_salts in self.lanes.items()
        )
        return F.when(
            self.bucket.isin(*self.lanes), F.expr(f"map({entries})")[self.bucket]
        ).otherwise(1)

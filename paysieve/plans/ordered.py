"""Running aggregates and as-of joins over groups of any size.

A standard window function sorts each group in a single task. If a group is too large for that, the rows are instead
range-partitioned by key and sort order, so that the group spans several evenly sized partitions. Each partition is
aggregated independently, then its first group is combined with the aggregate carried over from preceding partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.plans.scratch import materialize
from paysieve.plans.sizing import is_small, shuffle_partitions
from paysieve.plans.skew import HotKeys


def running_sum(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add column `name` with the running sum of `value` within each group, including the current row.

    Keys and values must not be null, and `order` must be unique within each group.
    """
    return _with_running_aggregate(
        rows.withColumn(name, value),
        keys,
        order,
        name,
        F.sum,
        lambda a, b: a + F.coalesce(b, F.lit(0)),
    )


def running_max(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add column `name` with the running maximum of `value` within each group, ignoring nulls."""
    return _with_running_aggregate(
        rows.withColumn(name, value), keys, order, name, F.max, F.greatest
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add column `name` with the 1-based row number within each group."""
    return running_sum(rows, keys, order, F.lit(1), name)


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    as_of: Column,
    name: str,
    *,
    inclusive: bool = True
) -> DataFrame:
    """Add column `name` with the latest event for the row's keys up to time `as_of`, or null if there is none.

    The non-key columns of `events` must be ordered as event time, tie-breakers, then values; `name` is a struct of
    these columns. Both sides are unioned into one timeline and forward-filled, which avoids a many-to-many join.
    """
    event_time_col, *other_cols = (
        column for column in events.columns if column not in keys
    )
    timeline = events.select(
        *keys,
        F.col(event_time_col).alias("_at"),
        F.lit(-1 if inclusive else 1).alias("_side"),
        F.struct(event_time_col, *other_cols).alias(name),
    ).unionByName(
        rows.withColumns({"_at": as_of, "_side": F.lit(0)}), allowMissingColumns=True
    )
    # Break ties with a hash so that many rows with the same timestamp can span several range partitions.
    timeline = timeline.withColumn("_tie", F.xxhash64(*timeline.columns))
    filled = running_max(timeline, keys, ["_at", "_side", "_tie"], F.col(name), name)
    return filled.filter(F.col("_side") == 0).drop("_at", "_side", "_tie")


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    running_window = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if is_small(rows) or (keys and HotKeys.find(rows, keys).fit_one_task):
        return rows.withColumn(
            name, aggregate(name).over(running_window.partitionBy(*keys))
        )

    num_partitions = shuffle_partitions(rows.sparkSession)
    # Range bounds are resampled on each evaluation, so materialize to give both reads below the same partitioning.
    partitioned = materialize(
        rows.repartitionByRange(num_partitions, *keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    carryover = (
        partitioned.groupBy(*keys, "_slice")
        .agg(aggregate(name).alias("_carried"))
        .withColumn("_carried", aggregate("_carried").over(preceding_partitions))
        .filter(F.col("_carried").isNotNull())
    )
    return (
        partitioned.repartitionById(num_partitions, "_slice")
        .withColumn(
            name, aggregate(name).over(running_window.partitionBy(*keys, "_slice"))
        )
        .join(F.broadcast(carryover), [*keys, "_slice"], "left")
        .withColumn(name, combine(F.col(name), F.col("_carried")))
        .select(*rows.columns)
    )

"""Size estimates for choosing a query plan. They use planner statistics, so they don't trigger a Spark job."""

from pyspark.sql import DataFrame, SparkSession


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the files and cached tables that `df` reads."""
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size is within the broadcast threshold, and so too small for skew to matter."""
    return input_bytes(df) <= broadcast_threshold(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's estimate of the output size is within the broadcast threshold."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= broadcast_threshold(df.sparkSession)


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so `df` is shuffled regardless of size. A broadcast would first collect it on the driver."""
    return df.hint("merge")


def is_broadcast_allowed(df: DataFrame) -> bool:
    """Return True unless `df` or anything in its lineage was marked by `never_broadcast`."""
    return "strategy=merge" not in df._jdf.queryExecution().analyzed().toString()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring the AQE initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold`, in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()

"""Increase parallelism when a single action or input file would leave cores idle."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from paysieve.plans.sizing import input_bytes

MIN_BYTES_PER_TASK = 512 << 10
ROW_GROUP_BYTES = 128 << 20


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results. Any error is raised after all have finished."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition if the input files may have too few row groups to use all cores. Large inputs are left unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(df)
    if (
        MIN_BYTES_PER_TASK < size_bytes < num_cores * ROW_GROUP_BYTES
        and len(df.inputFiles()) < num_cores
    ):
        return df.repartition(
            min(num_cores, math.ceil(size_bytes / MIN_BYTES_PER_TASK))
        )
    return df

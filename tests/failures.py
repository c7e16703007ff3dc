"""Fault injection helpers for testing failure recovery."""

from contextlib import AbstractContextManager
from unittest import mock

from pyspark.sql import DataFrameWriter, SparkSession

from paysieve.sources.tables import Table
from paysieve.sources.warehouse import Transaction
from paysieve.streaming.job import StreamJob


def fail_before_commit(target_table: Table) -> AbstractContextManager:
    """Fail any job after it writes the files for `target_table` but before it commits them."""
    original_append = Transaction.append

    def append_and_fail(txn, table, df):
        result = original_append(txn, table, df)
        if table == target_table:
            raise OSError(f"died after writing {table.name}")
        return result

    return mock.patch.object(Transaction, "append", append_and_fail)


def fail_after_commit() -> AbstractContextManager:
    """Fail a stream after it commits a micro-batch but before Spark checkpoints it, so Spark will replay the batch."""
    return mock.patch.object(
        StreamJob, "_report", side_effect=OSError("died after the commit")
    )


def simulate_executor_loss(spark: SparkSession) -> AbstractContextManager:
    """Simulate executor loss by dropping cached blocks and shuffle output before every Parquet write."""
    original_write = DataFrameWriter.parquet
    jsc = spark.sparkContext._jsc

    def evict_and_write(writer, path):
        spark_env = jsc.sc().env()
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        original_write(writer, path)

    return mock.patch.object(DataFrameWriter, "parquet", evict_and_write)

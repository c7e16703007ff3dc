"""Build small DataFrames from literals, for reports that must include a row even when there is no data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def values_to_df(
    spark: SparkSession, col_name: str, values: Iterable[object]
) -> DataFrame:
    """Create a single-column DataFrame from `values`. Unlike `createDataFrame`, this doesn't start a Python worker."""
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(F.array(*map(F.lit, values))).alias(col_name)
    )

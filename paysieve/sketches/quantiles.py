"""Quantiles of the parties' daily volumes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.operators.activity import daily_counts


def volume_quantiles(
    tx: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Return the nearest-rank quantile of active parties' payment counts for each role, day and `permille`.

    The quantiles are exact and computed from a histogram of the counts. A day's distinct counts sum to at most its
    number of payments n, so the histogram has only O(sqrt(n)) bins.
    """
    day_window = Window.partitionBy("role", "day")
    histogram = daily_counts(tx).groupBy("role", "day", "cnt").count()
    cumulative = histogram.withColumns(
        {
            "parties": F.sum("count").over(day_window),
            "up_to_here": F.sum("count").over(day_window.orderBy("cnt")),
        }
    )
    return (
        cumulative.withColumn("permille", F.explode(F.lit(list(permilles))))
        .filter(F.col("up_to_here") * 1000 >= F.col("parties") * F.col("permille"))
        .groupBy("role", "day", "permille", "parties")
        .agg(F.min("cnt").alias("estimate"))
    )

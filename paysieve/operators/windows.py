"""Tumbling time windows for batch rule evaluation."""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.times import (
    DAY,
    timestamp_literal,
    utc_now,
    floor_divide_interval,
)


@dataclass(frozen=True)
class Windowing:
    """Tumbling window configuration.

    Both bounds are exclusive by default, so a payment exactly on a boundary is never counted. `include_start` makes
    the lower bound inclusive. `origin` is the start time of the first window.
    """

    length: timedelta = DAY
    include_start: bool = False
    origin: datetime | None = None

    def __post_init__(self) -> None:
        if self.length <= timedelta(0):
            raise ValueError(f"a window must have a positive length, not {self.length}")


@dataclass(frozen=True)
class Windows:
    """A series of `count` consecutive windows beginning at `start`, indexed from 0."""

    start: datetime
    windowing: Windowing = Windowing()
    count: int = 1

    @property
    def length(self) -> timedelta:
        """The length of each window."""
        return self.windowing.length

    @property
    def end(self) -> datetime:
        """The end of the last window, capped at `datetime.max`."""
        return self.start + min(self.count * self.length, datetime.max - self.start)

    def ending_by(self, cutoff: datetime | None) -> Self:
        """Return all windows from `start` that end at or before `cutoff`, or an empty series if `cutoff` is None."""
        return replace(
            self,
            count=0 if cutoff is None else max(0, (cutoff - self.start) // self.length),
        )

    def and_next(self) -> Self:
        """Return this series extended by one window."""
        return replace(self, count=self.count + 1)

    def start_of(self, index: Column) -> Column:
        """Return the start time of the window at `index`."""
        return timestamp_literal(self.start) + index * F.lit(self.length)

    def assign(self, tx: DataFrame) -> DataFrame:
        """Filter payments to these windows and add their `window` index."""
        in_range = tx.filter(
            (F.col("tx_dt") >= timestamp_literal(self.start))
            & (F.col("tx_dt") < timestamp_literal(self.end))
        )
        windowed = in_range.withColumn(
            "window",
            floor_divide_interval(
                F.col("tx_dt") - timestamp_literal(self.start), self.length
            ),
        )
        if self.windowing.include_start:
            return windowed
        return windowed.filter(F.col("tx_dt") != self.start_of(F.col("window")))

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return one row per `window`, with `batch_start_dt` and `batch_end_dt`."""
        return spark.range(0, self.count, numPartitions=1).select(
            F.col("id").alias("window"),
            self.start_of(F.col("id")).alias("batch_start_dt"),
            F.least(self.start_of(F.col("id") + 1), timestamp_literal(self.end)).alias(
                "batch_end_dt"
            ),
        )


def next_window(batch_log: DataFrame, windowing: Windowing = Windowing()) -> Windows:
    """Return the window after the latest completed one.

    If none has completed, the window starts at the configured origin, or ends now if there is no origin.
    """
    last_batch_end = (
        batch_log.filter(F.col("process_end_dt").isNotNull())
        .agg(F.max("batch_end_dt"))
        .first()[0]
    )
    start = (
        last_batch_end
        or windowing.origin
        or utc_now().replace(microsecond=0) - windowing.length
    )
    return Windows(start, windowing)


def latest_payment_time(tx: DataFrame) -> datetime | None:
    """Return the latest payment timestamp, or None if there is none."""
    return tx.agg(F.max("tx_dt")).first()[0]

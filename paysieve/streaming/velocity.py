"""Streaming versions of the volume and acceleration rules, which alert without waiting for the daily batch.

Counts are kept in Spark's state store, with row size bounded by the time range rather than by traffic. They are
partially aggregated before the shuffle, and a micro-batch updates state only for the parties it contains.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.histograms import histogram_value_at_rank, histogram
from paysieve.functions.rules import (
    Rules,
    violates_acceleration_rule,
    violates_volume_rule,
)
from paysieve.functions.times import (
    DAY,
    HOUR,
    SECOND,
    day_of,
    start_of,
    time_of_day,
    floor_divide_interval,
)
from paysieve.operators.activity import PARTY_KEY, explode_by_role
from paysieve.operators.parsing import parse_valid_payments
from paysieve.operators.stats import with_max_limit
from paysieve.sources.tables import Table
from paysieve.sources.warehouse import Transaction
from paysieve.streaming.job import StreamJob
from paysieve.streaming.lookups import limits_lookup

DAILY_ALERTS = Table(
    "daily_velocity_alerts",
    "role string, party_id string, day date, cnt bigint, max_limit int, breached_at timestamp_ntz",
    key=(*PARTY_KEY, "day"),
)
SLIDING_ALERTS = Table(
    "sliding_velocity_alerts",
    "role string, party_id string, window_start timestamp_ntz, window_end timestamp_ntz, cnt bigint",
    key=(*PARTY_KEY, "window_start"),
)
GROWTH_ALERTS = Table(
    "growth_alerts",
    "role string, party_id string, day date, cnt bigint, prev_day date, prev_cnt bigint",
    key=(*PARTY_KEY, "day"),
    dated_by="day",
)


@dataclass(frozen=True)
class DailyVelocity(StreamJob):
    """Alerts in the micro-batch where a party exceeds its daily limit, recording the event time of the breach."""

    name = "daily_velocity"

    rules: Rules = Rules()

    def prepare(self, messages: DataFrame) -> DataFrame:
        second_of_day = floor_divide_interval(time_of_day("tx_dt"), SECOND)
        by_party_day = explode_by_role(parse_valid_payments(messages), "tx_dt").groupBy(
            *PARTY_KEY, day_of("tx_dt").alias("day")
        )
        return by_party_day.agg(
            F.count("*").alias("cnt"),
            histogram(second_of_day, DAY // SECOND).alias("seconds"),
        )

    def write_batch(self, batch: DataFrame, txn: Transaction) -> None:
        limits_df = self.lookups.rows_for(limits_lookup(self.rules), txn, batch)
        breaches_df = with_max_limit(batch, limits_df, self.rules).filter(
            violates_volume_rule(F.col("cnt"), F.col("max_limit"))
        )
        breached_at = start_of("day") + histogram_value_at_rank(
            "seconds", F.col("max_limit")
        ) * F.lit(SECOND)
        txn.upsert(DAILY_ALERTS, breaches_df.withColumn("breached_at", breached_at))

    def results(self) -> DataFrame:
        return self.warehouse.read(DAILY_ALERTS)


@dataclass(frozen=True)
class SlidingVelocity(StreamJob):
    """Alerts on every 24-hour sliding window, starting on the hour, in which a party exceeds the default limit.

    Each payment falls in 24 windows, which start on at most two days. Windows that start on the same day share one row
    of counters, so a payment updates two state rows per role instead of 24.
    """

    name = "sliding_velocity"

    rules: Rules = Rules()

    def prepare(self, messages: DataFrame) -> DataFrame:
        hours = DAY // HOUR
        counts = F.array(
            *(
                F.count_if(F.col("hour").between(start, start + hours - 1))
                for start in range(hours)
            )
        )
        window_counts_df = (
            explode_by_role(parse_valid_payments(messages), "tx_dt")
            .withColumn(
                "start_day",
                F.explode(F.array(day_of("tx_dt"), F.date_sub(day_of("tx_dt"), 1))),
            )
            .withColumn(
                "hour",
                floor_divide_interval(F.col("tx_dt") - start_of("start_day"), HOUR),
            )
            .groupBy(*PARTY_KEY, "start_day")
            .agg(counts.alias("counts"))
        )
        window_start = start_of("start_day") + F.col("first_hour") * F.lit(HOUR)
        return (
            window_counts_df.select(
                *PARTY_KEY,
                "start_day",
                F.posexplode("counts").alias("first_hour", "cnt")
            )
            .filter(violates_volume_rule(F.col("cnt"), self.rules.max_limit))
            .withColumns(
                {"window_start": window_start, "window_end": window_start + F.lit(DAY)}
            )
        )

    def write_batch(self, batch: DataFrame, txn: Transaction) -> None:
        txn.upsert(SLIDING_ALERTS, batch)

    def results(self) -> DataFrame:
        return self.warehouse.read(SLIDING_ALERTS)


@dataclass(frozen=True)
class GrowthAlerts(StreamJob):
    """Alerts on excessive growth over a party's previous active day, and retracts alerts invalidated by late messages.

    A message can only affect the alerts for its own day and the party's next active day, so only those are upserted.
    """

    name = "growth_alerts"

    rules: Rules = Rules()

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Return a `day_number` row per message and role, plus a row per party with all its daily counts in `days`."""
        day_number = F.datediff(day_of("tx_dt"), _min_date()).alias("day_number")
        activity_df = explode_by_role(parse_valid_payments(messages), day_number)
        daily_counts = F.sort_array(
            histogram(F.col("day_number"), date.max.toordinal())
        ).alias("days")
        return activity_df.unionByName(
            activity_df.groupBy(*PARTY_KEY).agg(daily_counts), allowMissingColumns=True
        )

    def write_batch(self, batch: DataFrame, txn: Transaction) -> None:
        updated_days_df = batch.groupBy(*PARTY_KEY).agg(
            F.collect_set("day_number").alias("touched")
        )
        day_pairs = F.transform(
            "days",
            lambda day, i: F.struct(
                day.alias("this"), F.get("days", i - 1).alias("before")
            ),
        )
        current, previous = F.col("this"), F.col("before")
        # Counts only increase, so a day that passes the rule against a previous count of 1 has no alert to retract.
        could_alert = previous.isNotNull() & violates_acceleration_rule(
            current["count"], F.lit(1), self.rules.chg_limit
        )
        updates_df = (
            batch.filter(F.size("days") > 1)
            .join(updated_days_df, PARTY_KEY)
            .select(*PARTY_KEY, "touched", F.inline(day_pairs))
            .filter(
                could_alert
                & F.arrays_overlap(
                    "touched", F.array(current["item"], previous["item"])
                )
            )
            .withColumns(
                {
                    "day": F.date_add(_min_date(), current["item"]),
                    "cnt": current["count"],
                }
            )
            .withColumns(
                {
                    "prev_day": F.date_add(_min_date(), previous["item"]),
                    "prev_cnt": previous["count"],
                }
            )
        )
        should_alert = violates_acceleration_rule(
            F.col("cnt"), F.col("prev_cnt"), self.rules.chg_limit
        )
        txn.upsert(GROWTH_ALERTS, updates_df, remove=~should_alert)

    def results(self) -> DataFrame:
        return self.warehouse.read(GROWTH_ALERTS)


def _min_date() -> Column:
    return F.lit(date.min.isoformat()).cast("date")

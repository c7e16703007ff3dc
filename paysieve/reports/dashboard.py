"""Reports for the operations dashboard."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.text import (
    ENVELOPE_FIELDS,
    SEPARATOR,
    parse_time,
    strip_line_break,
)
from paysieve.functions.times import (
    SECOND,
    interval_to_seconds,
    timestamp_literal,
    time_bucket_index,
)
from paysieve.operators.parsing import parse_messages, parse_valid_payments
from paysieve.operators.screening import COUNTERS, counter_conditions, screen
from paysieve.operators.windows import Windows
from paysieve.plans.literals import values_to_df

ROLE_LABELS = {"from": "Senders", "to": "Receivers"}
REPORTED_PARTIES = 10


def blacklist_report(stats: DataFrame, n: int = REPORTED_PARTIES) -> DataFrame:
    """The `n` blacklisted senders and the `n` blacklisted receivers with the smallest ids, and their reasons."""
    if n < 1:
        raise ValueError(f"invalid input: n must be at least 1, not {n}")
    senders, receivers = (
        stats.filter((F.col("role") == role) & F.col("blacklisted"))
        .select(F.lit(label).alias("type"), F.col("party_id").alias("id"), "reason")
        .orderBy("id")
        .limit(n)
        for role, label in ROLE_LABELS.items()
    )
    return senders.unionByName(receivers)


def decision_counts(counters: DataFrame) -> DataFrame:
    """Pivot the three decision counters into a single row. Missing counters are null."""
    return counters.agg(
        *(
            F.max(F.when(F.col("id") == name, F.col("cnt"))).alias(name)
            for name in COUNTERS
        )
    )


def decision_counts_json(counters: DataFrame) -> str:
    """Serialize the decision counters as the JSON polled by the dashboard: an id-to-count map under `results`."""
    counts = decision_counts(counters).first().asDict()
    return json.dumps(
        {
            "results": {
                name: count for name, count in counts.items() if count is not None
            }
        }
    )


def batch_progress(batch_log: DataFrame, upcoming: Windows) -> DataFrame:
    """Summarize runs, completions and durations per logged window, plus the `upcoming` window, flagged `is_next`."""
    bounds = ["batch_start_dt", "batch_end_dt"]
    placeholder = upcoming.rows(batch_log.sparkSession).select(*bounds)
    return (
        batch_log.dropna(subset=bounds)
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy(*bounds)
        .agg(
            F.count("id").alias("runs"),
            F.count("process_end_dt").alias("completed_runs"),
            F.max("process_end_dt").alias("last_completed_at"),
            F.max(
                interval_to_seconds(F.col("process_end_dt") - F.col("process_start_dt"))
            ).alias("longest_seconds"),
            F.bool_or(F.col("id").isNull()).alias("is_next"),
        )
    )


def source_health(messages: DataFrame) -> DataFrame:
    """Summarize message volume, malformed messages, missing send times and delivery latency per `source` symbol."""
    envelope = F.split(strip_line_break("payload"), SEPARATOR, len(ENVELOPE_FIELDS) + 1)
    latency = interval_to_seconds(F.col("arrived_at") - parse_time(F.get(envelope, 1)))
    parsed = parse_messages(messages).select(
        envelope[0].alias("source"), "fault", latency.alias("seconds")
    )
    return parsed.groupBy("source").agg(
        F.count("*").alias("messages"),
        F.count("fault").alias("malformed"),
        F.count_if(F.isnull("seconds")).alias("unstamped"),
        F.avg("seconds").alias("mean_delivery_seconds"),
        F.max("seconds").alias("longest_delivery_seconds"),
    )


def counter_series(
    messages: DataFrame, stats: DataFrame, counters: DataFrame, num_polls: int = 11
) -> DataFrame:
    """Return cumulative counters for `num_polls` one-second polls, ending at the first poll after the last message.

    `counters` holds the starting values, before any of the messages. The series is empty if there are no messages,
    since the last poll is then undefined.
    """
    last_arrival = messages.agg(F.max("arrived_at")).first()[0]
    last_poll = timestamp_literal(
        (last_arrival or datetime.min).replace(microsecond=0) + SECOND
    )
    # Polls are indexed backwards from the latest. Messages older than the chart range are clamped to the oldest poll.
    poll_age = F.least(
        time_bucket_index(last_poll, SECOND)
        - time_bucket_index("arrived_at", SECOND)
        - 1,
        F.lit(num_polls - 1),
    )
    increments = screen(parse_valid_payments(messages), stats).select(
        poll_age.alias("age"),
        *(
            condition.cast("bigint").alias(name)
            for name, condition in counter_conditions().items()
        ),
    )
    per_poll = (
        increments.unionByName(
            decision_counts(counters).withColumn("age", F.lit(num_polls - 1))
        )
        .unionByName(
            values_to_df(messages.sparkSession, "age", range(num_polls)),
            allowMissingColumns=True,
        )
        .groupBy("age")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTERS))
    )
    series = per_poll.select(
        (last_poll - F.col("age") * F.lit(SECOND)).alias("polled_at"),
        *(
            F.sum(name).over(Window.orderBy(F.desc("age"))).alias(name)
            for name in COUNTERS
        ),
    )
    return series if last_arrival else series.limit(0)

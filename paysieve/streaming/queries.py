"""Queries that replay the archived messages at a location through a streaming job and return its output table.

Messages are delivered in arrival order in at least two chunks, and the job is stopped and resumed between chunks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.reasons import is_blacklisted_in_reason
from paysieve.functions.text import PAYMENT_FIELDS
from paysieve.operators.cleaning import expires_at
from paysieve.operators.screening import COUNTERS, screen
from paysieve.plans.literals import values_to_df
from paysieve.sources.tables import (
    OPS_BATCH,
    OPS_TX_CNT,
    PARTY,
    ROLES,
    STATS,
    STATS_EDITS,
    TX,
    TX_MESSAGES,
    Table,
)
from paysieve.sources.warehouse import Warehouse, open_tables
from paysieve.streaming.arrivals import (
    PaymentDeduplicator,
    InlineLimit,
    LateMessageDetector,
)
from paysieve.streaming.bursts import BurstDetector
from paysieve.streaming.forwarding import QuickForwardingDetector
from paysieve.streaming.intake import (
    Clock,
    InitialLoad,
    ScreeningPolicy,
    Quarantine,
    Screening,
)
from paysieve.streaming.job import StreamJob
from paysieve.streaming.monitors import (
    FirstSeenPartyMonitor,
    HeavyHitterMonitor,
    ThroughputMonitor,
)
from paysieve.streaming.service import replay_service
from paysieve.streaming.velocity import DailyVelocity, GrowthAlerts, SlidingVelocity

_STORED_COLUMNS = ("msg_id", "tx_id", *PAYMENT_FIELDS, "denied", "reason")


def stream_initial_load(spark: SparkSession, location: str) -> DataFrame:
    """Return all valid messages, stored without screening."""
    return _replay(spark, location, InitialLoad).results().select(*_STORED_COLUMNS)


def stream_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Return each malformed message with its error reason and any fields that could be parsed."""
    return _replay(spark, location, Quarantine).results()


def stream_screen_payments(spark: SparkSession, location: str) -> DataFrame:
    """Return each valid message with its decision after screening against the sender and receiver blacklists."""
    return (
        _replay(spark, location, Screening, *STATS.values())
        .results()
        .select(*_STORED_COLUMNS, "first_seen")
    )


def stream_decision_counters(spark: SparkSession, location: str) -> DataFrame:
    """Return the decision counters after screening, with the stream's increment to each in `added`."""
    after_df = _replay(
        spark, location, Screening, OPS_TX_CNT, *STATS.values()
    ).warehouse.read(OPS_TX_CNT)
    before_df = (
        open_tables(spark, location).read(OPS_TX_CNT).withColumnRenamed("cnt", "before")
    )
    counters_df = (
        after_df.join(values_to_df(spark, "id", COUNTERS), "id", "full")
        .join(before_df, "id", "left")
        .fillna(0)
    )
    return counters_df.select(
        "id", (F.col("cnt") - F.col("before")).alias("added"), "cnt"
    )


def stream_screen_any_role(spark: SparkSession, location: str) -> DataFrame:
    """Screen both roles against a combined blacklist. `cross_role` flags denials that occur only under this policy."""
    decisions_df = _replay(
        spark, location, Screening, *STATS.values(), policy=ScreeningPolicy.ANY_ROLE
    ).results()
    return decisions_df.select(
        "msg_id", "denied", "reason", F.col("overruled").alias("cross_role")
    )


def stream_screen_live_flags(spark: SparkSession, location: str) -> DataFrame:
    """Screen with operator holds and releases applied immediately. `changed` flags decisions the edits reversed."""
    decisions_df = _replay(
        spark,
        location,
        Screening,
        STATS_EDITS,
        *STATS.values(),
        policy=ScreeningPolicy.LIVE_EDITS,
    ).results()
    flag_cols = (
        is_blacklisted_in_reason(role).alias(f"{role}_blacklisted") for role in ROLES
    )
    return decisions_df.select(
        "msg_id", *flag_cols, "denied", F.col("overruled").alias("changed")
    )


def live_screening_with_batches(spark: SparkSession, location: str) -> DataFrame:
    """Screen payments while daily batches refresh the blacklist from the stored payments.

    `stats_as_of` is the end of the last day evaluated before the decision, or null before the first batch. `changed`
    flags decisions that differ from those the initial blacklist would have produced.
    """
    source = open_tables(spark, location)
    screening = Screening(
        Warehouse.working_copy(
            source, TX, PARTY, OPS_BATCH, OPS_TX_CNT, *STATS.values()
        )
    )
    replay_service(screening, source.read(TX_MESSAGES))
    live_decision = F.struct("denied", "reason", "first_seen", "stats_as_of").alias(
        "live"
    )
    payment_cols = ("msg_id", "tx_id", "tx_dt", "from_party_id", "to_party_id")
    comparison_df = screen(
        screening.results().select(*payment_cols, live_decision), source.stats()
    )
    return comparison_df.select(
        *payment_cols,
        "live.*",
        (F.col("live.denied") != F.col("denied")).alias("changed"),
    )


def stream_retention(spark: SparkSession, location: str) -> DataFrame:
    """Return the transactions retained when TTL expiry runs alongside screening, using arrival time as the clock."""
    source = open_tables(spark, location)
    screening = Screening(
        Warehouse.working_copy(source, TX, *STATS.values()), clock=Clock.ARRIVAL
    )
    # The working copy has no other readers, so its storage can be reclaimed without a grace period.
    screening.replay(
        source.read(TX_MESSAGES), chores=[screening.upkeep(grace=timedelta(0))]
    )
    return screening.warehouse.read(TX).select(
        F.when(F.col("msg_id").isNull(), "tx").otherwise("stream").alias("origin"),
        F.coalesce(F.col("msg_id").cast("string"), "tx_id").alias("row_id"),
        *("tx_dt", "from_party_id", "to_party_id", "denied", "written_at"),
        expires_at().alias("expires_at"),
    )


def stream_throughput(spark: SparkSession, location: str) -> DataFrame:
    """Return message counts and the latest event time for each two-second arrival window."""
    return _replay(spark, location, ThroughputMonitor).results()


def stream_first_seen_parties(spark: SparkSession, location: str) -> DataFrame:
    """Return the parties that appear in the stream but have no stats."""
    return _replay(
        spark, location, FirstSeenPartyMonitor, PARTY, *STATS.values()
    ).results()


def stream_heavy_parties(spark: SparkSession, location: str) -> DataFrame:
    """Return the parties with roughly 0.5% or more of all messages, estimated from a fixed-size sketch."""
    return _replay(spark, location, HeavyHitterMonitor).results()


def stream_daily_velocity(spark: SparkSession, location: str) -> DataFrame:
    """Return the days on which a party exceeded its own limit, with the time of the breach."""
    return _replay(spark, location, DailyVelocity, *STATS.values()).results()


def stream_sliding_velocity(spark: SparkSession, location: str) -> DataFrame:
    """Return the 24-hour windows, sliding hourly, in which a party exceeded the default limit."""
    return _replay(spark, location, SlidingVelocity).results()


def stream_growth_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Return the days on which a party's payment count more than tripled from its previous active day."""
    return _replay(spark, location, GrowthAlerts).results()


def stream_inline_limit(spark: SparkSession, location: str) -> DataFrame:
    """Return each payment's daily ordinal for its sender and its receiver, and whether either exceeds its limit."""
    return _replay(spark, location, InlineLimit, *STATS.values()).results()


def stream_drop_resends(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate payments, keeping the first arrival of each."""
    return _replay(spark, location, PaymentDeduplicator).results()


def stream_late_messages(spark: SparkSession, location: str) -> DataFrame:
    """Return the payments that arrived more than an hour behind the latest event time in their topic partition."""
    return _replay(spark, location, LateMessageDetector).results()


def stream_burst_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Return each sender's sessions of five or more payments with gaps of at most ten minutes."""
    return _replay(spark, location, BurstDetector).results()


def stream_quick_forwarding(spark: SparkSession, location: str) -> DataFrame:
    """Return the payments sent within ten minutes after the sender received a payment."""
    return _replay(spark, location, QuickForwardingDetector).results()


def _replay(
    spark: SparkSession,
    location: str,
    job: type[StreamJob],
    *tables: Table,
    **options: object,
) -> StreamJob:
    source = open_tables(spark, location)
    return job(Warehouse.working_copy(source, *tables), **options).replay(
        source.read(TX_MESSAGES)
    )

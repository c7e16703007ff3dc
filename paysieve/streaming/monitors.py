"""Stream monitoring jobs: throughput, first-seen parties and heavy hitters."""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.operators.activity import PARTY_KEY, explode_by_role
from paysieve.operators.parsing import parse_messages, parse_valid_payments
from paysieve.plans.joins import skew_join
from paysieve.sources.tables import Table
from paysieve.sources.warehouse import Transaction
from paysieve.streaming.arrivals import ARRIVAL_ORDER
from paysieve.streaming.job import StreamJob
from paysieve.streaming.lookups import PARTIES_WITH_STATS, REGISTERED_PARTIES

STREAM_PROGRESS = Table(
    "stream_progress",
    "interval_start timestamp_ntz, messages bigint, valid_messages bigint, latest_tx_dt timestamp_ntz",
    key=("interval_start",),
)
FIRST_SEEN_PARTIES = Table(
    "first_seen_parties",
    "role string, party_id string, messages bigint, first_msg_id bigint, first_tx_dt timestamp_ntz, registered boolean",
    key=tuple(PARTY_KEY),
)
HEAVY_PARTY_COUNTERS = Table(
    "heavy_party_counters",
    "role string, party_id string, estimate bigint, total bigint",
)


@dataclass(frozen=True)
class ThroughputMonitor(StreamJob):
    """Tracks message counts and the latest event time for each arrival-time window."""

    name = "throughput"

    interval: str = "2 seconds"

    def prepare(self, messages: DataFrame) -> DataFrame:
        is_valid = F.col("fault").isNull()
        by_window = parse_messages(messages).groupBy(
            F.window("arrived_at", self.interval)
        )
        return by_window.agg(
            F.count("*").alias("messages"),
            F.count_if(is_valid).alias("valid_messages"),
            F.max(F.when(is_valid, F.col("tx_dt"))).alias("latest_tx_dt"),
        )

    def write_batch(self, batch: DataFrame, txn: Transaction) -> None:
        txn.upsert(
            STREAM_PROGRESS, batch.withColumn("interval_start", F.col("window.start"))
        )

    def results(self) -> DataFrame:
        return self.warehouse.read(STREAM_PROGRESS)


@dataclass(frozen=True)
class FirstSeenPartyMonitor(StreamJob):
    """Tracks the parties behind the `unknown` counter. A row stops updating once a batch creates its party's stats."""

    name = "first_seen_parties"

    def prepare(self, messages: DataFrame) -> DataFrame:
        by_party = explode_by_role(
            parse_valid_payments(messages), "tx_dt", *ARRIVAL_ORDER
        ).groupBy(*PARTY_KEY)
        return by_party.agg(
            F.count("*").alias("messages"),
            F.min(F.struct(*ARRIVAL_ORDER))["msg_id"].alias("first_msg_id"),
            F.min("tx_dt").alias("first_tx_dt"),
        )

    def write_batch(self, batch: DataFrame, txn: Transaction) -> None:
        unknown_df = skew_join(
            batch,
            self.lookups.rows_for(PARTIES_WITH_STATS, txn, batch),
            PARTY_KEY,
            "left_anti",
        )
        registered_df = self.lookups.rows_for(
            REGISTERED_PARTIES, txn, unknown_df
        ).withColumn("registered", F.lit(True))
        txn.upsert(
            FIRST_SEEN_PARTIES,
            skew_join(unknown_df, registered_df, ["party_id"]).fillna(
                {"registered": False}
            ),
        )

    def results(self) -> DataFrame:
        return self.warehouse.read(FIRST_SEEN_PARTIES)


@dataclass(frozen=True)
class HeavyHitterMonitor(StreamJob):
    """Tracks the parties with the most messages using a fixed number of counters per role (Misra and Gries, 1982).

    Estimates never overcount, and undercount by at most `total / (counters + 1)`. With the defaults, the results
    include every party with at least 0.5% of the messages and none with less than 0.4%.
    """

    name = "heavy_parties"

    counters: int = 999
    least_share: Fraction = Fraction(4, 1000)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return parse_valid_payments(messages).select("from_party_id", "to_party_id")

    def write_batch(self, batch: DataFrame, txn: Transaction) -> Mapping[str, int]:
        valid_count = batch.count()
        counts_df = explode_by_role(batch, F.lit(1).alias("estimate")).unionByName(
            txn.read(HEAVY_PARTY_COUNTERS).drop("total")
        )
        role_window = Window.partitionBy("role")
        # Spark pushes a rank filter of up to 1000 down to each task, so only the top-ranked rows are shuffled.
        top_parties_df = (
            counts_df.groupBy(*PARTY_KEY)
            .agg(F.sum("estimate").alias("estimate"))
            .withColumn(
                "rank",
                F.row_number().over(
                    role_window.orderBy(F.desc("estimate"), "party_id")
                ),
            )
            .filter(F.col("rank") <= self.counters + 1)
        )
        decrement = F.max(
            F.when(F.col("rank") > self.counters, F.col("estimate")).otherwise(0)
        ).over(role_window)
        sketch_df = top_parties_df.withColumn(
            "estimate", F.col("estimate") - decrement
        ).filter(F.col("estimate") > 0)
        txn.replace(
            HEAVY_PARTY_COUNTERS,
            sketch_df.drop("rank").withColumn(
                "total", F.lit(self.totals()["valid"] + valid_count)
            ),
        )
        return {"valid": valid_count}

    def results(self) -> DataFrame:
        is_heavy_hitter = (
            F.col("estimate") * self.least_share.denominator
            >= F.col("total") * self.least_share.numerator
        )
        return self.warehouse.read(HEAVY_PARTY_COUNTERS).filter(is_heavy_hitter)

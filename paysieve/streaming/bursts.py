"""Detect bursts of payments from a single sender.

Event time is bucketed into slots the length of the session gap, so a sender's payments in one slot always share a
session. Sessionization then uses one row per sender and slot, regardless of payment count, plus one per existing alert.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.times import DAY, time_bucket_index
from paysieve.operators.activity import time_span
from paysieve.operators.parsing import parse_valid_payments
from paysieve.plans.joins import skew_join
from paysieve.sources.tables import Table
from paysieve.sources.warehouse import Transaction
from paysieve.streaming.job import StreamJob
from paysieve.streaming.slots import slots_to_days, read_slots, get_neighboring_slots

# Sessions are partitioned by start date. Those longer than a day go in the null partition, so that a read of any day
# they span finds them.
BURST_ALERTS = Table(
    "burst_alerts",
    "from_party_id string, first_tx_dt timestamp_ntz, last_tx_dt timestamp_ntz, cnt bigint, filed_under timestamp_ntz",
    key=("from_party_id", "first_tx_dt", "filed_under"),
    dated_by="filed_under",
)
SENDER_SLOTS = Table(
    "sender_slots",
    "from_party_id string, slot bigint, to_party_id string, first_tx_dt timestamp_ntz, last_tx_dt timestamp_ntz, "
    "cnt bigint",
    dated_by="last_tx_dt",
    sorted_by=("slot", "from_party_id"),
)

_SENDER_SLOT = ["from_party_id", "slot"]
_SESSION = ["from_party_id", "first_tx_dt", "last_tx_dt", "cnt"]
# Session fragment kinds. An alert sorts before the stored slots that its count already includes.
_ALERT, _STORED, _ADDED = range(3)


@dataclass(frozen=True)
class BurstDetector(StreamJob):
    """Alerts on sessions of at least `size` payments, with at most `gap` between consecutive payments.

    A late payment can extend a session or merge two. Each affected session either has an alert, which records its time
    range and count, or has fewer than `size` payments and so lies within `size` slots. A batch therefore reads only
    alerts and neighboring slots.
    """

    name = "burst_sessions"

    gap: timedelta = timedelta(minutes=10)
    size: int = 5

    def prepare(self, messages: DataFrame) -> DataFrame:
        return parse_valid_payments(messages).select(
            "from_party_id", "to_party_id", "tx_dt"
        )

    def write_batch(self, batch: DataFrame, txn: Transaction) -> None:
        grouped = batch.groupBy(
            "from_party_id",
            time_bucket_index("tx_dt", self.gap).alias("slot"),
            "to_party_id",
        )
        new_slots = txn.append(
            SENDER_SLOTS, grouped.agg(*time_span(), F.count("*").alias("cnt"))
        )
        txn.upsert(
            BURST_ALERTS,
            self._changes(self._parts_around(new_slots, txn)),
            remove=F.col("cnt").isNull(),
        )

    def results(self) -> DataFrame:
        """Return the alerts with their distinct receiver count in `receivers`.

        The count is computed at read time. Computing it per batch would require reading the entire session, which may
        never end for a high-volume sender.
        """
        snapshot = self.warehouse.snapshot()
        slot_range = F.sequence(
            time_bucket_index("first_tx_dt", self.gap),
            time_bucket_index("last_tx_dt", self.gap),
        )
        slots = snapshot.read(BURST_ALERTS).select(
            *_SESSION, F.explode(slot_range).alias("slot")
        )
        df = skew_join(
            snapshot.read(SENDER_SLOTS).select(*_SENDER_SLOT, "to_party_id"),
            slots,
            _SENDER_SLOT,
            "inner",
        )
        return df.groupBy(*_SESSION).agg(
            F.count_distinct("to_party_id").alias("receivers")
        )

    def _parts_around(self, new_slots: DataFrame, txn: Transaction) -> DataFrame:
        neighboring_slots = get_neighboring_slots(new_slots, self.size)
        alerts = txn.read_days(
            BURST_ALERTS, slots_to_days(neighboring_slots, self.gap, earlier_days=1)
        )
        stored_slots = _aggregate_by_slot(
            read_slots(txn, SENDER_SLOTS, neighboring_slots, self.gap), _STORED
        )
        existing = alerts.withColumn("kind", F.lit(_ALERT)).unionByName(
            stored_slots, allowMissingColumns=True
        )
        matched = existing.join(
            new_slots.select("from_party_id").distinct(), "from_party_id", "left_semi"
        )
        return matched.unionByName(
            _aggregate_by_slot(new_slots, _ADDED), allowMissingColumns=True
        )

    def _changes(self, df: DataFrame) -> DataFrame:
        """Merge session fragments and return an alert for each updated session with at least `size` payments.

        Superseded alerts are returned with a null count, which marks them for deletion.
        """
        kind = F.col("kind")
        start = F.col("first_tx_dt")
        end = F.col("last_tx_dt")
        sender_window = Window.partitionBy("from_party_id").orderBy(start, kind)
        idle_time = start - F.max(end).over(
            sender_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_counted = (kind == _STORED) & (
            start <= F.max(F.when(kind == _ALERT, end)).over(sender_window)
        )
        sessions = (
            df.withColumns(
                {
                    "opens": idle_time > F.lit(self.gap),
                    "cnt": F.when(is_counted, 0).otherwise(F.col("cnt")),
                }
            )
            .withColumn("session", F.count_if("opens").over(sender_window))
            .groupBy("from_party_id", "session")
            .agg(
                *_session_aggregates(),
                F.bool_or(kind == _ADDED).alias("touched"),
                F.collect_list(
                    F.when(kind == _ALERT, F.struct(start, "filed_under"))
                ).alias("replaced"),
            )
            .filter(F.col("touched") & (F.col("cnt") >= self.size))
        )
        new_key = F.struct(
            start, F.when(end - start <= F.lit(DAY), start).alias("filed_under")
        )
        keys = sessions.withColumn(
            "key", F.explode(F.array_union(F.array(new_key), "replaced"))
        )
        return keys.select(
            "from_party_id",
            "key.*",
            end,
            F.when(F.col("key") == new_key, F.col("cnt")).alias("cnt"),
        )


def _aggregate_by_slot(df: DataFrame, kind: int) -> DataFrame:
    return (
        df.groupBy(*_SENDER_SLOT)
        .agg(*_session_aggregates())
        .select(*_SESSION, F.lit(kind).alias("kind"))
    )


def _session_aggregates() -> tuple[Column, ...]:
    return (
        F.min("first_tx_dt").alias("first_tx_dt"),
        F.max("last_tx_dt").alias("last_tx_dt"),
        F.sum("cnt").alias("cnt"),
    )

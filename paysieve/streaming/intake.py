"""Ingestion jobs that store valid messages as transactions and malformed messages as error rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.text import PAYMENT_FIELDS, name_based_uuid
from paysieve.functions.times import timestamp_literal, utc_now
from paysieve.operators import screening
from paysieve.operators.activity import explode_by_role
from paysieve.operators.parsing import filter_accepted, parse_messages, filter_rejected
from paysieve.plans.parallel import run_in_parallel
from paysieve.sources.compaction import GRACE
from paysieve.sources.tables import JUDGED_UNTIL, OPS_TX_CNT, TX, TX_ERROR
from paysieve.sources.warehouse import Transaction
from paysieve.streaming.job import StreamJob
from paysieve.streaming.lookups import (
    BLACKLIST,
    FLAG_EDITS,
    PARTIES_WITH_STATS,
    LookupSource,
)
from paysieve.streaming.upkeep import TableMaintenance

SCREENED_LIFETIME_SECONDS = 3600

# Progress marker that stores the latest arrival time when screening uses the arrival clock.
ARRIVED_UNTIL = "arrived_until"


@dataclass(frozen=True)
class Quarantine(StreamJob):
    """Routes malformed messages to the error table and reports message counts per batch and error type."""

    name = "quarantine"

    def prepare(self, messages: DataFrame) -> DataFrame:
        return parse_messages(messages).withColumn(
            "payload", F.when(F.col("fault").isNotNull(), F.col("payload"))
        )

    def write_batch(self, batch: DataFrame, txn: Transaction) -> Mapping[str, int]:
        error_counts = dict(batch.groupBy("fault").count().collect())
        valid_count = error_counts.pop(None, 0)
        writes = []
        if error_counts:
            errors = filter_rejected(
                batch.withColumn("error_id", _message_uuid("payload"))
            )
            writes.append(lambda: txn.upsert(TX_ERROR, errors))
        if valid_count:
            writes.append(lambda: self.write_payments(filter_accepted(batch), txn))
        run_in_parallel(txn.spark, *writes)
        return {
            "messages": valid_count + sum(error_counts.values()),
            "valid": valid_count,
            **error_counts,
        }

    def write_payments(self, payments: DataFrame, txn: Transaction) -> None:
        """Store a batch's valid messages. Does nothing unless overridden by a subclass."""

    def results(self) -> DataFrame:
        return (
            self.warehouse.read(TX_ERROR)
            .filter(F.col("msg_id").isNotNull())
            .drop("error_id", "file_name")
        )


@dataclass(frozen=True)
class InitialLoad(Quarantine):
    """Stores payments without screening or a TTL, so the batch job has history before screening starts.

    It shares its checkpoint with `Screening`, which resumes from the next message.
    """

    name = "intake"

    def write_payments(self, payments: DataFrame, txn: Transaction) -> None:
        _append_transactions(
            txn, screening.pass_through(payments), timestamp_literal(utc_now())
        )

    def results(self) -> DataFrame:
        return self.warehouse.read(TX).filter(F.col("msg_id").isNotNull())


class ScreeningPolicy(StrEnum):
    """Determines which flags are used to screen a payment."""

    BY_ROLE = "by-role"
    """Check each party's flag only for its role in the payment."""

    ANY_ROLE = "any-role"
    """Check each party's flags in both roles."""

    LIVE_EDITS = "live-edits"
    """Like BY_ROLE, but operators' holds and releases take effect immediately, before they are merged."""


class Clock(StrEnum):
    """The time source used to timestamp and expire screened payments."""

    MACHINE = "machine"
    """Wall-clock time."""

    ARRIVAL = "arrival"
    """The time messages arrived on the topic, so that a replay reproduces the live service's final state."""


@dataclass(frozen=True)
class Screening(InitialLoad):
    """Screens each payment against the latest committed stats, stores it, and updates the decision counters.

    The maintenance task returned by `upkeep` deletes payments whose TTL has expired.
    """

    policy: ScreeningPolicy = ScreeningPolicy.BY_ROLE
    lifetime_seconds: int | None = SCREENED_LIFETIME_SECONDS
    clock: Clock = Clock.MACHINE

    def write_batch(self, batch: DataFrame, txn: Transaction) -> Mapping[str, int]:
        if self.clock == Clock.ARRIVAL:
            latest_arrival = batch.agg(F.max("arrived_at")).first()[0].isoformat()
            txn.mark(
                ARRIVED_UNTIL,
                max(latest_arrival, txn.marks.get(ARRIVED_UNTIL, latest_arrival)),
            )
        return super().write_batch(batch, txn)

    def write_payments(self, payments: DataFrame, txn: Transaction) -> None:
        metadata = {
            "ttl_seconds": F.lit(self.lifetime_seconds),
            "stats_as_of": F.lit(txn.marks.get(JUDGED_UNTIL)),
        }
        written_at = (
            F.col("arrived_at")
            if self.clock == Clock.ARRIVAL
            else timestamp_literal(utc_now())
        )
        stored = _append_transactions(
            txn, self._decide(payments, txn).withColumns(metadata), written_at
        )
        txn.replace(OPS_TX_CNT, screening.add_to_counters(txn.read(OPS_TX_CNT), stored))

    def now(self) -> datetime | None:
        """Return the current time on the job's clock. The arrival clock returns None before the first message."""
        if self.clock == Clock.MACHINE:
            return utc_now()
        latest_arrival = self.warehouse.snapshot().marks.get(ARRIVED_UNTIL)
        return latest_arrival and datetime.fromisoformat(latest_arrival)

    def upkeep(self, grace: timedelta = GRACE) -> TableMaintenance:
        return TableMaintenance(self.warehouse, grace, self.now)

    def _decide(self, payments: DataFrame, txn: Transaction) -> DataFrame:
        parties = explode_by_role(payments)

        def load_lookup(source: LookupSource) -> DataFrame:
            return self.lookups.rows_for(source, txn, parties)

        party_lists = screening.PartyLists(
            load_lookup(PARTIES_WITH_STATS), load_lookup(BLACKLIST)
        )
        if self.policy == ScreeningPolicy.ANY_ROLE:
            return screening.screen_any_role(payments, party_lists)
        if self.policy == ScreeningPolicy.LIVE_EDITS:
            return screening.screen_with_edits(
                payments, party_lists, load_lookup(FLAG_EDITS)
            )
        return screening.screen_by_role(payments, party_lists)


def _message_uuid(*content_cols: str) -> Column:
    """Build a UUID from the message ID and a content hash, since message IDs are unique only within a topic."""
    return name_based_uuid("msg_id", F.xxhash64("arrived_at", *content_cols))


def _append_transactions(
    txn: Transaction, payments: DataFrame, written_at: Column
) -> DataFrame:
    metadata = {"tx_id": _message_uuid(*PAYMENT_FIELDS), "written_at": written_at}
    return txn.append(
        TX, payments.withColumns(metadata).drop("topic_partition", "arrived_at")
    )

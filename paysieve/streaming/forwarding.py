"""Detect payments sent within minutes of the sender receiving funds, a sign of pass-through activity."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.times import SECOND, time_bucket_index
from paysieve.operators.activity import has_distinct_parties, explode_by_role
from paysieve.operators.parsing import parse_valid_payments
from paysieve.plans.joins import skew_join
from paysieve.plans.parallel import run_in_parallel
from paysieve.plans.scratch import materialize_summary
from paysieve.sources.tables import Table
from paysieve.sources.warehouse import Transaction
from paysieve.streaming.job import StreamJob
from paysieve.streaming.slots import read_slots, get_neighboring_slots

FORWARDING_ALERTS = Table(
    "forwarding_alerts",
    "msg_id bigint, party_id string, tx_dt timestamp_ntz, incoming_cnt bigint, gap_seconds bigint",
    key=("msg_id",),
)
STREAMED_TRANSFERS = Table(
    "streamed_transfers",
    "msg_id bigint, tx_dt timestamp_ntz, from_party_id string, to_party_id string, slot bigint",
    dated_by="tx_dt",
    sorted_by=("slot", "from_party_id"),
)


@dataclass(frozen=True)
class QuickForwardingDetector(StreamJob):
    """Alerts on each payment whose sender received funds at most `within` earlier, regardless of arrival order.

    Incoming and outgoing payments are never joined pairwise. They are counted per party and second, and the counts are
    summed within time slots of length `within`, so the work per party and slot is bounded by the number of seconds in
    two slots. A batch reads only the stored slots neighboring its own, however late a message arrives.
    """

    name = "quick_forwarding"

    within: timedelta = timedelta(minutes=10)

    def prepare(self, messages: DataFrame) -> DataFrame:
        transfers = parse_valid_payments(messages).filter(has_distinct_parties())
        return transfers.withColumn(
            "slot", time_bucket_index("tx_dt", self.within)
        ).select(*STREAMED_TRANSFERS.columns)

    def write_batch(self, batch: DataFrame, txn: Transaction) -> None:
        run_in_parallel(
            txn.spark,
            lambda: txn.append(STREAMED_TRANSFERS, batch),
            lambda: txn.upsert(FORWARDING_ALERTS, self._alerts_around(batch, txn)),
        )

    def results(self) -> DataFrame:
        return self.warehouse.read(FORWARDING_ALERTS)

    def _alerts_around(self, batch: DataFrame, txn: Transaction) -> DataFrame:
        """Recompute the alerts for all slots affected by the batch."""
        transfers = batch.unionByName(
            read_slots(
                txn, STREAMED_TRANSFERS, get_neighboring_slots(batch, 1), self.within
            )
        )
        affected = self._in_slots(batch).select("party_id", "slot").distinct()
        events = materialize_summary(
            skew_join(
                self._in_slots(transfers), affected, ["party_id", "slot"], "left_semi"
            )
        )
        per_second = (
            events.groupBy("party_id", "slot", "tx_dt")
            .agg(
                F.count_if(F.col("role") == "to").alias("received"),
                F.bool_or(F.col("role") == "from").alias("sent"),
            )
            .withColumn("second", time_bucket_index("tx_dt", SECOND))
        )
        flagged = self._with_recent_receipts(per_second).filter(
            F.col("sent") & (F.col("incoming_cnt") > 0)
        )
        outgoing = events.filter(F.col("role") == "from").select(
            "msg_id", "party_id", "tx_dt"
        )
        return skew_join(
            outgoing,
            flagged.select(*FORWARDING_ALERTS.columns[1:]),
            ["party_id", "tx_dt"],
            "inner",
        )

    def _in_slots(self, transfers: DataFrame) -> DataFrame:
        """Explode each payment into its sender's slot and the two slots in which its receiver could forward it."""
        slot = F.col("slot")
        slots = F.when(F.col("role") == "to", F.array(slot, slot + 1)).otherwise(
            F.array(slot)
        )
        return explode_by_role(transfers, "msg_id", "tx_dt", "slot").withColumn(
            "slot", F.explode(slots)
        )

    def _with_recent_receipts(self, per_second: DataFrame) -> DataFrame:
        """Add the count of incoming payments in the lookback window and the seconds since the latest one.

        Subtracting two cumulative sums takes one pass, whereas a sliding frame would be re-aggregated for every row.
        """
        slot_window = Window.partitionBy("party_id", "slot").orderBy("second")
        preceding = slot_window.rangeBetween(Window.unboundedPreceding, -1)
        expired = slot_window.rangeBetween(
            Window.unboundedPreceding, -1 - self.within // SECOND
        )
        last_received = F.max(F.when(F.col("received") > 0, F.col("second"))).over(
            preceding
        )
        incoming_count = F.sum("received").over(preceding) - F.coalesce(
            F.sum("received").over(expired), F.lit(0)
        )
        return per_second.withColumns(
            {
                "incoming_cnt": incoming_count,
                "gap_seconds": F.col("second") - last_received,
            }
        )

"""Stateful streaming jobs whose result for a message depends on the messages that arrived before it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.rules import Rules, violates_volume_rule
from paysieve.functions.text import SEPARATOR
from paysieve.functions.times import (
    HOUR,
    SECOND,
    day_of,
    timestamp_literal,
    floor_divide_interval,
)
from paysieve.operators.activity import PARTY_KEY, explode_by_role
from paysieve.operators.cleaning import PAYMENT_KEY
from paysieve.operators.parsing import parse_valid_payments
from paysieve.operators.stats import with_max_limit
from paysieve.plans.ordered import running_max, running_sum
from paysieve.plans.parallel import run_in_parallel
from paysieve.sources.tables import ROLES, Table
from paysieve.sources.warehouse import Transaction
from paysieve.streaming.job import StreamJob
from paysieve.streaming.lookups import limits_lookup

ARRIVAL_ORDER = ["arrived_at", "msg_id"]

LIMIT_DECISIONS = Table(
    "limit_decisions",
    "msg_id bigint, from_ordinal bigint, to_ordinal bigint, denied boolean",
)
FIRST_ARRIVALS = Table(
    "first_arrivals",
    "msg_id bigint, arrived_at timestamp_ntz, tx_dt timestamp_ntz, from_party_id string, to_party_id string",
)
LATE_MESSAGES = Table(
    "late_messages",
    "msg_id bigint, topic_partition int, tx_dt timestamp_ntz, progress timestamp_ntz, late_seconds bigint, "
    "day_passed boolean",
)
PARTITION_PROGRESS = Table(
    "partition_progress", "topic_partition int, tx_dt timestamp_ntz"
)


def with_group_totals(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add one row per group in each micro-batch, with the group's cumulative row count in `total`.

    The totals live in Spark's aggregation state, so a batch reads only the state of its own groups. Rows with a hot
    key are partially aggregated map-side instead of being shuffled to a single task.
    """
    return stream.unionByName(
        stream.groupBy(*keys).agg(F.count("*").alias("total")), allowMissingColumns=True
    )


@dataclass(frozen=True)
class InlineLimit(StreamJob):
    """Denies a payment on arrival if its sender or receiver has already reached the limit for the payment date."""

    name = "inline_limit"

    rules: Rules = Rules()

    def prepare(self, messages: DataFrame) -> DataFrame:
        party_events = explode_by_role(
            parse_valid_payments(messages), *ARRIVAL_ORDER, day_of("tx_dt").alias("day")
        )
        return with_group_totals(party_events, [*PARTY_KEY, "day"])

    def write_batch(self, batch: DataFrame, txn: Transaction) -> None:
        # A group's total is the ordinal of its latest message, so count down from it.
        # The total row has a null age and therefore sorts first.
        newest_first = {
            "age": timestamp_literal(datetime.max) - F.col("arrived_at"),
            "tie": F.bitwise_not("msg_id"),
        }
        step = F.coalesce(F.col("total") + 1, F.lit(-1))
        ranked = running_sum(
            batch.withColumns(newest_first),
            [*PARTY_KEY, "day"],
            list(newest_first),
            step,
            "ordinal",
        )
        limits = self.lookups.rows_for(limits_lookup(self.rules), txn, batch)
        party_events = with_max_limit(
            ranked.filter(F.col("msg_id").isNotNull()), limits, self.rules
        )
        decisions = party_events.groupBy("msg_id").agg(
            *(
                F.max(F.when(F.col("role") == role, F.col("ordinal"))).alias(
                    f"{role}_ordinal"
                )
                for role in ROLES
            ),
            F.bool_or(violates_volume_rule(F.col("ordinal"), F.col("max_limit"))).alias(
                "denied"
            ),
        )
        txn.append(LIMIT_DECISIONS, decisions)

    def results(self) -> DataFrame:
        return self.warehouse.read(LIMIT_DECISIONS)


@dataclass(frozen=True)
class PaymentDeduplicator(StreamJob):
    """Keeps the first arrival of each payment and counts duplicates as `dropped`, however late they arrive."""

    name = "drop_resends"

    def prepare(self, messages: DataFrame) -> DataFrame:
        # Party names are part of the deduplication key but can be long, so only their hash is stored in state.
        names_hash = F.unhex(
            F.sha2(F.concat_ws(SEPARATOR, "from_party_name", "to_party_name"), 256)
        )
        payments = parse_valid_payments(messages).select(
            *ARRIVAL_ORDER, *PAYMENT_KEY, names_hash.alias("names")
        )
        return with_group_totals(payments, [*PAYMENT_KEY, "names"])

    def write_batch(self, batch: DataFrame, txn: Transaction) -> Mapping[str, int]:
        payments = batch.groupBy(*PAYMENT_KEY, "names").agg(
            F.min(F.when(F.col("msg_id").isNotNull(), F.struct(*ARRIVAL_ORDER))).alias(
                "first"
            ),
            (F.count("msg_id") == F.max("total")).alias("is_new"),
        )
        new_count, valid_count = run_in_parallel(
            txn.spark,
            lambda: txn.append(
                FIRST_ARRIVALS,
                payments.filter("is_new").select("first.*", *PAYMENT_KEY),
            ).count(),
            batch.filter(F.col("msg_id").isNotNull()).count,
        )
        return {"passed": new_count, "dropped": valid_count - new_count}

    def results(self) -> DataFrame:
        return self.warehouse.read(FIRST_ARRIVALS)


@dataclass(frozen=True)
class LateMessageDetector(StreamJob):
    """Records payments whose event time lags the maximum seen in their topic partition by more than `tolerance`."""

    name = "late_messages"

    tolerance: timedelta = HOUR

    def prepare(self, messages: DataFrame) -> DataFrame:
        return parse_valid_payments(messages).select(
            "topic_partition", "tx_dt", *ARRIVAL_ORDER
        )

    def write_batch(self, batch: DataFrame, txn: Transaction) -> None:
        # The stored progress row has a null arrival time, so it sorts before its partition's messages.
        events = batch.unionByName(
            txn.read(PARTITION_PROGRESS), allowMissingColumns=True
        )
        progress = events.groupBy("topic_partition").agg(F.max("tx_dt").alias("tx_dt"))
        delay = F.col("progress") - F.col("tx_dt")
        late_messages = (
            running_max(
                events, ["topic_partition"], ARRIVAL_ORDER, F.col("tx_dt"), "progress"
            )
            .filter(delay > F.lit(self.tolerance))
            .withColumn("late_seconds", floor_divide_interval(delay, SECOND))
            .withColumn("day_passed", day_of("progress") > day_of("tx_dt"))
            .drop("arrived_at")
        )
        run_in_parallel(
            txn.spark,
            lambda: txn.append(LATE_MESSAGES, late_messages),
            lambda: txn.replace(PARTITION_PROGRESS, progress),
        )

    def results(self) -> DataFrame:
        return self.warehouse.read(LATE_MESSAGES)

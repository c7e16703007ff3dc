"""Queries that run each batch job on a working copy of the tables at a location and read back its output."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.rules import Reentry, Rules, violated_rule_name
from paysieve.functions.text import ENVELOPE_FIELDS, PAYMENT_FIELDS, SEPARATOR
from paysieve.functions.times import day_of
from paysieve.jobs import (
    daily,
    delivery,
    ingest,
    parties,
    rehearsal,
    startup,
    transactions,
)
from paysieve.operators.activity import PARTY_KEY
from paysieve.operators.cleaning import expires_at
from paysieve.operators.stats import RULE_STATE_COLUMNS
from paysieve.operators.windows import Windowing
from paysieve.plans.scratch import scratch_folder
from paysieve.sources.external import FolderDestination
from paysieve.sources.payment_files import unpack_archive
from paysieve.sources.tables import (
    INIT_LINES,
    OPS_BATCH,
    OPS_TX_CNT,
    PARTY,
    STATS,
    STATS_EDITS,
    TX,
    TX_APPROVED,
    TX_DENIED,
    TX_ERROR,
    TX_LINES,
    Table,
)
from paysieve.sources.topic import FolderTopic
from paysieve.sources.warehouse import Warehouse, open_tables

_BATCH_TABLES = (OPS_BATCH, TX, PARTY, *STATS.values())
_STICKY_RULES = Rules(reentry=Reentry.STICKY)
# Start in the past so that every message is due immediately.
_REPLAY_START = datetime(2024, 2, 5, 15)


def replay_files_to_topic(spark: SparkSession, location: str) -> DataFrame:
    """Publish the payment files to a new topic and return its messages with their source, send time and line."""
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    ingest.publish_files(
        topic, ingest.DEFAULT_SOURCE, _unpack_payment_files(spark, location)
    )
    return _parse_envelopes(topic.read()).select(*ENVELOPE_FIELDS, "line", "payload")


def replay_history_paced(spark: SparkSession, location: str) -> DataFrame:
    """Replay payments in event-time order at 200x speed and return the messages with their due and send times."""
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    rehearsal.replay_paced(
        topic,
        ingest.DEFAULT_SOURCE,
        _unpack_payment_files(spark, location),
        start=_REPLAY_START,
    )
    messages = _parse_envelopes(topic.read(position="bigint", due_at="timestamp_ntz"))
    return messages.select("position", "due_at", "line", "sent_dt", "payload")


def bulk_load_files(spark: SparkSession, location: str) -> DataFrame:
    """Bulk load the payment files, bypassing the topic, and return each line as a loaded or rejected record."""
    warehouse = _create_working_copy(spark, location)
    ingest.bulk_load(warehouse, _unpack_payment_files(spark, location))
    loaded = warehouse.read(TX).select(
        "file_name", F.lit("loaded").alias("outcome"), *PAYMENT_FIELDS
    )
    rejected = warehouse.read(TX_ERROR).selectExpr(
        "file_name", "reason AS outcome", "payload AS rejected_line"
    )
    return loaded.unionByName(rejected, allowMissingColumns=True)


def files_to_blacklist(spark: SparkSession, location: str) -> DataFrame:
    """Run a cold start from empty tables and the payment files, and return the blacklisted parties."""
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    return startup.cold_start(
        _create_working_copy(spark, location),
        topic,
        _unpack_payment_files(spark, location),
    )


def batch_daily_stats(spark: SparkSession, location: str) -> DataFrame:
    """Return both stats tables after the next daily batch."""
    warehouse = _create_working_copy(spark, location, *_BATCH_TABLES)
    daily.run_next_window(warehouse)
    return warehouse.stats()


def batch_stats_sticky(spark: SparkSession, location: str) -> DataFrame:
    """Return both stats tables after a daily batch that skips already blacklisted parties."""
    warehouse = _create_working_copy(spark, location, OPS_BATCH, TX, *STATS.values())
    daily.run_next_window(warehouse, _STICKY_RULES)
    return warehouse.stats().drop("reason")


def batch_stats_sequential(spark: SparkSession, location: str) -> DataFrame:
    """Return both stats tables after a daily batch that immediately re-evaluates rule violators as new parties."""
    warehouse = _create_working_copy(spark, location, *_BATCH_TABLES)
    daily.run_next_window(warehouse, Rules(reentry=Reentry.SEQUENTIAL))
    return warehouse.stats().drop("reason")


def batch_stats_with_midnight(spark: SparkSession, location: str) -> DataFrame:
    """Return both stats tables after a daily batch with an inclusive window start."""
    warehouse = _create_working_copy(spark, location, *_BATCH_TABLES)
    daily.run_next_window(warehouse, windowing=Windowing(include_start=True))
    return warehouse.stats().drop("reason")


def batch_catch_up(spark: SparkSession, location: str) -> DataFrame:
    """Return both stats tables after evaluating all pending windows that end by the latest stored payment time."""
    warehouse = _create_working_copy(spark, location, *_BATCH_TABLES)
    daily.catch_up(warehouse)
    return warehouse.stats().drop("reason")


def batch_party_registry(spark: SparkSession, location: str) -> DataFrame:
    """Return the registry after upserting the next window's parties, with rows marked inserted, updated or kept."""
    return daily.update_registry(
        _create_working_copy(spark, location, OPS_BATCH, TX, PARTY)
    )


def window_readiness(spark: SparkSession, location: str) -> DataFrame:
    """Return each pending window, its transaction count, and whether it ends by the latest stored payment time."""
    return daily.record_ready_windows(
        _create_working_copy(spark, location, OPS_BATCH, TX)
    )


def backfill_stats(spark: SparkSession, location: str) -> DataFrame:
    """Return both stats tables after a backfill, equivalent to running daily batches over the full history."""
    return daily.backfill(_create_working_copy(spark, location, TX)).standings.select(
        *PARTY_KEY, *RULE_STATE_COLUMNS
    )


def backfill_stats_sticky(spark: SparkSession, location: str) -> DataFrame:
    """Return the stats backfilled with permanent blacklisting, including the day and rule of each party's violation."""
    return daily.backfill(
        _create_working_copy(spark, location, TX), _STICKY_RULES
    ).standings.select(
        *PARTY_KEY,
        day_of("window_start").alias("state_day"),
        "last_cnt",
        "max_cnt",
        "blacklisted",
        violated_rule_name(F.col("volume"), F.col("acceleration")).alias("rule"),
    )


def merge_stats_edits(spark: SparkSession, location: str) -> DataFrame:
    """Return both stats tables after merging the manual edits."""
    return parties.apply_edits(
        _create_working_copy(spark, location, STATS_EDITS, *STATS.values())
    ).stats


def party_blacklisted_table(spark: SparkSession, location: str) -> DataFrame:
    """Return the parties blacklisted in either role, including their names."""
    return parties.refresh_blacklist(
        _create_working_copy(spark, location, PARTY, *STATS.values())
    )


def split_and_sort_tx(spark: SparkSession, location: str) -> DataFrame:
    """Return the union of the approved and denied tables, with each row's position within its table."""
    warehouse = _create_working_copy(spark, location, TX)
    transactions.split_by_decision(warehouse)
    approved, denied = (
        transactions.with_stored_position(warehouse.read(table)).withColumn(
            "target", F.lit(table.name)
        )
        for table in (TX_APPROVED, TX_DENIED)
    )
    combined = approved.unionByName(denied, allowMissingColumns=True)
    return combined.select("tx_id", "target", "position", *PAYMENT_FIELDS, "reason")


def expire_tx(spark: SparkSession, location: str) -> DataFrame:
    """Delete the transactions that have expired as of the latest write time and return the remaining ones."""
    warehouse = _create_working_copy(spark, location, TX)
    transactions.delete_expired(
        warehouse, now=warehouse.read(TX).agg(F.max("written_at")).first()[0]
    )
    return warehouse.read(TX).select(
        "tx_id", "tx_dt", "reason", "written_at", expires_at().alias("expires_at")
    )


def dedup_stored_tx(spark: SparkSession, location: str) -> DataFrame:
    """Return the earliest write of each payment, with its copy count and a flag for conflicting decisions."""
    deduplicated = transactions.deduplicate(_create_working_copy(spark, location, TX))
    return deduplicated.select(
        "tx_id",
        "tx_dt",
        "from_party_id",
        "to_party_id",
        "denied",
        "copies",
        "conflicting",
    )


def reset_and_reload(spark: SparkSession, location: str) -> DataFrame:
    """Return the contents of the transaction, batch log and counter tables after a reset."""
    tables = (OPS_BATCH, OPS_TX_CNT, TX)
    warehouse = _create_working_copy(spark, location, *tables)
    startup.reset(warehouse, open_tables(spark, location).read(INIT_LINES))
    batches, counters, tx = (
        warehouse.read(table).select(F.lit(table.name).alias("table_name"), "*")
        for table in tables
    )
    ops_rows = batches.unionByName(counters, allowMissingColumns=True)
    return ops_rows.unionByName(
        tx.select("table_name", F.col("tx_id").alias("id")), allowMissingColumns=True
    )


def sync_external_store(spark: SparkSession, location: str) -> DataFrame:
    """Sync to an empty external store, merge the manual edits, sync again, and return the store's contents."""
    tables = delivery.DELIVERABLE_TABLES.values()
    warehouse = _create_working_copy(spark, location, STATS_EDITS, *tables)
    store = FolderDestination(spark, scratch_folder(spark, "store"))
    delivery.synchronize(warehouse, store)
    parties.apply_edits(warehouse)
    delivery.synchronize(warehouse, store)
    synced_tables = (
        store.read(table)
        .withColumnRenamed(table.columns[0], "row_key")
        .withColumn("table_name", F.lit(table.name))
        for table in tables
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), synced_tables
    )
    value_columns = (
        "party_name",
        *RULE_STATE_COLUMNS,
        "reason",
        *PAYMENT_FIELDS,
        "denied",
    )
    return combined.select("table_name", "row_key", "last_run", *value_columns)


def _parse_envelopes(messages: DataFrame) -> DataFrame:
    field_names = (*ENVELOPE_FIELDS, "line")
    fields = F.split("payload", SEPARATOR, len(field_names))
    return messages.withColumns(
        {name: fields[index] for index, name in enumerate(field_names)}
    )


def _create_working_copy(
    spark: SparkSession, location: str, *tables: Table
) -> Warehouse:
    return Warehouse.working_copy(open_tables(spark, location), *tables)


def _unpack_payment_files(spark: SparkSession, location: str) -> list[str]:
    return unpack_archive(
        open_tables(spark, location).read(TX_LINES), scratch_folder(spark, "files")
    )

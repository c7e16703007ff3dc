"""Ingestion jobs: publish payment files to the topic, bulk load them as transactions, or import whole tables."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.text import build_message_payload
from paysieve.functions.times import timestamp_literal, utc_now
from paysieve.operators.parsing import filter_accepted, parse_lines, filter_rejected
from paysieve.operators.screening import pass_through
from paysieve.plans.joins import skew_join
from paysieve.plans.parallel import run_in_parallel
from paysieve.sources.payment_files import read_payment_files
from paysieve.sources.tables import TX, TX_ERROR, Table
from paysieve.sources.topic import Topic
from paysieve.sources.warehouse import Warehouse, rebalance_for_write

log = logging.getLogger(__name__)

DEFAULT_SOURCE = "1"
LOADED_FILES = Table("loaded_files", "file_name string, lines bigint, checksum bigint")


class LoadReport(NamedTuple):
    """Counts of new files, loaded lines and rejected lines for a bulk load."""

    files: int
    loaded: int
    rejected: int


def publish_files(
    topic: Topic, source: str, paths: Sequence[str], delivery: str | None = None
) -> int:
    """Publish each line, unvalidated, as a message tagged with `source` and the send time. Return the message count."""
    lines = read_payment_files(topic.spark, paths)
    sent_count = topic.publish(
        lines.select(build_message_payload("line", source).alias("payload")), delivery
    )
    log.info("sent %d messages", sent_count)
    return sent_count


def bulk_load(warehouse: Warehouse, paths: Sequence[str]) -> LoadReport:
    """Load valid lines as unscreened transactions and write rejected lines to the error table.

    Files are deduplicated by name and content, both within this load and against previous loads.
    """
    lines = read_payment_files(warehouse.spark, paths)
    file_key = ["origin", "file_name"]
    checksums = lines.groupBy(*file_key).agg(
        F.count("*").alias("lines"), F.sum(F.hash("line")).alias("checksum")
    )
    unique_files = checksums.groupBy(*LOADED_FILES.columns).agg(
        F.min("origin").alias("origin")
    )
    with warehouse.transaction() as txn:
        new_files = txn.append(
            LOADED_FILES,
            unique_files.join(
                txn.read(LOADED_FILES), LOADED_FILES.columns, "left_anti"
            ),
        )
        parsed = parse_lines(
            skew_join(lines, new_files.select(*file_key), file_key, "left_semi").drop(
                "origin"
            )
        )
        payments = pass_through(filter_accepted(parsed)).withColumns(
            {"tx_id": F.uuid(), "written_at": timestamp_literal(utc_now())}
        )
        counts = run_in_parallel(
            warehouse.spark,
            new_files.count,
            lambda: txn.append(TX, rebalance_for_write(TX, payments)).count(),
            lambda: txn.upsert(
                TX_ERROR, filter_rejected(parsed).withColumn("error_id", F.uuid())
            ).count(),
        )
    log.info("from %d new files, loaded %d lines and rejected %d", *counts)
    return LoadReport(*counts)


def import_tables(warehouse: Warehouse, tables: Mapping[Table, DataFrame]) -> None:
    """Overwrite tables with copies of the given rows. Unlike attaching, importing partitions transactions by day."""
    with warehouse.transaction() as txn:
        for table, df in tables.items():
            txn.replace(table, rebalance_for_write(table, df))

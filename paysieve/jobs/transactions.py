"""Maintenance jobs for the transaction table."""

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import utc_now
from paysieve.operators.activity import is_denied
from paysieve.operators.cleaning import deduplicate_payments, is_expired
from paysieve.plans.joins import skew_join
from paysieve.plans.ordered import running_sum
from paysieve.plans.parallel import run_in_parallel
from paysieve.plans.scratch import materialize_summary
from paysieve.sources.compaction import reserved
from paysieve.sources.tables import TX, TX_APPROVED, TX_DENIED
from paysieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def delete_expired(warehouse: Warehouse, now: datetime | None = None) -> int:
    """Delete transactions whose TTL has expired by `now` and return their count. Only affected days are rewritten."""
    with reserved(warehouse, TX) as txn:
        deleted_count = txn.delete(TX, is_expired(now or utc_now()))
    log.info("removed %d expired transactions", deleted_count)
    return deleted_count


def deduplicate(
    warehouse: Warehouse, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Keep only the earliest write of each payment. Return the deduplicated rows with `copies` and `conflicting`.

    Duplicates share a payment date, so the job can be limited to the day partitions from `first` to `last`.
    """
    with reserved(warehouse, TX) as txn:
        segments = txn.segments(TX, first, last)
        return txn.rewrite(
            TX, deduplicate_payments(txn.read_segments(TX, segments)), segments
        )


def split_by_decision(warehouse: Warehouse) -> None:
    """Overwrite the approved and denied tables, each sorted by payment time across its files in part-number order."""
    sort_keys = (F.asc_nulls_last("tx_dt"), "tx_id")
    with warehouse.transaction() as txn:
        tx = txn.read(TX)
        writes = (
            partial(
                txn.replace,
                table,
                tx.filter(predicate).select(*table.columns).orderBy(*sort_keys),
            )
            for table, predicate in (
                (TX_APPROVED, ~is_denied()),
                (TX_DENIED, is_denied()),
            )
        )
        run_in_parallel(warehouse.spark, *writes)


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add a 1-based `position` to a table produced by a single sorted write. Only per-file row counts are shuffled."""
    part_file_pattern = r"\Apart-(\d+)-.*c(\d+)\.[a-z.\d]+\z"
    with_metadata = df.select("*", "_metadata.file_name", "_metadata.row_index")
    file_counts = materialize_summary(
        with_metadata.groupBy("file_name").agg(F.count("*").alias("rows"))
    )
    file_counts = file_counts.withColumns(
        {
            name: F.regexp_extract("file_name", part_file_pattern, group).cast("int")
            for name, group in (("task", 1), ("piece", 2))
        }
    )
    file_offsets = running_sum(
        file_counts, [], ["task", "piece"], F.col("rows"), "rows_through"
    ).select(
        "file_name", (F.col("rows_through") - F.col("rows") + 1).alias("first_position")
    )
    position = F.col("first_position") + F.col("row_index")
    return skew_join(with_metadata, file_offsets, ["file_name"]).select(
        *df.columns, position.alias("position")
    )

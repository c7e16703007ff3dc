"""Sync warehouse tables to the external store that downstream systems read."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from paysieve.plans.parallel import run_in_parallel
from paysieve.plans.scratch import Scratch
from paysieve.sources.external import Destination
from paysieve.sources.tables import PARTY, STATS, TX, Table
from paysieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The first column of each table is its primary key.
DELIVERABLE_TABLES = {table.name: table for table in (TX, PARTY, *STATS.values())}


def synchronize(
    warehouse: Warehouse,
    destination: Destination,
    tables: Sequence[Table] = tuple(DELIVERABLE_TABLES.values()),
) -> dict[str, int]:
    """Upsert new and changed rows into the destination and return the upserted row count per table.

    Changes are detected by comparing against the destination, so a partially failed run is safe to retry. A retry
    reuses the run number, which is stored as `last_run` on each row written. Destination rows are never deleted.
    """
    with warehouse.transaction() as txn:
        mark_key = f"deliveries.{destination.name}"
        run = txn.marks.get(mark_key, 0) + 1
        upserts = (
            partial(_upsert_changes, txn.read(table), destination, table, run)
            for table in tables
        )
        row_counts = {
            table.name: count
            for table, count in zip(
                tables, run_in_parallel(txn.spark, *upserts), strict=True
            )
        }
        txn.mark(mark_key, run)
    log.info("run %d sent %s", run, row_counts)
    return row_counts


def find_changed_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows with no exact match in `existing`, using a null-safe anti join."""
    return rows.join(
        existing,
        [rows[name].eqNullSafe(existing[name]) for name in rows.columns],
        "left_anti",
    )


def _upsert_changes(
    rows: DataFrame, destination: Destination, table: Table, run: int
) -> int:
    with Scratch(rows.sparkSession) as scratch:
        # Materialize the changes first to avoid reading the destination while writing to it.
        changes = scratch.keep(find_changed_rows(rows, destination.read(table)))
        if count := changes.count():
            destination.upsert(table, changes, run)
        return count

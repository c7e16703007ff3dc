"""Daily batch job: count payments per party and window, and blacklist parties that violate a rule.

The registry, both stats tables and the batch log entry are committed atomically, so a failed run changes nothing and
a retry evaluates the same window against the same stats.
"""

import logging
from dataclasses import dataclass, replace
from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.rules import Rules
from paysieve.functions.times import timestamp_literal, utc_now
from paysieve.jobs.parties import sync_blacklist, replace_stats
from paysieve.operators.registry import register_parties
from paysieve.operators.stats import apply_rules
from paysieve.operators.windows import (
    Windowing,
    Windows,
    latest_payment_time,
    next_window,
)
from paysieve.plans.parallel import run_in_parallel
from paysieve.sources.tables import JUDGED_UNTIL, OPS_BATCH, OPS_DATA, PARTY, TX
from paysieve.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchRun:
    """The windows a run evaluated and the stats it wrote, including details of each party's latest evaluation."""

    windows: Windows
    standings: DataFrame


def run_next_window(
    warehouse: Warehouse, rules: Rules = Rules(), windowing: Windowing = Windowing()
) -> BatchRun:
    """Evaluate the window after the last completed one, even if some of its payments have not arrived."""
    with warehouse.transaction() as txn:
        return _evaluate_windows(
            txn, txn.stats(), next_window(txn.read(OPS_BATCH), windowing), rules
        )


def catch_up(
    warehouse: Warehouse,
    rules: Rules = Rules(),
    windowing: Windowing = Windowing(),
    most_windows: int | None = None,
    until: datetime | None = None,
) -> Windows:
    """Evaluate and return the pending windows that end by `until` (default: the latest stored payment time).

    All windows are evaluated in a single pass. `most_windows` caps their number to limit the work lost on failure;
    the next call resumes with the remaining windows.
    """
    with warehouse.transaction() as txn:
        windows = ready_windows(txn, windowing, until)
        if most_windows is not None:
            windows = replace(windows, count=min(windows.count, most_windows))
        if windows.count > 0:
            _evaluate_windows(txn, txn.stats(), windows, rules)
    return windows


def backfill(
    warehouse: Warehouse,
    rules: Rules = Rules(),
    windowing: Windowing = Windowing(),
    register: bool = False,
) -> BatchRun:
    """Rebuild the stats from the full history, logging its windows so that the daily batch resumes after them.

    If `register` is set, also add the parties to the registry, which requires another scan of the payments.
    """
    with warehouse.transaction() as txn:
        return evaluate_history(txn, rules, windowing, register)


def evaluate_history(
    txn: Transaction,
    rules: Rules,
    windowing: Windowing = Windowing(),
    register: bool = True,
) -> BatchRun:
    """Run a backfill within an existing transaction. The window origin defaults to the day of the first payment."""
    min_tx_dt, max_tx_dt = txn.read(TX).agg(F.min("tx_dt"), F.max("tx_dt")).first()
    ready = Windows(
        windowing.origin or datetime.combine(min_tx_dt or utc_now(), time.min),
        windowing,
    ).ending_by(max_tx_dt)
    return _evaluate_windows(
        txn,
        txn.stats().limit(0),
        ready.and_next() if max_tx_dt else ready,
        rules,
        register,
    )


def update_registry(
    warehouse: Warehouse, windowing: Windowing = Windowing()
) -> DataFrame:
    """Register the next window's parties without applying rules. Return the registry with each row's `action`."""
    with warehouse.transaction() as txn:
        return _register_window_parties(
            txn, next_window(txn.read(OPS_BATCH), windowing)
        )


def ready_windows(
    snapshot: Snapshot,
    windowing: Windowing = Windowing(),
    until: datetime | None = None,
) -> Windows:
    """Return the pending windows that end at or before `until` (default: the latest stored payment time)."""
    pending = next_window(snapshot.read(OPS_BATCH), windowing)
    return pending.ending_by(
        until or latest_payment_time(snapshot.read(TX, since=pending.start))
    )


def record_ready_windows(
    warehouse: Warehouse, windowing: Windowing = Windowing()
) -> DataFrame:
    """Record the ready windows in `ops_data` for a scheduler to read.

    Return the ready windows and the currently open window, each with its `tx_cnt` and `ready` flag.
    """
    with warehouse.transaction() as txn:
        ready = ready_windows(txn, windowing)
        _upsert_window_status(txn, ready, processed=False)
    pending = ready.and_next()
    counts = (
        pending.assign(txn.read(TX, since=pending.start))
        .groupBy("window")
        .agg(F.count("*").alias("tx_cnt"))
    )
    return (
        pending.rows(warehouse.spark)
        .join(counts, "window", "left")
        .fillna({"tx_cnt": 0})
        .select(
            "batch_start_dt",
            "batch_end_dt",
            "tx_cnt",
            (F.col("window") < ready.count).alias("ready"),
        )
    )


def _evaluate_windows(
    txn: Transaction,
    stats: DataFrame,
    windows: Windows,
    rules: Rules,
    register: bool = True,
) -> BatchRun:
    updated_stats, registry = run_in_parallel(
        txn.spark,
        lambda: replace_stats(
            txn,
            apply_rules(
                stats, txn.read(TX, windows.start, windows.end), windows, rules
            ),
        ),
        lambda: _register_window_parties(txn, windows) if register else txn.read(PARTY),
    )
    sync_blacklist(txn, updated_stats, registry)
    if txn.segments(OPS_DATA):
        _upsert_window_status(txn, windows, processed=True)
    audit_columns = {
        "id": F.uuid(),
        "process_start_dt": timestamp_literal(txn.began_at),
        "process_end_dt": timestamp_literal(utc_now()),
    }
    txn.append(
        OPS_BATCH, windows.rows(txn.spark).drop("window").withColumns(audit_columns)
    )
    txn.mark(JUDGED_UNTIL, windows.end.isoformat() if windows.count else None)
    log.info(
        "judged %d window(s) from %s to %s", windows.count, windows.start, windows.end
    )
    return BatchRun(windows, updated_stats)


def _register_window_parties(txn: Transaction, windows: Windows) -> DataFrame:
    return txn.replace(
        PARTY,
        register_parties(
            txn.read(PARTY), txn.read(TX, windows.start, windows.end), windows
        ),
    )


def _upsert_window_status(txn: Transaction, windows: Windows, processed: bool) -> None:
    if windows.count:
        window_rows = windows.rows(txn.spark).withColumnRenamed(
            "batch_end_dt", "last_batch_dt"
        )
        txn.upsert(OPS_DATA, window_rows.withColumn("processed", F.lit(processed)))

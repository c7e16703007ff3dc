"""Table retention and compaction for long-running streams. Runs alongside the stream without blocking micro-batches."""

import logging
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.functions.times import utc_now
from paysieve.operators.cleaning import expires_at, is_expired
from paysieve.plans.scratch import scratch_scope
from paysieve.sources.compaction import GRACE, compact, unless_reserved
from paysieve.sources.tables import TX
from paysieve.sources.warehouse import ConflictError, Segment, Transaction, Warehouse

log = logging.getLogger(__name__)

POLL_INTERVAL = timedelta(minutes=1)


def run_with_maintenance(
    query: StreamingQuery,
    *tasks: Callable[[], object],
    poll_interval: timedelta = POLL_INTERVAL,
) -> None:
    """Run the maintenance tasks in order every `poll_interval`, and once more after the query terminates."""
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(poll_interval.total_seconds())
        for task in tasks:
            try:
                with scratch_scope():
                    task()
            except ConflictError as conflict:
                log.warning("a chore is put off: %s", conflict)


class TableMaintenance:
    """Maintenance task for the tables written through one `Warehouse` instance.

    Deletes transactions that have expired according to `clock`, if provided, and compacts small segments. It then
    vacuums segments written by this process once they have been unreferenced for `grace`, which lets readers of
    earlier commits finish. Any other unreferenced segments are left for `unused_folders` to report.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        grace: timedelta = GRACE,
        clock: Callable[[], datetime | None] | None = None,
    ):
        self.rows_removed = 0
        self._warehouse = warehouse
        self._grace = grace
        self._clock = clock
        self._first_expiry: dict[Segment, datetime | None] = {}
        self._unused_since: dict[Segment, datetime] = {}

    def __call__(self) -> None:
        if self._clock and (now := self._clock()):
            removed_count = (
                unless_reserved(self._warehouse, TX, lambda txn: self._expire(txn, now))
                or 0
            )
            self.rows_removed += removed_count
            log.info(
                "removed %d expired transactions, %d in all",
                removed_count,
                self.rows_removed,
            )
        for table in set(self._warehouse.own_segments().values()):
            compact(self._warehouse, table)
        self._free_space()

    def _expire(self, txn: Transaction, now: datetime) -> int:
        """Delete expired rows. Segments are immutable, so each is scanned once, then skipped until its first expiry."""
        segments = txn.segments(TX)
        new_segments = [
            segment for segment in segments if segment not in self._first_expiry
        ]
        expiries = self._first_expiry | txn.per_segment(
            TX, new_segments, F.col("ttl_seconds") > 0, F.min(expires_at())
        )
        self._first_expiry = {segment: expiries.get(segment) for segment in segments}
        due_segments = [
            segment
            for segment, expiry in self._first_expiry.items()
            if expiry and expiry <= now
        ]
        return txn.delete(TX, is_expired(now), among=due_segments)

    def _free_space(self) -> None:
        # List owned segments before taking the snapshot, so one committed in between isn't treated as unreferenced.
        owned_segments = self._warehouse.own_segments()
        tables = self._warehouse.snapshot().tables
        now = utc_now()
        for segment in owned_segments.keys() - {
            segment for segments in tables.values() for segment in segments
        }:
            if now - self._unused_since.setdefault(segment, now) >= self._grace:
                self._warehouse.free(segment)
                del self._unused_since[segment]

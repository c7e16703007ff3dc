"""Base class for streaming jobs, with exactly-once commits of micro-batches to a warehouse."""

import json
import logging
import threading
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paysieve.operators.parsing import parse_valid_payments
from paysieve.plans.scratch import scratch_folder, scratch_scope
from paysieve.plans.sizing import shuffle_partitions
from paysieve.session import is_local
from paysieve.sources.compaction import GRACE
from paysieve.sources.topic import FolderTopic
from paysieve.sources.warehouse import Transaction, Warehouse
from paysieve.streaming.lookups import LookupCache
from paysieve.streaming.upkeep import TableMaintenance, run_with_maintenance

log = logging.getLogger(__name__)

BATCH_INTERVAL = timedelta(seconds=2)

# Late messages are always processed, so state is never evicted. RocksDB keeps it off-heap and uploads only changelogs.
# Tracking the state row count would cost a read before every write.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


class CheckpointMismatchError(ValueError):
    """A job's checkpoint doesn't match the batches committed to the warehouse, so its topic offset is unknown."""


@dataclass(frozen=True)
class StreamJob(ABC):
    """A job that consumes a stream of messages and writes to a warehouse.

    A batch's writes are committed atomically with its batch ID and checkpoint ID. Spark retries the last batch after a
    failure; if that batch was already committed, it is skipped. The stream's offsets and state are also checkpointed
    in the warehouse, under the job's name, so a new instance resumes where the previous one stopped.
    """

    name: ClassVar[str]

    warehouse: Warehouse
    lookups: LookupCache = field(
        default_factory=LookupCache, init=False, repr=False, compare=False
    )

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Build the streaming plan. It runs in update mode, so aggregations emit only the groups a batch changed."""
        return parse_valid_payments(messages)

    @abstractmethod
    def write_batch(
        self, batch: DataFrame, txn: Transaction
    ) -> Mapping[str, int] | None:
        """Write one non-empty batch of prepared rows, and return any counts to report."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(
        self, messages: DataFrame, interval: timedelta | None = BATCH_INTERVAL
    ) -> StreamingQuery:
        """Trigger one batch per `interval` until stopped. If it is None, process the available messages and stop."""
        self._check_position()
        writer = (
            self.prepare(messages)
            .writeStream.outputMode("update")
            .foreachBatch(self._commit_batch)
        )
        if interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
            )
        with _streaming_defaults(messages.sparkSession):
            return writer.start(checkpointLocation=self._checkpoint)

    def upkeep(self, grace: timedelta = GRACE) -> TableMaintenance:
        """Return the maintenance task for this job's tables, to be passed to `run_with_maintenance`."""
        return TableMaintenance(self.warehouse, grace)

    def drain(self, messages: DataFrame) -> None:
        """Process all currently available messages, blocking until done."""
        try:
            self.start(messages, interval=None).awaitTermination()
        finally:
            self.lookups.release()

    def replay(
        self,
        archive: DataFrame,
        cutoffs: Sequence[datetime] | None = None,
        chores: Sequence[Callable[[], object]] = (),
    ) -> Self:
        """Replay archived messages in arrival order, restarting the query between deliveries."""
        topic = FolderTopic(
            self.warehouse.spark, scratch_folder(self.warehouse.spark, "topic")
        )
        try:
            for _ in topic.replay(archive, cutoffs):
                run_with_maintenance(self.start(topic.stream(), interval=None), *chores)
        finally:
            self.lookups.release()
        return self

    def accept_new_position(self) -> None:
        """Allow the job to restart after losing its checkpoint. All messages it then reads are treated as new."""
        try:
            self._check_position()
        except CheckpointMismatchError:
            with self.warehouse.transaction() as txn:
                txn.mark(self._mark, {"totals": self.totals()})

    def totals(self) -> Counter[str]:
        """Return the reported counts, summed over all committed batches."""
        return Counter(
            self.warehouse.snapshot().marks.get(self._mark, {}).get("totals")
        )

    @property
    def _mark(self) -> str:
        return f"stream.{self.name}"

    @property
    def _checkpoint(self) -> str:
        return f"{self.warehouse.root}/_streams/{self.name}"

    def _checkpoint_id(self) -> str:
        return json.loads(
            self.warehouse.files.read_text(f"{self._checkpoint}/metadata")
        )["id"]

    def _check_position(self) -> None:
        """Validate the checkpoint. A new or stale one would reuse batch IDs, making new batches look like retries."""
        fs = self.warehouse.files
        progress = self.warehouse.snapshot().marks.get(self._mark, {})
        if "batch_id" in progress and not (
            fs.exists(f"{self._checkpoint}/metadata")
            and self._checkpoint_id() == progress["checkpoint_id"]
            and any(
                int(name) >= progress["batch_id"]
                for name in fs.names(f"{self._checkpoint}/offsets")
            )
        ):
            raise CheckpointMismatchError(
                f"{self._checkpoint} doesn't hold batch {progress['batch_id']}, which the warehouse has committed; "
                "restore that folder, or accept a new position"
            )

    def _commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # Counting materializes the cache and updates the state store, which is required even for a skipped batch.
            row_count = batch.count()
            with scratch_scope(), self.warehouse.transaction() as txn:
                progress = txn.marks.get(self._mark, {})
                if row_count == 0 or batch_id == progress.get("batch_id"):
                    log.info("%s batch %d: nothing new", self.name, batch_id)
                    return
                counts = dict(self.write_batch(batch, txn) or {"rows": row_count})
                totals = Counter(progress.get("totals")) + Counter(counts)
                txn.mark(
                    self._mark,
                    {
                        "checkpoint_id": self._checkpoint_id(),
                        "batch_id": batch_id,
                        "totals": totals,
                    },
                )
        finally:
            batch.unpersist()
        self._report(batch_id, counts)

    def _report(self, batch_id: int, counts: Mapping[str, int]) -> None:
        log.info("%s batch %d: %s", self.name, batch_id, counts)


@contextmanager
def _streaming_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query copies them on startup."""
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores if is_local(spark) else max(cores, shuffle_partitions(spark))
    defaults = STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)}
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

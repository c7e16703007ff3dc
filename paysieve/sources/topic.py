"""The message topic, backed by Kafka or by a folder that emulates it.

With either backend, messages have the `TX_MESSAGES` schema, and arrival order is `arrived_at`, then `msg_id`.
"""

import math
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.times import to_naive_utc, timestamp_literal, utc_now
from paysieve.plans.parallel import ensure_parallelism
from paysieve.plans.sizing import input_bytes
from paysieve.sources.filesystem import FileSystem
from paysieve.sources.tables import TX_MESSAGES

KAFKA_SCHEME = "kafka://"
KAFKA_PARTITION_BITS = 16
REPLAY_BYTES_PER_CORE = 256 << 20


class Topic(ABC):
    """Base class for topics that payments are published to and streaming jobs consume from."""

    spark: SparkSession

    @abstractmethod
    def publish(self, payloads: DataFrame, batch_name: str | None = None) -> int:
        """Publish the `payload` column as unkeyed messages and return the number sent.

        Any other columns are attached to the messages as metadata.
        """

    @abstractmethod
    def stream(self, **options: str) -> DataFrame:
        """Read all messages as a stream. `options` are passed to the Spark source, for example to limit batch size."""

    @abstractmethod
    def read(self, **metadata: str) -> DataFrame:
        """Read the topic's current messages, including the metadata columns given as `name=type`."""


def open_topic(spark: SparkSession, address: str) -> Topic:
    """The topic at `kafka://host:port,host:port/name`, or in the folder at any other address."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, address)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/name, not {address!r}")
    return KafkaTopic(spark, servers, name)


class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector on the classpath. Publishing is at-least-once."""

    def __init__(self, spark: SparkSession, servers: str, name: str):
        self.spark = spark
        self.name = name
        self._connection = {"kafka.bootstrap.servers": servers}

    def publish(self, payloads: DataFrame, batch_name: str | None = None) -> int:
        records = to_kafka_records(payloads)
        records.write.format("kafka").options(
            **self._connection, topic=self.name
        ).save()
        return records.count()

    def stream(self, **options: str) -> DataFrame:
        options = {
            **self._connection,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **options,
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def read(self, **metadata: str) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self._connection, subscribe=self.name, includeHeaders=True
        )
        return from_kafka_records(reader.load(), **metadata)


def to_kafka_records(payloads: DataFrame) -> DataFrame:
    """Convert payloads to rows for Spark's Kafka sink, serializing metadata columns as string headers."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in payloads.drop("payload").columns
    ]
    return payloads.select(
        F.col("payload").alias("value"),
        *([F.array(*headers).alias("headers")] if headers else []),
    )


def from_kafka_records(records: DataFrame, **metadata: str) -> DataFrame:
    """Convert rows from Spark's Kafka source to messages, packing the offset and partition into `msg_id`."""
    return records.select(
        (F.shiftleft("offset", KAFKA_PARTITION_BITS) + F.col("partition")).alias(
            "msg_id"
        ),
        F.col("partition").alias("topic_partition"),
        to_naive_utc("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
        *(
            F.map_from_entries("headers")[key].cast("string").cast(dtype).alias(key)
            for key, dtype in metadata.items()
        ),
    )


class FolderTopic(Topic):
    """A topic stored as one atomically published Parquet folder per batch. Supports one publisher at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._files = FileSystem(spark, folder)
        self.folder = self._files.absolute(folder)
        self._files.make_folder(self.folder)
        self._counted_deliveries: set[str] = set()
        self._next_id = 0

    def publish(self, payloads: DataFrame, batch_name: str | None = None) -> int:
        """Publish the payloads as one batch. Publishing is idempotent for a given `batch_name`."""
        batch_name = batch_name or uuid.uuid4().hex
        if not re.fullmatch(r"[\w.-]+", batch_name):
            raise ValueError(
                f"a delivery is named with letters, digits, '.', '_' and '-', not {batch_name!r}"
            )
        target = f"{self.folder}/sent-{batch_name}"
        if self._files.exists(target):
            return 0
        staging_path = self._draft()
        payloads.select(
            (F.monotonically_increasing_id() + self._first_free_id()).alias("msg_id"),
            F.spark_partition_id().alias("topic_partition"),
            timestamp_literal(utc_now()).alias("arrived_at"),
            *payloads.columns,
        ).write.parquet(staging_path)
        self._files.rename(staging_path, target)
        return self.spark.read.schema(TX_MESSAGES.schema).parquet(target).count()

    def replay(
        self, messages: DataFrame, boundaries: Sequence[datetime] | None = None
    ) -> Iterator[int]:
        """Replay archived messages unchanged and in arrival order, yielding each batch's id after publishing it.

        A new batch starts at each of the ascending arrival times in `boundaries`. By default, batches are evenly sized.
        """
        boundaries = (
            compute_batch_boundaries(messages) if boundaries is None else boundaries
        )
        staging_path = self._draft()
        run_id = uuid.uuid4().hex
        batched = ensure_parallelism(messages).select(
            *TX_MESSAGES.columns, _count_boundaries_passed(boundaries).alias("delivery")
        )
        batched.write.partitionBy("delivery").parquet(staging_path)
        for batch_id in sorted(
            int(name.removeprefix("delivery="))
            for name in self._files.names(staging_path)
        ):
            self._files.rename(
                f"{staging_path}/delivery={batch_id}",
                f"{self.folder}/replayed-{run_id}-{batch_id}",
            )
            yield batch_id

    def stream(self, **options: str) -> DataFrame:
        reader = self.spark.readStream.schema(TX_MESSAGES.schema).options(
            recursiveFileLookup=True, **options
        )
        return reader.parquet(self.folder)

    def read(self, **metadata: str) -> DataFrame:
        schema = ", ".join([TX_MESSAGES.schema, *map(" ".join, metadata.items())])
        return (
            self.spark.read.schema(schema)
            .options(recursiveFileLookup=True)
            .parquet(self.folder)
        )

    def _first_free_id(self) -> int:
        """Return the next available `msg_id`. Batches are immutable, so a publisher scans each only once."""
        if (
            new_batches := set(self._files.names(self.folder))
            - self._counted_deliveries
        ):
            messages = self.spark.read.schema(TX_MESSAGES.schema).parquet(
                *(f"{self.folder}/{name}" for name in new_batches)
            )
            self._next_id = max(
                self._next_id, messages.agg(F.max("msg_id") + 1).first()[0] or 0
            )
            self._counted_deliveries |= new_batches
        return self._next_id

    def _draft(self) -> str:
        """Return a unique staging path. The leading underscore hides the folder from Spark's readers."""
        return f"{self.folder}/_draft-{uuid.uuid4().hex}"


def compute_batch_boundaries(
    messages: DataFrame, num_batches: int | None = None
) -> list[datetime]:
    """Return arrival times that split an archive into even batches: two by default, or more to fit the cluster."""
    if num_batches is None:
        capacity = (
            REPLAY_BYTES_PER_CORE
            * messages.sparkSession.sparkContext.defaultParallelism
        )
        num_batches = (
            max(2, math.ceil(input_bytes(messages) / capacity))
            if messages.inputFiles()
            else 2
        )
    if num_batches < 2:
        return []
    quantiles = [i / num_batches for i in range(1, num_batches)]
    return sorted(
        set(
            messages.agg(
                F.percentile_approx("arrived_at", quantiles, 100 * num_batches)
            ).first()[0]
            or []
        )
    )


def _count_boundaries_passed(boundaries: Sequence[datetime], offset: int = 0) -> Column:
    """Count the boundaries at or before a message's arrival time, using binary search."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    return F.when(
        F.col("arrived_at") < timestamp_literal(boundaries[mid]),
        _count_boundaries_passed(boundaries[:mid], offset),
    ).otherwise(_count_boundaries_passed(boundaries[mid + 1 :], offset + mid + 1))

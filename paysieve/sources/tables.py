"""Table definitions and schemas for the service."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROLES = ("from", "to")


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    `key` is the primary key of tables written by upsert. `dated_by` names the timestamp column a warehouse uses to
    partition the table by day, and `sorted_by` is the sort order within each partition's files.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """The type of each column, in order."""
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(self.types)

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast `df` to this table's schema, filling missing columns with nulls and keeping extra columns at the end."""
        cols = df.columns
        casts = (
            f"CAST({name if name in cols else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in self.types.items()
        )
        return df.selectExpr(
            *casts, *(f"`{name}`" for name in cols if name not in self.types)
        )


PAYMENT_SCHEMA = "tx_dt timestamp_ntz, from_party_id string, from_party_name string, to_party_id string, to_party_name string"
_STATS_SCHEMA = "last_cnt bigint, max_cnt bigint, chg_limit float, max_limit int, blacklisted boolean, reason string"

# The columns from msg_id onward hold lineage and screening metadata. They are null where they don't apply.
TX = Table(
    "tx",
    f"tx_id string, {PAYMENT_SCHEMA}, denied boolean, reason string, written_at timestamp_ntz, ttl_seconds int, "
    "msg_id bigint, file_name string, first_seen boolean, overruled boolean, stats_as_of timestamp_ntz",
    dated_by="tx_dt",
)
TX_APPROVED = Table("tx_approved", f"tx_id string, {PAYMENT_SCHEMA}")
TX_DENIED = Table("tx_denied", f"tx_id string, {PAYMENT_SCHEMA}, reason string")
# Several jobs may read the same malformed message. They assign it the same id, so the upsert deduplicates it.
TX_ERROR = Table(
    "tx_error",
    f"error_id string, msg_id bigint, file_name string, reason string, payload string, {PAYMENT_SCHEMA}",
    key=("error_id",),
)
TX_MESSAGES = Table(
    "tx_messages",
    "msg_id bigint, topic_partition int, arrived_at timestamp_ntz, payload string",
)
TX_LINES = Table("tx_lines", "file_name string, line string")

STATS = {
    role: Table(f"{role}_party_stats", f"{role}_party_id string, {_STATS_SCHEMA}")
    for role in ROLES
}
STATS_EDITS = Table(
    "stats_edits",
    "edit_id bigint, edited_at timestamp_ntz, party_role string, party_id string, "
    "blacklisted boolean, chg_limit float, max_limit int",
)
PARTY = Table("party", "party_id string, party_name string")
PARTY_BLACKLISTED = Table(
    "party_blacklisted",
    "party_id string, party_name string, as_sender boolean, as_receiver boolean",
)
PARTY_REVIEWS = Table(
    "party_reviews",
    "review_id bigint, party_id string, reviewed_at timestamp_ntz, abusive boolean",
)

OPS_BATCH = Table(
    "ops_batch",
    "id string, batch_start_dt timestamp_ntz, batch_end_dt timestamp_ntz, "
    "process_start_dt timestamp_ntz, process_end_dt timestamp_ntz",
)
OPS_DATA = Table(
    "ops_data", "last_batch_dt timestamp_ntz, processed boolean", key=("last_batch_dt",)
)
OPS_TX_CNT = Table("ops_tx_cnt", "id string, cnt bigint")
INIT_LINES = Table("init_lines", "line_id bigint, target_table string, line string")

# Tables that can be imported from external sources, by name.
INPUT_TABLES = {
    table.name: table
    for table in (
        TX,
        TX_MESSAGES,
        TX_LINES,
        *STATS.values(),
        STATS_EDITS,
        PARTY,
        PARTY_REVIEWS,
        OPS_BATCH,
        OPS_TX_CNT,
    )
}

# High-water mark where the batch records the end of the last window it evaluated, for screening to reference.
JUDGED_UNTIL = "judged_until"


def union_roles(df_for_role: Callable[[str], DataFrame]) -> DataFrame:
    """Union the sender and receiver rows, keyed by `role` and `party_id`.

    The role is a literal in each branch of the union, so filtering on it lets Spark prune the other branch.
    """
    senders, receivers = (
        df_for_role(role)
        .withColumnRenamed(f"{role}_party_id", "party_id")
        .select(F.lit(role).alias("role"), "*")
        for role in ROLES
    )
    return senders.unionByName(receivers)


def select_role(df: DataFrame, role: str) -> DataFrame:
    """Filter to one role and rename `party_id` to `<role>_party_id`. This is the inverse of `union_roles`."""
    return (
        df.filter(F.col("role") == role)
        .drop("role")
        .withColumnRenamed("party_id", f"{role}_party_id")
    )


class TableSource(ABC):
    """Base class for sources that tables can be read from."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read a table in its declared schema."""

    @abstractmethod
    def paths(self, table: Table) -> list[str]:
        """Return the paths of a table's Parquet files or folders."""

    def stats(self) -> DataFrame:
        """Return the union of both stats tables, keyed by `role` and `party_id`."""
        return union_roles(lambda role: self.read(STATS[role]))


@dataclass(frozen=True)
class DataFolder(TableSource):
    """A read-only folder that holds each table as a Parquet file or folder named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(*self.paths(table))

    def paths(self, table: Table) -> list[str]:
        return [f"{self.folder}/{table.name}.parquet"]

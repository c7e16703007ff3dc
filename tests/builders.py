"""Helpers for building small test tables from Python values. All parties and payments in the tests are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from paysieve import FolderTopic, Warehouse
from paysieve.sources.tables import TX_MESSAGES, Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "float": pa.float32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
MACHINE_TIME = datetime(2024, 2, 5, 9)

_ids = count()


def build_arrow_table(table: Table, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples of the leading columns or mappings keyed by column name. Missing columns are null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in table.types.items()]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(table, rows), table.schema)


def write_tables(
    output_dir: Path, tables: Mapping[Table, Iterable[Mapping | tuple]]
) -> str:
    for table, rows in tables.items():
        pq.write_table(
            build_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def store(
    warehouse: Warehouse, tables: Mapping[Table, Iterable[Mapping | tuple]]
) -> None:
    """Append rows to warehouse tables in a single transaction."""
    with warehouse.transaction() as txn:
        for table, rows in tables.items():
            txn.append(
                table, create_dataframe(warehouse.spark, table, rows).coalesce(1)
            )


def payments(
    sender: str | None,
    receiver: str | None,
    event_time: datetime | None,
    copies: int = 1,
    **columns,
) -> list[dict]:
    """Build transaction rows, each with a unique ID."""
    base_row = {
        "tx_dt": event_time,
        "from_party_id": sender,
        "to_party_id": receiver,
        "written_at": MACHINE_TIME,
    }
    return [{"tx_id": f"tx-{next(_ids)}", **base_row, **columns} for _ in range(copies)]


def line(sender: str, receiver: str, event_time: datetime) -> str:
    return f"{event_time.isoformat()}Z;{sender};Name of {sender};{receiver};Name of {receiver}"


def payload(sender: str, receiver: str, event_time: datetime) -> str:
    return f"1;{MACHINE_TIME.isoformat()}Z;{line(sender, receiver, event_time)}\n"


def build_message_rows(*payloads: str | None) -> list[tuple]:
    """Build message rows that arrive one second apart on a single partition, with IDs starting at 0."""
    return [
        (index, 0, MACHINE_TIME + timedelta(seconds=index), text)
        for index, text in enumerate(payloads)
    ]


def send(topic: FolderTopic, *payloads: str | None) -> None:
    topic.publish(
        create_dataframe(topic.spark, TX_MESSAGES, build_message_rows(*payloads))
        .select("payload")
        .coalesce(1)
    )

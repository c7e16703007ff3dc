"""Tests for table maintenance: deduplication, and row expiry and vacuuming while a stream is running."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from paysieve import Warehouse
from paysieve.functions.times import DAY, SECOND
from paysieve.jobs import transactions
from paysieve.sources.tables import TX, TX_MESSAGES
from paysieve.streaming.intake import Clock, InitialLoad, Screening
from tests.builders import (
    MACHINE_TIME,
    create_dataframe,
    payload,
    payments,
    send,
    store,
)

NOON = datetime(2023, 3, 1, 12)
NO_DELAY = timedelta(0)


def read_sender_ids(tables):
    return sorted(row.from_party_id for row in tables.read(TX).collect())


def list_tx_files(warehouse):
    return set(Path(warehouse.root.removeprefix("file:"), TX.name).rglob("*.parquet"))


def test_expires_rows_and_vacuums_files_while_stream_runs(spark, warehouse, topic):
    arrivals = [
        (0, payload("early", "b", NOON)),
        (30, payload("later", "b", NOON)),
        (60, None),
    ]
    archive = [
        (minute, 0, MACHINE_TIME + timedelta(minutes=minute), text)
        for minute, text in arrivals
    ]
    job = Screening(warehouse, clock=Clock.ARRIVAL)
    maintenance = job.upkeep(NO_DELAY)
    observed_states = []
    query = job.start(topic.stream(), interval=SECOND / 10)
    try:
        for _ in topic.replay(
            create_dataframe(spark, TX_MESSAGES, archive),
            [row[2] for row in archive[1:]],
        ):
            query.processAllAvailable()
            maintenance()
            observed_states.append(
                (
                    read_sender_ids(warehouse),
                    len(list_tx_files(warehouse)),
                    maintenance.rows_removed,
                )
            )
    finally:
        query.stop()
    assert observed_states == [
        (["early"], 1, 0),
        (["early", "later"], 2, 0),
        (["later"], 1, 1),
    ]
    Screening(Warehouse(spark, warehouse.root), clock=Clock.ARRIVAL).drain(
        topic.stream()
    )
    assert read_sender_ids(warehouse) == ["later"]


def test_deduplication_can_be_limited_to_date_range(warehouse):
    store(
        warehouse, {TX: payments("a", "b", NOON, 2) + payments("c", "d", NOON + DAY, 2)}
    )
    next_day_path = warehouse.paths(TX)[1]
    transactions.deduplicate(warehouse, last=NOON.date())
    assert read_sender_ids(warehouse) == [
        "a",
        "c",
        "c",
    ] and next_day_path in warehouse.paths(TX)

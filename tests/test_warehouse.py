"""Tests for warehouse commit atomicity, including with concurrent writers."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from paysieve import ConflictError, DataFolder, Warehouse, open_tables
from paysieve.functions.times import DAY, HOUR
from paysieve.plans.parallel import run_in_parallel
from paysieve.sources.tables import OPS_TX_CNT, PARTY, TX, Table
from tests.builders import create_dataframe, payments, store, write_tables

NOON = datetime(2023, 3, 1, 12)
KEYED_TABLE = Table("keyed", "id string, cnt bigint", key=("id",))


def read_sorted_rows(tables, table):
    return sorted(map(tuple, tables.read(table).collect()))


def test_commits_are_atomic_and_snapshots_are_isolated(spark, warehouse):
    store(warehouse, {PARTY: [("a", "Ann")]})
    snapshot_before = warehouse.snapshot()
    with warehouse.transaction() as txn:
        txn.replace(PARTY, create_dataframe(spark, PARTY, [("b", "Bo")]))
        txn.append(OPS_TX_CNT, create_dataframe(spark, OPS_TX_CNT, [("denied", 1)]))
        assert (
            read_sorted_rows(warehouse, PARTY),
            read_sorted_rows(warehouse, OPS_TX_CNT),
        ) == ([("a", "Ann")], [])
    assert (
        read_sorted_rows(warehouse, PARTY),
        read_sorted_rows(warehouse, OPS_TX_CNT),
    ) == ([("b", "Bo")], [("denied", 1)])
    assert read_sorted_rows(snapshot_before, PARTY) == [("a", "Ann")]


def test_concurrent_appends_all_commit(spark, warehouse):
    rows = [(str(number), "Ann") for number in range(8)]
    run_in_parallel(
        spark,
        *(
            partial(store, Warehouse(spark, warehouse.root), {PARTY: [row]})
            for row in rows
        )
    )
    assert read_sorted_rows(warehouse, PARTY) == rows


def test_replace_conflicts_with_concurrent_append(warehouse):
    with pytest.raises(ConflictError, match="party"), warehouse.transaction() as txn:
        txn.replace(PARTY, txn.read(PARTY))
        store(warehouse, {PARTY: [("b", "Bo")]})
    assert read_sorted_rows(warehouse, PARTY) == [("b", "Bo")]


def test_rewrite_preserves_concurrently_appended_rows(warehouse):
    store(warehouse, {PARTY: [("a", "Ann")]})
    with warehouse.transaction() as txn:
        txn.rewrite(
            PARTY, txn.read(PARTY).withColumn("party_name", F.upper("party_name"))
        )
        store(warehouse, {PARTY: [("b", "Bo")]})
    assert read_sorted_rows(warehouse, PARTY) == [("a", "ANN"), ("b", "Bo")]


def test_delete_rewrites_only_affected_segments(warehouse):
    store(warehouse, {PARTY: [("a", "Ann")]})
    store(warehouse, {PARTY: [("b", "Bo"), ("c", None)]})
    unaffected_path = warehouse.paths(PARTY)[0]
    with warehouse.transaction() as txn:
        assert txn.delete(PARTY, F.col("party_name") == "Bo") == 1
    assert read_sorted_rows(warehouse, PARTY) == [("a", "Ann"), ("c", None)]
    assert unaffected_path in warehouse.paths(PARTY)


def test_time_range_read_prunes_partitions(warehouse):
    event_times = [None, NOON - DAY, NOON - HOUR, NOON, NOON + DAY]
    store(
        warehouse,
        {
            TX: [
                row
                for event_time in event_times
                for row in payments("a", "b", event_time)
            ]
        },
    )
    filtered_df = warehouse.snapshot().read(TX, since=NOON, until=NOON + HOUR)
    assert [row.tx_dt for row in filtered_df.collect()] == [NOON]
    assert [Path(path).parent.name for path in filtered_df.inputFiles()] == [
        "stored_day=2023-03-01"
    ]


def test_working_copy_does_not_modify_source(spark, warehouse, tmp_path):
    folder = open_tables(spark, write_tables(tmp_path, {TX: payments("a", "b", NOON)}))
    original_bytes = Path(*folder.paths(TX)).read_bytes()
    warehouse.attach(folder, TX)
    store(warehouse, {TX: payments("c", "d", NOON) + payments("e", "f", None)})
    working_copy = Warehouse.working_copy(open_tables(spark, warehouse.root), TX)
    with working_copy.transaction() as txn:
        txn.delete(TX, F.col("tx_dt").isNotNull())
    assert [row.from_party_id for row in working_copy.read(TX).collect()] == ["e"]
    assert (
        warehouse.read(TX).count() == 3
        and Path(*folder.paths(TX)).read_bytes() == original_bytes
    )


def test_attaching_missing_table_fails(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        warehouse.attach(DataFolder(spark, str(tmp_path)), TX)

"""Test batch job side effects, failure recovery and idempotency."""

from datetime import datetime

import pytest

from paysieve import DataFolder, Rules, Warehouse, Windowing
from paysieve.functions.times import DAY, HOUR, SECOND
from paysieve.jobs import daily, ingest, parties, sql, startup, transactions
from paysieve.sources.startup_files import read_startup_files
from paysieve.sources.tables import (
    INIT_LINES,
    OPS_BATCH,
    OPS_DATA,
    OPS_TX_CNT,
    PARTY,
    PARTY_BLACKLISTED,
    STATS,
    STATS_EDITS,
    TX,
    TX_APPROVED,
    TX_DENIED,
    TX_ERROR,
)
from tests.builders import MACHINE_TIME, create_dataframe, line, payments, store
from tests.comparison import assert_same_rows, run_sql
from tests.failures import fail_before_commit

START = datetime(2023, 3, 1)
SEED_RUN = ("seed", START - DAY, START, START, START)


@pytest.fixture
def copies(spark, awkward_dir):
    """Return two warehouses with identical tables."""
    data = DataFolder(spark, awkward_dir)
    return [
        Warehouse.working_copy(data, TX, OPS_BATCH, PARTY, *STATS.values())
        for _ in range(2)
    ]


@pytest.fixture
def payment_file(tmp_path):
    """Write a file with 31 same-day payments from one sender and one deliberately malformed line."""
    path = tmp_path / "day.txt"
    path.write_text(
        "\n".join(
            [
                *(line("busy", f"shop{index}", START + HOUR) for index in range(31)),
                "junk",
            ]
        )
    )
    return path


def assert_same_state(actual, expected):
    assert_same_rows(actual.stats().collect(), expected.stats().collect())
    assert_same_rows(actual.read(PARTY).collect(), expected.read(PARTY).collect())
    assert_same_rows(logged_windows(actual), logged_windows(expected))


def logged_windows(warehouse):
    return (
        warehouse.read(OPS_BATCH)
        .dropna(subset="process_end_dt")
        .select("batch_start_dt", "batch_end_dt")
        .collect()
    )


def test_rerun_after_crash_between_writes_matches_single_run(copies):
    crashed, baseline = copies
    for table in (STATS["to"], OPS_BATCH):
        with fail_before_commit(table), pytest.raises(OSError):
            daily.run_next_window(crashed)
    for warehouse in copies:
        daily.run_next_window(warehouse)
    assert_same_state(crashed, baseline)


def test_incremental_catch_up_matches_full_catch_up(copies, awkward_dir):
    incremental, baseline = copies
    num_ready = sum(
        window.ready for window in run_sql(sql.PENDING_WINDOWS, awkward_dir)
    )
    daily.run_next_window(incremental)
    assert [
        daily.catch_up(incremental, most_windows=limit).count
        for limit in (2, None, None)
    ] == [2, num_ready - 3, 0]
    assert daily.catch_up(baseline).count == num_ready > 3
    assert_same_state(incremental, baseline)


def test_batch_logs_empty_window_and_applies_custom_parameters(warehouse):
    store(
        warehouse,
        {OPS_BATCH: [SEED_RUN], TX: payments("a", None, START + 1.5 * HOUR, 3)},
    )
    for _ in range(2):
        daily.run_next_window(
            warehouse, Rules(max_limit=2, chg_limit=1.5), Windowing(HOUR)
        )
    assert sorted(end for _, end in logged_windows(warehouse)) == [
        START,
        START + HOUR,
        START + 2 * HOUR,
    ]
    assert warehouse.stats().drop("reason").collect() == [
        ("from", "a", 3, 3, 1.5, 2, True)
    ]


def test_batch_resumes_after_backfill(warehouse):
    store(
        warehouse,
        {
            TX: payments("a", None, START + HOUR)
            + payments("a", None, START + 2 * DAY + HOUR)
        },
    )
    daily.backfill(warehouse)
    store(warehouse, {TX: payments("a", None, START + 3 * DAY + HOUR, 4)})
    assert daily.run_next_window(warehouse).windows.start == START + 3 * DAY
    assert len(logged_windows(warehouse)) == 4 and warehouse.stats().first().blacklisted


def test_ready_windows_are_marked_once_processed(warehouse):
    store(warehouse, {OPS_BATCH: [SEED_RUN], TX: payments("a", "b", START + 2 * DAY)})
    daily.record_ready_windows(warehouse)
    daily.run_next_window(warehouse)
    daily.record_ready_windows(warehouse)
    assert sorted(warehouse.read(OPS_DATA).collect()) == [
        (START + DAY, True),
        (START + 2 * DAY, False),
    ]


def test_bulk_load_is_idempotent(warehouse, payment_file):
    assert [ingest.bulk_load(warehouse, [str(payment_file)]) for _ in range(2)] == [
        (1, 31, 1),
        (0, 0, 0),
    ]
    stored = warehouse.read(TX).collect()
    assert len({row.tx_id for row in stored}) == len(stored) == 31
    assert {(row.denied, row.reason, row.ttl_seconds) for row in stored} == {
        (False, "passthru", None)
    }
    assert warehouse.read(TX_ERROR).select("file_name", "payload").collect() == [
        ("day.txt", "junk")
    ]


def test_files_with_same_name_are_deduplicated_by_content(warehouse, tmp_path):
    for folder, sender in (("a", "a"), ("b", "b"), ("copy", "c"), ("original", "c")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "day.txt").write_text(
            "\n".join([line(sender, "shop", START)] * 3)
        )
    row_counts = []
    for folders in (["a"], ["b"], ["a", "b", "a/day.txt"], ["copy", "original"]):
        ingest.bulk_load(warehouse, [str(tmp_path / folder) for folder in folders])
        row_counts.append(warehouse.read(TX).count())
    assert row_counts == [3, 6, 6, 9]


def test_cold_start_skips_completed_stages_until_reset(
    spark, warehouse, topic, payment_file
):
    with fail_before_commit(startup.FIRST_BLACKLIST), pytest.raises(OSError):
        startup.cold_start(warehouse, topic, [str(payment_file)])
    for _ in range(2):
        report = startup.cold_start(warehouse, topic, [str(payment_file)])
        assert report.collect() == [("from", "busy", START.date(), 31, "volume")]
    row_counts = [
        warehouse.read(table).count() for table in (TX, TX_ERROR, PARTY, OPS_BATCH)
    ]
    assert (topic.read().count(), row_counts) == (32, [31, 1, 32, 1])

    startup.reset(warehouse, create_dataframe(spark, INIT_LINES, []))
    startup.cold_start(warehouse, topic, [str(payment_file)])
    assert (topic.read().count(), warehouse.read(TX).count()) == (64, 31)


@pytest.mark.parametrize("include_stats, parties_left", [(False, 1), (True, 0)])
def test_reset_from_files(spark, warehouse, tmp_path, include_stats, parties_left):
    tables = {
        TX: payments("a", "b", START),
        OPS_TX_CNT: [("other", 9)],
        PARTY: [("a",)],
        STATS["to"]: [("b",)],
    }
    store(warehouse, tables)
    (tmp_path / "log.csv").write_text("seed,,2023-03-01 02:00:00.000+0200,,\r\n")
    (tmp_path / "counters.csv").write_text("id,cnt\ndenied,1\ndenied,0\n")
    lines = read_startup_files(
        spark,
        {OPS_BATCH: f"{tmp_path}/log.csv", OPS_TX_CNT: f"{tmp_path}/counters.csv"},
    )
    assert startup.reset(warehouse, lines, include_stats).collect() == [
        (1, "ops_tx_cnt", "id,cnt")
    ]
    assert warehouse.read(TX).isEmpty() and warehouse.read(OPS_TX_CNT).collect() == [
        ("denied", 0)
    ]
    assert warehouse.read(OPS_BATCH).collect() == [("seed", None, START, None, None)]
    assert warehouse.read(PARTY).count() == warehouse.stats().count() == parties_left


def test_delete_expired_is_atomic_and_returns_deleted_count(warehouse):
    ttl_by_sender = {"ended": 3600, "running": 3601, "endless": None}
    store(
        warehouse,
        {
            TX: [
                payments(name, "b", START, ttl_seconds=ttl)[0]
                for name, ttl in ttl_by_sender.items()
            ]
        },
    )
    before = warehouse.read(TX).collect()
    with fail_before_commit(TX), pytest.raises(OSError):
        transactions.delete_expired(warehouse, MACHINE_TIME + HOUR)
    assert [
        transactions.delete_expired(warehouse, MACHINE_TIME + HOUR) for _ in range(2)
    ] == [1, 0]
    assert_same_rows(
        warehouse.read(TX).collect(),
        [row for row in before if row.from_party_id != "ended"],
    )


def test_split_by_decision_overwrites_both_tables(warehouse):
    store(
        warehouse,
        {TX: payments("a", "b", START, 2, denied=True) + payments("c", "d", START, 2)},
    )
    transactions.split_by_decision(warehouse)
    transactions.deduplicate(warehouse)
    transactions.split_by_decision(warehouse)
    for table, sender in ((TX_DENIED, "a"), (TX_APPROVED, "c")):
        written = warehouse.spark.read.parquet(*warehouse.paths(table))
        assert written.columns == table.columns and [
            row.from_party_id for row in written.collect()
        ] == [sender]


def test_late_or_duplicate_edits_do_not_overwrite_newer_values(spark, warehouse):
    hold = (1, MACHINE_TIME, "from", "a", True, None, 10)
    release = (2, MACHINE_TIME + SECOND, "from", "a", False)
    ignored_counts = []
    for edits in (
        [release, (3, MACHINE_TIME, "both", "a", True)],
        [hold],
        [hold, release],
    ):
        parties.submit_edits(warehouse, create_dataframe(spark, STATS_EDITS, edits))
        ignored_counts.append(parties.apply_edits(warehouse).ignored)
        assert warehouse.stats().first().blacklisted is False
    assert warehouse.stats().collect() == [
        ("from", "a", None, None, None, 10, False, None)
    ]
    assert ignored_counts == [1, 0, 0] and warehouse.read(STATS_EDITS).isEmpty()


def test_refresh_blacklist_drops_released_parties(spark, warehouse):
    for blacklisted in (["a", "b"], ["b"]):
        with warehouse.transaction() as txn:
            rows = [
                {"to_party_id": party, "blacklisted": party in blacklisted}
                for party in "ab"
            ]
            txn.replace(STATS["to"], create_dataframe(spark, STATS["to"], rows))
        parties.refresh_blacklist(warehouse)
        assert (
            sorted(row.party_id for row in warehouse.read(PARTY_BLACKLISTED).collect())
            == blacklisted
        )

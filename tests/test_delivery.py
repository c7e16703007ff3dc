"""Tests for paced replay to a topic and incremental sync to an external store."""

from datetime import datetime

import pytest

from paysieve.functions.text import TIME_FORMAT
from paysieve.functions.times import SECOND, utc_now
from paysieve.jobs import delivery, parties, rehearsal
from paysieve.sources.external import to_destination_table, open_destination
from paysieve.sources.tables import PARTY, STATS, STATS_EDITS, TX
from tests.builders import MACHINE_TIME, create_dataframe, line, payments, store
from tests.failures import fail_before_commit

# This local time does not exist in the session time zone because it falls in a DST gap.
DST_GAP_TIME = datetime(2023, 10, 1, 2, 30)


def test_replay_publishes_messages_on_schedule_with_send_timestamps(topic, tmp_path):
    # The "junk" line deliberately has no timestamp.
    lines = [
        line("c", "d", DST_GAP_TIME + 599 * SECOND),
        "junk",
        line("a", "b", DST_GAP_TIME),
        line("a", "b", DST_GAP_TIME + 300 * SECOND),
    ]
    (tmp_path / "day.txt").write_text("\n".join(lines))
    start = utc_now().replace(microsecond=0) + 3 * SECOND
    assert (
        rehearsal.replay_paced(
            topic, "7", [str(tmp_path / "day.txt")], speed=100, start=start
        )
        == 4
    )

    messages = (
        topic.read(position="bigint", due_at="timestamp_ntz")
        .orderBy("arrived_at", "msg_id")
        .collect()
    )
    sources, timestamps, sent_lines = zip(
        *(message.payload.split(";", 2) for message in messages), strict=True
    )
    assert set(sources) == {"7"} and list(sent_lines) == [*lines[1:], lines[0]]
    assert [(row.position, (row.due_at - start).seconds) for row in messages] == [
        (1, 0),
        (2, 0),
        (3, 3),
        (4, 5),
    ]
    assert all(
        datetime.strptime(timestamp, TIME_FORMAT) >= row.due_at
        for timestamp, row in zip(timestamps, messages, strict=True)
    )
    assert timestamps[0] < timestamps[-1]


def test_sync_is_incremental_and_resumes_after_failure(spark, warehouse, tmp_path):
    stats = [("a", 1, 1, None, None, False), ("b", 1, 1, None, None, True)]
    store(
        warehouse,
        {
            TX: payments("a", None, DST_GAP_TIME, 2),
            PARTY: [("a", None)],
            STATS["to"]: stats,
        },
    )
    destination = open_destination(spark, "folder", {"path": str(tmp_path / "store")})
    with fail_before_commit(to_destination_table(PARTY)), pytest.raises(OSError):
        delivery.synchronize(warehouse, destination)
    sync_counts = [delivery.synchronize(warehouse, destination)]
    blacklist_edits = [
        (edit_id, MACHINE_TIME, "to", party, True)
        for edit_id, party in enumerate("abc")
    ]
    parties.submit_edits(
        warehouse, create_dataframe(spark, STATS_EDITS, blacklist_edits)
    )
    parties.apply_edits(warehouse)
    sync_counts += [delivery.synchronize(warehouse, destination) for _ in range(2)]

    nonzero_counts = [
        {name: count for name, count in run_counts.items() if count}
        for run_counts in sync_counts
    ]
    assert nonzero_counts == [{"party": 1}, {"to_party_stats": 2}, {}]
    assert dict(
        destination.read(STATS["to"]).select("to_party_id", "last_run").collect()
    ) == {"a": 2, "b": 1, "c": 2}
    assert (
        destination.read(PARTY).collect() == [("a", None, 1)]
        and destination.read(TX).count() == 2
    )


def test_timestamps_round_trip_through_connector(spark, warehouse, tmp_path):
    store(warehouse, {TX: payments("a", "b", DST_GAP_TIME)})
    destination = open_destination(spark, "orc", {"path": f"{tmp_path}/{{table}}"})
    destination.upsert(TX, create_dataframe(spark, TX, []), run=0)
    assert [delivery.synchronize(warehouse, destination, [TX]) for _ in range(2)] == [
        {"tx": 1},
        {"tx": 0},
    ]
    assert destination.read(TX).select("tx_dt", "last_run").collect() == [
        (DST_GAP_TIME, 1)
    ]

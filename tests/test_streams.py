"""Tests for streaming job behavior across micro-batches, failures and stats updates."""

import shutil
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from paysieve import DataFolder, FolderTopic, Warehouse
from paysieve.functions.times import DAY, HOUR, SECOND
from paysieve.jobs import parties
from paysieve.sources.tables import (
    OPS_BATCH,
    OPS_TX_CNT,
    PARTY,
    STATS,
    STATS_EDITS,
    TX,
    TX_ERROR,
    TX_MESSAGES,
)
from paysieve.streaming import (
    arrivals,
    bursts,
    forwarding,
    monitors,
    queries,
    service,
    sql,
    velocity,
)
from paysieve.streaming.intake import (
    InitialLoad,
    ScreeningPolicy,
    Quarantine,
    Screening,
)
from paysieve.streaming.job import CheckpointMismatchError
from tests.builders import (
    MACHINE_TIME,
    create_dataframe,
    build_message_rows,
    payload,
    send,
    store,
)
from tests.comparison import assert_matches_sql
from tests.failures import fail_before_commit, fail_after_commit, simulate_executor_loss

NOON = datetime(2023, 3, 1, 12)
STATEFUL_JOBS = {
    monitors.ThroughputMonitor: sql.MESSAGES_PER_INTERVAL,
    monitors.FirstSeenPartyMonitor: sql.PARTIES_WITHOUT_STATS,
    velocity.DailyVelocity: sql.DAYS_OVER_LIMIT,
    velocity.SlidingVelocity: sql.SLIDING_DAYS_OVER_LIMIT,
    velocity.GrowthAlerts: sql.TRIPLED_DAYS,
    arrivals.InlineLimit: sql.INLINE_LIMIT_DECISIONS,
    arrivals.PaymentDeduplicator: sql.FIRST_ARRIVALS,
    arrivals.LateMessageDetector: sql.LATE_MESSAGES,
    bursts.BurstDetector: sql.BURST_SESSIONS,
    forwarding.QuickForwardingDetector: sql.FORWARDED_PAYMENTS,
}


@pytest.mark.parametrize("job_type", STATEFUL_JOBS)
def test_state_is_unaffected_by_batch_boundaries_and_retries(
    spark, awkward_dir, topic, job_type
):
    data = DataFolder(spark, awkward_dir)
    warehouse = Warehouse.working_copy(data, PARTY, *STATS.values())
    for batch_index in topic.replay(
        data.read(TX_MESSAGES), [MACHINE_TIME + 4 * SECOND, MACHINE_TIME + 27 * SECOND]
    ):
        if batch_index == 1:
            with fail_after_commit(), pytest.raises(StreamingQueryException):
                job_type(warehouse).drain(topic.stream())
        else:
            job_type(warehouse).drain(topic.stream())
    assert_matches_sql(
        job_type(warehouse).results(), STATEFUL_JOBS[job_type], awkward_dir
    )


def test_recomputation_after_executor_loss_does_not_double_count(spark, awkward_dir):
    with simulate_executor_loss(spark):
        decisions = queries.stream_inline_limit(spark, awkward_dir)
    assert_matches_sql(decisions, sql.INLINE_LIMIT_DECISIONS, awkward_dir)


def test_screening_processes_messages_exactly_once_despite_failures(warehouse, topic):
    store(
        warehouse,
        {
            OPS_TX_CNT: [("approved", 100)],
            STATS["to"]: [{"to_party_id": "listed", "blacklisted": True}],
        },
    )
    send(topic, payload("a", "b", NOON), payload("a", "listed", NOON), None)
    for failure in (fail_before_commit(OPS_TX_CNT), fail_after_commit()):
        with failure, pytest.raises(StreamingQueryException):
            Screening(warehouse).drain(topic.stream())
    Screening(warehouse).drain(topic.stream())
    assert sorted(warehouse.read(TX).select("denied", "ttl_seconds").collect()) == [
        (False, 3600),
        (True, 3600),
    ]
    assert dict(warehouse.read(OPS_TX_CNT).collect()) == {
        "approved": 101,
        "denied": 1,
        "unknown": 2,
    }
    assert warehouse.read(TX_ERROR).count() == 1
    assert Screening(warehouse).totals() == {
        "messages": 3,
        "valid": 2,
        "bad_field_count": 1,
    }


def test_screening_resumes_from_initial_load_offset(warehouse, topic):
    for job, sender in (
        (InitialLoad(warehouse), "early"),
        (Screening(warehouse), "late"),
    ):
        send(topic, payload(sender, "b", NOON))
        job.drain(topic.stream())
    stored = warehouse.read(TX).select("from_party_id", "reason", "ttl_seconds")
    assert sorted(stored.collect()) == [
        ("early", "passthru", None),
        ("late", "neither party is blacklisted", 3600),
    ]


def test_empty_batch_writes_nothing(warehouse, topic):
    send(topic)
    InitialLoad(warehouse).drain(topic.stream())
    assert warehouse.snapshot().version == 0


@pytest.mark.parametrize(
    "policy, denials",
    [("by-role", [False, False, True]), ("live-edits", [False, True, True])],
)
def test_running_stream_uses_pending_and_merged_blacklist_edits_per_policy(
    spark, warehouse, topic, policy, denials
):
    def send_and_process_payment():
        send(topic, payload("a", "b", NOON))
        query.processAllAvailable()

    query = Screening(warehouse, ScreeningPolicy(policy)).start(
        topic.stream(), interval=SECOND / 10
    )
    try:
        send_and_process_payment()
        parties.submit_edits(
            warehouse,
            create_dataframe(
                spark, STATS_EDITS, [(1, MACHINE_TIME, "from", "a", True)]
            ),
        )
        send_and_process_payment()
        parties.apply_edits(warehouse)
        send_and_process_payment()
    finally:
        query.stop()
    assert [
        row.denied for row in warehouse.read(TX).orderBy("msg_id").collect()
    ] == denials


def test_late_message_retracts_growth_alert(warehouse, topic):
    job, alerts = velocity.GrowthAlerts(warehouse), []
    for event_times in ([NOON] + [NOON + DAY] * 4, [NOON]):
        send(
            topic,
            *(
                payload("a", f"shop{index}", event_time)
                for index, event_time in enumerate(event_times)
            ),
        )
        job.drain(topic.stream())
        alerts.append(job.results().select("party_id", "cnt", "prev_cnt").collect())
    assert alerts == [[("a", 4, 1)], []]


def test_late_message_merges_two_burst_sessions(warehouse, topic):
    job = bursts.BurstDetector(warehouse, gap=HOUR, size=2)
    session_sizes = []
    for hours in ([*range(-30, 0), 1, 2], [0]):
        send(topic, *(payload("a", "b", NOON + hour * HOUR) for hour in hours))
        job.drain(topic.stream())
        session_sizes.append([row.cnt for row in sorted(job.results().collect())])
    assert session_sizes == [[30, 2], [33]]


def test_multi_day_burst_produces_single_alert(warehouse, topic):
    job = bursts.BurstDetector(warehouse, gap=12 * HOUR, size=2)
    for half_days in ([0, 1], [2, 3, 4, 5, 6, 7, 8], [4], [-1]):
        send(
            topic,
            *(
                payload("a", f"shop{step % 3}", NOON + step * 12 * HOUR)
                for step in half_days
            ),
        )
        job.drain(topic.stream())
    assert job.results().collect() == [("a", NOON - 12 * HOUR, NOON + 4 * DAY, 11, 3)]


def test_growth_alerts_handle_min_and_max_dates(warehouse, topic):
    earliest = datetime(1, 1, 1, 12)
    latest = datetime(9999, 12, 31, 12)
    send(topic, payload("a", "b", earliest), *[payload("a", "c", latest)] * 4)
    velocity.GrowthAlerts(warehouse).drain(topic.stream())
    assert velocity.GrowthAlerts(warehouse).results().collect() == [
        ("from", "a", latest.date(), 4, earliest.date(), 1)
    ]


def test_missing_checkpoint_raises_until_new_position_is_accepted(
    spark, warehouse, topic, tmp_path
):
    send(topic, payload("a", "b", NOON))
    InitialLoad(warehouse).drain(topic.stream())
    shutil.copytree(
        tmp_path / "warehouse",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_streams"),
    )
    job = InitialLoad(Warehouse(spark, f"{tmp_path}/copy"))
    other_topic = FolderTopic(spark, f"{tmp_path}/other")
    send(other_topic, payload("c", "d", NOON), payload("e", "f", NOON))
    with pytest.raises(CheckpointMismatchError):
        job.drain(other_topic.stream())
    job.accept_new_position()
    job.drain(other_topic.stream())
    assert job.results().count() == job.totals()["valid"] == 3


def test_malformed_messages_are_quarantined_once_across_jobs(warehouse, topic):
    # Send the same synthetic malformed payload twice.
    send(topic, "junk", "junk", payload("a", "b", NOON))
    for job in (Quarantine(warehouse), Screening(warehouse)):
        job.drain(topic.stream())
    assert sorted(row.msg_id for row in warehouse.read(TX_ERROR).collect()) == [0, 1]


def test_stale_edit_does_not_clear_merged_blacklist_flag(spark, warehouse, topic):
    def build_edit(edit_id, seconds, blacklisted):
        return edit_id, MACHINE_TIME + seconds * SECOND, "from", "a", blacklisted

    parties.submit_edits(
        warehouse,
        create_dataframe(
            spark, STATS_EDITS, [build_edit(1, 0, False), build_edit(3, 2, True)]
        ),
    )
    parties.apply_edits(warehouse)
    stale_edits = [
        build_edit(1, 0, False),
        build_edit(9, 1, False),
        build_edit(2, 2, False),
    ]
    newer_edits = [build_edit(4, 2, False)]
    for edits in (stale_edits, newer_edits):
        parties.submit_edits(warehouse, create_dataframe(spark, STATS_EDITS, edits))
        send(topic, payload("a", "b", NOON))
        Screening(warehouse, ScreeningPolicy.LIVE_EDITS).drain(topic.stream())
    assert [row.denied for row in warehouse.read(TX).orderBy("msg_id").collect()] == [
        True,
        False,
    ]


def test_future_dated_message_does_not_disable_screening_rules(spark, warehouse):
    midnight = datetime(2023, 3, 1)
    future = datetime(2032, 3, 1)
    store(
        warehouse, {OPS_BATCH: [("seed", midnight - DAY, midnight, midnight, midnight)]}
    )
    payments = [
        ("outlier", "b", future),
        *[("busy", "shop", NOON)] * 40,
        ("c", "d", NOON + DAY),
        ("busy", "d", NOON + DAY),
    ]
    archive = create_dataframe(
        spark,
        TX_MESSAGES,
        build_message_rows(*(payload(*payment) for payment in payments)),
    )
    service.replay_service(Screening(warehouse), archive)
    stored = warehouse.read(TX).orderBy("msg_id").collect()
    assert [row.denied for row in stored] == [False] * 42 + [True] and stored[
        0
    ].tx_dt == future
    assert sorted(row.batch_end_dt for row in warehouse.read(OPS_BATCH).collect()) == [
        midnight,
        midnight + DAY,
    ]


@pytest.mark.parametrize(
    "counts, reached",
    [
        ({}, 0),
        ({0: 40, 1: 1}, 1),
        ({0: 40, 2: 1}, 0),
        ({0: 5000, 1: 49}, 0),
        ({-1: 5000, 0: 60, 1: 1}, 0),
        ({0: 5000, 1: 4000, 2: 50, 900: 300}, 2),
        ({0: 5000, 30: 1500}, 30),
        ({3000: 100}, 3000),
    ],
)
def test_larger_event_time_advances_require_more_payments(counts, reached):
    assert max(service.reached_windows(counts), default=0) == reached

"""Tests that micro-batch cost scales with batch size and that reports scan the payments at most twice."""

from datetime import datetime
from hashlib import sha512

import pytest

from paysieve import Warehouse
from paysieve.functions.times import DAY, SECOND
from paysieve.jobs import daily, parties
from paysieve.reports import breaches, verdicts
from paysieve.sources.tables import (
    PARTY,
    PARTY_BLACKLISTED,
    ROLES,
    STATS,
    STATS_EDITS,
    TX,
)
from paysieve.streaming import arrivals, bursts, forwarding, monitors, velocity
from paysieve.streaming.intake import ScreeningPolicy, Screening
from tests.builders import MACHINE_TIME, create_dataframe, payload, send
from tests.failures import simulate_executor_loss
from tests.work import counting_rows

NOON = datetime(2023, 3, 1, 12)
NUM_PARTIES = 5000
NUM_PAYMENTS = 20_000


@pytest.fixture
def crowded(spark, warehouse):
    """Return a warehouse with many parties, where every tenth is blacklisted and has a custom limit."""
    parties_df = spark.range(NUM_PARTIES).selectExpr(
        "string(id)", "id % 10 = 0 AS blacklisted"
    )
    parties_df = parties_df.selectExpr("*", "if(blacklisted, 20, 30) AS max_limit")
    with warehouse.transaction() as txn:
        txn.append(PARTY, parties_df.selectExpr("id AS party_id"))
        for role in ROLES:
            txn.append(
                STATS[role], parties_df.withColumnRenamed("id", f"{role}_party_id")
            )
    return warehouse


@pytest.mark.parametrize(
    "job_type, options, threshold",
    [
        (Screening, {"policy": ScreeningPolicy.ANY_ROLE}, "10m"),
        (Screening, {"policy": ScreeningPolicy.BY_ROLE}, "20k"),
        (Screening, {"policy": ScreeningPolicy.LIVE_EDITS}, "-1"),
        (monitors.FirstSeenPartyMonitor, {}, "-1"),
        (velocity.DailyVelocity, {}, "20k"),
        (arrivals.InlineLimit, {}, "10m"),
    ],
)
def test_second_batch_does_not_scan_or_shuffle_stats(
    spark, settings, crowded, topic, job_type, options, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    job = job_type(crowded, **options)
    for _ in range(2):
        send(topic, payload("1", "10", NOON), payload("newcomer", "2", NOON))
        with counting_rows(spark) as metrics:
            job.start(topic.stream(), interval=None).awaitTermination()
    job.lookups.release()
    assert metrics["read"] < NUM_PARTIES / 20 and metrics["shuffled"] < NUM_PARTIES / 20


def test_large_batch_does_not_collect_party_ids_to_driver(
    spark, settings, warehouse, topic
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "4m"})
    stats_df = spark.range(20_000).selectExpr(
        "sha2(string(id), 512) AS id", "id = 2 AS blacklisted"
    )
    with warehouse.transaction() as txn:
        for role in ROLES:
            txn.append(
                STATS[role], stats_df.withColumnRenamed("id", f"{role}_party_id")
            )
    ids = [sha512(str(number).encode()).hexdigest() for number in range(-1, 10_000)]
    send(
        topic,
        *(
            payload(sender, receiver, NOON)
            for sender, receiver in zip(ids, reversed(ids), strict=True)
        ),
    )
    job = Screening(warehouse)
    with counting_rows(spark) as metrics:
        job.drain(topic.stream())
    assert metrics["bytes_collected"] < sum(map(len, ids))
    decisions = job.results().groupBy("denied", "first_seen").count().collect()
    assert sorted(decisions) == [
        (False, False, len(ids) - 4),
        (False, True, 2),
        (True, False, 2),
    ]


@pytest.mark.usefixtures("large_plans")
def test_lookup_cache_refreshes_on_commit_and_tolerates_executor_loss(
    spark, crowded, topic
):
    def send_and_process_payments():
        send(topic, payload("1", "2", NOON), payload("10", "newcomer", NOON))
        job.start(topic.stream(), interval=None).awaitTermination()

    job = Screening(crowded)
    send_and_process_payments()
    with simulate_executor_loss(spark):
        send_and_process_payments()
    parties.submit_edits(
        crowded,
        create_dataframe(spark, STATS_EDITS, [(1, MACHINE_TIME, "to", "2", True)]),
    )
    parties.apply_edits(crowded)
    send_and_process_payments()
    job.lookups.release()
    decisions = (
        crowded.read(TX).orderBy("msg_id").select("denied", "first_seen").collect()
    )
    assert decisions == [(False, False), (True, True)] * 2 + [
        (True, False),
        (True, True),
    ]


def test_screening_reads_materialized_blacklist_unless_stale(spark, crowded):
    def reads_materialized_blacklist():
        files = parties.current_blacklist(crowded.snapshot()).inputFiles()
        return all(f"/{PARTY_BLACKLISTED.name}/" in path for path in files)

    assert not reads_materialized_blacklist()
    parties.refresh_blacklist(crowded)
    parties.submit_edits(
        crowded,
        create_dataframe(spark, STATS_EDITS, [(1, MACHINE_TIME, "to", "2", True)]),
    )
    parties.apply_edits(crowded)
    daily.run_next_window(crowded)
    assert (
        reads_materialized_blacklist()
        and crowded.read(PARTY_BLACKLISTED).count() == NUM_PARTIES / 10 + 1
    )
    with crowded.transaction() as txn:
        txn.truncate(STATS["to"])
    assert not reads_materialized_blacklist()


@pytest.mark.parametrize(
    "job_type, changed_alerts",
    [
        (forwarding.QuickForwardingDetector, 1),
        (bursts.BurstDetector, 2),
        (velocity.GrowthAlerts, 2),
    ],
)
def test_late_message_does_not_read_or_write_intervening_partitions(
    warehouse, topic, job_type, changed_alerts
):
    job = job_type(warehouse)
    history = [
        ("a", "b", NOON + day * DAY)
        for day in range(60)
        for _ in range(5 if day % 2 == 0 else 16)
    ]
    send(topic, *(payload(*payment) for payment in [*history, ("b", "c", NOON)]))
    job.drain(topic.stream())
    alerts_before = set(job.results().collect())
    snapshot_before = warehouse.snapshot()

    # Move the intervening day partitions aside while the job runs, so that any attempt to read them fails.
    first_day = (NOON + 2 * DAY).date()
    last_day = (NOON + 57 * DAY).date()
    intervening_segments = [
        seg
        for segments in snapshot_before.tables.values()
        for seg in segments
        if seg.day and first_day <= seg.day <= last_day
    ]
    for segment in intervening_segments:
        warehouse.files.rename(
            f"{warehouse.root}/{segment.path}", f"{warehouse.root}/{segment.path}-away"
        )
    send(topic, payload("a", "b", NOON - SECOND), payload("x", "y", NOON + 59 * DAY))
    job.drain(topic.stream())
    for segment in intervening_segments:
        warehouse.files.rename(
            f"{warehouse.root}/{segment.path}-away", f"{warehouse.root}/{segment.path}"
        )

    days_written = [
        seg.day
        for segments in warehouse.snapshot().tables.values()
        for seg in segments
        if seg.day
    ]
    assert (
        sum(first_day <= day <= last_day for day in days_written)
        == len(intervening_segments)
        > 50
    )
    assert len(alerts_before ^ set(job.results().collect())) == changed_alerts


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Return a warehouse with one day of payments: 25 per sender/receiver pair, except one pair with 100."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("history")))
    party_id_exprs = (f"greatest(id DIV 25, 3) AS {role}_party_id" for role in ROLES)
    payments_df = spark.range(NUM_PAYMENTS).selectExpr(
        "id AS tx_id", "TIMESTAMP_NTZ '2023-03-01 12:00' AS tx_dt", *party_id_exprs
    )
    with warehouse.transaction() as txn:
        txn.append(TX, payments_df)
    return warehouse


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize(
    "report",
    [
        lambda tables: breaches.leaked_payments(tables.read(TX), tables.stats()),
        lambda tables: breaches.batch_frequency_sweep(tables.read(TX)),
        lambda tables: breaches.rolling_day_breaches(tables.read(TX)),
        lambda tables: verdicts.point_in_time_decisions(tables.read(TX)),
        lambda tables: daily.backfill(tables).standings,
    ],
    ids=["leaked", "frequency", "rolling", "point in time", "backfill"],
)
def test_reports_scan_payments_at_most_twice(spark, history, report):
    with counting_rows(spark) as metrics:
        assert report(history).collect()
    # The remainder comes from reading aggregates, which have far fewer rows.
    assert metrics["read"] // NUM_PAYMENTS == 2

"""Test the rules, windowing and screening decisions against hand-computed cases."""

import random
from datetime import datetime, timedelta

import pytest

from paysieve import Reentry, Rules, Windowing
from paysieve.functions import reasons
from paysieve.functions.times import DAY, HOUR, SECOND, utc_now
from paysieve.operators.activity import batch_counts
from paysieve.operators.history import daily_verdicts
from paysieve.operators.screening import add_to_counters, screen
from paysieve.operators.stats import apply_rules
from paysieve.operators.windows import Windows, next_window
from paysieve.sources.tables import OPS_BATCH, OPS_TX_CNT, STATS, TX, union_roles
from tests.builders import create_dataframe, payments
from tests.comparison import assert_same_rows

START = datetime(2023, 3, 1)

# Sender -> (stored stats row, payment count in the window).
CASES = {
    "accelerates": ((2, 4, 3.0, 30, False), 10),
    "over limit": ((20, 25, 3.0, 30, False), 31),
    "listed before": ((40, 40, 3.0, 30, True), 3),
    "idle": ((5, 5, 3.0, 30, False), 0),
    "new and over": (None, 31),
    "new at limit": (None, 30),
    "exactly triples": ((2, 2, 3.0, 50, False), 6),
    "over own limit": ((20, 20, 3.0, 25, False), 26),
    "at both limits": ((10, 10, 3.0, 30, False), 30),
    "no flag": ((1, 1, 9.0, 1, None), 5),
    "zero before": ((0, None, 3.0, None, False), 99),
}
AFTER_RESET = {
    "accelerates": (10, 10, 3.0, 30, True),
    "over limit": (31, 31, 3.0, 30, True),
    "listed before": (3, 3, 3.0, 30, False),
    "idle": (5, 5, 3.0, 30, False),
    "new and over": (31, 31, 3.0, 30, True),
    "new at limit": (30, 30, 3.0, 30, False),
    "exactly triples": (6, 6, 3.0, 50, False),
    "over own limit": (26, 26, 3.0, 25, True),
    "at both limits": (30, 30, 3.0, 30, False),
    "no flag": (5, 5, 3.0, 30, False),
    "zero before": (99, 99, 3.0, None, False),
}
EXPECTED = {
    Reentry.RESET: AFTER_RESET,
    Reentry.STICKY: AFTER_RESET | {"listed before": (40, 40, 3.0, 30, True)},
    Reentry.SEQUENTIAL: AFTER_RESET
    | {
        "accelerates": (10, 10, 3.0, 30, False),
        "over own limit": (26, 26, 3.0, 30, False),
    },
}


def build_party_stats(spark, senders=(), receivers=()):
    return union_roles(
        lambda role: create_dataframe(
            spark, STATS[role], senders if role == "from" else receivers
        )
    )


def apply_rules_to_cases(spark, rules):
    stats = build_party_stats(
        spark,
        [
            (party, *stored, "old note")
            for party, (stored, _) in CASES.items()
            if stored
        ],
    )
    tx = [
        row
        for party, (_, cnt) in CASES.items()
        for row in payments(party, None, START + HOUR, cnt)
    ]
    return (
        apply_rules(stats, create_dataframe(spark, TX, tx), Windows(START), rules)
        .select(*stats.columns)
        .collect()
    )


@pytest.mark.parametrize("reentry", Reentry)
def test_apply_rules_to_single_window(spark, reentry):
    assert {
        row.party_id: row[2:-1]
        for row in apply_rules_to_cases(spark, Rules(reentry=reentry))
    } == EXPECTED[reentry]


def test_audit_texts_record_compared_values(spark):
    audit_texts = {
        row.party_id: row.reason
        for row in apply_rules_to_cases(spark, Rules(max_limit=20))
    }
    assert audit_texts["accelerates"] == "[true,volume,4,10,30,acceleration,10,2,3.0]"
    assert audit_texts["new at limit"] == "[true,volume,30,20,new_from_party]"
    assert (
        audit_texts["zero before"]
        == "[false,volume,null,99,null,acceleration,99,0,3.0]"
    )
    assert audit_texts["idle"] == "old note"


@pytest.mark.parametrize("reentry", Reentry)
def test_closed_form_matches_iterative_window_evaluation(spark, reentry):
    rng = random.Random(5)
    rules = Rules(max_limit=9, chg_limit=1.5, reentry=reentry)
    days = [
        (str(party), START + day * DAY + HOUR)
        for party in range(150)
        for day in range(6)
    ]
    tx = create_dataframe(
        spark,
        TX,
        [
            row
            for party, time in days
            for row in payments(party, None, time, rng.randrange(11))
        ],
    )
    final_stats = apply_rules(
        build_party_stats(spark), tx, Windows(START, count=6), rules
    )
    verdicts = daily_verdicts(batch_counts(tx), rules).orderBy("day")
    flags = [
        dict(df.select("party_id", "blacklisted").collect())
        for df in (final_stats, verdicts)
    ]
    assert flags[0] == flags[1] and set(flags[0].values()) == {True, False}


@pytest.mark.parametrize(
    "include_start, windows", [(False, [0, 0, 1]), (True, [0, 0, 0, 1, 1])]
)
def test_window_bounds(spark, include_start, windows):
    offsets = [
        -SECOND,
        timedelta(0),
        SECOND,
        HOUR - SECOND,
        HOUR,
        HOUR + timedelta.resolution,
        2 * HOUR,
    ]
    tx = create_dataframe(
        spark,
        TX,
        [row for offset in offsets for row in payments("a", "b", START + offset)],
    )
    assigned = Windows(START, Windowing(HOUR, include_start), count=2).assign(tx)
    assert sorted(row.window for row in assigned.collect()) == windows


def test_only_completed_runs_advance_window(spark):
    completed = ("a", START - DAY, START, START, START)
    failed = ("b", START, START + DAY, START, None)
    assert next_window(
        create_dataframe(spark, OPS_BATCH, [completed, failed])
    ) == Windows(START)
    assert (
        next_window(
            create_dataframe(spark, OPS_BATCH, [failed]), Windowing(origin=START + HOUR)
        ).start
        == START + HOUR
    )
    before = utc_now() - SECOND
    assert (
        before
        <= next_window(create_dataframe(spark, OPS_BATCH, [failed])).end
        <= utc_now()
    )


def test_decisions_and_counters(spark):
    flags = [("clear", False), ("listed", True), ("no flag", None)]
    rows = [(party, 1, 1, 3.0, 30, flag) for party, flag in flags]
    stats = build_party_stats(
        spark, [*rows, ("listed sender", 1, 1, 3.0, 30, True)], rows
    )
    expected = [
        ("clear", "clear", False, reasons.NEITHER_BLACKLISTED, False),
        ("no flag", "clear", False, reasons.NEITHER_BLACKLISTED, False),
        ("listed", "clear", True, reasons.SENDER_BLACKLISTED, False),
        ("clear", "listed", True, reasons.RECEIVER_BLACKLISTED, False),
        ("listed", "listed", True, reasons.BOTH_BLACKLISTED, False),
        ("stranger", "listed", True, reasons.RECEIVER_BLACKLISTED, True),
        ("stranger", "stranger", False, reasons.NEITHER_BLACKLISTED, True),
        ("clear", "listed sender", False, reasons.NEITHER_BLACKLISTED, True),
    ]
    tx = create_dataframe(
        spark, TX, [row for case in expected for row in payments(*case[:2], START)]
    )
    decisions = screen(tx.select("from_party_id", "to_party_id"), stats)
    assert_same_rows(decisions.drop("overruled").collect(), expected)
    counters = add_to_counters(
        create_dataframe(spark, OPS_TX_CNT, [("denied", 10), ("other", 1)]), decisions
    )
    assert dict(counters.collect()) == {
        "approved": 4,
        "denied": 14,
        "unknown": 3,
        "other": 1,
    }

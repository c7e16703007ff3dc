"""Tests that compare streaming job output with SQL and a sequential reference implementation."""

import math
import uuid
from collections import Counter
from datetime import datetime
from itertools import groupby

import pytest

from paysieve.functions.times import DAY
from paysieve.jobs.sql import STATS_AFTER_CATCH_UP
from paysieve.operators.sql import PARSED_MESSAGES
from paysieve.streaming import queries, sql
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql

SQL_BY_QUERY = {
    queries.stream_initial_load: sql.UNSCREENED_PAYMENTS,
    queries.stream_quarantine: sql.MALFORMED_MESSAGES,
    queries.stream_screen_payments: sql.SCREENED_PAYMENTS,
    queries.stream_decision_counters: sql.COUNTERS_AFTER_SCREENING,
    queries.stream_screen_any_role: sql.ANY_ROLE_DECISIONS,
    queries.stream_screen_live_flags: sql.LIVE_FLAG_DECISIONS,
    queries.stream_retention: sql.RETAINED_TRANSACTIONS,
    queries.stream_throughput: sql.MESSAGES_PER_INTERVAL,
    queries.stream_first_seen_parties: sql.PARTIES_WITHOUT_STATS,
    queries.stream_daily_velocity: sql.DAYS_OVER_LIMIT,
    queries.stream_sliding_velocity: sql.SLIDING_DAYS_OVER_LIMIT,
    queries.stream_growth_alerts: sql.TRIPLED_DAYS,
    queries.stream_inline_limit: sql.INLINE_LIMIT_DECISIONS,
    queries.stream_drop_resends: sql.FIRST_ARRIVALS,
    queries.stream_late_messages: sql.LATE_MESSAGES,
    queries.stream_burst_sessions: sql.BURST_SESSIONS,
    queries.stream_quick_forwarding: sql.FORWARDED_PAYMENTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_stream_matches_reference_sql(result_of, data_dir, query):
    result = result_of(query)
    assert_matches_sql(result.drop("tx_id"), SQL_BY_QUERY[query], data_dir)
    if "tx_id" in result.columns:
        ids = [row.tx_id for row in result.collect()]
        assert sorted(ids) == sorted({str(uuid.UUID(tx_id)) for tx_id in ids})


def test_heavy_hitter_estimates_are_within_error_bounds(result_of, data_dir):
    heavy_hitters = {
        (row.role, row.party_id): row
        for row in result_of(queries.stream_heavy_parties).collect()
    }
    for role, party_id, cnt, total in run_sql(sql.EXACT_MESSAGE_COUNTS, data_dir):
        if row := heavy_hitters.pop((role, party_id), None):
            assert (
                cnt >= 0.004 * total
                and 0 <= cnt - row.estimate <= 0.001 * total
                and row.total == total
            )
        else:
            assert cnt < 0.005 * total
    assert not heavy_hitters


class ReferenceService:
    """Sequential model of screening with on-time daily batches, starting after the stored payments.

    Event time advances to a day once its payment count reaches 1% of the larger final count of the previous two days.
    """

    def __init__(self, data_dir):
        self.stats = {
            row[:2]: row[2:] for row in run_sql(STATS_AFTER_CATCH_UP, data_dir)
        }
        self.payments = run_sql(
            "SELECT tx_dt, from_party_id, to_party_id FROM tx WHERE tx_dt IS NOT NULL",
            data_dir,
        )
        self.judged_until = datetime.combine(
            max(payment.tx_dt for payment in self.payments), datetime.min.time()
        )

    def screen(self, messages):
        daily_totals = Counter(
            payment.tx_dt.date() for payment in self.payments + messages
        )
        remaining_to_threshold = {
            day: math.ceil(
                0.01 * max(1, daily_totals[day - DAY], daily_totals[day - 2 * DAY])
            )
            for day in daily_totals
        }
        for _, group in groupby(messages, key=lambda message: message.arrived_at):
            micro_batch = list(group)
            for message in micro_batch:
                denied = any(
                    self.stats.get(party, [False])[-1]
                    for party in self.parties(message)
                )
                yield message.msg_id, denied, self.judged_until
            self.payments += micro_batch
            for message in micro_batch:
                remaining_to_threshold[message.tx_dt.date()] -= 1
                while (
                    remaining_to_threshold[message.tx_dt.date()] == 0
                    and message.tx_dt >= self.judged_until + DAY
                ):
                    self.judge_next_day()

    def judge_next_day(self):
        window_payments = [
            payment
            for payment in self.payments
            if self.judged_until < payment.tx_dt < self.judged_until + DAY
        ]
        for party, cnt in Counter(
            party for payment in window_payments for party in self.parties(payment)
        ).items():
            prev_cnt, max_cnt, chg_limit, max_limit, blacklisted = self.stats.get(
                party, [None] * 5
            )
            if blacklisted is not False:
                prev_cnt = None
                max_cnt = None
                chg_limit = 3
                max_limit = 30
            max_cnt = max(max_cnt or 0, cnt)
            exceeds_max_limit = max_limit is not None and max_cnt > max_limit
            exceeds_chg_limit = (
                bool(prev_cnt) and chg_limit is not None and cnt / prev_cnt > chg_limit
            )
            self.stats[party] = (
                cnt,
                max_cnt,
                chg_limit,
                max_limit,
                exceeds_max_limit or exceeds_chg_limit,
            )
        self.judged_until += DAY

    @staticmethod
    def parties(payment):
        return ("from", payment.from_party_id), ("to", payment.to_party_id)


def test_daily_batch_stats_apply_to_subsequent_decisions(
    result_of, data_dir, sample_dir
):
    messages = run_sql(
        f"WITH {PARSED_MESSAGES} FROM payments ORDER BY arrived_at", data_dir
    )
    decisions = result_of(queries.live_screening_with_batches).collect()
    actual = [(row.msg_id, row.denied, row.stats_as_of) for row in decisions]
    assert_same_rows(actual, ReferenceService(data_dir).screen(messages))
    assert any(row.changed for row in decisions)
    if data_dir == sample_dir:
        assert len({row.stats_as_of for row in decisions}) > 2

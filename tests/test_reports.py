"""Test the reports against reference SQL and hand-computed cases."""

import json
from datetime import datetime, timedelta

import pytest

from paysieve import DataFolder
from paysieve.reports import breaches, dashboard, queries, sql, verdicts
from paysieve.sources.tables import OPS_TX_CNT, TX
from tests.builders import create_dataframe, payments
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    queries.blacklist_report: sql.FIRST_BLACKLISTED_PER_ROLE,
    queries.decision_counts_report: sql.DECISION_COUNTS,
    queries.batch_log_monitor: sql.BATCH_PROGRESS,
    queries.dashboard_counter_series: sql.COUNTER_SERIES,
    queries.rule_audit_trail: sql.NEXT_BATCH_AUDIT,
    queries.source_health: sql.SOURCE_HEALTH,
    queries.pending_blacklist_changes: sql.PENDING_BLACKLIST_CHANGES,
    queries.rule_precision: sql.RULE_PRECISION,
    queries.explain_stored_reasons: sql.EXPLAINED_REASONS,
    queries.rule_history: sql.RULE_HISTORY,
    queries.reentry_mode_comparison: sql.REENTRY_DISAGREEMENTS,
    queries.blacklist_spells: sql.BLACKLIST_SPELLS,
    queries.point_in_time_decisions: sql.POINT_IN_TIME_DECISIONS,
    queries.limit_sweep: sql.LIMIT_SWEEP,
    queries.batch_frequency_sweep: sql.BATCH_FREQUENCY_SWEEP,
    queries.leaked_payments: sql.LEAKED_PAYMENTS,
    queries.rolling_day_breaches: sql.ROLLING_DAY_BREACHES,
    queries.tx_quality_checks: sql.FAILED_QUALITY_CHECKS,
    queries.rows_missed_by_batches: sql.ROWS_MISSED_BY_BATCHES,
    queries.late_row_corrections: sql.LATE_ROW_CORRECTIONS,
    queries.stats_reconciliation: sql.STATS_FINDINGS,
    queries.counter_reconciliation: sql.COUNTER_DRIFT,
    queries.party_profile: sql.PARTY_PROFILES,
    queries.party_name_history: sql.NAME_HISTORY,
    queries.daily_volume_distribution: sql.VOLUME_DISTRIBUTION,
    queries.top_parties_per_day: sql.TOP_PARTIES_PER_DAY,
    queries.daily_decision_rollup: sql.DECISION_ROLLUP,
    queries.denial_impact: sql.DENIAL_IMPACT,
}
NOON = datetime(2023, 3, 1, 12)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_report_matches_sql(result_of, data_dir, query):
    assert_matches_sql(result_of(query), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize("n", [0, -1])
def test_blacklist_report_rejects_sizes_below_one(spark, sample_dir, n):
    with pytest.raises(ValueError, match="invalid input"):
        dashboard.blacklist_report(DataFolder(spark, sample_dir).stats(), n)


def test_counters_are_served_as_json(spark):
    counters = create_dataframe(
        spark, OPS_TX_CNT, [("approved", 5), ("unknown", 0), ("Denied", 1)]
    )
    assert json.loads(dashboard.decision_counts_json(counters)) == {
        "results": {"approved": 5, "unknown": 0}
    }


def test_missing_counters_return_row_of_nulls(spark):
    assert dashboard.decision_counts(
        create_dataframe(spark, OPS_TX_CNT, [])
    ).collect() == [(None, None, None)]


def test_sweeps_return_zero_counts_for_empty_input(spark):
    tx = create_dataframe(spark, TX, [])
    assert [row[3:] for row in verdicts.limit_sweep(tx).collect()] == [(0, 0, 0)] * 40
    assert [row[2:] for row in breaches.batch_frequency_sweep(tx).collect()] == [
        (0, 0, None)
    ] * 8


def test_rolling_window_excludes_payments_exactly_24_hours_old(spark):
    next_noon = NOON + timedelta(days=1)
    just_before = next_noon - timedelta.resolution
    rows = payments("apart", None, NOON, 16) + payments("apart", None, next_noon, 16)
    rows += payments("within", None, NOON, 16) + payments(
        "within", None, just_before, 15
    )
    result = breaches.rolling_day_breaches(create_dataframe(spark, TX, rows))
    assert result.collect() == [("from", "within", 31, just_before, 16, True)]
